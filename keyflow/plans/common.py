"""Loading the inputs of the ready-made jobs, and fragments of their DuckDB expected-result SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from keyflow.operators import decode as dec
from keyflow.operators.encode import encodable
from keyflow.sources import files
from keyflow.sources.tables import SnapshotTable, load_stored_rows
from keyflow.sources.topic import read_topic
from keyflow.spec import WRITE_TS, TableSpec

VISIT_TOPIC = "visit_messages"
STOCK_TOPIC = "stock_messages"
VISIT_STATE = "visit_state"
STOCK_STATE = "stock_state"
RACK_STATE = "rack_state"
ERASE_REQUESTS = "erase_requests"

ERASE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
    ]
)


def path_of(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def messages(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    return read_topic(spark, path_of(base_dir, topic))


def stored(spark: SparkSession, base_dir: str, name: str, spec: TableSpec) -> DataFrame:
    """Stored rows with their write order (they predate every message)."""
    return load_stored_rows(spark, path_of(base_dir, name), spec)


def erase_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(ERASE_SCHEMA).parquet(path_of(base_dir, ERASE_REQUESTS))


def save_new_table(spark: SparkSession, rows: DataFrame, spec: TableSpec, purpose: str) -> DataFrame:
    """Write ``rows`` as a new table under the work folder and read it back."""
    table = SnapshotTable(spark, files.new_run_dir(spark, purpose), spec)
    table.commit(rows, note=purpose)
    return table.rows()


def quarantine(spark: SparkSession, decoded: DataFrame, purpose: str, strict: bool = False) -> DataFrame:
    """Write the rejected rows of ``decoded`` to a fresh quarantine folder; return them as written.

    With ``strict`` the first rejected row fails the run instead, and nothing
    is written.
    """
    if strict:
        dec.accepted(dec.fail_on_reject(decoded)).write.format("noop").mode("overwrite").save()
        return spark.createDataFrame([], dec.reject_rows(decoded).schema)
    target = files.new_run_dir(spark, purpose)
    dec.reject_rows(decoded).distinct().write.parquet(target)
    return spark.read.parquet(target)


def keep_encodable(spark: SparkSession, encoded: DataFrame, purpose: str, rejects: str | None = None) -> DataFrame:
    """The rows that can be messages; the others are written, with the reason, to the folder ``rejects``.

    Without ``rejects``, a fresh folder is used.
    """
    target = rejects or files.new_run_dir(spark, purpose)
    dec.rejected(encoded).drop("value").write.parquet(target)
    return encodable(encoded)


def visible(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The table's public columns: data columns and ``write_ts``."""
    return df.select(*spec.columns, WRITE_TS)


# --- DuckDB expected-result fragments --------------------------------------
# Decoding written out in DuckDB's SQL, used by the expected-result queries of the
# jobs below: split at commas after trailing commas, fields by position,
# strict number patterns.

INT_RE = "[+-]?[0-9]+"
# DuckDB reads no hexadecimal floating-point numbers, so these expected results leave them out.
FLOAT_RE = r"[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)"


def sql_fields(value: str = "value") -> str:
    split = f"string_split(regexp_replace({value}, ',+$', ''), ',')"
    return f"CASE WHEN regexp_full_match({value}, ',+') THEN []::VARCHAR[] ELSE {split} END"


def sql_int(f: str, ty: str) -> str:
    return f"CASE WHEN regexp_full_match({f}, '{INT_RE}') THEN TRY_CAST({f} AS {ty}) END"


def sql_float(f: str, ty: str) -> str:
    text = rf"regexp_replace({f}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    number = f"TRY_CAST(regexp_replace({text}, '([0-9.])[fFdD]$', '\\1') AS {ty})"
    return (
        f"CASE WHEN regexp_full_match({text}, '{FLOAT_RE}') THEN "
        f"(CASE WHEN isnan({number}) THEN 'NaN'::{ty} ELSE {number} END) END"
    )


def sql_bool(f: str) -> str:
    return f"CASE lower({f}) WHEN 'true' THEN true WHEN 'false' THEN false END"


DISTINCT_VISITS_SQL = "(SELECT DISTINCT * FROM visit_messages)"
DISTINCT_STOCK_SQL = "(SELECT DISTINCT * FROM stock_messages)"

DECODED_VISITS_SQL = f"""
(SELECT msg_partition, msg_offset, msg_ts, value,
        {sql_int('f[1]', 'INTEGER')} AS event_id,
        {sql_int('f[2]', 'BIGINT')} AS time,
        f[3] AS site, f[4] AS ip, f[5] AS user_id,
        CASE WHEN value IS NULL THEN 'null value'
             WHEN len(f) < 5 THEN 'fewer than 5 fields'
             WHEN {sql_int('f[1]', 'INTEGER')} IS NULL THEN 'bad event_id'
             WHEN {sql_int('f[2]', 'BIGINT')} IS NULL THEN 'bad time'
             WHEN f[5] = '' THEN 'empty user_id' END AS reason
 FROM (SELECT *, {sql_fields()} AS f FROM {DISTINCT_VISITS_SQL}))
"""

DECODED_ITEMS_SQL = f"""
(SELECT msg_partition, msg_offset, msg_ts, value,
        f[1] AS item_brand_name, f[2] AS item_name,
        {sql_float('f[3]', 'FLOAT')} AS item_price,
        {sql_float('f[4]', 'DOUBLE')} AS available_units,
        {sql_bool('f[5]')} AS expired,
        {sql_int('f[6]', 'SMALLINT')} AS rack_number,
        CASE WHEN value IS NULL THEN 'null value'
             WHEN len(f) < 6 THEN 'fewer than 6 fields'
             WHEN {sql_float('f[3]', 'FLOAT')} IS NULL THEN 'bad item_price'
             WHEN {sql_float('f[4]', 'DOUBLE')} IS NULL THEN 'bad available_units'
             WHEN {sql_bool('f[5]')} IS NULL THEN 'bad expired'
             WHEN {sql_int('f[6]', 'SMALLINT')} IS NULL THEN 'bad rack_number' END AS reason
 FROM (SELECT *, {sql_fields()} AS f FROM {DISTINCT_STOCK_SQL}))
"""

ACCEPTED_VISITS_SQL = f"(SELECT * EXCLUDE (reason, value) FROM {DECODED_VISITS_SQL} WHERE reason IS NULL)"
ACCEPTED_ITEMS_SQL = f"(SELECT * EXCLUDE (reason, value) FROM {DECODED_ITEMS_SQL} WHERE reason IS NULL)"
CONFORMING_ITEMS_SQL = (
    f"(SELECT * FROM {ACCEPTED_ITEMS_SQL} "
    "WHERE item_brand_name <> '' AND strlen(item_brand_name) = length(item_brand_name))"
)


def sql_ts(instant: str) -> str:
    return f"TIMESTAMPTZ '{instant}'"


def sql_price_key(col: str = "item_price") -> str:
    """Price as a key in DuckDB: -0.0 folded into 0.0."""
    return f"(CASE WHEN {col} = 0 THEN 0.0::FLOAT ELSE {col} END)"
