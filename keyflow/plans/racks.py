"""Stock jobs on the rack table: the first record per brand, item and rack, kept for good.

The table's primary key is ``(item_brand_name, item_name, rack_number)``:
brand and item together form the partition key and the rack number is the
clustering key.  Insert-if-absent keeps a stored row even when its units
were nulled; a new key takes its message with the least write order.  The
table has no lifetime and accepts any brand text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import decode as dec
from keyflow.operators.deletes import delete_columns, delete_partition, delete_where
from keyflow.operators.encode import encode_items
from keyflow.operators.reads import bounded_clustering_rank, lookup, read
from keyflow.operators.writes import insert_if_absent, stamp_messages
from keyflow.plans import common as c
from keyflow.sources import files
from keyflow.sources.tables import empty_table
from keyflow.sources.topic import distinct_messages, read_topic_stream
from keyflow.spec import RACKS
from keyflow.streaming.ingest import (
    IngestRun,
    Quarantine,
    initial_table,
    merge_racks,
    start_ingest,
    stream_table,
    wait_if_bounded,
)

BRAND = "MIVENWYN"
# The (brand, item) pairs read, and the rack looked up.
READ_ITEM = "rug"
RANGE_ITEM = "desk"
POINT_ITEM = "desk"
POINT_RACK = 5
READ_PAIR = (BRAND, READ_ITEM)
RANGE_PAIR = (BRAND, RANGE_ITEM)
POINT_KEY = (BRAND, POINT_ITEM, POINT_RACK)
# Pairs pruned before ingestion: rows over 100 units, the whole pair, and
# the pair whose units are nulled.
PRUNE_OVER_100 = (BRAND, "rug")
DELETE_PAIR = (BRAND, "desk")
NULL_PAIR = (BRAND, "bench")

RACK_MESSAGE_COLUMNS = [
    "msg_partition", "msg_offset", "msg_ts",
    "item_brand_name", "item_name", "rack_number", "available_units", "expired", "item_price",
]
TABLE_COLUMNS = RACKS.stored_columns
_TABLE_SQL_COLUMNS = ", ".join(TABLE_COLUMNS)


def _stored(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.stored(spark, base_dir, c.RACK_STATE, RACKS)


def _pair(brand: str, item: str):
    return (F.col("item_brand_name") == brand) & (F.col("item_name") == item)


def _sql_pair(pair: tuple) -> str:
    return f"item_brand_name = '{pair[0]}' AND item_name = '{pair[1]}'"


def decode_items_reordered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded stock records in the rack table's column order (fields 0, 1, 5, 3, 4, 2)."""
    decoded = dec.decode_items(distinct_messages(c.messages(spark, base_dir, c.STOCK_TOPIC)))
    return dec.accepted(decoded).select(*RACK_MESSAGE_COLUMNS)


DECODE_ITEMS_REORDERED_SQL = f"SELECT {', '.join(RACK_MESSAGE_COLUMNS)} FROM {c.ACCEPTED_ITEMS_SQL}"


def rack_pair_items(spark: SparkSession, base_dir: str, brand: str = BRAND, item: str = READ_ITEM) -> DataFrame:
    """Rack, item name and units of every row of one brand and item."""
    return read(_stored(spark, base_dir), RACKS, ["rack_number", "item_name", "available_units"], _pair(brand, item))


RACK_PAIR_ITEMS_SQL = (
    f"SELECT rack_number, item_name, available_units FROM rack_state WHERE {_sql_pair((BRAND, READ_ITEM))}"
)


def rack_pair_first_three_at_least_20(
    spark: SparkSession, base_dir: str, brand: str = BRAND, item: str = RANGE_ITEM
) -> DataFrame:
    """The three lowest racks of one brand and item holding at least 20 units."""
    return read(
        _stored(spark, base_dir),
        RACKS,
        ["rack_number", "item_name", "available_units"],
        [_pair(brand, item), F.col("available_units") >= 20],
        limit=3,
    )


RACK_PAIR_FIRST_THREE_AT_LEAST_20_SQL = (
    f"SELECT rack_number, item_name, available_units FROM rack_state WHERE {_sql_pair((BRAND, RANGE_ITEM))} "
    "AND available_units >= 20 ORDER BY rack_number LIMIT 3"
)


def rack_point_lookup(
    spark: SparkSession, base_dir: str, brand: str = BRAND, item: str = POINT_ITEM, rack: int = POINT_RACK
) -> DataFrame:
    """Expiry flag and units of one brand, item and rack; no row if absent."""
    rows = lookup(_stored(spark, base_dir), RACKS, item_brand_name=brand, item_name=item, rack_number=rack)
    return rows.select("expired", "available_units")


RACK_POINT_LOOKUP_SQL = (
    f"SELECT expired, available_units FROM rack_state WHERE {_sql_pair((BRAND, POINT_ITEM))} "
    f"AND rack_number = {POINT_RACK}"
)


def racks_job_reports(
    spark: SparkSession,
    base_dir: str,
    read_pair: tuple[str, str] = READ_PAIR,
    range_pair: tuple[str, str] = RANGE_PAIR,
    point_key: tuple[str, str, int] = POINT_KEY,
) -> DataFrame:
    """The three reads that the rack job reports before it changes anything, as one table.

    Each row names its read and its place in rack order there.
    """
    stored = _stored(spark, base_dir)
    units, flag = F.col("available_units"), F.lit(None).cast("boolean").alias("expired")
    pair = bounded_clustering_rank(stored.where(_pair(*read_pair)), RACKS)
    first_three = bounded_clustering_rank(stored.where(_pair(*range_pair) & (units >= 20)), RACKS).where("rank <= 3")
    point = lookup(stored, RACKS, **dict(zip(RACKS.primary_key, point_key)))
    return (
        pair.select(F.lit("rack_pair_items").alias("read"), "rank", "item_name", units, flag)
        .unionByName(first_three.select(
            F.lit("rack_pair_first_three_at_least_20").alias("read"), "rank", "item_name", units, flag
        ))
        .unionByName(point.select(
            F.lit("rack_point_lookup").alias("read"), F.lit(1).alias("rank"),
            F.lit(None).cast("string").alias("item_name"), units, "expired",
        ))
    )


RACKS_JOB_REPORTS_SQL = f"""
SELECT 'rack_pair_items' AS read, CAST(row_number() OVER (ORDER BY rack_number) AS INTEGER) AS rank,
       item_name, available_units, NULL::BOOLEAN AS expired
FROM rack_state WHERE {_sql_pair(READ_PAIR)}
UNION ALL
SELECT 'rack_pair_first_three_at_least_20', CAST(row_number() OVER (ORDER BY rack_number) AS INTEGER) AS rank,
       item_name, available_units, NULL
FROM rack_state WHERE {_sql_pair(RANGE_PAIR)} AND available_units >= 20 QUALIFY rank <= 3
UNION ALL
SELECT 'rack_point_lookup', 1, NULL, available_units, expired
FROM rack_state WHERE {_sql_pair(POINT_KEY)} AND rack_number = {POINT_RACK}
"""


def stale_racks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rack rows whose newest stock message says something else.

    The first write wins, so a rack keeps its first record; this lists what that
    rule has left behind.  A stored null differs from every value.
    """
    fields = {"available_units": "units", "expired": "expired", "item_price": "price"}
    newest = F.max(F.struct("msg_ts", "msg_partition", "msg_offset", *fields)).alias("_newest")
    messages = dec.accepted(dec.decode_items(c.messages(spark, base_dir, c.STOCK_TOPIC)))
    joined = _stored(spark, base_dir).join(
        messages.groupBy(*RACKS.primary_key).agg(newest), list(RACKS.primary_key)
    )
    same = F.lit(True)
    for name in fields:
        same = same & F.coalesce(F.col(name) == F.col(f"_newest.{name}"), F.lit(False))
    pairs = [
        F.col(source).alias(f"{side}_{short}")
        for name, short in fields.items()
        for side, source in (("stored", name), ("newest", f"_newest.{name}"))
    ]
    return joined.where(~same).select(*RACKS.primary_key, *pairs, F.col("_newest.msg_ts").alias("newest_ts"))


STALE_RACKS_SQL = f"""
SELECT s.item_brand_name, s.item_name, s.rack_number, s.available_units AS stored_units,
       m.available_units AS newest_units, s.expired AS stored_expired, m.expired AS newest_expired,
       s.item_price AS stored_price, m.item_price AS newest_price, m.msg_ts AS newest_ts
FROM rack_state s JOIN (
  SELECT * FROM {c.ACCEPTED_ITEMS_SQL}
  QUALIFY row_number() OVER (PARTITION BY item_brand_name, item_name, rack_number
                             ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1) m
USING (item_brand_name, item_name, rack_number)
WHERE s.available_units IS DISTINCT FROM m.available_units OR s.expired IS DISTINCT FROM m.expired
   OR s.item_price IS DISTINCT FROM m.item_price
"""


def racks_clustering_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rack row numbered by rack order within its brand and item.

    A ``smallint`` rack number bounds each (brand, item) partition to
    65,536 rows, so a plain window suffices.
    """
    ranked = bounded_clustering_rank(_stored(spark, base_dir), RACKS)
    return ranked.select("item_brand_name", "item_name", "rack_number", "available_units", "rank")


RACKS_CLUSTERING_RANK_SQL = """
SELECT item_brand_name, item_name, rack_number, available_units,
       CAST(row_number() OVER (PARTITION BY item_brand_name, item_name ORDER BY rack_number) AS INTEGER) AS rank
FROM rack_state
"""


def delete_rack_pair_over_100(
    spark: SparkSession, base_dir: str, pair: tuple[str, str] = PRUNE_OVER_100
) -> DataFrame:
    """Delete one brand and item's rows with more than 100 units; writes the new table."""
    kept = delete_where(_stored(spark, base_dir), _pair(*pair) & (F.col("available_units") > 100))
    return c.save_new_table(spark, kept, RACKS, "delete-rack-pair-over-100")


DELETE_RACK_PAIR_OVER_100_SQL = (
    f"SELECT {_TABLE_SQL_COLUMNS} FROM rack_state "
    f"WHERE NOT coalesce({_sql_pair(PRUNE_OVER_100)} AND available_units > 100, false)"
)


def delete_rack_pair(spark: SparkSession, base_dir: str, pair: tuple[str, str] = DELETE_PAIR) -> DataFrame:
    """Delete a whole composite partition; writes the new table."""
    kept = delete_partition(_stored(spark, base_dir), RACKS, item_brand_name=pair[0], item_name=pair[1])
    return c.save_new_table(spark, kept, RACKS, "delete-rack-pair")


def _sql_without_pair(pair: tuple[str, str]) -> str:
    return f"(SELECT * FROM rack_state WHERE NOT coalesce({_sql_pair(pair)}, false))"


DELETE_RACK_PAIR_SQL = f"SELECT {_TABLE_SQL_COLUMNS} FROM {_sql_without_pair(DELETE_PAIR)}"


def null_rack_pair_units(spark: SparkSession, base_dir: str, pair: tuple[str, str] = NULL_PAIR) -> DataFrame:
    """Null the units of every row of one brand and item; rows stay; writes the new table."""
    nulled = delete_columns(_stored(spark, base_dir), RACKS, _pair(*pair), ["available_units"])
    return c.save_new_table(spark, nulled, RACKS, "null-rack-pair-units")


def _sql_nulled_pair(pair: tuple[str, str], source: str = "rack_state") -> str:
    return (
        "(SELECT item_brand_name, item_name, rack_number, "
        f"CASE WHEN coalesce({_sql_pair(pair)}, false) THEN NULL ELSE available_units END AS available_units, "
        f"expired, item_price, write_ts FROM {source})"
    )


NULL_RACK_PAIR_UNITS_SQL = f"SELECT * FROM {_sql_nulled_pair(NULL_PAIR)}"


def encode_racks(spark: SparkSession, base_dir: str, rejects: str | None = None) -> DataFrame:
    """Stored rack rows as stock-topic messages keyed by brand, in the topic's field order.

    Rows with nulls or commas go to the folder ``rejects``.
    """
    encoded = encode_items(_stored(spark, base_dir), carry=("item_brand_name", "item_name", "rack_number"))
    return c.keep_encodable(spark, encoded, "unencodable-racks", rejects)


ENCODE_RACKS_SQL = (
    "SELECT item_brand_name, item_name, rack_number, item_brand_name AS key, "
    "concat_ws(',', item_brand_name, item_name, CAST(item_price AS VARCHAR), CAST(available_units AS VARCHAR), "
    "CAST(expired AS VARCHAR), CAST(rack_number AS VARCHAR)) AS value FROM rack_state "
    "WHERE item_brand_name IS NOT NULL AND item_name IS NOT NULL AND item_price IS NOT NULL "
    "AND available_units IS NOT NULL AND expired IS NOT NULL AND rack_number IS NOT NULL "
    "AND NOT contains(item_brand_name, ',') AND NOT contains(item_name, ',')"
)


def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    # Copies of a redelivered message are equal rows and fold in the merge.
    decoded = dec.decode_items(c.messages(spark, base_dir, c.STOCK_TOPIC))
    return stamp_messages(dec.accepted(decoded), RACKS)


def insert_racks_if_absent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add each new key's first message to the stored rack rows; stored keys are kept."""
    return c.visible(insert_if_absent(_stored(spark, base_dir), _changes(spark, base_dir), RACKS), RACKS)


def _sql_insert(stored_sql: str) -> str:
    return f"""
SELECT item_brand_name, item_name, rack_number, available_units, expired, item_price, write_ts FROM (
  SELECT item_brand_name, item_name, rack_number, available_units, expired, item_price, msg_ts AS write_ts,
         1 AS tier, msg_ts AS ts, msg_partition, msg_offset FROM {c.ACCEPTED_ITEMS_SQL}
  UNION ALL
  SELECT item_brand_name, item_name, rack_number, available_units, expired, item_price, write_ts,
         0, write_ts, NULL, NULL FROM {stored_sql})
QUALIFY row_number() OVER (PARTITION BY item_brand_name, item_name, rack_number
                           ORDER BY tier, ts, msg_partition, msg_offset) = 1
"""


INSERT_RACKS_IF_ABSENT_SQL = _sql_insert("rack_state")


def delete_then_reinsert_racks(spark: SparkSession, base_dir: str, pair: tuple[str, str] = DELETE_PAIR) -> DataFrame:
    """Delete a brand and item, then ingest the whole feed first-write-wins; deleted keys may return."""
    kept = delete_partition(_stored(spark, base_dir), RACKS, item_brand_name=pair[0], item_name=pair[1])
    return c.visible(insert_if_absent(kept, _changes(spark, base_dir), RACKS), RACKS)


DELETE_THEN_REINSERT_RACKS_SQL = _sql_insert(_sql_without_pair(DELETE_PAIR))


def column_delete_then_insert_racks(
    spark: SparkSession, base_dir: str, pair: tuple[str, str] = NULL_PAIR
) -> DataFrame:
    """Null a brand and item's units, then ingest first-write-wins; nulled rows still block."""
    nulled = delete_columns(_stored(spark, base_dir), RACKS, _pair(*pair), ["available_units"])
    return c.visible(insert_if_absent(nulled, _changes(spark, base_dir), RACKS), RACKS)


COLUMN_DELETE_THEN_INSERT_RACKS_SQL = _sql_insert(_sql_nulled_pair(NULL_PAIR))


def rebuild_racks_from_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill the rack table from the whole stock topic, with no stored rows."""
    empty = empty_table(spark, RACKS)
    return c.visible(insert_if_absent(empty, _changes(spark, base_dir), RACKS), RACKS)


REBUILD_RACKS_FROM_TOPIC_SQL = _sql_insert("(SELECT * FROM rack_state WHERE false)")


def stream_racks_insert(
    spark: SparkSession,
    base_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Stream the stock topic into the rack table, starting from the stored rows.

    Call again with the same ``run_dir`` to resume.
    """
    run = run_dir or files.new_run_dir(spark, "stream-racks")
    trigger = trigger or {"availableNow": True}
    table = initial_table(spark, f"{run}/table", RACKS, c.path_of(base_dir, c.RACK_STATE))
    stream = read_topic_stream(spark, c.path_of(base_dir, c.STOCK_TOPIC), max_files_per_trigger=max_files_per_trigger)
    query = start_ingest(
        stream, table, f"{run}/checkpoint", Quarantine(f"{run}/quarantine"),
        trigger, preview=False,
    )
    wait_if_bounded(query, trigger)
    return table.rows()


STREAM_RACKS_INSERT_SQL = INSERT_RACKS_IF_ABSENT_SQL


def run_racks_job(
    spark: SparkSession,
    stored_rows: DataFrame,
    stream: DataFrame,
    run_dir: str,
    trigger: dict | None = None,
    strict: bool = False,
    read_pair: tuple[str, str] = READ_PAIR,
    range_pair: tuple[str, str] = RANGE_PAIR,
    point_key: tuple[str, str, int] = POINT_KEY,
    prune_pair: tuple[str, str] = PRUNE_OVER_100,
    delete_pair: tuple[str, str] = DELETE_PAIR,
    null_pair: tuple[str, str] = NULL_PAIR,
) -> IngestRun:
    """The whole rack job; a rerun with the same ``run_dir`` resumes.

    Before ingestion it reports all racks of ``read_pair``, the first three of
    ``range_pair`` with at least 20 units and the row of ``point_key`` (under
    ``run_dir/reports``), deletes the over-100 rows of ``prune_pair``, deletes
    ``delete_pair`` whole and nulls the units of ``null_pair``.  Then it takes
    in ``stream``, any stream of topic messages, first write wins.
    """
    table = stream_table(spark, f"{run_dir}/table", RACKS)
    if table.latest() is None:
        reports = {
            "rack_pair_items": read(
                stored_rows, RACKS, ["rack_number", "item_name", "available_units"], _pair(*read_pair)
            ),
            "rack_pair_first_three_at_least_20": read(
                stored_rows, RACKS, ["rack_number", "item_name", "available_units"],
                [_pair(*range_pair), F.col("available_units") >= 20], limit=3,
            ),
            "rack_point_lookup": lookup(
                stored_rows, RACKS, **dict(zip(RACKS.primary_key, point_key))
            ).select("expired", "available_units"),
        }
        for name, report in reports.items():
            report.write.mode("overwrite").parquet(f"{run_dir}/reports/{name}")
        pruned = delete_where(stored_rows, _pair(*prune_pair) & (F.col("available_units") > 100))
        pruned = delete_partition(pruned, RACKS, item_brand_name=delete_pair[0], item_name=delete_pair[1])
        pruned = delete_columns(pruned, RACKS, _pair(*null_pair), ["available_units"])
        table.commit(pruned, note="before ingestion")
    trigger = trigger or {"availableNow": True}
    query = start_ingest(
        stream, table, f"{run_dir}/checkpoint", Quarantine(f"{run_dir}/quarantine", strict=strict),
        trigger, preview=True, merge=merge_racks,
    )
    wait_if_bounded(query, trigger)
    return IngestRun(table, query)


def racks_job(spark: SparkSession, base_dir: str, **keys) -> DataFrame:
    """Run the rack job over the stored table and the whole topic; return the table.

    ``keys`` are the pairs and the key that :func:`run_racks_job` takes.
    """
    run = files.new_run_dir(spark, "racks-job")
    job = run_racks_job(spark, _stored(spark, base_dir), read_topic_stream(spark, c.path_of(base_dir, c.STOCK_TOPIC)), run, **keys)
    return job.table.rows()


_JOB_PRUNED_SQL = _sql_nulled_pair(
    NULL_PAIR,
    f"(SELECT * FROM rack_state WHERE NOT coalesce({_sql_pair(PRUNE_OVER_100)} AND available_units > 100, false) "
    f"AND NOT coalesce({_sql_pair(DELETE_PAIR)}, false))",
)
RACKS_JOB_SQL = _sql_insert(_JOB_PRUNED_SQL)
