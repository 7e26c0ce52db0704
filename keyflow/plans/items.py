"""Stock jobs on the item-and-price table: last write wins under a one-hour lifetime.

The table's primary key is ``(item_brand_name, item_name, item_price)``
with the brand as partition key and name then price as clustering key.  A
row lives while ``write_ts + 3600 s > as_of``; a rewrite restarts its
lifetime and a column delete does not.  Reads and deletes see live rows
only, and a predicate that is null for a row never matches it.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.operators import decode as dec
from keyflow.operators.deletes import delete_columns, delete_where
from keyflow.operators.encode import encode_items
from keyflow.operators.ranking import neighbours
from keyflow.operators.reads import clustering_rank, first_n_per_partition, lookup, read
from keyflow.operators.writes import conform, expire, stamp_messages, upsert
from keyflow.plans import common as c
from keyflow.sources import files
from keyflow.sources.tables import empty_table, normalize_keys
from keyflow.sources.topic import distinct_messages, publish, read_topic, read_topic_stream
from keyflow.spec import ITEMS
from keyflow.streaming.ingest import (
    CLOCK,
    IngestRun,
    Quarantine,
    initial_table,
    merge_items,
    start_ingest,
    stream_table,
    wait_if_bounded,
)

# The instant the stored table is read at: the start of the feed's week.
STATE_AS_OF = "2026-03-02T00:00:00+00:00"
# Cut-off for merged tables: half an hour into the feed, so the stored rows
# written in the last half hour before it are still alive beside the new ones.
INGEST_AS_OF = "2026-03-02T00:30:00+00:00"
# Cut-off for the backfill from the topic alone: the middle of the week.
REBUILD_AS_OF = "2026-03-05T12:00:00+00:00"

# Brand read and pruned of rows over 100 units, brand deleted whole, and
# brand whose expired goods lose their units.
BRAND = "MIVENWYN"
DELETE_BRAND = "MESSELOST00000M"
NULL_BRAND = "MISELTIS000006"
# Full primary key of one stored row, the price given as a number.
LOOKUP_NAME = "rug"
LOOKUP_PRICE = 5.1
# Per-brand read: the first rows with at most this many units.
FIRST_N = 3
FIRST_N_MAX_UNITS = 250.0
# Range read over all brands: lo < units <= hi.
UNITS_LO = 100.0
UNITS_HI = 200.0

ITEM_MESSAGE_COLUMNS = [
    "msg_partition", "msg_offset", "msg_ts",
    "item_brand_name", "item_name", "item_price", "available_units", "expired", "rack_number",
]
TABLE_COLUMNS = ITEMS.stored_columns
_TABLE_SQL_COLUMNS = ", ".join(TABLE_COLUMNS)


def _stored(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.stored(spark, base_dir, c.STOCK_STATE, ITEMS)


def _live(spark: SparkSession, base_dir: str, as_of: str = STATE_AS_OF) -> DataFrame:
    return expire(_stored(spark, base_dir), ITEMS, as_of)


def _sql_live(table: str = "stock_state", as_of: str = STATE_AS_OF) -> str:
    return f"(SELECT * FROM {table} WHERE write_ts + INTERVAL 3600 SECOND > {c.sql_ts(as_of)})"


def _decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    return dec.decode_items(distinct_messages(c.messages(spark, base_dir, c.STOCK_TOPIC)), keep=("value",))


def decode_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed stock records of the distinct messages that decode cleanly."""
    return dec.accepted(_decoded(spark, base_dir)).select(*ITEM_MESSAGE_COLUMNS)


DECODE_ITEMS_SQL = f"SELECT {', '.join(ITEM_MESSAGE_COLUMNS)} FROM {c.ACCEPTED_ITEMS_SQL}"


def item_rejects(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Distinct stock messages that do not decode, as written to the quarantine folder.

    With ``strict`` the first reject fails the run instead.
    """
    decoded = dec.decode_items(c.messages(spark, base_dir, c.STOCK_TOPIC), keep=("value",))
    return c.quarantine(spark, decoded, "quarantine-items", strict)


ITEM_REJECTS_SQL = (
    f"SELECT msg_partition, msg_offset, msg_ts, value, reason FROM {c.DECODED_ITEMS_SQL} WHERE reason IS NOT NULL"
)


def conform_itemdata_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded stock records the lifetime table accepts: a non-empty, ASCII-only brand.

    Records refused by the table's rules are written to a quarantine folder.
    """
    decoded = dec.accepted(_decoded(spark, base_dir)).withColumn(dec.REASON, F.lit(None).cast("string"))
    checked = conform(decoded, ITEMS)
    c.quarantine(spark, checked, "quarantine-itemdata")
    return dec.accepted(checked).select(*ITEM_MESSAGE_COLUMNS)


CONFORM_ITEMDATA_ROWS_SQL = f"SELECT {', '.join(ITEM_MESSAGE_COLUMNS)} FROM {c.CONFORMING_ITEMS_SQL}"


def live_itemdata(spark: SparkSession, base_dir: str, as_of: str = STATE_AS_OF) -> DataFrame:
    """Stored rows alive at ``as_of``; a row exactly one hour old is gone."""
    return c.visible(_live(spark, base_dir, as_of), ITEMS)


LIVE_ITEMDATA_SQL = f"SELECT {_TABLE_SQL_COLUMNS} FROM {_sql_live()}"


def brand_items(spark: SparkSession, base_dir: str, brand: str = BRAND, as_of: str = STATE_AS_OF) -> DataFrame:
    """Item name and units of every live row of one brand."""
    return read(_live(spark, base_dir, as_of), ITEMS, ["item_name", "available_units"], F.col("item_brand_name") == brand)


BRAND_ITEMS_SQL = f"SELECT item_name, available_units FROM {_sql_live()} WHERE item_brand_name = '{BRAND}'"


def brand_items_over_100(spark: SparkSession, base_dir: str, brand: str = BRAND, as_of: str = STATE_AS_OF) -> DataFrame:
    """Live rows of one brand with more than 100 units."""
    return read(
        _live(spark, base_dir, as_of),
        ITEMS,
        ["item_name", "available_units"],
        [F.col("item_brand_name") == brand, F.col("available_units") > 100],
    )


BRAND_ITEMS_OVER_100_SQL = BRAND_ITEMS_SQL + " AND available_units > 100"


def brand_first_two_at_most_80(
    spark: SparkSession, base_dir: str, brand: str = BRAND, as_of: str = STATE_AS_OF
) -> DataFrame:
    """The first two live rows of one brand in clustering order with at most 80 units."""
    return read(
        _live(spark, base_dir, as_of),
        ITEMS,
        ["item_name", "available_units"],
        [F.col("item_brand_name") == brand, F.col("available_units") <= 80],
        limit=2,
        rank="rank",
    )


BRAND_FIRST_TWO_AT_MOST_80_SQL = f"""
SELECT item_name, available_units, CAST(row_number() OVER (ORDER BY item_name, item_price) AS INTEGER) AS rank
FROM {_sql_live()} WHERE item_brand_name = '{BRAND}' AND available_units <= 80
QUALIFY rank <= 2
"""


def itemdata_key_lookup(
    spark: SparkSession,
    base_dir: str,
    brand: str = BRAND,
    name: str = LOOKUP_NAME,
    price: float = LOOKUP_PRICE,
    as_of: str = STATE_AS_OF,
) -> DataFrame:
    """The live row with a full primary key; the price is rounded to 32 bits first."""
    rows = lookup(_live(spark, base_dir, as_of), ITEMS, item_brand_name=brand, item_name=name, item_price=price)
    return c.visible(rows, ITEMS)


ITEMDATA_KEY_LOOKUP_SQL = (
    f"SELECT {_TABLE_SQL_COLUMNS} FROM {_sql_live()} WHERE item_brand_name = '{BRAND}' "
    f"AND item_name = '{LOOKUP_NAME}' AND item_price = CAST({LOOKUP_PRICE} AS FLOAT)"
)


def itemdata_clustering_rank(spark: SparkSession, base_dir: str, as_of: str = STATE_AS_OF) -> DataFrame:
    """Every live row numbered by its clustering order within its brand."""
    ranked = clustering_rank(_live(spark, base_dir, as_of), ITEMS)
    return ranked.select("item_brand_name", "item_name", "item_price", "available_units", "rank")


ITEMDATA_CLUSTERING_RANK_SQL = f"""
SELECT item_brand_name, item_name, item_price, available_units,
       CAST(row_number() OVER (PARTITION BY item_brand_name ORDER BY item_name, item_price) AS INTEGER) AS rank
FROM {_sql_live()}
"""


def first_n_per_brand(
    spark: SparkSession, base_dir: str, n: int = FIRST_N, max_units: float = FIRST_N_MAX_UNITS, as_of: str = STATE_AS_OF
) -> DataFrame:
    """For every brand, its first ``n`` live rows in clustering order with units at most ``max_units``."""
    ranked = first_n_per_partition(_live(spark, base_dir, as_of), ITEMS, n, F.col("available_units") <= max_units)
    return ranked.select("item_brand_name", "item_name", "item_price", "available_units", "rank")


FIRST_N_PER_BRAND_SQL = f"""
SELECT item_brand_name, item_name, item_price, available_units,
       CAST(row_number() OVER (PARTITION BY item_brand_name ORDER BY item_name, item_price) AS INTEGER) AS rank
FROM {_sql_live()} WHERE available_units <= {FIRST_N_MAX_UNITS}
QUALIFY rank <= {FIRST_N}
"""


def stock_units_between(
    spark: SparkSession, base_dir: str, lo: float = UNITS_LO, hi: float = UNITS_HI, as_of: str = STATE_AS_OF
) -> DataFrame:
    """Whole live rows of any brand with ``lo < units <= hi``; NaN never matches."""
    units = F.col("available_units")
    rows = read(_live(spark, base_dir, as_of), ITEMS, where=[(units > lo) & (units <= hi) & ~F.isnan(units)])
    return c.visible(rows, ITEMS)


STOCK_UNITS_BETWEEN_SQL = (
    f"SELECT {_TABLE_SQL_COLUMNS} FROM {_sql_live()} "
    f"WHERE available_units > {UNITS_LO} AND available_units <= {UNITS_HI} AND NOT isnan(available_units)"
)


def items_job_reports(
    spark: SparkSession, base_dir: str, brand: str = BRAND, as_of: str = STATE_AS_OF
) -> DataFrame:
    """The three reads that the stock job reports before it changes anything, as one table.

    Each row names its read and its place in clustering order there.
    """
    rows = _live(spark, base_dir, as_of).where(F.col("item_brand_name") == brand)
    reads = {
        "brand_items": clustering_rank(rows, ITEMS),
        "brand_items_over_100": clustering_rank(rows.where("available_units > 100"), ITEMS),
        "brand_first_two_at_most_80": first_n_per_partition(rows, ITEMS, 2, "available_units <= 80"),
    }
    named = [r.select(F.lit(n).alias("read"), "rank", "item_name", "available_units") for n, r in reads.items()]
    return reduce(DataFrame.unionByName, named)


def _sql_ranked_read(name: str, condition: str, limit: str = "") -> str:
    return (
        f"SELECT '{name}' AS read, CAST(row_number() OVER (ORDER BY item_name, item_price) AS INTEGER) AS rank, "
        f"item_name, available_units FROM {_sql_live()} WHERE item_brand_name = '{BRAND}' AND {condition} {limit}"
    )


ITEMS_JOB_REPORTS_SQL = " UNION ALL ".join([
    _sql_ranked_read("brand_items", "true"),
    _sql_ranked_read("brand_items_over_100", "available_units > 100"),
    _sql_ranked_read("brand_first_two_at_most_80", "available_units <= 80", "QUALIFY rank <= 2"),
])


def expired_goods(spark: SparkSession, base_dir: str, as_of: str = STATE_AS_OF) -> DataFrame:
    """Whole live rows of any brand flagged as expired goods."""
    return c.visible(read(_live(spark, base_dir, as_of), ITEMS, where=F.col("expired")), ITEMS)


EXPIRED_GOODS_SQL = f"SELECT {_TABLE_SQL_COLUMNS} FROM {_sql_live()} WHERE expired"


def _over_100(brand: str):
    return (F.col("item_brand_name") == brand) & (F.col("available_units") > 100)


def _expired_of(brand: str):
    return (F.col("item_brand_name") == brand) & F.col("expired")


def delete_brand_over_100(
    spark: SparkSession, base_dir: str, brand: str = BRAND, as_of: str = STATE_AS_OF
) -> DataFrame:
    """Delete one brand's live rows with more than 100 units; writes the new table."""
    kept = delete_where(_live(spark, base_dir, as_of), _over_100(brand))
    return c.save_new_table(spark, kept, ITEMS, "delete-brand-over-100")


DELETE_BRAND_OVER_100_SQL = (
    f"SELECT {_TABLE_SQL_COLUMNS} FROM {_sql_live()} "
    f"WHERE NOT coalesce(item_brand_name = '{BRAND}' AND available_units > 100, false)"
)


def delete_brand_partition(
    spark: SparkSession, base_dir: str, brand: str = DELETE_BRAND, as_of: str = STATE_AS_OF
) -> DataFrame:
    """Delete every row of one brand; writes the new table."""
    kept = delete_where(_live(spark, base_dir, as_of), F.col("item_brand_name") == brand)
    return c.save_new_table(spark, kept, ITEMS, "delete-brand-partition")


DELETE_BRAND_PARTITION_SQL = (
    f"SELECT {_TABLE_SQL_COLUMNS} FROM {_sql_live()} WHERE item_brand_name IS DISTINCT FROM '{DELETE_BRAND}'"
)


def null_units_expired_brand(
    spark: SparkSession, base_dir: str, brand: str = NULL_BRAND, as_of: str = STATE_AS_OF
) -> DataFrame:
    """Null the units of one brand's expired goods; rows and write times stay."""
    nulled = delete_columns(_live(spark, base_dir, as_of), ITEMS, _expired_of(brand), ["available_units"])
    return c.save_new_table(spark, nulled, ITEMS, "null-units-expired-brand")


def _sql_null_units(brand: str, source: str) -> str:
    return (
        "SELECT item_brand_name, item_name, item_price, "
        f"CASE WHEN coalesce(item_brand_name = '{brand}' AND expired, false) THEN NULL ELSE available_units END "
        f"AS available_units, expired, rack_number, write_ts FROM {source}"
    )


NULL_UNITS_EXPIRED_BRAND_SQL = _sql_null_units(NULL_BRAND, _sql_live())


def column_delete_then_range_delete(
    spark: SparkSession, base_dir: str, brand: str = BRAND, as_of: str = STATE_AS_OF
) -> DataFrame:
    """Null a brand's expired units, then delete its rows over 100 units; nulled rows survive."""
    nulled = delete_columns(_live(spark, base_dir, as_of), ITEMS, _expired_of(brand), ["available_units"])
    kept = delete_where(nulled, _over_100(brand))
    return c.save_new_table(spark, kept, ITEMS, "column-then-range-delete")


COLUMN_DELETE_THEN_RANGE_DELETE_SQL = (
    f"SELECT * FROM ({_sql_null_units(BRAND, _sql_live())}) "
    f"WHERE NOT coalesce(item_brand_name = '{BRAND}' AND available_units > 100, false)"
)

_ITEM_ENCODABLE = (
    "item_brand_name IS NOT NULL AND item_name IS NOT NULL AND item_price IS NOT NULL "
    "AND available_units IS NOT NULL AND expired IS NOT NULL AND rack_number IS NOT NULL "
    "AND NOT contains(item_brand_name, ',') AND NOT contains(item_name, ',')"
)


def _sql_item_value(prefix: str = "") -> str:
    p = prefix
    return (
        f"concat_ws(',', {p}item_brand_name, {p}item_name, CAST({p}item_price AS VARCHAR), "
        f"CAST({p}available_units AS VARCHAR), CAST({p}expired AS VARCHAR), CAST({p}rack_number AS VARCHAR))"
    )


def encode_items_query(spark: SparkSession, base_dir: str, rejects: str | None = None) -> DataFrame:
    """Stored stock rows as topic messages keyed by brand; rows with nulls or commas go to the folder ``rejects``."""
    encoded = encode_items(_stored(spark, base_dir), carry=("item_brand_name", "item_name", "item_price"))
    return c.keep_encodable(spark, encoded, "unencodable-items", rejects)


ENCODE_ITEMS_SQL = (
    f"SELECT item_brand_name, item_name, item_price, item_brand_name AS key, {_sql_item_value()} AS value "
    f"FROM stock_state WHERE {_ITEM_ENCODABLE}"
)


def publish_items(spark: SparkSession, base_dir: str, rejects: str | None = None) -> DataFrame:
    """Publish the encodable stored stock rows to a fresh landing folder; return what landed."""
    landing = files.new_run_dir(spark, "stock-topic")
    publish(encode_items_query(spark, base_dir, rejects), landing)
    return read_topic(spark, landing).select(F.col("msg_key").alias("key"), "value")


PUBLISH_ITEMS_SQL = "SELECT key, value FROM (" + ENCODE_ITEMS_SQL + ")"


def item_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored stock row: does decoding its encoded value give the same six fields?"""
    fields = [name for name, _ in dec.ITEM_LAYOUT]
    encoded = encode_items(_stored(spark, base_dir), carry=tuple(fields))
    back = dec.decode_items(
        encoded.select(
            *[F.col(f).alias(f"_row_{f}") for f in fields],
            F.lit(0).alias("msg_partition"), F.lit(0).cast("bigint").alias("msg_offset"),
            F.lit(None).cast("timestamp").alias("msg_ts"), "value",
        ),
        keep=tuple(f"_row_{f}" for f in fields),
    )
    same = F.col(dec.REASON).isNull()
    for f in fields:
        same = same & F.col(f).eqNullSafe(F.col(f"_row_{f}"))
    return back.select(
        *[F.col(f"_row_{f}").alias(f) for f in ("item_brand_name", "item_name", "item_price")],
        F.coalesce(same, F.lit(False)).alias("ok"),
    )


ITEM_ROUND_TRIP_SQL = (
    f"SELECT item_brand_name, item_name, item_price, coalesce({_ITEM_ENCODABLE}, false) AS ok FROM stock_state"
)


def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    # Copies of a redelivered message are equal rows and fold in the merge.
    decoded = conform(dec.decode_items(c.messages(spark, base_dir, c.STOCK_TOPIC)), ITEMS)
    return stamp_messages(dec.accepted(decoded), ITEMS)


def upsert_itemdata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge conforming stock messages into all stored rows, last write wins, no lifetime."""
    return c.visible(upsert(_stored(spark, base_dir), _changes(spark, base_dir), ITEMS), ITEMS)


def _sql_upsert(stored_sql: str) -> str:
    return f"""
SELECT item_brand_name, item_name, {c.sql_price_key()} AS item_price, available_units, expired, rack_number, write_ts
FROM (
  SELECT item_brand_name, item_name, item_price, available_units, expired, rack_number, msg_ts AS write_ts,
         1 AS tier, msg_ts AS ts, msg_partition, msg_offset FROM {c.CONFORMING_ITEMS_SQL}
  UNION ALL
  SELECT item_brand_name, item_name, item_price, available_units, expired, rack_number, write_ts,
         0, write_ts, NULL, NULL FROM {stored_sql})
QUALIFY row_number() OVER (PARTITION BY item_brand_name, item_name, {c.sql_price_key()}
                           ORDER BY tier DESC, ts DESC, msg_partition DESC, msg_offset DESC) = 1
"""


UPSERT_ITEMDATA_SQL = _sql_upsert("stock_state")


def itemdata_ingest_live(spark: SparkSession, base_dir: str, as_of: str = INGEST_AS_OF) -> DataFrame:
    """Merge all stock messages last-write-wins, then keep the rows alive at ``as_of``."""
    return expire(upsert_itemdata(spark, base_dir), ITEMS, as_of)


ITEMDATA_INGEST_LIVE_SQL = (
    f"SELECT * FROM ({UPSERT_ITEMDATA_SQL}) WHERE write_ts + INTERVAL 3600 SECOND > {c.sql_ts(INGEST_AS_OF)}"
)


def itemdata_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every row with the span in which it was current.

    A version ends with the next one of its key or, at the latest, with its
    lifetime.  The next one therefore matters only within that time, so messages
    are put in order per key and stretch of one lifetime, and the last of a stretch
    looks at the first of the following stretch: a key with many messages is
    spread over as many tasks as it has stretches.
    """
    key, ttl = list(ITEMS.primary_key), ITEMS.ttl_seconds
    decoded = conform(dec.decode_items(distinct_messages(c.messages(spark, base_dir, c.STOCK_TOPIC))), ITEMS)
    messages = normalize_keys(dec.accepted(decoded), ITEMS).withColumn(
        "_stretch", F.floor(F.unix_seconds("msg_ts") / ttl)
    )
    firsts = messages.groupBy(*key, "_stretch").agg(F.min("msg_ts").alias("_follows"))
    in_order = Window.partitionBy(*key, "_stretch").orderBy("msg_ts", "msg_partition", "msg_offset")
    written = (
        messages.withColumn("_next", F.lead("msg_ts").over(in_order))
        .join(firsts.withColumn("_stretch", F.col("_stretch") - 1), [*key, "_stretch"], "left")
        .withColumns({"valid_from": F.col("msg_ts"), "_next": F.coalesce("_next", "_follows")})
    )
    stored = (
        normalize_keys(_stored(spark, base_dir), ITEMS)
        .join(firsts.groupBy(*key).agg(F.min("_follows").alias("_next")), key, "left")
        .withColumnRenamed("write_ts", "valid_from")
    )
    values = [x for x in ITEMS.columns if x not in key]
    versions = written.select(*key, "valid_from", "_next", *values).unionByName(
        stored.select(*key, "valid_from", "_next", *values)
    )
    # ``least`` passes over a null: the last version lives its whole lifetime.
    ends = F.least(F.col("valid_from") + F.expr(f"INTERVAL {ttl} SECONDS"), F.col("_next"))
    spans = versions.withColumn("valid_to", ends).where("valid_to > valid_from")
    return spans.select(*key, "valid_from", "valid_to", *values)


ITEMDATA_HISTORY_SQL = f"""
SELECT item_brand_name, item_name, item_price, valid_from,
       least(valid_from + INTERVAL 3600 SECOND, coalesce(follows, valid_from + INTERVAL 3600 SECOND)) AS valid_to,
       available_units, expired, rack_number
FROM (SELECT *, lead(valid_from) OVER (PARTITION BY item_brand_name, item_name, item_price
                                       ORDER BY tier, valid_from, msg_partition, msg_offset) AS follows
      FROM (SELECT item_brand_name, item_name, {c.sql_price_key()} AS item_price, available_units, expired,
                   rack_number, msg_ts AS valid_from, 1 AS tier, msg_partition, msg_offset
            FROM {c.CONFORMING_ITEMS_SQL}
            UNION ALL
            SELECT item_brand_name, item_name, {c.sql_price_key()}, available_units, expired, rack_number,
                   write_ts, 0, NULL, NULL FROM stock_state))
WHERE follows IS NULL OR follows > valid_from
"""


def stock_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units that came in and went out per item and UTC day, from each key's successive stock levels.

    All prices of an item count together.  The stored level comes before those of the
    messages; levels that are null, NaN or infinite are left out.
    """
    key, order = list(ITEMS.primary_key), ["msg_ts", "msg_partition", "msg_offset"]
    decoded = conform(dec.decode_items(distinct_messages(c.messages(spark, base_dir, c.STOCK_TOPIC))), ITEMS)
    messages = dec.accepted(decoded).select(*key, *order, "available_units")
    stored = _stored(spark, base_dir).select(*key, "available_units")
    levels = normalize_keys(messages.unionByName(stored, allowMissingColumns=True), ITEMS).where(
        F.abs("available_units") < float("inf")  # NaN is above all numbers
    )
    hour = F.floor(F.unix_seconds("msg_ts") / 3600)  # null, and so the first, for the stored level
    moved = F.col("after.available_units") - F.col("before.available_units")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("after.msg_ts") / 86400).cast("int"))
    return (
        neighbours(levels, key, hour, order, ["available_units"])
        .groupBy("item_brand_name", "item_name", day.alias("day"))
        .agg(
            F.sum(F.greatest(moved, F.lit(0.0))).alias("units_in"),
            F.sum(F.greatest(-moved, F.lit(0.0))).alias("units_out"),
            F.count(F.lit(1)).alias("movements"),
        )
    )


STOCK_MOVEMENTS_SQL = f"""
SELECT item_brand_name, item_name, CAST(msg_ts AS DATE) AS day, sum(greatest(moved, 0)) AS units_in,
       sum(greatest(-moved, 0)) AS units_out, count(*) AS movements
FROM (SELECT *, available_units - lag(available_units) OVER (
          PARTITION BY item_brand_name, item_name, item_price
          ORDER BY msg_ts NULLS FIRST, msg_partition, msg_offset) AS moved
      FROM (SELECT item_brand_name, item_name, {c.sql_price_key()} AS item_price, available_units, msg_ts, msg_partition, msg_offset
            FROM {c.CONFORMING_ITEMS_SQL}
            UNION ALL
            SELECT item_brand_name, item_name, {c.sql_price_key()}, available_units, NULL, NULL, NULL FROM stock_state)
      WHERE isfinite(available_units))
WHERE moved IS NOT NULL GROUP BY ALL
"""


def rebuild_itemdata_from_topic(spark: SparkSession, base_dir: str, as_of: str = REBUILD_AS_OF) -> DataFrame:
    """Backfill from the whole stock topic with no stored rows, alive at ``as_of``."""
    empty = empty_table(spark, ITEMS)
    return expire(c.visible(upsert(empty, _changes(spark, base_dir), ITEMS), ITEMS), ITEMS, as_of)


REBUILD_ITEMDATA_FROM_TOPIC_SQL = (
    f"SELECT * FROM ({_sql_upsert('(SELECT * FROM stock_state WHERE false)')}) "
    f"WHERE write_ts + INTERVAL 3600 SECOND > {c.sql_ts(REBUILD_AS_OF)}"
)


def stream_items_upsert(
    spark: SparkSession,
    base_dir: str,
    as_of: str = INGEST_AS_OF,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Stream the stock topic into the lifetime table from the stored rows; live rows at ``as_of``.

    Call again with the same ``run_dir`` and an ``as_of`` no earlier to resume.
    """
    run = run_dir or files.new_run_dir(spark, "stream-items")
    trigger = trigger or {"availableNow": True}
    table = initial_table(spark, f"{run}/table", ITEMS, c.path_of(base_dir, c.STOCK_STATE))
    stream = read_topic_stream(spark, c.path_of(base_dir, c.STOCK_TOPIC), max_files_per_trigger=max_files_per_trigger)
    query = start_ingest(
        stream, table, f"{run}/checkpoint", Quarantine(f"{run}/quarantine"),
        trigger, preview=False, alive_at=as_of,
    )
    wait_if_bounded(query, trigger)
    return expire(table.rows(), ITEMS, as_of)


STREAM_ITEMS_UPSERT_SQL = ITEMDATA_INGEST_LIVE_SQL


def run_items_job(
    spark: SparkSession,
    stored_rows: DataFrame,
    stream: DataFrame,
    run_dir: str,
    start: datetime | str | None = None,
    brand: str = BRAND,
    delete_brand: str = DELETE_BRAND,
    null_brand: str = NULL_BRAND,
    trigger: dict | None = None,
    strict: bool = False,
    alive_at: datetime | str | None = None,
) -> IngestRun:
    """The whole stock job; a rerun with the same ``run_dir`` resumes.

    Before ingestion, on the rows alive at ``start`` (by default, now), it reports three reads
    of ``brand`` (under ``run_dir/reports``), deletes that brand's rows over
    100 units, deletes ``delete_brand`` whole and nulls the units of
    ``null_brand``'s expired goods.  Then it takes in ``stream``, any stream of topic messages,
    last write wins, refusing empty and non-ASCII brands.  Rows dead at ``alive_at``
    are dropped on the way: by default at ``start`` or, without one, at the time
    of each batch.
    """
    table = stream_table(spark, f"{run_dir}/table", ITEMS)
    if table.latest() is None:
        live = expire(stored_rows, ITEMS, start or datetime.now(timezone.utc))
        reports = {
            "brand_items": read(live, ITEMS, ["item_name", "available_units"], F.col("item_brand_name") == brand),
            "brand_items_over_100": read(
                live,
                ITEMS,
                ["item_name", "available_units"],
                [F.col("item_brand_name") == brand, F.col("available_units") > 100],
            ),
            "brand_first_two_at_most_80": read(
                live, ITEMS, ["item_name", "available_units"],
                [F.col("item_brand_name") == brand, F.col("available_units") <= 80], limit=2, rank="rank",
            ),
        }
        for name, report in reports.items():
            report.write.mode("overwrite").parquet(f"{run_dir}/reports/{name}")
        pruned = delete_where(live, _over_100(brand))
        pruned = delete_where(pruned, F.col("item_brand_name") == delete_brand)
        pruned = delete_columns(pruned, ITEMS, _expired_of(null_brand), ["available_units"])
        table.commit(pruned, note="before ingestion")
    trigger = trigger or {"availableNow": True}
    query = start_ingest(
        stream, table, f"{run_dir}/checkpoint", Quarantine(f"{run_dir}/quarantine", strict=strict),
        trigger, preview=True, merge=merge_items, alive_at=alive_at or start or CLOCK,
    )
    wait_if_bounded(query, trigger)
    return IngestRun(table, query)


def items_job(spark: SparkSession, base_dir: str, as_of: str = INGEST_AS_OF) -> DataFrame:
    """Run the stock job over the stored table and the whole topic; live rows at ``as_of``."""
    run = files.new_run_dir(spark, "items-job")
    job = run_items_job(
        spark, _stored(spark, base_dir), read_topic_stream(spark, c.path_of(base_dir, c.STOCK_TOPIC)), run, start=STATE_AS_OF, alive_at=as_of
    )
    return expire(job.table.rows(), ITEMS, as_of)


_JOB_PRUNED_SQL = (
    f"(SELECT * FROM ({_sql_null_units(NULL_BRAND, _sql_live())}) "
    f"WHERE NOT coalesce(item_brand_name = '{BRAND}' AND available_units > 100, false) "
    f"AND item_brand_name IS DISTINCT FROM '{DELETE_BRAND}')"
)
ITEMS_JOB_SQL = (
    f"SELECT * FROM ({_sql_upsert(_JOB_PRUNED_SQL)}) "
    f"WHERE write_ts + INTERVAL 3600 SECOND > {c.sql_ts(INGEST_AS_OF)}"
)
