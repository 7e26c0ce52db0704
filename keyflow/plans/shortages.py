"""Stock alerts: the spells in which an item's reported units stay below a reorder level."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.operators import decode as dec
from keyflow.operators.writes import conform
from keyflow.plans import common as c
from keyflow.sources import files
from keyflow.sources.tables import normalize_keys
from keyflow.sources.topic import read_topic_stream
from keyflow.spec import ITEMS
from keyflow.streaming.ingest import Quarantine, batch_path, query_id, run_until_caught_up

REORDER_LEVEL = 20.0
KEY = list(ITEMS.primary_key)
#: The write order of an item's reports; its stored level has none of these and comes first.
ORDER = ["msg_ts", "msg_partition", "msg_offset"]
REPORTS = T.StructType(
    [
        *(ITEMS.schema[name] for name in KEY),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("available_units", T.DoubleType()),
    ]
)


def low_spells(levels: DataFrame, level: float) -> DataFrame:
    """The longest runs of successive reports under ``level`` of each item, numbered from 1.

    ``levels`` has the item's key, ``reported_at``, the columns of ``ORDER`` and
    available_units; NaN is above all numbers.  Reports are put in order within an hour, and
    only one row for each hour meets those of the other hours, so an item with many
    reports is spread over many tasks.
    """
    place = F.struct(*ORDER)
    hour = F.coalesce(F.floor(F.unix_seconds("msg_ts") / 3600), F.lit(-(2**62)))
    rows = levels.select(
        *KEY, "reported_at", "available_units", place.alias("place"), hour.alias("hour"), (F.col("available_units") < level).alias("low")
    )
    within = Window.partitionBy(*KEY, "hour").orderBy("place")
    rows = rows.withColumn("after_low", F.coalesce(F.lag("low").over(within), F.lit(False)))
    rows = rows.withColumn("begun", F.sum((F.col("low") & ~F.col("after_low")).cast("long")).over(within))

    # A spell that goes on from an earlier hour doesn't begin anew.
    hours = rows.groupBy(*KEY, "hour").agg(
        F.min("place").alias("first_place"), F.min_by("low", "place").alias("first"), F.max_by("low", "place").alias("last"), F.max("begun").alias("begun")
    )
    across = Window.partitionBy(*KEY).orderBy("hour")
    hours = hours.withColumn("open", F.coalesce(F.lag("last").over(across), F.lit(False)))
    hours = hours.withColumn("again", (F.col("open") & F.col("first")).cast("long"))
    earlier = F.sum(F.col("begun") - F.col("again")).over(across.rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select(*KEY, "hour", "first_place", "open", (F.coalesce(earlier, F.lit(0)) - F.col("again")).alias("earlier"))

    after_low = F.when(F.col("place") == F.col("first_place"), F.col("open")).otherwise(F.col("after_low"))
    # The report that ends a spell bears its number too.
    return (
        rows.join(hours, [*KEY, "hour"])
        .where(F.col("low") | after_low)
        .groupBy(*KEY, (F.col("begun") + F.col("earlier")).cast("int").alias("spell"))
        .agg(
            F.min_by(F.when(F.col("low"), F.col("reported_at")), "place").alias("low_since"),
            F.max(F.when(~F.col("low"), F.col("reported_at"))).alias("restocked_at"),
            F.min(F.when(F.col("low"), F.col("available_units"))).alias("least_units"),
            F.count_if("low").alias("reports"),
        )
    )


def low_stock_spells(
    spark: SparkSession,
    base_dir: str,
    level: float = REORDER_LEVEL,
    run_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stream the stock topic in, then list every spell in which an item was below the reorder level.

    A spell that is still open has no ``restocked_at``.  Reports without units don't count, and
    lifetimes play no part.  Every micro-batch adds its reports under ``run_dir/reports``, in a folder that a replay
    writes anew, and its rejects under ``run_dir/quarantine``; with ``strict`` a reject fails the run.
    Call again with the same ``run_dir`` to take in what has arrived since; each call writes
    its table to a folder of its own under ``run_dir/spells``.
    """
    run = (run_dir or files.new_run_dir(spark, "low-stock")).rstrip("/")
    checkpoint = f"{run}/checkpoint"

    def keep_reports(batch: DataFrame, batch_id: int) -> None:
        name = query_id(spark, checkpoint)
        decoded = conform(dec.decode_items(batch, keep=("value",)), ITEMS)
        reports = Quarantine(f"{run}/quarantine", strict, name).handle(decoded, batch_id)
        reports.select(*REPORTS.names).write.mode("overwrite").parquet(batch_path(f"{run}/reports", batch_id, name))

    stream = read_topic_stream(spark, c.path_of(base_dir, c.STOCK_TOPIC), max_files_per_trigger=max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(keep_reports)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    seen = files.exists(spark, f"{run}/reports")
    reports = spark.read.schema(REPORTS).parquet(f"{run}/reports") if seen else spark.createDataFrame([], REPORTS)
    reports = reports.select(*REPORTS.names).distinct().withColumn("reported_at", F.col("msg_ts"))
    stored = c.stored(spark, base_dir, c.STOCK_STATE, ITEMS).select(*KEY, "available_units", F.col("write_ts").alias("reported_at"))
    levels = normalize_keys(reports.unionByName(stored, allowMissingColumns=True), ITEMS).where("available_units is not null")
    target = f"{run}/spells/{uuid.uuid4().hex}"
    low_spells(levels, level).write.parquet(target)
    return spark.read.parquet(target)


LOW_STOCK_SPELLS_SQL = f"""
WITH levels AS (
  SELECT item_brand_name, item_name, {c.sql_price_key()} AS item_price, available_units, msg_ts AS reported_at,
         1 AS tier, msg_partition, msg_offset FROM {c.CONFORMING_ITEMS_SQL}
  UNION ALL
  SELECT item_brand_name, item_name, {c.sql_price_key()}, available_units, write_ts, 0, NULL, NULL FROM stock_state),
flagged AS (
  SELECT *, available_units < {REORDER_LEVEL} AS low, row_number() OVER item AS n, lead(reported_at) OVER item AS follows,
         coalesce(lag(available_units < {REORDER_LEVEL}) OVER item, false) AS after_low
  FROM levels WHERE available_units IS NOT NULL
  WINDOW item AS (PARTITION BY item_brand_name, item_name, item_price ORDER BY tier, reported_at, msg_partition, msg_offset)),
numbered AS (
  SELECT *, sum(CASE WHEN low AND NOT after_low THEN 1 ELSE 0 END) OVER (
              PARTITION BY item_brand_name, item_name, item_price ORDER BY n) AS spell FROM flagged)
SELECT item_brand_name, item_name, item_price, CAST(spell AS INTEGER) AS spell, arg_min(reported_at, n) AS low_since,
       arg_max_null(follows, n) AS restocked_at, min(available_units) AS least_units, count(*) AS reports
FROM numbered WHERE low GROUP BY ALL
"""
