"""Topic-log jobs: distinct messages, field splitting, partition summaries, batch previews,
and a general predicate delete over the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.operators import decode as dec
from keyflow.operators.decode import split_messages
from keyflow.operators.deletes import delete_where
from keyflow.operators.monitor import partition_summary
from keyflow.plans import common as c
from keyflow.sources import files
from keyflow.sources.tables import SnapshotTable
from keyflow.sources.topic import TOPIC_SCHEMA, distinct_messages, read_topic_stream
from keyflow.spec import ITEMS, RACKS, VISITS
from keyflow.streaming.ingest import first_messages

TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]
PREVIEW_SCHEMA = T.StructType(
    [*TOPIC_SCHEMA.fields, T.StructField("topic", T.StringType()), T.StructField("batch_id", T.LongType())]
)


def read_visit_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """The page-visit topic, one row per distinct message, nulls kept."""
    return distinct_messages(c.messages(spark, base_dir, c.VISIT_TOPIC)).select(*TOPIC_COLUMNS)


READ_VISIT_TOPIC_SQL = f"SELECT DISTINCT {', '.join(TOPIC_COLUMNS)} FROM visit_messages"


def read_stock_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stock topic, one row per distinct message, nulls kept."""
    return distinct_messages(c.messages(spark, base_dir, c.STOCK_TOPIC)).select(*TOPIC_COLUMNS)


READ_STOCK_TOPIC_SQL = f"SELECT DISTINCT {', '.join(TOPIC_COLUMNS)} FROM stock_messages"


def split_visit_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct visit message's payload, key dropped, cut at commas."""
    return split_messages(distinct_messages(c.messages(spark, base_dir, c.VISIT_TOPIC)))


SPLIT_VISIT_FIELDS_SQL = (
    f"SELECT msg_partition, msg_offset, {c.sql_fields()} AS fields "
    f"FROM {c.DISTINCT_VISITS_SQL} WHERE value IS NOT NULL"
)


def split_stock_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct stock message's payload, key dropped, cut at commas."""
    return split_messages(distinct_messages(c.messages(spark, base_dir, c.STOCK_TOPIC)))


SPLIT_STOCK_FIELDS_SQL = (
    f"SELECT msg_partition, msg_offset, {c.sql_fields()} AS fields "
    f"FROM {c.DISTINCT_STOCK_SQL} WHERE value IS NOT NULL"
)


def topic_partition_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and partition: deliveries, messages, offsets, gaps, times, nulls, resume offset."""
    visits = partition_summary(c.messages(spark, base_dir, c.VISIT_TOPIC), c.VISIT_TOPIC)
    stock = partition_summary(c.messages(spark, base_dir, c.STOCK_TOPIC), c.STOCK_TOPIC)
    return visits.unionByName(stock)


def _sql_summary(topic: str) -> str:
    return f"""
SELECT '{topic}' AS topic, msg_partition, sum(copies)::BIGINT AS deliveries, count(*)::BIGINT AS messages,
       (sum(copies) - count(*))::BIGINT AS redeliveries, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, (max(msg_offset) - min(msg_offset) + 1 - count(*))::BIGINT AS missing_offsets,
       min(first_ts) AS first_ts, max(last_ts) AS last_ts, sum(null_value)::BIGINT AS null_values,
       max(msg_offset) + 1 AS next_offset
FROM (SELECT msg_partition, msg_offset, count(*) AS copies, max((value IS NULL)::INT) AS null_value,
             min(msg_ts) AS first_ts, max(msg_ts) AS last_ts
      FROM {topic} GROUP BY msg_partition, msg_offset)
GROUP BY msg_partition
"""


TOPIC_PARTITION_SUMMARY_SQL = _sql_summary(c.VISIT_TOPIC) + " UNION ALL " + _sql_summary(c.STOCK_TOPIC)


def stream_preview_batches(
    spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream both topics into storage and keep the first five messages of every micro-batch.

    Returns the previews as written, with the topic and batch id.
    """
    run = files.new_run_dir(spark, "stream-preview")
    for topic in (c.VISIT_TOPIC, c.STOCK_TOPIC):
        def store(batch: DataFrame, batch_id: int, topic: str = topic) -> None:
            batch.write.mode("overwrite").parquet(f"{run}/messages/{topic}-batch-{batch_id:08d}")
            head = first_messages(batch).withColumns(
                {"topic": F.lit(topic), "batch_id": F.lit(batch_id).cast("bigint")}
            )
            head.write.mode("overwrite").parquet(f"{run}/preview/{topic}-batch-{batch_id:08d}")

        stream = read_topic_stream(spark, c.path_of(base_dir, topic), max_files_per_trigger=max_files_per_trigger)
        query = (
            stream.writeStream.foreachBatch(store)
            .option("checkpointLocation", f"{run}/checkpoint-{topic}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    if not files.exists(spark, f"{run}/preview"):
        return spark.createDataFrame([], PREVIEW_SCHEMA)
    return spark.read.schema(PREVIEW_SCHEMA).parquet(f"{run}/preview/*")


def _reject_counts(rejects: DataFrame, topic: str) -> DataFrame:
    return rejects.groupBy("msg_partition", dec.REASON).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    ).select(F.lit(topic).alias("topic"), "msg_partition", dec.REASON, "messages", "first_offset", "last_offset")


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic, partition and reason: how many distinct messages fail to decode, and where.

    Feed-quality monitoring beside the partition summary: a new reason, or a
    jump in a count, points at a producer change.
    """
    visits = dec.rejected(dec.decode_visits(distinct_messages(c.messages(spark, base_dir, c.VISIT_TOPIC))))
    stock = dec.rejected(dec.decode_items(distinct_messages(c.messages(spark, base_dir, c.STOCK_TOPIC))))
    return _reject_counts(visits, c.VISIT_TOPIC).unionByName(_reject_counts(stock, c.STOCK_TOPIC))


def _sql_reject_counts(topic: str, decoded_sql: str) -> str:
    return (
        f"SELECT '{topic}' AS topic, msg_partition, reason, count(*) AS messages, "
        f"min(msg_offset) AS first_offset, max(msg_offset) AS last_offset "
        f"FROM {decoded_sql} WHERE reason IS NOT NULL GROUP BY msg_partition, reason"
    )


REJECT_SUMMARY_SQL = (
    _sql_reject_counts(c.VISIT_TOPIC, c.DECODED_VISITS_SQL)
    + " UNION ALL "
    + _sql_reject_counts(c.STOCK_TOPIC, c.DECODED_ITEMS_SQL)
)


# General predicate delete: stale goods, and visits without an address.
DELETE_WHERE_CONDITIONS = {
    c.STOCK_STATE: "expired AND available_units < 50",
    c.RACK_STATE: "expired AND rack_number < 5 AND available_units < 50",
    c.VISIT_STATE: "ip IS NULL",
}
_STATE_SPECS = {c.STOCK_STATE: ITEMS, c.RACK_STATE: RACKS, c.VISIT_STATE: VISITS}


def delete_where_query(
    spark: SparkSession, base_dir: str, conditions: dict[str, str] = DELETE_WHERE_CONDITIONS
) -> DataFrame:
    """Remove the rows of each stored table for which its Spark SQL condition is true.

    Writes every named table anew and returns the rows left in all of them, with the
    table's name; columns that a table lacks are null.
    """
    left = []
    for name, condition in conditions.items():
        spec = _STATE_SPECS[name]
        table = SnapshotTable(spark, files.new_run_dir(spark, f"delete-where-{name}"), spec)
        table.commit(delete_where(c.stored(spark, base_dir, name, spec), condition), note=condition)
        left.append(table.rows().select(F.lit(name).alias("table_name"), "*"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), left)


DELETE_WHERE_SQL = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS table_name, {', '.join(_STATE_SPECS[name].stored_columns)} "
    f"FROM {name} WHERE NOT coalesce({condition}, false)"
    for name, condition in DELETE_WHERE_CONDITIONS.items()
)
