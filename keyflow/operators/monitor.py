"""Topic monitoring: per-partition delivery and offset summaries.

Two aggregations: first per message ``(partition, offset)``, which folds
redelivered copies, then per partition.  Both run as hash aggregations with
partial aggregation before the shuffle, so even a topic with one huge
partition shuffles only one row per message id and then one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_summary(messages: DataFrame, topic: str) -> DataFrame:
    """Counts, offset range, gaps, redeliveries and time range per partition."""
    per_message = messages.groupBy("msg_partition", "msg_offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("value").isNull().cast("int")).alias("null_value"),
        F.min("msg_ts").alias("first_ts"),
        F.max("msg_ts").alias("last_ts"),
    )
    per_partition = per_message.groupBy("msg_partition").agg(
        F.sum("copies").alias("deliveries"),
        F.count(F.lit(1)).alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("null_value").cast("bigint").alias("null_values"),
    )
    return per_partition.select(
        F.lit(topic).alias("topic"),
        "msg_partition",
        F.col("deliveries").cast("bigint").alias("deliveries"),
        "messages",
        (F.col("deliveries") - F.col("messages")).cast("bigint").alias("redeliveries"),
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        "first_ts",
        "last_ts",
        "null_values",
        (F.col("last_offset") + 1).alias("next_offset"),
    )
