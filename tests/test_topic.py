"""Topic landing folders: atomic batches, continuing offsets, partition summaries."""

import os

from pyspark.sql import functions as F

from keyflow.operators.monitor import partition_summary
from keyflow.sources.topic import distinct_messages, publish, read_topic
from tests.conftest import topic_rows


def test_publish_twice_continues_offsets(spark, scratch):
    kv = spark.createDataFrame([(f"k{i}", f"v{i}") for i in range(60)], "key string, value string")
    publish(kv.repartition(3), scratch)
    publish(kv.repartition(2), scratch)
    landed = read_topic(spark, scratch)
    assert landed.count() == 120
    assert landed.select("msg_partition", "msg_offset").distinct().count() == 120
    # The second batch starts above the first one in every partition.
    first, second = sorted(
        (spark.read.parquet(os.path.join(scratch, n)).agg(F.min("msg_offset"), F.max("msg_offset")).first()
         for n in os.listdir(scratch) if n.startswith("batch-")),
    )
    assert first[0] == 0 and second[0] > first[1]
    # Staging folders are hidden from readers; only whole batches are listed.
    assert not [n for n in os.listdir(scratch) if n.startswith("_staging")]


def test_reader_ignores_unfinished_staging(spark, scratch):
    kv = spark.createDataFrame([("k", "v")], "key string, value string")
    publish(kv, scratch)
    kv.write.parquet(os.path.join(scratch, "_staging-unfinished"))
    assert read_topic(spark, scratch).count() == 1


def test_partition_summary_counts_copies_gaps_and_nulls(spark):
    lines = ["0|0|a", "0|0|a", "2|5|b", "5|9|c"]
    df = topic_rows(spark, lines).union(
        topic_rows(spark, ["7|9|x"]).withColumn("value", F.lit(None).cast("string"))
    )
    row = partition_summary(df, "t").collect()[0].asDict()
    assert row["deliveries"] == 5 and row["messages"] == 4 and row["redeliveries"] == 1
    assert row["first_offset"] == 0 and row["last_offset"] == 7 and row["missing_offsets"] == 4
    assert row["null_values"] == 1 and row["next_offset"] == 8


def test_distinct_messages_is_stable_under_redelivery(spark):
    once = topic_rows(spark, ["0|0|a", "1|1|b"])
    twice = once.union(once)
    assert sorted(distinct_messages(twice).collect()) == sorted(once.collect())
