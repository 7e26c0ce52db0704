"""Streams that start anew or on an empty folder, and deletes made while a stream is stopped."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from keyflow.operators.deletes import delete_columns, key_condition
from keyflow.sources.tables import SnapshotTable, empty_table
from keyflow.sources.topic import publish, read_topic_stream
from keyflow.spec import ITEMS, RACKS, VISITS
from keyflow.streaming.ingest import Quarantine, batch_writer, merge_racks, run_until_caught_up, start_ingest
from tests.conftest import at, topic_rows

ONCE = {"availableNow": True}


def _publish(spark, folder, *lines):
    rows = [(None, line) for line in lines]
    publish(spark.createDataFrame(rows, "key string, value string"), folder)


def _ingest(spark, table, folder, checkpoint):
    stream = read_topic_stream(spark, folder)
    run_until_caught_up(start_ingest(stream, table, checkpoint, Quarantine(), ONCE, preview=False))
    return {r.user_id for r in table.rows().collect()}


def test_new_checkpoint_at_an_old_path_takes_in_new_messages(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/table", VISITS)
    table.commit(empty_table(spark, VISITS))
    folder, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    os.makedirs(folder)
    assert _ingest(spark, table, folder, checkpoint) == set()  # opened while still empty
    _publish(spark, folder, "0,1000,www.site1.com,192.168.2.5,user1")
    assert _ingest(spark, table, folder, checkpoint) == {"user1"}
    os.rename(checkpoint, f"{checkpoint}-old")
    _publish(spark, folder, "1,2000,www.site1.com,192.168.2.5,user2")
    assert _ingest(spark, table, folder, checkpoint) == {"user1", "user2"}


def test_either_zero_finds_a_price_stored_as_either(spark, scratch):
    rows = [("A", "pen", z, 1.0, False, 1, at(0)) for z in (0.0, -0.0) for _ in range(50)]
    schema = "item_brand_name string, item_name string, item_price float, available_units double, expired boolean, rack_number int, write_ts timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/stock")
    for zero in (0.0, -0.0):
        found = spark.read.parquet(f"{scratch}/stock").where(key_condition(ITEMS, item_brand_name="A", item_price=zero))
        assert found.count() == 100


def test_nulled_units_outlive_an_older_message(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/table", RACKS)
    table.commit(empty_table(spark, RACKS))
    write = batch_writer(table, "stock", Quarantine(), preview=False, merge=merge_racks)
    write(topic_rows(spark, ["5|50|ABC,toys,1.5,150.0,true,1"]), 0)
    table.commit(delete_columns(table.read(), RACKS, F.col("item_name") == "toys", ["available_units"]))
    write(topic_rows(spark, ["1|10|ABC,toys,1.5,7.0,true,1"]), 1)
    assert [r.available_units for r in table.rows().collect()] == [None]
    with pytest.raises(ValueError, match="write order"):
        table.commit(table.rows())


def test_first_snapshot_has_one_file_for_each_bucket(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/table", VISITS, buckets=8)
    rows = spark.range(0, 2000, 1, 16).select(
        F.concat(F.lit("u"), "id").alias("user_id"), F.lit(1).alias("event_id"), F.lit("i").alias("ip"),
        F.lit("s").alias("site"), F.col("id").alias("time"), F.lit(at(0)).alias("write_ts"),
    )
    table.commit(rows)
    assert len(glob.glob(f"{scratch}/table/**/*.parquet", recursive=True)) <= 8
