"""Laws the jobs promise, checked on the smallest scale and the odd copy."""

import os

import pytest
from pyspark.sql import functions as F

from keyflow.operators.deletes import delete_columns, delete_where
from keyflow.operators.writes import expire
from keyflow.plans import items, racks, visits
from keyflow.sources.topic import from_kafka_columns
from keyflow.spec import ITEMS, RACKS
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    path = os.path.join(data_dir(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


def _set(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_deletes_are_idempotent(spark, base):
    stored = items._stored(spark, base)
    cond = (F.col("item_brand_name") == items.BRAND) & (F.col("available_units") > 100)
    once = delete_where(stored, cond)
    assert _set(delete_where(once, cond)) == _set(once)
    nulled = delete_columns(racks._stored(spark, base), RACKS, F.col("item_name") == "desk", ["available_units"])
    again = delete_columns(nulled, RACKS, F.col("item_name") == "desk", ["available_units"])
    assert _set(again) == _set(nulled)


def test_later_instant_never_adds_rows(spark, base):
    stored = items._stored(spark, base)
    earlier = set(map(tuple, expire(stored, ITEMS, "2026-03-01T23:30:00+00:00").collect()))
    later = set(map(tuple, expire(stored, ITEMS, "2026-03-02T00:00:00+00:00").collect()))
    assert later <= earlier


def test_erased_and_exported_users_make_up_the_table(spark, base):
    kept = {r["user_id"] for r in visits.erase_requested_users(spark, base).collect()}
    exported = {r["user_id"] for r in visits.requested_user_visits(spark, base).collect()}
    stored = {r["user_id"] for r in visits._stored(spark, base).collect()}
    assert kept | exported == stored and not kept & exported


def test_insert_if_absent_never_changes_a_stored_row(spark, base):
    stored = racks._stored(spark, base).select(*RACKS.stored_columns)
    merged = racks.insert_racks_if_absent(spark, base)
    assert set(map(tuple, stored.collect())) <= set(map(tuple, merged.collect()))


def test_accepted_and_rejected_split_the_distinct_messages(spark, base):
    from keyflow.plans import topics

    for decoded, rejects, topic in [
        (visits.decode_visits, visits.visit_rejects, topics.read_visit_topic),
        (items.decode_items, items.item_rejects, topics.read_stock_topic),
    ]:
        ok = {(r[0], r[1]) for r in decoded(spark, base).select("msg_partition", "msg_offset").collect()}
        bad = {(r[0], r[1]) for r in rejects(spark, base).select("msg_partition", "msg_offset").collect()}
        every = {(r[0], r[1]) for r in topic(spark, base).select("msg_partition", "msg_offset").collect()}
        assert not ok & bad and ok | bad == every


def test_kafka_columns_map_onto_the_topic_schema(spark):
    # A made-up frame in the shape Spark's Kafka source produces.
    kafka = spark.createDataFrame(
        [(bytearray(b"10.0.0.1"), bytearray(b"1,2,s,i,u"), "visits", 3, 42, None, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    row = from_kafka_columns(kafka).collect()[0]
    assert (row["msg_partition"], row["msg_offset"], row["msg_key"], row["value"]) == (3, 42, "10.0.0.1", "1,2,s,i,u")


def test_lateness_survives_extreme_payload_times(spark, tmp_path):
    from tests.conftest import topic_rows

    # Made-up visits: one ordinary, one with the smallest long as its time.
    feed = topic_rows(spark, ["0|100|1,50000,s,i,u", "1|100|2,-9223372036854775808,s,i,v"])
    folder = tmp_path / "in"
    feed.write.parquet(str(folder / "visit_messages.parquet"))
    row = visits.visit_lateness(spark, str(folder)).collect()[0]
    assert row["visits"] == 2 and row["under_minute"] == 1 and row["max_lag_ms"] == 50000
