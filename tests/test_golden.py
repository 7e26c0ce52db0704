"""Reads, deletes and lifetime on a hand-sized feed, with row order checked."""

import pytest
from pyspark.sql import functions as F

from keyflow.operators import decode as dec
from keyflow.operators.deletes import delete_columns, delete_keys, delete_partition, delete_where
from keyflow.operators.reads import lookup, read
from keyflow.operators.writes import expire, insert_if_absent, stamp_messages, upsert
from keyflow.spec import ITEMS, RACKS, VISITS
from tests.conftest import at, topic_rows
from tests.fixtures import ITEM_LINES, VISIT_LINES


def _empty(spark, spec, template):
    return spark.createDataFrame([], template.schema)


@pytest.fixture(scope="module")
def tables(spark):
    visits = stamp_messages(dec.accepted(dec.decode_visits(topic_rows(spark, VISIT_LINES))), VISITS)
    items_feed = dec.accepted(dec.decode_items(topic_rows(spark, ITEM_LINES)))
    items = stamp_messages(items_feed, ITEMS)
    racks = stamp_messages(items_feed, RACKS)
    return {
        "visits": upsert(_empty(spark, VISITS, visits), visits, VISITS).cache(),
        "items": upsert(_empty(spark, ITEMS, items), items, ITEMS).cache(),
        "racks": insert_if_absent(_empty(spark, RACKS, racks), racks, RACKS).cache(),
    }


def _seqs(df):
    return sorted(r["write_order"]["offset"] for r in df.select("write_order").collect())


def test_loaded_sizes(tables):
    assert tables["visits"].count() == 3
    assert tables["items"].count() == 15
    assert tables["racks"].count() == 15


def test_last_visit_wins_by_write_order(tables):
    # Visit 4 wins although its event_id and time are the smallest.
    got = read(tables["visits"], VISITS, ["site", "ip"], F.col("user_id") == "user1").collect()
    assert [tuple(r) for r in got] == [("www.site1.com", "192.168.2.9")]


def test_upsert_replaces_row_and_insert_keeps_first(tables):
    toys = lookup(tables["items"], ITEMS, item_brand_name="ABC", item_name="toys", item_price=1.5).collect()
    assert [r["available_units"] for r in toys] == [80.0]
    chairs = lookup(tables["racks"], RACKS, item_brand_name="ABC", item_name="chairs", rack_number=4).collect()
    assert [r["available_units"] for r in chairs] == [20.0]


def test_ttl_at_boundary(tables):
    # Item 8 is exactly 3600 s old at 3680 and has expired.
    assert expire(tables["items"], ITEMS, at(3680)).count() == 7


def _ordered(df):
    return [tuple(r) for r in df.collect()]


def test_brand_reads_in_clustering_order(tables):
    items = tables["items"]
    abc = F.col("item_brand_name") == "ABC"
    q2 = read(items, ITEMS, ["item_name", "available_units"], abc, limit=100)
    assert _ordered(q2) == [
        ("chairs", 80.0), ("chairs", 20.0), ("chairs", 300.0), ("chairs", 19.5), ("chairs", 90.0),
        ("chairs", 85.0), ("cots", 100.0), ("cots", 100.5), ("cycles", 60.0), ("toys", 80.0),
    ]
    q3 = read(items, ITEMS, ["item_name", "available_units"], [abc, F.col("available_units") > 100], limit=100)
    assert _ordered(q3) == [("chairs", 300.0), ("cots", 100.5)]
    q4 = read(items, ITEMS, ["item_name", "available_units"], [abc, F.col("available_units") <= 80], limit=2)
    assert _ordered(q4) == [("chairs", 80.0), ("chairs", 20.0)]


def test_rack_reads(tables):
    racks = tables["racks"]
    pair = (F.col("item_brand_name") == "ABC") & (F.col("item_name") == "cycles")
    assert _ordered(read(racks, RACKS, ["item_name", "available_units"], pair)) == [("cycles", 60.0)]
    chairs = (F.col("item_brand_name") == "ABC") & (F.col("item_name") == "chairs")
    q6 = read(racks, RACKS, ["item_name", "available_units"], [chairs, "available_units >= 20"], limit=3)
    assert _ordered(q6) == [("chairs", 80.0), ("chairs", 20.0), ("chairs", 85.0)]
    q7 = lookup(racks, RACKS, item_brand_name="MNO", item_name="cots", rack_number=3).select(
        "expired", "available_units"
    )
    assert _ordered(q7) == [(True, 70.0)]


def test_deletes(spark, tables):
    visits, items, racks = tables["visits"], tables["items"], tables["racks"]
    keys = spark.createDataFrame([("user3",)], "user_id string")
    assert delete_keys(visits, keys, VISITS).count() == 2
    d2 = delete_where(items, "item_brand_name = 'ABC' AND available_units > 100")
    assert _seqs(items.subtract(d2)) == [3, 9] and d2.count() == 13
    d3 = delete_partition(items, ITEMS, item_brand_name="XYZ")
    assert _seqs(items.subtract(d3)) == [11, 12]
    d4 = delete_columns(items, ITEMS, "item_brand_name = 'MNO' AND expired = true", ["available_units"])
    assert d4.count() == 15 and _seqs(d4.where("available_units IS NULL")) == [13, 14]
    d5 = delete_where(racks, "item_brand_name = 'ABC' AND item_name = 'cots' AND available_units > 100")
    assert _seqs(racks.subtract(d5)) == [9]
    d6 = delete_partition(racks, RACKS, item_brand_name="XYZ", item_name="cots")
    assert _seqs(racks.subtract(d6)) == [11]
    d7 = delete_columns(racks, RACKS, "item_brand_name = 'MNO' AND item_name = 'toys'", ["available_units"])
    assert _seqs(d7.where("available_units IS NULL")) == [14]


def test_key_columns_cannot_be_deleted(tables):
    with pytest.raises(ValueError):
        delete_columns(tables["items"], ITEMS, "true", ["item_price"])


def test_null_condition_keeps_row(tables):
    nulled = delete_columns(tables["items"], ITEMS, "item_brand_name = 'MNO'", ["available_units"])
    after = delete_where(nulled, "available_units > 100")
    assert after.where("item_brand_name = 'MNO'").count() == 3
