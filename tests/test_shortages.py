"""Spells of low stock on a hand-written feed.  All messages and stored rows here are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from keyflow.plans.shortages import low_stock_spells
from tests.conftest import at, topic_rows
from tests.test_traffic import STOCK_ROW

HOUR = 3600


def test_spells_go_on_over_hours_batches_and_repeated_messages(spark, scratch):
    lines = [
        f"0|{HOUR}|B,n,1.5,19.5,true,1",  # goes on from the stored level
        f"1|{2 * HOUR}|B,n,1.5,20,true,1",  # the level itself isn't low
        f"2|{2 * HOUR + 1}|B,n,1.5,5,true,1",
        f"3|{2 * HOUR + 2}|B,n,1.50,NaN,true,1",
        f"4|{2 * HOUR + 3}|B,n,1.5,3,true,1",
        f"5|{5 * HOUR}|B,n,1.5,-4,true,1",
        f"6|{5 * HOUR}|B,m,-0.0,50,true,1",
        f"7|{6 * HOUR}|B,m,0.0,1,true,1",
        f"8|{6 * HOUR}|,m,0.0,1,true,1",  # no brand: quarantined
    ]
    stored = [("B", "n", 1.5, 2.0, True, 1, at(40)), ("B", "m", 0.0, None, True, 1, at(60))]
    spark.createDataFrame(stored, STOCK_ROW).write.parquet(f"{scratch}/stock_state.parquet")
    topic, run = f"{scratch}/stock_messages.parquet", f"{scratch}/run"

    topic_rows(spark, lines[:5]).coalesce(1).write.parquet(topic)
    first = low_stock_spells(spark, scratch, run_dir=run).orderBy("spell").collect()
    assert [(r.spell, r.reports, r.restocked_at is None) for r in first] == [(1, 2, False), (2, 1, False), (3, 1, True)]

    topic_rows(spark, lines[3:]).coalesce(1).write.mode("append").parquet(topic)
    seconds = [F.unix_seconds(name).alias(name) for name in ("low_since", "restocked_at")]
    got = low_stock_spells(spark, scratch, run_dir=run).select("item_name", "spell", *seconds, "least_units", "reports")
    assert sorted(tuple(r) for r in got.collect()) == [
        ("m", 1, 6 * HOUR, None, 1.0, 1),
        ("n", 1, 40, 2 * HOUR, 2.0, 2),
        ("n", 2, 2 * HOUR + 1, 2 * HOUR + 2, 5.0, 1),
        ("n", 3, 2 * HOUR + 3, None, -4.0, 2),
    ]
    assert spark.read.parquet(f"{run}/quarantine").count() == 1
    with pytest.raises(Exception, match="(?i)reject|brand"):
        low_stock_spells(spark, scratch, strict=True)
