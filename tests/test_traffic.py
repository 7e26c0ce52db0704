"""Sessions, hourly traffic, erasure, table history and left-behind racks on hand-written feeds.

All messages and stored rows here are made up for the tests.
"""

import random
import time
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from keyflow.plans import items, racks, topics, traffic, visits
from tests.conftest import at, topic_rows

STOCK_ROW = (
    "item_brand_name string, item_name string, item_price float, available_units double, "
    "expired boolean, rack_number smallint, write_ts timestamp"
)
RACK_ROW = (
    "item_brand_name string, item_name string, rack_number smallint, available_units double, "
    "expired boolean, item_price float, write_ts timestamp"
)
VISIT_ROW = "user_id string, event_id int, ip string, site string, time bigint, write_ts timestamp"
GAP = traffic.SESSION_GAP_MS


def _write(df, folder, name, mode="errorifexists"):
    df.write.mode(mode).parquet(f"{folder}/{name}.parquet")


def test_sessions_end_after_more_than_the_gap(spark, scratch):
    lines = [
        "0|0|1,0,a,i,u",
        f"1|1|2,{GAP},b,i,u",  # exactly the gap: same session
        f"2|2|3,{2 * GAP + 1},a,i,u",  # one more: a new one
        f"3|3|3,{2 * GAP + 1},a,i,u",  # sent again
        "4|4|9,-1,c,i,u",  # before zero, in the first session
        f"5|5|1,{-2**63},x,i,v",
        f"6|6|1,{2**63 - 1},y,i,v",
    ]
    _write(topic_rows(spark, lines), scratch, "visit_messages")
    got = sorted(tuple(r) for r in traffic.visit_sessions(spark, scratch).collect())
    assert got == [
        ("u", -1, GAP, 3, 3, "c", "b"),
        ("u", 2 * GAP + 1, 2 * GAP + 1, 1, 1, "a", "a"),
        ("v", -(2**63), -(2**63), 1, 1, "x", "x"),
        ("v", 2**63 - 1, 2**63 - 1, 1, 1, "y", "y"),
    ]
    with pytest.raises(ValueError):
        traffic.visit_sessions(spark, scratch, gap_ms=0)


def test_moves_and_peaks_reach_over_the_edges_of_stretches(spark, scratch):
    hour, minute = traffic.HOUR_MS, traffic.MINUTE_MS
    lines = [
        f"0|0|1,{minute - 1},a,i,u",
        f"1|1|1,{minute},b,j,u",  # the next minute
        f"2|2|2,{minute},b,j,u",
        f"3|3|3,{minute + GAP},a,i,u",  # exactly the gap
        f"4|4|4,{minute + hour - 2},c,k,u",  # the last millisecond of the first visit's hour
        f"5|5|5,{2 * minute + GAP + hour},c,k,u",
        f"6|6|1,{-2**63},x,i,v",
        f"7|7|1,{2**63 - 1},y,i,v",
    ]
    _write(topic_rows(spark, [*lines, "8|8" + lines[0][3:]]), scratch, "visit_messages")
    moves = sorted(map(tuple, traffic.site_transitions(spark, scratch).collect()))
    assert moves == [("a", "b", 1, 1, 0.5), ("a", "c", 1, 1, 0.5), ("b", "a", 1, 1, 0.5), ("b", "b", 1, 1, 0.5)]
    peaks = sorted(map(tuple, traffic.user_visit_peaks(spark, scratch).collect()))
    assert peaks == [("u", 6, 5, minute - 1, 3), ("v", 2, 1, -(2**63), 1)]


def test_sessions_reach_over_stretches_and_move_only_what_does(spark, scratch):
    """Random visits around where stretches meet, some sent again, and a user who never pauses; compared with a plain count."""
    draw, edge = random.Random(5), traffic.GAPS_IN_STRETCH * GAP
    visits = [(n % 2, n * (GAP - 1) - 2 * edge, f"s{n % 3}", "i", "always") for n in range(50)]
    for user in range(40):
        for _ in range(draw.randrange(1, 12)):
            time = draw.choice([-1, 0, 1, 2]) * edge + draw.choice([-GAP, -1, 0, 1, GAP, draw.randrange(-edge, edge)])
            visits.append((draw.randrange(2), time, draw.choice(["", "a", "b"]), draw.choice("ij"), f"u{user}"))
    lines = [f"{n}|0|" + ",".join(map(str, v)) for n, v in enumerate([*visits, *visits[::3]])]
    _write(topic_rows(spark, lines).repartition(3), scratch, "visit_messages")
    expected = []
    for user, group in groupby(sorted(set(visits), key=lambda v: (v[4], v[1], v[0], v[2], v[3])), key=lambda v: v[4]):
        sessions = []
        for _, at_ms, site, _, _ in group:
            if not sessions or at_ms - sessions[-1][-1][0] > GAP:
                sessions.append([])
            sessions[-1].append((at_ms, site))
        expected += [(user, x[0][0], x[-1][0], len(x), len({site for _, site in x}), x[0][1], x[-1][1]) for x in sessions]
    got = traffic.visit_sessions(spark, scratch)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    plan = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # The visits, moved once for both kinds of sessions, and the rows of sessions that reach over.
    assert plan.count("- Exchange hashpartitioning") == 2 and plan.count("ReusedExchange") == 1


def test_moves_put_each_visit_in_one_place_and_reach_the_next_stretch(spark, scratch, capsys):
    """Visits on both sides of where stretches meet, some sent again; one shuffle moves them, three the counts."""
    edge = traffic.GAPS_IN_STRETCH * GAP
    times = [-edge - 1, -edge, -2, -1, -1 + GAP, 2 * GAP, edge - 1, edge, edge + GAP, 2 * edge - 1, 2 * edge + GAP]
    lines = [f"{i}|0|{i},{t},s{i},i,u" for i, t in enumerate(times)]
    _write(topic_rows(spark, [*lines, *lines[2:8], "20|0|3,-1,,i,u", f"21|0|1,{-2**63},x,i,v", f"22|0|1,{2**63 - 1},y,i,v"]), scratch, "visit_messages")
    moves = traffic.site_transitions(spark, scratch)
    assert sorted((r["from_site"], r["to_site"], r["moves"], r["users"]) for r in moves.collect()) == [
        ("", "s3", 1, 1), ("s0", "s1", 1, 1), ("s2", "", 1, 1), ("s3", "s4", 1, 1), ("s6", "s7", 1, 1), ("s7", "s8", 1, 1)
    ]
    assert traffic.site_transitions(spark, scratch, gap_ms=2**62).agg(F.sum("moves")).first()[0] == len(times)
    assert traffic.site_transitions(spark, scratch, gap_ms=0).count() == 1
    capsys.readouterr()
    traffic.site_transitions(spark, scratch).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") <= 4 and plan.count("FileScan") == 1


def test_a_crawlers_full_hours_take_linear_time(spark, scratch):
    """Ten visits in every 90 milliseconds, so that a window holds 400,000 of them."""
    line = F.concat_ws(",", F.col("id"), F.expr("id div 10 * 90 + id % 10"), F.lit("a"), F.lit("i"), F.lit("u"))
    rows = spark.range(450_000).select(
        F.lit(0).alias("msg_partition"), F.col("id").alias("msg_offset"), F.lit(at(0)).alias("msg_ts"),
        F.lit(None).cast("string").alias("msg_key"), line.alias("value"),
    )
    _write(rows, scratch, "visit_messages")
    began = time.monotonic()
    assert [tuple(r) for r in traffic.user_visit_peaks(spark, scratch).collect()] == [("u", 450_000, 400_000, 0, 1)]
    assert time.monotonic() - began < 30


def test_sessions_move_each_visit_once(spark, scratch, capsys):
    """One shuffle for the visits, shown for both kinds of sessions, and one for the sessions that reach over."""
    _write(topic_rows(spark, ["0|0|1,0,a,i,u"]), scratch, "visit_messages")
    traffic.visit_sessions(spark, scratch).explain()
    assert capsys.readouterr().out.count(" Exchange hashpartitioning") <= 3


def test_retention_counts_stored_visits_and_days_before_zero(spark, scratch):
    day = traffic.DAY_MS
    _write(topic_rows(spark, [f"0|0|1,{day},a,i,u", f"1|1|1,{day},a,i,u", "2|2|1,-1,a,i,v", "3|3|1,0,a,i,v"]), scratch, "visit_messages")
    stored = [("u", 1, "i", "a", -day, at(0)), ("w", 1, "i", "a", None, at(0))]
    _write(spark.createDataFrame(stored, VISIT_ROW), scratch, "visit_state")
    got = sorted(map(tuple, traffic.visitor_retention(spark, scratch).collect()))
    assert got == [(-1, 0, 2, 2), (-1, 1, 1, 2), (-1, 2, 1, 2)]


def test_movements_follow_the_stored_level_and_pass_over_odd_ones(spark, scratch):
    lines = [
        "0|100|B,n,1.5,10,true,1", "1|200|B,n,1.50,NaN,true,1", "2|90000|B,n,1.5,4,true,1",  # the next day
        "3|100|B,n,2,7,true,1", "4|50|B,n,2,7,true,1", "5|9|B,m,1,7,true,1",
    ]
    _write(topic_rows(spark, lines), scratch, "stock_messages")
    _write(spark.createDataFrame([("B", "n", 1.5, 2.0, True, 1, at(5000))], STOCK_ROW), scratch, "stock_state")
    got = sorted((r["item_name"], str(r["day"]), r["units_in"], r["units_out"], r["movements"]) for r in items.stock_movements(spark, scratch).collect())
    assert got == [("n", "1970-01-01", 8.0, 0.0, 2), ("n", "1970-01-02", 0.0, 6.0, 1)]


def test_hourly_traffic_takes_in_late_visits_on_the_next_call(spark, scratch):
    feed = f"{scratch}/feed"
    _write(topic_rows(spark, ["0|0|1,5,a,i,u", "1|1|2,6,a,i,v", "2|2|bad", "3|3|1,-1,,i,u"]), feed, "visit_messages")
    first = traffic.hourly_site_traffic(spark, feed, run_dir=f"{scratch}/run")
    assert sorted(map(tuple, first.collect())) == [("", -3_600_000, 1, 1), ("a", 0, 2, 2)]
    late = topic_rows(spark, ["4|90000|3,7,a,i,u", "5|90000|1,5,a,i,u"])
    _write(late, feed, "visit_messages", "append")
    second = traffic.hourly_site_traffic(spark, feed, run_dir=f"{scratch}/run")
    assert sorted(map(tuple, second.collect())) == [("", -3_600_000, 1, 1), ("a", 0, 3, 2)]


def test_erasure_removes_only_messages_up_to_the_request(spark, scratch):
    lines = ["0|10|1,5,a,i,u", "1|20|x,y,a,i,u,z", "2|21|1,5,a,i,u", "3|5|1,5,a,i,U", "4|5|u", "5|5|,,,,"]
    _write(topic_rows(spark, lines), scratch, "visit_messages")
    requests = [(1, "u", at(20), None), (2, "u", at(3), "web"), (3, "nobody", at(99), "api")]
    _write(
        spark.createDataFrame(requests, "request_id bigint, user_id string, requested_at timestamp, channel string"),
        scratch, "erase_requests",
    )
    stored = [("u", 1, "i", "a", 5, at(0)), ("w", 1, "i", "a", 5, at(0))]
    _write(spark.createDataFrame(stored, VISIT_ROW), scratch, "visit_state")
    kept = visits.visit_erasure_job(spark, scratch, run_dir=f"{scratch}/run")
    assert sorted(r["msg_offset"] for r in kept.collect()) == [2, 3, 4, 5]
    assert [r["user_id"] for r in spark.read.parquet(f"{scratch}/run/table/snap-*").collect()] == ["w"]


def test_history_spans_end_with_the_next_version_or_the_lifetime(spark, scratch):
    lines = [
        "0|100|B,n,1.5,1,true,1",
        "1|3700|B,n,1.50,2,true,1",  # exactly when the first one's hour ends, in the next stretch
        "2|3700|B,n,1.5,3,true,1",  # same instant, later offset
        "3|9000|B,n,1.5,4,true,1",
        "4|50|B,m,-0.0,5,true,1",
    ]
    twice = topic_rows(spark, [*lines, lines[3]])
    _write(twice, scratch, "stock_messages")
    stored = [("B", "n", 1.5, 0.0, True, 1, at(40)), ("B", "m", 0.0, 0.0, True, 1, at(60))]
    _write(spark.createDataFrame(stored, STOCK_ROW), scratch, "stock_state")
    got = items.itemdata_history(spark, scratch).orderBy("item_name", "valid_from").collect()
    assert [(r["item_name"], r["available_units"], r["valid_from"], r["valid_to"]) for r in got] == [
        (n, u, at(a).replace(tzinfo=None), at(b).replace(tzinfo=None))
        for n, u, a, b in [("m", 5.0, 50, 3650), ("n", 0.0, 40, 100), ("n", 1.0, 100, 3700), ("n", 3.0, 3700, 7300),
                           ("n", 4.0, 9000, 12600)]
    ]
    history = items.itemdata_history(spark, scratch)
    for second in (99, 3699, 3700, 8000, 9000):
        instant = at(second)
        fed = f"{scratch}/at{second}"
        _write(twice.where(F.col("msg_ts") <= F.lit(instant)), fed, "stock_messages")
        _write(spark.read.parquet(f"{scratch}/stock_state.parquet"), fed, "stock_state")
        then = history.where((F.col("valid_from") <= F.lit(instant)) & (F.col("valid_to") > F.lit(instant)))
        live = items.itemdata_ingest_live(spark, fed, as_of=instant)
        columns = ["item_name", "available_units"]
        assert sorted(then.select(columns).collect()) == sorted(live.select(columns).collect()), second


def test_stale_racks_compare_with_the_newest_message(spark, scratch):
    lines = ["0|9|B,n,1.5,NaN,true,1", "1|5|B,n,9.0,9,false,1", "2|1|B,n,0.0,7,true,2", "3|1|B,n,1,7,true,3"]
    _write(topic_rows(spark, lines), scratch, "stock_messages")
    stored = [
        ("B", "n", 1, float("nan"), True, 1.5, at(0)), ("B", "n", 2, None, True, -0.0, at(0)),
        ("B", "n", 4, 1.0, True, 1.0, at(0)),
    ]
    _write(spark.createDataFrame(stored, RACK_ROW), scratch, "rack_state")
    got = racks.stale_racks(spark, scratch).collect()
    assert [(r["rack_number"], r["stored_units"], r["newest_units"]) for r in got] == [(2, None, 7.0)]


def test_job_reports_rank_each_read(spark, scratch):
    stored = [
        ("B", "b", 2.0, 80.0, True, 1, at(0)), ("B", "a", 3.0, float("nan"), True, 1, at(0)),
        ("B", "a", 1.0, None, True, 1, at(0)), ("B", "c", 1.0, 5.0, True, 1, at(0)), ("B", "d", 1.0, 5.0, True, 1, at(0)),
        ("B", "0", 1.0, 5.0, True, 1, at(-60)), ("C", "a", 1.0, 5.0, True, 1, at(0)),
    ]
    _write(spark.createDataFrame(stored, STOCK_ROW), scratch, "stock_state")
    got = items.items_job_reports(spark, scratch, brand="B", as_of=(at(0) + timedelta(seconds=3550)).isoformat())
    names = {}
    for r in got.orderBy("read", "rank").collect():
        names.setdefault(r["read"], []).append((r["rank"], r["item_name"]))
    assert names == {
        "brand_items": [(1, "a"), (2, "a"), (3, "b"), (4, "c"), (5, "d")],
        "brand_items_over_100": [(1, "a")],
        "brand_first_two_at_most_80": [(1, "b"), (2, "c")],
    }
    shelves = [("B", "n", n, 10.0 * n, n % 2 == 0, 1.0, at(0)) for n in range(6)]
    _write(spark.createDataFrame(shelves, RACK_ROW), scratch, "rack_state")
    pair = ("B", "n")
    got = racks.racks_job_reports(spark, scratch, read_pair=pair, range_pair=pair, point_key=("B", "n", 4))
    rows = [tuple(r) for r in got.orderBy("read", "rank").collect()]
    assert [*rows[:3], rows[-1]] == [
        ("rack_pair_first_three_at_least_20", 1, "n", 20.0, None),
        ("rack_pair_first_three_at_least_20", 2, "n", 30.0, None),
        ("rack_pair_first_three_at_least_20", 3, "n", 40.0, None),
        ("rack_point_lookup", 1, None, 40.0, True),
    ]
    assert [r[1] for r in rows[3:9]] == [1, 2, 3, 4, 5, 6]


def test_rows_that_cannot_be_messages_are_kept_as_rejects(spark, scratch):
    _write(
        spark.createDataFrame([("B", "n", 1.0, 1.0, True, 1, at(0)), ("B", "n,", 1.0, 1.0, True, 1, at(0)),
                               ("B", "m", 1.0, None, True, 1, at(0))], STOCK_ROW), scratch, "stock_state",
    )
    _write(spark.createDataFrame([("B", "n", 1, None, True, 1.0, at(0))], RACK_ROW), scratch, "rack_state")
    _write(spark.createDataFrame([("u", 1, None, "a", 5, at(0)), ("w", 1, "i", "a", 5, at(0))], VISIT_ROW),
           scratch, "visit_state")
    for number, (job, stored) in enumerate(
        [(items.encode_items_query, 3), (racks.encode_racks, 1), (visits.encode_visits_query, 2),
         (items.publish_items, 3), (visits.publish_visits, 2)]
    ):
        rejects = f"{scratch}/rejects-{number}"
        encoded = job(spark, scratch, rejects=rejects).count()
        refused = spark.read.parquet(rejects)
        assert encoded + refused.count() == stored and refused.where("reason IS NULL").count() == 0


def test_dead_rows_are_not_copied_and_streams_resume(spark, scratch):
    feed, run = f"{scratch}/feed", f"{scratch}/run"
    stored = [("B", "old", 1.0, 1.0, True, 1, at(0)), ("B", "n", 1.0, 1.0, True, 1, at(5000))]
    _write(spark.createDataFrame(stored, STOCK_ROW), feed, "stock_state")
    # The message replaces the stored row although it is older, and is dead itself.
    _write(topic_rows(spark, ["0|10|B,n,1.0,2,true,1", "1|6000|B,k,1.0,2,true,1"]), feed, "stock_messages")
    assert [r["item_name"] for r in items.stream_items_upsert(spark, feed, as_of=at(6000), run_dir=run).collect()] == ["k"]
    assert spark.read.parquet(f"{run}/table/snap-*").count() == 1
    _write(topic_rows(spark, ["2|6100|B,j,1.0,2,true,1"]), feed, "stock_messages", "append")
    again = items.stream_items_upsert(spark, feed, as_of=at(6100), run_dir=run)
    assert sorted(r["item_name"] for r in again.collect()) == ["j", "k"]


def test_delete_where_covers_every_table(spark, scratch):
    _write(spark.createDataFrame([("B", "n", 1.0, 1.0, True, 1, at(0))], STOCK_ROW), scratch, "stock_state")
    _write(spark.createDataFrame([("B", "n", 1, None, True, 1.0, at(0))], RACK_ROW), scratch, "rack_state")
    _write(spark.createDataFrame([("u", 1, None, "a", 5, at(0))], VISIT_ROW), scratch, "visit_state")
    conditions = {"stock_state": "available_units < 5", "rack_state": "available_units < 5", "visit_state": "time > 5"}
    left = topics.delete_where_query(spark, scratch, conditions)
    assert sorted(r["table_name"] for r in left.collect()) == ["rack_state", "visit_state"]


@pytest.mark.parametrize("job", [
    items.brand_items, items.brand_items_over_100, items.brand_first_two_at_most_80, items.itemdata_key_lookup,
    items.itemdata_clustering_rank, items.first_n_per_brand, items.stock_units_between, items.expired_goods,
    items.delete_brand_over_100, items.delete_brand_partition, items.null_units_expired_brand,
    items.column_delete_then_range_delete,
])
def test_stock_reads_and_deletes_take_an_instant(spark, scratch, job):
    stored = [(items.BRAND, items.LOOKUP_NAME, items.LOOKUP_PRICE, 200.0, True, 1, at(0))]
    _write(spark.createDataFrame(stored, STOCK_ROW), scratch, "stock_state")
    emptied = job in (items.brand_first_two_at_most_80, items.delete_brand_over_100)
    assert job(spark, scratch, as_of="1970-01-01T00:59:59+00:00").count() == (0 if emptied else 1)
    assert job(spark, scratch, as_of="1970-01-01T01:00:00+00:00").count() == 0


def test_units_range_and_requested_visits(spark, scratch):
    units = [100.0, 100.25, 200.0, 200.25, float("nan"), None, float("inf")]
    stored = [("B", "n", float(i), u, True, 1, at(0)) for i, u in enumerate(units)]
    _write(spark.createDataFrame(stored, STOCK_ROW), scratch, "stock_state")
    got = items.stock_units_between(spark, scratch, lo=100.0, hi=200.0, as_of="1970-01-01T00:00:01")
    assert sorted(r["available_units"] for r in got.collect()) == [100.25, 200.0]
    requests = [(1, "u", at(20), None), (2, "u", at(3), "web"), (3, "U", at(1), "api")]
    _write(
        spark.createDataFrame(requests, "request_id bigint, user_id string, requested_at timestamp, channel string"),
        scratch, "erase_requests",
    )
    _write(spark.createDataFrame([("u", 1, "i", "a", 5, at(0)), ("w", 1, "i", "a", 5, at(0))], VISIT_ROW),
           scratch, "visit_state")
    rows = visits.requested_user_visits(spark, scratch).collect()
    assert [(r["user_id"], r["requests"], r["first_requested_at"]) for r in rows] == [
        ("u", 2, at(3).replace(tzinfo=None))
    ]


def test_rack_job_takes_its_keys_and_visit_stream_resumes(spark, scratch):
    shelves = [("X", name, 1, 150.0, True, 1.0, at(0)) for name in ("a", "b", "c")]
    _write(spark.createDataFrame(shelves, RACK_ROW), scratch, "rack_state")
    _write(topic_rows(spark, ["0|9|X,c,1.5,7,true,1"]), scratch, "stock_messages")
    table = racks.racks_job(spark, scratch, prune_pair=("X", "a"), delete_pair=("X", "b"), null_pair=("X", "c"))
    assert [(r["item_name"], r["available_units"]) for r in table.collect()] == [("c", None)]
    _write(spark.createDataFrame([("u", 1, "i", "a", 5, at(0))], VISIT_ROW), scratch, "visit_state")
    _write(topic_rows(spark, ["0|1|2,5,b,i,u"]), scratch, "visit_messages")
    run = f"{scratch}/run"
    assert [r["site"] for r in visits.stream_visits_upsert(spark, scratch, run_dir=run).collect()] == ["b"]
    _write(topic_rows(spark, ["1|2|3,5,c,i,u", "2|2|3,5,d,i,w"]), scratch, "visit_messages", "append")
    resumed = visits.stream_visits_upsert(spark, scratch, run_dir=run)
    assert sorted(resumed.collect()) == sorted(visits.upsert_visits(spark, scratch).collect())


def test_reject_summary_counts_each_message_once(spark, scratch):
    _write(topic_rows(spark, ["0|0|1,5,a,i,u", "1|1|1,5", "4|4|1,5", "4|4|1,5", "5|5|x,5,a,i,u"]), scratch, "visit_messages")
    _write(topic_rows(spark, ["7|0|X,c,1.5,7,maybe,1", "8|1|X,c,1.5,7,true,1"], partition=2), scratch, "stock_messages")
    assert sorted(map(tuple, topics.reject_summary(spark, scratch).collect())) == [
        ("stock_messages", 2, "bad expired", 1, 7, 7),
        ("visit_messages", 0, "bad event_id", 1, 5, 5),
        ("visit_messages", 0, "fewer than 5 fields", 2, 1, 4),
    ]


def test_racks_are_numbered_within_brand_and_item(spark, scratch):
    shelves = [("X", "a", 9, 1.0), ("X", "a", -2, None), ("X", "a", 3, 5.0), ("X", "b", 7, 2.0), ("Y", "a", 4, 3.0)]
    _write(spark.createDataFrame([(*s, True, 1.0, at(0)) for s in shelves], RACK_ROW), scratch, "rack_state")
    assert sorted(map(tuple, racks.racks_clustering_rank(spark, scratch).collect())) == [
        ("X", "a", -2, None, 1), ("X", "a", 3, 5.0, 2), ("X", "a", 9, 1.0, 3), ("X", "b", 7, 2.0, 1), ("Y", "a", 4, 3.0, 1),
    ]


def test_round_trips_report_rows_that_a_message_cannot_hold(spark, scratch):
    stored = [("u", 1, "i", "a", 5, at(0)), ("v", 1, "i", "a,b", 5, at(0)), ("w", None, "i", "a", 5, at(0))]
    _write(spark.createDataFrame(stored, VISIT_ROW), scratch, "visit_state")
    assert sorted(map(tuple, visits.visit_round_trip(spark, scratch).collect())) == [("u", True), ("v", False), ("w", False)]
    stock = [("X", "a", 1.5, 7.0, True, 1, at(0)), ("X", "b,c", 1.5, 7.0, True, 1, at(0)), ("X", "d", 1.5, None, True, 1, at(0))]
    _write(spark.createDataFrame(stock, STOCK_ROW), scratch, "stock_state")
    assert sorted(map(tuple, items.item_round_trip(spark, scratch).collect())) == [
        ("X", "a", 1.5, True), ("X", "b,c", 1.5, False), ("X", "d", 1.5, False),
    ]
