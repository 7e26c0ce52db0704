"""Merge laws: last/first write wins against a plain-dict model, idempotence, batch splits,
and delete/insert sequences."""

from datetime import timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.operators import decode as dec
from keyflow.operators.deletes import delete_columns, delete_partition
from keyflow.operators.writes import expire, insert_if_absent, merge_batch, stamp_messages, upsert
from keyflow.spec import ITEMS, RACKS, VISITS
from tests.conftest import EPOCH, at, topic_rows

# A message: (partition, offset, seconds, user, site); made-up feed.
message = st.tuples(
    st.integers(0, 2), st.integers(0, 30), st.integers(0, 5), st.sampled_from(["a", "b", "c", "A", " a"]),
    st.sampled_from(["s1", "s2", "s3"]),
)


def _visits_df(spark, msgs):
    rows = [
        (p, o, EPOCH + timedelta(seconds=t), None, f"{o},{t},{site},ip{p},{user}") for p, o, t, user, site in msgs
    ]
    return spark.createDataFrame(
        rows, "msg_partition int, msg_offset bigint, msg_ts timestamp, msg_key string, value string"
    )


def _model(msgs, stored, last=True):
    """Plain-dict model: per user, the message with the greatest (or least) write order."""
    # Copies share (partition, offset); keep one, as the promise says they are equal.
    unique = {}
    for m in msgs:
        unique.setdefault((m[0], m[1]), m)
    table = dict(stored)
    best = {}
    for p, o, t, user, site in unique.values():
        key = (t, p, o)
        if user not in best or (key > best[user][0] if last else key < best[user][0]):
            best[user] = (key, site)
    for user, (_, site) in best.items():
        if last or user not in stored:
            table[user] = site
    return table


def _table(df):
    return {r["user_id"]: r["site"] for r in df.collect()}


def _stored(spark, sites):
    return spark.createDataFrame(
        [(u, 0, "ip", s, 0, at(0)) for u, s in sites.items()],
        "user_id string, event_id int, ip string, site string, time bigint, write_ts timestamp",
    )


settings.register_profile("spark", max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
settings.load_profile("spark")


def _dedup_by_id(msgs):
    # The same (partition, offset) always carries the same payload.
    seen = {}
    return [seen.setdefault((m[0], m[1]), m) for m in msgs]


@given(st.lists(message, max_size=25), st.integers(0, 25))
def test_upsert_matches_model_and_any_split(spark, msgs, cut):
    msgs = _dedup_by_id(msgs)
    stored = {"a": "old", "z": "keep"}
    changes = lambda ms: stamp_messages(dec.accepted(dec.decode_visits(_visits_df(spark, ms))), VISITS)
    once = upsert(_stored(spark, stored), changes(msgs), VISITS)
    assert _table(once) == _model(msgs, stored, last=True)
    split = upsert(upsert(_stored(spark, stored), changes(msgs[cut:]), VISITS), changes(msgs[:cut]), VISITS)
    assert _table(split) == _table(once)
    assert _table(upsert(once, changes(msgs), VISITS)) == _table(once)


@given(st.lists(message, max_size=25), st.integers(0, 25))
def test_insert_if_absent_matches_model_and_any_split(spark, msgs, cut):
    msgs = _dedup_by_id(msgs)
    stored = {"a": "old"}
    changes = lambda ms: stamp_messages(dec.accepted(dec.decode_visits(_visits_df(spark, ms))), VISITS)
    once = insert_if_absent(_stored(spark, stored), changes(msgs), VISITS)
    assert _table(once) == _model(msgs, stored, last=False)
    late_first = insert_if_absent(
        insert_if_absent(_stored(spark, stored), changes(msgs[cut:]), VISITS), changes(msgs[:cut]), VISITS
    )
    assert _table(late_first) == _table(once)


def _items(spark, lines):
    return stamp_messages(dec.accepted(dec.decode_items(topic_rows(spark, lines))), ITEMS)


def _racks(spark, lines):
    return stamp_messages(dec.accepted(dec.decode_items(topic_rows(spark, lines))), RACKS)


def test_delete_then_insert_again(spark):
    feed = _racks(spark, ["0|0|B,n,1.0,5.0,true,1"])
    first = insert_if_absent(feed.limit(0), feed, RACKS)
    deleted = delete_partition(first, RACKS, item_brand_name="B", item_name="n")
    assert deleted.count() == 0
    again = insert_if_absent(deleted, _racks(spark, ["1|5|B,n,2.0,7.0,false,1"]), RACKS)
    assert [r["available_units"] for r in again.collect()] == [7.0]


def test_column_delete_then_insert_if_absent_keeps_nulled_row(spark):
    first = insert_if_absent(_racks(spark, []).limit(0), _racks(spark, ["0|0|B,n,1.0,5.0,true,1"]), RACKS)
    nulled = delete_columns(first, RACKS, "item_name = 'n'", ["available_units"])
    # A stored row (tier 0) keeps blocking later first-write inserts.
    stored = nulled.drop("write_order")
    after = insert_if_absent(stored, _racks(spark, ["1|5|B,n,2.0,7.0,false,1"]), RACKS).collect()
    assert len(after) == 1 and after[0]["available_units"] is None


def test_upsert_restarts_lifetime_and_column_delete_does_not(spark):
    t = upsert(_items(spark, []).limit(0), _items(spark, ["0|0|B,n,1.0,5.0,true,1"]), ITEMS)
    nulled = delete_columns(t, ITEMS, "expired", ["available_units"])
    assert expire(nulled, ITEMS, at(3600)).count() == 0
    rewritten = upsert(nulled, _items(spark, ["1|3000|B,n,1.0,9.0,true,1"]), ITEMS)
    live = expire(rewritten, ITEMS, at(3600)).collect()
    assert [r["available_units"] for r in live] == [9.0]


def test_price_zero_signs_are_one_key(spark):
    t = upsert(_items(spark, []).limit(0), _items(spark, ["0|0|B,n,-0.0,5.0,true,1", "1|1|B,n,0.0,6.0,true,1"]), ITEMS)
    rows = t.collect()
    assert len(rows) == 1 and rows[0]["available_units"] == 6.0


def test_redelivered_copies_count_once(spark):
    lines = ["0|0|B,n,1.0,5.0,true,1", "0|0|B,n,1.0,5.0,true,1", "1|1|B,n,1.0,7.0,true,1"]
    t = upsert(_items(spark, []).limit(0), _items(spark, lines), ITEMS)
    assert [r["available_units"] for r in t.collect()] == [7.0]
    assert t.where(F.col("item_name") == "n").count() == 1


@given(st.lists(message, max_size=20), st.lists(message, max_size=20), st.booleans())
def test_batch_merge_equals_aggregate_merge(spark, first, second, last):
    first, second = _dedup_by_id(first), _dedup_by_id(second)
    second = [m for m in second if (m[0], m[1]) not in {(f[0], f[1]) for f in first}]
    changes = lambda ms: stamp_messages(dec.accepted(dec.decode_visits(_visits_df(spark, ms))), VISITS)
    stored = _stored(spark, {"a": "old", "z": "keep"})
    whole = upsert if last else insert_if_absent
    expected = whole(stored, changes(first + second), VISITS)
    stepwise = merge_batch(merge_batch(stored, changes(first), VISITS, last), changes(second), VISITS, last)
    assert _table(stepwise) == _table(expected)


def test_batch_merge_folds_zero_signs(spark):
    t = merge_batch(_items(spark, []).limit(0), _items(spark, ["0|0|B,n,-0.0,5.0,true,1"]), ITEMS)
    t = merge_batch(t, _items(spark, ["1|1|B,n,0.0,6.0,true,1"]), ITEMS)
    rows = t.collect()
    assert len(rows) == 1 and rows[0]["available_units"] == 6.0 and str(rows[0]["item_price"]) == "0.0"
