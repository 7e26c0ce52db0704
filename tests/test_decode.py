"""Decoding edge cases, strict and quarantine modes, and encode/decode round trips."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyflow.functions.fields import split_fields
from keyflow.operators import decode as dec
from keyflow.operators.encode import encode_items, encode_visits
from keyflow.operators.writes import conform
from keyflow.spec import ITEMS
from tests.conftest import topic_rows

# (message, accepted?, expected typed fields when accepted); made-up lines.
VISIT_CASES = [
    ("1,1000,s,i,u,extra", True, (1, 1000, "s", "i", "u")),
    ("1,1000,,i,u", True, (1, 1000, "", "i", "u")),
    ("+1,1000,s,i,u", True, (1, 1000, "s", "i", "u")),
    ('1,1000,"a,b",i,u', True, (1, 1000, '"a', 'b"', "i")),
    ("-0,-5,s,i,u", True, (0, -5, "s", "i", "u")),
    ("1,1000,s,i", False, None),
    ("1,1000,s,i,", False, None),
    ("1,1000,s,i,u,,,", True, (1, 1000, "s", "i", "u")),
    ("1, 1000,s,i,u", False, None),
    ("1,1000 ,s,i,u", False, None),
    ("2147483648,1000,s,i,u", False, None),
    ("1,9223372036854775808,s,i,u", False, None),
    ("1,1.0,s,i,u", False, None),
    ("1,time,s,i,u", False, None),
    (",,,,", False, None),
    ("", False, None),
    ("1,1000,Ünï,i,USER ", True, (1, 1000, "Ünï", "i", "USER ")),
]

ITEM_CASES = [
    ("ABC,toys,1.0E-4,5.0,TRUE,1", True, ("ABC", "toys", 1.0e-4, 5.0, True, 1)),
    ("ABC,toys,1.25E1,-0.25,false,-1", True, ("ABC", "toys", 12.5, -0.25, False, -1)),
    ("ABC,toys,12.50,NaN,False,0", True, ("ABC", "toys", 12.5, None, False, 0)),
    ("ABC,toys,1.5,Infinity,true,49", True, ("ABC", "toys", 1.5, float("inf"), True, 49)),
    ("ABC,toys, 12.5,\t12.5f ,true,1", True, ("ABC", "toys", 12.5, 12.5, True, 1)),
    ("ABC,toys,0x1.8p3,1e1D,true,1", True, ("ABC", "toys", 12.0, 10.0, True, 1)),
    ("ABC,toys,nan,5.0,true,1", False, None),
    ("ABC,toys,NaNf,5.0,true,1", False, None),
    ("ABC,toys,1 .5,5.0,true,1", False, None),
    ("ABC,toys,0x18,5.0,true,1", False, None),
    ("ABC,toys,\u00a01.5,5.0,true,1", False, None),
    ("ABC,toys,1.5,5.0,yes,1", False, None),
    ("ABC,toys,1.5,5.0,1,1", False, None),
    ("ABC,toys,1.5,5.0,true,40000", False, None),
    ("ABC,toys,1.5,5.0,true,3.0", False, None),
    ("ABC,toys,1.5,5,0,true,3", False, None),
    ("ABC,toys,1.5", False, None),
    (",toys,1.5,5.0,true,1", True, ("", "toys", 1.5, 5.0, True, 1)),
    ("ÄBC,toys,1.5,5.0,true,1", True, ("ÄBC", "toys", 1.5, 5.0, True, 1)),
]


def _lines(cases):
    return [f"{i}|{i}|{m}" for i, (m, _, _) in enumerate(cases)]


@pytest.mark.parametrize("cases,decoder,n", [(VISIT_CASES, dec.decode_visits, 5), (ITEM_CASES, dec.decode_items, 6)])
def test_accept_and_reject(spark, cases, decoder, n):
    decoded = decoder(topic_rows(spark, _lines(cases))).orderBy("msg_offset").collect()
    for row, (message, ok, expected) in zip(decoded, cases):
        assert (row["reason"] is None) == ok, (message, row["reason"])
        if ok:
            got = tuple(row[3 : 3 + n])
            for g, e in zip(got, expected):
                if e is None:  # NaN
                    assert g != g
                elif isinstance(e, float):
                    assert float(np.float32(g)) == float(np.float32(e)), (message, got)
                else:
                    assert g == e, (message, got)


def test_null_value_is_rejected(spark):
    df = topic_rows(spark, ["0|0|x"]).withColumn("value", F.lit(None).cast("string"))
    assert dec.decode_visits(df).collect()[0]["reason"] == "null value"


def test_split_keeps_inner_and_drops_trailing_empties(spark):
    df = spark.createDataFrame([("a,,b,,",), ("",), (",,,",), ('"q,r"',), ("a,\n",)], "v string")
    got = [r[0] for r in df.select(split_fields("v")).collect()]
    assert got == [["a", "", "b"], [""], [], ['"q', 'r"'], ["a", "\n"]]


def test_accepted_and_rejected_partition_the_input(spark):
    df = topic_rows(spark, _lines(ITEM_CASES))
    decoded = dec.decode_items(df)
    assert dec.accepted(decoded).count() + dec.rejected(decoded).count() == len(ITEM_CASES)


def test_strict_mode_fails_on_first_reject(spark):
    df = topic_rows(spark, _lines(VISIT_CASES))
    with pytest.raises(Exception, match="undecodable message"):
        dec.accepted(dec.fail_on_reject(dec.decode_visits(df))).collect()


def test_strict_mode_passes_clean_feed(spark):
    df = topic_rows(spark, ["0|0|1,2,s,i,u"])
    assert dec.accepted(dec.fail_on_reject(dec.decode_visits(df))).count() == 1


def test_itemdata_rules_reject_empty_and_non_ascii_brand(spark):
    decoded = dec.accepted(dec.decode_items(topic_rows(spark, _lines(ITEM_CASES))))
    checked = conform(decoded.withColumn("reason", F.lit(None).cast("string")), ITEMS)
    reasons = {r["item_brand_name"]: r["reason"] for r in checked.collect()}
    assert reasons[""] == "empty item_brand_name"
    assert reasons["ÄBC"] == "non-ASCII item_brand_name"
    assert reasons["ABC"] is None


def test_visit_round_trip(spark):
    rows = spark.createDataFrame(
        [
            ("u1", 7, "10.0.0.1", "s", 1000),
            ("u2", -3, "ip", "", -1),
            ("u3", 1, "ip", "has,comma", 5),
            ("u4", None, "ip", "s", 5),
            ("", 1, "ip", "s", 5),
        ],
        "user_id string, event_id int, ip string, site string, time bigint",
    )
    enc = encode_visits(rows).orderBy("user_id").collect()
    ok = {r["user_id"]: r["reason"] is None for r in enc}
    assert ok == {"": False, "u1": True, "u2": True, "u3": False, "u4": False}
    good = [r for r in enc if r["reason"] is None]
    back = dec.decode_visits(
        spark.createDataFrame(
            [(0, i, None, r["key"], r["value"]) for i, r in enumerate(good)],
            "msg_partition int, msg_offset bigint, msg_ts timestamp, msg_key string, value string",
        )
    ).orderBy("msg_offset").collect()
    assert [(b["user_id"], b["event_id"], b["site"]) for b in back] == [("u1", 7, "s"), ("u2", -3, "")]


def test_item_round_trip_floats(spark):
    values = [0.1, 1.0e-4, 3.4028235e38, -0.0, 12.5]
    rows = spark.createDataFrame(
        [("B", "n", v, v * 3, True, 1) for v in values] + [("B", "n", 1.0, float("nan"), False, 2)],
        "item_brand_name string, item_name string, item_price float, available_units double, "
        "expired boolean, rack_number smallint",
    )
    enc = encode_items(rows, carry=("item_price", "available_units"))
    msgs = enc.select(
        F.lit(0).alias("msg_partition"), F.monotonically_increasing_id().alias("msg_offset"),
        F.lit(None).cast("timestamp").alias("msg_ts"), F.col("key").alias("msg_key"), "value",
        F.col("item_price").alias("p0"), F.col("available_units").alias("u0"),
    )
    back = dec.decode_items(msgs, keep=("p0", "u0")).collect()
    assert all(r["reason"] is None for r in back)
    for r in back:
        assert r["item_price"] == r["p0"]
        assert r["available_units"] == r["u0"] or (r["u0"] != r["u0"] and r["available_units"] != r["available_units"])


def test_hold_to_types_flags_values_that_do_not_fit(spark):
    from keyflow.operators.writes import hold_to_types
    from keyflow.spec import RACKS

    rows = spark.createDataFrame(
        [("B", "n", 3, 5.0, True, 1.5), ("B", "n", 40000, 5.0, True, 1.5), ("B", "n", None, 5.0, True, 1.5)],
        "item_brand_name string, item_name string, rack_number int, available_units double, "
        "expired boolean, item_price double",
    )
    held = hold_to_types(rows, RACKS).collect()
    assert [r["reason"] for r in held] == [None, "bad rack_number", None]
    assert dict(hold_to_types(rows, RACKS).dtypes)["rack_number"] == "smallint"


def test_epoch_millis(spark):
    from keyflow.functions import epoch_millis
    from tests.conftest import at

    df = spark.createDataFrame([(at(1),)], "ts timestamp")
    assert df.select(epoch_millis(F.col("ts"))).collect()[0][0] == 1000
