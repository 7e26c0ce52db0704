"""Decoding against a plain-Python statement of the line rules, on generated lines.

The generated lines are made up for the test: fields drawn from numbers, signs,
spaces, quotes, exponents, NaN/Infinity, overflowing values, words and non-ASCII text.
"""

import math
import re

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyflow.operators import decode as dec
from tests.conftest import topic_rows

INT = re.compile(r"[+-]?[0-9]+")
FLOAT = re.compile(r"([+-]?(?:NaN|Infinity|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?(?=[fFdD]?$)))[fFdD]?")
BLANKS = "".join(map(chr, range(33)))


def _int(text, lo, hi):
    if INT.fullmatch(text) and lo <= int(text) <= hi:
        return int(text)
    return None


def _float(text):
    text = text.strip(BLANKS)
    found = FLOAT.fullmatch(text)
    # Only numbers take a suffix.
    return float(found[1]) if found and not re.search("(NaN|Infinity).", text) else None


def _bool(text):
    return {"true": True, "false": False}.get(text.lower())


def model_item(line):
    fields = line.rstrip(",").split(",")
    if len(fields) < 6:
        return None
    price, units = _float(fields[2]), _float(fields[3])
    expired, rack = _bool(fields[4]), _int(fields[5], -32768, 32767)
    if price is None or units is None or expired is None or rack is None:
        return None
    return (fields[0], fields[1], price, units, expired, rack)


def model_visit(line):
    fields = line.rstrip(",").split(",")
    if len(fields) < 5:
        return None
    event, time = _int(fields[0], -(2**31), 2**31 - 1), _int(fields[1], -(2**63), 2**63 - 1)
    if event is None or time is None or fields[4] == "":
        return None
    return (event, time, fields[2], fields[3], fields[4])


piece = st.sampled_from(
    ["0", "7", "-3", "+12", "007", " 5", "5 ", "1.5", "12.50", "1.25E1", "2.5e-3", ".5", "5.", "1e3", "2.5f", " 7D ", "NaNd",
     "NaN", "-Infinity", "Infinity", "inf", "nan", "2147483648", "40000", "-32768", "99999999999999999999",
     "true", "FALSE", "True", "yes", "1", "", "x", "ABC", "Äbc", '"q', 'r"', "a b"]
)
line = st.lists(piece, min_size=0, max_size=8).map(",".join) | st.lists(piece, max_size=7).map(
    lambda xs: ",".join(xs) + ",,"
)

settings.register_profile("decode", max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return float(np.float32(a)) == float(np.float32(b)) or a == b
    return a == b


@settings(settings.get_profile("decode"))
@given(st.lists(line, min_size=1, max_size=40))
def test_decoders_follow_the_line_rules(spark, lines):
    df = topic_rows(spark, [f"{i}|{i}|{text}" for i, text in enumerate(lines)])
    for decoder, model, n in [(dec.decode_items, model_item, 6), (dec.decode_visits, model_visit, 5)]:
        rows = sorted(decoder(df).collect(), key=lambda r: r["msg_offset"])
        for row, text in zip(rows, lines):
            want = model(text)
            assert (row["reason"] is None) == (want is not None), (text, row["reason"])
            if want is not None:
                got = tuple(row[3 : 3 + n])
                assert all(_same(g, w) for g, w in zip(got, want)), (text, got, want)
