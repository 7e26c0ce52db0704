"""Hard negatives, against all inner products of small made-up vectors."""

import math
import random

import pytest

from keyflow.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, leaf int"


def expected(rows, anchors, k, percent, scale):
    """Positives and negatives by comparing every pair."""
    sound = {}
    for i, vector, label, *_ in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            sound[i] = max(sound.get(i, (-1,)), (label, [math.floor(scale * x) for x in vector]))
    found = []
    for a in filter(anchors, sound):
        label, anchor = sound[a]
        scored = sorted((-sum(x * y for x, y in zip(anchor, v)), i, other) for i, (other, v) in sound.items())
        for positive, p, _ in [s for s in scored if s[2] == label and s[1] != a][:k]:
            near = [s for s in scored if s[2] != label and -percent * positive <= -100 * s[0] <= -100 * positive][:k]
            found += [(a, p, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("coarse", [False, True])
def test_matches_all_inner_products(spark, monkeypatch, coarse):
    """Small leaves, slabs and blocks; ``coarse`` vectors have many equal scores and copies."""
    monkeypatch.setattr(hn, "LEAF", 8)
    monkeypatch.setattr(hn, "SLAB", 90)
    monkeypatch.setattr(hn, "BLOCK", 40)
    rng = random.Random(3)
    value = (lambda: float(rng.choice([0, 1]))) if coarse else (lambda: rng.gauss(0.2, 0.5))
    rows = [(i, [value() for _ in range(6)], rng.randrange(3), "v", 1) for i in range(400)]
    rows += [(500 + i, [1.0] * 6, 1, "v", 1) for i in range(60)]
    rows += [rows[0], (None, [1.0] * 6, 0, "v", 1), (600, None, 0, "v", 1), (601, [1.0] * 6, None, "v", 1), (602, [1.0, None], 0, "v", 1)]
    rows += [(603, [float("nan")] * 6, 0, "v", 1), (604, [float("inf")] * 6, 0, "v", 1), (610, [2.0], 0, "v", 1), (620, [], 0, "v", 1)]
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id % 20 = 0", 3, 70, 16)
    assert sorted(map(tuple, got.collect())) == expected(rows, lambda i: i % 20 == 0, 3, 70, 16)


def test_leaves_hold_near_rows_and_no_row_is_lost():
    import numpy as np

    vectors = np.random.default_rng(1).normal(size=(1000, 3))
    order = hn.tile(vectors, 50)
    assert sorted(order) == list(range(1000))
    spread = np.mean([vectors[order[i : i + 50]].std(0).max() for i in range(0, 1000, 50)])
    assert spread < 0.7 * vectors.std(0).max()


def test_empty_tables_and_too_large_components(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), "true").count() == 0
    large = spark.createDataFrame([(1, [1e12, 1e12], 0, "v", 1)], SCHEMA)
    with pytest.raises(ValueError, match="smaller scale"):
        hn.hard_negatives(large, "true")
