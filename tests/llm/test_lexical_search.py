"""Ranked lexical search, against scores summed term by term in plain Python."""

import math
import random
import re
from collections import Counter

from keyflow.llm import lexical_search as ls

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, terms string, rank int"


def terms(text):
    return [t.translate({i: i + 32 for i in range(65, 91)}) for t in TERM.findall(text or "")]


def expected(docs, items, top):
    counted = [(i, Counter(terms(text))) for i, text, *_ in docs]
    n, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in items:
        scored = []
        for i, c in counted:
            norm = 10 + 90 * c.total() * n // max(1, total)
            weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) for t in set(terms(text))}
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * norm)) for t, w in weight.items())
            if score > 0:
                scored.append((-score, i is None, i or 0))
        found += [(item, rank, None if no_id else i, -s) for rank, (s, no_id, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found, key=str)


def test_matches_scores_summed_term_by_term(spark, monkeypatch):
    """Skewed words, ties, repeated rows and items, odd texts, and more than one block of items."""
    monkeypatch.setattr(ls, "BLOCK", 7)
    monkeypatch.setattr(ls, "SUMS", 2_000)
    rng = random.Random(11)
    words = [f"w{i}" for i in range(60)] + ["Été", "日本", "X1", "it's"]
    def text(n):
        return " ".join(words[min(int(rng.expovariate(0.1)), 63)] for _ in range(n))

    docs = [(i, text(rng.randint(1, 80)), "t", 1) for i in range(200)]
    docs += [docs[3], (300, docs[3][1], "t", 1), (301, None, "t", 1), (302, "", "t", 1), (303, "-- !", "t", 1), (None, docs[5][1], "t", 1)]
    items = [(i, text(12)) for i in range(18)] + [(18, None), (19, "??"), (20, "unknown word"), (2, text(5)), (None, "w0 W0 w1")]
    got = ls.ranked_documents(spark.createDataFrame(docs, SCHEMA).repartition(3), spark.createDataFrame(items, "item_id long, text string"), top=6)
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs, items, 6)


def test_every_item_is_the_sum_of_its_terms_and_shared_parts_are_summed_once():
    rng = random.Random(2)
    items = [set(rng.choices(range(40), k=12)) | {40, 41} for _ in range(30)] + [set(), {7}]
    sums, parts = ls.sharing_graph(items)
    first = max(set().union(*items)) + 1
    held = {t: [t] for t in range(first)}
    for node, added in enumerate(sums, first):
        held[node] = [t for part in added for t in held[part]]
    for item, nodes in zip(items, parts, strict=True):
        assert sorted(t for node in nodes for t in held[node]) == sorted(item)
    assert sum(map(len, sums)) + sum(map(len, parts)) < 0.8 * sum(map(len, items))


def test_empty_tables(spark):
    none, item = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ls.ranked_documents(none, item).count() == 0
    assert ls.ranked_documents(none.selectExpr("1L as doc_id", "'a' as text"), item.where("false")).count() == 0
