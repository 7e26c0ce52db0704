"""Ranked lexical search for many items at once, which shares the sums that items have in common.

An item's score for a document is the sum of what its terms add.  Terms that the
same items hold are summed first.  Then the pair of sums that most items share is
joined, again and again, until no two items share a pair.  The result is a graph
in which every shared part is summed once for each document, whatever the number of items
that build on it.

The documents are read once.  What is kept of them are their lengths and their
occurrences of the items' terms.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.flat import LOWER, prefix_sums, span_hashes, spans, text_of, text_runs
from keyflow.llm.tables import stored

TOP = 10
#: Items that are searched for together.
BLOCK = 1_000
#: Percent of a document's length in the length norm.
LENGTH_PERCENT = 90
#: The most widely held sums of an item that may be joined with others; the rest are added one by one.
SHARED = 64
#: Sums that are held at once for a run of documents.
SUMS = 4_000_000

_TERM = np.zeros(256, bool)
_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def text_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, with A-Z in lower case, and the index of each text's first one."""
    starts, ends, first = spans(_TERM[data], offsets)
    return span_hashes(prefix_sums(LOWER[data]), starts, ends), first


def sharing_graph(items: list[set[int]]) -> tuple[list[list[int]], list[list[int]]]:
    """What each sum adds up, and the sums that make up each item.

    The sums are numbered after the terms, in an order in which each one only needs
    earlier ones.  Every item is the sum of different terms.
    """
    holders = defaultdict(list)
    for number, item in enumerate(items):
        for term in item:
            holders[term].append(number)
    together = defaultdict(list)
    for term, held_by in sorted(holders.items()):
        together[tuple(held_by)].append(term)
    n_terms = max(holders, default=-1) + 1
    sums, parts, width = [], [set() for _ in items], {}
    for held_by, terms in together.items():
        node = terms[0]
        if len(terms) > 1:
            node = n_terms + len(sums)
            sums.append(terms)
        width[node] = len(held_by)
        for number in held_by:
            parts[number].add(node)

    def joinable(number: int) -> list[int]:
        shared = sorted((-width[node], node) for node in parts[number] if width[node] > 1)
        return sorted(node for _, node in shared[:SHARED])

    pairs = Counter(pair for number in range(len(items)) for pair in combinations(joinable(number), 2))
    while pairs:
        pair, count = max(pairs.items(), key=lambda x: (x[1], x[0]))
        if count < 2:
            break
        node = n_terms + len(sums)
        sums.append(list(pair))
        holding = [number for number, held in enumerate(parts) if held.issuperset(pair)]
        width[node] = len(holding)
        for number in holding:
            pairs.subtract(combinations(joinable(number), 2))
            parts[number] = parts[number] - set(pair) | {node}
            pairs.update(combinations(joinable(number), 2))
        pairs = +pairs
    return sums, [sorted(held) for held in parts]


def occurrences(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, the number of terms, and which of the sorted ``vocabulary`` a document holds, with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_runs(batch.column(1)):
                hashes, first = text_terms(data, offsets)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[at] == hashes
                found, counts = np.unique(text_of(first)[known] * len(vocabulary) + at[known], return_counts=True)
                texts, terms = np.divmod(found, len(vocabulary))
                ends = pa.array(np.searchsorted(texts, np.arange(high - low + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (terms, counts)]
                yield pa.record_batch([batch.column(0)[low:high], pa.array(np.diff(first)), *lists], ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def _search_block(docs: DataFrame, items: list[tuple[int, np.ndarray]], top: int, length_percent: int) -> DataFrame:
    """The best documents for items given by number and term hashes."""
    vocabulary = np.unique(np.concatenate([hashes for _, hashes in items]))
    sums, parts = sharing_graph([set(np.searchsorted(vocabulary, hashes).tolist()) for _, hashes in items])
    numbers = np.array([number for number, _ in items], np.int64)
    held = stored(occurrences(docs, vocabulary), "term-occurrences")
    n_docs, n_all = held.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = {r.term: r.n for r in held.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect()}
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)
    width = len(vocabulary) + len(sums)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * 4  # item, score, document, and whether it lacks an id
        for whole in batches:
            for low in range(0, len(whole), max(1, SUMS // width)):
                batch = whole.slice(low, max(1, SUMS // width))
                length = batch.column(1).to_numpy()
                norm = 100 - length_percent + length_percent * length * n_docs // max(1, n_all)
                terms, counts = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy().astype(np.int64)
                row = text_of(batch.column(2).offsets.to_numpy())
                table = np.zeros((width, len(batch)), np.int64)
                table[terms, row] = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * norm[row]))
                for node, added in enumerate(sums, len(vocabulary)):
                    table[node] = table[added].sum(0)
                scores = np.array([table[added].sum(0) for added in parts])
                least = np.sort(scores, axis=1)[:, -top:][:, :1]  # fewer than ``top`` documents are all taken
                item, at = np.nonzero((scores >= least) & (scores > 0))
                ids, unnamed = batch.column(0).fill_null(0).to_numpy(), batch.column(0).is_null().to_numpy(zero_copy_only=False)
                new = (numbers[item], scores[item, at], ids[at], unnamed[at].astype(np.int64))
                best = [np.concatenate(x) for x in zip(best, new, strict=True)]
                order = np.lexsort((best[2], best[3], -best[1], best[0]))
                place = np.arange(len(order)) - np.searchsorted(best[0][order], best[0][order])
                best = [x[order[place < top]] for x in best]
        yield pa.record_batch(
            [pa.array(best[0]), pa.array(best[2], mask=best[3] == 1), pa.array(best[1])], ["number", "doc_id", "score"]
        )

    return held.mapInArrow(score, "number long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP, length_percent: int = LENGTH_PERCENT) -> DataFrame:
    """The ``top`` documents of the highest scores for each item: item_id, rank, doc_id and score.

    ``items`` has item_id and text.  A term is a run of ASCII letters, digits and
    any characters beyond ASCII; only A-Z are lower-cased.  Scores are those of BM25 with k1 = 0.8
    in whole numbers, and count each term of an item once.  Equal scores go by
    ascending doc_id, rows without an id last; repeated rows are documents of
    their own.  Documents that share no term with an item aren't returned, so null and
    empty texts never are.  Repeated items are searched for one by one.
    """
    named = stored(items.select("item_id", "text").withColumn("number", F.monotonically_increasing_id()), "search-items")
    blocks = max(1, -(-named.count() // BLOCK))
    found = []
    for block in range(blocks):
        rows = named.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block).select("number", "text").toArrow().combine_chunks()
        texts = []
        for low, high, data, offsets in text_runs(rows["text"].combine_chunks()):
            hashes, first = text_terms(data, offsets)
            texts += [hashes[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        chosen = [(number, hashes) for number, hashes in zip(rows["number"].to_pylist(), texts, strict=True) if len(hashes)]
        if chosen:
            found.append(_search_block(docs, chosen, top, length_percent))
    if not found:
        none = "cast(null as int) as rank", "cast(null as long) as doc_id", "cast(null as long) as score"
        return named.where("false").selectExpr("item_id", *none)
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(named.select("number", "item_id"), "number").select("item_id", F.col("rank").cast("int"), "doc_id", "score")
