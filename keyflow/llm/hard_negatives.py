"""Hard negatives by inner product, from an R-tree packed by sort-tile-recursive ordering.

Spark sorts the vectors into slabs by their most spread component.  Each slab is
tiled by further components down to leaves of neighbouring vectors.  The box around a
leaf holds every component in an interval, and so gives the interval of its inner
products with a query.  A search visits leaves from the best upper end on.
It leaves out those whose interval misses the score window or ends
strictly below the k-th score found so far; at equal scores a smaller id may still win.

Queries are taken in blocks of bounded size, each of which goes through the whole tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import stored
from keyflow.llm.tokens import ragged

SCALE = 256
LEAF, SLAB = 128, 1 << 13
#: Components of the anchors that are searched for at once, with all their windows.
BLOCK = 1 << 19
PER_LIST = 5
#: Percent of the positive's score that a negative's score must reach.
LEAST_PERCENT = 80
#: Scores stay below this bound, so that sums in doubles are exact.
EXACT = 1 << 53


def whole_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, label and vector, with components in steps of ``1 / scale``; one row per id.

    Rows with a null id, label or vector, or any null or non-finite component, are left out.
    Of rows with one id, that with the greatest label and vector counts.
    """
    component = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall(component, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    clean = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(sound)
    vector = F.transform(component, lambda x: F.floor(x * scale).cast("long")).alias("vector")
    clean = clean.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), vector).alias("row"))
    return clean.groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*")


def tile(vectors: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The order of the rows in which every ``leaf`` of them lie close together: the widest component halves each tile."""
    order, done = [np.arange(len(vectors))], []
    while order:
        part = order.pop()
        if len(part) <= leaf:
            done.append(part)
            continue
        values = vectors[part]
        part = part[np.argsort(values[:, np.argmax(values.std(0))], kind="stable")]
        middle = (len(part) // leaf + 1) // 2 * leaf
        order += [part[middle:], part[:middle]]
    return np.concatenate(done) if done else np.zeros(0, np.int64)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of doubles; components that a shorter vector lacks are 0."""
    rows = np.zeros((len(column), width))
    sizes = np.diff(column.offsets.to_numpy())
    rows[np.repeat(np.arange(len(column)), sizes), ragged(np.zeros(len(sizes), np.int64), sizes)] = column.flatten().to_numpy()
    return rows


def packed_tree(vectors: DataFrame, width: int) -> DataFrame:
    """The vectors in tree order: slabs by the most spread component, divided at equal values by id, and tiles within."""
    spread = vectors.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.stddev("x").alias("s"))
    widest = spread.orderBy(F.desc("s"), "at").first()
    at = widest["at"] if widest else 0
    slabs = max(1, -(-vectors.count() // SLAB))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiled = batch.take(pa.array(tile(matrix(batch.column(2), width))))
            yield tiled.append_column("leaf", pa.array(np.arange(len(batch), dtype=np.int32) // LEAF))

    ranged = vectors.repartitionByRange(slabs, F.get("vector", F.lit(at)), "vec_id")
    packed = ranged.select("vec_id", "label", "vector").mapInArrow(pack, "vec_id long, label long, vector array<long>, leaf int")
    return stored(packed, "vector-tree")


class Found:
    """The ``k`` best rows of each query so far, and the score and id of the last one, which a new row must surpass."""

    def __init__(self, least: np.ndarray, k: int):
        self.k, self.bound, self.last = k, least.astype(np.float64), np.full(len(least), np.iinfo(np.int64).max)
        self.query, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == self.k - 1
        self.bound[query[last]], self.last[query[last]] = score[last], ids[last]
        best = place < self.k
        self.query, self.score, self.id = query[best], score[best], ids[best]


def search(
    queries: dict[str, np.ndarray], leaf_of: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, found: Found, same: bool
) -> None:
    """Search the leaves of one batch of the tree for rows of the queries' label, or of other labels.

    A query has an id, label, vector, and the least and most score that it accepts.
    """
    starts = np.append(0, np.flatnonzero(np.diff(leaf_of)) + 1)
    ends = np.append(starts[1:], len(vectors))
    low, high = np.minimum.reduceat(vectors, starts), np.maximum.reduceat(vectors, starts)
    up, down = np.maximum(queries["vector"], 0), np.minimum(queries["vector"], 0)
    upper = up @ high.T + down @ low.T
    upper[up @ low.T + down @ high.T > queries["most"][:, None]] = -np.inf
    order = np.argsort(-upper, axis=1)
    going = np.arange(len(order))
    for step in range(len(starts)):
        going = going[upper[going, order[going, step]] >= found.bound[going]]
        if not len(going):
            return
        hits = []
        leaves = order[going, step]
        for leaf in np.unique(leaves):
            group = going[leaves == leaf]
            rows = slice(starts[leaf], ends[leaf])
            scores, bound = queries["vector"][group] @ vectors[rows].T, found.bound[group, None]
            fits = (scores > bound) | (scores == bound) & (ids[rows] <= found.last[group, None])
            fits &= scores <= queries["most"][group, None]
            fits &= (labels[rows] == queries["label"][group, None]) == same
            if same:
                fits &= ids[rows] != queries["id"][group, None]
            query, row = np.nonzero(fits)
            hits.append((group[query], scores[query, row].astype(np.int64), ids[rows][row]))
        found.add(*(np.concatenate(x) for x in zip(*hits, strict=True)))


def nearest(tree: DataFrame, queries: DataFrame, width: int, k: int, same: bool) -> DataFrame:
    """The ``k`` best rows for each query of a bounded block: query, rank, id and score.

    ``queries`` has query, id, label, vector, least and most, where null sets no limit.
    """
    rows = queries.toArrow().combine_chunks()
    column = {name: rows[name].combine_chunks() for name in rows.column_names}
    block = {name: column[name].to_numpy(zero_copy_only=False) for name in ("query", "id", "label")}
    block["vector"] = matrix(column["vector"], width)
    block["least"] = column["least"].cast(pa.float64()).fill_null(-np.inf).to_numpy()
    block["most"] = column["most"].cast(pa.float64()).fill_null(np.inf).to_numpy()
    shared = tree.sparkSession.sparkContext.broadcast(block)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        found = Found(block["least"], k)
        for batch in batches:
            if len(batch):
                ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                search(block, batch.column(3).to_numpy(), ids, labels, matrix(batch.column(2), width), found, same)
        yield pa.record_batch(
            [pa.array(block["query"][found.query]), pa.array(found.id), pa.array(found.score)], ["query", "found_id", "score"]
        )

    best = Window.partitionBy("query").orderBy(F.desc("score"), "found_id")
    found = tree.mapInArrow(visit, "query long, found_id long, score long").withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, anchors: str, per_list: int = PER_LIST, least_percent: int = LEAST_PERCENT, scale: int = SCALE
) -> DataFrame:
    """Negatives that score almost as high as a positive, for the rows that the condition ``anchors`` selects.

    ``rows`` has vec_id, label and embedding.  A row's score is its integer inner
    product with the anchor.  An anchor's positives are its ``per_list`` best other rows of
    its label.  For each, the result has the best ``per_list`` rows of other
    labels that score at most as high and at least ``least_percent`` percent of it: anchor_id, positive_id,
    rank, negative_id, positive_score and negative_score.  Equal scores go by
    smaller id.  ``whole_vectors`` says which rows take part.  Missing components
    of shorter vectors are 0.  An empty table gives an empty result.
    """
    vectors = stored(whole_vectors(rows, scale), "whole-vectors")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x.cast("double"))
    width, longest = vectors.agg(F.max(F.size("vector")), F.max(length)).first()
    if (longest or 0) >= EXACT:
        raise ValueError("components are too large for exact scores; take a smaller scale")
    width = width or 0
    tree = packed_tree(vectors, width)
    queries = vectors.where(anchors).select(F.col("vec_id").alias("id"), "label", "vector")
    blocks = max(1, -(-queries.count() * width // BLOCK))
    results = []
    for block in range(blocks):
        chosen = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
        free = chosen.select(F.col("id").alias("query"), "*", F.lit(None).alias("least"), F.lit(None).alias("most"))
        positives = nearest(tree, free, width, per_list, same=True)
        positives = stored(positives.withColumn("number", F.monotonically_increasing_id()), "positives")
        least = F.ceil(F.col("score") * least_percent / 100)
        windows = positives.join(chosen, positives["query"] == chosen["id"]).select(
            F.col("number").alias("query"), "id", "label", "vector", least.alias("least"), F.col("score").alias("most")
        )
        negatives = nearest(tree, windows, width, per_list, same=False)
        named = positives.select(
            F.col("number").alias("query"), F.col("query").alias("anchor_id"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")
        )
        found = negatives.join(named, "query").select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"),
        )
        results.append(stored(found, "hard-negatives"))
    return reduce(DataFrame.unionByName, results)
