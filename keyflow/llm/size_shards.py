"""Shards of near-equal bytes: sampled splitters cut the key range, and overfull ranges are divided again.

The key is a hash of the text, so equal texts lie side by side.  Splitters are
quantiles of a size-weighted sample.  Ranges that hold far more than their share
are divided again by key; a text with very many copies gets a range of its own, and
only such a range is divided by document.  Sums over the ranges then
give each document its exact position in the whole order, in bytes and in rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import stored

SHARDS = 8
#: Documents that a range holds, about; and the most ranges and samples that are held at once.
RANGE_DOCS = 50_000
MAX_RANGES = 20_000
SAMPLES_PER_RANGE = 30


def _splitters(keyed: DataFrame, ranges: int, total: int) -> np.ndarray:
    """Quantile boundaries of a sample in which a document's chance grows with its size."""
    if ranges == 1:
        return np.zeros(0, np.int64)
    share = ranges * SAMPLES_PER_RANGE / total
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 40)) / float(1 << 40)
    drawn = keyed.where(chance < F.col("size") * share).select("key", F.greatest(F.lit(1.0), F.col("size") * share))
    rows = np.array(drawn.collect(), object).reshape(-1, 2)
    order = np.argsort(rows[:, 0].astype(np.int64))
    keys, weights = rows[order, 0].astype(np.int64), np.cumsum(rows[order, 1].astype(float))
    if not len(keys):
        return keys
    return np.unique(keys[np.searchsorted(weights, weights[-1] * np.arange(1, ranges) / ranges)])


def _finer(splitters: np.ndarray, full: dict[int, int], hot: dict[int, int], range_docs: int) -> np.ndarray:
    """More splitters: around each hot key, and at even steps through the ranges that are full without these keys."""
    ends = [-(1 << 63), *splitters.tolist(), 1 << 63]
    found = {*splitters.tolist(), *hot, *(key + 1 for key in hot)}
    within = np.searchsorted(splitters, np.array(list(hot), np.int64), "right")
    others = dict(full)
    for at, n in zip(within.tolist(), hot.values(), strict=True):
        others[at] -= n
    for at, n in others.items():
        steps = -(-n // range_docs)
        found.update(ends[at] + (ends[at + 1] - ends[at]) * i // steps for i in range(1, steps))
    return np.array(sorted(key for key in found if key < 1 << 63), np.int64)


def size_shards(docs: DataFrame, shards: int = SHARDS, range_docs: int = RANGE_DOCS) -> DataFrame:
    """One row per document: size, text_crc32, shard, and slot, its place in the shard.

    The size is the UTF-8 length plus 1, with a null text as empty.  A shard's
    bytes differ from an equal share by one document, or by one group of equal
    texts where that is under a hundredth of a shard; such groups stay together.
    An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        ),
        "shard-keys",
    )
    n_docs, total = keyed.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = min(MAX_RANGES, max(1, -(-n_docs // range_docs)))
    splitters = _splitters(keyed, ranges, total)

    def ranged_by(splitters: np.ndarray) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = np.searchsorted(splitters, batch.column("key").to_numpy(), "right")
                yield batch.append_column("range", pa.array(found.astype(np.int32)))

        return keyed.mapInArrow(find, "doc_id long, size long, text_crc32 long, key long, range int")

    ranged = ranged_by(splitters)
    full = {r.range: r.n for r in ranged.groupBy("range").agg(F.count("*").alias("n")).where(F.col("n") > 2 * range_docs).collect()}
    parts = {}
    if full:
        hot = {r.key: r.n for r in keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > 2 * range_docs).collect()}
        splitters = _finer(splitters, full, hot, range_docs)
        ranged = ranged_by(splitters)
        parts = {int(np.searchsorted(splitters, key, "right")): -(-n // range_docs) for key, n in hot.items()}
    part = F.lit(0)
    if parts:
        divided = F.create_map(*(F.lit(x) for pair in parts.items() for x in pair))
        part = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.try_element_at(divided, F.col("range"))), F.lit(0)).cast("int")
    ranged = ranged.withColumn("part", part)

    cells = ranged.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    cells = sorted(cells, key=lambda r: (r.range, r.part))
    hot_bytes = {at: sum(r.bytes for r in cells if r.range == at) for at in parts}
    before, rows, hot_start = [], [0, 0], {}
    for r in cells:
        start = hot_start.setdefault(r.range, rows[0])
        whole = hot_bytes.get(r.range, total) <= total / shards / 100  # all parts of the text go where the first one goes
        before.append((r.range, r.part, start if whole else rows[0], rows[1]))
        rows = [rows[0] + r.bytes, rows[1] + r.rows]
    starts = keyed.sparkSession.createDataFrame(before, "range int, part int, bytes_before long, rows_before long")

    cell = Window.partitionBy("range", "part")
    order = cell.orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same = Window.partitionBy("range", "part", "key")
    together = F.col("copies_size") <= total / shards / 100
    placed = (
        ranged.withColumn("place", F.sum("size").over(order) - F.col("size"))
        .withColumn("row", F.row_number().over(cell.orderBy("key", "doc_id")) - 1)
        .withColumns({"copies_size": F.sum("size").over(same), "copies_place": F.min("place").over(same)})
        .join(F.broadcast(starts), ["range", "part"])
        .withColumn("at", F.col("bytes_before") + F.when(together, F.col("copies_place")).otherwise(F.col("place")))
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.least(F.lit(shards - 1), F.floor(F.col("at") * shards / total)).cast("int").alias("shard"),
            (F.col("rows_before") + F.col("row")).alias("row"),
        )
    )
    placed = stored(placed, "shard-rows")
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")
    )
