"""Best-fit packing of tokenised documents into sequences, in bulk-synchronous supersteps.

Documents of equal length form a run, and so do sequences with equal gaps.  There
are at most as many runs of lengths as a sequence has tokens, however many
documents there are.  A superstep takes the longest run left, sweeps the gaps
upwards to the successor of its length, puts one document into each sequence of
that run in the order of their ranks, and updates the gaps; it opens new
sequences once no gap is wide enough.  Spark range-sorts and ranks the
documents, and each one finds its place by its rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import stored
from keyflow.llm.tokens import Encoder, tokenizer_folder

SEQUENCE = 2048
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Id 0, which ends each document.
END = bytes(4)
#: Pieces that one task ranks, about.
RANKED = 200_000


def document_pieces(docs: DataFrame, limit: int = SEQUENCE, tokenizer: str | None = None) -> DataFrame:
    """Encode each document, end it with id 0, and cut those longer than ``limit``; only the first piece is shorter."""
    folder = tokenizer_folder(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(folder)
        for batch in batches:
            rows = []
            for low, high, ids, offsets in encoder.encode(batch.column(1)):
                data = memoryview(ids.astype("<u4").tobytes())
                doc_ids = batch.column(0)[low:high].to_pylist()
                for doc_id, first, last in zip(doc_ids, offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    total = last - first + 1
                    start, end = 0, (total - 1) % limit + 1
                    for piece in range(-(-total // limit)):
                        crc = zlib.crc32(data[4 * (first + start) : 4 * min(first + end, last)])
                        if end == total:
                            crc = zlib.crc32(END, crc)
                        rows.append((doc_id, piece, start, end - start, crc))
                        start, end = end, end + limit
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch(
                [pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def fit_runs(counts: dict[int, int], limit: int) -> tuple[np.ndarray, int]:
    """Where ranked documents go, and the number of sequences.

    ``counts`` holds the number of documents of each length.  Rows are first
    rank, first sequence and offset, in the order of rank; ranks run through
    the documents from the longest to the shortest.
    """
    gaps: list[int] = []  # sorted
    open_runs: dict[int, list[tuple[int, int]]] = {}  # by gap: first sequence, number of sequences
    places, rank, sequences = [], 0, 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                gap, first, n = limit, sequences, -(-left // (limit // length))
                sequences += n
            else:
                gap = gaps[at]
                first, n = open_runs[gap].pop()
                if not open_runs[gap]:
                    del open_runs[gap], gaps[at]
            filled = min(n, left)
            places.append((rank, first, limit - gap))
            rank, left = rank + filled, left - filled
            for rest, start, size in ((gap - length, first, filled), (gap, first + filled, n - filled)):
                if rest and size:
                    if rest not in open_runs:
                        insort(gaps, rest)
                    open_runs.setdefault(rest, []).append((start, size))
    return np.array(places, np.int64).reshape(-1, 3), sequences


def _ranked(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Number the pieces from the longest to the shortest; runs of any size are ranked in parts."""
    parts = max(1, -(-sum(counts.values()) // RANKED))
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)).cast("int"))
    before = (
        parted.groupBy("length", "part")
        .agg(F.count("*").alias("n"))
        .withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n"))
    )
    earlier = np.cumsum([0, *(counts[k] for k in sorted(counts, reverse=True))]).tolist()
    runs = pieces.sparkSession.createDataFrame(
        list(zip(sorted(counts, reverse=True), earlier[:-1], strict=True)), "length long, longer long"
    )
    within = Window.partitionBy("part", "length").orderBy("doc_id", "piece")
    return (
        parted.withColumn("row", F.row_number().over(within))
        .join(before.join(F.broadcast(runs), "length"), ["length", "part"])
        .withColumn("rank", F.col("longer") + F.col("before") + F.col("row") - 1)
    )


def pack(docs: DataFrame, limit: int = SEQUENCE, tokenizer: str | None = None) -> DataFrame:
    """One row per piece: its place in its document, and the sequence and offset where it is packed.

    Empty and null texts are documents of one token, id 0.  Repeated rows are
    packed as often as they occur.  An empty table gives an empty result.
    """
    pieces = stored(document_pieces(docs, limit, tokenizer), "document-pieces")
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places, _ = fit_runs(counts, limit)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks = batch.column(5).to_numpy()
            first = places[np.searchsorted(places[:, 0], ranks, "right") - 1] if len(ranks) else places[:0]
            yield pa.record_batch(
                [*batch.columns[:5], pa.array(first[:, 1] + ranks - first[:, 0]), pa.array(first[:, 2])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    ranked = _ranked(pieces, counts).select("doc_id", "piece", "start", "length", "ids_crc32", "rank")
    return ranked.mapInArrow(place, PIECES + ", sequence_id long, offset long")
