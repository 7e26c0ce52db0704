"""Exact duplicates by composable polynomial fingerprints, confirmed chunk by chunk.

A text is normalised by lower-casing A-Z.  Its bytes are cut into chunks whose
polynomial hashes are computed side by side; shifting a hash by the length of
what follows joins chunk hashes into the hash of the whole text.  Texts of equal
length and fingerprint are then compared by content: of each chunk of a group,
the smallest and the largest bytes must agree.  Every task reduces its own
chunks first, so a group of any size sends one row for each chunk and task.
Groups that hold different texts after all are told apart by the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.flat import LOWER, flat_texts
from keyflow.llm.tables import ROW, numbered, stored

PRIME = (1 << 31) - 1
BASES = (1_000_003, 805_306_457, 402_653_189, 1_610_612_741)
#: Bytes of a hashed chunk: 2**12 products below 2**39 add up exactly in a double.
CHUNK = 1 << 12
#: Bytes of a text that are digested at once.
PART = 1 << 20
COMPARED_BYTES = 1 << 16
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PRINT = ["print_high", "print_low", "n_bytes"]

_WEIGHTS = np.array([[pow(b, CHUNK - 1 - i, PRIME) for b in BASES] for i in range(CHUNK)], np.float64)


def combine(left: tuple[int, ...], right: tuple[int, ...], right_length: int) -> tuple[int, ...]:
    """The fingerprint of two joined byte strings from theirs and the second one's length."""
    return tuple(
        (a * pow(base, right_length, PRIME) + b) % PRIME for a, b, base in zip(left, right, BASES, strict=True)
    )


def fingerprint(data: np.ndarray) -> tuple[int, ...]:
    """Polynomial hashes of a byte array, one for each base; it takes eight times the array's memory."""
    rows = -(-len(data) // CHUNK)
    padded = np.zeros(rows * CHUNK, np.float64)  # leading zeros add nothing
    padded[len(padded) - len(data) :] = data
    total = (0,) * len(BASES)
    for part in (padded.reshape(rows, CHUNK) @ _WEIGHTS).astype(np.int64) % PRIME:
        total = combine(total, tuple(int(x) for x in part), CHUNK)
    return total


def digest_of(text: np.ndarray) -> tuple[str, tuple[int, ...]]:
    """SHA-256 and fingerprint of a normalised text, taken in parts so that its length doesn't matter."""
    sha, total = hashlib.sha256(), (0,) * len(BASES)
    for start in range(0, len(text), PART):
        part = LOWER[text[start : start + PART]]
        sha.update(part)
        total = combine(total, fingerprint(part), len(part))
    return sha.hexdigest(), total


def text_digests(docs: DataFrame, bits: int = 62) -> DataFrame:
    """Row number, doc_id, SHA-256, length and fingerprint of each normalised text; ``bits`` weakens each half for tests."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_texts(batch.column(2))
            shas, high, low = [], [], []
            for start, end in zip(offsets[:-1], offsets[1:], strict=True):
                sha, (a, b, c, d) = digest_of(data[start:end])
                shas.append(sha)
                high.append((a << 31 | b) & ((1 << bits) - 1))
                low.append((c << 31 | d) & ((1 << bits) - 1))
            yield pa.record_batch(
                [*batch.columns[:2], pa.array(shas, pa.string()), pa.array(high, pa.int64()), pa.array(low, pa.int64()),
                 pa.array(np.diff(offsets), pa.int64())],
                [ROW, "doc_id", "text_sha256", *PRINT],
            )

    schema = f"{ROW} long, doc_id long, text_sha256 string, print_high long, print_low long, n_bytes long"
    return docs.select(ROW, F.col("doc_id").cast("long"), "text").mapInArrow(digest, schema)


def _normalised(text: str = "text"):
    return F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, UPPER.lower())


def mixed_prints(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The fingerprints whose texts differ in some chunk; ``members`` are rows of groups of two or more."""
    chunks = (
        docs.select(ROW, _normalised().cast("binary").alias("bytes"))
        .join(members.select(ROW, *PRINT), ROW)
        .select(*PRINT, "bytes", F.explode(F.sequence(F.lit(0), (F.col("n_bytes") / COMPARED_BYTES).cast("int"))).alias("chunk"))
        .select(*PRINT, "chunk", F.expr(f"substring(bytes, chunk * {COMPARED_BYTES} + 1, {COMPARED_BYTES})").alias("bytes"))
    )
    return (
        chunks.groupBy(*PRINT, "chunk")
        .agg(F.min("bytes").alias("least"), F.max("bytes").alias("most"))
        .where("least <> most")
        .select(*PRINT)
        .distinct()
    )


def exact_duplicates(docs: DataFrame, bits: int = 62) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Of equal normalised texts the row with the largest ``doc_id`` stays, and only
    one of its rows if that id is repeated.  A row without an id stays only if no
    row of its group has one; ``keep_id`` is then null.  A null
    text counts as empty, so null and empty texts form one group.  An empty
    table gives an empty result; other columns of ``docs`` are not used.
    """
    return _grouped(numbered(docs.select("doc_id", "text")), bits).drop(ROW)


def _grouped(docs: DataFrame, bits: int = 62) -> DataFrame:
    """The columns of ``exact_duplicates`` and the row number for each of the numbered rows."""
    digests = stored(text_digests(docs, bits), "text-digests")
    groups = stored(
        digests.groupBy(*PRINT)
        .agg(F.max(F.struct("doc_id", ROW)).alias("keep"), F.count("*").alias("group_size"))
        .where("group_size > 1"),
        "text-groups",
    )
    mixed = stored(mixed_prints(docs, digests.join(groups, PRINT, "left_semi")), "mixed-prints")
    if not mixed.isEmpty():
        return _kept(_split_by_text(docs, digests, groups, mixed))
    return _kept(digests.join(groups, PRINT, "left"))


def _split_by_text(docs: DataFrame, digests: DataFrame, groups: DataFrame, mixed: DataFrame) -> DataFrame:
    """Group the documents of the mixed fingerprints by their texts, the others by fingerprint."""
    texts = stored(
        digests.join(mixed, PRINT, "left_semi").join(docs.select(ROW, _normalised().alias("text")), ROW),
        "mixed-texts",
    )
    by_text = stored(
        texts.groupBy("text").agg(F.max(F.struct("doc_id", ROW)).alias("keep"), F.count("*").alias("group_size")), "mixed-groups"
    )
    columns = [ROW, "doc_id", "keep", "group_size", "text_sha256"]
    return (
        digests.join(mixed, PRINT, "left_anti")
        .join(groups, PRINT, "left")
        .select(*columns)
        .unionByName(texts.join(by_text, "text").select(*columns))
    )


def _kept(grouped: DataFrame) -> DataFrame:
    keep = F.coalesce("keep", F.struct("doc_id", ROW))
    return grouped.select(
        ROW,
        "doc_id",
        keep["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (keep[ROW] == F.col(ROW)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with exactly one row of each text, even where ids are null or repeated; all columns stay."""
    docs = numbered(docs)
    return docs.join(_grouped(docs).where("kept").select(ROW), ROW, "left_semi").drop(ROW)
