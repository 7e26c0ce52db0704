"""Quality rules: text statistics, and boilerplate found by how many documents of a host share a line.

Lines are normalised (lower case, runs of white space as one, outer white space
cut) and hashed.  For each host, the different texts that hold a line are counted.
Copies of a document share all their lines, so what else a text holds decides its
weight: a sample of its word shingles tells how many texts hold nearly all of it, and
together these count as one.  A line of enough texts is boilerplate, whatever its
length and the size of the host.  The texts are then read a second time: such lines are
removed, and a document left with too little of its text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.flat import (
    LOWER, SPACE, flat_texts, mix, prefix_sums, span_hashes, spans, sum_by_text, text_of, text_runs, window_hashes,
)
from keyflow.llm.near_duplicates import shingles
from keyflow.llm.tables import stored
from keyflow.llm.tokens import ragged

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Texts that make a line boilerplate, and the least share of its words that a document must keep without such lines.
MIN_TEXTS = 20
MIN_LEFT = 0.3
#: Shingles sampled from each text, and the share of them that other texts must hold too for it to be their copy.
SAMPLED = 64
COPIED = 0.95
#: Boilerplate lines that every task holds, 8 bytes each; more are joined to their documents.
HELD_LINES = 2_000_000
#: Bytes of text that are measured at once.
RUN = 1 << 19

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in SYMBOLS]] = True
#: Stands for doc_id, source and text, so that null and repeated ids find their own rows.
KEY = "_keyflow_row_key"
#: The host of a row and the boilerplate lines that it brings, beside its own columns.
HOST, OWN = "_keyflow_host", "_keyflow_lines"
STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeats(keys: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether its text holds it earlier, and whether its text holds it twice or more."""
    order = np.lexsort((np.arange(len(keys)), keys, texts))
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = (keys[order][1:] == keys[order][:-1]) & (texts[order][1:] == texts[order][:-1])
    later, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order] = same[:-1]
    twice[order] = same[:-1] | same[1:]
    return later, twice


def text_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, number of words and number in the text of each line with a word, and the index of each text's first one.

    A normalised line is the sequence of its lower-cased words.
    """
    starts, ends, _ = spans(~SPACE[data], offsets)
    line_starts, line_ends, first_line = spans(data != 10, offsets)
    word_from, word_to = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    full = word_to > word_from
    words = span_hashes(prefix_sums(LOWER[data]), starts, ends)
    place = np.arange(len(starts)) - np.repeat(word_from[full], (word_to - word_from)[full])
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words + mix(place.astype(np.uint64))), dtype=np.uint64)])
    lines = mix(sums[word_to[full]] - sums[word_from[full]])
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    numbers = breaks[line_starts] - breaks[offsets[text_of(first_line)]]
    return lines, (word_to - word_from)[full], numbers[full], np.concatenate([[0], np.cumsum(full)])[first_line]


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The statistics of ``STATS`` for each text."""
    space = SPACE[data]
    starts, ends, first = spans(~space, offsets)
    sums = prefix_sums(data)
    windows, at = window_hashes(span_hashes(sums, starts, ends), first, WINDOW)
    _, twice = _repeats(windows, text_of(first)[at])
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, at[twice], 1)
    np.add.at(cover, at[twice] + WINDOW, -1)

    line_starts, line_ends, first_line = spans(data != 10, offsets)
    full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    texts = text_of(first_line)[full]
    later, _ = _repeats(span_hashes(sums, line_starts[full], line_ends[full]), texts)
    return {
        "n_words": np.diff(first),
        "word_chars": sum_by_text(((data & 0xC0) != 0x80) & ~space, offsets),
        "n_symbols": sum_by_text(_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(texts[later], minlength=len(offsets) - 1),
        "n_repeat_words": sum_by_text(np.cumsum(cover)[:-1] > 0, first),
    }


def _with_key(docs: DataFrame) -> DataFrame:
    columns = ["doc_id", "source", "text"]
    return docs.withColumn(KEY, F.xxhash64(*columns, *(F.isnull(c) for c in columns)))


def lines_of(docs: DataFrame) -> DataFrame:
    """row_key, host, a hash of the text, and hashes of its lines and of its sampled shingles.

    ``docs`` comes from ``_with_key``.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_runs(batch.column(2), RUN):
                lines, _, _, first = text_lines(data, offsets)
                whole = span_hashes(prefix_sums(data), offsets[:-1], offsets[1:]).view(np.int64)
                hashes, _, start = shingles(data, offsets)
                sizes = np.minimum(np.diff(start), SAMPLED)  # the smallest hashes, so that copies sample the same shingles
                ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
                sampled = pa.array(hashes[ragged(start[:-1], sizes)].view(np.int64))
                lists = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(lines.view(np.int64))), pa.ListArray.from_arrays(ends, sampled)]
                yield pa.record_batch(
                    [*(batch.column(k)[low:high] for k in (0, 1)), pa.array(whole), *lists], [KEY, "host", "text_hash", "lines", "shingles"]
                )

    schema = f"{KEY} long, host string, text_hash long, lines array<long>, shingles array<long>"
    return docs.select(KEY, F.coalesce("source", F.lit("")).alias("host"), "text").mapInArrow(hashed, schema)


def text_copies(samples: DataFrame) -> DataFrame:
    """host, text_hash and n_alike: how many texts of the host hold the share ``COPIED`` of a text's shingles, if several do.

    ``samples`` has one row per text: host, text_hash and shingles.
    """
    place = F.ceil(COPIED * F.size("shingles")).cast("int") - 1
    sampled = samples.select("host", "text_hash", place.alias("place"), F.explode("shingles").alias("shingle"))
    shared = sampled.groupBy("host", "shingle").agg(F.count("*").alias("n")).where("n > 1")
    return (
        sampled.join(shared, ["host", "shingle"])
        .groupBy("host", "text_hash", "place")
        .agg(F.sort_array(F.collect_list("n"), asc=False).alias("counts"))
        .select("host", "text_hash", F.get("counts", F.col("place")).alias("n_alike"))
        .where("n_alike is not null")
    )


def frequent_lines(measured: DataFrame, min_texts: int) -> DataFrame:
    """Host and hash of the lines that at least ``min_texts`` different texts of the host hold.

    ``measured`` has host, text_hash, lines and shingles.  Equal texts fall
    together before they are counted, and those that are copies but for a few
    words count as one.  Each task reduces its own rows first.
    """
    lines = measured.select("host", "text_hash", F.explode("lines").alias("line")).distinct()
    common = lines.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_texts)
    held = stored(lines.join(common.select("host", "line"), ["host", "line"]), "common-lines")
    holders = measured.join(held.select("host", "text_hash").distinct(), ["host", "text_hash"], "left_semi")
    samples = stored(holders.groupBy("host", "text_hash").agg(F.first("shingles").alias("shingles")), "sampled-shingles")
    weight = 1 / F.coalesce("n_alike", F.lit(1))
    return (
        held.join(text_copies(samples), ["host", "text_hash"], "left")
        .groupBy("host", "line")
        .agg(F.round(F.sum(weight), 6).alias("n"))
        .where(F.col("n") >= min_texts)
        .select("host", "line")
    )


def host_keys(hosts: pa.Array) -> np.ndarray:
    """A hash for each host, by which the same line on two hosts is told apart."""
    data, offsets = flat_texts(hosts)
    return span_hashes(prefix_sums(data), offsets[:-1], offsets[1:])


class Judge:
    """Measures texts, takes out their boilerplate lines and gives the verdict.

    ``held`` are the sorted keys of all boilerplate lines; None says that each row brings a list of its own.
    """

    def __init__(self, held: np.ndarray | None, min_left: float):
        self.held, self.min_left = held, min_left

    def __call__(self, texts: pa.Array, hosts: pa.Array, own: pa.Array | None) -> tuple[dict[str, np.ndarray], pa.Array]:
        """Statistics, words in boilerplate lines and the two verdicts for each text; and the texts without these lines."""
        found, cleaned = [], texts.to_pylist()
        for low, high, data, offsets in text_runs(texts, RUN):
            stats = text_statistics(data, offsets)
            lines, words, numbers, first = text_lines(data, offsets)
            text = text_of(first)
            if self.held is None:
                brought = own[low:high]
                owner = mix(text_of(brought.offsets.to_numpy()).astype(np.uint64))
                held = np.sort(mix(brought.flatten().to_numpy().view(np.uint64) + owner))
                keys = mix(lines + mix(text.astype(np.uint64)))
            else:
                held, keys = self.held, mix(lines + host_keys(hosts[low:high])[text])
            at = np.searchsorted(held, keys)
            gone = held[np.minimum(at, len(held) - 1)] == keys if len(held) else np.zeros(len(keys), bool)
            stats["boilerplate_words"] = np.bincount(text[gone], words[gone], high - low).astype(np.int64)
            for i in np.unique(text[gone]):
                own_lines = slice(first[i], first[i + 1])
                out = set(numbers[own_lines][gone[own_lines]].tolist())
                cleaned[low + i] = "\n".join(line for n, line in enumerate(cleaned[low + i].split("\n")) if n not in out)
            n_words = stats["n_words"]
            stats["base_failed"] = (n_words < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words)
            stats["kept"] = ~stats["base_failed"] & (n_words - stats["boilerplate_words"] >= self.min_left * n_words)
            found.append(stats)
        names = [*STATS, "boilerplate_words", "base_failed", "kept"]
        return {name: np.concatenate([stats[name] for stats in found]) if found else np.zeros(0) for name in names}, pa.array(cleaned, texts.type)


def _judged(docs: DataFrame, min_texts: int, min_left: float) -> tuple[DataFrame, Judge]:
    """The rows of ``docs`` with their host and own boilerplate lines, and the judge for them.

    Few boilerplate lines are held by every task, and the texts stay where they are.  Where there are
    more than ``HELD_LINES``, each row is joined with its own.  The results are the same.
    """
    keyed = _with_key(docs)
    measured = stored(lines_of(keyed), "text-lines")
    frequent = stored(frequent_lines(measured, min_texts), "boilerplate-lines")
    host = F.coalesce("source", F.lit("")).alias(HOST)
    if frequent.count() <= HELD_LINES:
        rows = frequent.toArrow()
        hosts, lines = rows["host"].combine_chunks(), rows["line"].combine_chunks().to_numpy().view(np.uint64)
        held = np.sort(mix(lines + host_keys(hosts)))
        return docs.select("*", host, F.lit(None).cast("array<long>").alias(OWN)), Judge(held, min_left)
    lines = measured.select(KEY, "host", F.explode("lines").alias("line"))
    own = lines.join(frequent, ["host", "line"]).groupBy(KEY).agg(F.collect_set("line").alias(OWN))
    rows = keyed.join(own, KEY, "left").select(*docs.columns, host, F.coalesce(OWN, F.array().cast("array<long>")).alias(OWN))
    return rows, Judge(None, min_left)


def quality_rules(docs: DataFrame, min_texts: int = MIN_TEXTS, min_left: float = MIN_LEFT) -> DataFrame:
    """One row per document: its statistics, words in boilerplate lines, ``base_failed``, ``kept`` and ``clean_text``.

    A document fails the base rules if it has under ``MIN_WORDS`` words or over
    ``MAX_REPEATED_PERCENT`` percent of them in repeated windows.  It is depleted
    if its boilerplate lines leave under the share ``min_left`` of its words.
    ``clean_text`` is the text without these lines, also where a document isn't kept.
    Copies of a document, which share at least ``COPIED`` of their shingles, don't
    make its lines boilerplate; pages that only share a template do.  A null text has no
    words, a null source is the same host as an empty one, and repeated rows are judged alike.
    """
    rows, judge = _judged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "text"), min_texts, min_left)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, cleaned = judge(batch.column(1), batch.column(2), batch.column(3))
            kinds = [pa.int64()] * 6 + [pa.bool_()] * 2
            columns = [pa.array(x, kind) for x, kind in zip(found.values(), kinds, strict=True)]
            yield pa.record_batch([batch.column(0), *columns, cleaned], ["doc_id", *found, "clean_text"])

    schema = "doc_id long, " + "".join(f"{name} long, " for name in [*STATS, "boilerplate_words"])
    return rows.select("doc_id", "text", HOST, OWN).mapInArrow(report, schema + "base_failed boolean, kept boolean, clean_text string")


def clean_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without boilerplate lines in their texts and without the documents that the quality rules reject.

    All other columns stay as they are.  Rows with a null or repeated ``doc_id`` are judged by their own texts.
    """
    rows, judge = _judged(docs, MIN_TEXTS, MIN_LEFT)
    text = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, cleaned = judge(batch.column(text), batch.column(len(docs_columns)), batch.column(len(docs_columns) + 1))
            columns = batch.columns[: len(docs_columns)]
            columns[text] = cleaned
            yield pa.record_batch(columns, docs_columns).filter(pa.array(found["kept"], pa.bool_()))

    docs_columns = docs.columns
    return rows.mapInArrow(clean, docs.schema)
