"""Toxicity by logistic regression over hashed words, their stems, word pairs and skip-grams.

Trained with FTRL-proximal: each weight has its own learning rate, and the L1
term keeps all but the telling features at exactly zero.  The few weights left
are sent to the executors, which look up every feature of every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.flat import LOWER, mix, prefix_sums, span_hashes, spans, text_of, text_runs
from keyflow.llm.labelled import Sample, labelled_sample

#: Bytes of words: letters, digits, and all beyond ASCII.
WORD = np.zeros(256, bool)
WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: Lengths of stems, the first bytes of longer words, so that inflected forms count together.
STEMS = (4, 5, 6, 7)
#: How far apart the words of a pair may stand: neighbours, and one or two words skipped.
DISTANCES = (1, 2, 3)
SAMPLE_PER_LABEL = 3000
SAMPLE_CHARS = 6000
LEAST_TEXTS = 3
ALPHA, BETA, L1, L2, EPOCHS = 0.5, 1.0, 5.0, 0.1, 6


def hashed_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, stems and word pairs of each text, and the number of the text each one belongs to."""
    starts, ends, first = spans(WORD[data], offsets)
    sums, texts = prefix_sums(LOWER[data]), text_of(first)
    words = span_hashes(sums, starts, ends)
    grams, owners = [words], [texts]
    for stem in STEMS:
        longer = ends - starts > stem
        grams.append(span_hashes(sums, starts[longer], starts[longer] + stem) + np.uint64(stem))
        owners.append(texts[longer])
    for distance in DISTANCES:
        same = texts[distance:] == texts[:-distance]
        pairs = words[:-distance] * np.uint64(3) + words[distance:] + np.uint64(distance)
        grams.append(mix(pairs[same]))
        owners.append(texts[distance:][same])
    return np.concatenate(grams), np.concatenate(owners)


def learn(sample: Sample) -> tuple[np.ndarray, np.ndarray, float]:
    """Sorted hashes of the features whose weight isn't zero, their weights, and the bias."""
    texts = []
    for _, _, data, offsets in text_runs(sample.texts):
        grams, owners = hashed_grams(data, offsets)
        order = np.argsort(owners, kind="stable")
        texts += [np.unique(x) for x in np.split(grams[order], np.cumsum(np.bincount(owners, minlength=len(offsets) - 1))[:-1])]
    every = np.sort(np.concatenate(texts)) if texts else np.zeros(0, np.uint64)
    seen = np.diff(np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1], [True]]))) if len(every) else every
    known = every[np.concatenate([[True], every[1:] != every[:-1]])][seen >= LEAST_TEXTS] if len(every) else every
    rows = []
    for x in texts:
        at = np.searchsorted(known, x)
        rows.append(at[(at < len(known)) & (known[np.minimum(at, len(known) - 1)] == x)] if len(known) else at[:0])

    z, n = np.zeros(len(known) + 1), np.zeros(len(known) + 1)  # the last one is the bias, free of L1
    free = np.full(len(known) + 1, L1)
    free[-1] = 0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - free[at], 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    rng = np.random.default_rng(0)
    for i in np.concatenate([rng.permutation(len(rows)) for _ in range(EPOCHS)]).astype(int):
        at = np.append(rows[i], len(known))
        w = weights(at)
        wrong = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - sample.labels[i]
        z[at] += wrong - (np.sqrt(n[at] + wrong * wrong) - np.sqrt(n[at])) / ALPHA * w
        n[at] += wrong * wrong
    final = weights(slice(None))
    told = np.flatnonzero(final[:-1])
    return known[told], final[told], float(final[-1]) + sample.shift


def toxicity_scores(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """doc_id and score of every document: the chance, from 0 to 1, that its text is toxic.

    ``labels`` (doc_id, label) holds what may be learned.  Each feature counts
    once in a text.  Null and empty texts get the score of the bias alone.
    """
    hashes, weights, bias = learn(labelled_sample(docs, labels, per_label, SAMPLE_CHARS))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_runs(batch.column(1)):
                odds = np.full(high - low, bias)
                if len(hashes):
                    grams, owners = hashed_grams(data, offsets)
                    at = np.minimum(np.searchsorted(hashes, grams), len(hashes) - 1)
                    found = hashes[at] == grams
                    once = np.unique(owners[found] * len(hashes) + at[found], return_index=True)[0]
                    odds += np.bincount(once // len(hashes), weights[once % len(hashes)], high - low)
                chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
                yield pa.record_batch([batch.column(0)[low:high], pa.array(chance)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
