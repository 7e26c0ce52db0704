"""Text quality from supervised subword embeddings.

Words, pairs of neighbouring words and character n-grams are hashed to vectors.
A document is the mean of its vectors, and a softmax layer on top tells good
from poor texts.  Vectors and layer are learned together by stochastic gradient
descent on a bounded sample of labelled texts.  As the model is linear above the
mean, scoring needs one number for each hashed feature.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.flat import SPACE, mix, prefix_sums, span_hashes, spans, sum_by_text, text_runs
from keyflow.llm.labelled import Sample, labelled_sample

BUCKETS = 1 << 17
#: Lengths of character n-grams, in UTF-8 bytes.
GRAMS = (2, 4)
SAMPLE_PER_LABEL = 1500
SAMPLE_CHARS = 6000
#: Bytes of text that are scored at once.
RUN = 1 << 19
DIMENSIONS, EPOCHS, BATCH, RATE = 6, 8, 50, 4.0


def hashed_features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature the buckets in text order, and the index of each text's first one.

    A pair of neighbouring words is hashed by the difference of its hashes, so
    that all words said twice in a row share a feature.
    """
    sums = prefix_sums(data)
    starts, ends, first = spans(~SPACE[data], offsets)
    words = span_hashes(sums, starts, ends)
    yield words & np.uint64(BUCKETS - 1), first
    last = np.zeros(len(words), bool)
    last[first[1:][np.diff(first) > 0] - 1] = True
    pairs = mix(np.roll(words, -1) - words + np.uint64(1))[~last] & np.uint64(BUCKETS - 1)
    yield pairs, np.concatenate([[0], np.cumsum(~last)])[first]
    for n in GRAMS:
        at = np.arange(len(data))
        at = at[at + n <= np.repeat(offsets[1:], np.diff(offsets))]
        yield span_hashes(sums, at, at + n) + np.uint64(n) & np.uint64(BUCKETS - 1), np.searchsorted(at, offsets)


def learn(sample: Sample, seed: int = 0) -> tuple[np.ndarray, float]:
    """The weight of each bucket and the bias, so that their mean and the bias give the log-odds of label 1."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (DIMENSIONS, BUCKETS)).astype(np.float32)
    layer, bias = rng.normal(0, 0.5, (2, DIMENSIONS)), np.zeros(2)
    texts = []  # buckets and their shares in a text
    for _, _, data, offsets in text_runs(sample.texts):
        kinds = list(hashed_features(data, offsets))
        for i in range(len(offsets) - 1):
            found = np.concatenate([values[first[i] : first[i + 1]] for values, first in kinds]).astype(np.int64)
            buckets, counts = np.unique(found, return_counts=True)
            texts.append((buckets.astype(np.int32), (counts / max(1, len(found))).astype(np.float32)))
    labels = np.eye(2)[sample.labels].reshape(-1, 2)
    steps = max(1, EPOCHS * len(texts) // BATCH)
    for step in range(steps if texts else 0):
        chosen = rng.integers(0, len(texts), BATCH)
        buckets = np.concatenate([texts[i][0] for i in chosen])
        shares = np.concatenate([texts[i][1] for i in chosen])
        row = np.repeat(np.arange(BATCH), [len(texts[i][0]) for i in chosen])
        means = np.stack([np.bincount(row, v[buckets] * shares, BATCH) for v in vectors], 1)
        logits = means @ layer.T + bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        wrong = (odds / odds.sum(1, keepdims=True) - labels[chosen]) / BATCH
        rate = RATE * (1 - step / steps)
        back = (wrong @ layer) * rate * BATCH
        layer -= rate * wrong.T @ means
        bias -= rate * wrong.sum(0)
        for v, b in zip(vectors, back.T, strict=True):
            v -= np.bincount(buckets, b[row] * shares, BUCKETS).astype(np.float32)
    return ((layer[1] - layer[0]) @ vectors).astype(np.float32), float(bias[1] - bias[0]) + sample.shift


def _scorer(docs: DataFrame, labels: DataFrame, per_label: int) -> Callable[[pa.Array], np.ndarray]:
    """Learn from the labelled documents; the result scores a column of texts."""
    weights, bias = learn(labelled_sample(docs, labels, per_label, SAMPLE_CHARS))
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def score(texts: pa.Array) -> np.ndarray:
        scores = np.zeros(len(texts))
        for low, high, data, offsets in text_runs(texts, RUN):
            total, n = np.zeros(high - low), np.zeros(high - low)
            for buckets, first in hashed_features(data, offsets):
                total += sum_by_text(model.value[buckets], first)
                n += np.diff(first)
            scores[low:high] = 1 / (1 + np.exp(-np.clip(total / np.maximum(n, 1) + bias, -30, 30)))
        return scores

    return score


def quality_scores(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """doc_id and score of every document: the chance, from 0 to 1, that its text is good.

    ``labels`` (doc_id, label) holds what may be learned.  Null and empty texts
    get the score of a text without features; without labels all scores are 0.5.
    """
    scorer = _scorer(docs, labels, per_label)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(scorer(batch.column(1)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """``docs`` without the rows whose texts score under ``least``, whatever their ids."""
    scorer, text = _scorer(docs, labels, SAMPLE_PER_LABEL), docs.columns.index("text")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scorer(batch.column(text)) >= least))

    return docs.mapInArrow(choose, docs.schema)
