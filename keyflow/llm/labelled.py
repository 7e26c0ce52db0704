"""Bounded samples of labelled texts to learn from, and how common each label is."""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Sample:
    """Texts with labels 0 or 1, and the log-odds of label 1 among all labels less those in the sample."""

    texts: pa.Array
    labels: list[int]
    shift: float


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, max_chars: int) -> Sample:
    """At most ``per_label`` texts of each label, chosen by a hash of the document id.

    ``labels`` has doc_id and label; labels other than 0 and 1 are left out.
    Texts of over ``max_chars`` characters are not learned from, so the sample
    has at most ``2 * per_label * max_chars`` characters.
    """
    labels = labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int").alias("label")).where("label in (0, 1)")
    totals = {r.label: r.n for r in labels.groupBy("label").agg(F.count("*").alias("n")).collect()}
    drawn = [labels.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for k in (0, 1)]
    rows = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .where(F.length("text") <= max_chars)
        .join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")
        .select("text", "label")
        .collect()
    )
    chosen = [r.label for r in rows]
    def odds(ones: int, zeros: int) -> float:
        return math.log((ones + 1) / (zeros + 1))

    shift = odds(totals.get(1, 0), totals.get(0, 0)) - odds(chosen.count(1), chosen.count(0))
    return Sample(pa.array([r.text for r in rows], pa.string()), chosen, shift)
