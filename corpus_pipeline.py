"""Prepare a corpus for training: filter, deduplicate, pack.

``run`` applies the stages of ``STAGES`` in order.  Each one takes the documents
that its predecessor kept, written to the shared work folder and read back, so
a lost executor never costs more than the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.llm.best_fit import pack
from keyflow.llm.exact_dedup import drop_exact_duplicates
from keyflow.llm.line_rules import clean_documents
from keyflow.llm.near_duplicates import drop_near_duplicates
from keyflow.llm.queries import quality_labels
from keyflow.llm.subword_quality import drop_low_quality
from keyflow.llm.tables import read_table, stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the text statistics and aren't mere boilerplate, without their boilerplate lines."""
    return clean_documents(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model trained on the quality labels finds good."""
    return drop_low_quality(docs, quality_labels(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in the training sequences."""
    return pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    *earlier, (_, last) = STAGES
    for name, stage in earlier:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return last(spark, docs, sf_dir)
