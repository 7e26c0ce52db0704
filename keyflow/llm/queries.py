"""The corpus operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.best_fit import pack
from keyflow.llm.curve_packing import pack_along_curve
from keyflow.llm.exact_dedup import exact_duplicates
from keyflow.llm.lattice_samples import sampled_segmentations
from keyflow.llm.lexical_search import ranked_documents
from keyflow.llm.line_rules import quality_rules
from keyflow.llm.near_duplicates import near_duplicates
from keyflow.llm.page_text import page_texts
from keyflow.llm.size_shards import size_shards
from keyflow.llm.subword_quality import quality_scores
from keyflow.llm.tables import read_table
from keyflow.llm.token_lengths import length_histogram
from keyflow.llm.toxicity import toxicity_scores


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, which exact copy of its text stays."""
    return exact_duplicates(read_table(spark, sf_dir, "documents"))


def document_token_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Corpus size in tokens for every context limit."""
    return length_histogram(read_table(spark, sf_dir, "documents"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight shards with near-equal bytes."""
    shards = size_shards(read_table(spark, sf_dir, "documents"))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics, the verdict of the quality rules and the text without boilerplate for each document."""
    return quality_rules(read_table(spark, sf_dir, "documents"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents packed into sequences of at most 2048 tokens."""
    return pack(read_table(spark, sf_dir, "documents"))


def _split_by_id(folds: int, held_out: int) -> Column:
    """Whether a document is held out of learning, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_out


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def quality_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality labels that may be learned from."""
    return read_table(spark, sf_dir, "labels").where(~_split_by_id(5, 0)).select("doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is a good text; a fifth of the labels is held out."""
    scores = quality_scores(read_table(spark, sf_dir, "documents"), quality_labels(spark, sf_dir))
    return _judged(scores, _split_by_id(5, 0))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic; a quarter of the labels is held out."""
    held_out = _split_by_id(4, 2)
    labels = read_table(spark, sf_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return _judged(toxicity_scores(read_table(spark, sf_dir, "documents"), labels), held_out)


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document the class of near duplicates that it belongs to."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def extracted_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_texts(read_table(spark, sf_dir, "pages"))


def document_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of each document: their piece ids, and the text decoded from these."""
    samples = sampled_segmentations(read_table(spark, sf_dir, "documents"), decoded=True)
    return samples.withColumns({"n_pieces": F.size("piece_ids"), "pieces_hash": F.xxhash64("piece_ids")})


def documents_along_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents packed into sequences of at most 4096 tokens, similar ones side by side."""
    return pack_along_curve(read_table(spark, sf_dir, "documents"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item."""
    return ranked_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
