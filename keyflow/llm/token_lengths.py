"""Exact token counts: a histogram of encoded lengths whose suffix sums answer every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import stored
from keyflow.llm.tokens import Encoder, tokenizer_folder

BLOCK = 1024


def encoded_lengths(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """n_tokens and n_docs for each length in each batch of texts; a null text has length 0."""
    folder = tokenizer_folder(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(folder)
        for batch in batches:
            for _, _, _, offsets in encoder.encode(batch.column(0)):
                lengths = np.unique(np.diff(offsets), return_counts=True)
                yield pa.record_batch([pa.array(x) for x in lengths], ["n_tokens", "n_docs"])

    return docs.select("text").mapInArrow(count, "n_tokens long, n_docs long")


def length_histogram(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row for each encoded length that occurs, which is also read as a context limit.

    ``n_docs`` documents have exactly ``n_tokens``; ``docs_at_least`` and
    ``tokens_at_least`` sum those and all longer ones; ``truncated_tokens`` is
    the corpus size if every document is cut to ``n_tokens``; ``docs_share`` is
    the share of documents no longer than that, so the first row with
    ``docs_share >= q`` holds the q-quantile.  ``all_docs`` and ``all_tokens``
    are the totals.  An empty table gives no rows.

    Suffix sums are taken within blocks of lengths, then over the blocks.
    """
    lengths = encoded_lengths(docs, tokenizer).groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))
    lengths = stored(lengths.withColumn("block", F.expr(f"n_tokens div {BLOCK}")), "token-lengths")
    tokens = F.col("n_docs") * F.col("n_tokens")
    longer = Window.orderBy(F.desc("block"))
    blocks = (
        lengths.groupBy("block")
        .agg(F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens"))
        .select(
            "block",
            (F.sum("docs").over(longer) - F.col("docs")).alias("longer_docs"),
            (F.sum("tokens").over(longer) - F.col("tokens")).alias("longer_tokens"),
            F.sum("docs").over(Window.partitionBy()).alias("all_docs"),
            F.sum("tokens").over(Window.partitionBy()).alias("all_tokens"),
        )
    )
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    docs_at_least = F.col("longer_docs") + F.sum("n_docs").over(within)
    tokens_at_least = F.col("longer_tokens") + F.sum(tokens).over(within)
    return (
        lengths.join(blocks, "block")
        .withColumns({"docs_at_least": docs_at_least, "tokens_at_least": tokens_at_least})
        .select(
            "n_tokens",
            "n_docs",
            "docs_at_least",
            "tokens_at_least",
            (F.col("all_tokens") - F.col("tokens_at_least") + F.col("n_tokens") * F.col("docs_at_least")).alias("truncated_tokens"),
            (1 - (F.col("docs_at_least") - F.col("n_docs")) / F.col("all_docs")).alias("docs_share"),
            "all_docs",
            "all_tokens",
        )
    )
