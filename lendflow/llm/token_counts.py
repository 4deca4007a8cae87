"""Token totals of a corpus for every context limit, from one exact histogram of document lengths.

Documents are encoded once and counted by length. A document longer than a limit keeps ``limit`` tokens,
so sums over the histogram's suffix answer every question about limits without another pass:
``truncated_total(L) = tokens of documents up to L + L * number of documents longer than L``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendflow.llm import bpe


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per document with only ``n_tokens``: the encoded length of its whole text, 0 for null or ""."""
    return docs.select(bpe.token_count(docs.sparkSession, "text", tokenizer_path).alias("n_tokens"))


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct ``n_tokens``, with what a context limit of that many tokens keeps.

    ``n_docs``: documents of that length; ``docs_longer``: documents that the limit cuts; ``tokens_within``: tokens
    of documents that fit; ``truncated_total``: tokens left when longer documents are cut at the limit;
    ``share_within``: share of documents that fit, from which quantiles are read; ``total_tokens``: all tokens.
    The running sums see one row per distinct length, not per document. No documents give no rows.
    """
    counted = lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    upto = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("n_tokens") * F.col("n_docs")
    return (
        counted.select(
            "n_tokens",
            "n_docs",
            F.sum("n_docs").over(upto).alias("docs_within"),
            F.sum("n_docs").over(everything).alias("docs"),
            F.sum(tokens).over(upto).alias("tokens_within"),
            F.sum(tokens).over(everything).alias("total_tokens"),
        )
        .withColumn("docs_longer", F.col("docs") - F.col("docs_within"))
        .select(
            "n_tokens",
            "n_docs",
            "docs_longer",
            "tokens_within",
            (F.col("tokens_within") + F.col("n_tokens") * F.col("docs_longer")).alias("truncated_total"),
            (F.col("docs_within") / F.col("docs")).alias("share_within"),
            "total_tokens",
        )
    )


def totals_at(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """``limit``, ``truncated_total`` and ``docs_longer`` for any limits, also ones that no document has as its length."""
    docs = F.col("n_docs")
    answers = [
        F.struct(
            F.lit(limit).cast("long").alias("limit"),
            F.coalesce(F.sum(F.least(F.col("n_tokens"), F.lit(limit)) * docs), F.lit(0)).alias("truncated_total"),
            F.coalesce(F.sum(F.when(F.col("n_tokens") > limit, docs)), F.lit(0)).alias("docs_longer"),
        )
        for limit in limits
    ]
    return histogram.agg(F.array(*answers).alias("answers")).select(F.inline("answers"))


def length_quantile(histogram: DataFrame, share: float) -> DataFrame:
    """One row, ``n_tokens``: the smallest length that at least ``share`` of the documents do not exceed."""
    return histogram.where(F.col("share_within") >= share).agg(F.min("n_tokens").alias("n_tokens"))


def token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The histogram of `length_histogram` for whole documents."""
    return length_histogram(count_tokens(docs, tokenizer_path))
