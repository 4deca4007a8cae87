"""Prepare a text corpus for training: from the documents table to token ids, in five stages.

Each stage takes the documents that the one before it kept and returns a DataFrame, which is written as Parquet and read
again, so a stage that fails can start over from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.llm import bpe, decontamination, near_duplicates, pii, quality
from lendflow.llm.common import table
from lendflow.llm.queries import learnable_labels, pseudonym_key, tokenizer_file
from lendflow.settings import fresh_run_dir

LEAST_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = quality.fit(docs, learnable_labels(table(spark, sf_dir, "labels"), "quality", 5, 0))
    return docs.where(quality.quality_score(docs, model) >= LEAST_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id; rows without a doc_id stay."""
    copies = near_duplicates.near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal data."""
    text = docs.withColumn("text", pii.pseudonymized(F.col("text"), pseudonym_key()))
    if "n_chars" not in docs.columns:
        return text
    return text.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ``ids``, ``n_tokens``, and ``intact``: whether the ids decode to the same text."""
    tokens = bpe.round_trip(spark, "text", tokenizer_file("byte_bpe_50k.json"))
    kept = [name for name in docs.columns if name not in ("ids", "n_tokens", "intact")]
    return docs.select(*kept, tokens.alias("_tokens")).select(
        *kept,
        F.col("_tokens.ids").alias("ids"),
        F.size("_tokens.ids").alias("n_tokens"),
        (F.col("_tokens.decoded") == F.coalesce("text", F.lit(""))).alias("intact"),
    )


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_documents),
    ("personal data", replace_personal_data),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents table through all stages; the result is read from the last stage's files."""
    docs = table(spark, sf_dir, "documents")
    folder = fresh_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
