"""Named corpus queries over a folder of Parquet tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.llm import bpe, decontamination, html_text, language_model, near_duplicates, phrases, pii, quality
from lendflow.llm import token_counts, top_k, toxicity, url_filter
from lendflow.llm.common import table

#: Hosts with their subdomains, and the start of the path, that are allowed or blocked by hand.
URL_RULES = [
    url_filter.UrlRule("com", "", "allow"),
    url_filter.UrlRule("example.com", "en/", "block"),
    url_filter.UrlRule("www.example.com", "en/", "allow"),
    url_filter.UrlRule("net", "es/", "block"),
    url_filter.UrlRule("net", "fr/", "block"),
]


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact token totals of all documents for every context limit, to choose a context length and plan training."""
    return token_counts.token_counts(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document, to compare tokenizer builds."""
    coded = bpe.encode_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def learnable_labels(labels: DataFrame, label: str, parts: int, held_out: int) -> DataFrame:
    """Labels of one kind without those held out for measuring."""
    return labels.where(_part(parts) != held_out).select("doc_id", F.col(label).alias("label"))


def _part(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, from 0 to 1; a third of the documents is held out from training to measure it."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit(docs, learnable_labels(table(spark, folder, "labels"), "toxic", 3, 1))
    scored = docs.select("doc_id", toxicity.toxicity_score(docs, model).alias("score"))
    return scored.select(
        "doc_id",
        (_part(3) == 1).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well written each document is, from 0 to 1; a fifth of the documents is held out from fitting."""
    docs = table(spark, folder, "documents")
    model = quality.fit(docs, learnable_labels(table(spark, folder, "labels"), "quality", 5, 0))
    scored = docs.select("doc_id", quality.quality_score(docs, model).alias("score"))
    return scored.select(
        "doc_id",
        (_part(5) == 0).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be crawled: by hand-written rules first, by mined token combinations otherwise."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page, without menus, adverts and the like."""
    pages = table(spark, folder, "pages")
    return pages.select("page_id", "url", html_text.extract_text("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, also with changed numbers, names or units."""
    return decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced, and how many values that were."""
    docs = table(spark, folder, "documents")
    return docs.select(
        "doc_id",
        pii.pseudonymized(F.col("text"), pseudonym_key()).alias("text"),
        F.size(pii.personal_values(F.col("text"))).alias("n_values"),
    )


def pseudonym_key() -> str:
    """The secret of the pseudonyms, from the environment variable PSEUDONYM_KEY; without it, a key anyone can read."""
    return os.environ.get("PSEUDONYM_KEY", "no secret")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others, on components cut to 64ths."""
    finite = "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    vectors = table(spark, folder, "embeddings").where(finite)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return top_k.top_products(vectors.select("vec_id", whole.alias("embedding")), F.col("vec_id") % 20 == 0, 20)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, named by its smallest doc_id."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed phrases of each language, to build phrase vocabularies and to spot boilerplate."""
    return phrases.collocations(table(spark, folder, "documents"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of the others; a seventh of the documents is held out from learning."""
    docs = table(spark, folder, "documents")
    held_out = _part(7) == 2
    model, words = language_model.fit(docs.where(~held_out))
    scored = language_model.score_texts(docs, model, words)
    return scored.withColumn("held_out", held_out)
