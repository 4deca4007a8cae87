"""URL filtering: host and path rules first, mined token combinations for what no rule covers.

URLs that a rule decides are labelled examples, without the tokens that the rule itself tests: those say how the rule is
worded, not what it is after. Where rules only ever block, as two paths of a host do, nothing tells what else of that host
is fine, so such URLs are no examples. Spark's FP-growth finds token combinations that are frequent among the examples, and
combinations that nearly always come with ``block`` become mined rules. A combination is dropped if a subset of it is as
certain. An inverted index from token to mined rule then finds, by equi-join, the rules whose
tokens a URL has; one is enough to block it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.8
BLOCKED = "verdict:block"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for a host with its subdomains and every path that starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return f"{self.host}/{self.path}"

    @property
    def tokens(self) -> list[str]:
        """What `url_tokens` makes of the rule."""
        parts = re.split("[/._-]+", re.sub("[0-9]+", "0", self.path))
        return [f"host:{x}" for x in self.host.split(".") if x] + [f"path:{x}" for x in parts if x]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path from its slash on; both "" for null or where ``://`` is missing."""
    found = F.coalesce(url.contains("://"), F.lit(False))
    after = F.regexp_extract(url, r"(?s)^.*?://([^?#]*)", 1)
    host = F.translate(F.regexp_extract(after, r"(?s)^([^/]*)", 1), ascii_uppercase, ascii_lowercase)
    path = F.regexp_extract(after, r"(?s)^[^/]*(.*)$", 1)
    return F.when(found, host).otherwise(""), F.when(found, path).otherwise("")


def _fits_host(host: Column, rule: UrlRule) -> Column:
    return (host == rule.host) | host.endswith(f".{rule.host}")


def rule_of(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """A struct (rule, verdict, tokens: what the rule tests) of the longest rule that fits, null if none does."""
    chosen = F.lit(None).cast("struct<rule: string, verdict: string, tokens: array<string>>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = _fits_host(host, rule) & path.startswith(f"/{rule.path}")
        tested = F.array(*[F.lit(token) for token in rule.tokens]).cast("array<string>")
        named = F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"), tested.alias("tokens"))
        chosen = F.when(fits, named).otherwise(chosen)
    return chosen


def may_be_allowed(host: Column, rules: list[UrlRule]) -> Column:
    """Whether a rule allows some path of the host."""
    fits = F.lit(False)
    for rule in rules:
        if rule.verdict == "allow":
            fits = fits | _fits_host(host, rule)
    return fits


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: every label of the host and every part of the path, numbers in it written as 0."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    parts = F.transform(F.split(F.regexp_replace(path, "[0-9]+", "0"), "[/._-]+"), lambda x: F.concat(F.lit("path:"), x))
    return F.filter(F.array_distinct(F.concat(labels, parts)), lambda x: ~x.isin("host:", "path:"))


def tokens_together(labelled: DataFrame, min_support: float) -> DataFrame:
    """Every frequent ``token`` with the one ``kept`` for all tokens that are in exactly the same rows.

    A long path that all pages of a site share would otherwise double the number of combinations with each of its parts.
    """
    total = labelled.count()
    rows = labelled.select(F.explode("tokens").alias("token"), F.xxhash64("tokens").cast("decimal(38,0)").alias("row"))
    frequent = rows.groupBy("token").agg(F.count("*").alias("n"), F.sum("row").alias("rows")).where(F.col("n") >= min_support * total)
    return frequent.withColumn("kept", F.min("token").over(Window.partitionBy("n", "rows"))).select("token", "kept")


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Mined rules from ``labelled`` (tokens array, blocked boolean): rule_id, tokens and confidence.

    A rule needs ``min_support`` of the rows and ``min_confidence`` of the rows with its tokens to be blocked. Rows
    without tokens count for the support only. No labelled rows, or none blocked, give no rules.
    """
    together = tokens_together(labelled, min_support)
    # Each frequent token is in few rows' worth of others: their number is bounded by tokens per URL / min_support.
    spare = [row.token for row in together.where("token <> kept").select("token").collect()]
    tokens = F.array_except("tokens", F.array(*[F.lit(token) for token in spare]).cast("array<string>"))
    baskets = labelled.select(F.when(F.col("blocked"), F.array_append(tokens, BLOCKED)).otherwise(tokens).alias("items"))
    frequent = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(baskets).freqItemsets
    with_label = frequent.where(F.array_contains("items", BLOCKED)).select(
        F.array_sort(F.array_remove("items", BLOCKED)).alias("tokens"), F.col("freq").alias("blocked")
    )
    alone = frequent.where(~F.array_contains("items", BLOCKED)).select(F.array_sort("items").alias("tokens"), "freq")
    sure = (
        with_label.where(F.size("tokens") > 0)
        .join(alone, "tokens")
        .select("tokens", (F.col("blocked") / F.col("freq")).alias("confidence"))
        .where(F.col("confidence") >= min_confidence)
    )
    # A longer combination stays only if it is surer than each one-token-shorter combination that is a rule itself.
    shorter = sure.select(F.col("tokens").alias("part"), F.col("confidence").alias("part_confidence"))
    parts = sure.select("tokens", "confidence", F.explode("tokens").alias("left_out")).withColumn(
        "part", F.array_remove("tokens", F.col("left_out"))
    )
    covered = parts.join(shorter, "part").where("part_confidence >= confidence").select("tokens").distinct()
    short = sure.join(covered, "tokens", "left_anti").select(F.xxhash64("tokens").alias("rule_id"), "tokens", "confidence")
    each = short.select("rule_id", "confidence", F.explode("tokens").alias("kept")).join(together, "kept")
    return each.groupBy("rule_id", "confidence").agg(F.array_sort(F.collect_set("token")).alias("tokens")).select(
        "rule_id", "tokens", "confidence"
    )


def mined_matches(urls: DataFrame, mined: DataFrame) -> DataFrame:
    """Distinct token sets of ``urls`` (tokens array) that hold all tokens of a mined rule, with the surest one's confidence.

    The inverted index has one row per mined rule and token. Token sets are distinct before they are spread out, so a
    host with millions of like pages costs one set.
    """
    index = mined.select("rule_id", "confidence", F.size("tokens").alias("needed"), F.explode("tokens").alias("token"))
    sets = urls.select("tokens").distinct().select(F.xxhash64("tokens").alias("set_id"), "tokens")
    hits = (
        sets.select("set_id", F.explode("tokens").alias("token"))
        .join(index, "token")
        .groupBy("set_id", "rule_id")
        .agg(F.count("*").alias("found"), F.first("needed").alias("needed"), F.first("confidence").alias("confidence"))
        .where("found = needed")
        .groupBy("set_id")
        .agg(F.max("confidence").alias("confidence"))
    )
    return sets.join(hits, "set_id").select("tokens", "confidence")


def judge_urls(pages: DataFrame, rules: list[UrlRule], id_column: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and ``confidence``.

    The longest fitting rule decides. Without one, a page is blocked if it has the tokens of a mined rule, whose
    confidence is given, and allowed otherwise. Pages without a URL are allowed. Repeated rows stay.
    """
    host, path = host_and_path(F.col(url))
    parts = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    known = parts.select("*", rule_of(F.col("host"), F.col("path"), rules).alias("known")).withColumn(
        "tokens", url_tokens(F.col("host"), F.col("path"))
    )
    blocked = F.col("known.verdict") == "block"
    labelled = known.where(F.col("known").isNotNull() & (~blocked | may_be_allowed(F.col("host"), rules))).select(
        F.array_except("tokens", "known.tokens").alias("tokens"), blocked.alias("blocked")
    )
    open_urls = known.where("known is null")
    matched = mined_matches(open_urls, mine_rules(labelled)).withColumnRenamed("tokens", "matched")
    undecided = F.col("known").isNull() & F.col("tokens").eqNullSafe(F.col("matched"))
    return known.join(matched, undecided, "left").select(
        id_column,
        "host",
        "path",
        "known.rule",
        F.coalesce("known.verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        "confidence",
    )
