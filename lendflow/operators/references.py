"""Referential flags: keep every child row and say whether its parent exists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flag_references(child: DataFrame, parent: DataFrame, on: str, flag: str,
                    parent_on: str | None = None) -> DataFrame:
    """Left-join ``child`` to the distinct non-NULL parent keys and add a never-NULL ``flag``.

    Matching is exact (case and spaces matter). A NULL child key is never a
    match. Parent keys are made distinct so that a child row is never repeated;
    when the parent is already partitioned by its key (as after first-seen
    deduplication) this adds no shuffle.
    """
    pkey = parent_on or on
    keys = (
        parent.select(F.col(pkey).alias("_parent_key"))
        .where(F.col("_parent_key").isNotNull())
        .distinct()
        .withColumn("_exists", F.lit(True))
    )
    joined = child.join(keys, child[on] == keys["_parent_key"], "left")
    return joined.withColumn(flag, F.coalesce(F.col("_exists"), F.lit(False))).drop("_parent_key", "_exists")


def unmatched_keys(child: DataFrame, parent: DataFrame, on: str) -> DataFrame:
    """The distinct non-NULL values of ``on`` that ``child`` has and ``parent`` lacks, as ``_unmatched``."""
    keys = child.select(F.col(on).alias("_unmatched")).where("_unmatched is not null").distinct()
    return keys.join(parent.select(F.col(on).alias("_parent_key")), F.col("_unmatched") == F.col("_parent_key"), "left_anti")


def flag_unmatched(child: DataFrame, unmatched: DataFrame, on: str, flag: str) -> DataFrame:
    """The same rows as `flag_references`, given the `unmatched_keys`: few, so that ``child`` rarely has to be shuffled."""
    joined = child.join(unmatched, F.col(on) == F.col("_unmatched"), "left")
    return joined.withColumn(flag, F.col(on).isNotNull() & F.col("_unmatched").isNull()).drop("_unmatched")
