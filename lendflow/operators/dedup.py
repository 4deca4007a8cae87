"""First-seen deduplication: the earliest whole row per key wins.

Later copies lose even when they are cleaner. Keys are compared exactly, and
all NULL keys form one group of their own. ``dropDuplicates`` keeps an
arbitrary row, so it cannot be used here. Filtering ``row_number() == 1`` lets
Spark insert a group limit on both sides of the shuffle, so a hot key sends at
most one row per map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_first_seen(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                    rank_col: str = "_seen_rank") -> DataFrame:
    """Add ``rank_col``: 1 for the first-seen row of each key, 2, 3, ... for later copies."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def dedup_first_seen(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep the row with the lowest ``order`` for each distinct ``keys`` value, unchanged."""
    return rank_first_seen(df, keys, order).where(F.col("_seen_rank") == 1).drop("_seen_rank")


def repeated_keys(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """The values of ``key`` that several rows share (``_key``, NULL included), each with its lowest ``order_col`` (``_first``)."""
    firsts = df.groupBy(F.col(key).alias("_key")).agg(F.min(order_col).alias("_first"), F.count("*").alias("_n"))
    return firsts.where("_n > 1").drop("_n")


def drop_repeats(df: DataFrame, repeated: DataFrame, key: str, order_col: str) -> DataFrame:
    """The same rows as `dedup_first_seen`, given the `repeated_keys` of ``df``; ``order_col`` must be unique and never NULL.

    Most keys occur once. Where the repeated ones are few enough to be broadcast, whole rows stay where they are.
    """
    joined = df.join(repeated, F.col(key).eqNullSafe(F.col("_key")), "left")
    return joined.where(F.col("_first").isNull() | (F.col(order_col) == F.col("_first"))).drop("_key", "_first")


def flag_repeats(df: DataFrame, repeated: DataFrame, key: str, order_col: str, flag: str = "is_first_seen") -> DataFrame:
    """The same rows as `flag_first_seen`, given the `repeated_keys` of ``df``; ``order_col`` must be unique and never NULL."""
    joined = df.join(repeated, F.col(key).eqNullSafe(F.col("_key")), "left")
    return joined.withColumn(flag, F.col("_first").isNull() | (F.col(order_col) == F.col("_first"))).drop("_key", "_first")


def flag_first_seen(df: DataFrame, key: str, order_col: str, flag: str = "is_first_seen") -> DataFrame:
    """Add ``flag``: whether the row is the first-seen row of its ``key`` (lowest ``order_col``).

    Unlike a window over every row of a key, the per-key minimum is combined
    map-side, so a key holding a large share of rows (such as the NULL key)
    does not land whole in one task; joining it back is a skew-splittable
    equi-join. NULL keys form one group. ``order_col`` must be unique.
    """
    firsts = df.groupBy(F.col(key).alias("_fs_key")).agg(F.min(order_col).alias("_fs_order"))
    joined = df.join(firsts, df[key].eqNullSafe(firsts["_fs_key"]))
    return joined.withColumn(flag, F.col(order_col) == F.col("_fs_order")).drop("_fs_key", "_fs_order")
