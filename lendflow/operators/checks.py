"""Table constraint checks. Each returns the failing rows; a check passes when it returns none."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``column`` is NULL, with ``keep`` columns and the checked column."""
    cols = list(dict.fromkeys([*keep, column]))
    return df.where(F.col(column).isNull()).select(*cols)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` seen in more than one row: ``(value, n_records)``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact, case-sensitive): ``(value, n_records)``."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def count_failures(check_name: str, df: DataFrame, column: str, values: Sequence[str] = ()) -> DataFrame:
    """Failure count of a named check as a one-row DataFrame with column ``failures``.

    ``not_null`` counts NULL rows; ``unique`` and ``accepted_values`` count
    distinct failing values.
    """
    if check_name == "not_null":
        return df.agg(F.count_if(F.col(column).isNull()).cast("long").alias("failures"))
    if check_name == "unique":
        failing = check_unique(df, column)
    elif check_name == "accepted_values":
        failing = check_accepted_values(df, column, values)
    else:
        raise ValueError(f"unknown check {check_name!r}")
    return failing.agg(F.count(F.lit(1)).cast("long").alias("failures"))
