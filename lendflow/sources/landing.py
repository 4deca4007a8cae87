"""The landing zone: the delivery manifest and the two landed feeds, as Parquet tables.

``feed_files`` has one row per delivered file (``file_id``, ``feed``,
``file_name``, ``delivered_at``, ``declared_rows``). ``loan_records`` holds one
row per landed CSV line with every cell as text; ``payment_events`` holds one
row per landed JSON line, kept as the raw ``line``. A loader restart may land
the same ``(file_id, line_no)`` twice; such rows are identical copies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# The ten text columns of the loans CSV feed, in file order.
LOAN_FIELDS = [
    "loan_id",
    "customer_id",
    "product_type",
    "principal_amount",
    "interest_rate",
    "term_months",
    "origination_date",
    "origination_channel",
    "status",
    "borrower_info",
]

# The six pinned top-level fields of a payment line.
PAYMENT_FIELDS = ["payment_id", "loan_id", "amount", "timestamp", "payment_method", "metadata"]

FEED_FILES_SCHEMA = "file_id bigint, feed string, file_name string, delivered_at timestamp, declared_rows bigint"
LOAN_RECORDS_SCHEMA = "file_id bigint, line_no bigint, " + ", ".join(f"{c} string" for c in LOAN_FIELDS)
PAYMENT_EVENTS_SCHEMA = "file_id bigint, line_no bigint, line string"


@dataclass(frozen=True)
class LandingZone:
    """The three landed tables of one landing zone."""

    feed_files: DataFrame
    loan_records: DataFrame
    payment_events: DataFrame


def read_table(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with a pinned schema (no inference) and select it in order."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    cols = [part.strip().split(" ")[0] for part in schema.split(",")]
    return df.select(*[df[c].cast(t) for c, t in (p.strip().split(" ", 1) for p in schema.split(","))]).toDF(*cols)


def read_landing(spark: SparkSession, folder: str) -> LandingZone:
    """Open the landing-zone tables stored under ``folder``."""
    return LandingZone(
        feed_files=read_table(spark, folder, "feed_files", FEED_FILES_SCHEMA),
        loan_records=read_table(spark, folder, "loan_records", LOAN_RECORDS_SCHEMA),
        payment_events=read_table(spark, folder, "payment_events", PAYMENT_EVENTS_SCHEMA),
    )
