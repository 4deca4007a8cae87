"""Named quality queries over a landing folder: the report figures, checks and row counts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.operators import checks
from lendflow.plans import quality
from lendflow.queries.pipeline import model
from lendflow.settings import fresh_run_dir
from lendflow.sources.landing import read_landing
from lendflow.sources.sinks import read_stored, replace_table


def _figures(spark: SparkSession, folder: str, clock: datetime | None) -> DataFrame:
    m = model(spark, folder, clock)
    return quality.quality_figures(m.raw_loans, m.raw_payments, m.loans_clean, m.payments_clean, m.fact_payments)


def quality_report(spark: SparkSession, folder: str, clock: datetime | None = None) -> DataFrame:
    """All eleven quality figures in one row."""
    return _figures(spark, folder, clock).select(*quality.ALL_FIGURES)


def quality_freshness(spark: SparkSession, folder: str, clock: datetime | None = None) -> DataFrame:
    """Latest ingest times of both raw tables and latest business dates of both core tables."""
    m = model(spark, folder, clock)
    loans = m.raw_loans.select(F.lit("raw_loans").alias("_t"), F.col("ingested_at").alias("ts"),
                               F.lit(None).cast("date").alias("d"), F.lit(None).cast("timestamp_ntz").alias("p"))
    payments = m.raw_payments.select(F.lit("raw_payments").alias("_t"), F.col("ingested_at").alias("ts"),
                                     F.lit(None).cast("date").alias("d"), F.lit(None).cast("timestamp_ntz").alias("p"))
    core_loans = m.loans_clean.select(F.lit("core").alias("_t"), F.lit(None).cast("timestamp").alias("ts"),
                                      F.col("origination_date").alias("d"), F.lit(None).cast("timestamp_ntz").alias("p"))
    core_payments = m.payments_clean.select(F.lit("core").alias("_t"), F.lit(None).cast("timestamp").alias("ts"),
                                            F.lit(None).cast("date").alias("d"), F.col("payment_timestamp_utc").alias("p"))
    union = loans.unionByName(payments).unionByName(core_loans).unionByName(core_payments)
    return union.agg(
        F.max(F.when(F.col("_t") == "raw_loans", F.col("ts"))).alias("latest_loan_ingested_at"),
        F.max(F.when(F.col("_t") == "raw_payments", F.col("ts"))).alias("latest_payment_ingested_at"),
        F.max("d").alias("latest_origination_date"),
        F.max("p").alias("latest_payment_timestamp_utc"),
    )


def quality_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Missing customer, malformed borrower JSON, missing payment amount and metadata, after deduplication."""
    m = model(spark, folder)
    loans = m.loans_clean.select(F.lit(True).alias("_loan"), F.col("customer_id").isNull().alias("a"),
                                 (~F.col("borrower_info_valid")).alias("b"))
    payments = m.payments_clean.select(F.lit(False).alias("_loan"), F.col("amount").isNull().alias("a"),
                                       (~F.col("metadata_present")).alias("b"))
    return loans.unionByName(payments).agg(
        F.count_if(F.col("_loan") & F.col("a")).cast("long").alias("loans_missing_customer_id"),
        F.count_if(F.col("_loan") & F.col("b")).cast("long").alias("loans_with_malformed_borrower_info"),
        F.count_if(~F.col("_loan") & F.col("a")).cast("long").alias("payments_missing_amount"),
        F.count_if(~F.col("_loan") & F.col("b")).cast("long").alias("payments_missing_metadata"),
    )


def quality_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that first-seen deduplication removed from each feed."""
    m = model(spark, folder)
    tagged = (
        m.raw_loans.select(F.lit("raw_loans").alias("_t"))
        .unionByName(m.loans_clean.select(F.lit("loans_clean").alias("_t")))
        .unionByName(m.raw_payments.select(F.lit("raw_payments").alias("_t")))
        .unionByName(m.payments_clean.select(F.lit("payments_clean").alias("_t")))
    )

    def n(tag: str):
        return F.count_if(F.col("_t") == tag)

    return tagged.agg(
        (n("raw_loans") - n("loans_clean")).cast("long").alias("duplicate_loan_ids_removed"),
        (n("raw_payments") - n("payments_clean")).cast("long").alias("duplicate_payment_ids_removed"),
    )


def quality_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Clean payments whose loan_id matches no clean loan (NULL loan_id included)."""
    fact = model(spark, folder).fact_payments
    return fact.agg(F.count_if(~F.col("loan_exists")).cast("long").alias("payments_without_matching_loan"))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled row count of each of the seven tables of the model."""
    m = model(spark, folder)
    return quality.table_row_counts({
        "raw.loans_raw": m.raw_loans,
        "raw.payments_raw": m.raw_payments,
        "core.loans_clean": m.loans_clean,
        "core.payments_clean": m.payments_clean,
        "marts.dim_loans": m.dim_loans,
        "marts.fact_payments": m.fact_payments,
        "marts.loan_payment_summary": m.loan_payment_summary,
    })


def mart_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Failing-row counts of the eight declared mart checks."""
    m = model(spark, folder)
    return quality.mart_checks({
        "dim_loans": m.dim_loans,
        "fact_payments": m.fact_payments,
        "loan_payment_summary": m.loan_payment_summary,
    })


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Loan dimension rows without a customer_id."""
    return checks.check_not_null(model(spark, folder).dim_loans, "customer_id", keep=["loan_id"])


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Raw loan_ids landed in more than one row."""
    return checks.check_unique(model(spark, folder).raw_loans, "loan_id")


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Loan dimension product types outside personal, auto, mortgage and student."""
    dim = model(spark, folder).dim_loans
    return checks.check_accepted_values(dim, "product_type", quality.ACCEPTED_PRODUCTS)


def quality_report_history(spark: SparkSession, folder: str) -> DataFrame:
    """The quality report as it stood after each delivered file; each file's share of the figures is stored."""
    m, files, out_dir = model(spark, folder), read_landing(spark, folder).feed_files, fresh_run_dir(spark, "quality-history")
    shares = quality.quality_by_file(m.raw_loans_lines, m.raw_payments_lines, m.loans_clean_lines, m.payments_clean_lines, files)
    replace_table(shares, out_dir, "quality_by_file")
    return quality.quality_history(read_stored(spark, out_dir, "quality_by_file"), files)
