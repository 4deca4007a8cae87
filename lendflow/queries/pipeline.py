"""Named queries over a landing folder: the raw, core and mart tables and their building blocks.

Each function takes ``(spark, folder)`` where ``folder`` holds the landing-zone
tables (``feed_files``, ``loan_records``, ``payment_events``) and returns a
lazy DataFrame.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.functions import (
    RATE,
    blank_to_null,
    is_strict_json,
    normalize_category,
    parse_date_multi,
    parse_money,
    to_decimal,
    to_int,
    to_utc_wall_clock,
)
from lendflow.plans import core, marts, raw
from lendflow.operators.dedup import dedup_first_seen as first_seen
from lendflow.operators.ordering import distinct_lines
from lendflow.plans.model import LendingModel
from lendflow.queries.tables import PublishedTables, tables_on_demand
from lendflow.sources.landing import read_landing


def model(spark: SparkSession, folder: str, clock: datetime | None = None) -> LendingModel | PublishedTables:
    """The tables of a landing folder: the published ones, or (given a run clock) a lazy plan for that clock."""
    if clock is None:
        return tables_on_demand(spark, folder)
    return LendingModel.from_folder(spark, folder, clock)


def ingest_loans_raw(spark: SparkSession, folder: str, clock: datetime | None = None) -> DataFrame:
    """Raw loans: every distinct landed CSV line as text, numbered in source order, with provenance."""
    return model(spark, folder, clock).raw_loans


def ingest_payments_raw(spark: SparkSession, folder: str, clock: datetime | None = None) -> DataFrame:
    """Raw payments: accepted JSON-object lines under the pinned six-field schema, with provenance."""
    return model(spark, folder, clock).raw_payments


def quarantine_payment_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Payment lines that landing rejected because they are not one JSON object, with their raw text.

    ``(file_id, line_no, line, source_file)``: what a data owner needs to repair and resend a line.
    """
    return tables_on_demand(spark, folder).rejected_payment_lines


def number_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Dense source-order ordinal of every distinct landed line, per feed."""
    return raw.number_source_rows(read_landing(spark, folder))


def dedup_first_seen(spark: SparkSession, folder: str, clock: datetime | None = None) -> DataFrame:
    """First-seen raw loan row per exact loan_id, all raw columns unchanged."""
    return first_seen(ingest_loans_raw(spark, folder, clock), ["loan_id"], ["raw_row_number"])


def loans_clean(spark: SparkSession, folder: str, clock: datetime | None = None) -> DataFrame:
    """The 18-column core loan table."""
    return model(spark, folder, clock).loans_clean


def payments_clean(spark: SparkSession, folder: str, clock: datetime | None = None) -> DataFrame:
    """The 14-column core payment table."""
    return model(spark, folder, clock).payments_clean


def dim_loans(spark: SparkSession, folder: str) -> DataFrame:
    """The loan dimension."""
    return model(spark, folder).dim_loans


def fact_payments(spark: SparkSession, folder: str, clock: datetime | None = None) -> DataFrame:
    """The payment fact with its loan_exists flag."""
    return model(spark, folder, clock).fact_payments


def loan_payment_summary(spark: SparkSession, folder: str, clock: datetime | None = None) -> DataFrame:
    """Per clean loan: payment count, total paid, first and last payment time, payments without amount."""
    return model(spark, folder, clock).loan_payment_summary


def stg_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Staging view of clean loans without audit columns."""
    return marts.stg_loans(model(spark, folder).loans_clean)


def stg_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Staging view of clean payments without audit columns."""
    return marts.stg_payments(model(spark, folder).payments_clean)


def loans_with_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment of each clean loan, unpaid loans kept once, orphans left out."""
    m = model(spark, folder)
    return marts.loans_with_payments(m.loans_clean, m.payments_clean)


# Column-level cleaning, one row per distinct input text.


def _distinct_loan_lines(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_lines(read_landing(spark, folder).loan_records).drop("_block")


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct origination date text and the date it parses to (NULL when no format fits)."""
    texts = read_landing(spark, folder).loan_records.select(F.col("origination_date").alias("raw_text")).distinct()
    return texts.select("raw_text", parse_date_multi("raw_text").alias("parsed_date"))


def normalize_money(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct principal text and its decimal(18,2) amount."""
    texts = read_landing(spark, folder).loan_records.select(F.col("principal_amount").alias("raw_text")).distinct()
    return texts.select("raw_text", parse_money("raw_text").alias("amount"))


def cast_or_null(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (interest rate, term) text pair and its tolerant decimal and integer casts."""
    pairs = read_landing(spark, folder).loan_records.select(
        F.col("interest_rate").alias("interest_rate_raw"), F.col("term_months").alias("term_months_raw")
    ).distinct()
    return pairs.select(
        "interest_rate_raw",
        "term_months_raw",
        to_decimal("interest_rate_raw", RATE).alias("rate"),
        to_int("term_months_raw").alias("term"),
    )


def flag_valid_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct borrower_info text and whether it is one strict JSON value (NULL for NULL)."""
    texts = read_landing(spark, folder).loan_records.select(F.col("borrower_info").alias("raw_text")).distinct()
    return texts.select("raw_text", is_strict_json("raw_text").alias("is_valid"))


def extract_borrower_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Borrower fields of each distinct valid borrower_info text, each failing on its own."""
    texts = (
        read_landing(spark, folder).loan_records.select(F.col("borrower_info").alias("borrower_info")).distinct()
    )
    typed = core.type_loan_columns(
        texts.select(*[F.lit(None).cast("string").alias(c) for c in (
            "loan_id", "customer_id", "product_type", "principal_amount", "interest_rate", "term_months",
            "origination_date", "origination_channel", "status")], "borrower_info")
    )
    return typed.where(F.col("borrower_info_valid")).select(
        F.col("borrower_info_raw").alias("raw_text"),
        F.col("borrower_credit_score").alias("credit_score"),
        F.col("borrower_employment").alias("employment"),
        F.col("borrower_annual_income").alias("annual_income"),
        F.col("borrower_years_employed").alias("years_employed"),
    )


def normalize_timestamps_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct payment timestamp text (from JSON-object lines) and its UTC wall clock."""
    zone = read_landing(spark, folder)
    lines = raw.parse_payment_lines(zone.payment_events.select("line")).where(F.col("is_object"))
    texts = lines.select(F.col("timestamp").alias("raw_text")).distinct()
    return texts.select("raw_text", to_utc_wall_clock("raw_text").alias("utc_time"))


def flatten_payment_json(spark: SparkSession, folder: str) -> DataFrame:
    """Method and metadata leaves of every distinct landed JSON-object payment line."""
    zone = read_landing(spark, folder)
    lines = raw.parse_payment_lines(distinct_lines(zone.payment_events)).where(F.col("is_object"))
    return core.type_payment_columns(lines).select(
        "file_id",
        "line_no",
        F.col("payment_method_type").alias("method_type"),
        F.col("payment_method_last_four").alias("last_four"),
        F.col("payment_method_bank").alias("bank"),
        F.col("metadata_source").alias("source"),
        F.col("metadata_user_agent").alias("user_agent"),
        "metadata_present",
    )


def normalize_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized product, channel, status and customer id of every distinct landed loan line."""
    lines = _distinct_loan_lines(spark, folder)
    return lines.select(
        "file_id",
        "line_no",
        normalize_category("product_type").alias("product_type"),
        normalize_category("origination_channel").alias("origination_channel"),
        normalize_category("status").alias("status"),
        blank_to_null("customer_id").alias("customer_id"),
    )

