"""Marts: the loan dimension, the payment fact and the per-loan payment summary.

The summary aggregates payments per loan *before* joining, so the shuffle
carries one partial row per loan per task rather than every payment, and the
hot loan that draws a large share of payments is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.functions import SUM_MONEY
from lendflow.operators.references import flag_references, flag_unmatched

DIM_LOANS_COLUMNS = [
    "loan_id",
    "customer_id",
    "product_type",
    "principal_amount",
    "interest_rate",
    "term_months",
    "origination_date",
    "origination_channel",
    "status",
    "borrower_credit_score",
    "borrower_employment",
    "borrower_annual_income",
    "borrower_years_employed",
]

STG_PAYMENTS_COLUMNS = [
    "payment_id",
    "loan_id",
    "amount",
    "payment_timestamp_utc",
    "payment_method_type",
    "payment_method_last_four",
    "payment_method_bank",
    "metadata_source",
    "metadata_user_agent",
]

FACT_PAYMENTS_COLUMNS = [*STG_PAYMENTS_COLUMNS, "loan_exists"]

SUMMARY_COLUMNS = [
    "loan_id",
    "customer_id",
    "product_type",
    "status",
    "principal_amount",
    "interest_rate",
    "term_months",
    "payment_count",
    "total_paid_amount",
    "first_payment_at_utc",
    "last_payment_at_utc",
    "invalid_payment_amount_count",
]


def dim_loans(loans_clean: DataFrame) -> DataFrame:
    """The loan dimension: every clean loan, business columns only, no filter."""
    return loans_clean.select(*DIM_LOANS_COLUMNS)


def stg_loans(loans_clean: DataFrame) -> DataFrame:
    """Staging view of clean loans without audit columns (same rows and columns as the dimension)."""
    return loans_clean.select(*DIM_LOANS_COLUMNS)


def stg_payments(payments_clean: DataFrame) -> DataFrame:
    """Staging view of clean payments without audit columns: the fact's first nine columns."""
    return payments_clean.select(*STG_PAYMENTS_COLUMNS)


def fact_payments(payments_clean: DataFrame, loans_clean: DataFrame) -> DataFrame:
    """Every clean payment with ``loan_exists``: whether its loan_id exactly matches a clean loan."""
    flagged = flag_references(payments_clean, loans_clean, on="loan_id", flag="loan_exists")
    return flagged.select(*FACT_PAYMENTS_COLUMNS)


def fact_payments_without(payments_clean: DataFrame, unmatched: DataFrame) -> DataFrame:
    """The payment fact, given the loan_ids of payments that no clean loan has."""
    return flag_unmatched(payments_clean, unmatched, on="loan_id", flag="loan_exists").select(*FACT_PAYMENTS_COLUMNS)


def payments_per_loan(payments: DataFrame) -> DataFrame:
    """Per loan_id (NULL ids dropped first): counts, total and time range of its payments."""
    has_id = F.col("payment_id").isNotNull()
    return (
        payments.where(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(
            F.count("payment_id").alias("payment_count"),
            F.sum("amount").alias("total_paid_amount"),
            F.min("payment_timestamp_utc").alias("first_payment_at_utc"),
            F.max("payment_timestamp_utc").alias("last_payment_at_utc"),
            F.count_if(has_id & F.col("amount").isNull()).alias("invalid_payment_amount_count"),
        )
    )


def loan_payment_summary(loans_clean: DataFrame, payments_clean: DataFrame) -> DataFrame:
    """Per clean loan: payment count, total paid, first and last payment time, payments without amount.

    An unpaid loan gives 0, 0.00, NULL, NULL, 0. Orphan payments count nowhere.
    """
    per_loan = payments_per_loan(payments_clean)
    joined = loans_clean.join(per_loan, "loan_id", "left")
    return joined.select(
        "loan_id",
        "customer_id",
        "product_type",
        "status",
        "principal_amount",
        "interest_rate",
        "term_months",
        F.coalesce(F.col("payment_count"), F.lit(0)).cast("long").alias("payment_count"),
        F.coalesce(F.col("total_paid_amount"), F.lit(0)).cast(SUM_MONEY).alias("total_paid_amount"),
        "first_payment_at_utc",
        "last_payment_at_utc",
        F.coalesce(F.col("invalid_payment_amount_count"), F.lit(0)).cast("long").alias("invalid_payment_amount_count"),
    )


def loans_with_payments(loans_clean: DataFrame, payments_clean: DataFrame) -> DataFrame:
    """Left join of clean loans to their clean payments: unpaid loans once, orphans left out.

    Written as an inner join plus the unpaid loans (an anti-join on distinct
    paid loan_ids) rather than one left join: in a left join Spark cannot split
    the payments side, where a hot loan's rows would all land in one task,
    while an inner join lets adaptive execution split that partition.
    """
    cols = ["loan_id", "product_type", "principal_amount", "payment_id", "amount", "payment_timestamp_utc"]
    loans = loans_clean.select("loan_id", "product_type", "principal_amount")
    payments = payments_clean.where(F.col("loan_id").isNotNull()).select(
        "loan_id", "payment_id", "amount", "payment_timestamp_utc"
    )
    matched = loans.join(payments, "loan_id", "inner").select(*cols)
    unpaid = loans.join(payments.select("loan_id").distinct(), "loan_id", "left_anti").select(
        "loan_id",
        "product_type",
        "principal_amount",
        F.lit(None).cast("string").alias("payment_id"),
        F.lit(None).cast(payments_clean.schema["amount"].dataType).alias("amount"),
        F.lit(None).cast("timestamp_ntz").alias("payment_timestamp_utc"),
    )
    return matched.unionByName(unpaid)
