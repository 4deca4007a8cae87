"""Named business and sketch reports over the published tables of a landing folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.plans import reports
from lendflow.queries.pipeline import model


def monthly_collections_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Collections per UTC month and loan product for matched payments."""
    m = model(spark, folder)
    return reports.monthly_collections_by_product(m.fact_payments, m.dim_loans)


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Payment volume by method type and month, orphans included."""
    return reports.payment_method_mix(model(spark, folder).payments_clean)


def origination_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Loans originated per month, channel and product, with principal and average rate."""
    return reports.origination_summary(model(spark, folder).dim_loans)


def borrower_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Loan counts, income and rates by credit-score band and product."""
    return reports.borrower_segments(model(spark, folder).dim_loans)


def overpaid_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Loans whose recorded payments exceed their principal."""
    return reports.overpaid_loans(model(spark, folder).loan_payment_summary)


def payment_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per loan, the longest gap between consecutive payments."""
    return reports.payment_gaps(model(spark, folder).fact_payments)


def days_since_last_payment(spark: SparkSession, folder: str, as_of: date = date(2025, 1, 1)) -> DataFrame:
    """For active loans, whole days from the last payment to ``as_of``."""
    return reports.days_since_last_payment(model(spark, folder).loan_payment_summary, as_of)


def metadata_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Payment counts by reporting source and month."""
    return reports.metadata_source_mix(model(spark, folder).payments_clean)


def bank_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Per paying bank: payments, money moved and distinct loans served."""
    return reports.bank_concentration(model(spark, folder).payments_clean)


def reversals_and_zero_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments with negative or zero amounts."""
    return reports.reversals_and_zero_payments(model(spark, folder).fact_payments)


def portfolio_by_product_status(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio rollup per product and status."""
    return reports.portfolio_by_product_status(model(spark, folder).loan_payment_summary)


def unpaid_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Clean loans that have received no payment at all."""
    m = model(spark, folder)
    return reports.unpaid_loans(m.loan_payment_summary, m.loans_clean)


def top_loans_by_payments(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The loans receiving the most payments."""
    return reports.top_loans_by_payments(model(spark, folder).loan_payment_summary, k)


def customer_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: loans, active loans, principal and money paid."""
    return reports.customer_exposure(model(spark, folder).loan_payment_summary)


def paid_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Money is neither lost nor double counted between the fact and the loan summary."""
    m = model(spark, folder)
    return reports.paid_total_reconciliation(m.fact_payments, m.loan_payment_summary)


def orphan_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Clean payments whose loan does not exist."""
    return reports.orphan_payments(model(spark, folder).fact_payments)


def approx_distinct_customers_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customers per product."""
    return reports.approx_distinct_customers_by_product(model(spark, folder).dim_loans)


def approx_paying_loans_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct paying loans per UTC month."""
    return reports.approx_paying_loans_by_month(model(spark, folder).payments_clean)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile payment amounts per method type."""
    return reports.approx_amount_quantiles(model(spark, folder).payments_clean)


def approx_heavy_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Loans with more than about 1% of all payment rows, found in one pass with bounded memory.

    The sketch tracks 10,000 loans, so a count is off by 0.03% of all rows at most: listing estimates above 0.95%
    lists every loan above 1% and none below 0.9%.
    """
    paid = model(spark, folder).payments_clean.where(F.col("loan_id").isNotNull())
    sketch = paid.agg(F.count("*").alias("n"), F.expr("approx_top_k(loan_id, 200, 10000)").alias("top"))
    found = sketch.select("n", F.explode("top").alias("hot"))
    return found.where(F.col("hot.count") > 0.0095 * F.col("n")).select(
        F.col("hot.item").alias("loan_id"), F.col("hot.count").alias("est_count"), (F.col("hot.count") / F.col("n")).alias("share")
    )
