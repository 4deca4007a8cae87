"""Business reports over the marts: collections, mixes, portfolio rollups, exposure and reconciliation.

Every report is a grouped aggregate or a filter over published tables. Where
a report joins payments to loans it aggregates payments first, so a loan that
draws a large share of all payments is reduced map-side before any shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendflow.functions import SUM_MONEY, epoch_micros_utc, month_start

MICROS_PER_DAY = 86_400_000_000


def _money_sum(c: str | Column, zero_if_none: bool = True) -> Column:
    total = F.sum(c)
    return (F.coalesce(total, F.lit(0)) if zero_if_none else total).cast(SUM_MONEY)


def monthly_collections_by_product(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Matched, timed payments per UTC month and loan product."""
    per_loan_month = (
        fact.where(F.col("loan_exists") & F.col("payment_timestamp_utc").isNotNull())
        .groupBy("loan_id", month_start("payment_timestamp_utc").alias("month"))
        .agg(
            F.count("payment_id").alias("n_payments"),
            F.sum("amount").alias("total_amount"),
            F.count_if(F.col("amount").isNull()).alias("n_missing_amount"),
        )
    )
    joined = per_loan_month.join(dim.select("loan_id", "product_type"), "loan_id")
    return joined.groupBy("month", "product_type").agg(
        F.sum("n_payments").cast("long").alias("n_payments"),
        F.sum("total_amount").cast(SUM_MONEY).alias("total_amount"),
        F.sum("n_missing_amount").cast("long").alias("n_missing_amount"),
    )


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Payments per UTC month and method type, orphans included, with each type's share of its month."""
    grouped = payments.groupBy(month_start("payment_timestamp_utc").alias("month"), "payment_method_type").agg(
        F.count(F.lit(1)).alias("n_payments"), _money_sum("amount").alias("total_amount")
    )
    month_total = F.sum("n_payments").over(Window.partitionBy("month"))
    return grouped.withColumn("share", (F.col("n_payments") / month_total).cast("double"))


def origination_summary(dim: DataFrame) -> DataFrame:
    """Loans per origination month, channel and product, with principal and average rate."""
    return (
        dim.where(F.col("origination_date").isNotNull())
        .groupBy(month_start("origination_date").alias("month"), "origination_channel", "product_type")
        .agg(
            F.count(F.lit(1)).alias("n_loans"),
            _money_sum("principal_amount").alias("total_principal"),
            F.avg(F.col("interest_rate").cast("double")).alias("avg_interest_rate"),
            F.count_if(F.col("principal_amount").isNull()).cast("long").alias("n_missing_principal"),
        )
    )


def score_band(score: Column) -> Column:
    """Credit-score band: poor (<580), fair (580-669), good (670-739), very_good (740-799), exceptional (800+)."""
    return (
        F.when(score.isNull(), "unknown")
        .when(score < 580, "poor")
        .when(score < 670, "fair")
        .when(score < 740, "good")
        .when(score < 800, "very_good")
        .otherwise("exceptional")
    )


def borrower_segments(dim: DataFrame) -> DataFrame:
    """Loan counts, income and rates by credit-score band and product."""
    return dim.groupBy(score_band(F.col("borrower_credit_score")).alias("score_band"), "product_type").agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.avg(F.col("borrower_annual_income").cast("double")).alias("avg_income"),
        F.avg(F.col("interest_rate").cast("double")).alias("avg_rate"),
        F.count_if(F.col("status") == "charged_off").cast("long").alias("n_charged_off"),
    )


def overpaid_loans(summary: DataFrame) -> DataFrame:
    """Loans whose recorded payments exceed their principal."""
    return summary.where(
        F.col("principal_amount").isNotNull() & (F.col("total_paid_amount") > F.col("principal_amount"))
    ).select(
        "loan_id",
        "principal_amount",
        "total_paid_amount",
        (F.col("total_paid_amount") - F.col("principal_amount")).cast(SUM_MONEY).alias("excess"),
    )


def payment_gaps(fact: DataFrame) -> DataFrame:
    """Per loan: timed matched payments, the longest gap between consecutive ones (days) and the latest time.

    Consecutive gaps are found inside hour buckets, then between the last time
    of one non-empty bucket and the first of the next, so no window partition
    ever holds more than one loan-hour of payments or one row per loan-hour.
    """
    timed = fact.where(F.col("loan_exists") & F.col("payment_timestamp_utc").isNotNull()).select(
        "loan_id", epoch_micros_utc("payment_timestamp_utc").alias("t"), "payment_timestamp_utc"
    )
    bucket = F.floor(F.col("t") / F.lit(3_600_000_000)).alias("bucket")
    in_bucket = Window.partitionBy("loan_id", "bucket").orderBy("t")
    with_gap = timed.select("*", bucket).withColumn("gap", F.col("t") - F.lag("t").over(in_bucket))
    buckets = with_gap.groupBy("loan_id", "bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("t").alias("first_t"),
        F.max("t").alias("last_t"),
        F.max("gap").alias("inner_gap"),
        F.max("payment_timestamp_utc").alias("last_at"),
    )
    across = Window.partitionBy("loan_id").orderBy("bucket")
    linked = buckets.withColumn("cross_gap", F.col("first_t") - F.lag("last_t").over(across))
    return linked.groupBy("loan_id").agg(
        F.sum("n").cast("long").alias("n_timed"),
        (F.greatest(F.max("inner_gap"), F.max("cross_gap")) / F.lit(MICROS_PER_DAY)).cast("double").alias(
            "max_gap_days"
        ),
        F.max("last_at").alias("last_payment_at"),
    )


def days_since_last_payment(summary: DataFrame, as_of: date = date(2025, 1, 1)) -> DataFrame:
    """Active loans: whole days from the date of the last payment to ``as_of``; never-paid loans flagged."""
    last = F.col("last_payment_at_utc")
    return summary.where(F.col("status") == "active").select(
        "loan_id",
        "last_payment_at_utc",
        F.datediff(F.lit(as_of), F.to_date(last)).cast("int").alias("days_since"),
        last.isNull().alias("never_paid"),
    )


def metadata_source_mix(payments: DataFrame) -> DataFrame:
    """Payments per UTC month and reporting source, with how many carry no metadata."""
    return payments.groupBy(month_start("payment_timestamp_utc").alias("month"), "metadata_source").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.count_if(~F.col("metadata_present")).cast("long").alias("n_without_metadata"),
        _money_sum("amount").alias("total_amount"),
    )


def bank_concentration(payments: DataFrame) -> DataFrame:
    """Per paying bank: payments, money moved, distinct loans served and share of all money moved."""
    grouped = payments.groupBy("payment_method_bank").agg(
        F.count(F.lit(1)).alias("n_payments"),
        _money_sum("amount").alias("total_amount"),
        F.count_distinct("loan_id").alias("n_loans"),
    )
    # One row per bank: the grand total over this small result is cheap.
    grand = F.sum("total_amount").over(Window.partitionBy())
    return grouped.withColumn(
        "share_of_amount", F.when(grand != 0, F.col("total_amount").cast("double") / grand.cast("double"))
    )


def reversals_and_zero_payments(fact: DataFrame) -> DataFrame:
    """Payments with a negative (reversal) or zero amount."""
    return fact.where(F.col("amount") <= 0).select(
        "payment_id",
        "loan_id",
        "amount",
        "loan_exists",
        F.when(F.col("amount") < 0, "reversal").otherwise("zero").alias("kind"),
    )


def portfolio_by_product_status(summary: DataFrame) -> DataFrame:
    """Loans, principal, money collected and share repaid per product and status."""
    grouped = summary.groupBy("product_type", "status").agg(
        F.count(F.lit(1)).alias("n_loans"),
        _money_sum("principal_amount").alias("total_principal"),
        _money_sum("total_paid_amount").alias("total_paid"),
        F.sum("payment_count").cast("long").alias("n_payments"),
    )
    return grouped.withColumn(
        "repaid_share",
        F.when(F.col("total_principal") != 0,
               F.col("total_paid").cast("double") / F.col("total_principal").cast("double")),
    )


def unpaid_loans(summary: DataFrame, loans_clean: DataFrame) -> DataFrame:
    """Loans with no counted payment and nothing paid, with their origination date."""
    unpaid = summary.where((F.col("payment_count") == 0) & (F.col("total_paid_amount") == 0))
    dates = loans_clean.select(F.col("loan_id").alias("_id"), "origination_date")
    return unpaid.join(dates, unpaid["loan_id"].eqNullSafe(dates["_id"])).select(
        "loan_id", "product_type", "status", "origination_date"
    )


def top_loans_by_payments(summary: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` loans with the most payments (ties: higher total, then loan_id), ranked 1..k."""
    order = [F.col("payment_count").desc(), F.col("total_paid_amount").desc(), F.col("loan_id").asc_nulls_last()]
    top = summary.select("loan_id", "payment_count", "total_paid_amount").orderBy(*order).limit(k)
    # At most k rows remain, so ranking them in one partition is cheap.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "loan_id",
                      "payment_count", "total_paid_amount")


def customer_exposure(summary: DataFrame) -> DataFrame:
    """Per customer: loans, active loans, principal and money paid."""
    return summary.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.count_if(F.col("status") == "active").cast("long").alias("n_active"),
        _money_sum("principal_amount").alias("total_principal"),
        _money_sum("total_paid_amount").alias("total_paid"),
    )


def paid_total_reconciliation(fact: DataFrame, summary: DataFrame) -> DataFrame:
    """Fact total against summary total plus orphan total; the difference must be 0.00."""
    tagged = fact.select(
        F.col("amount").alias("fact_amount"),
        F.when(~F.col("loan_exists"), F.col("amount")).alias("orphan_amount"),
        F.lit(None).cast(SUM_MONEY).alias("summary_amount"),
    ).unionByName(
        summary.select(
            F.lit(None).cast("decimal(18,2)").alias("fact_amount"),
            F.lit(None).cast("decimal(18,2)").alias("orphan_amount"),
            F.col("total_paid_amount").alias("summary_amount"),
        )
    )
    totals = tagged.agg(
        _money_sum("fact_amount").alias("fact_total"),
        _money_sum("summary_amount").alias("summary_total"),
        _money_sum("orphan_amount").alias("orphan_total"),
    )
    return totals.withColumn(
        "difference", (F.col("fact_total") - F.col("summary_total") - F.col("orphan_total")).cast(SUM_MONEY)
    )


def orphan_payments(fact: DataFrame) -> DataFrame:
    """Clean payments whose loan_id matches no clean loan, with the offending loan_id."""
    return fact.where(~F.col("loan_exists")).select("payment_id", "loan_id", "amount", "payment_timestamp_utc")


# Approximate reports: bounded-memory sketches merged across partitions.


def approx_distinct_customers_by_product(dim: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per product: exact loan count and a HyperLogLog++ estimate of distinct customers."""
    return dim.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
    )


def approx_paying_loans_by_month(payments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC month: exact payment count and an estimate of distinct paying loan_ids, orphans included."""
    return (
        payments.where(F.col("payment_timestamp_utc").isNotNull() & F.col("loan_id").isNotNull())
        .groupBy(month_start("payment_timestamp_utc").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_payments"),
             F.approx_count_distinct("loan_id", rsd).cast("double").alias("approx_loans"))
    )


def approx_amount_quantiles(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per method type: approximate median, 90th and 99th percentile amounts (values from the group)."""
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        payments.where(F.col("amount").isNotNull())
        .groupBy("payment_method_type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("payment_method_type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))
    )
