"""Loan balances: month-by-month roll-forward, payoff projection and delinquency against a schedule.

Payments are first summed per (loan, month), which bounds any loan to one row
per month however many payments it draws; the month-by-month recurrence then
runs per loan as a native higher-order ``aggregate`` over the loan's months,
in the same order and double arithmetic as a sequential loop.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendflow.functions import MONEY, SUM_MONEY

# The roll-forward runs through December 2024; projections start in January 2025.
LAST_MONTH_INDEX = 2024 * 12 + 12
PROJECTION_START_INDEX = 2023 * 12 + 1
MAX_PROJECTION_MONTHS = 600


def _month_index(c: Column) -> Column:
    """Months since year 0 of a date or timestamp: year * 12 + month."""
    return F.year(c) * 12 + F.month(c)


def _growth(rate: Column) -> Column:
    """Monthly growth factor ``1 + rate / 1200`` of an annual rate in percentage points, as a double."""
    return F.lit(1.0) + rate.cast("double") / F.lit(1200.0)


def monthly_paid(payments_clean: DataFrame) -> DataFrame:
    """Sum of non-NULL amounts per (loan_id, UTC month index) of timed payments."""
    return (
        payments_clean.where(F.col("loan_id").isNotNull() & F.col("payment_timestamp_utc").isNotNull())
        .groupBy("loan_id", _month_index(F.col("payment_timestamp_utc")).alias("month_index"))
        .agg(F.sum("amount").cast("double").alias("paid"))
        .where(F.col("paid").isNotNull())
    )


def loan_balance_rollforward(dim: DataFrame, payments_clean: DataFrame) -> DataFrame:
    """Balance of each schedulable loan at the end of 2024: interest accrues monthly, payments reduce it."""
    loans = dim.where(
        F.col("principal_amount").isNotNull() & F.col("interest_rate").isNotNull()
        & F.col("origination_date").isNotNull()
    ).select(
        "loan_id",
        F.col("principal_amount").cast("double").alias("principal"),
        _growth(F.col("interest_rate")).alias("g"),
        _month_index(F.col("origination_date")).alias("first_index"),
    )
    paid = monthly_paid(payments_clean)
    in_window = paid.join(loans.select("loan_id", "first_index"), "loan_id").where(
        (F.col("month_index") >= F.col("first_index")) & (F.col("month_index") <= LAST_MONTH_INDEX)
    )
    per_loan = in_window.groupBy("loan_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("month_index") - F.col("first_index") + 1, "paid")))
        .alias("paid_by_step")
    )
    joined = loans.join(per_loan, "loan_id", "left")
    months = F.greatest(F.lit(LAST_MONTH_INDEX) - F.col("first_index") + 1, F.lit(0))
    steps = F.sequence(F.lit(1), months)

    def paid_at(i: Column) -> Column:
        return F.coalesce(F.element_at(F.col("paid_by_step"), i), F.lit(0.0))

    balance = F.aggregate(steps, F.col("principal"), lambda acc, i: acc * F.col("g") - paid_at(i))
    paid_total = F.aggregate(steps, F.lit(0.0), lambda acc, i: acc + paid_at(i))
    return joined.select(
        "loan_id",
        months.cast("int").alias("months"),
        F.when(months > 0, balance).otherwise(F.col("principal")).alias("balance_end_2024"),
        F.when(months > 0, paid_total).otherwise(F.lit(0.0)).alias("paid_total"),
    )


def payoff_projection(rollforward: DataFrame, dim: DataFrame) -> DataFrame:
    """Months each loan needs from January 2025 to reach zero at its average 2023-2024 monthly payment."""
    loans = dim.select(F.col("loan_id").alias("_id"), _growth(F.col("interest_rate")).alias("g"),
                       _month_index(F.col("origination_date")).alias("first_index"))
    # loan_id is unique in the dimension, NULL included, so a NULL-safe join keeps one row per loan.
    joined = rollforward.join(loans, rollforward["loan_id"].eqNullSafe(loans["_id"])).drop("_id")
    open_months = F.greatest(
        F.lit(LAST_MONTH_INDEX) - F.greatest(F.col("first_index"), F.lit(PROJECTION_START_INDEX)) + 1, F.lit(0)
    )
    avg_payment = F.when(open_months > 0, F.col("paid_total") / open_months).otherwise(F.lit(0.0))
    with_avg = joined.withColumn("avg_payment", avg_payment)
    start = F.struct(F.col("balance_end_2024").alias("balance"), F.lit(None).cast("int").alias("reached"))

    def step(acc: Column, i: Column) -> Column:
        nxt = acc["balance"] * F.col("g") - F.col("avg_payment")
        done = acc["reached"].isNotNull()
        return F.when(done, acc).otherwise(
            F.struct(nxt.alias("balance"), F.when(nxt <= 0, i).cast("int").alias("reached"))
        )

    projected = F.aggregate(F.sequence(F.lit(1), F.lit(MAX_PROJECTION_MONTHS)), start, step)
    months = F.when(F.col("balance_end_2024") <= 0, F.lit(0)).otherwise(projected["reached"])
    return with_avg.select("loan_id", "avg_payment", months.cast("int").alias("months_to_payoff"))


def _terms(loans: DataFrame, *keep: str) -> DataFrame:
    """Each loan's schedule: ``installment`` falls due ``term_months`` times, monthly from one month after origination.

    A loan without a positive principal and term, a rate and a date has no schedule. ``keep`` names further columns.
    """
    scheduled = (
        (F.col("principal_amount") > 0) & (F.col("term_months") > 0) & (F.col("interest_rate") >= 0)
        & F.col("origination_date").isNotNull()
    )
    principal, r, n = F.col("principal_amount").cast("double"), F.col("interest_rate").cast("double") / 1200, F.col("term_months")
    level = F.when(r == 0, principal / n).otherwise(principal * r / (1 - F.pow(1 + r, -n)))
    return loans.select(
        "loan_id",
        "status",
        *keep,
        "term_months",
        "origination_date",
        F.coalesce(scheduled, F.lit(False)).alias("scheduled"),
        F.when(scheduled, F.round(level, 2).cast(MONEY)).alias("installment"),
    )


def _paid_until(payments: DataFrame, as_of: date) -> DataFrame:
    paid = payments.where(F.to_date("payment_timestamp_utc") <= F.lit(as_of))
    return paid.groupBy("loan_id").agg(F.sum("amount").cast(SUM_MONEY).alias("paid_amount"))


def _standing(terms: DataFrame, grace_days: int) -> DataFrame:
    """What is past due, since when and in which bucket, for schedules with an ``as_of`` and the ``paid_amount`` by then."""
    on, n = F.col("as_of"), F.col("term_months")
    months = (F.year(on) - F.year("origination_date")) * 12 + F.month(on) - F.month("origination_date")
    due = F.when(F.add_months("origination_date", months) < on, months).otherwise(months - 1)
    terms = terms.withColumn("n_due", F.when(F.col("scheduled"), F.least(F.greatest(due, F.lit(0)), n)))
    owed = (F.col("installment") * F.col("n_due")).cast(SUM_MONEY)
    settled = F.greatest(F.col("paid_amount"), F.lit(0).cast(SUM_MONEY))
    whole = F.expr("cast(greatest(paid_amount, 0) * 100 as decimal(38,0)) div cast(installment * 100 as decimal(38,0))")
    behind = F.col("scheduled") & (settled < owed)
    dated = terms.select(
        "*",
        F.when(F.col("scheduled"), F.greatest(owed - settled, F.lit(0)).cast(SUM_MONEY)).alias("past_due_amount"),
        F.when(behind, F.add_months("origination_date", (whole + 1).cast("int"))).alias("oldest_unpaid_due"),
    ).withColumn("days_past_due", F.when(F.col("scheduled"), F.coalesce(F.datediff(on, "oldest_unpaid_due"), F.lit(0))))
    days = F.col("days_past_due")
    bucket = F.when(~F.col("scheduled"), "unscheduled").when(days == 0, "current").when(days <= grace_days, "in_grace")
    bucket = bucket.when(days <= 30, "dpd_1_30").when(days <= 60, "dpd_31_60").when(days <= 90, "dpd_61_90")
    return dated.withColumn("bucket", bucket.otherwise("dpd_90_plus"))


def delinquency_mart(loans: DataFrame, payments: DataFrame, as_of: date = date(2025, 1, 1), grace_days: int = 15) -> DataFrame:
    """Per loan: what is past due on ``as_of``, since when, and in which bucket.

    What was paid by ``as_of`` settles the oldest installments first; reversals that outweigh payments settle none. Only
    installments due before ``as_of`` count.
    """
    terms = _terms(loans).join(_paid_until(payments, as_of), "loan_id", "left").withColumn("as_of", F.lit(as_of))
    terms = terms.withColumn("paid_amount", F.coalesce("paid_amount", F.lit(0)).cast(SUM_MONEY))
    return _standing(terms, grace_days).select(
        "loan_id", "status", "installment", "paid_amount", "past_due_amount", "oldest_unpaid_due", "days_past_due", "bucket"
    )


def delinquency_roll_rates(loans: DataFrame, payments: DataFrame, first_month: date = date(2023, 1, 1),
                           last_month: date = date(2024, 12, 1), grace_days: int = 15) -> DataFrame:
    """Per month: how many loans went from each delinquency bucket to each other until the next month's first day.

    Payments are summed once per loan and month, up to and including its first day, and added up over the months, so
    the number of months doesn't multiply the payments that are read. Loans count from the month after they originated.
    """
    first, last = F.lit(first_month), F.add_months(F.lit(last_month), 1)
    day = F.to_date("payment_timestamp_utc")
    counted_on = F.when(F.day(day) == 1, day).otherwise(F.add_months(F.trunc(day, "month"), 1))
    paid = payments.where(day <= last).groupBy("loan_id", F.greatest(counted_on, first).alias("as_of"))
    paid = paid.agg(F.sum("amount").alias("paid"))
    dates = F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("as_of")
    terms = _terms(loans).where("scheduled").select("*", dates).join(paid, ["loan_id", "as_of"], "left")
    by_date = Window.partitionBy("loan_id").orderBy("as_of")
    so_far = F.sum("paid").over(by_date.rowsBetween(Window.unboundedPreceding, 0))
    standing = _standing(terms.withColumn("paid_amount", F.coalesce(so_far, F.lit(0)).cast(SUM_MONEY)), grace_days)
    moves = standing.select(
        F.col("as_of").alias("month"),
        "origination_date",
        F.col("bucket").alias("from_bucket"),
        F.lead("bucket").over(by_date).alias("to_bucket"),
        F.lead("past_due_amount").over(by_date).alias("past_due_amount"),
    ).where("to_bucket is not null and origination_date < month")
    counts = moves.groupBy("month", "from_bucket", "to_bucket").agg(
        F.count("*").alias("n_loans"), F.sum("past_due_amount").cast(SUM_MONEY).alias("past_due_amount")
    )
    share = F.col("n_loans") / F.sum("n_loans").over(Window.partitionBy("month", "from_bucket"))
    return counts.select("month", "from_bucket", "to_bucket", "n_loans", share.alias("share"), "past_due_amount")


LAST_FORECAST_MONTH = 9999 * 12 + 12


def collections_forecast(loans: DataFrame, payments: DataFrame, as_of: date = date(2025, 1, 1)) -> DataFrame:
    """Per due month and product: the installments that fall due, their total, and how much of it was paid by ``as_of``.

    Installments are never listed one by one. A loan only says in which months its number, its total and its settled part
    change; running sums over the months of a product give the rest. Installments due after the year 9999 are left out.
    """
    terms = _terms(loans, "product_type").where("scheduled").join(_paid_until(payments, as_of), "loan_id", "left")
    cents = "cast(greatest(paid_amount, 0) * 100 as decimal(38,0)) div nullif(cast(installment * 100 as decimal(38,0)), 0)"
    settled = F.least(F.coalesce(F.expr(cents), F.lit(0)), F.col("term_months")).cast("long")
    terms = terms.withColumn("start", _month_index(F.col("origination_date")).cast("long") + 1).withColumn("settled", settled)
    level, nothing = F.col("installment").cast(SUM_MONEY), F.lit(0).cast(SUM_MONEY)
    left_over = F.greatest(F.coalesce("paid_amount", nothing), nothing) - F.col("installment") * F.col("settled")
    partly = F.when(F.col("settled") < F.col("term_months"), F.least(left_over, level)).otherwise(nothing).cast(SUM_MONEY)

    def change(month: Column, n: int, expected: Column, paid: Column) -> Column:
        return F.struct(month.alias("month"), F.lit(n).alias("n"), expected.cast(SUM_MONEY).alias("expected"),
                        paid.cast(SUM_MONEY).alias("paid"))

    start, unsettled = F.col("start"), F.col("start") + F.col("settled")
    changes = F.array(
        change(start, 1, level, level),
        change(unsettled, 0, nothing, F.col("partly") - level),
        change(unsettled + 1, 0, nothing, -F.col("partly")),
        change(start + F.col("term_months"), -1, -level, nothing),
    )
    spread = terms.withColumn("partly", partly).select("product_type", F.inline(changes))
    changed = spread.where(F.col("month") <= LAST_FORECAST_MONTH).groupBy("product_type", "month").agg(
        *[F.sum(c).alias(c) for c in ("n", "expected", "paid")]
    )
    in_order = Window.partitionBy("product_type").orderBy("month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.lead("month").over(in_order), F.lit(LAST_FORECAST_MONTH + 1)) - 1
    levels = changed.select("product_type", "month", until.alias("until"), *[F.sum(c).over(so_far).alias(c) for c in ("n", "expected", "paid")])
    months = levels.where("n > 0").withColumn("month", F.explode(F.sequence("month", "until")))
    return months.select(
        F.expr("make_date(int((month - 1) div 12), int((month - 1) % 12 + 1), 1)").alias("due_month"),
        "product_type",
        F.col("n").alias("n_installments"),
        F.col("expected").cast(SUM_MONEY).alias("expected_amount"),
        F.col("paid").cast(SUM_MONEY).alias("paid_amount"),
    )
