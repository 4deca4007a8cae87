"""Named balance queries: roll-forward, payoff projection, interest, delinquency and expected collections."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendflow.plans import balances, interest
from lendflow.queries.pipeline import model
from lendflow.settings import fresh_run_dir
from lendflow.sources.sinks import read_stored, replace_table


def loan_balance_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    """Month-by-month balance of each loan, reported at the end of 2024."""
    m = model(spark, folder)
    return balances.loan_balance_rollforward(m.dim_loans, m.payments_clean)


def payoff_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Months each loan needs to reach zero at its average monthly payment."""
    m = model(spark, folder)
    return balances.payoff_projection(balances.loan_balance_rollforward(m.dim_loans, m.payments_clean), m.dim_loans)


def delinquency_mart(spark: SparkSession, folder: str, as_of: date = date(2025, 1, 1),
                     grace_days: int = 15) -> DataFrame:
    """Days past due and delinquency bucket per loan against its schedule; stored as a table."""
    m, out_dir = model(spark, folder), fresh_run_dir(spark, "delinquency")
    replace_table(balances.delinquency_mart(m.loans_clean, m.payments_clean, as_of, grace_days), out_dir, "delinquency_mart")
    return read_stored(spark, out_dir, "delinquency_mart")


def delinquency_roll_rates(spark: SparkSession, folder: str, first_month: date = date(2023, 1, 1),
                           last_month: date = date(2024, 12, 1), grace_days: int = 15) -> DataFrame:
    """How many loans moved between delinquency buckets in each month, the usual basis for loss forecasts."""
    m = model(spark, folder)
    return balances.delinquency_roll_rates(m.loans_clean, m.payments_clean, first_month, last_month, grace_days)


def collections_forecast(spark: SparkSession, folder: str, as_of: date = date(2025, 1, 1)) -> DataFrame:
    """Installments expected per month and product, and what was paid on them, for past and coming months."""
    m = model(spark, folder)
    return balances.collections_forecast(m.loans_clean, m.payments_clean, as_of)


def interest_split(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every payment was interest and how much principal, for interest income and statements."""
    m = model(spark, folder)
    return interest.interest_split(m.loans_clean, m.payments_clean)
