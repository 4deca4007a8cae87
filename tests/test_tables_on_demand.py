"""Queries store only the tables that they read, on the made-up landing folder."""

import os

from landing import write_landing

from lendflow.queries import pipeline
from lendflow.queries.tables import published, tables_on_demand
from lendflow.settings import fresh_run_dir


def test_loans_are_cleaned_without_landing_payments(spark):
    folder = write_landing(spark, fresh_run_dir(spark, "landing"))
    assert pipeline.loans_clean(spark, folder).count() == 4
    out_dir = tables_on_demand(spark, folder).out_dir
    assert {name for name in os.listdir(out_dir) if "payment" in name} == set()
    assert pipeline.fact_payments(spark, folder).count() == 7
    tables = published(spark, folder)  # the others are added to those
    assert tables.out_dir == out_dir and "loan_payment_summary" in os.listdir(out_dir)
    clocks = tables.raw_loans.select("ingested_at").union(tables.raw_payments.select("ingested_at"))
    assert clocks.distinct().count() == 1
