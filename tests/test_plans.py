"""Physical plans: no cartesian products, no row-at-a-time Python, pushed-down scans, group limits on dedup."""

import pytest

from lendflow.plans.model import LendingModel
from lendflow.queries import  pipeline
from lendflow.sources.landing import read_landing
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_seen_dedup_limits_groups_before_the_shuffle(spark, sf001):
    from datetime import datetime

    plan = physical(pipeline.loans_clean(spark, sf001, datetime(2025, 1, 1)))
    assert "WindowGroupLimit" in plan


def test_landing_scans_prune_columns(spark, sf001):
    zone = read_landing(spark, sf001)
    plan = physical(zone.loan_records.select("file_id", "line_no").where("file_id > 0"))
    assert "ReadSchema: struct<file_id:bigint,line_no:bigint>" in plan
    assert "PushedFilters: [IsNotNull(file_id), GreaterThan(file_id,0)]" in plan


@pytest.mark.parametrize("table", [
    "raw_loans_lines", "raw_payments_lines", "loans_clean_lines", "payments_clean_lines", "fact_payments",
    "loan_payment_summary",
])
def test_builds_of_the_tables_stay_distributed(spark, sf001, table):
    """What each table is built by, from the landed feeds: no loops of rows in Python, no products of tables."""
    plan = physical(getattr(LendingModel.from_folder(spark, sf001), table))
    assert not [f for f in FORBIDDEN if f in plan], plan
    assert plan.count("Exchange SinglePartition") <= plan.count("_file_n")  # only per-file sums are ordered as a whole
