"""The batch job (reruns, reports, metrics, rebuilds, exports) and the approximate and schedule reports."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendflow.plans import balances, job
from lendflow.queries import jobs, pipeline, reports
from lendflow.settings import fresh_run_dir
from lendflow.sources.landing import read_landing
from lendflow.sources.sinks import read_stored



def same_rows(left, right):
    return left.exceptAll(right).count() == right.exceptAll(left).count() == 0


CLOCK = datetime(2025, 2, 3, 4, 5, 6, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def two_runs(spark, sf001):
    zone = read_landing(spark, sf001)
    first = job.run_full_refresh(spark, zone, fresh_run_dir(spark, "run-a"), CLOCK)
    target = fresh_run_dir(spark, "run-b")
    job.run_full_refresh(spark, zone, target, CLOCK)
    second = job.run_full_refresh(spark, zone, target, CLOCK)
    return first, second


def test_rerun_replaces_tables_with_identical_rows(spark, two_runs):
    first, second = two_runs
    assert first.row_counts == second.row_counts
    for name in job.PUBLISHED_TABLES:
        a = read_stored(spark, first.out_dir, name)
        b = read_stored(spark, second.out_dir, name)
        assert same_rows(a, b), name


def test_row_count_laws_and_stage_metrics(two_runs):
    counts = two_runs[1].row_counts
    assert counts["fact_payments"] == counts["core_payments_clean"]
    assert counts["loan_payment_summary"] == counts["dim_loans"] == counts["core_loans_clean"]
    stages = two_runs[1].stages
    assert [s.step for s in stages] == ["ingest", "load", "transform"]
    assert stages[0].rows_in == stages[0].rows_out == counts["raw_loans"] + counts["raw_payments"]
    assert stages[1].rows_out == counts["core_loans_clean"] + counts["core_payments_clean"]
    assert stages[2].rows_out == counts["dim_loans"] + counts["fact_payments"]
    for earlier, later in zip(stages, stages[1:]):
        assert earlier.started_at <= earlier.finished_at <= later.started_at


def test_quality_report_and_run_metrics_are_written_as_json(spark, two_runs):
    out = two_runs[1].out_dir
    report = spark.read.json(f"{out}/metrics/data_quality_report").collect()
    assert len(report) == 1
    doc = report[0].asDict(recursive=True)
    assert set(doc) == {"generated_at", "freshness", "completeness", "uniqueness", "referential_integrity"}
    assert doc["referential_integrity"]["payments_without_matching_loan"] >= 0
    assert spark.read.json(f"{out}/metrics/run_metrics").count() == 3


def test_rebuild_marts_from_core_matches_published(spark, two_runs):
    out, target = two_runs[1].out_dir, fresh_run_dir(spark, "marts")
    rebuilt = job.rebuild_marts_from_core(spark, out, target).collect()
    counts = {r["object_name"]: (r["kind"], r["row_count"]) for r in rebuilt}
    assert counts["stg_loans"] == ("view", counts["dim_loans"][1])
    assert counts["stg_payments"] == ("view", counts["fact_payments"][1])
    for n in job.MART_TABLES:
        assert same_rows(read_stored(spark, out, n), read_stored(spark, target, n)), n


def test_export_by_month_round_trips_the_fact(spark, sf001):
    exported = jobs.export_fact_by_month(spark, sf001)
    fact = pipeline.fact_payments(spark, sf001).withColumn(
        "payment_month", F.date_format("payment_timestamp_utc", "yyyy-MM"))
    assert same_rows(exported, fact)


def test_approximate_reports_stay_within_their_bounds(spark, sf001):
    payments = pipeline.payments_clean(spark, sf001)
    dim = pipeline.dim_loans(spark, sf001)
    exact_customers = {r["product_type"]: r["n"] for r in dim.groupBy("product_type").agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    for r in reports.approx_distinct_customers_by_product(spark, sf001).collect():
        assert abs(r["approx_customers"] - exact_customers[r["product_type"]]) <= 0.05 * exact_customers[r["product_type"]]
    timed = payments.where("payment_timestamp_utc is not null and loan_id is not null")
    exact_loans = {r["m"]: r["n"] for r in timed.groupBy(F.trunc(F.to_date("payment_timestamp_utc"), "month").alias("m"))
                   .agg(F.count_distinct("loan_id").alias("n")).collect()}
    for r in reports.approx_paying_loans_by_month(spark, sf001).collect():
        assert abs(r["approx_loans"] - exact_loans[r["month"]]) <= 0.05 * exact_loans[r["month"]]
    amounts = {}
    for r in payments.where("amount is not null").select("payment_method_type", "amount").collect():
        amounts.setdefault(r[0], []).append(float(r[1]))
    for r in reports.approx_amount_quantiles(spark, sf001).collect():
        values = sorted(amounts[r["payment_method_type"]])
        n = len(values)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
    counts = {}
    for r in payments.where("loan_id is not null").select("loan_id").collect():
        counts[r[0]] = counts.get(r[0], 0) + 1
    n = sum(counts.values())
    listed = {r["loan_id"]: r["est_count"] for r in reports.approx_heavy_loans(spark, sf001).collect()}
    assert {k for k, c in counts.items() if c > 0.01 * n} <= set(listed)
    for k, est in listed.items():
        assert counts[k] >= 0.009 * n and abs(est - counts[k]) <= 0.001 * n


def test_delinquency_against_a_hand_built_schedule(spark):
    # Made-up loans: one paid up, one two installments behind, one that cannot be scheduled.
    dim = spark.createDataFrame([
        ("A", "active", Decimal("1200.00"), Decimal("0.0000"), 12, date(2024, 1, 15)),
        ("B", "active", Decimal("1200.00"), Decimal("0.0000"), 12, date(2024, 1, 15)),
        ("C", "active", None, Decimal("5.0000"), 12, date(2024, 1, 15)),
    ], "loan_id string, status string, principal_amount decimal(18,2), interest_rate decimal(8,4), "
       "term_months int, origination_date date")
    payments = spark.createDataFrame([
        ("A", Decimal("1100.00"), datetime(2024, 12, 20)),
        ("B", Decimal("900.00"), datetime(2024, 10, 1)),
        ("B", Decimal("5.00"), datetime(2025, 3, 1)),
    ], "loan_id string, amount decimal(18,2), payment_timestamp_utc timestamp_ntz")
    got = {r["loan_id"]: r for r in balances.delinquency_mart(dim, payments, date(2025, 1, 1), 15).collect()}
    assert got["A"]["past_due_amount"] == 0 and got["A"]["bucket"] == "current"
    assert got["B"]["days_past_due"] == (date(2025, 1, 1) - date(2024, 11, 15)).days
    assert got["B"]["bucket"] == "dpd_31_60"
    assert got["C"]["bucket"] == "unscheduled" and got["C"]["days_past_due"] is None


def test_layers_register_in_the_catalog(spark, two_runs):
    out = two_runs[1].out_dir
    names = job.register_layers(spark, out)
    assert "marts.loan_payment_summary" in names
    assert spark.table("core.loans_clean").count() == two_runs[1].row_counts["core_loans_clean"]
    job.register_layers(spark, out)  # registering again replaces the names, not the data
    assert spark.sql("SELECT count(*) FROM raw.payments_raw").first()[0] == two_runs[1].row_counts["raw_payments"]
