"""Named queries over the made-up landing folder; the expected rows were worked out by hand."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest
from landing import write_landing

from lendflow.plans import balances, job
from lendflow.queries import audit, jobs, pipeline, quality
from lendflow.queries import balances as balance_queries
from lendflow.queries.tables import published, remove_old_runs
from lendflow.settings import fresh_run_dir
from lendflow.sources.landing import PAYMENT_EVENTS_SCHEMA

F1, F2 = datetime(2024, 1, 5), datetime(2024, 2, 5)
P1, P2, P5 = datetime(2024, 1, 10, 10), datetime(2024, 1, 12, 10), datetime(2024, 1, 16)
JAN, DEC = date(2024, 1, 1), date(2023, 12, 1)


@pytest.fixture(scope="module")
def folder(spark):
    return write_landing(spark, fresh_run_dir(spark, "landing"))


def rows(df):
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_delinquency_with_and_without_interest(spark, folder):
    # 1200 at 1% a month over 12 months: 106.62 due on 15 January and 15 February; 150.50 settles the first.
    assert rows(balance_queries.delinquency_mart(spark, folder, date(2024, 2, 20))) == {
        ("L1", "active", D("106.62"), D("150.50"), D("62.74"), date(2024, 2, 15), 5, "in_grace"),
        ("L2", "closed", D("50.00"), D("570.00"), D("0.00"), None, 0, "current"),
        ("L3", "pending", D("44.32"), D("0.00"), D("0.00"), None, 0, "current"),
        (None, None, None, D("0.00"), None, None, None, "unscheduled")}


def test_net_reversals_settle_nothing(spark, folder):
    loans = pipeline.loans_clean(spark, folder)
    paid = pipeline.payments_clean(spark, folder)
    reversed_only = balances.delinquency_mart(loans, paid.where("payment_id = 'P4'"), date(2024, 4, 10)).where("loan_id = 'L2'")
    assert rows(reversed_only) == {("L2", "closed", D("50.00"), D("-30.00"), D("150.00"), date(2024, 2, 7), 63, "dpd_61_90")}


def test_raw_payments_keep_scalars_as_written(spark, folder):
    raw = {r.raw_row_number: (r.payment_id, r.amount) for r in pipeline.ingest_payments_raw(spark, folder).collect()}
    assert raw == {1: ("P1", 100.0), 2: ("P2", 50.5), 3: ("P1", 999.0), 4: ("P3", 20.0), 5: ("P4", -30.0), 6: ("P5", 600.0),
                   7: ("12.50", 0.0), 8: ("P6", None), 9: ("P2", 51.0)}


def test_marts_are_rebuilt_without_the_feeds(spark):
    folder = write_landing(spark, fresh_run_dir(spark, "landing"))
    stored = published(spark, folder)
    for name in ("loan_records", "payment_events"):  # the feeds are gone
        spark.createDataFrame([], "nothing string").write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    target = fresh_run_dir(spark, "marts")
    counts = rows(job.rebuild_marts_from_core(spark, stored.out_dir, target))
    assert counts == {("dim_loans", "table", 4), ("fact_payments", "table", 7), ("loan_payment_summary", "table", 4),
                      ("stg_loans", "view", 4), ("stg_payments", "view", 7)}
    for name in job.MART_TABLES:
        assert rows(spark.read.parquet(f"{target}/{name}")) == rows(stored.table(name))


def test_tables_follow_a_grown_feed_and_old_results_stay(spark):
    folder = write_landing(spark, fresh_run_dir(spark, "landing"))
    before, defects = pipeline.payments_clean(spark, folder), audit.quarantine_bad_payments(spark, folder)
    more = [(4, 9, '{"payment_id": "P9", "loan_id": "L1"}')]
    spark.createDataFrame(more, PAYMENT_EVENTS_SCHEMA).write.mode("append").parquet(f"{folder}/payment_events.parquet")
    assert pipeline.payments_clean(spark, folder).count() == 8
    assert audit.quarantine_bad_payments(spark, folder).count() == 7
    assert (before.count(), defects.count()) == (7, 6)
    removed = remove_old_runs(spark)
    assert removed and pipeline.payments_clean(spark, folder).count() == 8


def test_readers_see_whole_releases(spark, folder):
    got = {(row.moment, row.table_name): row.row_count for row in jobs.atomic_refresh(spark, folder, datetime(2024, 2, 1)).collect()}
    early, all_files = (4, 6, 3, 5, 3, 5, 3), (6, 9, 4, 7, 4, 7, 4)
    for moment, counts in {"a_published": early, "b_failed": early, "open_reader": early, "b_published": all_files}.items():
        assert tuple(got[moment, name] for name in job.PUBLISHED_TABLES) == counts


@pytest.mark.parametrize("build", [
    pipeline.ingest_payments_raw, pipeline.loans_clean, pipeline.payments_clean, pipeline.fact_payments,
    pipeline.loan_payment_summary, quality.quality_report])
def test_a_run_clock_builds_a_table_anew(spark, folder, build):
    assert build(spark, folder, datetime(2025, 1, 1)).count() == build(spark, folder).count()


def test_monthly_export_replaces_all_months(spark, folder):
    path = fresh_run_dir(spark, "export")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        fact = pipeline.fact_payments(spark, folder)
        job.export_fact_by_month(spark, fact, path)
        assert job.export_fact_by_month(spark, fact.where("payment_id = 'P6'"), path).count() == 1
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert jobs.export_fact_by_month(spark, folder).count() == 7
