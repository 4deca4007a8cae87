"""Whole-job queries: a full refresh into the shared folder, its metrics, mart rebuilds and exports."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.plans import job
from lendflow.queries.pipeline import model
from lendflow.queries.tables import input_state, published, remember
from lendflow.settings import fresh_run_dir, run_clock
from lendflow.sources.landing import LandingZone, read_landing
from lendflow.sources.releases import open_release, publish, record_withdrawal, without_withdrawn
from lendflow.sources.sinks import read_stored


def run(spark: SparkSession, folder: str, out_dir: str | None = None,
        clock: datetime | None = None) -> job.RunResult:
    """Run the full refresh from the landing folder into ``out_dir`` (a fresh shared folder by default)."""
    target = out_dir or fresh_run_dir(spark, "full-refresh")
    return job.run_full_refresh(spark, read_landing(spark, folder), target, clock)


def full_refresh(spark: SparkSession, folder: str, out_dir: str | None = None,
                 clock: datetime | None = None, register_tables: bool = False) -> DataFrame:
    """Run the whole job and return the row count of each published table.

    With ``register_tables`` the tables are also named in the session catalog
    as ``raw.loans_raw`` ... ``marts.loan_payment_summary``.
    """
    state = input_state(spark, folder)
    result = run(spark, folder, out_dir, clock)
    if clock is None and out_dir is None:
        remember(spark, folder, state, result.out_dir)
    if register_tables:
        job.register_layers(spark, result.out_dir)
    return job.stored_row_counts(spark, result.out_dir)


def stage_metrics(spark: SparkSession, folder: str, out_dir: str | None = None,
                  clock: datetime | None = None) -> DataFrame:
    """Run the whole job and return rows in, rows out and timings of its three stages."""
    result = run(spark, folder, out_dir, clock)
    return job.stage_metrics_frame(spark, result.stages)


def rebuild_marts_from_core(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the marts and staging views from the core tables that the last refresh stored."""
    target = out_dir or fresh_run_dir(spark, "marts")
    return job.rebuild_marts_from_core(spark, published(spark, folder).out_dir, target)


def export_fact_by_month(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the payment fact partitioned by UTC payment month and return what a reader sees."""
    target = path or f"{fresh_run_dir(spark, 'fact-by-month')}/fact_payments_by_month"
    return job.export_fact_by_month(spark, model(spark, folder).fact_payments, target)


def loans_after_refresh(spark: SparkSession, zone: LandingZone, out_dir: str | None = None) -> DataFrame:
    """Run the whole job on any landing zone, such as one over raw files, and list its clean loans with what was paid.

    Each loan names the file and the record in it that it came from.
    """
    target = out_dir or fresh_run_dir(spark, "full-refresh")
    job.run_full_refresh(spark, zone, target)
    loans = read_stored(spark, target, "core_loans_clean")
    paid = read_stored(spark, target, "loan_payment_summary")
    paid = paid.select(F.col("loan_id").alias("paid_loan"), "payment_count", "total_paid_amount")
    return loans.join(paid, F.col("loan_id").eqNullSafe(F.col("paid_loan"))).select(
        "loan_id", "source_file", F.col("line_no").alias("file_row"), "raw_row_number", "customer_id", "product_type",
        "principal_amount", "interest_rate", "term_months", "origination_date", "origination_channel", "status",
        "borrower_info_raw", "borrower_info_valid", "borrower_credit_score", "payment_count", "total_paid_amount",
    )


def refresh_release(spark: SparkSession, zone: LandingZone, root: str, stopped: str | None = None) -> job.RunResult:
    """Run the whole job on a landing zone and, once every table is written, publish them all at once below ``root``.

    Files that were withdrawn below ``root`` are left out. ``stopped`` is the folder of an attempt that failed: its finished
    stages are kept and the rest is done, if neither the feeds nor the withdrawn files have changed since.
    """
    zone = without_withdrawn(spark, root, zone)
    result = job.run_full_refresh(spark, zone, stopped or fresh_run_dir(spark, "release"), resume=stopped is not None)
    publish(spark, root, result.out_dir)
    return result


def atomic_refresh(spark: SparkSession, folder: str, cutoff: datetime = datetime(2024, 7, 1, tzinfo=timezone.utc)) -> DataFrame:
    """What readers find while the tables of files before ``cutoff`` are replaced by those of all files.

    One row per moment and table: after the first release, after an attempt that stopped with half of its tables
    written, after the second release, which goes on from that attempt, and what a reader still gets that opened the
    tables before it.
    """
    zone, root = read_landing(spark, folder), fresh_run_dir(spark, "releases")
    early = zone.feed_files.where(F.col("delivered_at") < F.lit(cutoff))
    ids = early.select("file_id").distinct()
    before = LandingZone(early, zone.loan_records.join(ids, "file_id", "left_semi"), zone.payment_events.join(ids, "file_id", "left_semi"))

    def seen(moment: str, tables: dict[str, DataFrame]) -> DataFrame:
        # Counted now, as the moment passes; one row per table.
        rows = [(moment, name, table.count()) for name, table in tables.items()]
        return spark.createDataFrame(rows, "moment string, table_name string, row_count long")

    refresh_release(spark, before, root)
    reader = open_release(spark, root, job.PUBLISHED_TABLES)
    moments = [seen("a_published", reader)]
    attempt, clock = job.begin_run(spark, fresh_run_dir(spark, "release")), run_clock()
    for _ in range(2):  # of three stages
        job.run_next_stage(spark, zone, attempt, clock)
    moments.append(seen("b_failed", open_release(spark, root, job.PUBLISHED_TABLES)))
    refresh_release(spark, zone, root, stopped=attempt.out_dir)
    moments.append(seen("b_published", open_release(spark, root, job.PUBLISHED_TABLES)))
    moments.append(seen("open_reader", reader))
    return reduce(DataFrame.unionByName, moments)


def withdraw(spark: SparkSession, root: str, out_dir: str, file_id: int) -> DataFrame:
    """Take one file out of the tables in ``out_dir``, publish the corrected ones below ``root`` and list changed loans.

    One row per loan whose payment summary changed in any column or is gone: payments and amount before and after, the
    latter NULL for a loan that is gone. Later refreshes below ``root`` skip the file.
    """
    target = fresh_run_dir(spark, "release")
    job.leave_out_file(spark, out_dir, target, file_id)
    record_withdrawal(spark, root, file_id)
    publish(spark, root, target)
    old, new = (read_stored(spark, path, "loan_payment_summary") for path in (out_dir, target))
    before, after = (df.select(F.struct(*df.columns).alias(name)) for df, name in ((old, "old"), (new, "new")))
    both = before.join(after, F.col("old.loan_id").eqNullSafe(F.col("new.loan_id")), "left")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "old.loan_id",
        F.col("old.payment_count").alias("old_payment_count"),
        F.col("new.payment_count").alias("new_payment_count"),
        F.col("old.total_paid_amount").alias("old_total_paid"),
        F.col("new.total_paid_amount").alias("new_total_paid"),
    )


def withdraw_file(spark: SparkSession, folder: str, file_id: int | None = None) -> DataFrame:
    """Loans whose payment summary changes when a file, by default the first payment file, is taken out of all tables."""
    if file_id is None:
        first = F.min(F.struct("delivered_at", "file_id")).alias("first")
        file_id = read_landing(spark, folder).feed_files.where("feed = 'payments'").agg(first).first().first.file_id
    return withdraw(spark, fresh_run_dir(spark, "releases"), published(spark, folder).out_dir, file_id)
