"""Named audit queries: quarantines, conflicts, per-file defects, reconciliation and arrival checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendflow.plans import audit, job
from lendflow.queries.pipeline import model
from lendflow.settings import fresh_run_dir
from lendflow.sources.landing import read_landing
from lendflow.sources.sinks import read_stored, replace_table

_LOAN_QUARANTINE = ["raw_row_number", "loan_id", "source_file", "reason", "raw_value"]


def _loan_defects(spark: SparkSession, folder: str) -> DataFrame:
    loans = model(spark, folder).raw_loans_lines
    return audit.quarantine_bad_loans(loans, job.stored_repeats(loans, "loan_id", fresh_run_dir(spark, "quarantine")))


def _payment_defects(spark: SparkSession, folder: str) -> DataFrame:
    m, keys_dir = model(spark, folder), fresh_run_dir(spark, "quarantine")
    repeated = job.stored_repeats(m.raw_payments_lines, "payment_id", keys_dir)
    unmatched = job.stored_unmatched_loans(m.raw_payments_lines, m.loans_clean, keys_dir)
    return audit.quarantine_bad_payments(m.raw_payments_lines, m.rejected_payment_lines, repeated, unmatched)


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Store the quarantine table ``name`` in a folder of its own, so that earlier results stay readable."""
    out_dir = fresh_run_dir(spark, "quarantine")
    replace_table(df, out_dir, name)
    return read_stored(spark, out_dir, name)


def quarantine_bad_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Raw loan rows with defects the clean table hides or flags, one row per defect; stored as a table."""
    return _stored(spark, "quarantine_bad_loans", _loan_defects(spark, folder).select(*_LOAN_QUARANTINE))


def quarantine_bad_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Landed payment lines with defects, one row per defect; stored as a table."""
    return _stored(spark, "quarantine_bad_payments", _payment_defects(spark, folder))


def conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose repeated raw records disagree."""
    m = model(spark, folder)
    return audit.conflicting_duplicates(m.raw_loans, m.raw_payments)


def defects_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows per delivered file and reason."""
    return audit.defects_by_file(_loan_defects(spark, folder), _payment_defects(spark, folder),
                                 read_landing(spark, folder).feed_files)


def file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Declared against landed lines per delivered file."""
    zone = read_landing(spark, folder)
    return audit.file_reconciliation(zone.feed_files, zone.loan_records, zone.payment_events)


def defect_trend_alerts(spark: SparkSession, folder: str, margin: float = 0.005) -> DataFrame:
    """Defect shares that rose by more than ``margin`` against the previous file of the same feed."""
    zone = read_landing(spark, folder)
    return audit.defect_trend_alerts(defects_by_file(spark, folder), file_reconciliation(spark, folder),
                                     zone.feed_files, margin)


def late_payments(spark: SparkSession, folder: str, threshold_hours: float = 168.0) -> DataFrame:
    """Payments that reached the platform long after they happened."""
    return audit.late_payments(model(spark, folder).payments_clean_lines, read_landing(spark, folder).feed_files,
                               threshold_hours)


def payments_before_loan(spark: SparkSession, folder: str) -> DataFrame:
    """Payments delivered before the record of their loan arrived."""
    m = model(spark, folder)
    zone = read_landing(spark, folder)
    return audit.payments_before_loan(m.payments_clean_lines, m.loans_clean, zone.loan_records, zone.feed_files)


def raw_loan_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of each raw loan column."""
    return audit.raw_loan_profile(model(spark, folder).raw_loans)


def unexpected_payment_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level payment fields outside the pinned six, and pinned fields that lines lack."""
    return audit.unexpected_payment_fields(read_landing(spark, folder).payment_events)


def resend_latency(spark: SparkSession, folder: str) -> DataFrame:
    """How long corrected re-sends follow the first record, per file of that record."""
    m = model(spark, folder)
    return audit.resend_latency(m.raw_loans_lines, m.raw_payments_lines, read_landing(spark, folder).feed_files)
