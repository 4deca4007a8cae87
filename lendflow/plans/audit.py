"""Audit reports: quarantined defects, conflicting duplicates, per-file defects and reconciliation.

These keep bad data visible: every defect the clean tables hide or flag is
listed with the raw row or landed line it came from, so a data owner can
trace it to the delivered file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendflow.functions import epoch_micros_utc, to_utc_wall_clock
from lendflow.functions.jsontext import is_json_object, with_strict_json
from lendflow.functions.text import trim_spaces
from lendflow.operators.dedup import flag_repeats
from lendflow.operators.ordering import distinct_lines
from lendflow.operators.references import flag_unmatched
from lendflow.plans.core import type_loan_columns
from lendflow.plans.quality import ACCEPTED_PRODUCTS
from lendflow.sources.landing import LOAN_FIELDS, PAYMENT_FIELDS

# Defect reasons per feed, in the order they are checked.
LOAN_REASONS = [
    "duplicate_key",
    "missing_loan_id",
    "missing_customer",
    "unaccepted_product",
    "bad_principal",
    "bad_rate",
    "bad_term",
    "bad_date",
    "malformed_borrower_info",
]
PAYMENT_REASONS = ["broken_line", "duplicate_key", "missing_amount", "bad_timestamp", "orphan"]

# Loan columns whose typed value is NULL for some non-NULL raw text.
_TYPED_LOAN_FIELDS = ["customer_id", "principal_amount", "interest_rate", "term_months", "origination_date"]


def _explode_reasons(df: DataFrame, keep: list[str], checks: list[tuple[str, Column, Column]]) -> DataFrame:
    """One row per (input row, reason) for every check that holds: ``keep`` columns, reason, raw_value."""
    entries = F.array(*[
        F.when(cond, F.struct(F.lit(reason).alias("reason"), value.cast("string").alias("raw_value")))
        for reason, cond, value in checks
    ])
    hits = F.filter(entries, lambda e: e.isNotNull())
    return df.select(*keep, F.explode(hits).alias("_hit")).select(*keep, "_hit.reason", "_hit.raw_value")


def typed_raw_loans(raw_loans_lines: DataFrame) -> DataFrame:
    """Every raw loan row typed by the clean-table rules, keeping its raw text as ``raw_<field>``."""
    with_raw = raw_loans_lines.select(
        "raw_row_number", "file_id", "source_file", *LOAN_FIELDS,
        *[F.col(c).alias(f"raw_{c}") for c in LOAN_FIELDS],
    )
    keep = ("raw_row_number", "file_id", "source_file", *[f"raw_{c}" for c in LOAN_FIELDS])
    return type_loan_columns(with_raw, keep=keep)


def quarantine_bad_loans(raw_loans_lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """One row per (raw loan row, defect); ``raw_value`` is the raw text of the field concerned.

    ``repeated`` has the loan ids that several rows share (see ``repeated_keys``).

    ``file_id`` follows the published columns so per-file reports need no extra join.
    """
    typed = flag_repeats(typed_raw_loans(raw_loans_lines), repeated, "raw_loan_id", "raw_row_number")

    def bad(field: str) -> Column:
        return F.col(f"raw_{field}").isNotNull() & F.col(field).isNull()

    checks = [
        ("duplicate_key", ~F.col("is_first_seen"), F.col("raw_loan_id")),
        ("missing_loan_id", F.col("raw_loan_id").isNull(), F.col("raw_loan_id")),
        ("missing_customer", F.col("customer_id").isNull(), F.col("raw_customer_id")),
        ("unaccepted_product", F.coalesce(~F.col("product_type").isin(ACCEPTED_PRODUCTS), F.lit(True)),
         F.col("raw_product_type")),
        ("bad_principal", bad("principal_amount"), F.col("raw_principal_amount")),
        ("bad_rate", bad("interest_rate"), F.col("raw_interest_rate")),
        ("bad_term", bad("term_months"), F.col("raw_term_months")),
        ("bad_date", bad("origination_date"), F.col("raw_origination_date")),
        ("malformed_borrower_info", F.coalesce(~F.col("borrower_info_valid"), F.lit(False)),
         F.col("raw_borrower_info")),
    ]
    out = _explode_reasons(typed, ["raw_row_number", "raw_loan_id", "source_file", "file_id"], checks)
    return out.select("raw_row_number", F.col("raw_loan_id").alias("loan_id"), "source_file", "reason", "raw_value",
                      "file_id")


def quarantine_bad_payments(raw_payments_lines: DataFrame, rejected_lines: DataFrame,
                            repeated: DataFrame, unmatched: DataFrame) -> DataFrame:
    """One row per (landed payment line, defect): broken lines, duplicates, missing amounts, bad times, orphans.

    ``repeated`` has the payment ids that several rows share (see ``repeated_keys``) and ``unmatched`` the loan ids
    without a loan (see ``unmatched_keys``). Both are few, so payments stay where they are.
    """
    flagged = flag_repeats(raw_payments_lines, repeated, "payment_id", "raw_row_number")
    with_orphan = flag_unmatched(flagged, unmatched, on="loan_id", flag="loan_exists")
    checks = [
        ("duplicate_key", ~F.col("is_first_seen"), F.lit(None)),
        ("missing_amount", F.col("amount").isNull(), F.lit(None)),
        ("bad_timestamp", F.col("timestamp").isNotNull() & to_utc_wall_clock("timestamp").isNull(), F.lit(None)),
        ("orphan", F.col("is_first_seen") & ~F.col("loan_exists"), F.lit(None)),
    ]
    accepted = _explode_reasons(with_orphan, ["file_id", "line_no", "payment_id"], checks).drop("raw_value")
    broken = rejected_lines.select("file_id", "line_no", F.lit(None).cast("string").alias("payment_id"),
                                   F.lit("broken_line").alias("reason"))
    return accepted.unionByName(broken)


def _version(fields: list[str]) -> Column:
    """Tells versions of a record apart: a digest of their feed fields (raw text, NULLs equal).

    So comparing versions shuffles 32 bytes for each rather than the whole raw text.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in fields])), 256)


def conflicting_duplicates(raw_loans: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Keys whose repeated raw records disagree in their feed fields (raw text, NULLs equal)."""

    def conflicts(df: DataFrame, feed: str, key: str, fields: list[str]) -> DataFrame:
        return (
            df.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("n_records"), F.count_distinct(_version(fields)).alias("n_versions"))
            .where(F.col("n_versions") > 1)
            .select(F.lit(feed).alias("feed"), "key_value", "n_records", "n_versions")
        )

    return conflicts(raw_loans, "loans", "loan_id", LOAN_FIELDS).unionByName(
        conflicts(raw_payments, "payments", "payment_id", PAYMENT_FIELDS)
    )


def resend_latency(raw_loans: DataFrame, raw_payments: DataFrame, files: DataFrame) -> DataFrame:
    """Per file, how many of its records were corrected by later versions, and after how many hours.

    Both tables carry the ``file_id`` of their lines; lines of files that ``files`` doesn't know are left out.
    """

    def corrected(df: DataFrame, feed: str, key: str, fields: list[str]) -> DataFrame:
        landed = df.where(F.col(key).isNotNull()).join(files.select("file_id", "delivered_at"), "file_id")
        record = F.struct("raw_row_number", "delivered_at", "file_id")
        versions = landed.groupBy(F.col(key).alias("key"), _version(fields).alias("version")).agg(F.min(record).alias("seen"))
        first = F.min("seen").over(Window.partitionBy("key"))
        return versions.withColumn("first", first).where("seen.raw_row_number > first.raw_row_number").select(
            F.lit(feed).alias("feed"),
            F.col("first.file_id").alias("file_id"),
            ((F.unix_micros("seen.delivered_at") - F.unix_micros("first.delivered_at")) / 3_600_000_000).alias("hours"),
        )

    both = corrected(raw_loans, "loans", "loan_id", LOAN_FIELDS).unionByName(
        corrected(raw_payments, "payments", "payment_id", PAYMENT_FIELDS)
    )
    return both.groupBy("feed", "file_id").agg(
        F.count("*").alias("n_resends"), F.median("hours").alias("median_hours"), F.max("hours").alias("max_hours")
    )


def defects_by_file(loan_defects: DataFrame, payment_defects: DataFrame, files: DataFrame) -> DataFrame:
    """Quarantined rows per (file, reason), with the file's feed and delivery time."""
    counts = (
        loan_defects.select("file_id", "reason")
        .unionByName(payment_defects.select("file_id", "reason"))
        .groupBy("file_id", "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return counts.join(files.select("file_id", "feed", "delivered_at"), "file_id", "left").select(
        "file_id", "feed", "delivered_at", "reason", "n_rows"
    )


def _landed_stats(loan_records: DataFrame, payment_events: DataFrame) -> DataFrame:
    """Per (table, file_id): distinct landed lines and landed rows."""

    def stats(df: DataFrame, table: str) -> DataFrame:
        return df.groupBy("file_id").agg(
            F.count_distinct("line_no").alias("landed_lines"), F.count(F.lit(1)).alias("landed_rows")
        ).withColumn("table", F.lit(table))

    return stats(loan_records, "loans").unionByName(stats(payment_events, "payments"))


def file_reconciliation(files: DataFrame, loan_records: DataFrame, payment_events: DataFrame) -> DataFrame:
    """Declared against landed lines per delivered file, plus files that landed without a manifest row."""
    landed = _landed_stats(loan_records, payment_events)
    manifest = files.select("file_id", "feed", "declared_rows")
    known = manifest.join(landed, (manifest["file_id"] == landed["file_id"]) & (manifest["feed"] == landed["table"]),
                          "left").select(manifest["file_id"], "feed", "declared_rows", "landed_lines", "landed_rows")
    unknown = (
        landed.join(manifest.select("file_id"), "file_id", "left_anti")
        .groupBy("file_id")
        .agg(F.sum("landed_lines").alias("landed_lines"), F.sum("landed_rows").alias("landed_rows"))
        .select("file_id", F.lit(None).cast("string").alias("feed"), F.lit(None).cast("long").alias("declared_rows"),
                "landed_lines", "landed_rows")
    )
    both = known.unionByName(unknown)
    lines = F.coalesce(F.col("landed_lines"), F.lit(0)).cast("long")
    status = (
        F.when(lines == 0, "missing")
        .when(F.col("declared_rows").isNull(), "undeclared")
        .when(F.col("declared_rows") != lines, "mismatch")
        .otherwise("ok")
    )
    return both.select(
        "file_id", "feed", "declared_rows", lines.alias("landed_lines"),
        (F.coalesce(F.col("landed_rows"), F.lit(0)) - lines).cast("long").alias("replayed_rows"),
        status.alias("status"),
    )


def defect_trend_alerts(defects: DataFrame, reconciliation: DataFrame, files: DataFrame,
                        margin: float = 0.005) -> DataFrame:
    """Files whose share of lines with a defect rose by more than ``margin`` over the previous file of the feed."""
    reasons = F.when(F.col("feed") == "loans", F.array(*[F.lit(r) for r in LOAN_REASONS])).when(
        F.col("feed") == "payments", F.array(*[F.lit(r) for r in PAYMENT_REASONS])
    )
    # Every known file gets every reason of its feed (a fixed short list), so a defect-free file counts as 0.
    grid = (
        files.select("file_id", "feed", "delivered_at")
        .join(reconciliation.select("file_id", "landed_lines"), "file_id")
        .where(F.col("landed_lines") > 0)
        .select("*", F.explode(reasons).alias("reason"))
    )
    shares = grid.join(defects.select("file_id", "reason", "n_rows"), ["file_id", "reason"], "left").withColumn(
        "share", (F.coalesce(F.col("n_rows"), F.lit(0)) / F.col("landed_lines")).cast("double")
    )
    order = Window.partitionBy("feed", "reason").orderBy("delivered_at", "file_id")
    with_prev = shares.withColumn("previous_share", F.lag("share").over(order))
    return with_prev.where(F.col("share") - F.col("previous_share") > margin).select(
        "file_id", "feed", "reason", "previous_share", "share"
    )


def late_payments(payments_clean_lines: DataFrame, files: DataFrame, threshold_hours: float = 168.0) -> DataFrame:
    """Payments delivered more than ``threshold_hours`` after they happened, with the delivery lag."""
    timed = payments_clean_lines.where(F.col("payment_timestamp_utc").isNotNull())
    joined = timed.join(files.select("file_id", "delivered_at"), "file_id")
    lag = (F.unix_micros("delivered_at") - epoch_micros_utc("payment_timestamp_utc")) / F.lit(3_600_000_000)
    return joined.select("payment_id", "file_id", "payment_timestamp_utc", "delivered_at",
                         lag.cast("double").alias("lag_hours")).where(F.col("lag_hours") > threshold_hours)


def payments_before_loan(payments_clean_lines: DataFrame, loans_clean: DataFrame, loan_records: DataFrame,
                         files: DataFrame) -> DataFrame:
    """Payments whose file arrived before any file carrying their loan's record."""
    delivered = files.select("file_id", "delivered_at")
    loan_arrival = (
        loan_records.select("file_id", "loan_id")
        .join(delivered, "file_id")
        .groupBy("loan_id")
        .agg(F.min("delivered_at").alias("loan_delivered_at"))
    )
    clean_ids = loans_clean.select("loan_id").where(F.col("loan_id").isNotNull())
    arrivals = loan_arrival.join(clean_ids, "loan_id")
    payments = payments_clean_lines.select("payment_id", "loan_id", "file_id").join(delivered, "file_id").select(
        "payment_id", "loan_id", F.col("delivered_at").alias("payment_delivered_at")
    )
    return payments.join(arrivals, "loan_id").where(
        F.col("payment_delivered_at") < F.col("loan_delivered_at")
    ).select("payment_id", "loan_id", "payment_delivered_at", "loan_delivered_at")


def raw_loan_profile(raw_loans: DataFrame) -> DataFrame:
    """Per raw loan column: rows, NULLs, blanks, distinct values and values the clean rules cannot type."""
    typed = typed_raw_loans(raw_loans.withColumn("file_id", F.lit(None).cast("long")))
    untyped = {
        "principal_amount": F.col("principal_amount").isNull(),
        "interest_rate": F.col("interest_rate").isNull(),
        "term_months": F.col("term_months").isNull(),
        "origination_date": F.col("origination_date").isNull(),
        "borrower_info": ~F.col("borrower_info_valid"),
        "customer_id": F.col("customer_id").isNull(),
    }
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"raw_{c}").alias("value"),
            (F.col(f"raw_{c}").isNotNull() & untyped.get(c, F.lit(False))).alias("untyped"),
        )
        for c in LOAN_FIELDS
    ])
    long = typed.select(F.explode(cells).alias("cell")).select("cell.*")
    value = F.col("value")
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(value.isNull()).cast("long").alias("n_null"),
        F.count_if(value.isNotNull() & (trim_spaces(value) == "")).cast("long").alias("n_blank"),
        # Distinct values are counted by digest so long texts are not shuffled whole; NULL stays uncounted.
        F.count_distinct(F.sha2(value, 256)).alias("n_distinct"),
        F.count_if(F.col("untyped")).cast("long").alias("n_untyped"),
    )


def unexpected_payment_fields(payment_events: DataFrame) -> DataFrame:
    """Top-level keys outside the pinned six, and per pinned field how many lines lack it entirely."""
    lines = distinct_lines(payment_events).drop("_block")
    parsed = with_strict_json(lines, "line", "_pv")
    objects = parsed.where(is_json_object("line", F.col("_pv"))).select("file_id", F.json_object_keys("line").alias("keys"))
    pinned = F.array(*[F.lit(f) for f in PAYMENT_FIELDS])
    absent = F.transform(F.array_except(pinned, "keys"), lambda field: F.concat(field, F.lit(":absent")))
    names = F.concat(F.array_except("keys", pinned), absent)
    found = objects.select("file_id", F.explode(names).alias("field_name")).groupBy("field_name").agg(
        F.count("*").alias("n_lines"), F.min("file_id").alias("first_file_id")
    )
    # A pinned field that no line lacks is listed with 0 lines.
    every = parsed.sparkSession.createDataFrame([(f"{f}:absent",) for f in PAYMENT_FIELDS], "field_name string")
    return found.join(every, "field_name", "full").fillna(0, ["n_lines"])
