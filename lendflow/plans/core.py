"""Core layer: first-seen deduplication, then typing and normalization.

Bad values become NULL or set a flag; only repeated keys remove rows. Each
table is one projection over the deduplicated raw rows, built from native
expressions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.functions import (
    MONEY,
    RATE,
    blank_to_null,
    is_strict_json,
    normalize_category,
    parse_date_multi,
    parse_money,
    to_decimal,
    to_int,
    json_field,
    strip_whitespace,
    with_strict_json,
)
from lendflow.functions.timestamps import timestamp_parts, utc_from_parts
from lendflow.operators.dedup import dedup_first_seen, drop_repeats

LOANS_CLEAN_COLUMNS = [
    "loan_id",
    "customer_id",
    "product_type",
    "principal_amount",
    "interest_rate",
    "term_months",
    "origination_date",
    "origination_channel",
    "status",
    "borrower_info_raw",
    "borrower_info_valid",
    "borrower_credit_score",
    "borrower_employment",
    "borrower_annual_income",
    "borrower_years_employed",
    "ingested_at",
    "source_file",
    "raw_row_number",
]

PAYMENTS_CLEAN_COLUMNS = [
    "payment_id",
    "loan_id",
    "amount",
    "payment_timestamp_utc",
    "payment_timestamp_raw",
    "payment_method_type",
    "payment_method_last_four",
    "payment_method_bank",
    "metadata_source",
    "metadata_user_agent",
    "metadata_present",
    "ingested_at",
    "source_file",
    "raw_row_number",
]


def _with_lines(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select the published columns, followed by the landed line identity when the input carries it."""
    return df.select(*columns, *[c for c in ("file_id", "line_no") if c in df.columns])


def type_loan_columns(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply the loan typing rules to every row of a raw-loans-shaped DataFrame (no deduplication).

    Keeps the columns of ``LOANS_CLEAN_COLUMNS`` that the input can supply, plus ``keep``.
    """
    # Parsed or stripped once per row; the projection below reads these columns.
    raw = with_strict_json(raw, "borrower_info", "_borrower").withColumn(
        "_date_text", strip_whitespace("origination_date")
    )
    borrower = F.col("_borrower")
    valid = is_strict_json("borrower_info", borrower)

    def field(name: str):
        return F.when(valid, json_field(borrower, name, "string"))

    typed = {
        "loan_id": F.col("loan_id"),
        "customer_id": blank_to_null("customer_id"),
        "product_type": normalize_category("product_type"),
        "principal_amount": parse_money("principal_amount"),
        "interest_rate": to_decimal("interest_rate", RATE),
        "term_months": to_int("term_months"),
        "origination_date": parse_date_multi(F.col("_date_text"), stripped=True),
        "origination_channel": normalize_category("origination_channel"),
        "status": normalize_category("status"),
        "borrower_info_raw": F.col("borrower_info"),
        "borrower_info_valid": valid,
        "borrower_credit_score": to_int(field("credit_score")),
        "borrower_employment": F.lower(field("employment")),
        "borrower_annual_income": to_decimal(field("annual_income"), MONEY),
        "borrower_years_employed": to_int(field("years_employed")),
    }
    provenance = ("ingested_at", "source_file", "raw_row_number", "file_id", "line_no")
    passthrough = [c for c in provenance if c in raw.columns] + [c for c in keep if c not in provenance]
    return raw.select(*[expr.alias(name) for name, expr in typed.items()], *passthrough)


def loans_clean(raw_loans: DataFrame) -> DataFrame:
    """One typed row per distinct raw loan_id: the first-seen raw row wins."""
    first = dedup_first_seen(raw_loans, ["loan_id"], ["raw_row_number"])
    return _with_lines(type_loan_columns(first), LOANS_CLEAN_COLUMNS)


def type_payment_columns(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply the payment typing and flattening rules to every row of a raw-payments-shaped DataFrame.

    Keeps provenance columns the input can supply, plus ``keep``.
    """
    # Nested objects are read as text first, so a non-object parent gives NULL leaves. Each is parsed
    # once into its own column; the projection below only reads fields from them.
    raw = raw.withColumn("_method", F.from_json("payment_method", "type string, details string")).withColumn(
        "_meta", F.from_json("metadata", "source string, user_agent string")
    )
    raw = raw.withColumn("_details", F.from_json(F.col("_method")["details"], "last_four string, bank string"))
    raw = raw.withColumn("_ts", strip_whitespace("timestamp")).withColumn("_ts_parts", timestamp_parts("_ts"))
    method, details, meta = F.col("_method"), F.col("_details"), F.col("_meta")
    method_is_object = F.ltrim("payment_method").startswith("{")
    details_is_object = method_is_object & F.ltrim(method["details"]).startswith("{")
    meta_is_object = F.ltrim("metadata").startswith("{")
    typed = {
        "payment_id": F.col("payment_id"),
        "loan_id": F.col("loan_id"),
        "amount": to_decimal("amount", MONEY),
        "payment_timestamp_utc": utc_from_parts("_ts", "_ts_parts"),
        "payment_timestamp_raw": F.col("timestamp"),
        "payment_method_type": F.when(method_is_object, F.lower(method["type"])),
        "payment_method_last_four": F.when(details_is_object, details["last_four"]),
        "payment_method_bank": F.when(details_is_object, details["bank"]),
        "metadata_source": F.when(meta_is_object, F.lower(meta["source"])),
        "metadata_user_agent": F.when(meta_is_object, meta["user_agent"]),
        "metadata_present": F.col("metadata").isNotNull(),
    }
    provenance = ("ingested_at", "source_file", "raw_row_number", "file_id", "line_no")
    passthrough = [c for c in provenance if c in raw.columns] + [c for c in keep if c not in provenance]
    return raw.select(*[expr.alias(name) for name, expr in typed.items()], *passthrough)


def payments_clean(raw_payments: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """One typed row per distinct raw payment_id: the first-seen raw row wins (``repeated``: its repeated keys, if known)."""
    if repeated is None:
        first = dedup_first_seen(raw_payments, ["payment_id"], ["raw_row_number"])
    else:
        first = drop_repeats(raw_payments, repeated, "payment_id", "raw_row_number")
    return _with_lines(type_payment_columns(first), PAYMENTS_CLEAN_COLUMNS)
