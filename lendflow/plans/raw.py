"""Raw layer: land both feeds as text with row provenance.

Nothing is cleaned here. Landed replays of a line collapse to one row, each
line gets its ordinal in source order (``raw_row_number``), the run clock
(``ingested_at``) and its file name (``source_file``). Payment lines that are
not one strict JSON object are rejected and kept aside for quarantine.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendflow.functions.jsontext import is_json_object, json_field, json_field_kind, json_field_text, with_strict_json
from lendflow.operators.ordering import distinct_lines, number_in_source_order, with_positions
from lendflow.settings import run_clock
from lendflow.sources.landing import LOAN_FIELDS, LandingZone

# Stored raw and core tables also carry the landed line's identity after their published columns.
LINE_COLUMNS = ["file_id", "line_no"]
RAW_LOANS_COLUMNS = ["raw_row_number", *LOAN_FIELDS, "ingested_at", "source_file"]
RAW_PAYMENTS_COLUMNS = [
    "raw_row_number",
    "payment_id",
    "loan_id",
    "amount",
    "timestamp",
    "payment_method",
    "metadata",
    "ingested_at",
    "source_file",
]

# Payment fields read as JSON text: strings as their value, objects as compact JSON.
_PAYMENT_TEXT_SCHEMA = "payment_id string, loan_id string, timestamp string, payment_method string, metadata string"
_PLAIN_DECIMAL = r"^-?\d+(\.\d+)?$"
_NUMBER = r"^-?[0-9][0-9.eE+-]*$"


def _clock_literal(clock: datetime) -> Column:
    return F.lit(clock).cast("timestamp")


def _with_source_file(df: DataFrame, zone: LandingZone) -> DataFrame:
    names = zone.feed_files.select("file_id", F.col("file_name").alias("source_file"))
    return df.join(names, "file_id", "left")


def land_loans(zone: LandingZone, clock: datetime | None = None) -> DataFrame:
    """The raw loans table: one row per distinct landed CSV line, all text, in source order.

    The published columns are ``RAW_LOANS_COLUMNS``; ``file_id`` and ``line_no`` follow them.
    """
    numbered = number_in_source_order(zone.loan_records, zone.feed_files)
    return _with_source_file(numbered, zone).select(
        F.col("raw_row_number"), *LOAN_FIELDS, _clock_literal(run_clock(clock)).alias("ingested_at"), "source_file",
        *LINE_COLUMNS,
    )


def parse_payment_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_object`` and the pinned payment fields parsed from ``line``.

    Text fields take the JSON string value (NULL when absent or null); objects
    and arrays stay as compact JSON text in their original key order; other
    scalars become their JSON text. ``amount`` is a double when the value is a
    JSON number or a string holding a plain decimal number. Each line is
    parsed once strictly (validity, amount) and once into text fields.
    """
    parsed = with_strict_json(lines, "line", "_pv").withColumn("_pt", F.from_json("line", _PAYMENT_TEXT_SCHEMA))
    pv, pt = F.col("_pv"), F.col("_pt")
    ok = is_json_object("line", pv)
    kind = json_field_kind(pv, "amount")
    amount_text = json_field(pv, "amount", "string")
    amount = F.when(kind == F.lit("STRING"), F.when(amount_text.rlike(_PLAIN_DECIMAL), amount_text.try_cast("double"))).when(
        kind.rlike(r"^(DECIMAL|DOUBLE|FLOAT|BIGINT|INT|SMALLINT|TINYINT)"), json_field(pv, "amount", "double")
    )

    def scalar(field: str) -> Column:
        """The string value, or a number exactly as the line has it (12.50 stays 12.50)."""
        text = pt[field]
        written = F.regexp_extract("line", rf'"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)\s*[,}}]', 1)
        is_number = text.rlike(_NUMBER) & (written.try_cast("double") == text.try_cast("double"))
        return F.when(is_number, written).otherwise(text)

    def json_text(field: str) -> Column:
        nested = json_field_kind(pv, field).rlike("^(OBJECT|ARRAY)")
        return F.when(pt[field].isNotNull(), F.when(nested, pt[field]).otherwise(json_field_text(pv, field)))

    return parsed.select(
        *[c for c in lines.columns if c != "line"],
        # The raw text is only kept where it is needed: for quarantining rejected lines.
        F.when(~ok, F.col("line")).alias("line"),
        ok.alias("is_object"),
        F.when(ok, scalar("payment_id")).alias("payment_id"),
        F.when(ok, scalar("loan_id")).alias("loan_id"),
        F.when(ok, amount).alias("amount"),
        F.when(ok, scalar("timestamp")).alias("timestamp"),
        F.when(ok, json_text("payment_method")).alias("payment_method"),
        F.when(ok, json_text("metadata")).alias("metadata"),
    )


def parsed_payment_lines(zone: LandingZone) -> DataFrame:
    """Distinct landed payment lines, each parsed once, with their numbering block and the position in it.

    The result is hash-partitioned by ``(file_id, _block)``; callers that use it
    twice (raw table and quarantine) should persist it so lines are parsed once.
    """
    return with_positions(parse_payment_lines(distinct_lines(zone.payment_events)), F.col("is_object"))


def payments_from_parsed(parsed: DataFrame, zone: LandingZone, clock: datetime | None = None) -> DataFrame:
    """The raw payments table from parsed lines: accepted lines numbered among accepted lines."""
    accepted = parsed.where(F.col("is_object"))
    numbered = number_in_source_order(accepted, zone.feed_files, deduplicated=True)
    return _with_source_file(numbered, zone).select(
        "raw_row_number",
        "payment_id",
        "loan_id",
        "amount",
        "timestamp",
        "payment_method",
        "metadata",
        _clock_literal(run_clock(clock)).alias("ingested_at"),
        "source_file",
        *LINE_COLUMNS,
    )


def rejected_from_parsed(parsed: DataFrame, zone: LandingZone) -> DataFrame:
    """Lines that are not one JSON object: ``(file_id, line_no, line, source_file)``."""
    rejected = parsed.where(~F.col("is_object")).select("file_id", "line_no", "line")
    return _with_source_file(rejected, zone)


def land_payments(zone: LandingZone, clock: datetime | None = None) -> DataFrame:
    """The raw payments table: accepted lines only, numbered among accepted lines in source order."""
    return payments_from_parsed(parsed_payment_lines(zone), zone, clock)


def rejected_payment_lines(zone: LandingZone) -> DataFrame:
    """Landed payment lines that are not one JSON object: ``(file_id, line_no, line, source_file)``."""
    return rejected_from_parsed(parsed_payment_lines(zone), zone)


def number_source_rows(zone: LandingZone) -> DataFrame:
    """Source-order ordinals of every distinct landed line of both feeds, broken lines included."""
    loans = number_in_source_order(zone.loan_records.select("file_id", "line_no"), zone.feed_files,
                                   out_col="row_number")
    payments = number_in_source_order(zone.payment_events.select("file_id", "line_no"), zone.feed_files,
                                      out_col="row_number")
    return loans.select(F.lit("loans").alias("feed"), "file_id", "line_no", "row_number").unionByName(
        payments.select(F.lit("payments").alias("feed"), "file_id", "line_no", "row_number")
    )
