"""Data-quality figures over the raw, core and fact tables, and the declared mart checks.

All eleven figures come from one aggregate over a tagged union of narrow
projections of the five tables, so each table is scanned once and only one
row reaches the driver. Findings never fail a run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FRESHNESS = ["latest_loan_ingested_at", "latest_payment_ingested_at", "latest_origination_date",
             "latest_payment_timestamp_utc"]
COMPLETENESS = ["loans_missing_customer_id", "loans_with_malformed_borrower_info", "payments_missing_amount",
                "payments_missing_metadata"]
UNIQUENESS = ["duplicate_loan_ids_removed", "duplicate_payment_ids_removed"]
REFERENTIAL_INTEGRITY = ["payments_without_matching_loan"]
ALL_FIGURES = FRESHNESS + COMPLETENESS + UNIQUENESS + REFERENTIAL_INTEGRITY

# The declared checks on the published marts: (table, column, check, accepted values).
ACCEPTED_PRODUCTS = ["personal", "auto", "mortgage", "student"]
MART_CHECKS = [
    ("dim_loans", "loan_id", "not_null", ()),
    ("fact_payments", "loan_id", "not_null", ()),
    ("loan_payment_summary", "loan_id", "not_null", ()),
    ("fact_payments", "payment_id", "not_null", ()),
    ("dim_loans", "loan_id", "unique", ()),
    ("loan_payment_summary", "loan_id", "unique", ()),
    ("fact_payments", "payment_id", "unique", ()),
    ("dim_loans", "product_type", "accepted_values", tuple(ACCEPTED_PRODUCTS)),
]


def _tagged(df: DataFrame, tag: str, cols: dict[str, Column]) -> DataFrame:
    return df.select(F.lit(tag).alias("_table"), *[c.alias(n) for n, c in cols.items()])


def quality_figures(raw_loans: DataFrame, raw_payments: DataFrame, loans_clean: DataFrame,
                    payments_clean: DataFrame, fact_payments: DataFrame) -> DataFrame:
    """One row with the eleven quality figures. Empty inputs give counts 0 and maxima NULL."""
    parts = [
        _tagged(raw_loans, "raw_loans", {"ingested_at": F.col("ingested_at")}),
        _tagged(raw_payments, "raw_payments", {"ingested_at": F.col("ingested_at")}),
        _tagged(loans_clean, "loans_clean", {
            "origination_date": F.col("origination_date"),
            "flag_a": F.col("customer_id").isNull(),
            "flag_b": ~F.col("borrower_info_valid"),
        }),
        _tagged(payments_clean, "payments_clean", {
            "payment_timestamp_utc": F.col("payment_timestamp_utc"),
            "flag_a": F.col("amount").isNull(),
            "flag_b": ~F.col("metadata_present"),
        }),
        _tagged(fact_payments, "fact_payments", {"flag_a": ~F.col("loan_exists")}),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)

    def is_(tag: str) -> Column:
        return F.col("_table") == F.lit(tag)

    def rows(tag: str) -> Column:
        return F.count_if(is_(tag))

    return union.agg(
        F.max(F.when(is_("raw_loans"), F.col("ingested_at"))).alias("latest_loan_ingested_at"),
        F.max(F.when(is_("raw_payments"), F.col("ingested_at"))).alias("latest_payment_ingested_at"),
        F.max("origination_date").alias("latest_origination_date"),
        F.max("payment_timestamp_utc").alias("latest_payment_timestamp_utc"),
        F.count_if(is_("loans_clean") & F.col("flag_a")).cast("long").alias("loans_missing_customer_id"),
        F.count_if(is_("loans_clean") & F.col("flag_b")).cast("long").alias("loans_with_malformed_borrower_info"),
        F.count_if(is_("payments_clean") & F.col("flag_a")).cast("long").alias("payments_missing_amount"),
        F.count_if(is_("payments_clean") & F.col("flag_b")).cast("long").alias("payments_missing_metadata"),
        (rows("raw_loans") - rows("loans_clean")).cast("long").alias("duplicate_loan_ids_removed"),
        (rows("raw_payments") - rows("payments_clean")).cast("long").alias("duplicate_payment_ids_removed"),
        F.count_if(is_("fact_payments") & F.col("flag_a")).cast("long").alias("payments_without_matching_loan"),
    )


#: The figures that change from file to file; the others are times of the run.
HISTORY = ALL_FIGURES[2:]


def quality_by_file(raw_loans: DataFrame, raw_payments: DataFrame, loans: DataFrame, payments: DataFrame, files: DataFrame) -> DataFrame:
    """What each delivered file adds to the figures in `HISTORY`; lines of files that ``files`` doesn't know add nothing.

    The first record of a key stays whatever comes later, so a file's share never changes. Only payments without a loan are
    taken back, by the file that brings the loan.
    """
    place = files.select("file_id", F.struct("delivered_at", "file_id").alias("place"))

    def per_file(df: DataFrame, **figures: Column) -> DataFrame:
        return df.join(place, "file_id").groupBy("place").agg(*[figure.alias(name) for name, figure in figures.items()])

    rows = F.count("*")
    arrived = loans.where("loan_id is not null").join(place, "file_id").select("loan_id", F.col("place").alias("since"))
    paid = payments.join(place, "file_id").groupBy("loan_id", "place").agg(rows.alias("n"))
    waiting = paid.join(arrived, "loan_id", "left").where("since is null or since > place")
    changes = F.array(F.struct("place", "n"), F.struct(F.col("since").alias("place"), (-F.col("n")).alias("n")))
    orphans = waiting.select(F.inline(changes)).where("place is not null").groupBy("place")
    parts = [
        per_file(raw_loans, duplicate_loan_ids_removed=rows),
        per_file(raw_payments, duplicate_payment_ids_removed=rows),
        per_file(
            loans,
            duplicate_loan_ids_removed=-rows,
            latest_origination_date=F.max("origination_date"),
            loans_missing_customer_id=F.count_if(F.col("customer_id").isNull()),
            loans_with_malformed_borrower_info=F.count_if(~F.col("borrower_info_valid")),
        ),
        per_file(
            payments,
            duplicate_payment_ids_removed=-rows,
            latest_payment_timestamp_utc=F.max("payment_timestamp_utc"),
            payments_missing_amount=F.count_if(F.col("amount").isNull()),
            payments_missing_metadata=F.count_if(~F.col("metadata_present")),
        ),
        orphans.agg(F.sum("n").alias("payments_without_matching_loan")),
    ]
    union = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts)
    return union.groupBy("place").agg(*[_over_files(name).alias(name) for name in HISTORY]).select("place.file_id", *HISTORY)


def _over_files(figure: str) -> Column:
    return F.max(figure) if figure in FRESHNESS else F.coalesce(F.sum(figure), F.lit(0))


def quality_history(by_file: DataFrame, files: DataFrame) -> DataFrame:
    """The figures in `HISTORY` as they stood after each file, in order of delivery; one row per file is ordered."""
    so_far = Window.orderBy("delivered_at", "file_id").rowsBetween(Window.unboundedPreceding, 0)
    joined = files.select("file_id", "delivered_at").join(by_file, "file_id", "left")
    figures = [F.max(f).over(so_far) if f in FRESHNESS else F.coalesce(F.sum(f).over(so_far), F.lit(0)) for f in HISTORY]
    return joined.select("file_id", "delivered_at", *[figure.alias(name) for figure, name in zip(figures, HISTORY)])


def quality_report_document(figures: DataFrame, generated_at: Column | None = None) -> DataFrame:
    """The figures grouped under freshness, completeness, uniqueness and referential_integrity."""
    stamp = generated_at if generated_at is not None else F.current_timestamp()
    return figures.select(
        stamp.alias("generated_at"),
        F.struct(*FRESHNESS).alias("freshness"),
        F.struct(*COMPLETENESS).alias("completeness"),
        F.struct(*UNIQUENESS).alias("uniqueness"),
        F.struct(*REFERENTIAL_INTEGRITY).alias("referential_integrity"),
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each named table; an empty table still gives a row."""
    counts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def mart_checks(marts: dict[str, DataFrame]) -> DataFrame:
    """Failure count of each declared mart check: ``(table_name, column_name, check_name, failures)``.

    ``not_null`` counts rows, ``unique`` and ``accepted_values`` count values. Each mart is read once: its rows are
    spread over their checks and all values are counted in one grouping.
    """
    spread = [
        df.select(F.explode(F.array(*[
            F.struct(F.lit(i).alias("check"), _checked_value(check, F.col(column), accepted).alias("value"))
            for i, (name, column, check, accepted) in enumerate(MART_CHECKS) if name == table
        ])).alias("c")).select("c.*").where("value is not null")
        for table, df in marts.items()
    ]
    counted = reduce(DataFrame.union, spread).groupBy("check", "value").agg(F.count("*").alias("n"))
    failures = counted.groupBy("check").agg(
        F.sum("n").alias("not_null"), F.count_if(F.col("n") > 1).alias("unique"), F.count("*").alias("accepted_values")
    )
    declared = [(i, table, column, check) for i, (table, column, check, _) in enumerate(MART_CHECKS)]
    names = counted.sparkSession.createDataFrame(declared, "check int, table_name string, column_name string, check_name string")
    of_check = reduce(
        lambda found, name: F.when(F.col("check_name") == name, F.col(name)).otherwise(found),
        ["not_null", "unique", "accepted_values"], F.lit(0),
    )
    return names.join(failures, "check", "left").select(
        "table_name", "column_name", "check_name", F.coalesce(of_check, F.lit(0)).cast("long").alias("failures")
    )


def _checked_value(check: str, column: Column, accepted: tuple[str, ...]) -> Column:
    """What a check counts of a row: "" for a missing value, a value that must be unique, or one that isn't accepted."""
    if check == "not_null":
        return F.when(column.isNull(), "")
    return column if check == "unique" else F.when(~column.isin(*accepted), column)
