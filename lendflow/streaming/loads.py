"""Incremental loads: each delivery once, each key once, in an append-only core table.

A micro-batch takes the deliveries that the ledger doesn't hold yet, in order of delivery, and per feed

1. parses their lines into the stage, with broken payment lines in the quarantine,
2. numbers the accepted lines after those of all earlier deliveries,
3. keeps the first row of each key and leaves out keys that the core table already has, and
4. types the rest into the core table.

The ledger is written last. A batch that stopped anywhere is done again and replaces its own partitions, so a run can
stop at any time. Known keys are read from the core table's key column: no state is held in executor memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.operators.dedup import dedup_first_seen
from lendflow.operators.ordering import distinct_lines, number_in_source_order, with_positions
from lendflow.plans.core import LOANS_CLEAN_COLUMNS, PAYMENTS_CLEAN_COLUMNS, type_loan_columns, type_payment_columns
from lendflow.plans.raw import parse_payment_lines
from lendflow.settings import run_clock
from lendflow.streaming.deliveries import MANIFEST, ensure_sink, read_batches, read_lines, run_to_end, write_batch

KEY = {"loans": "loan_id", "payments": "payment_id"}
CLEAN_COLUMNS = {"loans": LOANS_CLEAN_COLUMNS, "payments": PAYMENTS_CLEAN_COLUMNS}
_PROVENANCE = "ingested_at timestamp, source_file string, raw_row_number bigint, file_id bigint, delivered_at timestamp"
CORE = {
    "loans": "loan_id string, customer_id string, product_type string, principal_amount decimal(18,2), "
    "interest_rate decimal(8,4), term_months int, origination_date date, origination_channel string, status string, "
    "borrower_info_raw string, borrower_info_valid boolean, borrower_credit_score int, borrower_employment string, "
    f"borrower_annual_income decimal(18,2), borrower_years_employed int, {_PROVENANCE}",
    "payments": "payment_id string, loan_id string, amount decimal(18,2), payment_timestamp_utc timestamp_ntz, "
    "payment_timestamp_raw string, payment_method_type string, payment_method_last_four string, "
    "payment_method_bank string, metadata_source string, metadata_user_agent string, metadata_present boolean, "
    f"{_PROVENANCE}",
}
LEDGER = f"{MANIFEST}, lines bigint, broken bigint, new_keys bigint"
QUARANTINE = "file_id bigint, line_no bigint, line string"


@dataclass(frozen=True)
class Loads:
    """The tables that loads keep below one work folder."""

    spark: SparkSession
    work_dir: str

    def path(self, name: str) -> str:
        return f"{self.work_dir.rstrip('/')}/{name}"

    def core(self, feed: str, which: str = "true") -> DataFrame:
        """The core table with its provenance, or only the rows that some micro-batches added."""
        return read_batches(self.spark, self.path(f"{feed}_clean"), CORE[feed], which)

    def clean(self, feed: str) -> DataFrame:
        return self.core(feed).select(*CLEAN_COLUMNS[feed])

    def ledger(self, which: str = "true") -> DataFrame:
        """One row per loaded delivery: its manifest row, distinct lines, broken lines and keys that it brought first."""
        return read_batches(self.spark, self.path("ledger"), LEDGER, which)

    def quarantine(self) -> DataFrame:
        return read_batches(self.spark, self.path("quarantine"), QUARANTINE)


Consumer = Callable[[Loads, int], None]


def load_deliveries(
    spark: SparkSession,
    landing: str,
    work_dir: str,
    feeds: Iterable[str] = ("loans", "payments"),
    then: Iterable[Consumer] = (),
    clock: Callable[[int], datetime] = lambda batch_id: run_clock(),
) -> Loads:
    """Load all deliveries of ``feeds`` that ``work_dir`` doesn't hold yet and return its tables.

    A file_id is loaded once, however often the manifest names it. Each function in ``then`` gets the tables and the
    batch_id after the batch's rows were added; it must write in a way that may be repeated (`write_batch`).
    """
    loads, feeds, then = Loads(spark, work_dir), list(feeds), list(then)
    for feed in feeds:
        ensure_sink(spark, loads.path(f"{feed}_clean"), CORE[feed])
    ensure_sink(spark, loads.path("ledger"), LEDGER)
    ensure_sink(spark, loads.path("quarantine"), QUARANTINE)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        wanted = batch.where(F.col("feed").isin(feeds)).dropDuplicates(["file_id"])
        known = loads.ledger(f"batch_id < {batch_id}").select("file_id")
        # One small row per delivery that arrived since the last batch.
        files = spark.createDataFrame(wanted.join(known, "file_id", "left_anti").collect(), MANIFEST)
        ledger = [_load(loads, landing, feed, files.where(F.col("feed") == feed), batch_id, clock(batch_id)) for feed in feeds]
        for consumer in then:
            consumer(loads, batch_id)
        rows = ledger[0] if len(ledger) == 1 else ledger[0].unionByName(ledger[1])
        write_batch(rows.coalesce(1), loads.path("ledger"), batch_id)

    run_to_end(spark, landing, loads.path("checkpoint"), on_batch)
    return loads


def _load(loads: Loads, landing: str, feed: str, files: DataFrame, batch_id: int, clock: datetime) -> DataFrame:
    """Add one feed's new deliveries to its core table; returns their ledger rows."""
    spark, key, this = loads.spark, KEY[feed], f"batch_id = {batch_id}"
    lines = distinct_lines(read_lines(spark, landing, feed, [row.file_id for row in files.collect()]))
    stage = loads.path(f"{feed}_stage/{batch_id}")
    parsed = parse_payment_lines(lines) if feed == "payments" else lines.withColumn("is_object", F.lit(True))
    with_positions(parsed, F.col("is_object")).write.mode("overwrite").parquet(stage)
    staged = spark.read.parquet(stage)
    if feed == "payments":
        write_batch(staged.where("not is_object").select("file_id", "line_no", "line"), loads.path("quarantine"), batch_id)

    counts = F.coalesce(F.sum(F.col("lines") - F.col("broken")), F.lit(0))
    offset = loads.ledger(f"batch_id < {batch_id}").where(F.col("feed") == feed).agg(counts).first()[0]
    numbered = number_in_source_order(staged.where("is_object"), files, deduplicated=True)
    numbered = numbered.withColumn("raw_row_number", F.col("raw_row_number") + offset)
    first = dedup_first_seen(numbered, [key], ["raw_row_number"])
    names = files.select("file_id", F.col("file_name").alias("source_file"), "delivered_at")
    first = first.join(names, "file_id", "left").withColumn("ingested_at", F.lit(clock).cast("timestamp"))

    # The batch's keys, the smaller side, pick out those that the table has.
    keys = first.select(F.col(key).alias("_key"))
    loaded = loads.core(feed, f"batch_id < {batch_id}").select(F.col(key).alias("_loaded"))
    seen = loaded.join(keys, F.col("_loaded").eqNullSafe(F.col("_key")), "left_semi")
    new = first.join(seen, F.col(key).eqNullSafe(F.col("_loaded")), "left_anti")
    typed = type_loan_columns(new, ("delivered_at",)) if feed == "loans" else type_payment_columns(new, ("delivered_at",))
    write_batch(typed.select(*CLEAN_COLUMNS[feed], "file_id", "delivered_at"), loads.path(f"{feed}_clean"), batch_id)

    lines_of = staged.groupBy("file_id").agg(F.count("*").alias("lines"), F.count_if(~F.col("is_object")).alias("broken"))
    keys_of = loads.core(feed, this).groupBy("file_id").agg(F.count("*").alias("new_keys"))
    return (
        files.join(lines_of, "file_id", "left").join(keys_of, "file_id", "left").fillna(0, ["lines", "broken", "new_keys"])
    )


def incremental_payments_load(spark: SparkSession, landing: str, work_dir: str, **options) -> DataFrame:
    """Load payment deliveries that arrived since the last run into the core payments table; returns the table."""
    return load_deliveries(spark, landing, work_dir, ["payments"], **options).clean("payments")


def incremental_loans_load(spark: SparkSession, landing: str, work_dir: str, **options) -> DataFrame:
    """Load loan deliveries that arrived since the last run into the core loans table; returns the table."""
    return load_deliveries(spark, landing, work_dir, ["loans"], **options).clean("loans")
