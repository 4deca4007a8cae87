"""Streaming jobs over deliveries: first-seen rows, running collections, late payments and counters.

Each job loads the deliveries that arrived since its last run (see ``loads``), adds to its outputs under ``work_dir``
and returns the result so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendflow.functions import SUM_MONEY
from lendflow.streaming.deliveries import ensure_sink, read_batches, write_batch
from lendflow.streaming.loads import CLEAN_COLUMNS, Loads, load_deliveries

PROVENANCE = ("ingested_at", "source_file", "raw_row_number")
DAILY = "day date, n_payments bigint, total_amount decimal(38,2)"
HOURLY = "window_start timestamp_ntz, n_payments bigint, total_amount decimal(38,2)"
LATEST = "latest timestamp_ntz"
MATCHED = "payment_id string, loan_id string, known_on_arrival boolean"


def delivery_order() -> Column:
    """Sort key of a delivery: by delivery time, then file_id; deliveries without a time last."""
    return F.struct(F.col("delivered_at").isNull(), F.col("delivered_at"), F.col("file_id"))


def _totals() -> list[Column]:
    amount = F.coalesce(F.sum("amount"), F.lit(0)).cast(SUM_MONEY)
    return [F.count("*").alias("n_payments"), amount.alias("total_amount")]


def _sums() -> list[Column]:
    amount = F.coalesce(F.sum("total_amount"), F.lit(0)).cast(SUM_MONEY)
    return [F.coalesce(F.sum("n_payments"), F.lit(0)).alias("n_payments"), amount.alias("total_amount")]


def _business(loads: Loads, feed: str) -> DataFrame:
    return loads.core(feed).select(*[c for c in CLEAN_COLUMNS[feed] if c not in PROVENANCE])


def stream_payments_first_seen(spark: SparkSession, landing: str, work_dir: str) -> DataFrame:
    """Clean payment rows, each payment_id once, from the delivery that brought it first."""
    return _business(load_deliveries(spark, landing, work_dir, ["payments"]), "payments")


def stream_loans_first_seen(spark: SparkSession, landing: str, work_dir: str) -> DataFrame:
    """Clean loan rows, each loan_id once, from the delivery that brought it first."""
    return _business(load_deliveries(spark, landing, work_dir, ["loans"]), "loans")


def stream_daily_collections(spark: SparkSession, landing: str, work_dir: str) -> DataFrame:
    """Per UTC day: payments and amount so far, and how many of the payments match no loan that has arrived by now.

    Every batch writes what it adds to a day and the new totals of the days that it changed.
    """
    added, totals = f"{work_dir}/daily_added", f"{work_dir}/daily_totals"
    ensure_sink(spark, added, DAILY)
    ensure_sink(spark, totals, DAILY)

    def update(loads: Loads, batch_id: int) -> None:
        timed = loads.core("payments", f"batch_id = {batch_id}").where("payment_timestamp_utc is not null")
        write_batch(timed.groupBy(F.to_date("payment_timestamp_utc").alias("day")).agg(*_totals()), added, batch_id)
        changed = read_batches(spark, added, DAILY, f"batch_id = {batch_id}").select("day")
        so_far = read_batches(spark, added, DAILY, f"batch_id <= {batch_id}").join(changed, "day", "left_semi")
        write_batch(so_far.groupBy("day").agg(*_sums()), totals, batch_id)

    loads = load_deliveries(spark, landing, work_dir, then=[update])
    current = spark.read.schema(f"{DAILY}, batch_id bigint").parquet(totals).groupBy("day")
    latest = current.agg(F.max_by(F.struct("n_payments", "total_amount"), "batch_id").alias("now")).select("day", "now.*")
    timed = loads.core("payments").where("payment_timestamp_utc is not null")
    orphans = timed.join(loads.core("loans").select("loan_id"), "loan_id", "left_anti")
    per_day = orphans.groupBy(F.to_date("payment_timestamp_utc").alias("day")).agg(F.count("*").alias("n_orphans"))
    return latest.join(per_day, "day", "left").fillna(0, ["n_orphans"])


def stream_hourly_counts_watermark(spark: SparkSession, landing: str, work_dir: str, delay_days: int = 7) -> DataFrame:
    """Payments per hour of their own time, and a row without an hour for those that came too late.

    A payment is too late if it is earlier than the latest payment of all earlier deliveries, less ``delay_days``.
    """
    hourly, latest = f"{work_dir}/hourly", f"{work_dir}/hourly_latest"
    ensure_sink(spark, hourly, HOURLY)
    ensure_sink(spark, latest, LATEST)

    def update(loads: Loads, batch_id: int) -> None:
        timed = loads.core("payments", f"batch_id = {batch_id}").where("payment_timestamp_utc is not null")
        before = read_batches(spark, latest, LATEST, f"batch_id < {batch_id}").agg(F.max("latest")).first()[0]
        per_file = timed.groupBy("delivered_at", "file_id").agg(F.max("payment_timestamp_utc").alias("latest"))
        earlier = Window.orderBy(delivery_order()).rowsBetween(Window.unboundedPreceding, -1)
        reached = F.greatest(F.max("latest").over(earlier), F.lit(before).cast("timestamp_ntz"))
        marks = per_file.select("file_id", (reached - F.expr(f"interval {delay_days} days")).alias("watermark"))
        kept = F.coalesce(F.col("payment_timestamp_utc") >= F.col("watermark"), F.lit(True))
        time = F.col("payment_timestamp_utc")
        hour = F.to_date(time).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(time))
        windows = timed.join(marks, "file_id").groupBy(F.when(kept, hour).alias("window_start")).agg(*_totals())
        write_batch(windows, hourly, batch_id)
        write_batch(timed.agg(F.max("payment_timestamp_utc").alias("latest")), latest, batch_id)

    load_deliveries(spark, landing, work_dir, ["payments"], [update])
    counted = read_batches(spark, hourly, HOURLY)
    windows = counted.where("window_start is not null").groupBy("window_start").agg(*_sums())
    late = counted.where("window_start is null").agg(*_sums())
    return windows.unionByName(late.withColumn("window_start", F.lit(None).cast("timestamp_ntz")))


def stream_file_quality_counters(spark: SparkSession, landing: str, work_dir: str) -> DataFrame:
    """After each delivery: lines, broken lines and repeated keys of its feed so far."""
    ledger = load_deliveries(spark, landing, work_dir).ledger().where("lines > 0")
    # One row per delivery.
    so_far = Window.partitionBy("feed").orderBy(delivery_order()).rowsBetween(Window.unboundedPreceding, 0)
    repeated = F.col("lines") - F.col("broken") - F.col("new_keys")
    return ledger.select(
        "feed",
        "file_id",
        F.sum("lines").over(so_far).alias("cum_lines"),
        F.sum("broken").over(so_far).alias("cum_broken"),
        F.sum(repeated).over(so_far).alias("cum_duplicates"),
    )


def stream_loan_match_on_arrival(spark: SparkSession, landing: str, work_dir: str) -> DataFrame:
    """For each payment: whether its loan had arrived by then, and whether it has arrived by now.

    Both feeds come in one stream. Each batch decides about its own payments with the loans that it and earlier batches
    brought, comparing deliveries; loans are never forgotten.
    """
    matched = f"{work_dir}/matched"
    ensure_sink(spark, matched, MATCHED)

    def match(loads: Loads, batch_id: int) -> None:
        payments = loads.core("payments", f"batch_id = {batch_id}").withColumn("paid", delivery_order())
        loans = loads.core("loans", f"batch_id <= {batch_id}").select("loan_id", delivery_order().alias("lent"))
        known = F.coalesce(F.col("lent") <= F.col("paid"), F.lit(False))
        joined = payments.join(loans, "loan_id", "left")
        write_batch(joined.select("payment_id", "loan_id", known.alias("known_on_arrival")), matched, batch_id)

    loads = load_deliveries(spark, landing, work_dir, then=[match])
    loans = loads.core("loans").select("loan_id", F.lit(True).alias("known_at_end"))
    result = read_batches(spark, matched, MATCHED).join(loans.where("loan_id is not null"), "loan_id", "left")
    return result.select("payment_id", "loan_id", "known_on_arrival", F.coalesce("known_at_end", F.lit(False)).alias("known_at_end"))
