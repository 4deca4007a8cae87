"""Alerts on returned payments that match no payment, kept up to date as files arrive in any order.

Payments and the lines of the returns desk arrive as deliveries of two feeds. A returns file may come before the payments
it concerns, so an alert can be withdrawn at any later time and no timer can settle it. Each micro-batch

1. adds the payments of its files to a store, one row per payment_id and batch,
2. finds the groups of one loan and amount that its payments belong to, or belonged to before an earlier line came to light,
3. matches reversals in those groups anew, and
4. writes which alerts that raises and which it withdraws.

Both tables are partitioned by batch: a batch that stopped halfway is done again and replaces its own rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.plans.core import type_payment_columns
from lendflow.plans.lifecycle import reversal_pairs
from lendflow.plans.raw import parse_payment_lines
from lendflow.streaming.deliveries import ensure_sink, read_batches, read_lines, run_to_end, write_batch

#: The feeds in source order: whatever arrives first, lines of the returns desk follow all payment files.
FEEDS = ("payments", "returns")
PLACE = "struct<feed: int, undated: boolean, delivered_at: timestamp, file_id: bigint, line_no: bigint>"
ARRIVED = f"payment_id string, loan_id string, amount decimal(18,2), payment_timestamp_utc timestamp_ntz, place {PLACE}"
ALERTS = "payment_id string, loan_id string, amount decimal(18,2), reversed_at timestamp_ntz, file_id bigint, standing boolean"
ALERT_COLUMNS = ["payment_id", "loan_id", "amount", "reversed_at", "file_id"]


def _first_seen(payments: DataFrame) -> DataFrame:
    """The row of each payment_id that comes first in source order."""
    values = F.struct("loan_id", "amount", "payment_timestamp_utc", "place")
    return payments.groupBy("payment_id").agg(F.min_by(values, "place").alias("first")).select("payment_id", "first.*")


def _group() -> list[Column]:
    return [F.col("loan_id"), F.abs("amount").alias("size")]


def _in(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose group of one loan and amount, or whose payment_id, is among ``keys``; NULL equals NULL."""
    keys = keys.toDF(*[f"_{c}" for c in keys.columns])
    if "_size" in keys.columns:
        same = F.col("loan_id").eqNullSafe(F.col("_loan_id")) & (F.abs("amount") == F.col("_size"))
    else:
        same = F.col("payment_id").eqNullSafe(F.col("_payment_id"))
    return rows.join(keys, same, how)


def _arrived(spark: SparkSession, landing: str, files: DataFrame) -> DataFrame:
    """Typed payments of some deliveries, each with its place in source order."""
    feeds = []
    for number, feed in enumerate(FEEDS):
        own = files.where(F.col("feed") == feed)
        # One small row per delivery that arrived since the last batch.
        lines = read_lines(spark, landing, feed, [row.file_id for row in own.select("file_id").collect()])
        dated = F.lit(None).cast("timestamp") if feed == "returns" else F.col("delivered_at")
        lines = lines.join(own.select("file_id", dated.alias("delivered_at")), "file_id")
        place = F.struct(F.lit(number), F.col("delivered_at").isNull(), "delivered_at", "file_id", "line_no").cast(PLACE)
        parsed = parse_payment_lines(lines.withColumn("place", place)).where("is_object")
        feeds.append(type_payment_columns(parsed, ("place",)))
    return reduce(DataFrame.unionByName, feeds).select("payment_id", "loan_id", "amount", "payment_timestamp_utc", "place")


def _standing(alerts: DataFrame) -> DataFrame:
    """The newest word on each payment, if that is an alert; ``alerts`` has the batch_id."""
    latest = alerts.groupBy("payment_id").agg(
        F.max_by(F.struct("loan_id", "amount", "reversed_at", "file_id", "standing"), "batch_id").alias("now")
    )
    return latest.where("now.standing").select("payment_id", "now.*").select(*ALERT_COLUMNS)


def stream_reversal_alerts(spark: SparkSession, landing: str, work_dir: str) -> DataFrame:
    """Reversals without a payment that they take back, over all files that have arrived: one row per standing alert.

    ``file_id`` is the file of the reversal's first line in source order. Neither the order of arrival nor repeated files,
    the size of batches or restarts change the result. `alert_log` tells when an alert was raised or withdrawn.
    """
    payments, alerts = f"{work_dir}/arrived_payments", f"{work_dir}/reversal_alerts"
    ensure_sink(spark, payments, ARRIVED)
    ensure_sink(spark, alerts, ALERTS)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        files = batch.where(F.col("feed").isin(*FEEDS)).groupBy("feed", "file_id").agg(F.min("delivered_at").alias("delivered_at"))
        write_batch(_first_seen(_arrived(spark, landing, files)), payments, batch_id)

        so_far = read_batches(spark, payments, ARRIVED, f"batch_id <= {batch_id}")
        new = read_batches(spark, payments, ARRIVED, f"batch_id = {batch_id}").select("payment_id")
        stage = f"{work_dir}/stage/{batch_id}"
        groups = _in(so_far, new).where("amount is not null").select(*_group()).distinct()
        groups.write.mode("overwrite").parquet(f"{stage}/groups")
        touched = spark.read.schema("loan_id string, size decimal(18,2)").parquet(f"{stage}/groups")
        # A payment may have left a touched group: its first line decides, which can be in any batch.
        members = _in(so_far, touched).select("payment_id").distinct()
        _in(_first_seen(_in(so_far, members)), touched).write.mode("overwrite").parquet(f"{stage}/payments")
        current = spark.read.schema(ARRIVED).parquet(f"{stage}/payments")
        files_of = current.select(F.col("payment_id").alias("_payment_id"), F.col("place.file_id").alias("file_id"))
        unmatched = reversal_pairs(current).where("not matched")
        unmatched = unmatched.join(files_of, F.col("payment_id").eqNullSafe(F.col("_payment_id")))

        before = _in(_standing(alert_log(spark, work_dir).where(F.col("batch_id") < batch_id)), touched)
        was, now = before.select(F.struct(*ALERT_COLUMNS).alias("was")), unmatched.select(F.struct(*ALERT_COLUMNS).alias("now"))
        both = was.join(now, F.col("was.payment_id").eqNullSafe(F.col("now.payment_id")), "full_outer")
        changed = both.where(~F.col("was").eqNullSafe(F.col("now")))
        changed = changed.select(F.coalesce("now", "was").alias("alert"), F.col("now").isNotNull().alias("standing"))
        write_batch(changed.select("alert.*", "standing"), alerts, batch_id)

    run_to_end(spark, landing, f"{work_dir}/checkpoint", on_batch)
    return _standing(alert_log(spark, work_dir))


def alert_log(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every alert with the batch that raised it (``standing``) or withdrew it."""
    return spark.read.schema(f"{ALERTS}, batch_id bigint").parquet(f"{work_dir}/reversal_alerts")
