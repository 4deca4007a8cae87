"""Releases: sets of tables that readers see all at once.

Every run writes its tables into a folder of its own. Publishing appends one row to a log of releases, in one file that
appears as a whole; the newest row names the folder that readers open. A run that fails leaves no row, so nobody sees its
tables, and readers that opened an earlier release go on reading its files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.sources.landing import LandingZone
from lendflow.sources.sinks import read_stored, table_path

LOG, RELEASE = "releases", "published_at timestamp, run_dir string"
WITHDRAWALS, WITHDRAWAL = "withdrawals", "withdrawn_at timestamp, file_id bigint"


def publish(spark: SparkSession, root: str, run_dir: str) -> None:
    """Make the finished tables in ``run_dir`` the ones that readers of ``root`` open from now on."""
    row = spark.range(1).select(F.current_timestamp().alias("published_at"), F.lit(run_dir).alias("run_dir"))
    row.coalesce(1).write.mode("append").json(table_path(root, LOG))


def open_release(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    """The tables of the newest release, all of one run, also if another is published while they are read."""
    log = spark.read.schema(RELEASE).json(table_path(root, LOG))
    newest = log.agg(F.max(F.struct("published_at", "run_dir")).alias("release")).first().release
    return {name: read_stored(spark, newest.run_dir, name) for name in names}


def record_withdrawal(spark: SparkSession, root: str, file_id: int) -> None:
    """Keep a wrongly delivered file out of all later refreshes below ``root``."""
    row = spark.range(1).select(F.current_timestamp().alias("withdrawn_at"), F.lit(file_id).cast("long").alias("file_id"))
    row.coalesce(1).write.mode("append").json(table_path(root, WITHDRAWALS))


def without_withdrawn(spark: SparkSession, root: str, zone: LandingZone) -> LandingZone:
    """The landing zone as if no file that was withdrawn below ``root`` had been delivered."""
    spark.createDataFrame([], WITHDRAWAL).write.mode("append").json(table_path(root, WITHDRAWALS))  # there may be no log yet
    gone = spark.read.schema(WITHDRAWAL).json(table_path(root, WITHDRAWALS)).select("file_id").distinct()
    return LandingZone(*[df.join(gone, "file_id", "left_anti").select(*df.columns)
                         for df in (zone.feed_files, zone.loan_records, zone.payment_events)])
