"""Published tables of a landing folder, built when its files change and then read from storage.

Reports do not recompute the whole pipeline from the feeds each time: a query
stores the raw, core and mart tables that it reads in a folder under the
session's shared checkpoint location, unless an earlier one has, and every later
query in the same application reads them, until files of the landing tables
change. A report on loans never waits for payments. Reading stored tables also
bounds lineage, so a lost executor recomputes from Parquet, not from the feeds.
"""

from __future__ import annotations

import os
import threading
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.plans import core, job, raw
from lendflow.settings import fresh_run_dir, run_clock
from lendflow.sources.landing import LandingZone, read_landing
from lendflow.sources.sinks import read_stored

@dataclass
class Run:
    """The tables stored so far from one state of a landing folder's files, all with the same run clock."""

    state: str
    out_dir: str
    clock: datetime = field(default_factory=run_clock)
    stored: set[str] = field(default_factory=set)
    lock: threading.RLock = field(default_factory=threading.RLock)

    def store(self, zone: LandingZone, name: str) -> None:
        """Write the table ``name`` and those it is built from, unless they are stored."""
        with self.lock:
            if name not in self.stored:
                for source in job.SOURCES.get(name, []):
                    self.store(zone, source)
                job.build_table(zone, self.out_dir, name, self.clock)
                self.stored.add(name)


_LOCK = threading.Lock()
#: By application and landing folder.
_RUNS: dict[tuple[str, str], Run] = {}
_OLD_RUNS: list[str] = []


@dataclass(frozen=True)
class PublishedTables:
    """Stored tables of one run, each written when it is first asked for, plus the landing zone they come from."""

    spark: SparkSession
    run: Run
    zone: LandingZone

    @property
    def out_dir(self) -> str:
        return self.run.out_dir

    def table(self, name: str) -> DataFrame:
        self.run.store(self.zone, name)
        return read_stored(self.spark, self.out_dir, name)

    @property
    def raw_loans_lines(self) -> DataFrame:
        """Raw loans with each row's landed ``file_id`` and ``line_no``."""
        return self.table("raw_loans")

    @property
    def raw_payments_lines(self) -> DataFrame:
        """Raw payments with each row's landed ``file_id`` and ``line_no``."""
        return self.table("raw_payments")

    @property
    def raw_loans(self) -> DataFrame:
        return self.raw_loans_lines.select(*raw.RAW_LOANS_COLUMNS)

    @property
    def raw_payments(self) -> DataFrame:
        return self.raw_payments_lines.select(*raw.RAW_PAYMENTS_COLUMNS)

    @property
    def loans_clean_lines(self) -> DataFrame:
        return self.table("core_loans_clean")

    @property
    def payments_clean_lines(self) -> DataFrame:
        return self.table("core_payments_clean")

    @property
    def rejected_payment_lines(self) -> DataFrame:
        self.run.store(self.zone, "raw_payments")  # written together
        return read_stored(self.spark, self.out_dir, job.QUARANTINE_TABLE)

    @property
    def loans_clean(self) -> DataFrame:
        return self.loans_clean_lines.select(*core.LOANS_CLEAN_COLUMNS)

    @property
    def payments_clean(self) -> DataFrame:
        return self.payments_clean_lines.select(*core.PAYMENTS_CLEAN_COLUMNS)

    @property
    def dim_loans(self) -> DataFrame:
        return self.table("dim_loans")

    @property
    def fact_payments(self) -> DataFrame:
        return self.table("fact_payments")

    @property
    def loan_payment_summary(self) -> DataFrame:
        return self.table("loan_payment_summary")


def input_state(spark: SparkSession, folder: str) -> str:
    """A digest of the names, sizes and times of the landing tables' files; their content isn't read."""
    paths = [f"{folder.rstrip('/')}/{name}.parquet" for name in ("feed_files", "loan_records", "payment_events")]
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    return str(files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first())


def _key(spark: SparkSession, folder: str) -> tuple[str, str]:
    return spark.sparkContext.applicationId, os.path.abspath(folder) if "://" not in folder else folder


def tables_on_demand(spark: SparkSession, folder: str) -> PublishedTables:
    """The tables of ``folder`` as its files are now; those that no query has read yet are stored when one does."""
    key, state = _key(spark, folder), input_state(spark, folder)
    with _LOCK:
        if key not in _RUNS or _RUNS[key].state != state:
            _remember(key, Run(state, fresh_run_dir(spark, "published")))
        run = _RUNS[key]
    return PublishedTables(spark, run, read_landing(spark, folder))


def published(spark: SparkSession, folder: str) -> PublishedTables:
    """All tables of ``folder``, stored in one folder; a full refresh runs if its files have changed since the last."""
    tables = tables_on_demand(spark, folder)
    with tables.run.lock:  # queries on other folders don't wait
        if not tables.run.stored:
            job.run_full_refresh(spark, tables.zone, tables.out_dir, tables.run.clock)
            tables.run.stored.update(job.PUBLISHED_TABLES)
        for name in job.PUBLISHED_TABLES:
            tables.run.store(tables.zone, name)
    return tables


def _remember(key: tuple[str, str], run: Run) -> None:
    if key in _RUNS:
        _OLD_RUNS.append(_RUNS[key].out_dir)
    _RUNS[key] = run


def remember(spark: SparkSession, folder: str, state: str, out_dir: str) -> None:
    """Record a finished refresh of ``folder``, whose input was in ``state``, so that later queries read its tables."""
    with _LOCK:
        _remember(_key(spark, folder), Run(state, out_dir, stored=set(job.PUBLISHED_TABLES)))


def remove_old_runs(spark: SparkSession) -> list[str]:
    """Delete the tables of refreshes that newer ones of this application have replaced; returns their folders.

    DataFrames that still read them fail afterwards, so this is left to the caller. Folders that a caller chose stay.
    """
    removed = []
    while _OLD_RUNS:
        path = spark._jvm.org.apache.hadoop.fs.Path(_OLD_RUNS.pop())
        if path.getName().startswith(("published-", "full-refresh-")):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
            removed.append(path.toString())
    return removed
