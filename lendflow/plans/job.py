"""The whole batch job: land, clean, model, report — each stage reading the tables the previous one stored.

Every table is replaced whole (Parquet, overwrite), so a rerun appends
nothing. Stages communicate through stored tables, which also cuts lineage:
a lost executor recomputes from the last stored layer, not from the feeds.
Row counts come from ``observe`` on each write.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.operators.dedup import repeated_keys
from lendflow.operators.references import unmatched_keys
from lendflow.plans import core, marts, quality, raw
from lendflow.settings import run_clock
from lendflow.sources.landing import LandingZone
from lendflow.sources.sinks import read_stored, replace_table, write_json_rows

RAW_TABLES = ["raw_loans", "raw_payments"]
CORE_TABLES = ["core_loans_clean", "core_payments_clean"]
MART_TABLES = ["dim_loans", "fact_payments", "loan_payment_summary"]
PUBLISHED_TABLES = RAW_TABLES + CORE_TABLES + MART_TABLES
QUARANTINE_TABLE = "quarantine_payment_lines"
PARSED_TABLE = "stage_payment_lines"

#: The stored tables that each table is built from; raw tables come from the feeds.
SOURCES = {
    "core_loans_clean": ["raw_loans"],
    "core_payments_clean": ["raw_payments"],
    "dim_loans": ["core_loans_clean"],
    "fact_payments": CORE_TABLES,
    "loan_payment_summary": CORE_TABLES,
}

#: Up to so many repeated or unmatched keys are broadcast; joins with more of them shuffle both sides.
BROADCAST_ROWS = 2_000_000

STAGE_METRICS_SCHEMA = (
    "step string, rows_in bigint, rows_out bigint, started_at timestamp, finished_at timestamp, "
    "duration_seconds double"
)

#: What a run notes of each stage that it finished, so that another attempt can go on from there.
FINISHED_STAGES = "metrics/finished_stages"
FINISHED_SCHEMA = (
    "step string, rows_in bigint, rows_out bigint, started_at timestamp, finished_at timestamp, row_counts map<string, bigint>"
)


@dataclass
class StageMetric:
    step: str
    rows_in: int
    rows_out: int
    started_at: datetime
    finished_at: datetime

    @property
    def duration_seconds(self) -> float:
        return round((self.finished_at - self.started_at).total_seconds(), 3)


@dataclass
class RunResult:
    """What one full refresh produced: where the tables are, their row counts and stage metrics."""

    out_dir: str
    row_counts: dict[str, int] = field(default_factory=dict)
    stages: list[StageMetric] = field(default_factory=list)


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _concurrently(tasks: dict[str, Callable[[], int]]) -> dict[str, int]:
    """Run independent table writes as concurrent Spark jobs and return their row counts.

    The writes of one stage read the same inputs but not each other's outputs,
    so the scheduler can overlap their stages instead of running them one by one.
    """
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def _stored_keys(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Store the few keys that need care, and have them sent to every task if they are as few as expected."""
    rows = replace_table(df, out_dir, name)
    keys = read_stored(df.sparkSession, out_dir, name)
    return F.broadcast(keys) if rows <= BROADCAST_ROWS else keys


def stored_repeats(raw_rows: DataFrame, key: str, out_dir: str) -> DataFrame:
    """The `repeated_keys` of a raw table, stored in ``out_dir``."""
    return _stored_keys(repeated_keys(raw_rows, key, "raw_row_number"), out_dir, f"stage_repeated_{key}")


def stored_unmatched_loans(payments: DataFrame, loans: DataFrame, out_dir: str) -> DataFrame:
    """The loan ids that only ``payments`` has, stored in ``out_dir``."""
    return _stored_keys(unmatched_keys(payments, loans, "loan_id"), out_dir, "stage_unmatched_loan_id")


def _land(zone: LandingZone, out_dir: str, name: str, clock: datetime) -> int:
    if name == "raw_loans":
        return replace_table(raw.land_loans(zone, clock), out_dir, name)
    # Parse each payment line once: the raw table and the quarantine both read these rows.
    replace_table(raw.parsed_payment_lines(zone), out_dir, PARSED_TABLE)
    parsed = read_stored(zone.payment_events.sparkSession, out_dir, PARSED_TABLE)
    rows = replace_table(raw.payments_from_parsed(parsed, zone, clock), out_dir, name)
    replace_table(raw.rejected_from_parsed(parsed, zone), out_dir, QUARANTINE_TABLE)
    return rows


def _clean(spark: SparkSession, out_dir: str, name: str) -> int:
    if name == "core_loans_clean":
        # Typing a loan takes long and the table is small, so its rows are shuffled to spread them over more tasks.
        return replace_table(core.loans_clean(read_stored(spark, out_dir, "raw_loans")), out_dir, name)
    payments = read_stored(spark, out_dir, "raw_payments")
    return replace_table(core.payments_clean(payments, stored_repeats(payments, "payment_id", out_dir)), out_dir, name)


def _publish_mart(spark: SparkSession, out_dir: str, name: str, target: str) -> int:
    loans = read_stored(spark, out_dir, "core_loans_clean")
    if name == "dim_loans":
        return replace_table(marts.dim_loans(loans), target, name)
    payments = read_stored(spark, out_dir, "core_payments_clean")
    if name == "loan_payment_summary":
        return replace_table(marts.loan_payment_summary(loans, payments), target, name)
    return replace_table(marts.fact_payments_without(payments, stored_unmatched_loans(payments, loans, target)), target, name)


def build_table(zone: LandingZone, out_dir: str, name: str, clock: datetime) -> int:
    """Write one table of the job to ``out_dir``, where those that `SOURCES` names for it are stored; returns its row count."""
    spark = zone.feed_files.sparkSession
    if name in RAW_TABLES:
        return _land(zone, out_dir, name, clock)
    return _clean(spark, out_dir, name) if name in CORE_TABLES else _publish_mart(spark, out_dir, name, out_dir)


def ingest(zone: LandingZone, out_dir: str, clock: datetime) -> tuple[dict[str, int], StageMetric]:
    """Land both feeds into the raw tables and quarantine rejected payment lines."""
    started = _now()
    counts = _concurrently({name: partial(_land, zone, out_dir, name, clock) for name in RAW_TABLES})
    total = counts["raw_loans"] + counts["raw_payments"]
    return counts, StageMetric("ingest", total, total, started, _now())


def load(spark: SparkSession, out_dir: str, rows_in: int | None = None) -> tuple[dict[str, int], StageMetric]:
    """Clean the stored raw tables into the core tables (``rows_in``: raw rows, counted when not given)."""
    started = _now()
    counts = _concurrently({name: partial(_clean, spark, out_dir, name) for name in CORE_TABLES})
    if rows_in is None:
        rows_in = sum(read_stored(spark, out_dir, name).count() for name in RAW_TABLES)
    return counts, StageMetric("load", rows_in, sum(counts.values()), started, _now())


def transform(spark: SparkSession, out_dir: str, target_dir: str | None = None,
              rows_in: int | None = None) -> tuple[dict[str, int], StageMetric]:
    """Publish the three marts from the stored core tables (into ``target_dir``, default ``out_dir``).

    The stage's rows_out counts the dimension and the fact; the summary is not counted.
    """
    started = _now()
    counts = _concurrently({name: partial(_publish_mart, spark, out_dir, name, target_dir or out_dir) for name in MART_TABLES})
    if rows_in is None:
        rows_in = sum(read_stored(spark, out_dir, name).count() for name in CORE_TABLES)
    return counts, StageMetric("transform", rows_in, counts["dim_loans"] + counts["fact_payments"], started, _now())


def leave_out_file(spark: SparkSession, out_dir: str, target_dir: str, file_id: int) -> None:
    """Write the tables in ``out_dir`` to ``target_dir`` as they would be had the file never been delivered.

    Only keys that the file brought first are cleaned anew, from their next record if another file has one. All other clean
    rows stay as they are, so no feed is read and hardly any line is parsed again.
    """
    other = ~F.col("file_id").eqNullSafe(F.lit(file_id))

    def correct(feed: str, key: str, clean: Callable[[DataFrame], DataFrame]) -> int:
        rows = replace_table(read_stored(spark, out_dir, f"raw_{feed}").where(other), target_dir, f"raw_{feed}")
        stored = read_stored(spark, out_dir, f"core_{feed}_clean")
        lost = _stored_keys(stored.where(~other).select(F.col(key).alias("_lost")), target_dir, f"stage_lost_{key}")
        left = read_stored(spark, target_dir, f"raw_{feed}").join(lost, F.col(key).eqNullSafe(F.col("_lost")), "left_semi")
        replace_table(stored.where(other).unionByName(clean(left)), target_dir, f"core_{feed}_clean")
        return rows

    _concurrently({
        "raw_loans": lambda: correct("loans", "loan_id", core.loans_clean),
        "raw_payments": lambda: correct("payments", "payment_id", core.payments_clean),
        QUARANTINE_TABLE: lambda: replace_table(read_stored(spark, out_dir, QUARANTINE_TABLE).where(other), target_dir, QUARANTINE_TABLE),
    })
    transform(spark, target_dir)


def stored_quality_figures(spark: SparkSession, out_dir: str) -> DataFrame:
    """The eleven quality figures over the stored raw, core and fact tables."""
    return quality.quality_figures(
        read_stored(spark, out_dir, "raw_loans"),
        read_stored(spark, out_dir, "raw_payments"),
        read_stored(spark, out_dir, "core_loans_clean"),
        read_stored(spark, out_dir, "core_payments_clean"),
        read_stored(spark, out_dir, "fact_payments"),
    )


def stage_metrics_frame(spark: SparkSession, stages: list[StageMetric]) -> DataFrame:
    rows = [(s.step, s.rows_in, s.rows_out, s.started_at, s.finished_at, s.duration_seconds) for s in stages]
    return spark.createDataFrame(rows, STAGE_METRICS_SCHEMA)


def begin_run(spark: SparkSession, out_dir: str) -> RunResult:
    """Start a run in ``out_dir`` from its first stage; what an earlier run finished there no longer counts."""
    spark.createDataFrame([], FINISHED_SCHEMA).write.mode("overwrite").json(f"{out_dir}/{FINISHED_STAGES}")
    return RunResult(out_dir)


def resume_run(spark: SparkSession, out_dir: str) -> RunResult:
    """The stages that a run which stopped had finished in ``out_dir``; a stage that was under way is done again."""
    result = RunResult(out_dir)
    for row in spark.read.schema(FINISHED_SCHEMA).json(f"{out_dir}/{FINISHED_STAGES}").orderBy("finished_at").collect():  # three at most
        started, finished = (datetime.fromtimestamp(at.timestamp(), timezone.utc) for at in (row.started_at, row.finished_at))
        result.stages.append(StageMetric(row.step, row.rows_in, row.rows_out, started, finished))
        result.row_counts.update(row.row_counts)
    return result


def run_next_stage(spark: SparkSession, zone: LandingZone, result: RunResult, clock: datetime) -> None:
    """Run the stage after those in ``result``, add it there and note in the run's folder that it is finished."""
    # Each stage's input is the previous stage's output, whose row count its writes already observed.
    stage = [lambda: ingest(zone, result.out_dir, clock),
             lambda: load(spark, result.out_dir, rows_in=result.stages[-1].rows_out),
             lambda: transform(spark, result.out_dir, rows_in=result.stages[-1].rows_out)][len(result.stages)]
    counts, metric = stage()
    row = (metric.step, metric.rows_in, metric.rows_out, metric.started_at, metric.finished_at, counts)
    spark.createDataFrame([row], FINISHED_SCHEMA).coalesce(1).write.mode("append").json(f"{result.out_dir}/{FINISHED_STAGES}")
    result.row_counts.update(counts)
    result.stages.append(metric)


def run_full_refresh(spark: SparkSession, zone: LandingZone, out_dir: str,
                     clock: datetime | None = None, resume: bool = False) -> RunResult:
    """Run the whole job into ``out_dir``: tables, quarantine, quality report and stage metrics.

    With ``resume`` a run that stopped in ``out_dir`` goes on after the last stage that it finished. The landing zone must
    be the same as then.
    """
    clock = run_clock(clock)
    result = resume_run(spark, out_dir) if resume else begin_run(spark, out_dir)
    while len(result.stages) < 3:
        run_next_stage(spark, zone, result, clock)
    report = quality.quality_report_document(stored_quality_figures(spark, out_dir))
    _concurrently({
        "report": lambda: write_json_rows(report, f"{out_dir}/metrics/data_quality_report") or 0,
        "metrics": lambda: write_json_rows(stage_metrics_frame(spark, result.stages),
                                           f"{out_dir}/metrics/run_metrics") or 0,
    })
    return result


# Catalog names of the published tables: layer (schema) and table name.
CATALOG_NAMES = {
    "raw_loans": ("raw", "loans_raw"),
    "raw_payments": ("raw", "payments_raw"),
    "core_loans_clean": ("core", "loans_clean"),
    "core_payments_clean": ("core", "payments_clean"),
    "dim_loans": ("marts", "dim_loans"),
    "fact_payments": ("marts", "fact_payments"),
    "loan_payment_summary": ("marts", "loan_payment_summary"),
}


def register_layers(spark: SparkSession, out_dir: str) -> list[str]:
    """Create the raw, core and marts schemas if needed and point their tables at the stored Parquet.

    Tables are external: dropping or replacing a registration never deletes data,
    and a rerun simply points the names at the new run's files.
    """
    names = []
    for stored, (layer, table) in CATALOG_NAMES.items():
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
        spark.sql(f"DROP TABLE IF EXISTS {layer}.{table}")
        spark.catalog.createTable(f"{layer}.{table}", path=f"{out_dir.rstrip('/')}/{stored}", source="parquet")
        names.append(f"{layer}.{table}")
    return names


def stored_row_counts(spark: SparkSession, out_dir: str, names: list[str] = PUBLISHED_TABLES) -> DataFrame:
    """``(table_name, row_count)`` of stored tables, counted from the stored files."""
    return quality.table_row_counts({n: read_stored(spark, out_dir, n) for n in names})


def rebuild_marts_from_core(spark: SparkSession, core_dir: str, target_dir: str) -> DataFrame:
    """Write the marts anew to ``target_dir`` from the core tables in ``core_dir`` and register the two staging views.

    Returns ``(object_name, kind, row_count)`` for the three tables and two views. No feed is read.
    """
    transform(spark, core_dir, target_dir)
    loans = read_stored(spark, core_dir, "core_loans_clean")
    payments = read_stored(spark, core_dir, "core_payments_clean")
    views = {"stg_loans": marts.stg_loans(loans), "stg_payments": marts.stg_payments(payments)}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    table_counts = quality.table_row_counts({n: read_stored(spark, target_dir, n) for n in MART_TABLES}).select(
        F.col("table_name").alias("object_name"), F.lit("table").alias("kind"), "row_count"
    )
    view_counts = quality.table_row_counts({n: spark.table(n) for n in views}).select(
        F.col("table_name").alias("object_name"), F.lit("view").alias("kind"), "row_count"
    )
    return table_counts.unionByName(view_counts)


def export_fact_by_month(spark: SparkSession, fact: DataFrame, path: str) -> DataFrame:
    """Write the fact partitioned by UTC payment month ('yyyy-MM'), replacing the folder; return what a reader sees."""
    with_month = fact.withColumn("payment_month", F.date_format("payment_timestamp_utc", "yyyy-MM"))
    # Static: months that the fact no longer has go too, whatever the session's overwrite mode.
    writer = with_month.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("payment_month").parquet(path)
    schema = with_month.schema
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])

