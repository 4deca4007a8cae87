"""Run the full refresh from the command line (``python -m lendflow`` or ``spark-submit``).

Example::

    spark-submit --master yarn lendflow/__main__.py --landing s3://bucket/landing --out s3://bucket/lendflow/run-42

Writes the raw, core and mart tables, the payment-line quarantine, the quality report and the stage
metrics under ``--out`` and prints one line per published table with its row count.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from lendflow.plans import job
from lendflow.sources.files import landing_from_files
from lendflow.sources.landing import read_landing


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lendflow", description="Full refresh of the lending tables.")
    parser.add_argument("--landing", help="folder holding feed_files, loan_records, payment_events")
    parser.add_argument("--loans-csv", help="instead of --landing: folder of loan CSV files")
    parser.add_argument("--payments-jsonl", help="instead of --landing: folder of payment JSON-lines files")
    parser.add_argument("--out", required=True, help="folder to replace the published tables in")
    parser.add_argument("--register", action="store_true", help="also name the tables raw.*, core.*, marts.*")
    args = parser.parse_args(argv)
    if not args.landing and not (args.loans_csv and args.payments_jsonl):
        parser.error("give --landing, or both --loans-csv and --payments-jsonl")

    spark = SparkSession.builder.appName("lendflow-full-refresh").getOrCreate()
    if args.landing:
        zone = read_landing(spark, args.landing)
    else:
        zone = landing_from_files(spark, args.loans_csv, args.payments_jsonl)
    result = job.run_full_refresh(spark, zone, args.out)
    if args.register:
        job.register_layers(spark, args.out)
    for name in job.PUBLISHED_TABLES:
        print(f"{name}\t{result.row_counts[name]}")
    for stage in result.stages:
        print(f"stage {stage.step}\trows_in={stage.rows_in}\trows_out={stage.rows_out}\t{stage.duration_seconds}s")


if __name__ == "__main__":
    main()
