"""Deliveries as a stream, and sinks that hold every micro-batch once.

A landing folder has a ``manifest`` (rows of file_id, feed, file_name and delivered_at, added as files arrive)
and the lines of each feed in ``loans``, ``payments`` and ``returns`` (lines of returned payments), one ``file_id=...`` folder per delivered file. A
delivery may consist of any number of Parquet files. Only the manifest is read as a stream; the lines of the
deliveries that a micro-batch announces are then read whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.sources.landing import LOAN_FIELDS

MANIFEST = "file_id bigint, feed string, file_name string, delivered_at timestamp"
LINES = {
    "loans": "line_no bigint, " + ", ".join(f"{c} string" for c in LOAN_FIELDS) + ", file_id bigint",
    "payments": "line_no bigint, line string, file_id bigint",
    "returns": "line_no bigint, line string, file_id bigint",
}


def run_to_end(spark: SparkSession, landing: str, checkpoint: str, on_batch: Callable[[DataFrame, int], None]) -> None:
    """Hand all manifest rows that no earlier run has finished to ``on_batch``, in micro-batches, then stop."""
    manifest = spark.readStream.schema(MANIFEST).option("maxFileAge", "36500d").parquet(f"{landing}/manifest")
    query = (
        manifest.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_lines(spark: SparkSession, landing: str, feed: str, file_ids: list[int]) -> DataFrame:
    """All landed lines of the given deliveries of one feed; only their folders are read."""
    if not file_ids:
        return spark.createDataFrame([], LINES[feed])
    return spark.read.schema(LINES[feed]).parquet(f"{landing}/{feed}").where(F.col("file_id").isin(file_ids))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of ``path``; a repeated batch replaces its partition."""
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id").parquet(path)


def ensure_sink(spark: SparkSession, path: str, schema: str) -> None:
    """Create an empty sink folder, so that it can be read before any batch wrote to it."""
    spark.createDataFrame([], schema + ", batch_id bigint").write.mode("append").partitionBy("batch_id").parquet(path)


def read_batches(spark: SparkSession, path: str, schema: str, which: str = "true") -> DataFrame:
    """Rows of the micro-batches that fulfil ``which``, a condition on batch_id."""
    return spark.read.schema(schema + ", batch_id bigint").parquet(path).where(which).drop("batch_id")
