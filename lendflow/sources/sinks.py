"""Table sinks: whole-table replacement as Parquet, and small JSON reports.

Tables are written as Parquet directories (never coalesced to one file) and
replaced whole, so reruns add no rows. ``observe`` attaches a row count to the
write itself, so counting costs no second pass over the data.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def replace_table(df: DataFrame, root: str, name: str, partition_by: Sequence[str] = ()) -> int:
    """Overwrite the Parquet table ``<root>/<name>`` with ``df`` and return its row count.

    The count comes from an ``Observation`` on the write, not a second job.
    """
    obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table_path(root, name))
    return int(obs.get["rows"])


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read back a table written by ``replace_table``."""
    return spark.read.parquet(table_path(root, name))


def write_json_rows(df: DataFrame, path: str) -> None:
    """Replace the JSON-lines folder ``path`` with the rows of a small report DataFrame.

    Reports here have a handful of rows, so one output file is enough.
    """
    df.coalesce(1).write.mode("overwrite").json(path)

