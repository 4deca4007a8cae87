"""Helpers shared by the corpus operators."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PACKAGE = Path(__file__).parents[1]
CHARS_PER_SLICE = 2_000_000


@lru_cache(maxsize=8)
def _ship_package(application_id: str) -> None:
    """Give this package to the workers of an application, which may not have it on their path.

    Spark serves the archive from the driver to each executor.
    """
    archive = f"{tempfile.mkdtemp(prefix='package-')}/{PACKAGE.name}"
    SparkSession.active().sparkContext.addPyFile(shutil.make_archive(archive, "zip", PACKAGE.parent, PACKAGE.name))


def ship_package() -> None:
    _ship_package(SparkSession.active().sparkContext.applicationId)


def worker_udf(returns: str) -> Callable:
    """An Arrow UDF whose code may import this package on the workers."""
    ship_package()
    return F.arrow_udf(returns)


def text_slices(batches: Iterator[pa.Array], chars: int = CHARS_PER_SLICE) -> Iterator[list[str]]:
    """Cut Arrow text columns into lists of strings, null text as "".

    A list holds texts of about ``chars`` characters together, so a worker's memory doesn't depend on how many
    rows Spark sends at once; one longer text makes a list of its own.
    """
    for batch in batches:
        held: list[str] = []
        size = 0
        for value in batch:
            text = value.as_py() or ""
            if held and size + len(text) > chars:
                yield held
                held, size = [], 0
            held.append(text)
            size += len(text)
        if held:
            yield held


def ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The pieces ``values[start : start + length]`` one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents, drawn evenly by hash of doc_id.

    ``labels`` has doc_id and label; null labels take no part, and of a repeated doc_id the smallest label counts.
    """
    one = labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    drawn = one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(drawn), "doc_id").select("text", "label")


def join_unique(rows: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of ``rows`` with ``known``, which has each key once, however many rows a key has.

    Keys that more than a thousandth of the rows have are fewer than a thousand, so they are joined by broadcast. ``rows``
    are counted first and should be cheap to read again.
    """
    hot = rows.groupBy(*keys).count().where(F.col("count") * 1000 > rows.count()).drop("count")
    common = F.broadcast(known.join(F.broadcast(hot), keys, "left_semi"))
    return rows.join(common, keys).unionByName(rows.join(F.broadcast(hot), keys, "left_anti").join(known, keys))


def gathered_table(values: DataFrame, log: int) -> np.ndarray:
    """An array of ``2 ** log`` small numbers from rows of slot (each once) and value (0 to 255); other slots are 0.

    The driver receives blocks of 65,536 slots, as many for any corpus.
    """
    block_log = min(log, 16)

    def pack(rows: pa.Table) -> pa.Table:
        packed = np.zeros(1 << block_log, np.uint8)
        slots = rows["slot"].to_numpy()
        packed[slots & ((1 << block_log) - 1)] = rows["value"].to_numpy()
        return pa.table({"block": [int(slots[0]) >> block_log], "packed": [packed.tobytes()]})

    rows = values.select(F.col("slot").cast("long").alias("slot"), F.col("value").cast("int").alias("value"))
    blocks = rows.groupBy(F.shiftright("slot", block_log).alias("block")).applyInArrow(pack, "block long, packed binary")
    table = np.zeros((1 << log - block_log, 1 << block_log), np.uint8)
    for row in blocks.toLocalIterator():
        table[row.block] = np.frombuffer(row.packed, np.uint8)
    return table.ravel()
