"""Dense ordinals in source order over many files, without a single-partition sort.

Source order is the delivery order of files (``delivered_at`` then ``file_id``;
files missing from the manifest come last, by ``file_id``) and then
``line_no`` within a file. A global ``row_number() OVER (ORDER BY ...)`` would
funnel every row through one task, and a window per file would put a huge file
in one task. Instead lines are cut into blocks of at most ``block_size``
consecutive line numbers:

1. one shuffle on ``(file_id, block)``; inside each block the landed replays of
   a line collapse and each line gets its position (bounded window partitions);
2. per-block row counts give, with a running sum per file, each block's offset
   within its file, and per-file totals (one row per file) ordered by delivery
   give each file's offset;
3. ordinal = file offset + block offset + position within the block.

Small blocks also spread the rows of a few large files over many tasks, so
expensive per-line work placed after the shuffle (such as JSON parsing) runs
in parallel even when the input arrives as a handful of files.

The result does not depend on how the input is split or partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1 << 12


def _block(line_col: str, block_size: int):
    return F.floor(F.col(line_col) / F.lit(block_size)).cast("long")


def distinct_lines(lines: DataFrame, file_col: str = "file_id", line_col: str = "line_no",
                   block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """One row per ``(file_col, line_col)``: landed replays collapse to one row.

    Copies share every column, so which copy survives does not matter. The
    output keeps a ``_block`` column and is hash-partitioned on
    ``(file_col, _block)`` so that numbering needs no further shuffle.
    """
    blocked = lines.withColumn("_block", _block(line_col, block_size)).repartition(file_col, "_block")
    copy_rank = F.row_number().over(Window.partitionBy(file_col, "_block", line_col).orderBy(line_col))
    return blocked.withColumn("_copy", copy_rank).where(F.col("_copy") == 1).drop("_copy")


def with_positions(lines: DataFrame, counted: Column, file_col: str = "file_id", line_col: str = "line_no") -> DataFrame:
    """Number the ``counted`` lines within their block, on the output of `distinct_lines`.

    Stored with the lines, these positions save `number_in_source_order` from shuffling them again.
    """
    so_far = Window.partitionBy(file_col, "_block").orderBy(line_col).rowsBetween(Window.unboundedPreceding, 0)
    return lines.withColumn("_pos", F.sum(counted.cast("int")).over(so_far))


def file_delivery_order(files: DataFrame, file_col: str = "file_id") -> DataFrame:
    """Manifest columns used to order files: ``file_col`` and ``delivered_at``."""
    return files.select(F.col("file_id").alias(file_col), "delivered_at")


def number_in_source_order(lines: DataFrame, files: DataFrame, *, out_col: str = "raw_row_number",
                           file_col: str = "file_id", line_col: str = "line_no",
                           block_size: int = DEFAULT_BLOCK_SIZE, deduplicated: bool = False) -> DataFrame:
    """Add ``out_col``: the dense 1-based position of each distinct line in source order.

    ``lines`` needs ``file_col`` and ``line_col``; rows repeating a
    ``(file, line)`` pair are treated as copies and kept once. ``files`` is the
    delivery manifest with ``file_id`` and ``delivered_at``. ``deduplicated`` lines may bring positions from `with_positions`.
    """
    if deduplicated:
        numbered_input = lines
    else:
        numbered_input = distinct_lines(lines, file_col, line_col, block_size)
    known = "_pos" in numbered_input.columns
    position = F.row_number().over(Window.partitionBy(file_col, "_block").orderBy(line_col))
    positioned = numbered_input if known else numbered_input.withColumn("_pos", position)

    block_sizes = positioned.groupBy(file_col, "_block").agg(F.count(F.lit(1)).alias("_n"))
    upto = (Window.unboundedPreceding, Window.currentRow)
    within_file = Window.partitionBy(file_col).orderBy("_block").rowsBetween(*upto)
    block_offsets = block_sizes.withColumn("_block_offset", F.sum("_n").over(within_file) - F.col("_n"))

    file_sizes = block_sizes.groupBy(file_col).agg(F.sum("_n").alias("_file_n"))
    ordered_files = file_sizes.join(file_delivery_order(files, file_col), file_col, "left")
    # One row per delivered file: a running sum over the whole manifest is cheap.
    by_delivery = Window.orderBy(F.col("delivered_at").asc_nulls_last(), F.col(file_col)).rowsBetween(*upto)
    file_offsets = ordered_files.select(file_col, (F.sum("_file_n").over(by_delivery) - F.col("_file_n")).alias("_file_offset"))

    offsets = block_offsets.join(file_offsets, file_col).select(
        file_col, "_block", (F.col("_file_offset") + F.col("_block_offset")).alias("_offset")
    )

    # One small row per block; lines with known positions then stay where they are.
    offsets = F.broadcast(offsets) if known else offsets
    return (
        positioned.join(offsets, [file_col, "_block"])
        .withColumn(out_col, (F.col("_offset") + F.col("_pos")).cast("long"))
        .drop("_block", "_pos", "_offset")
    )
