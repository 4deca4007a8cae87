"""Raw feed files into a landing zone: a headed CSV of loans and JSON lines of payments.

Each landed line keeps its file and its 1-based line position within the file
(the header excluded). Spark splits and packs files freely, so a row's
position is rebuilt from the split it was read in: rows of one split are read
in order, so ``position = rows in earlier splits of the file + position within
the split``. Per-split counts are one row per split, so only that small table
is ordered; the lines themselves are never sorted.

Each CSV file names its own columns, in any order: its first record says which
cell is which.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendflow.sources.landing import LOAN_FIELDS, LandingZone


def with_line_numbers(scan: DataFrame) -> DataFrame:
    """Add ``file_name`` and ``line_no`` (1-based within each file) to a file scan, dropping nothing else.

    Must be applied directly to a ``spark.read`` result, before any filter or
    shuffle, so that row order within each split is the file order.
    """
    tagged = scan.select(
        "*",
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    splits = tagged.groupBy("file_name", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # One small row per split, so the lines stay where they were read.
    return (
        tagged.join(F.broadcast(offsets.select("file_name", "_split", "_first", "_offset")), ["file_name", "_split"])
        .withColumn("line_no", (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long"))
        .drop("_split", "_mid", "_first", "_offset")
    )


def _csv_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Every line of CSV files with its place, its number of quotes, and ``record``: which record of the file it is in.

    A line starts a record if an even number of quotes stands before it in its file. Each split of a file counts its own
    quotes and records; the sums over earlier splits, one row per split, then tell every split how it begins.
    """
    at, place = ["file_name", "split"], Window.partitionBy("file_name", "split").orderBy("at")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
        F.regexp_count("value", F.lit('"')).alias("quotes"),
    )
    inside = F.coalesce(F.sum("quotes").over(place.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    counted = lines.withColumn("inside", inside)
    # Blank lines between records are no records. A split may begin inside a quoted cell or not, so both are counted.
    begins = {start: (F.col("inside") == start) & ~F.col("line").rlike("^\\r?$") for start in (0, 1)}
    totals = counted.groupBy(*at).agg(F.sum("quotes").alias("quotes"), *[F.count_if(begins[i]).alias(f"records_{i}") for i in (0, 1)])
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    opened = totals.withColumn("open", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    own = F.when(F.col("open") == 0, F.col("records_0")).otherwise(F.col("records_1"))
    splits = opened.withColumn("own", own).select(*at, "open", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("before"))
    placed = counted.join(splits, at)
    start = F.when(F.col("open") == 0, begins[0]).otherwise(begins[1])
    started = F.sum(start.cast("long")).over(place.rowsBetween(Window.unboundedPreceding, 0))
    outside = (F.col("inside") + F.col("open")) % 2 == 0
    placed = placed.withColumns({"record": F.col("before") + started, "start": start, "outside": outside})
    return placed.where("start or not outside").select(*at, "at", "line", "quotes", "start", "record")


#: A comma and the cell after it: quoted, with quotes inside doubled, or plain.
CELL = r',(?:"[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def read_csv_cells(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Every record of headed CSV files: ``file_name``, ``line_no`` (the header excluded), ``header`` and ``cells``.

    Files may have any size and any number of columns. Large files are read in splits, also where quoted cells hold
    line breaks; LF or CRLF ends a record. Empty cells are NULL, all other text is kept as it is.
    """
    lines = _csv_lines(spark, path)
    whole = lines.where("start and quotes % 2 = 0").select("file_name", "record", "line")
    parts = F.transform(F.array_sort(F.collect_list(F.struct("split", "at", "line"))), lambda part: part["line"])
    joined = lines.where("not start or quotes % 2 = 1").groupBy("file_name", "record").agg(F.array_join(parts, "\n").alias("line"))
    records = whole.unionByName(joined)

    def content(found: Column) -> Column:
        text = F.substr(found, F.lit(2))
        quoted = text.startswith('"') & text.endswith('"') & (F.length(text) > 1)
        inner = F.replace(F.substr(text, F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"'))
        plain = F.when(quoted, inner).otherwise(text)
        return F.when(plain != "", plain)

    record = F.concat(F.lit(","), F.regexp_replace("line", "\r$", ""))
    cells = F.transform(F.regexp_extract_all(record, F.lit(CELL), F.lit(0)), content)
    table = records.select("file_name", (F.col("record") - 1).alias("line_no"), cells.alias("cells"))
    headers = table.where("line_no = 0").select("file_name", F.col("cells").alias("header"))
    return table.where("line_no > 0").join(headers, "file_name")


def _cell(name: str) -> Column:
    place = F.array_position("header", name).cast("int")
    return F.when(place > 0, F.get("cells", place - 1)).alias(name)


def read_csv_records(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str] = LOAN_FIELDS) -> DataFrame:
    """Every record of headed CSV files as text: ``file_name``, ``line_no`` (the header excluded) and ``columns``.

    Columns that a file lacks are NULL and others are left out; see `read_csv_cells`.
    """
    return read_csv_cells(spark, path).select("file_name", "line_no", *[_cell(name) for name in columns])


def read_extra_cells(spark: SparkSession, path: str | Sequence[str], known: Sequence[str] = LOAN_FIELDS) -> DataFrame:
    """The filled cells outside the ``known`` columns of loan files, which landing leaves out.

    One row per cell: ``file_id``, ``file_row``, ``column_no`` (from 1), ``column_name``, the record's ``loan_id`` and ``value``.
    """
    cells = read_csv_cells(spark, path).select(
        _file_id(), F.col("line_no").alias("file_row"), _cell("loan_id"), "header", F.posexplode("cells").alias("place", "value")
    )
    name = F.get("header", F.col("place"))
    extra = cells.where(F.col("value").isNotNull() & (F.col("place") < F.size("header")) & ~F.coalesce(name.isin(*known), F.lit(False)))
    return extra.select(
        "file_id", "file_row", (F.col("place") + 1).alias("column_no"), F.coalesce(name, F.lit("")).alias("column_name"), "loan_id", "value"
    )


def read_text_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Every line of text files (such as JSON lines), unparsed: ``file_name``, ``line_no``, ``line``."""
    scan = spark.read.text(path).withColumnRenamed("value", "line")
    return with_line_numbers(scan).select("file_name", "line_no", "line")


def _file_id() -> Column:
    """The number in a ``file_id=`` folder of the path, else a hash of the path."""
    named = F.regexp_extract("file_name", "/file_id=([0-9]+)/", 1).try_cast("long")
    return F.coalesce(named, F.xxhash64("file_name")).alias("file_id")


def _listed(spark: SparkSession, path: str | Sequence[str], feed: str) -> DataFrame:
    """A manifest of the files below a path, from a listing: their content isn't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    named = files.select(F.col("path").alias("file_name"), F.col("modificationTime").alias("delivered_at"))
    return named.select(_file_id(), F.lit(feed).alias("feed"), "file_name", "delivered_at", F.lit(None).cast("long").alias("declared_rows"))


def landing_from_files(spark: SparkSession, loans_path: str | Sequence[str], payments_path: str | Sequence[str],
                       manifest: DataFrame | None = None) -> LandingZone:
    """A landing zone over raw feed files.

    ``manifest`` (columns of feed_files) names files that lie in ``file_id=...`` folders. Without one, a file's
    name is its path and its delivery time is its modification time.
    """
    if manifest is None:
        manifest = _listed(spark, loans_path, "loans").unionByName(_listed(spark, payments_path, "payments"))
    loans, payments = read_csv_records(spark, loans_path), read_text_lines(spark, payments_path)
    return LandingZone(
        feed_files=manifest,
        loan_records=loans.select(_file_id(), "line_no", *LOAN_FIELDS),
        payment_events=payments.select(_file_id(), "line_no", "line"),
    )
