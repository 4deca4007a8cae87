"""Landed text is shuffled once; later steps only move what they need. The landing folder is made up for the test."""

import re

import pytest
from landing import write_landing

from lendflow.plans import raw
from lendflow.sources.files import read_text_lines
from lendflow.sources.landing import read_landing


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_landing(spark, str(tmp_path_factory.mktemp("landing")))


def shuffled_columns(df):
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return " ".join(re.findall(r"\(\d+\) Exchange\nInput[^:]*: (.*)", plan))


def test_numbering_stored_payment_lines_shuffles_no_text(spark, folder, tmp_path):
    zone = read_landing(spark, folder)
    raw.parsed_payment_lines(zone).write.parquet(f"{tmp_path}/parsed")
    payments = raw.payments_from_parsed(spark.read.parquet(f"{tmp_path}/parsed"), zone)
    assert "_block" in shuffled_columns(payments) and "metadata" not in shuffled_columns(payments)
    assert [row.raw_row_number for row in payments.orderBy("file_id", "line_no").collect()] == list(range(1, 10))


def test_lines_of_files_are_numbered_where_they_are_read(spark, tmp_path):
    spark.range(100).selectExpr("concat('line ', id) as value").coalesce(1).write.text(f"{tmp_path}/lines")
    # As for files too large to be broadcast whole.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = read_text_lines(spark, f"{tmp_path}/lines")
        assert "_split" in shuffled_columns(lines) and "line#" not in shuffled_columns(lines)
        assert {row.line_no: row.line for row in lines.collect()} == {i + 1: f"line {i}" for i in range(100)}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
