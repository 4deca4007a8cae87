"""Edge cases of the column cleaning functions on small rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendflow.functions import (
    blank_to_null,
    is_strict_json,
    normalize_category,
    parse_date_multi,
    parse_money,
    to_decimal,
    to_int,
    to_utc_wall_clock,
)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_money(spark):
    got = one_column(spark, ["$9,876.545", "-$5", "1e3", "1.2e4", "(5.00)", "€5", "$", "12345678901234567", "n/a", "",
                             None], parse_money)
    assert got == [Decimal("9876.55"), Decimal("-5.00"), Decimal("1000.00"), Decimal("12000.00"), None, None, None,
                   None, None, None, None]


def test_rate_and_term(spark):
    assert one_column(spark, ["6.12345", "6%", "10000", "TBD"], lambda c: to_decimal(c, "decimal(8,4)")) == [
        Decimal("6.1235"), None, None, None]
    assert one_column(spark, ["48.0", "48.5", "3000000000", "36 months", "60"], to_int) == [48, 49, None, None, 60]


def test_dates(spark):
    good = one_column(spark, ["2023-7-4", "04-JUL-2023", "04-jul-2023", "7/4/2023", " 2023-07-04 "], parse_date_multi)
    assert good == [dt.date(2023, 7, 4)] * 5
    bad = one_column(spark, ["13/01/2023", "2023-02-30", "7/4/23", "4-July-2023", "0000-01-01", "unknown",
                             "2023-07-04x", "", None], parse_date_multi)
    assert bad == [None] * 9


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamps_ignore_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = one_column(spark, [
            "2023-12-31T23:30:00-08:00", "2023-07-04T10:00:00+0530", "2023-03-12T02:30:00", "2023-07-04T10:00:00Z",
            "2024-11-01 20:40:56+05:30", "2024-12-27", "2023-07-04T10:00:00.250Z", "2023-07-04T10",
        ], to_utc_wall_clock)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [
        dt.datetime(2024, 1, 1, 7, 30), dt.datetime(2023, 7, 4, 4, 30), dt.datetime(2023, 3, 12, 2, 30),
        dt.datetime(2023, 7, 4, 10, 0), dt.datetime(2024, 11, 1, 15, 10, 56), dt.datetime(2024, 12, 27),
        dt.datetime(2023, 7, 4, 10, 0, 0, 250000), dt.datetime(2023, 7, 4, 10, 0),
    ]


def test_timestamps_rejected(spark):
    got = one_column(spark, ["2023", "10:00:00", "2023-07-04T24:00:00", "2024-11-26T03:22:23 America/Chicago",
                             "unknown", "", "2023-07-04T10:00:00+24:00", None], to_utc_wall_clock)
    assert got == [None] * 8


def test_strict_json(spark):
    got = one_column(spark, ['{"a":1', '{"a":1} x', '{"a":1}}', "{'a':1}", '{"a": NaN}', '{"a":1,"a":2}', "",
                             '[1] 2', '{"a":1}, {"b":2}', '5', '[1]', 'null', '{}', ' {"a": [1, 2]} ', None],
                     is_strict_json)
    assert got == [False] * 9 + [True] * 5 + [None]


def test_categories_and_ids(spark):
    assert one_column(spark, [" PERSONAL ", "auto ", "   ", None, "Personal Loan"], normalize_category) == [
        "personal", "auto", "", None, "personal loan"]
    assert one_column(spark, [" C001 ", "   ", "", None, "c002"], blank_to_null) == ["C001", None, None, None, "c002"]
