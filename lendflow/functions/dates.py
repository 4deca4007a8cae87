"""Mixed-format date parsing with native expressions.

Accepted shapes, tried in order after stripping outer whitespace:

* year-month-day, numeric, parts may be unpadded (``2023-4-7``)
* day-Mon-year with a three-letter English month in any case (``07-APR-2023``)
* month/day/year (``4/7/2023``)

The year must have four digits between 0001 and 9999 and the day must exist in
its month; anything else (two-digit years, full month names, trailing text) is
NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendflow.functions._cols import as_col
from lendflow.functions.text import strip_whitespace

# English three-letter month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

_YMD = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
_D_MON_Y = r"^(\d{1,2})-([A-Za-z]{3})-(\d{4})$"
_M_D_Y = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"


def _make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from text parts; NULL for year 0000 or a day the month lacks."""
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(year != F.lit("0000"), iso.try_cast("date"))


def parse_date_multi(c: Column | str, stripped: bool = False) -> Column:
    """Parse a mixed-format date text; the first matching shape wins.

    Pass ``stripped=True`` when ``c`` already had its outer whitespace removed.
    """
    s = as_col(c) if stripped else strip_whitespace(as_col(c))
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    month_num = F.array_position(months, F.lower(F.regexp_extract(s, _D_MON_Y, 2))).cast("string")
    ymd = F.when(
        s.rlike(_YMD),
        _make_date(F.regexp_extract(s, _YMD, 1), F.regexp_extract(s, _YMD, 2), F.regexp_extract(s, _YMD, 3)),
    )
    dmy = F.when(
        s.rlike(_D_MON_Y) & (month_num != F.lit("0")),
        _make_date(F.regexp_extract(s, _D_MON_Y, 3), month_num, F.regexp_extract(s, _D_MON_Y, 1)),
    )
    mdy = F.when(
        s.rlike(_M_D_Y),
        _make_date(F.regexp_extract(s, _M_D_Y, 3), F.regexp_extract(s, _M_D_Y, 1), F.regexp_extract(s, _M_D_Y, 2)),
    )
    return F.coalesce(ymd, dmy, mdy)
