"""ISO-8601 payment times to a UTC wall clock, independent of the session time zone.

Casting text with an offset straight to ``timestamp_ntz`` drops the offset
without applying it, and casting to ``timestamp`` depends on the session zone.
So the text is matched against a strict pattern, the zoneless part is cast to
``timestamp_ntz`` and the signed offset is subtracted in minutes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendflow.functions._cols import as_col
from lendflow.functions.text import strip_whitespace

# date, optional [T or space] hh[:mm[:ss[.fraction]]], optional Z or +hh, +hhmm, +hh:mm
ISO_TIMESTAMP = (
    r"^(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}(?::\d{2}(?::\d{2}(?:\.\d+)?)?)?)?)"
    r"(Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)?$"
)


def timestamp_parts(stripped: Column | str) -> Column:
    """Array ``[wall clock, sign, offset hours, offset minutes]`` of a stripped ISO-8601 text (one regex pass)."""
    return F.split(F.regexp_replace(as_col(stripped), ISO_TIMESTAMP, "$1|$3|$4|$5"), r"\|", -1)


def utc_from_parts(stripped: Column | str, parts: Column | str) -> Column:
    """UTC wall clock from a stripped text and its ``timestamp_parts``; NULL when the text does not match."""
    s, p = as_col(stripped), as_col(parts)
    local, sign, hours, minutes = (F.element_at(p, i) for i in (1, 2, 3, 4))
    offset_minutes = F.when(sign == F.lit(""), F.lit(0)).otherwise(
        F.when(sign == F.lit("-"), F.lit(-1)).otherwise(F.lit(1))
        * (hours.cast("int") * 60 + F.coalesce(F.when(minutes != F.lit(""), minutes.cast("int")), F.lit(0)))
    )
    wall = F.translate(local, "T", " ").try_cast("timestamp_ntz")
    valid = s.rlike(ISO_TIMESTAMP) & (F.substring(local, 1, 4) != F.lit("0000"))
    return F.when(valid, F.timestamp_add("MINUTE", -offset_minutes, wall))


def to_utc_wall_clock(c: Column | str) -> Column:
    """Shift ISO-8601 text with Z or an offset to UTC; keep zoneless values; NULL otherwise.

    One pattern match checks the text and one replacement pulls out the
    wall-clock part, the sign, the hours and the minutes of the offset.
    DataFrame-level callers can store ``strip_whitespace`` and
    ``timestamp_parts`` as columns first and call ``utc_from_parts``.
    """
    s = strip_whitespace(as_col(c))
    return utc_from_parts(s, timestamp_parts(s))


def epoch_micros_utc(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz`` read as a UTC wall clock."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), as_col(c))


def utc_wall_clock(c: Column | str) -> Column:
    """An instant (``timestamp``) as its UTC wall clock (``timestamp_ntz``), whatever the session zone."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(as_col(c)), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )


def month_start(c: Column | str) -> Column:
    """First day of the month of a ``timestamp_ntz`` or date, as a date."""
    return F.trunc(F.to_date(as_col(c)), "month")
