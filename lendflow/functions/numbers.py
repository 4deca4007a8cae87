"""Tolerant numeric parsing: text that is not a number becomes NULL, never an error.

Spark runs with ANSI casts, so a plain ``cast`` raises on bad text; ``try_cast``
returns NULL instead. Casts to decimal round half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendflow.functions._cols import as_col

MONEY = "decimal(18,2)"
RATE = "decimal(8,4)"
SUM_MONEY = "decimal(38,2)"


def to_decimal(c: Column | str, type_: str = MONEY) -> Column:
    """Text or number to a decimal, rounded half up; NULL when not a number or out of range."""
    return as_col(c).try_cast(type_)


def to_int(c: Column | str) -> Column:
    """A numeric text rounded half up to an int ('48.0' -> 48, '48.5' -> 49); NULL otherwise.

    Going through decimal(38,0) is what gives the rounding; a direct cast to int
    would reject '48.0'.
    """
    return as_col(c).try_cast("decimal(38,0)").try_cast("int")


def parse_money(c: Column | str, type_: str = MONEY) -> Column:
    """Drop every '$' and ',' and read the rest as a decimal (plain or exponent form).

    '$9,876.545' -> 9876.55, '-$5' -> -5.00; '(5.00)', '€5', 'n/a' and '' -> NULL.
    """
    return F.translate(as_col(c), "$,", "").try_cast(type_)
