"""Column-level cleaning functions, each a native Spark expression."""

from lendflow.functions.dates import MONTH_ABBREVIATIONS, parse_date_multi
from lendflow.functions.jsontext import (
    is_json_object,
    is_strict_json,
    json_field,
    json_field_kind,
    json_field_text,
    strict_json_variant,
    with_strict_json,
)
from lendflow.functions.numbers import MONEY, RATE, SUM_MONEY, parse_money, to_decimal, to_int
from lendflow.functions.text import blank_to_null, normalize_category, strip_whitespace
from lendflow.functions.timestamps import epoch_micros_utc, month_start, to_utc_wall_clock, utc_wall_clock

__all__ = [
    "MONEY",
    "MONTH_ABBREVIATIONS",
    "RATE",
    "SUM_MONEY",
    "blank_to_null",
    "epoch_micros_utc",
    "is_json_object",
    "is_strict_json",
    "month_start",
    "normalize_category",
    "parse_date_multi",
    "parse_money",
    "strip_whitespace",
    "to_decimal",
    "to_int",
    "to_utc_wall_clock",
    "utc_wall_clock",
    "json_field",
    "json_field_kind",
    "json_field_text",
    "strict_json_variant",
    "with_strict_json",
]
