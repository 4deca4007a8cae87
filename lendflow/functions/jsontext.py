"""Embedded JSON: strict validity, field extraction and flattening.

A text is checked and parsed in one pass by parsing ``[text,"<end>"]`` as a
variant: the text is exactly one strict JSON value when the parse succeeds,
element 1 is the end marker and there is no element 2. That rejects trailing
text, extra closing brackets, a second top-level value and empty text, while
the parser underneath already rejects single quotes, NaN, leading zeros and
(by default) duplicate keys. The value itself is element 0.

Parsing is the expensive part, so DataFrame-level callers store the parsed
variant in a column once (``with_strict_json``) and read fields from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendflow.functions._cols import as_col

_END_MARKER = "~end-of-value~"


def strict_json_variant(c: Column | str) -> Column:
    """A variant array ``[value, end]`` when the text is exactly one strict JSON value, else NULL."""
    parsed = F.try_parse_json(F.concat(F.lit("["), as_col(c), F.lit(f',"{_END_MARKER}"]')))
    ends_right = (F.try_variant_get(parsed, "$[1]", "string") == F.lit(_END_MARKER)) & F.try_variant_get(
        parsed, "$[2]", "variant"
    ).isNull()
    return F.when(ends_right, parsed)


def with_strict_json(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the strict parse of ``text_col`` (see ``strict_json_variant``), computed once per row."""
    return df.withColumn(out_col, strict_json_variant(text_col))


def is_strict_json(c: Column | str, parsed: Column | None = None) -> Column:
    """True when the whole text (outer whitespace aside) is one strict JSON value.

    NULL text gives NULL, so a missing payload is not counted as malformed.
    Pass ``parsed`` (from ``with_strict_json``) to avoid parsing again.
    """
    col = as_col(c)
    pv = parsed if parsed is not None else strict_json_variant(col)
    return F.when(col.isNotNull(), pv.isNotNull())


def is_json_object(c: Column | str, parsed: Column | None = None) -> Column:
    """True when the text is one strict JSON object (not a scalar or array); never NULL."""
    col = as_col(c)
    pv = parsed if parsed is not None else strict_json_variant(col)
    return F.coalesce(pv.isNotNull() & col.rlike(r"^[ \t\r\n]*\{"), F.lit(False))


def json_field(parsed: Column, name: str, type_: str = "string") -> Column:
    """Top-level field ``name`` of a strictly parsed value, cast to ``type_``; NULL when absent or not castable."""
    return F.try_variant_get(parsed, f"$[0].{name}", type_)


def json_field_kind(parsed: Column, name: str) -> Column:
    """Type name of a top-level field ('STRING', 'DOUBLE', 'DECIMAL(5,2)', 'OBJECT<...>', ...), NULL when absent."""
    return F.schema_of_variant(F.variant_get(parsed, f"$[0].{name}", "variant"))


def json_field_text(parsed: Column, name: str) -> Column:
    """A top-level field re-encoded as JSON text (variant objects list keys in sorted order)."""
    return F.to_json(F.variant_get(parsed, f"$[0].{name}", "variant"))
