"""Text cleaning expressions: trimming, blank-to-NULL and category normalization.

Every function here returns a native Spark ``Column`` so that cleaning stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendflow.functions._cols import as_col

# Leading and trailing whitespace of any Unicode kind (tabs, no-break spaces...).
_OUTER_WHITESPACE = r"(?U)^\s+|\s+$"
# Leading and trailing space separators (space, no-break space, em space...), but not tabs or newlines.
_OUTER_SPACES = r"^\p{Zs}+|\p{Zs}+$"


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; inner whitespace is kept."""
    return F.regexp_replace(as_col(c), _OUTER_WHITESPACE, "")


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters, including no-break and other Unicode spaces."""
    return F.regexp_replace(as_col(c), _OUTER_SPACES, "")


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces and turn an empty result into NULL (used for identifiers)."""
    trimmed = trim_spaces(c)
    return F.when(trimmed != F.lit(""), trimmed)


def normalize_category(c: Column | str, trim: bool = True) -> Column:
    """Lowercase a category, trimming spaces first unless ``trim`` is False.

    A value made only of spaces becomes ``''`` (not NULL); NULL stays NULL.
    """
    col = as_col(c)
    return F.lower(trim_spaces(col) if trim else col)
