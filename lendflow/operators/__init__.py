"""General DataFrame-to-DataFrame operators used by the lending model."""

from lendflow.operators.checks import check_accepted_values, check_not_null, check_unique, count_failures
from lendflow.operators.dedup import dedup_first_seen, flag_first_seen, rank_first_seen
from lendflow.operators.ordering import distinct_lines, number_in_source_order
from lendflow.operators.references import flag_references

__all__ = [
    "check_accepted_values",
    "check_not_null",
    "check_unique",
    "count_failures",
    "dedup_first_seen",
    "distinct_lines",
    "flag_first_seen",
    "flag_references",
    "number_in_source_order",
    "rank_first_seen",
]
