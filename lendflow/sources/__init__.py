"""Sources and sinks: the landing-zone tables, raw feed files, Parquet tables and JSON reports."""

from lendflow.sources.landing import LOAN_FIELDS, PAYMENT_FIELDS, LandingZone, read_landing
from lendflow.sources.sinks import read_stored, replace_table, table_path, write_json_rows

__all__ = [
    "LOAN_FIELDS",
    "PAYMENT_FIELDS",
    "LandingZone",
    "read_landing",
    "read_stored",
    "replace_table",
    "table_path",
    "write_json_rows",
]
