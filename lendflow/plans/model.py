"""The lending model wired together: landing zone -> raw -> core -> marts.

Every attribute is a lazy DataFrame plan; nothing runs until a caller writes
or collects. Plans that share a layer share its subtree, and Spark reuses the
identical shuffles within one query.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lendflow.plans import core, marts, raw
from lendflow.settings import run_clock
from lendflow.sources.landing import LandingZone, read_landing


class LendingModel:
    """All tables of one run over one landing zone, as lazy DataFrames."""

    def __init__(self, zone: LandingZone, clock: datetime | None = None):
        self.zone = zone
        self.clock = run_clock(clock)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, clock: datetime | None = None) -> LendingModel:
        return cls(read_landing(spark, folder), clock)

    @cached_property
    def raw_loans_lines(self) -> DataFrame:
        """Raw loans with each row's landed ``file_id`` and ``line_no``."""
        return raw.land_loans(self.zone, self.clock)

    @cached_property
    def raw_payments_lines(self) -> DataFrame:
        """Raw payments with each row's landed ``file_id`` and ``line_no``."""
        return raw.land_payments(self.zone, self.clock)

    @property
    def raw_loans(self) -> DataFrame:
        return self.raw_loans_lines.select(*raw.RAW_LOANS_COLUMNS)

    @property
    def raw_payments(self) -> DataFrame:
        return self.raw_payments_lines.select(*raw.RAW_PAYMENTS_COLUMNS)

    @cached_property
    def loans_clean_lines(self) -> DataFrame:
        return core.loans_clean(self.raw_loans_lines)

    @cached_property
    def payments_clean_lines(self) -> DataFrame:
        return core.payments_clean(self.raw_payments_lines)

    @cached_property
    def rejected_payment_lines(self) -> DataFrame:
        return raw.rejected_payment_lines(self.zone)

    @property
    def loans_clean(self) -> DataFrame:
        return self.loans_clean_lines.select(*core.LOANS_CLEAN_COLUMNS)

    @property
    def payments_clean(self) -> DataFrame:
        return self.payments_clean_lines.select(*core.PAYMENTS_CLEAN_COLUMNS)

    @cached_property
    def dim_loans(self) -> DataFrame:
        return marts.dim_loans(self.loans_clean)

    @cached_property
    def fact_payments(self) -> DataFrame:
        return marts.fact_payments(self.payments_clean, self.loans_clean)

    @cached_property
    def loan_payment_summary(self) -> DataFrame:
        return marts.loan_payment_summary(self.loans_clean, self.payments_clean)
