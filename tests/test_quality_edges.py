"""Quality figures on empty input and the summary's NULL rules, on landing rows built here."""

import json
from datetime import datetime
from decimal import Decimal

from lendflow.plans import quality
from lendflow.plans.model import LendingModel
from lendflow.sources.landing import FEED_FILES_SCHEMA, LOAN_RECORDS_SCHEMA, PAYMENT_EVENTS_SCHEMA, LandingZone


def zone(spark, loans, lines):
    files = [(1, "loans", "landing/l.csv", datetime(2024, 1, 1), None),
             (2, "payments", "landing/p.jsonl", datetime(2024, 1, 2), None)]
    return LandingZone(
        feed_files=spark.createDataFrame(files, FEED_FILES_SCHEMA),
        loan_records=spark.createDataFrame(loans, LOAN_RECORDS_SCHEMA),
        payment_events=spark.createDataFrame(lines, PAYMENT_EVENTS_SCHEMA),
    )


def test_empty_tables_give_zero_counts_and_null_maxima(spark):
    m = LendingModel(zone(spark, [], []))
    row = quality.quality_figures(m.raw_loans, m.raw_payments, m.loans_clean, m.payments_clean,
                                  m.fact_payments).collect()[0]
    assert row["latest_loan_ingested_at"] is None and row["latest_payment_timestamp_utc"] is None
    assert [row[c] for c in quality.COMPLETENESS + quality.UNIQUENESS + quality.REFERENTIAL_INTEGRITY] == [0] * 7
    assert m.loan_payment_summary.count() == 0 and m.fact_payments.count() == 0


def test_summary_counts_follow_null_rules(spark):
    loan = lambda n, lid: (1, n, lid, "C1", "auto", "1000", "5", "12", "2023-01-01", "online", "active", None)
    # Made-up payment lines: one without an amount, one without a payment id.
    lines = [
        (2, 1, json.dumps({"payment_id": "P1", "loan_id": "A", "timestamp": "2024-01-01T10:00:00Z"})),
        (2, 2, json.dumps({"loan_id": "B", "amount": 5.0, "timestamp": "2024-01-02T10:00:00Z"})),
    ]
    m = LendingModel(zone(spark, [loan(1, "A"), loan(2, "B"), loan(3, "C")], lines))
    got = {r["loan_id"]: r for r in m.loan_payment_summary.collect()}
    t_a, t_b = datetime(2024, 1, 1, 10), datetime(2024, 1, 2, 10)
    pick = ("payment_count", "total_paid_amount", "first_payment_at_utc", "last_payment_at_utc",
            "invalid_payment_amount_count")
    assert tuple(got["A"][c] for c in pick) == (1, Decimal("0.00"), t_a, t_a, 1)
    assert tuple(got["B"][c] for c in pick) == (0, Decimal("5.00"), t_b, t_b, 0)
    assert tuple(got["C"][c] for c in pick) == (0, Decimal("0.00"), None, None, 0)
