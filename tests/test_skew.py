"""A hot loan holding a third of all payments and a hot NULL payment id: results stay whole and exact."""

import json
import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from lendflow.plans import reports
from lendflow.plans.model import LendingModel
from lendflow.sources.landing import FEED_FILES_SCHEMA, LOAN_RECORDS_SCHEMA, PAYMENT_EVENTS_SCHEMA, LandingZone


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(11)
    files = [(1, "loans", "landing/loans_1.csv", datetime(2024, 1, 1), None),
             (2, "payments", "landing/p_2.jsonl", datetime(2024, 2, 1), None),
             (3, "payments", "landing/p_3.jsonl", datetime(2024, 3, 1), None)]
    loans = [(1, i + 1, f"L{i}", "C1", "auto", "1000", "5", "12", "2023-01-01", "online", "active", None)
             for i in range(50)]
    events, expected = [], defaultdict(list)
    start = datetime(2023, 1, 1)
    for n in range(9000):
        loan = "L0" if n % 3 == 0 else f"L{rng.randrange(1, 60)}"  # L50..L59 are orphans
        pid = None if n % 3 == 1 else f"P{n}"  # a third of the lines carry no payment id
        ts = start + timedelta(minutes=rng.randrange(0, 700_000))
        # Made-up payment lines.
        line = json.dumps({"payment_id": pid, "loan_id": loan, "amount": 1.25, "timestamp": ts.isoformat()})
        events.append((2 + n % 2, n // 2 + 1, line))
    zone = LandingZone(
        feed_files=spark.createDataFrame(files, FEED_FILES_SCHEMA),
        loan_records=spark.createDataFrame(loans, LOAN_RECORDS_SCHEMA),
        payment_events=spark.createDataFrame(events, PAYMENT_EVENTS_SCHEMA).repartition(6),
    )
    return LendingModel(zone), events


def test_summary_and_gaps_are_exact_with_a_hot_loan(spark, skewed):
    model, events = skewed
    conf = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        summary = {r["loan_id"]: r for r in model.loan_payment_summary.collect()}
        gaps = {r["loan_id"]: r for r in reports.payment_gaps(model.fact_payments).collect()}
        pairs = model.payments_clean.count()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    first_seen = {}
    for file_id, line_no, line in sorted(events, key=lambda e: (e[0], e[1])):
        p = json.loads(line)
        first_seen.setdefault(p["payment_id"], p)
    assert pairs == len(first_seen)
    per_loan = defaultdict(list)
    for p in first_seen.values():
        per_loan[p["loan_id"]].append(p)
    hot = summary["L0"]
    counted = [p for p in per_loan["L0"] if p["payment_id"] is not None]
    assert hot["payment_count"] == len(counted)
    assert hot["total_paid_amount"] == Decimal("1.25") * len(per_loan["L0"])
    times = sorted(datetime.fromisoformat(p["timestamp"]) for p in per_loan["L0"])
    widest = max((b - a for a, b in zip(times, times[1:])), default=None)
    assert gaps["L0"]["n_timed"] == len(times)
    assert abs(gaps["L0"]["max_gap_days"] - widest.total_seconds() / 86400) < 1e-9
    assert len(summary) == 50 and all(summary[f"L{i}"]["payment_count"] >= 0 for i in range(50))
