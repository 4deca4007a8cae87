"""Interest, roll rates and expected collections against plain loops over loans and payments made up for the tests."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest

from lendflow.plans import balances
from lendflow.plans.interest import interest_split

LOANS = (
    "loan_id string, status string, product_type string, principal_amount decimal(18,2), interest_rate decimal(8,4), "
    "term_months int, origination_date date"
)
PAYMENTS = "payment_id string, loan_id string, amount decimal(18,2), payment_timestamp_utc timestamp_ntz"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    loans = [
        (f"L{i}", "active", rng.choice(["auto", "home", None]), D(rng.randint(100, 9000)), D(rng.choice([0, 6, 12])),
         rng.choice([3, 12, 30]), date(2023, 1, 31) + timedelta(rng.randint(0, 500)))
        for i in range(40)
    ]
    loans += [(None, "active", "auto", D(100), D(1), 2, date(2024, 1, 1)), ("N1", None, "auto", None, D(1), 2, date(2024, 1, 1)),
              ("N2", None, "boat", D("0.01"), D(0), 36, date(2024, 1, 1)), ("N3", None, "auto", D(500), D(1), 2, None)]
    payments = [
        (f"P{i}", f"L{rng.randint(0, 12)}", D(rng.randint(-5000, 30000)) / 100,
         datetime(2023, 1, 1) + timedelta(days=rng.randint(0, 700), hours=rng.choice([0, 0, 9])))
        for i in range(600)
    ]
    payments += [(None, "L1", D(50), datetime(2024, 1, 1)), ("Q1", None, D(50), datetime(2024, 1, 1)),
                 ("Q2", "L1", None, datetime(2024, 1, 1)), ("Q3", "L1", D(50), None), ("Q4", "gone", D(5), datetime(2024, 1, 1))]
    return loans, payments


@pytest.fixture(scope="module")
def tables(spark, rows):
    return spark.createDataFrame(rows[0], LOANS), spark.createDataFrame(rows[1], PAYMENTS)


def test_interest_split_equals_booking_one_by_one(tables, rows):
    expected = {}
    for loan_id, _, _, principal, rate, _, origin in rows[0]:
        if not loan_id or not principal or not origin:
            continue
        left, interest, last = float(principal), 0.0, origin
        own = [p for p in rows[1] if p[1] == loan_id and p[2] is not None and p[3]]
        for payment_id, _, amount, at in sorted(own, key=lambda p: (p[3], p[0] or "")):
            while last < at.date():
                interest += max(left, 0.0) * float(rate) / 36500
                last += timedelta(1)
            settled = min(interest, float(amount)) if amount > 0 else 0.0
            interest, left = interest - settled, left - (float(amount) - settled)
            expected[payment_id, loan_id] = (settled, float(amount) - settled, interest, left)
    got = {(r[0], r[1]): tuple(r[2:]) for r in interest_split(*tables).collect()}
    assert got.keys() == expected.keys()
    assert all(got[key] == pytest.approx(values, abs=1e-6) for key, values in expected.items())


def test_roll_rates_equal_two_delinquency_reports(tables, rows):
    origin = {loan[0]: loan[6] for loan in rows[0]}
    got = balances.delinquency_roll_rates(*tables, date(2023, 11, 1), date(2024, 1, 1)).collect()
    assert {r.month for r in got} == {date(2023, 11, 1), date(2023, 12, 1), date(2024, 1, 1)}
    for month, following in ((date(2023, 11, 1), date(2023, 12, 1)), (date(2024, 1, 1), date(2024, 2, 1))):
        before, after = (
            {r.loan_id: r for r in balances.delinquency_mart(*tables, day).where("bucket <> 'unscheduled'").collect()}
            for day in (month, following)
        )
        moves, leaving = defaultdict(lambda: [0, D(0)]), defaultdict(int)
        for loan_id in before:
            if origin[loan_id] < month:
                move = moves[before[loan_id].bucket, after[loan_id].bucket]
                move[0], move[1] = move[0] + 1, move[1] + after[loan_id].past_due_amount
                leaving[before[loan_id].bucket] += 1
        assert {(r.from_bucket, r.to_bucket): (r.n_loans, r.past_due_amount, r.share) for r in got if r.month == month} == {
            key: (n, total, n / leaving[key[0]]) for key, (n, total) in moves.items()}


def test_forecast_equals_installments_settled_one_by_one(tables, rows):
    as_of, expected = date(2024, 6, 1), defaultdict(lambda: [0, D(0), D(0)])
    loans = {loan[0]: loan for loan in rows[0]}
    mart = balances.delinquency_mart(*tables, as_of).where("bucket <> 'unscheduled'").collect()
    for row in mart:
        _, _, product, _, _, term, origin = loans[row.loan_id]
        left = max(row.paid_amount, D(0))
        for k in range(1, term + 1):
            month = origin.year * 12 + origin.month - 1 + k
            settled = min(left, row.installment)
            left -= settled
            total = expected[date(month // 12, month % 12 + 1, 1), product]
            total[0], total[1], total[2] = total[0] + 1, total[1] + row.installment, total[2] + settled
    got = balances.collections_forecast(*tables, as_of).collect()
    assert {(r[0], r[1]): list(r[2:]) for r in got} == expected
    past_due = sum(r.expected_amount - r.paid_amount for r in got if r.due_month < as_of)
    assert past_due == sum(row.past_due_amount for row in mart)


def test_schedules_end_with_the_calendar(spark):
    loans = spark.createDataFrame([("L1", None, None, D(100000), D(0), 2**31 - 1, date(9999, 10, 31))], LOANS)
    got = balances.collections_forecast(loans, spark.createDataFrame([], PAYMENTS)).collect()
    assert sorted((r.due_month, r.n_installments) for r in got) == [(date(9999, 11, 1), 1), (date(9999, 12, 1), 1)]
    assert balances.collections_forecast(loans.limit(0), spark.createDataFrame([], PAYMENTS)).count() == 0
