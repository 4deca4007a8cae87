"""Loads and streams over deliveries that were made up here: several part files, repeats, restarts and late payments."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from lendflow.settings import fresh_run_dir
from lendflow.sources.landing import LOAN_FIELDS
from lendflow.streaming import jobs
from lendflow.streaming.deliveries import LINES, MANIFEST
from lendflow.streaming.loads import incremental_loans_load, incremental_payments_load, load_deliveries


def announce(spark, folder, file_id, feed, day):
    row = (file_id, feed, f"{feed}_{file_id}", datetime(2024, 2, day))
    spark.createDataFrame([row], MANIFEST).coalesce(1).write.mode("append").parquet(f"{folder}/manifest")


def deliver_payments(spark, folder, file_id, day, lines, parts=3):
    """One delivery in ``parts`` Parquet files, lines dealt out in turn."""
    rows = [(i + 1, line, file_id) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, LINES["payments"]).repartition(parts)
    df.write.mode("append").partitionBy("file_id").parquet(f"{folder}/payments")
    announce(spark, folder, file_id, "payments", day)


def deliver_loans(spark, folder, file_id, day, loans):
    rows = [(i + 1, *[loan.get(f) for f in LOAN_FIELDS], file_id) for i, loan in enumerate(loans)]
    df = spark.createDataFrame(rows, LINES["loans"]).repartition(2)
    df.write.mode("append").partitionBy("file_id").parquet(f"{folder}/loans")
    announce(spark, folder, file_id, "loans", day)


def pay(pid, amount, ts, loan="L1"):
    return json.dumps({"payment_id": pid, "loan_id": loan, "amount": amount, "timestamp": ts})


FILE_1 = [pay("P1", 1.0, "2024-01-10T00:00:00Z"), pay("P1", 9.0, "2024-01-10T00:00:00Z"),
          pay(None, 2.0, "2024-01-11T00:00:00Z"), '{"payment_id": "P9"', pay("P2", 3.0, "2024-01-12T00:00:00Z")]
FILE_2 = [pay("P2", 7.0, "2024-01-12T00:00:00Z"), pay(None, 5.0, "2024-01-13T00:00:00Z"),
          pay("P3", 4.0, "2024-01-01T00:00:00Z"), pay("P4", 6.0, "2024-01-20T05:00:00Z", "L2")]
LOADED = {"P1": (1, Decimal("1.00")), None: (3, Decimal("2.00")), "P2": (4, Decimal("3.00")),
          "P3": (7, Decimal("4.00")), "P4": (8, Decimal("6.00"))}


@pytest.fixture
def folder(spark):
    return fresh_run_dir(spark, "deliveries")


@pytest.fixture
def work(spark):
    return fresh_run_dir(spark, "work")


def numbered(table):
    rows = table.collect()
    assert len(rows) == len({r["payment_id"] for r in rows})
    return {r["payment_id"]: (r["raw_row_number"], r["amount"]) for r in rows}


def test_deliveries_of_several_files_load_whole_and_once(spark, folder, work):
    deliver_payments(spark, folder, 10, 1, FILE_1)
    deliver_payments(spark, folder, 11, 2, FILE_2)
    assert numbered(incremental_payments_load(spark, folder, work)) == LOADED
    announce(spark, folder, 11, "payments", 2)  # the same file again
    announce(spark, folder, 10, "payments", 3)
    assert numbered(incremental_payments_load(spark, folder, work)) == LOADED


def test_a_load_may_stop_between_deliveries(spark, folder, work):
    deliver_payments(spark, folder, 10, 1, FILE_1)
    assert set(numbered(incremental_payments_load(spark, folder, work))) == {"P1", None, "P2"}
    deliver_payments(spark, folder, 11, 2, FILE_2)
    assert numbered(incremental_payments_load(spark, folder, work)) == LOADED


def test_a_batch_that_failed_is_done_again(spark, folder, work):
    deliver_payments(spark, folder, 10, 1, FILE_1)

    def fail(loads, batch_id):
        raise ValueError("stopped on purpose")

    with pytest.raises(Exception, match="stopped on purpose"):
        load_deliveries(spark, folder, work, ["payments"], [fail])
    deliver_payments(spark, folder, 11, 2, FILE_2)
    loads = load_deliveries(spark, folder, work, ["payments"])
    assert numbered(loads.clean("payments")) == LOADED
    assert [(r.file_id, r.line_no) for r in loads.quarantine().collect()] == [(10, 4)]


def test_loans_keep_their_first_record(spark, folder, work):
    deliver_loans(spark, folder, 1, 1, [{"loan_id": "L1", "status": "Active"}, {"loan_id": "L1", "status": "closed"}])
    incremental_loans_load(spark, folder, work)
    deliver_loans(spark, folder, 2, 2, [{"loan_id": "L1", "status": "closed"}, {"loan_id": None}, {"loan_id": "L2"}])
    rows = incremental_loans_load(spark, folder, work).collect()
    assert {(r.loan_id, r.status, r.raw_row_number, r.source_file) for r in rows} == {
        ("L1", "active", 1, "loans_1"), (None, None, 4, "loans_2"), ("L2", None, 5, "loans_2")}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_late_payments_are_dropped_and_counted(spark, folder, work, zone):
    # 02:30 on 2024-03-10 doesn't exist in New York.
    deliver_payments(spark, folder, 10, 1, FILE_1)
    deliver_payments(spark, folder, 11, 2, FILE_2)
    deliver_payments(spark, folder, 12, 3, [pay("P7", 1.0, "2024-03-10T02:30:00Z")])
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = jobs.stream_hourly_counts_watermark(spark, folder, work).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Before file 11 the watermark is 2024-01-12 less seven days, so P3 of 2024-01-01 is late.
    assert {r.window_start: (r.n_payments, r.total_amount) for r in rows} == {
        None: (1, Decimal("4.00")), datetime(2024, 1, 10): (1, Decimal("1.00")), datetime(2024, 1, 11): (1, Decimal("2.00")),
        datetime(2024, 1, 12): (1, Decimal("3.00")), datetime(2024, 1, 20, 5): (1, Decimal("6.00")),
        datetime(2024, 3, 10, 2): (1, Decimal("1.00"))}


def test_matches_totals_and_counters(spark, folder):
    deliver_payments(spark, folder, 10, 1, FILE_1)
    deliver_loans(spark, folder, 20, 1, [{"loan_id": "L1"}])
    works = [fresh_run_dir(spark, "work") for _ in range(3)]
    jobs.stream_loan_match_on_arrival(spark, folder, works[0])
    jobs.stream_daily_collections(spark, folder, works[1])
    deliver_payments(spark, folder, 11, 2, FILE_2)
    deliver_loans(spark, folder, 21, 3, [{"loan_id": "L2"}, {"loan_id": "L1"}])
    matched = jobs.stream_loan_match_on_arrival(spark, folder, works[0]).collect()
    # File 10 came before loan file 20 of the same day, file 11 after it and before file 21.
    assert {r.payment_id: (r.known_on_arrival, r.known_at_end) for r in matched} == {
        "P1": (False, True), None: (False, True), "P2": (False, True), "P3": (True, True), "P4": (False, True)}
    days = jobs.stream_daily_collections(spark, folder, works[1]).collect()
    assert {(r.day.day, r.n_payments, r.total_amount, r.n_orphans) for r in days} == {
        (day, 1, Decimal(amount), 0) for day, amount in ((1, 4), (10, 1), (11, 2), (12, 3), (20, 6))}
    counters = jobs.stream_file_quality_counters(spark, folder, works[2]).collect()
    assert {(r.feed, r.file_id, r.cum_lines, r.cum_broken, r.cum_duplicates) for r in counters} == {
        ("payments", 10, 5, 1, 1), ("payments", 11, 9, 1, 3), ("loans", 20, 1, 0, 0), ("loans", 21, 3, 0, 1)}
