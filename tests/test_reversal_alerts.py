"""Alerts on returns, with payments and returns made up here that arrive in several orders."""

import json
from datetime import datetime
from itertools import permutations

import pytest

from lendflow.settings import fresh_run_dir
from lendflow.streaming.deliveries import LINES, MANIFEST
from lendflow.streaming.reversals import alert_log, stream_reversal_alerts


def pay(payment_id, loan, amount, day):
    return json.dumps({"payment_id": payment_id, "loan_id": loan, "amount": amount, "timestamp": f"2024-01-{day:02}T00:00:00Z"})


FILES = {
    (10, "payments", 1): [pay("P1", "L1", 100, 2), pay("P2", "L1", 100, 8), "{broken", pay("R4", "L2", -7, 3)],
    (11, "payments", 2): [pay("P3", "L3", 30, 1), pay("R1", "L1", -1, 1), pay("P2", "L9", 5, 1)],
    (30, "returns", 1): [pay("R1", "L1", -100, 5), pay("R2", "L1", -100, 6), pay("R3", "L3", -30, 4), pay(None, None, -2, 4)],
}
# R1 was first seen in file 11 with another amount, so R2 takes back P1 and R1 stands alone.
STANDING = {("R4", 10), ("R1", 11), (None, 30)}


def deliver(spark, folder, key):
    file_id, feed, day = key
    rows = [(i + 1, line, file_id) for i, line in enumerate(FILES[key])]
    spark.createDataFrame(rows, LINES[feed]).coalesce(1).write.mode("append").partitionBy("file_id").parquet(f"{folder}/{feed}")
    announce(spark, folder, key)


def announce(spark, folder, key):
    file_id, feed, day = key
    row = (file_id, feed, f"{feed}_{file_id}", datetime(2024, 2, day))
    spark.createDataFrame([row], MANIFEST).coalesce(1).write.mode("append").parquet(f"{folder}/manifest")


def standing(df):
    rows = [(r.payment_id, r.file_id) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("order", list(permutations(FILES))[1::3], ids=lambda order: "-".join(str(key[0]) for key in order))
def test_order_of_arrival_changes_nothing(spark, order):
    folder, work = fresh_run_dir(spark, "deliveries"), fresh_run_dir(spark, "work")
    deliver(spark, folder, order[0])
    stream_reversal_alerts(spark, folder, work)
    for key in order[1:]:
        deliver(spark, folder, key)
    announce(spark, folder, order[0])  # the same file again
    assert standing(stream_reversal_alerts(spark, folder, work)) == STANDING


def test_later_payments_withdraw_alerts(spark):
    folder, work = fresh_run_dir(spark, "deliveries"), fresh_run_dir(spark, "work")
    returns, early, late = (30, "returns", 1), (10, "payments", 1), (11, "payments", 2)
    deliver(spark, folder, returns)
    assert standing(stream_reversal_alerts(spark, folder, work)) == {("R1", 30), ("R2", 30), ("R3", 30), (None, 30)}
    deliver(spark, folder, early)  # R1 takes back P1; R2 finds no payment left
    assert standing(stream_reversal_alerts(spark, folder, work)) == {("R2", 30), ("R3", 30), (None, 30), ("R4", 10)}
    deliver(spark, folder, late)
    stream_reversal_alerts(spark, folder, work)
    withdrawn = {r.payment_id for r in alert_log(spark, work).where("not standing").collect()}
    assert withdrawn == {"R1", "R2", "R3"}
