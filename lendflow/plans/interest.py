"""Payments split into interest and principal.

Interest accrues between days only, so the payments of one day meet one amount of open interest, and running sums over the
day say what each of them settles. What has to be followed in order are a loan's days, not its payments: a loan that draws
a large share of all payments still has few days.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendflow.functions import SUM_MONEY

DAY_STATE = "loan_id string, day date, open_before double, left_before double"


def _days_before_bookings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Open interest and principal left at the start of each day, for rows sorted by loan and day."""
    loan, last, interest, left = None, 0, 0.0, 0.0
    for batch in batches:
        opened, remained = [], []
        columns = [batch[c].to_pylist() for c in ("loan_id", "day_no", "positive", "total", "principal", "rate", "origin_no")]
        for loan_id, day, positive, total, principal, rate, origin in zip(*columns):
            if loan_id != loan:
                loan, last, interest, left = loan_id, origin, 0.0, principal
            if day > last:
                interest += (day - last) * max(left, 0.0) * rate / 36500
                last = day
            opened.append(interest)
            remained.append(left)
            settled = min(interest, positive)
            interest -= settled
            left -= total - settled
        arrays = [batch["loan_id"], batch["day"], pa.array(opened, pa.float64()), pa.array(remained, pa.float64())]
        yield pa.RecordBatch.from_arrays(arrays, ["loan_id", "day", "open_before", "left_before"])


def interest_split(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Each timed payment on an interest-bearing loan: interest_paid, principal_paid and what is open and left after it.

    Simple interest accrues daily on the principal left, from origination on and never on a negative one. A payment settles
    open interest first; reversals and the rest of payments change the principal. Payments of one loan are booked by time,
    then payment_id. Loans need a positive principal, a rate that isn't negative and an origination date.
    """
    lent = loans.where("principal_amount > 0 and interest_rate >= 0 and origination_date is not null").select(
        "loan_id",
        F.col("principal_amount").cast("double").alias("principal"),
        F.col("interest_rate").cast("double").alias("rate"),
        F.unix_date("origination_date").alias("origin_no"),
    )
    booked = payments.where("loan_id is not null and amount is not null and payment_timestamp_utc is not null").select(
        "payment_id", "loan_id", "amount", "payment_timestamp_utc", F.to_date("payment_timestamp_utc").alias("day")
    )
    positive = F.greatest("amount", F.lit(0))
    daily = booked.groupBy("loan_id", "day").agg(
        F.sum(positive).cast("double").alias("positive"), F.sum("amount").cast("double").alias("total")
    )
    in_order = daily.join(lent, "loan_id").withColumn("day_no", F.unix_date("day"))
    in_order = in_order.repartition("loan_id").sortWithinPartitions("loan_id", "day")
    days = in_order.mapInArrow(_days_before_bookings, DAY_STATE)

    so_far = Window.partitionBy("loan_id", "day").orderBy("payment_timestamp_utc", F.col("payment_id").asc_nulls_first())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, 0)
    summed = booked.withColumn("positive", F.sum(positive).over(so_far).cast(SUM_MONEY)).withColumn(
        "total", F.sum("amount").over(so_far).cast(SUM_MONEY)
    )
    amount, opened = F.col("amount").cast("double"), F.col("open_before")
    before = F.greatest(opened - (F.col("positive") - positive).cast("double"), F.lit(0.0))
    after = F.greatest(opened - F.col("positive").cast("double"), F.lit(0.0))
    interest = F.least(before, positive.cast("double"))
    return summed.join(days, ["loan_id", "day"]).select(
        "payment_id",
        "loan_id",
        interest.alias("interest_paid"),
        (amount - interest).alias("principal_paid"),
        after.alias("interest_open"),
        (F.col("left_before") - (F.col("total").cast("double") - (opened - after))).alias("principal_left"),
    )
