"""A landing folder made up for the tests: six loan records, eleven payment lines and three lines of returned payments."""

import json
from datetime import datetime

from lendflow.sources.landing import FEED_FILES_SCHEMA, LOAN_FIELDS, LOAN_RECORDS_SCHEMA, PAYMENT_EVENTS_SCHEMA

FILES = [
    (1, "loans", "loans_1.csv", datetime(2024, 1, 5), 4),
    (2, "loans", "loans_2.csv", datetime(2024, 2, 5), 3),
    (3, "payments", "payments_1.jsonl", datetime(2024, 1, 20), 7),
    (4, "payments", "payments_2.jsonl", datetime(2024, 2, 20), None),
]
BORROWER = '{"credit_score": "700", "employment": "Self", "annual_income": 50000.5, "years_employed": 3}'
LOANS = [
    (1, 1, "L1", "C1 ", " Auto", "$1,200.00", "12", "12", "2023-12-15", "online", "Active", BORROWER),
    (1, 2, "L2", "C1", "personal", "500", "0", "10", "07-Jan-2024", "branch", "closed", "{}"),
    (1, 3, "L1", "C1", "auto", "1200", "12", "12", "2023-12-15", "online", "active", None),
    (1, 4, None, "  ", "boat", "n/a", "TBD", None, "unknown", None, None, "{bad"),
    (2, 1, "L3", "C2", "mortgage", "1000", "6", "24", "2024-03-01", "phone", "pending", "[]"),
    (2, 2, "L1", "C1", "auto", "1200", "12", "12", "2023-12-15", "online", "CLOSED", None),
]


def pay(pid, loan, amount, time, **more):
    return json.dumps({"payment_id": pid, "loan_id": loan, "amount": amount, "timestamp": time} | more)


PAYMENTS = [
    (3, 1, pay("P1", "L1", 100.0, "2024-01-10T10:00:00Z", metadata={"source": "Web"})),
    (3, 2, pay("P2", "L1", "50.5", "2024-01-12T12:00:00+02:00")),
    (3, 3, pay("P1", "L1", 999, "2024-01-10T10:00:00Z")),
    (3, 4, '{"payment_id": "PX"'),
    (3, 5, pay("P3", "l1", 20, "2024-01-31T23:30:00", metadata={"source": "web"})),
    (3, 6, pay("P4", "L2", -30, "2024-01-15T00:00:00Z")),
    (3, 7, "\t" + pay("P5", "L2", 600, "2024-01-16")),
    (4, 1, '{"payment_id": 12.50, "loan_id": "L3", "amount": 0, "timestamp": null}'),
    (4, 2, pay("P6", None, None, "2024-02-01T00:00:00Z", extra=1)),
    (4, 3, pay("P2", "L1", 51, "2024-01-12T12:00:00+02:00")),
    (4, 3, pay("P2", "L1", 51, "2024-01-12T12:00:00+02:00")),
]
RETURNS = [
    (9, 1, pay("R1", "L1", -100, "2024-01-11T00:00:00Z")),
    (9, 2, pay("R2", "L1", -100, "2024-01-12T00:00:00Z")),
    (9, 3, pay("P4", "L2", -31, "2024-01-15T00:00:00Z")),
]


def write_landing(spark, folder):
    tables = {
        "feed_files": (FILES, FEED_FILES_SCHEMA),
        "loan_records": (LOANS, LOAN_RECORDS_SCHEMA),
        "payment_events": (PAYMENTS, PAYMENT_EVENTS_SCHEMA),
        "payment_returns": (RETURNS, PAYMENT_EVENTS_SCHEMA),
        "file_sizes": ([(1, 12), (2, 9), (3, None), (4, 10), (8, 5)], "file_id bigint, declared_bytes bigint"),
        "loan_csv_files": ([(1, "id\nné\n"), (2, "123456789")], "file_id bigint, content string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    assert len(LOAN_FIELDS) + 2 == len(LOANS[0])
    return folder
