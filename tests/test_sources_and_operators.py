"""File sources and general operators on small rows built here, including odd ones."""

import json
import os
import random
import tempfile

from pyspark.sql import functions as F

from lendflow.operators import (
    check_accepted_values,
    check_not_null,
    check_unique,
    dedup_first_seen,
    flag_first_seen,
    number_in_source_order,
)
from lendflow.plans import job
from lendflow.plans.model import LendingModel
from lendflow.queries import jobs
from lendflow.settings import fresh_run_dir
from lendflow.sources.files import landing_from_files, read_csv_records
from lendflow.sources.landing import LOAN_FIELDS


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_and_json_lines_keep_file_positions_across_tiny_splits(spark):
    folder = tempfile.mkdtemp(prefix="feeds-")
    expected = {}
    for n in range(3):
        rows = []
        for i in range(40):
            # Made-up loan rows; the JSON cell holds commas and doubled quotes.
            info = json.dumps({"credit_score": 600 + i, "employment": "Salaried, full time"})
            rows.append([f"L{n}{i:04d}", f"C{i}", "Personal", f"${i},000.50", "5.5", "36", "2023-01-05", "online",
                         "active", info])
        header = ",".join(LOAN_FIELDS)
        body = "\n".join(",".join('"' + c.replace('"', '""') + '"' for c in r) for r in rows)
        path = os.path.join(folder, f"loans_{n}.csv")
        _write(path, header + "\n" + body + "\n")
        expected.update({(f"file:{path}", i + 1): r for i, r in enumerate(rows)})
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        got = read_csv_records(spark, os.path.join(folder, "*.csv")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(got) == len(expected)
    for r in got:
        assert [r[c] for c in LOAN_FIELDS] == expected[(r["file_name"], r["line_no"])]


def test_landing_from_files_runs_the_model(spark):
    folder = tempfile.mkdtemp(prefix="feeds-")
    header = ",".join(LOAN_FIELDS)
    _write(os.path.join(folder, "loans.csv"), header + "\n"
           + 'L1,C1,auto,"$1,000.00",5,12,2023-01-05,online,active,"{""credit_score"": 700}"\n'
           + 'L1,C1,auto,"$9,999.00",5,12,2023-01-05,online,closed,\n'
           + 'L2,,boat,n/a,TBD,48.0,7/4/2023,BRANCH,Active,"{""credit_score"": 7"\n')
    # Made-up payment lines: one orphan, one broken line, one repeated id.
    lines = [
        {"payment_id": "P1", "loan_id": "L1", "amount": 10.5, "timestamp": "2024-01-01T10:00:00-05:00",
         "payment_method": {"type": "ACH", "details": {"last_four": "0042", "bank": "Bank"}}},
        {"payment_id": "P2", "loan_id": "X9", "amount": "3.00", "timestamp": "2024-01-02"},
        {"payment_id": "P1", "loan_id": "L1", "amount": 99, "timestamp": "2024-01-03"},
    ]
    _write(os.path.join(folder, "payments.jsonl"), "\n".join(json.dumps(x) for x in lines) + '\n{"payment_id": "P3"\n')
    zone = landing_from_files(spark, os.path.join(folder, "loans.csv"), os.path.join(folder, "payments.jsonl"))
    m = LendingModel(zone)
    loans = {r["loan_id"]: r for r in m.loans_clean.collect()}
    assert set(loans) == {"L1", "L2"} and loans["L1"]["status"] == "active"
    assert loans["L1"]["source_file"].endswith("/loans.csv")
    assert str(loans["L1"]["principal_amount"]) == "1000.00" and loans["L2"]["term_months"] == 48
    assert loans["L2"]["borrower_info_valid"] is False and loans["L2"]["customer_id"] is None
    fact = {r["payment_id"]: r for r in m.fact_payments.collect()}
    assert set(fact) == {"P1", "P2"} and fact["P2"]["loan_exists"] is False
    assert str(fact["P1"]["amount"]) == "10.50" and fact["P1"]["payment_method_last_four"] == "0042"
    assert m.rejected_payment_lines.count() == 1


def test_source_order_numbering_is_dense_and_partition_independent(spark):
    rng = random.Random(7)
    files = [(f, f"2024-01-0{1 + f % 3} 00:00:00") for f in range(6)]
    lines = [(f, ln) for f, _ in files for ln in rng.sample(range(1, 400), 60)]
    lines += [(f, ln) for f, ln in lines[:25]]  # landed replays of some lines
    lines += [(99, 5), (99, 1)]  # a file missing from the manifest sorts last
    expected_order = sorted({(f, ln) for f, ln in lines},
                            key=lambda x: (x[0] == 99, dict(files).get(x[0], ""), x[0], x[1]))
    manifest = spark.createDataFrame(files, "file_id long, delivered_at string").withColumn(
        "delivered_at", F.col("delivered_at").cast("timestamp"))
    for parts in (1, 7):
        df = spark.createDataFrame(lines, "file_id long, line_no long").repartition(parts)
        got = number_in_source_order(df, manifest, block_size=16).collect()
        by_key = {(r["file_id"], r["line_no"]): r["raw_row_number"] for r in got}
        assert len(got) == len(expected_order)
        assert [by_key[k] for k in expected_order] == list(range(1, len(expected_order) + 1))


def test_first_seen_keeps_earliest_whole_row_and_one_null_group(spark):
    rows = [("L7", 3, "late"), ("L7", 1, "first"), ("l7", 2, "other case"), (" L7", 4, "padded"),
            (None, 9, "null b"), (None, 5, "null a")]
    df = spark.createDataFrame(rows, "k string, o long, v string")
    got = {r["k"]: r["v"] for r in dedup_first_seen(df, ["k"], ["o"]).collect()}
    assert got == {"L7": "first", "l7": "other case", " L7": "padded", None: "null a"}
    flags = {(r["k"], r["o"]): r["is_first_seen"] for r in flag_first_seen(df, "k", "o").collect()}
    assert flags[("L7", 1)] and not flags[("L7", 3)] and flags[(None, 5)] and not flags[(None, 9)]


def test_checks_pass_and_fail(spark):
    df = spark.createDataFrame([("a", "auto"), ("b", None), ("b", "boat"), (None, "auto")], "id string, p string")
    assert check_not_null(df, "id").count() == 1
    assert check_not_null(df.where("id is not null"), "id").count() == 0
    assert [tuple(r) for r in check_unique(df, "id").collect()] == [("b", 2)]
    assert check_unique(df.dropDuplicates(["id"]), "id").count() == 0
    assert [tuple(r) for r in check_accepted_values(df, "p", ["auto"]).collect()] == [("boat", 1)]
    assert check_accepted_values(df, "p", ["auto", "boat"]).count() == 0


def test_multi_line_csv_cells_keep_record_positions(spark):
    folder = tempfile.mkdtemp(prefix="feeds-")
    header = ",".join(LOAN_FIELDS)
    # Made-up rows; the second record's borrower JSON spans two physical lines inside one quoted cell.
    body = (
        'L1,C1,auto,100,5,12,2023-01-01,online,active,"{""credit_score"": 700}"\n'
        'L2,C2,auto,200,5,12,2023-01-01,online,active,"{""credit_score"": 701,\n""employment"": ""x""}"\n'
        'L3,,auto,300,5,12,2023-01-01,online,active,\n'
    )
    _write(os.path.join(folder, "loans.csv"), header + "\n" + body)
    rows = {r["line_no"]: r for r in read_csv_records(spark, os.path.join(folder, "loans.csv")).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[2]["loan_id"] == "L2" and "\n" in rows[2]["borrower_info"]
    assert rows[3]["customer_id"] is None and rows[3]["borrower_info"] is None


def test_the_whole_job_runs_on_files_that_differ_in_layout(spark):
    folder = tempfile.mkdtemp(prefix="feeds-")
    for feed in ("loans", "payments"):
        os.mkdir(os.path.join(folder, feed))
    # Made-up files: other column order, an unknown column, CRLF, everything quoted, padding and line breaks in cells.
    _write(os.path.join(folder, "loans", "a.csv"), ",".join(LOAN_FIELDS) + "\nL1, C1 ,auto,100,5,12,2023-01-01,online,active,\n")
    other = ["branch_code", "status", "loan_id", "principal_amount", "borrower_info"]
    with open(os.path.join(folder, "loans", "b.csv"), "w", encoding="utf-8", newline="") as file:
        file.write(",".join(f'"{c}"' for c in other) + '\r\n"7","closed","L2","200","{""a"":\n 1}"\r\n"","","L3","",""\r\n')
    _write(os.path.join(folder, "payments", "a.jsonl"), '{"payment_id": "P1", "loan_id": "L2", "amount": 5}\nbroken\n')
    zone = landing_from_files(spark, os.path.join(folder, "loans"), os.path.join(folder, "payments"))
    out = fresh_run_dir(spark, "from-files")
    rows = {r.loan_id: r for r in jobs.loans_after_refresh(spark, zone, out).collect()}
    assert {i: (r.file_row, r.status, r.payment_count) for i, r in rows.items()} == {
        "L1": (1, "active", 0), "L2": (1, "closed", 1), "L3": (2, None, 0)}
    assert rows["L2"].borrower_info_raw == '{"a":\n 1}' and rows["L3"].borrower_info_raw is None
    assert rows["L1"].customer_id == "C1" and sorted(r.raw_row_number for r in rows.values()) == [1, 2, 3]
    counts = {name: spark.read.parquet(f"{out}/{name}").count() for name in [*job.PUBLISHED_TABLES, job.QUARANTINE_TABLE]}
    assert counts == {"raw_loans": 3, "raw_payments": 1, "core_loans_clean": 3, "core_payments_clean": 1, "dim_loans": 3,
                      "fact_payments": 1, "loan_payment_summary": 3, "quarantine_payment_lines": 1}
