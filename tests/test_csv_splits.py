"""Wide CSV files with line breaks in their cells, read in splits and compared with Python's csv module."""

import csv
import io
import random

import pytest

from lendflow.sources.files import read_csv_records, read_extra_cells


def write_files(folder, seed):
    """Files made up for the test: 75 columns in any order, cells with breaks, commas and quotes; returns their records."""
    pick, texts = random.Random(seed), ["", "", "a", " b ", "é,😀", 'say ""', '"', "two\nlines", "\n\n", "x\r\ny", '","\n"', "1,2\n,3"]
    expected = {}
    for file_id in range(4):
        names = ["loan_id", "status", *(f"extra_{i}" for i in range(73))]
        pick.shuffle(names)
        rows = [[pick.choice(texts) for _ in names] for _ in range(pick.randrange(1, 40))]
        for row in rows:
            row[names.index("loan_id")] = pick.choice(["L1", "L 2", "L\n3", "", "L4,"])
        text = io.StringIO(newline="")
        end = pick.choice(["\n", "\r\n"])
        writer = csv.writer(text, quoting=pick.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]), lineterminator=end)
        writer.writerows([names, *rows])
        (folder / f"file_id={file_id}").mkdir()
        content = text.getvalue() + pick.choice(["", end, end * 3])
        (folder / f"file_id={file_id}" / "loans.csv").write_bytes(content.encode())
        expected[file_id] = names, rows
    return expected


@pytest.fixture(params=["64", "1000", "128m"])
def split_bytes(spark, request):
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for name, value in zip(before, (request.param, "1")):
        spark.conf.set(name, value)
    yield request.param
    for name, value in before.items():
        spark.conf.set(name, value)


def test_splits_change_nothing(spark, tmp_path, split_bytes):
    expected = write_files(tmp_path, 5)
    got = read_csv_records(spark, str(tmp_path), ["status", "extra_72", "loan_id", "absent"]).collect()
    found = {(int(row.file_name.split("file_id=")[1][0]), row.line_no): tuple(row)[2:] for row in got}
    wanted = {}
    for file_id, (names, rows) in expected.items():
        for at, row in enumerate(rows, 1):
            cells = dict(zip(names, row))
            wanted[file_id, at] = (cells["status"] or None, cells["extra_72"] or None, cells["loan_id"] or None, None)
    assert len(got) == len(wanted) and found == wanted


def test_extra_cells_keep_all_that_landing_drops(spark, tmp_path, split_bytes):
    expected = write_files(tmp_path, 6)
    wanted = {
        (file_id, at, column, name, row[names.index("loan_id")] or None, value)
        for file_id, (names, rows) in expected.items()
        for at, row in enumerate(rows, 1)
        for column, (name, value) in enumerate(zip(names, row), 1)
        if value and name not in ("loan_id", "status")
    }
    got = read_extra_cells(spark, str(tmp_path)).collect()
    assert len(got) == len(wanted) and {tuple(row) for row in got} == wanted


def test_cells_beyond_the_header_and_repeated_names(spark, tmp_path):
    (tmp_path / "file_id=7").mkdir()
    (tmp_path / "file_id=7" / "a.csv").write_text('note,loan_id,note,\nx,L1,y,z,beyond\n,,"",\n')
    (tmp_path / "file_id=8").mkdir()
    (tmp_path / "file_id=8" / "b.csv").write_text('other\nunclosed "\n"cut\nshort')
    got = {tuple(row) for row in read_extra_cells(spark, str(tmp_path)).collect()}
    assert {(7, 1, 1, "note", "L1", "x"), (7, 1, 3, "note", "L1", "y"), (7, 1, 4, "", "L1", "z")} == {row for row in got if row[0] == 7}
