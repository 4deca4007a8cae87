"""Tables after a file was withdrawn equal those of a refresh that never saw it, on the made-up landing folder."""

import pytest
from landing import write_landing

from lendflow.plans import job
from lendflow.queries.jobs import refresh_release, withdraw
from lendflow.queries.tables import published
from lendflow.settings import fresh_run_dir
from lendflow.sources.landing import LandingZone, read_landing
from lendflow.sources.releases import open_release


@pytest.fixture(scope="module")
def folder(spark):
    return write_landing(spark, fresh_run_dir(spark, "landing"))


def same(left, right):
    columns = [c for c in left.columns if c not in ("ingested_at", "raw_row_number")]
    left, right = left.select(*columns), right.select(*columns)
    assert left.exceptAll(right).count() == right.exceptAll(left).count() == 0


@pytest.mark.parametrize("file_id", [1, 3, 77])
def test_withdrawn_file_leaves_no_trace(spark, folder, file_id):
    root, zone = fresh_run_dir(spark, "releases"), read_landing(spark, folder)
    changed = withdraw(spark, root, published(spark, folder).out_dir, file_id)
    corrected = open_release(spark, root, job.PUBLISHED_TABLES)

    others = LandingZone(*[df.where(f"file_id <> {file_id}") for df in (zone.feed_files, zone.loan_records, zone.payment_events)])
    never = fresh_run_dir(spark, "never")
    job.run_full_refresh(spark, others, never)
    for name, table in corrected.items():
        same(table, spark.read.parquet(f"{never}/{name}"))

    if file_id == 1:  # also after the next refresh
        refresh_release(spark, zone, root)
        later = open_release(spark, root, ["raw_loans"])["raw_loans"]
        assert {row.file_id for row in later.select("file_id").distinct().collect()} == {2}
    rows = {(r[0], r[1], r[2], str(r[3]), str(r[4])) for r in changed.collect()}
    assert rows == {
        1: {("L1", 2, 2, "150.50", "150.50"), ("L2", 2, None, "570.00", "None"), (None, 0, None, "0.00", "None")},
        3: {("L1", 2, 1, "150.50", "51.00"), ("L2", 2, 0, "570.00", "0.00")},
        77: set(),
    }[file_id]
