"""A refresh that stopped goes on after its last finished stage. The landing folder is made up for the test."""

from datetime import datetime, timezone

import pytest
from landing import write_landing

from lendflow.plans import job
from lendflow.queries.jobs import refresh_release
from lendflow.settings import fresh_run_dir
from lendflow.sources.landing import read_landing
from lendflow.sources.releases import open_release
from lendflow.sources.sinks import read_stored

CLOCK = datetime(2025, 2, 3, 4, 5, 6, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def zone(spark, tmp_path_factory):
    return read_landing(spark, write_landing(spark, str(tmp_path_factory.mktemp("landing"))))


def test_a_stopped_refresh_goes_on_and_publishes_all_tables(spark, zone):
    whole = job.run_full_refresh(spark, zone, fresh_run_dir(spark, "whole"), CLOCK)
    root, attempt = fresh_run_dir(spark, "releases"), job.begin_run(spark, fresh_run_dir(spark, "release"))
    for _ in range(2):
        job.run_next_stage(spark, zone, attempt, CLOCK)
    landed = sorted(read_stored(spark, attempt.out_dir, "raw_payments").inputFiles())

    result = refresh_release(spark, zone, root, stopped=attempt.out_dir)
    assert result.row_counts == whole.row_counts and [s.step for s in result.stages] == ["ingest", "load", "transform"]
    tables = open_release(spark, root, job.PUBLISHED_TABLES)
    assert sorted(tables["raw_payments"].inputFiles()) == landed  # not written again
    for name, table in tables.items():
        expected = read_stored(spark, whole.out_dir, name)
        assert sorted(table.collect(), key=str) == sorted(expected.collect(), key=str), name
    assert spark.read.json(f"{attempt.out_dir}/metrics/run_metrics").count() == 3


def test_a_run_from_the_start_forgets_what_was_finished(spark, zone):
    out_dir = fresh_run_dir(spark, "again")
    job.run_full_refresh(spark, zone, out_dir, CLOCK)
    assert len(job.resume_run(spark, out_dir).stages) == 3
    job.begin_run(spark, out_dir)
    assert job.resume_run(spark, out_dir).stages == []
