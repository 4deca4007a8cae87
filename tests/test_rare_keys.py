"""Few repeated and unmatched keys: whole tables are not shuffled for them, and rows are those of the general operators."""

import pytest

from lendflow.operators.dedup import dedup_first_seen, drop_repeats, repeated_keys
from lendflow.operators.references import flag_references, flag_unmatched, unmatched_keys
from lendflow.plans import job
from lendflow.settings import fresh_run_dir


@pytest.mark.parametrize("most", [0, 100])
def test_rare_keys_give_the_same_rows_without_a_shuffle(spark, monkeypatch, most):
    monkeypatch.setattr(job, "BROADCAST_ROWS", most)
    rows = [("a", 3, "x"), ("a", 1, "y"), ("b", 2, None), (None, 5, "x"), (None, 4, "z"), ("", 6, "")]
    out_dir = fresh_run_dir(spark, "rare-keys")
    df = spark.createDataFrame(rows, "key string, n long, ref string")
    parents = spark.createDataFrame([("x",), ("x",), (None,)], "ref string")

    repeated = job._stored_keys(repeated_keys(df, "key", "n"), out_dir, "repeated")
    first = drop_repeats(df, repeated, "key", "n")
    assert sorted(first.collect(), key=str) == sorted(dedup_first_seen(df, ["key"], ["n"]).collect(), key=str)
    assert {row.n for row in first.collect()} == {1, 2, 4, 6}

    unmatched = job._stored_keys(unmatched_keys(df, parents, "ref"), out_dir, "unmatched")
    flagged = flag_unmatched(df, unmatched, "ref", "known")
    assert sorted(flagged.collect(), key=str) == sorted(flag_references(df, parents, "ref", "known").collect(), key=str)
    if most:
        for result in (first, flagged):
            assert "hashpartitioning" not in result._jdf.queryExecution().executedPlan().toString()
