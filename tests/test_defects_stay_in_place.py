"""Looking for defects moves keys between tasks, not the payments and loans themselves."""

from landing import write_landing

from lendflow.queries import audit


def test_rows_are_not_shuffled_to_find_defects(spark, tmp_path, monkeypatch):
    folder = write_landing(spark, str(tmp_path))
    monkeypatch.setattr(audit, "_stored", lambda spark, name, df: df)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        for query in (audit.quarantine_bad_loans, audit.quarantine_bad_payments):
            found = query(spark, folder)
            assert found.count()
            assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
