"""The whole corpus pipeline on a small table, and its stages on rows made up for the test."""

import os

import corpus_pipeline


def test_stages_on_the_sample_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    rows = result.collect()
    assert set(docs.columns) < set(result.columns)
    assert 0.5 * docs.count() < len(rows) < docs.count()
    assert all(r.intact and r.n_tokens == len(r.ids) for r in rows)
    assert len({r.doc_id for r in rows}) == len(rows)


def test_stages_take_odd_rows(spark, docs, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = [(1, "", None, None, None), (None, "one two three", "en", "s", 13), (2, None, "en", "s", 0), (2, None, "en", "s", 0)]
    odd = spark.createDataFrame(rows, docs("").schema)
    for _, stage in corpus_pipeline.STAGES:
        for df in (odd, odd.limit(0)):
            result = stage(spark, df, folder)
            assert set(df.columns) <= set(result.columns)
            assert result.count() <= df.count()
