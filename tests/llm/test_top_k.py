"""Top-k search compared with all products, on random and on repeated vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendflow.llm import top_k


def all_products(rows, k):
    usable = [(i, v) for i, v in rows if v and None not in v]
    best = {}
    for i, v in usable:
        if i % 3 == 0:
            scores = sorted((-int(np.dot(v, w)), j) for j, w in usable if j != i and len(w) == len(v))[:k]
            best |= {(i, rank): (j, -score) for rank, (score, j) in enumerate(scores, 1)}
    return best


@pytest.mark.parametrize("kind", ["spread", "clustered", "equal"])
def test_equals_all_products(spark, monkeypatch, kind):
    monkeypatch.setattr(top_k, "CANDIDATE_BLOCK", 90)
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 40)
    monkeypatch.setattr(top_k, "LEAF", 8)
    random = np.random.default_rng(4)
    centers = random.integers(-60, 60, (5, 6))
    vectors = {
        "spread": random.integers(-9, 9, (300, 6)),
        "clustered": centers[random.integers(0, 5, 300)] + random.integers(-2, 3, (300, 6)),
        "equal": np.ones((300, 6), int),
    }[kind]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(300, None), (303, []), (306, [1, None, 1, 1, 1, 1]), (309, [4, 5]), (310, [1, 1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<int>")
    got = top_k.top_products(df, F.col("vec_id") % 3 == 0, 7).collect()
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got} == all_products(rows, 7)
    assert top_k.top_products(df.limit(0), F.lit(True), 7).count() == 0
    assert top_k.top_products(df, F.lit(False), 7).count() == 0


def test_repeated_ids_take_one_rank(spark):
    rows = [(i, [i, 1]) for i in range(12)]
    versions = [(3, [3, 1])] * 3 + [(11, [50 + i, 1]) for i in range(5)]
    df = spark.createDataFrame(rows + versions, "vec_id long, embedding array<int>")
    got = top_k.top_products(df, F.col("vec_id") == 3, 4).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in got) == [(1, 11, 163), (2, 10, 31), (3, 9, 28), (4, 8, 25)]
