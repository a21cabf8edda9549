"""Exact top-k search against scoring every vector."""

from __future__ import annotations

import numpy as np
import pytest

from hookline.llm import topk


@pytest.mark.parametrize("low, high", [(-3, 4), (-300, 300), (-(10**7), 10**7)])
def test_search_equals_scoring_everything(spark, low, high):
    rng = np.random.default_rng(high)
    vectors = rng.integers(low, high, (700, 12))
    vectors[300:500] = vectors[3]  # one vector many times, so scores tie
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "id long, vector array<long>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk.top_k(frame, frame.where("id % 70 = 0"), 5).collect()}
    want = {}
    for q in range(0, 700, 70):
        scores = vectors @ vectors[q]
        best = sorted((k for k in range(700) if k != q), key=lambda k: (-scores[k], k))[:5]
        want |= {(q, n + 1): (k, scores[k]) for n, k in enumerate(best)}
    assert got == want


def test_few_rows_and_unusable_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [1.0]), (6, [float("inf"), 0.0])]
    frame = spark.createDataFrame(rows, "id long, vector array<double>").where(topk.usable("vector"))
    assert sorted(r.id for r in frame.collect()) == [1, 5]
    whole = frame.selectExpr("id", "transform(vector, x -> cast(x as long)) AS vector")
    assert [tuple(r) for r in topk.top_k(whole, whole, 5).orderBy("query_id").collect()] == [(1, 1, 5, 1), (5, 1, 1, 1)]
    assert topk.top_k(whole.limit(0), whole, 5).count() == 0


def test_blocks_of_queries_do_not_pass_through_the_driver(spark):
    frame = spark.range(3000).selectExpr("id", "array(id % 7, id % 5, -id % 3) AS vector")
    found = topk.top_k(frame, frame.where("id % 50 = 0"), 5)
    assert len(found.collect()) == 300
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
