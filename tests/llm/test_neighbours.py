"""Nearest neighbours by one-bit codes against measuring every vector."""

from __future__ import annotations

import numpy as np

from hookline.llm import neighbours

ROWS = "id long, vector array<double>, score string"


def all_distances(vectors, queries, k):
    out = {}
    for q in queries:
        near = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        best = sorted((i for i in range(len(vectors)) if i != q), key=lambda i: (near[i], i))[:k]
        out |= {(q, n + 1): (i, near[i]) for n, i in enumerate(best)}
    return out


def test_codes_bound_the_distance():
    rng = np.random.default_rng(3)
    vectors, queries = rng.normal(size=(4000, 40)), rng.normal(size=(50, 40))
    turn = neighbours.rotation(40, 256)
    near, least = neighbours.distances(queries, *neighbours.encode(vectors, turn), turn)
    true = ((queries[:, None] - vectors) ** 2).sum(axis=2)
    assert np.mean(least > true) < 0.01 and abs(np.mean(near - true)) < 0.5
    assert np.mean(near - least) < 0.4 * np.mean(true)


def test_neighbours_equal_measuring_everything(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 24)) + 3
    vectors[500:900] = vectors[7]  # one vector many times, so distances tie
    frame = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], ROWS)
    found = neighbours.nearest(frame, frame.where("id % 100 = 0 OR id = 7"), 10).collect()
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found}
    want = all_distances(vectors, [*range(0, 3000, 100), 7], 10)
    assert len(found) == len(got) == len(want)
    assert np.mean([got[k][0] == want[k][0] for k in want]) > 0.97
    assert all(abs(s - np.sqrt(((vectors[q] - vectors[i]) ** 2).sum())) < 1e-9 for (q, _), (i, s) in got.items())


def test_few_and_unusable_vectors(spark):
    rows = [
        (1, [1.0, 2.0], ""), (2, None, ""), (3, [None, 1.0], ""), (4, [float("nan"), 1.0], ""), (5, [1.0], ""), (6, [0.0, 0.0], ""),
        (7, [1.0, 2.0], ""), (7, [1.0, 2.0], ""), (8, [], ""),
    ]
    frame = spark.createDataFrame(rows, ROWS)
    got = sorted(tuple(r) for r in neighbours.nearest(frame, frame, 5).collect())
    assert got == [(1, 1, 7, 0.0), (1, 2, 5, 2.0), (5, 1, 1, 2.0), (5, 2, 7, 2.0), (7, 1, 1, 0.0), (7, 2, 5, 2.0)]
    assert neighbours.nearest(frame.limit(0), frame, 5).count() == 0
    assert neighbours.nearest(frame.where("id = 1"), frame.where("id = 1"), 5).count() == 0
