"""Classifiers and sequence encoding against brute-force NumPy versions."""

from __future__ import annotations

import os
import random
from threading import Event

import numpy as np
import pytest
from pyspark.sql import functions as F

from hookline.functions.features import FEATURE_NAMES
from hookline.operators import classifiers, knn, linear, search, trees
from hookline.plans import models, networks


def _feature_frame(spark, n=300, seed=4):
    rng = np.random.default_rng(seed)
    label = rng.integers(0, 2, size=n)
    x = rng.integers(0, 4, size=(n, len(FEATURE_NAMES))).astype(float) + label[:, None] * rng.random((n, len(FEATURE_NAMES)))
    x[:, 3] = 2.0  # a constant feature
    x[: n // 10] = x[0]  # many identical vectors
    rows = [(i + 1, int(label[i]), *map(float, x[i])) for i in range(n)]
    schema = "line_no long, label int, " + ", ".join(f"{c} double" for c in FEATURE_NAMES)
    return spark.createDataFrame(rows, schema), x, label


def test_standardizer_population_std(spark):
    df, x, _ = _feature_frame(spark)
    std = classifiers.Standardizer.fit(df)
    assert np.allclose(std.means, x.mean(axis=0)) and np.allclose(std.stds, x.std(axis=0))
    z = np.array([r.z for r in std.transform(df).orderBy("line_no").collect()])
    assert np.allclose(z[:, 3], 0.0)
    assert np.allclose(z[:, 0], (x[:, 0] - x[:, 0].mean()) / x[:, 0].std())


def test_naive_bayes_matches_numpy(spark):
    df, x, y = _feature_frame(spark)
    model = classifiers.fit_naive_bayes(df).collect()
    scored = {r.line_no: r for r in classifiers.score_naive_bayes(model, df).collect()}
    eps = 1e-9 * x.var(axis=0).max()
    logp = []
    for c in (0, 1):
        xc = x[y == c]
        mu, var = xc.mean(axis=0), xc.var(axis=0) + eps
        logp.append(np.log(len(xc) / len(x)) - 0.5 * np.log(2 * np.pi * var).sum() - ((x - mu) ** 2 / (2 * var)).sum(axis=1))
    p0 = 1 / (1 + np.exp(logp[1] - logp[0]))
    for i in range(len(x)):
        r = scored[i + 1]
        assert r.phishing_score == pytest.approx(p0[i], abs=1e-9)
        assert r.pred_label == (0 if logp[0][i] >= logp[1][i] else 1)


@pytest.mark.parametrize("metric,weights", [("euclidean", "uniform"), ("manhattan", "distance")])
def test_knn_matches_brute_force(spark, workdir, metric, weights):
    df, x, y = _feature_frame(spark, n=400)
    train = df.filter(F.col("line_no") <= 300).withColumn("z", F.array(*[F.col(c) for c in FEATURE_NAMES]))
    test = df.filter(F.col("line_no") > 300).withColumn("z", F.array(*[F.col(c) for c in FEATURE_NAMES]))
    path = os.path.join(workdir, "index")
    knn.save_index(train, path, metric=metric, pivots=6)
    k = 7
    got = {r.line_no: r for r in knn.classify(knn.load_index(spark, path), test, k=k, weights=weights).collect()}
    tx, ty, ids = x[:300], y[:300], np.arange(1, 301)
    for qi in range(300, 400):
        d = np.abs(tx - x[qi]).sum(axis=1) if metric == "manhattan" else np.sqrt(((tx - x[qi]) ** 2).sum(axis=1))
        order = np.lexsort((ids, d))[:k]
        if weights == "distance":
            dd = d[order]
            w = np.where(dd == 0, 1.0, 0.0) if (dd == 0).any() else 1.0 / dd
        else:
            w = np.ones(k)
        w0 = w[ty[order] == 0].sum()
        r = got[qi + 1]
        assert r.phishing_score == pytest.approx(w0 / w.sum())
        assert r.pred_label == (0 if w0 >= w.sum() - w0 else 1)


@pytest.mark.parametrize("metric", ["euclidean", "manhattan"])
def test_few_rows_are_measured_for_the_nearest(monkeypatch, metric):
    rng, measured, measure = np.random.default_rng(5), [], knn.pair_distances
    centres = rng.normal(size=(100, 9)) * 20
    rows, queries = ((centres[rng.integers(0, 100, n)] + rng.normal(size=(n, 9))).round(1) for n in (4000, 150))
    rows[100:140] = queries[:40] = rows[7]
    want = measure(queries[:, None], rows, metric)
    order = np.argsort(want, axis=1, kind="stable")[:, :5]
    monkeypatch.setattr(knn, "pair_distances", lambda q, r, m: measured.append(len(q)) or measure(q, r, m))
    _, found, apart = knn.nearest(queries, rows, 5, metric)
    assert (found.reshape(150, 5) == order).all() and (apart == np.take_along_axis(want, order, 1).ravel()).all()
    assert sum(measured) < want.size / 10


def test_neighbour_cells_grow_with_the_rows(spark, workdir):
    rows = [(i, i % 2, [float(i % 70), float(i // 70)]) for i in range(4900)]
    train = spark.createDataFrame(rows, "line_no long, label int, z array<double>")
    path = os.path.join(workdir, "grown_index")
    knn.save_index(train, path)
    index = knn.load_index(spark, path)
    assert index.cells.count() == 70
    queries = spark.createDataFrame([(5000, [3.0, 4.2]), (5001, [69.0, 69.0])], "line_no long, z array<double>")
    found = {(r.q, r.t) for r in knn.neighbours(index, queries, 3).collect()}
    assert found == {(5000, 283), (5000, 353), (5000, 282), (5001, 4899), (5001, 4898), (5001, 4829)}


def test_knn_hot_vector_keeps_lowest_line_numbers(spark, workdir):
    # One vector carries 150 of 200 training rows, in shuffled line-number order,
    # with labels that differ among its copies.
    rng = np.random.default_rng(7)
    dim = len(FEATURE_NAMES)
    hot = np.full(dim, 1.0)
    x = np.vstack([np.tile(hot, (150, 1)), rng.random((50, dim)) * 5 + 3])
    ids = rng.permutation(np.arange(1, 201))
    y = rng.integers(0, 2, size=200)
    rows = [(int(ids[i]), int(y[i]), [float(v) for v in x[i]]) for i in range(200)]
    train = spark.createDataFrame(rows, "line_no long, label int, z array<double>")
    queries = spark.createDataFrame([(1001, [1.0] * dim), (1002, [1.1] * dim)], "line_no long, z array<double>")
    path = os.path.join(workdir, "hot_index")
    knn.save_index(train, path, pivots=4)
    k = 9
    got = {r.line_no: r for r in knn.classify(knn.load_index(spark, path), queries, k=k).collect()}
    for qid, q in ((1001, np.full(dim, 1.0)), (1002, np.full(dim, 1.1))):
        d = np.sqrt(((x - q) ** 2).sum(axis=1))
        order = np.lexsort((ids, d))[:k]
        w0 = float((y[order] == 0).sum())
        assert got[qid].phishing_score == pytest.approx(w0 / k)


def _search_rows(spark, n=240):
    df, x, y = _feature_frame(spark, n=n)
    return df.withColumn("fold", (F.col("line_no") % 3).cast("int")), x, y, np.arange(1, n + 1) % 3


def test_naive_bayes_search_equals_fitting_every_fold(spark):
    train, _, y, fold = _search_rows(spark)
    candidates, scores = classifiers.search_naive_bayes(train, 3)
    assert len({c["var_smoothing"] for c in candidates}) == 3
    for candidate, score in zip(candidates, scores):
        f1 = []
        for held in range(3):
            model = classifiers.fit_naive_bayes(train.filter(F.col("fold") != held), **candidate).collect()
            scored = classifiers.score_naive_bayes(model, train.filter(F.col("fold") == held)).orderBy("line_no").collect()
            f1.append(search.f1_of_ones(y[fold == held], np.array([r.pred_label for r in scored])))
        assert score == pytest.approx(np.mean(f1))


def test_knn_search_equals_classifying_every_fold(spark, monkeypatch):
    monkeypatch.setattr(knn, "QUERY_STEP", 30)
    train, x, y, fold = _search_rows(spark)
    candidates, scores = knn.search(spark, search.draw_rows(train), 6)
    for p, score in zip(candidates, scores):
        f1 = []
        for held in range(3):
            fit = fold != held
            spread = np.where(x[fit].std(axis=0) > 0, x[fit].std(axis=0), 1)
            z, guess = (x - x[fit].mean(axis=0)) / spread, []
            for q in z[~fit]:
                d = np.abs(z[fit] - q).sum(axis=1) if p["metric"] == "manhattan" else np.sqrt(((z[fit] - q) ** 2).sum(axis=1))
                best = np.argsort(d, kind="stable")[: p["k"]]
                w = np.ones(len(best)) if p["weights"] == "uniform" else (d[best] == 0) if d[best][0] == 0 else 1 / d[best]
                guess.append(int(w[y[fit][best] == 0].sum() < w[y[fit][best] == 1].sum()))
            f1.append(search.f1_of_ones(y[~fit], np.array(guess)))
        assert score == pytest.approx(np.mean(f1))


def _best_split(x, g, h, leaf, ridge):
    """Highest sum of g² / h over two sides, by trying every value of every feature."""
    found = (g.sum() ** 2 / (h.sum() + ridge), None)
    for f in range(x.shape[1]):
        for cut in np.unique(x[:, f])[:-1]:
            left = x[:, f] <= cut
            if min(h[left].sum(), h[~left].sum()) >= leaf:
                gain = sum(g[s].sum() ** 2 / (h[s].sum() + ridge) for s in (left, ~left))
                if gain > found[0] + 1e-9:
                    found = gain, (f, cut)
    return found


@pytest.mark.parametrize("leaf, ridge", [(1, 0), (9, 0), (3, 1)])
def test_small_tree_takes_the_best_splits(leaf, ridge):
    rng = np.random.default_rng(leaf)
    x = rng.integers(0, 9, (150, 5)).astype(float)
    y = (x[:, 1] + x[:, 2] + rng.integers(0, 6, 150) > 9).astype(float)
    edges, h = trees.bin_edges(x), rng.integers(0, 3, 150).astype(float)
    grown, at = trees.grow(trees.to_bins(x, edges), 1, y * h, h, trees.Shape(3, 5, leaf, 2, ridge), rng)
    rows = {0: np.ones(150, bool)}
    for node in range(len(grown.feature)):
        inside = rows[node]
        assert grown.value[node] == pytest.approx((y * h)[inside].sum() / (h[inside].sum() + ridge))
        if grown.feature[node] >= 0:
            f, left = grown.feature[node], grown.left[node]
            goes_left = x[:, f] <= edges[f][grown.cut[node]]
            rows[left], rows[left + 1] = inside & goes_left, inside & ~goes_left
            want, _ = _best_split(x[inside], (y * h)[inside], h[inside], leaf, ridge)
            assert sum((y * h)[s].sum() ** 2 / (h[s].sum() + ridge) for s in (rows[left], rows[left + 1])) == pytest.approx(want)
        else:
            assert (at[0][inside] == node).all()


def test_equal_rows_grow_as_one(monkeypatch):
    rng, grown, grow = np.random.default_rng(3), [], trees.grow
    x = rng.integers(0, 3, (900, 4)).astype(float)
    y, used, edges = (x[:, 0] > x[:, 1]).astype(int), np.arange(900) % 3 > 0, trees.bin_edges(x)
    monkeypatch.setattr(trees, "grow", lambda bins, *given: grown.append(len(bins)) or grow(bins, *given))
    counted = trees.grow_counted
    monkeypatch.setattr(trees, "grow_counted", lambda bins, *given, **codes: grown.append(len(bins)) or counted(bins, *given, **codes))
    for fit, more in ((trees.fit_forest, (9,)), (trees.fit_boosted, (60, 0.3, 0.8))):
        shape = trees.Shape(6, 4, ridge=float(fit is trees.fit_boosted))
        model, guess = fit(trees.to_bins(x, edges), edges, y, used, shape, *more, rng)
        assert len(guess) == 900 and ((guess > (0.5 if fit is trees.fit_forest else 0)) == y).mean() > 0.95
        assert np.allclose(trees.leaf_sums(model, x) / (9 if fit is trees.fit_forest else 1), guess)
    assert max(grown) <= 81


def test_features_are_counted_together(monkeypatch):
    rng, counted, up_to_bins = np.random.default_rng(6), [], trees._up_to_bins
    kinds = rng.integers(0, 2, (40, 24))
    bins = np.column_stack([kinds[rng.integers(0, 40, 700)], rng.integers(0, 32, (700, 2))]).astype("u1")
    codes = trees.pack(bins)
    node, number = rng.integers(0, 3, 700), rng.integers(0, 9, 700).astype(float)
    sums = up_to_bins(codes, codes.values + node[:, None] * codes.width, number, 3)
    for f in range(26):
        for b in range(bins[:, f].max() + 1):
            assert (sums[:, codes.first[f] + b] == [number[(node == k) & (bins[:, f] <= b)].sum() for k in range(3)]).all()
    monkeypatch.setattr(trees, "_up_to_bins", lambda codes, keys, *given: counted.append(keys.size) or up_to_bins(codes, keys, *given))
    trees.grow(bins, 1, (bins[:, 0] ^ bins[:, 1]).astype(float), np.ones(700), trees.Shape(5, 26), rng)
    assert counted and max(counted) <= 700 * 4


def test_random_cuts_and_split_sizes_are_kept():
    rng = np.random.default_rng(8)
    x, y = rng.random((400, 6)), rng.integers(0, 2, 400).astype(float)
    bins = trees.to_bins(x, trees.bin_edges(x))
    grown, at = trees.grow(bins, 2, np.tile(y, 2), np.ones(800), trees.Shape(30, 2, 4, 25, random_cuts=True), rng)
    sizes = np.bincount(at[0], minlength=len(grown.feature))
    assert sizes[sizes > 0].min() >= 4 and len(np.unique(at[0])) > 5 and not set(at[0]) & set(at[1])
    none, _ = trees.grow(bins, 1, y, np.ones(400), trees.Shape(30, 2, 4, 401), rng)
    assert list(none.feature) == [-1]


@pytest.mark.parametrize("absolute", [False, True])
@pytest.mark.parametrize("loss", [linear.logistic_loss, linear.squared_hinge_loss])
def test_linear_weights_are_optimal(loss, absolute):
    rng = np.random.default_rng(4)
    x, weight = rng.normal(size=(300, 7)), rng.random(300) + 0.5
    x[:, 3] = 0.0
    y = (x[:, 0] - x[:, 1] + rng.normal(size=300) > 0.5).astype(int)
    w = linear.minimize(x, y, weight, loss, 20.0, absolute)
    slope = np.column_stack([x, np.ones(300)]).T @ (weight * loss(x @ w[:-1] + w[-1], y)[1])
    assert abs(slope[-1]) < 0.05
    for pull, at in zip(slope[:-1], w[:-1]):
        if not absolute:
            assert pull + 20 * at == pytest.approx(0, abs=0.05)
        elif at:
            assert pull + 20 * np.sign(at) == pytest.approx(0, abs=0.05)
        else:
            assert abs(pull) <= 20.05


@pytest.mark.parametrize("name", sorted(search.CLASSIFIERS))
def test_saved_models_score_like_the_fitted_ones(spark, workdir, name):
    train, x, y, _ = _search_rows(spark)
    rows = search.draw_rows(train)
    candidates, scores = search.search(spark, rows, name, 2, seed=1)
    assert candidates[0] != candidates[1] and all(0 < s <= 1 for s in scores)
    best = candidates[0] | ({"trees": 60} if name == "forest" else {})
    search.fit(spark, rows, name, best, f"{workdir}/model")
    model = search.load(spark, f"{workdir}/model")
    assert len(model) == (2 if name == "forest" else 1)
    got = search.score_rows(train, name, model).orderBy("line_no").collect()
    if name != "forest":
        _, margins = search.CLASSIFIERS[name].fit(rows, np.ones(len(y), bool), best, np.random.default_rng([42, 0]))
        assert [r.pred_label for r in got] == [int(m > 0) for m in margins]
    assert np.mean([r.pred_label == label for r, label in zip(got, y)]) > 0.7
    scores = np.array([r.phishing_score for r in got])
    assert scores[y == 0].mean() > scores[y == 1].mean()
    if "leaf" in best:
        shares = search.importances(model)
        assert len(shares) == 27 and shares.min() >= 0 and shares.sum() == pytest.approx(1)


def test_rows_to_fit_on_are_bounded(spark):
    train, x, _, _ = _search_rows(spark)
    some = search.draw_rows(train, 50)
    assert len(some.y) == 50 and {tuple(r) for r in some.x} <= {tuple(r) for r in x}


# The least accuracy on test rows that a tuned model has to reach.
FLOORS = {"logistic": 0.8, "forest": 0.85, "tree": 0.8, "boosted": 0.85, "svm": 0.8, "knn": 0.85, "naive_bayes": 0.7}


def test_tuned_models_reach_their_accuracy(spark, small_tables):
    found = {r.model: r for r in models.classifier_study(spark, small_tables).where("set = 'test'").collect()}
    assert {m for m in FLOORS if found[m].accuracy < FLOORS[m]} == set()
    assert {r.rows for r in found.values()} == {models.prepare(spark, small_tables).test.count()}
    report = models.search_report(spark, small_tables, "boosted")
    assert len(report["candidates"]) == len(report["scores"]) == 36


def test_default_neighbours_and_tuned_ones(spark, small_tables):
    tuned = models.fit_knn(spark, small_tables).collect()
    best = {name: getattr(tuned[0], name) for name in ("k", "weights", "metric")}
    again = {r.line_no: tuple(r) for r in models.knn_classify(spark, small_tables, **best).collect()}
    assert {r.line_no: tuple(r)[:3] for r in tuned} == again
    bayes = models.fit_naive_bayes(spark, small_tables).collect()
    again = models.naive_bayes_classify(spark, small_tables, bayes[0].var_smoothing).collect()
    assert {tuple(r)[:3] for r in bayes} == set(map(tuple, again))


def test_training_rows_are_scored_only_for_the_report(spark, small_tables):
    sets = [{r.set for r in models.model_scores(spark, small_tables, ["tree"], learned).select("set").distinct().collect()} for learned in (False, True)]
    assert sets == [{"test", "evaluation"}, {"train", "test", "evaluation"}]


def test_networks_train_while_features_are_prepared(spark, small_tables, monkeypatch):
    begun, prepare, train = Event(), models.prepare, networks.trained

    def late(*given):
        assert begun.wait(60)
        return prepare(*given)

    monkeypatch.setattr(models, "prepare", late)
    monkeypatch.setattr(networks, "trained", lambda *given: begun.set() or train(*given))
    assert {r.set for r in models.model_scores(spark, small_tables, ["char_cnn"]).select("set").distinct().collect()} == {"test", "evaluation"}


def test_networks_reach_their_accuracy(spark, tables):
    report = networks.char_network_study(spark, tables).collect()
    assert len(report) == 4 and min(r.accuracy for r in report if r.set == "test") >= 0.85
    assert {r.model for r in networks.training_history(spark, tables).where("best").collect()} == {"cnn", "cnn_lstm"}


@pytest.mark.parametrize("roots,columns", [(1, 2), (3, 5)])
def test_only_the_smaller_of_two_siblings_is_counted(monkeypatch, roots, columns):
    rng, counted, count = np.random.default_rng(4), [], trees._up_to_bins
    bins = rng.integers(0, 12, (3000, 5)).astype("u1")
    y = (bins[:, 0] + bins[:, 1] * bins[:, 2] + rng.integers(0, 9, 3000) > 40).astype(float)
    times = rng.integers(0, 3, roots * 3000).astype(float)
    given = bins, roots, times * np.tile(y, roots), times, trees.Shape(12, columns, 2.0, 5.0)
    monkeypatch.setattr(trees, "_up_to_bins", lambda codes, keys, *more: counted.append(len(keys)) or count(codes, keys, *more))
    plain, leaf = trees.grow(*given, np.random.default_rng(1))
    whole = sum(counted)
    counted.clear()
    grown, same = trees.grow_counted(*given, np.random.default_rng(1), codes=trees.pack(bins))
    assert all(np.array_equal(getattr(grown, name), getattr(plain, name)) for name in vars(plain)) and np.array_equal(leaf, same)
    assert sum(counted) < 0.6 * whole


def test_candidates_for_a_forest_share_their_trees(monkeypatch):
    rng, counted, count = np.random.default_rng(7), [], trees._up_to_bins
    bins = rng.integers(0, 12, (2000, 5)).astype("u1")
    y = (bins[:, 0] + bins[:, 1] * bins[:, 2] + rng.integers(0, 9, 2000) > 40).astype(int)
    kept, group = trees.equal_rows(bins, y)
    used, shapes = np.arange(2000) % 3 > 0, [trees.Shape(d, 5, leaf, split) for d, leaf, split in ((12, 1, 2), (5, 1, 9), (12, 6, 2), (12, 20, 50))]
    held, rows, edges = np.unique(group[~used]), group[used], trees.bin_edges(bins.astype(float))
    monkeypatch.setattr(trees, "_up_to_bins", lambda codes, keys, *more: counted.append(len(keys)) or count(codes, keys, *more))
    alone = [trees.fit_forest(bins, edges, y, used, shape, 1, np.random.default_rng(2))[1] for shape in shapes]
    apart = sum(counted)
    counted.clear()
    times = np.bincount(rows[np.random.default_rng(2).integers(0, len(rows), len(rows))], minlength=len(kept)).astype(float)
    votes = trees.forest_votes(bins[kept], y[kept], times, held, shapes, trees.pack(bins[kept]), rng)
    for share, got in zip(alone, votes):
        assert np.array_equal(got[np.searchsorted(held, group[~used])], share[~used])
    assert sum(counted) < 0.6 * apart


def test_forest_search_counts_every_tree_of_a_candidate(spark, monkeypatch):
    monkeypatch.setattr(search, "SEARCH_TREES", 4)
    y, fold, x = (np.arange(600) % 10 < 7).astype(int), np.arange(600) % 3, np.zeros((600, len(FEATURE_NAMES)))
    rows = search.Rows(x, y, fold, trees.bin_edges(x), trees.to_bins(x, trees.bin_edges(x)))
    # All rows look alike, so every tree says about 0.7. If one part of the trees were missing, the mean would be below 0.5.
    candidates = [{"depth": 3, "features": 0.5, "split": 2, "leaf": 1, "trees": n} for n in (6, 8, 7)]
    ones = np.mean([search.f1_of_ones(y[fold == k], np.ones(200, int)) for k in range(3)])
    assert search.score_forests(spark, rows, candidates, 1) == pytest.approx([ones] * 3)
