"""Profiles against pandas and NumPy, and the exactness of splits and folds."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hookline.operators import profile, splits


def _frame(spark, n=500, seed=2):
    rng = random.Random(seed)
    rows = [(i, rng.randint(0, 1), rng.choice([0, 1, 2, 5, 9]), rng.random(), 7) for i in range(n)]
    return spark.createDataFrame(rows, "line_no long, label int, a int, b double, c int"), pd.DataFrame(
        rows, columns=["line_no", "label", "a", "b", "c"]
    )


def test_describe_matches_pandas(spark):
    df, pdf = _frame(spark)
    got = {r.column: r for r in profile.describe(df, ["a", "b", "c"]).collect()}
    for c in ["a", "b", "c"]:
        d = pdf[c].describe()
        assert got[c]["count"] == d["count"] and got[c].mean == pytest.approx(d["mean"])
        assert got[c].std == pytest.approx(d["std"]) and got[c].min == d["min"] and got[c].max == d["max"]
        for q, k in (("p25", "25%"), ("p50", "50%"), ("p75", "75%")):
            assert getattr(got[c], q) == pytest.approx(d[k])


def test_histograms_match_numpy(spark):
    df, pdf = _frame(spark)
    got = profile.histograms(df, ["a", "b", "c"]).collect()
    for c in ["a", "b", "c"]:
        counts, edges = np.histogram(pdf[c].to_numpy(), bins=50)
        mine = sorted((r.bin, r["count"], r.bin_lo, r.bin_hi) for r in got if r.column == c)
        assert [m[1] for m in mine] == counts.tolist()
        assert mine[0][2] == pytest.approx(edges[0]) and mine[-1][3] == pytest.approx(edges[-1])


def test_correlations_match_pandas(spark):
    df, pdf = _frame(spark)
    got = {(r.column_a, r.column_b): r.pearson for r in profile.correlations(df, ["a", "b", "c"]).collect()}
    want = pdf[["a", "b"]].corr()
    assert got[("a", "b")] == pytest.approx(want.loc["a", "b"])
    assert got[("a", "a")] == pytest.approx(1.0) and got[("c", "a")] is None


def test_column_profile(spark):
    df, pdf = _frame(spark)
    got = {r.column: r for r in profile.column_profile(df.select("a", "b")).collect()}
    assert got["a"].distinct == pdf["a"].nunique() and got["b"].non_null == len(pdf) and got["a"].spark_type == "int"


def test_class_balance_rounds_half_up(spark):
    df = spark.createDataFrame([(0,)] * 1 + [(1,)] * 7, "label int")
    got = {r.label: (r.class_name, r.rows, r.percent) for r in profile.class_balance(df).collect()}
    assert got == {0: ("phishing", 1, 12.5), 1: ("legitimate", 7, 87.5)}


def test_url_tokens(spark):
    df = spark.createDataFrame([(0, "http://www.Login-x.com/login?a=ÉTÉ2b"), (0, "https://login.com")], "label int, url string")
    got = {(r.token, r.occurrences, r.rank) for r in profile.url_tokens(df).collect()}
    assert got == {("login", 3, 1), ("été", 1, 2)}


def test_split_counts_disjoint_and_stable(spark):
    rows = [(i, 0 if i % 3 else 1) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "line_no long, label int")
    a = {r.line_no: r.split for r in splits.stratified_split(df).collect()}
    b = {r.line_no: r.split for r in splits.stratified_split(df.repartition(7)).collect()}
    assert a == b and len(a) == 1000
    n1 = sum(1 for i, lab in rows if lab == 1)
    n0 = 1000 - n1
    assert sum(1 for i, lab in rows if lab == 1 and a[i] == "test") == int(np.floor(0.2 * n1 + 0.5))
    assert sum(1 for i, lab in rows if lab == 0 and a[i] == "test") == int(np.floor(0.2 * n0 + 0.5))
    folds = splits.stratified_folds(df).collect()
    for lab in (0, 1):
        sizes = np.bincount([r.fold for r in folds if r.label == lab], minlength=3)
        assert sizes.max() - sizes.min() <= 1


def test_split_by_url_keeps_urls_together(spark):
    rows = [(i, f"u{i % 97}", (i % 97) % 2) for i in range(1, 600)]
    df = spark.createDataFrame(rows, "line_no long, url string, label int")
    got = splits.split_by_url(df).groupBy("url").agg(F.countDistinct("split").alias("k")).collect()
    assert all(r.k == 1 for r in got) and len(got) == 97
