"""Preparation of the 27 URL features for classifiers, and Gaussian naive Bayes.

Naive Bayes needs no fit of its own per candidate: counts, means and variances of every
fold and label are gathered in one pass, and any set of folds is their sum.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from hookline.functions.features import FEATURE_NAMES
from hookline.operators.search import CANDIDATES, FOLDS, draw_candidates, log_uniform

LABEL_D = "label_d"
FEATURES = "features"


# ---------------------------------------------------------------------------
# Preparation


def assemble(df: DataFrame, columns: list[str] | None = None, out: str = FEATURES) -> DataFrame:
    """Feature vector and a double label, the input MLlib estimators expect."""
    cols = columns or FEATURE_NAMES
    va = VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="keep")
    res = va.transform(df)
    if "label" in df.columns:
        res = res.withColumn(LABEL_D, F.col("label").cast("double"))
    return res


@dataclass
class Standardizer:
    """Per-feature mean and population standard deviation, fitted on training rows."""

    columns: list[str]
    means: list[float]
    stds: list[float]

    @staticmethod
    def fit(df: DataFrame, columns: list[str] | None = None) -> "Standardizer":
        cols = columns or FEATURE_NAMES
        aggs = []
        for c in cols:
            aggs += [F.avg(F.col(c).cast("double")), F.stddev_pop(F.col(c).cast("double"))]
        row = df.agg(*aggs).collect()[0]
        means = [float(row[2 * i] or 0.0) for i in range(len(cols))]
        stds = [float(row[2 * i + 1] or 0.0) for i in range(len(cols))]
        return Standardizer(cols, means, stds)

    def z_column(self) -> F.Column:
        parts = []
        for c, m, s in zip(self.columns, self.means, self.stds):
            x = F.col(c).cast("double") - F.lit(m)
            parts.append(x / F.lit(s) if s > 0 else x)
        return F.array(*parts)

    def transform(self, df: DataFrame, out: str = "z") -> DataFrame:
        return df.withColumn(out, self.z_column())

    def to_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(
            [(c, m, s) for c, m, s in zip(self.columns, self.means, self.stds)], "feature string, mean double, std double"
        )

    def save(self, spark, path: str) -> None:
        self.to_frame(spark).coalesce(1).write.mode("errorifexists").parquet(path)

    @staticmethod
    def load(spark, path: str, columns: list[str] | None = None) -> "Standardizer":
        rows = {r["feature"]: r for r in spark.read.parquet(path).collect()}
        cols = columns or FEATURE_NAMES
        return Standardizer(cols, [rows[c]["mean"] for c in cols], [rows[c]["std"] for c in cols])


def balance_weights(train: DataFrame) -> DataFrame:
    """Per label: rows and the balanced weight n / (2 n_class)."""
    per = train.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return per.select(F.col("label").cast("int"), F.col("rows").cast("long"), (total / (2.0 * F.col("rows"))).alias("weight"))


# ---------------------------------------------------------------------------
# Gaussian naive Bayes


def fit_naive_bayes(train: DataFrame, columns: list[str] | None = None, var_smoothing: float = 1e-9) -> DataFrame:
    """Per label: prior, and per feature the mean and population variance plus eps.

    eps is ``var_smoothing`` times the largest population variance of any feature
    over all training rows. The model is a two-row table.
    """
    cols = columns or FEATURE_NAMES
    overall = train.agg(
        F.count(F.lit(1)).alias("n"),
        F.greatest(*[F.var_pop(F.col(c).cast("double")) for c in cols]).alias("max_var"),
    ).collect()[0]
    n, eps = int(overall["n"]), float(overall["max_var"] or 0.0) * var_smoothing
    per = train.groupBy("label").agg(
        (F.count(F.lit(1)) / F.lit(float(max(n, 1)))).alias("prior"),
        F.array(*[F.avg(F.col(c).cast("double")) for c in cols]).alias("mean"),
        F.array(*[F.var_pop(F.col(c).cast("double")) for c in cols]).alias("var0"),
    )
    return per.select(
        F.col("label").cast("int"), "prior", "mean",
        F.transform("var0", lambda v: v + F.lit(eps)).alias("var"),
    )


SMOOTHING = {"var_smoothing": log_uniform(1e-11, 1e-7)}


def fold_moments(train: DataFrame, columns: list[str] | None = None) -> list[Row]:
    """Per fold and label the rows ``n``, and each feature's ``mean`` and population variance ``var``."""
    x = [F.col(c).cast("double") for c in columns or FEATURE_NAMES]
    return train.groupBy("fold", "label").agg(
        F.count("*").alias("n"), F.array(*map(F.avg, x)).alias("mean"), F.array(*map(F.var_pop, x)).alias("var")
    ).collect()


def merge_moments(parts: list[Row]) -> tuple[int, np.ndarray, np.ndarray]:
    """Rows, means and population variances of several groups together."""
    n = np.array([p["n"] for p in parts], float)[:, None]
    means, spreads = np.array([p["mean"] for p in parts]), np.array([p["var"] for p in parts])
    mean = (n * means).sum(axis=0) / n.sum()
    return int(n.sum()), mean, (n * (spreads + (means - mean) ** 2)).sum(axis=0) / n.sum()


def search_naive_bayes(train: DataFrame, n_iter: int = CANDIDATES, seed: int = 42) -> tuple[list[dict], list[float]]:
    """Candidates of a seeded search over the smoothing, and their mean F1 of label 1 over the folds.

    Reads ``train`` twice: once for the moments, once to score all candidates.
    """
    candidates = draw_candidates(SMOOTHING, n_iter, seed)
    moments = fold_moments(train)
    models = {}
    for fold in range(FOLDS):
        fitted = [m for m in moments if m["fold"] != fold]
        if len({m["label"] for m in fitted}) == 2:
            n, _, spread = merge_moments(fitted)
            models[fold] = [(m[0] / n, *m[1:]) for m in (merge_moments([p for p in fitted if p["label"] == label]) for label in (0, 1))], spread.max()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for fold, rows in batch.groupby("fold"):
                if fold not in models:
                    continue
                classes, most = models[fold]
                x, y = rows[FEATURE_NAMES].to_numpy(float), rows["label"].to_numpy()
                for k, candidate in enumerate(candidates):
                    likely = []
                    for prior, mean, spread in classes:
                        wide = spread + candidate["var_smoothing"] * most
                        likely.append(math.log(prior) - 0.5 * (np.log(2 * np.pi * wide).sum() + ((x - mean) ** 2 / wide).sum(axis=1)))
                    guess = likely[1] > likely[0]
                    yield pd.DataFrame({"fold": [fold], "candidate": [k], "hits": [int((guess & (y == 1)).sum())], "ones": [int(guess.sum() + y.sum())]})

    counted = train.select("fold", "label", *FEATURE_NAMES).mapInPandas(count, "fold int, candidate int, hits long, ones long")
    per_fold = counted.groupBy("fold", "candidate").agg((2 * F.sum("hits") / F.greatest(F.sum("ones"), F.lit(1))).alias("f1"))
    scores = {r["candidate"]: r["f1"] for r in per_fold.groupBy("candidate").agg((F.sum("f1") / FOLDS).alias("f1")).collect()}
    return candidates, [scores.get(k, 0.0) for k in range(n_iter)]


def score_naive_bayes(model_rows: list, df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Posterior of label 0 under independent normal densities, as native expressions."""
    cols = columns or FEATURE_NAMES
    by_label = {int(r["label"]): r for r in model_rows}

    def loglik(label: int) -> F.Column:
        r = by_label.get(label)
        if r is None or r["prior"] <= 0:
            return F.lit(float("-inf"))
        total = F.lit(math.log(r["prior"]))
        for i, c in enumerate(cols):
            m, v = float(r["mean"][i]), float(r["var"][i])
            x = F.col(c).cast("double")
            total = total + F.lit(-0.5 * math.log(2 * math.pi * v)) - (x - F.lit(m)) * (x - F.lit(m)) / F.lit(2 * v)
        return total

    out = df.withColumn("__l0", loglik(0)).withColumn("__l1", loglik(1))
    diff = F.col("__l1") - F.col("__l0")
    p0 = F.when(diff > 0, F.exp(-diff) / (F.lit(1.0) + F.exp(-diff))).otherwise(F.lit(1.0) / (F.lit(1.0) + F.exp(diff)))
    return out.withColumn("phishing_score", p0).withColumn(
        "pred_label", F.when(F.col("__l0") >= F.col("__l1"), F.lit(0)).otherwise(F.lit(1)).cast("int")
    ).drop("__l0", "__l1")
