"""Jobs that split the feature table, tune and refit classifiers, save them and score.

Every classifier is tuned by a random search of 36 candidates over three folds, refitted
with the best of them and saved to a model store; scoring always loads models back from
that store. ``knn_classify`` and ``naive_bayes_classify`` fit with default parameters
instead.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.functions.features import FEATURE_NAMES
from hookline.operators import classifiers as clf
from hookline.operators import knn, metrics, search, splits
from hookline.plans import networks
from hookline.plans.profiling import feature_rows
from hookline.session import scratch_path
from hookline.sources.tables import tables_mark

SEED = 42
CLASSICAL_MODELS = ["logistic", "forest", "tree", "boosted", "svm", "knn", "naive_bayes"]
ALL_MODELS = [*CLASSICAL_MODELS, *networks.NETWORK_MODELS]
MODELS_AT_ONCE = 4
DEFAULT_K, DEFAULT_METRIC, DEFAULT_VOTES = 5, "euclidean", "uniform"


@dataclass
class Prepared:
    """Feature rows by set, each with its standardized features ``z``; training rows have a ``fold``."""

    train: DataFrame
    test: DataFrame
    evaluation: DataFrame
    standardizer: clf.Standardizer


_PREPARED: dict[tuple[str, str], Prepared] = {}
# What a session has stored, by application, state of the tables and name; complete folders only.
_SAVED: dict[tuple[str, str, str], str] = {}


def prepare(spark: SparkSession, tables: str) -> Prepared:
    """Feature rows split 80/20 per class, with folds on the training part; checkpointed."""
    key = (spark.sparkContext.applicationId, tables_mark(spark, tables))
    if key not in _PREPARED:
        rows = feature_rows(spark, tables)
        split = splits.stratified_split(rows.filter(F.col("dataset") == "training"), seed=SEED)
        train = splits.stratified_folds(split.filter(F.col("split") == "train"), seed=SEED)
        others = split.filter(F.col("split") == "test").unionByName(
            rows.filter(F.col("dataset") == "evaluation").withColumn("split", F.lit("evaluation"))
        )
        staged = train.unionByName(others.withColumn("fold", F.lit(-1))).checkpoint()
        standardizer = clf.Standardizer.fit(staged.filter(F.col("split") == "train"))
        ready = standardizer.transform(staged, "z")
        _PREPARED[key] = Prepared(*(ready.filter(F.col("split") == s) for s in ("train", "test", "evaluation")), standardizer)
    return _PREPARED[key]


def _stored(spark: SparkSession, tables: str, name: str, write: Callable[[str], None]) -> str:
    """The folder that ``write`` filled under this name, once per session and state of the tables."""
    key = (spark.sparkContext.applicationId, tables_mark(spark, tables), name)
    if key not in _SAVED:
        path = scratch_path(spark, name)
        write(path)
        _SAVED[key] = path
    return _SAVED[key]


def neighbour_index(spark: SparkSession, tables: str, metric: str) -> str:
    """The folder of an index over all training rows."""
    return _stored(spark, tables, f"neighbours-{metric}", lambda path: knn.save_index(prepare(spark, tables).train, path, metric))


def fit_and_save(spark: SparkSession, tables: str, name: str) -> str:
    """Tune and refit one classifier, and save it with a report of its search; returns the folder."""

    def write(path: str) -> None:
        train = prepare(spark, tables).train
        if name == "naive_bayes":
            candidates, scores = clf.search_naive_bayes(train, seed=SEED)
        else:
            rows = search.draw_rows(train)
            tune = knn.search if name == "knn" else lambda *given, **seeded: search.search(*given, name, **seeded)
            candidates, scores = tune(spark, rows, seed=SEED)
        best = candidates[scores.index(max(scores))]
        if name == "naive_bayes":
            clf.fit_naive_bayes(train, **best).coalesce(1).write.parquet(f"{path}/model")
        elif name == "knn":
            neighbour_index(spark, tables, best["metric"])
        else:
            search.fit(spark, rows, name, best, f"{path}/model", SEED)
        search.write_report(spark, f"{path}/report", {"best": best, "candidates": candidates, "scores": scores})

    return _stored(spark, tables, f"model-{name}", write)


def search_report(spark: SparkSession, tables: str, name: str) -> dict:
    """``best`` parameters of a classifier, all its ``candidates`` and their ``scores``."""
    return search.read_report(spark, f"{fit_and_save(spark, tables, name)}/report")


def score_saved(spark: SparkSession, tables: str, name: str, df: DataFrame) -> DataFrame:
    """Load a saved classifier and add ``pred_label`` and ``phishing_score`` to rows with features and ``z``."""
    path = fit_and_save(spark, tables, name)
    if name == "naive_bayes":
        return clf.score_naive_bayes(spark.read.parquet(f"{path}/model").collect(), df)
    if name == "knn":
        best = search_report(spark, tables, name)["best"]
        index = knn.load_index(spark, neighbour_index(spark, tables, best["metric"]))
        return knn.classify(index, df, best["k"], best["weights"])
    return search.score_rows(df, name, search.load(spark, f"{path}/model"))


def _scores(scored: DataFrame, *more: Column) -> DataFrame:
    return scored.select("line_no", F.col("pred_label").alias("prediction"), "phishing_score", *more)


def _test_scores(spark: SparkSession, tables: str, name: str, *shown: str) -> DataFrame:
    """Scores of the test rows, with the chosen parameters that are to be ``shown``."""
    best = search_report(spark, tables, name)["best"]
    return _scores(score_saved(spark, tables, name, prepare(spark, tables).test), *(F.lit(best[p]).alias(p) for p in shown))


def fit_logistic(spark: SparkSession, tables: str) -> DataFrame:
    return _test_scores(spark, tables, "logistic")


def fit_forest(spark: SparkSession, tables: str) -> DataFrame:
    return _test_scores(spark, tables, "forest")


def fit_tree(spark: SparkSession, tables: str) -> DataFrame:
    return _test_scores(spark, tables, "tree")


def fit_boosted(spark: SparkSession, tables: str) -> DataFrame:
    return _test_scores(spark, tables, "boosted")


def fit_svm(spark: SparkSession, tables: str) -> DataFrame:
    return _test_scores(spark, tables, "svm")


def fit_knn(spark: SparkSession, tables: str) -> DataFrame:
    return _test_scores(spark, tables, "knn", "k", "weights", "metric")


def fit_naive_bayes(spark: SparkSession, tables: str) -> DataFrame:
    return _test_scores(spark, tables, "naive_bayes", "var_smoothing")


def knn_classify(spark: SparkSession, tables: str, k: int = DEFAULT_K, metric: str = DEFAULT_METRIC, weights: str = DEFAULT_VOTES) -> DataFrame:
    """Test rows by their ``k`` nearest training rows."""
    index = knn.load_index(spark, neighbour_index(spark, tables, metric))
    return _scores(knn.classify(index, prepare(spark, tables).test, k, weights))


def naive_bayes_classify(spark: SparkSession, tables: str, var_smoothing: float = 1e-9) -> DataFrame:
    """Test rows by Gaussian naive Bayes over the raw features of all training rows."""
    p = prepare(spark, tables)
    return _scores(clf.score_naive_bayes(clf.fit_naive_bayes(p.train, var_smoothing=var_smoothing).collect(), p.test))


def random_search(spark: SparkSession, tables: str, model: str = "tree") -> DataFrame:
    """Candidates of one seeded search with their mean fold F1; the refitted best is saved."""
    report = search_report(spark, tables, model)
    rows = [
        (model, i, json.dumps(c), float(s), c == report["best"]) for i, (c, s) in enumerate(zip(report["candidates"], report["scores"]))
    ]
    return spark.createDataFrame(rows, "model string, candidate int, params string, mean_f1 double, best boolean")


def standardize_features(spark: SparkSession, tables: str) -> DataFrame:
    """Every feature-table row standardized by the training rows' means and population deviations."""
    p = prepare(spark, tables)
    rows = feature_rows(spark, tables)
    return p.standardizer.transform(rows, "z").select("line_no", "z")


def balance_weights(spark: SparkSession, tables: str) -> DataFrame:
    p = prepare(spark, tables)
    return clf.balance_weights(p.train)


def feature_importances(spark: SparkSession, tables: str) -> DataFrame:
    """Each feature's share in what the splits of the tuned forest and tree gained."""
    out = []
    for name in ("forest", "tree"):
        shares = search.importances(search.load(spark, f"{fit_and_save(spark, tables, name)}/model"))
        out += [(name, f, float(w)) for f, w in zip(FEATURE_NAMES, shares)]
    return spark.createDataFrame(out, "model string, feature string, importance double")


def model_scores(spark: SparkSession, tables: str, names: list[str] = ALL_MODELS, learned: bool = False) -> DataFrame:
    """What trained models say about rows: model, set, line_no, true_label, pred_label, phishing_score.

    Sets are ``test`` and ``evaluation`` and, if ``learned`` rows are asked for, ``train``, which has
    only the rows that the model learned from. Every model scores its rows once per session, into
    tables. Models are fitted side by side, since a network alone keeps only one core busy. Networks
    take longest and read no features, so they train while those are prepared.
    """
    nets = {name: networks.NETWORK_MODELS[name] for name in reversed(names) if name in networks.NETWORK_MODELS}
    if nets:
        networks.encoded(spark, tables)  # both networks read it
    with ThreadPoolExecutor(len(networks.NETWORKS)) as trainers:
        training = {name: trainers.submit(networks.trained, spark, tables, kind) for name, kind in nets.items()}
        return _side_by_side(spark, tables, [n for n in reversed(names) if n not in nets] + list(nets), learned, training)


def _side_by_side(spark: SparkSession, tables: str, names: list[str], learned: bool, training: dict[str, Future]) -> DataFrame:
    """``model_scores``, with the networks that are in ``training``."""
    p = prepare(spark, tables)
    parts = {"scores": p.test.unionByName(p.evaluation)} | ({"learned": p.train} if learned else {})
    network_parts = {"scores": ("test", "evaluation"), "learned": ("net_train",)}

    def write(name: str, part: str, path: str) -> None:
        if name in training:
            training[name].result()
            scored = networks.scores(spark, tables, networks.NETWORK_MODELS[name], *network_parts[part])
        else:
            scored = _scores(score_saved(spark, tables, name, parts[part]))
        truth = parts[part].select("line_no", F.col("label").alias("true_label"), F.col("split").alias("set"))
        scored.join(truth, "line_no").select(
            F.lit(name).alias("model"), "set", "line_no", "true_label", F.col("prediction").alias("pred_label"), "phishing_score"
        ).write.parquet(path)

    def stored(name: str) -> list[str]:
        return [_stored(spark, tables, f"{part}-{name}", partial(write, name, part)) for part in parts]

    with ThreadPoolExecutor(MODELS_AT_ONCE) as pool:
        return spark.read.parquet(*(path for paths in pool.map(stored, names) for path in paths))


def score_evaluation_set(spark: SparkSession, tables: str) -> DataFrame:
    """Every saved classical model applied to the evaluation rows."""
    scored = model_scores(spark, tables, CLASSICAL_MODELS).where("set = 'evaluation'")
    return scored.select("model", "line_no", F.col("pred_label").alias("prediction"), "phishing_score")


def model_comparison(spark: SparkSession, tables: str, names: list[str] = ALL_MODELS) -> DataFrame:
    """Rows, accuracy and phishing ROC area of trained models on the test and evaluation sets."""
    scored = model_scores(spark, tables, names)
    return metrics.model_scores(scored, ["model", "set"]).select("model", "set", F.col("rows").cast("long"), "accuracy", "auc")


def trained_model_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per-class precision, recall and F1 of every trained model on each set; a gap from ``train`` shows overfitting."""
    return metrics.classification_report(model_scores(spark, tables, learned=True), ["model", "set"])


def trained_model_roc(spark: SparkSession, tables: str) -> DataFrame:
    """The phishing ROC curve of every trained model on the test and evaluation sets."""
    return metrics.roc_curve(model_scores(spark, tables), ["model", "set"])


def classifier_study(spark: SparkSession, tables: str) -> DataFrame:
    """The whole study of classical models: tune, refit and save all seven, then report per model and set."""
    return model_comparison(spark, tables, CLASSICAL_MODELS)
