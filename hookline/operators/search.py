"""Classifiers on the 27 URL features, tuned by seeded random search over stratified folds.

Models are fitted on at most ``FIT_ROWS`` training rows, drawn evenly by a hash of their
line number. Every candidate and fold is a task of one Spark job, and so is every part of
the final forest. Candidates for a forest share trees, so there a task grows some trees of a
fold for several candidates. All other rows of any number are scored where they are.

A fitted model is a list of parts, each a dictionary of arrays. It is stored as a table,
and holds all that scoring needs, scaling included: it takes raw features.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.functions.features import FEATURE_NAMES
from hookline.operators import linear, trees

CANDIDATES = 36
FOLDS = 3
# Training rows that models are fitted on at most, folds included.
FIT_ROWS = 50_000
# Trees that one task grows for the final forest, and for the candidates of a search.
TASK_TREES = 50
SEARCH_TREES = 100
WAVES = 256

Draw = Callable[[np.random.Generator], object]
Model = list[dict[str, np.ndarray]]


def log_uniform(low: float, high: float) -> Draw:
    return lambda rng: float(math.exp(rng.uniform(math.log(low), math.log(high))))


def whole(low: int, high: int) -> Draw:
    return lambda rng: int(rng.integers(low, high + 1))


def choice(*options: object) -> Draw:
    return lambda rng: options[int(rng.integers(0, len(options)))]


def draw_candidates(space: dict[str, Draw], n: int, seed: int) -> list[dict]:
    """``n`` different candidates, the same ones for the same seed."""
    rng, out = np.random.default_rng(seed), []
    while len(out) < n:
        drawn = {name: draw(rng) for name, draw in sorted(space.items())}
        if drawn not in out:
            out.append(drawn)
    return out


@dataclass
class Rows:
    """Training rows in the order of their line numbers, as arrays."""

    x: np.ndarray
    y: np.ndarray
    fold: np.ndarray
    edges: list[np.ndarray]
    bins: np.ndarray


def draw_rows(train: DataFrame, limit: int = FIT_ROWS) -> Rows:
    """The rows to fit on, of ``line_no``, ``label``, ``fold`` and the features."""
    drawn = train.select("line_no", "label", "fold", *FEATURE_NAMES).orderBy(F.xxhash64("line_no"), "line_no").limit(limit)
    table = drawn.toArrow().sort_by("line_no")
    x = np.column_stack([table[c].to_numpy().astype(float) for c in FEATURE_NAMES])
    edges = trees.bin_edges(x) if len(x) else [np.zeros(0)] * x.shape[1]
    return Rows(x, table["label"].to_numpy().astype(int), table["fold"].to_numpy(), edges, trees.to_bins(x, edges))


@dataclass(frozen=True)
class Classifier:
    """``fit`` gives a model part and the margins of all rows, ``margins`` those of other rows.

    A positive margin means label 1. ``phishing`` turns margins into scores of label 0.
    """

    space: dict[str, Draw]
    fit: Callable[[Rows, np.ndarray, dict, np.random.Generator], tuple[dict[str, np.ndarray], np.ndarray]]
    margins: Callable[[dict[str, np.ndarray], np.ndarray], np.ndarray]
    phishing: Callable[[np.ndarray], np.ndarray]


def _columns(share: str | float) -> int:
    """Features drawn per split: a share of all, or a function of their number."""
    n = len(FEATURE_NAMES)
    return max(1, int({"sqrt": math.sqrt, "log2": math.log2}[share](n) if isinstance(share, str) else share * n))


def _tree_shape(p: dict) -> trees.Shape:
    return trees.Shape(p["depth"], _columns(p["features"]), p["leaf"], p["split"], random_cuts=p.get("splitter") == "random")


def _fit_forest(rows: Rows, used: np.ndarray, p: dict, rng: np.random.Generator) -> tuple[dict[str, np.ndarray], np.ndarray]:
    shape = _tree_shape(p)
    model, share = trees.fit_forest(rows.bins, rows.edges, rows.y, used, shape, p.get("trees", 1), rng, "trees" in p)
    return model, share - 0.5


def _fit_boosted(rows: Rows, used: np.ndarray, p: dict, rng: np.random.Generator) -> tuple[dict[str, np.ndarray], np.ndarray]:
    shape = trees.Shape(p["depth"], _columns(p["columns"]), p["child_weight"], 0.0, ridge=1.0)
    return trees.fit_boosted(rows.bins, rows.edges, rows.y, used, shape, p["rounds"], p["rate"], p["rows"], rng)


def _scaled(part: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    return (x - part["mean"]) / part["spread"]


def _scaling(x: np.ndarray) -> dict[str, np.ndarray]:
    spread = x.std(axis=0)
    return {"mean": x.mean(axis=0), "spread": np.where(spread > 0, spread, 1)}


def _class_weights(y: np.ndarray, balanced: bool) -> np.ndarray:
    return len(y) / (2 * np.bincount(y, minlength=2)[y]) if balanced else np.ones(len(y))


def _logistic_margins(part: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    return _scaled(part, x) @ part["weights"][:-1] + part["weights"][-1]


def _fit_logistic(rows: Rows, used: np.ndarray, p: dict, rng: np.random.Generator) -> tuple[dict[str, np.ndarray], np.ndarray]:
    part, y = _scaling(rows.x[used]), rows.y[used]
    z, weight = _scaled(part, rows.x[used]), _class_weights(y, p["balanced"])
    part["weights"] = linear.minimize(z, y, weight, linear.logistic_loss, 1 / p["C"], p["penalty"] == "l1")
    return part, _logistic_margins(part, rows.x)


def _svm_margins(part: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    lifted = linear.lift(_scaled(part, x), *linear.waves(x.shape[1], part["gamma"][0], WAVES))
    return lifted @ part["weights"][:-1] + part["weights"][-1]


def _fit_svm(rows: Rows, used: np.ndarray, p: dict, rng: np.random.Generator) -> tuple[dict[str, np.ndarray], np.ndarray]:
    part, y = _scaling(rows.x[used]) | {"gamma": np.array([p["gamma"]])}, rows.y[used]
    lifted = linear.lift(_scaled(part, rows.x[used]), *linear.waves(rows.x.shape[1], p["gamma"], WAVES))
    part["weights"] = linear.minimize(lifted, y, _class_weights(y, p["balanced"]), linear.squared_hinge_loss, 1 / p["C"])
    return part, _svm_margins(part, rows.x)


def _unlikely(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.clip(margins, -700, 700)))


_TREE_SPACE = {"leaf": whole(1, 20), "split": whole(2, 40)}
CLASSIFIERS = {
    "logistic": Classifier(
        {"C": log_uniform(1e-3, 1e3), "penalty": choice("l1", "l2"), "balanced": choice(False, True)}, _fit_logistic, _logistic_margins, _unlikely
    ),
    # Depth 30 stands for unlimited, which the study lists beside it.
    "forest": Classifier(
        _TREE_SPACE | {"trees": whole(300, 800), "depth": choice(30, 10, 20, 30), "features": choice("sqrt", "log2", 0.3, 0.5, 0.7)},
        _fit_forest, lambda part, x: trees.leaf_sums(part, x) / len(part["roots"]) - 0.5, lambda m: 0.5 - m,
    ),
    "tree": Classifier(
        _TREE_SPACE | {"splitter": choice("best", "random"), "depth": choice(4, 6, 8, 12, 16), "features": choice("sqrt", "log2", 0.5, 0.7)},
        _fit_forest, lambda part, x: trees.leaf_sums(part, x) - 0.5, lambda m: 0.5 - m,
    ),
    "boosted": Classifier(
        {"depth": whole(3, 8), "rounds": whole(200, 800), "rate": log_uniform(0.01, 0.2), "child_weight": log_uniform(0.1, 10.0),
         "rows": choice(0.6, 0.8, 1.0), "columns": choice(0.6, 0.8, 1.0)},
        _fit_boosted, trees.leaf_sums, _unlikely,
    ),
    "svm": Classifier(
        {"C": log_uniform(0.01, 100.0), "gamma": log_uniform(1e-4, 1.0), "balanced": choice(False, True)}, _fit_svm, _svm_margins, np.negative
    ),
}


def f1_of_ones(y: np.ndarray, guess: np.ndarray) -> float:
    ones = y.sum() + guess.sum()
    return float(2 * (y & guess).sum() / ones) if ones else 0.0


def run_tasks(spark: SparkSession, count: int, work: Callable[[int], pd.DataFrame], schema: str) -> DataFrame:
    """``work(0)`` to ``work(count - 1)``, each in a task of its own."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from map(work, batch["id"])

    return spark.range(0, count, 1, count).mapInPandas(run, schema)


def _size(params: dict) -> int:
    """Levels of all trees of a candidate."""
    return params.get("trees", params.get("rounds", 1)) * params.get("depth", 1)


def search(spark: SparkSession, rows: Rows, name: str, n: int = CANDIDATES, seed: int = 42) -> tuple[list[dict], list[float]]:
    """The candidates of a classifier and the mean F1 of label 1 over their held-out folds."""
    candidates = draw_candidates(CLASSIFIERS[name].space, n, seed)
    if name == "forest":
        return candidates, score_forests(spark, rows, candidates, seed)
    shared = spark.sparkContext.broadcast(rows)
    # Large tree models first, so that none of them is left to run alone at the end.
    order = sorted(range(n * FOLDS), key=lambda task: -_size(candidates[task // FOLDS]))

    def score(place: int) -> pd.DataFrame:
        task = order[int(place)]
        candidate, fold = divmod(task, FOLDS)
        data = shared.value
        held = data.fold == fold
        _, margins = CLASSIFIERS[name].fit(data, ~held, candidates[candidate], np.random.default_rng([seed, task]))
        return pd.DataFrame({"candidate": [candidate], "f1": [f1_of_ones(data.y[held], (margins[held] > 0).astype(int))]})

    found = run_tasks(spark, n * FOLDS, score, "candidate int, f1 double").groupBy("candidate").agg(F.avg("f1")).collect()
    return candidates, [f1 for _, f1 in sorted(map(tuple, found))]


def score_forests(spark: SparkSession, rows: Rows, candidates: list[dict], seed: int) -> list[float]:
    """The mean F1 of label 1 over the held-out folds, per candidate for a forest.

    Candidates that draw equally many features per split grow their trees on the same drawn rows,
    and share what their trees have in common. Each task grows some trees of a fold for all of them.
    """
    alike: dict[int, list[int]] = {}
    for k, candidate in enumerate(candidates):
        alike.setdefault(_columns(candidate["features"]), []).append(k)
    tasks = [
        (some, fold, first) for some in alike.values() for first in range(0, max(candidates[k]["trees"] for k in some), SEARCH_TREES)
        for fold in range(FOLDS)
    ]
    shared = spark.sparkContext.broadcast((rows, *trees.equal_rows(rows.bins, rows.y)))

    def grow(task: int) -> pd.DataFrame:
        some, fold, first = tasks[int(task)]
        data, kept, group = shared.value
        bins, y, used = data.bins[kept], data.y[kept], group[data.fold != fold]
        held, codes, rng = np.unique(group[data.fold == fold]), trees.pack(bins), np.random.default_rng([seed, int(task)])
        some = [k for k in some if candidates[k]["trees"] > first]
        votes = np.zeros((len(some), len(held)))
        for tree in range(first, min(first + SEARCH_TREES, max(candidates[k]["trees"] for k in some))):
            times = np.bincount(used[rng.integers(0, len(used), len(used))], minlength=len(y)).astype(float)
            growing = [i for i, k in enumerate(some) if candidates[k]["trees"] > tree]
            votes[growing] += trees.forest_votes(bins, y, times, held, [_tree_shape(candidates[some[i]]) for i in growing], codes, rng)
        return pd.DataFrame({"candidate": some, "fold": fold, "first": first, "votes": list(votes)})

    def score(key: tuple[int, int], parts: pd.DataFrame) -> pd.DataFrame:
        (candidate, fold), (data, kept, group) = key, shared.value
        held, of = np.unique(group[data.fold == fold], return_inverse=True)
        share = np.sum(parts.sort_values("first")["votes"].to_list(), axis=0) / candidates[candidate]["trees"]
        return pd.DataFrame({"candidate": [candidate], "f1": [f1_of_ones(data.y[kept][held][of], (share > 0.5).astype(int)[of])]})

    votes = run_tasks(spark, len(tasks), grow, "candidate int, fold int, first int, votes array<double>")
    scores = votes.groupBy("candidate", "fold").applyInPandas(score, "candidate int, f1 double")
    return [f1 for _, f1 in sorted(map(tuple, scores.groupBy("candidate").agg(F.avg("f1")).collect()))]


def fit(spark: SparkSession, rows: Rows, name: str, params: dict, path: str, seed: int = 42) -> None:
    """Fit one model on all of ``rows`` and write it to ``path``; forests grow in parts."""
    tasks = -(-params["trees"] // TASK_TREES) if "trees" in params else 1
    shared = spark.sparkContext.broadcast(rows)

    def part(task: int) -> pd.DataFrame:
        own = params | ({"trees": min(TASK_TREES, params["trees"] - int(task) * TASK_TREES)} if "trees" in params else {})
        model, _ = CLASSIFIERS[name].fit(shared.value, np.ones(len(shared.value.y), bool), own, np.random.default_rng([seed, task]))
        return pd.DataFrame({"part": int(task), "name": list(model), "numbers": [v.astype(float) for v in model.values()]})

    run_tasks(spark, tasks, part, "part int, name string, numbers array<double>").write.parquet(path)


def load(spark: SparkSession, path: str) -> Model:
    parts: dict[int, dict[str, np.ndarray]] = {}
    for row in spark.read.parquet(path).collect():
        parts.setdefault(row["part"], {})[row["name"]] = np.array(row["numbers"])
    return [parts[k] for k in sorted(parts)]


def score_rows(df: DataFrame, name: str, model: Model) -> DataFrame:
    """Add ``pred_label`` (0 phishing, 1 legitimate) and ``phishing_score``, which rises with the belief in label 0."""
    classifier = CLASSIFIERS[name]
    sizes = [len(part.get("roots", [0])) for part in model]

    @F.pandas_udf("pred_label int, phishing_score double")
    def apply(*columns: pd.Series) -> pd.DataFrame:
        x = np.column_stack([c.to_numpy(float) for c in columns])
        margins = np.average([classifier.margins(part, x) for part in model], axis=0, weights=sizes)
        return pd.DataFrame({"pred_label": (margins > 0).astype("i4"), "phishing_score": classifier.phishing(margins)})

    return df.withColumn("_scored", apply(*FEATURE_NAMES)).select(*df.columns, "_scored.*")


def importances(model: Model) -> np.ndarray:
    """Share of each feature in what the splits of a tree model gained."""
    return np.mean([trees.importances(part, len(FEATURE_NAMES)) for part in model], axis=0)


def write_report(spark: SparkSession, path: str, report: dict) -> None:
    spark.createDataFrame([(json.dumps(report),)], "report string").coalesce(1).write.text(path)


def read_report(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()[0])
