"""Exact k-nearest-neighbour classification without materializing all pairs.

Training vectors are indexed into cells around pivots (a seeded sample of
distinct vectors, as many as the square root of their number, so that cells and
their number grow alike); each cell records its radius. A query is first searched
in its home cell (the nearest pivot), which bounds its k-th neighbour distance
``D``. By the triangle inequality no point of a cell ``c`` can be nearer than
``d(q, pivot_c) - radius_c``, so the second pass searches only the cells whose
bound is at most ``D``. Both passes are exact; together they return the true k
nearest rows, ties at equal distance broken by ``line_no``.

Blocks of queries and rows meet inside ``cogroup().applyInPandas``:
cells are cut into chunks of bounded size, and queries routed to a cell into
blocks of bounded size, so no group is unbounded even when one cell holds a
third of the rows; each block emits only its k best candidates per query.
Identical training vectors are reduced beforehand to their ``K_MAX`` lowest
``line_no``s, since no other copy can ever be among the nearest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hookline.operators.search import CANDIDATES, FOLDS, Rows, choice, draw_candidates, run_tasks

K_MAX = 49
PIVOTS = 32
TRAIN_CHUNK = 20_000
QUERY_BLOCK = 20_000
QUERY_STEP = 512
# Queries compared at once, and columns per neighbour that the rows are put in for a first bound.
STEP = 128
STRIP_SHARE = 16
EPS = 1e-9

CANDIDATE_SCHEMA = "q long, t long, t_label int, d double"


def pair_distances(queries: np.ndarray, rows: np.ndarray, metric: str) -> np.ndarray:
    """The distance of each query to the row beside it, added up feature by feature; both may broadcast."""
    total = np.zeros(np.broadcast_shapes(queries.shape[:-1], rows.shape[:-1]))
    for k in range(queries.shape[-1]):
        apart = queries[..., k] - rows[..., k]
        total += np.abs(apart) if metric == "manhattan" else apart * apart
    return total if metric == "manhattan" else np.sqrt(total)


def _to_pivots(vectors: pd.Series, pivots: np.ndarray, metric: str) -> Iterator[np.ndarray]:
    """Distances of vectors to all pivots, for few vectors at once."""
    for start in range(0, len(vectors), QUERY_STEP):
        yield pair_distances(np.stack(vectors.iloc[start : start + QUERY_STEP].to_numpy())[:, None], pivots, metric)


def _home(z: str, pivots: np.ndarray, metric: str) -> Column:
    """The ``cell`` of the nearest pivot and the distance ``pivot_d`` to it."""

    @F.pandas_udf("cell int, pivot_d double")
    def nearest_pivot(vectors: pd.Series) -> pd.DataFrame:
        found = [(apart.argmin(axis=1), apart.min(axis=1)) for apart in _to_pivots(vectors, pivots, metric)]
        cells, near = map(np.concatenate, zip(*found)) if found else ([], [])
        return pd.DataFrame({"cell": np.array(cells, "i4"), "pivot_d": np.array(near, float)})

    return nearest_pivot(z)


def _cells_within(z: str, dk: str, index: Index) -> Column:
    """All cells that can hold a vector no farther than ``dk``."""
    pivots, metric, radii = index.pivots, index.metric, index.radii

    @F.pandas_udf("array<int>")
    def within(vectors: pd.Series, reach: pd.Series) -> pd.Series:
        least = (np.maximum(apart - radii, 0) for apart in _to_pivots(vectors, pivots, metric))
        bounds = iter(reach.to_numpy() + EPS)
        return pd.Series([np.flatnonzero(row <= next(bounds)).astype("i4") for some in least for row in some], dtype=object)

    return within(z, dk)


def save_index(train: DataFrame, path: str, metric: str = "euclidean", pivots: int | None = None, seed: int = 42) -> None:
    """Index training rows (``line_no``, ``label``, ``z``) into pivot cells and write it to ``path``."""
    spark = train.sparkSession
    base = train.select(F.col("line_no").cast("long"), F.col("label").cast("int"), "z")
    # A row_number cut by a literal becomes a partial group limit before the
    # shuffle, so a vector shared by a third of the rows ships K_MAX rows per map task.
    w = Window.partitionBy("z").orderBy("line_no")
    reduced = base.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= K_MAX).withColumnRenamed("__rn", "copy").checkpoint()
    distinct = reduced.where("copy = 1").select("z", F.xxhash64(F.lit(seed), F.col("z")).alias("__h"))
    pivots = pivots or max(PIVOTS, math.isqrt(distinct.count()))
    chosen = [list(r["z"]) for r in distinct.orderBy("__h").limit(pivots).collect()]
    if not chosen:
        chosen = [[0.0]]
    pv = spark.createDataFrame([(i, p) for i, p in enumerate(chosen)], "cell int, pivot array<double>")
    pv.coalesce(1).write.parquet(f"{path}/pivots")
    cells = reduced.withColumn("__home", _home("z", np.array(chosen), metric)).select(*reduced.columns, "__home.*").checkpoint()
    stats = cells.groupBy("cell").agg(F.max("pivot_d").alias("radius"), F.count(F.lit(1)).alias("size"))
    stats = stats.withColumn("chunks", F.greatest(F.lit(1), F.ceil(F.col("size") / F.lit(TRAIN_CHUNK))).cast("int"))
    stats.coalesce(1).write.parquet(f"{path}/cells")
    st = spark.read.parquet(f"{path}/cells").select("cell", "chunks")
    indexed = cells.join(F.broadcast(st), "cell").withColumn(
        "chunk", F.pmod(F.xxhash64(F.col("line_no")), F.col("chunks")).cast("int")
    ).drop("chunks")
    indexed.write.parquet(f"{path}/rows")
    spark.createDataFrame([(metric,)], "metric string").coalesce(1).write.parquet(f"{path}/meta")


class Index:
    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.rows = spark.read.parquet(f"{path}/rows")
        self.cells = spark.read.parquet(f"{path}/cells")
        piv = spark.read.parquet(f"{path}/pivots").orderBy("cell").collect()
        self.pivots = np.array([r["pivot"] for r in piv])
        self.radii = np.zeros(len(piv))
        for r in self.cells.collect():
            self.radii[r["cell"]] = r["radius"]
        self.metric = spark.read.parquet(f"{path}/meta").collect()[0]["metric"]


def load_index(spark: SparkSession, path: str) -> Index:
    return Index(spark, path)


def nearest(queries: np.ndarray, rows: np.ndarray, k: int, metric: str, within: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` nearest rows, as (query, row, distance), nearest first and ties in row order.

    Rows farther than ``within``, a distance per query, may be left out. One matrix product
    gives squared Euclidean distances, exact but for rounding. They are at most the squared
    distances of either metric, so only rows that they leave in question are measured.
    """
    k, found = min(k, len(rows)), []
    squares, strips = (rows * rows).sum(axis=1), max(1, len(rows) // (STRIP_SHARE * k))
    width = len(rows) // strips
    for start in range(0, len(queries), STEP):
        some = queries[start : start + STEP]
        own = (some * some).sum(axis=1)
        near = some @ (-2 * rows.T)
        near += squares
        near += own[:, None]
        slack = 1e-12 * (own + squares.max())
        # The nearest rows of k different columns of strips: at least k rows are as near as the farthest of them.
        least = near[:, : strips * width].reshape(len(some), strips, width).min(axis=1)
        bar = np.partition(least, k - 1, axis=1)[:, k - 1] + 2 * slack
        if metric == "manhattan":
            q, r = np.nonzero(near <= bar[:, None])
            apart = pair_distances(some[q], rows[r], metric)
            order = np.lexsort((apart, q))
            bar = apart[order][np.searchsorted(q, np.arange(len(some))) + k - 1] ** 2 * (1 + 1e-12) + slack
        if within is not None:
            bar = np.minimum(bar, within[start : start + STEP] ** 2 * (1 + 1e-12) + slack)
        q, r = np.nonzero(near <= bar[:, None])
        apart = pair_distances(some[q], rows[r], metric)
        order = np.lexsort((r, apart, q))
        order = order[np.arange(len(q)) - np.searchsorted(q, q) < k]
        found.append((q[order] + start, r[order], apart[order]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _block_search(k: int, metric: str):
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"q": [], "t": [], "t_label": [], "d": []}).astype({"q": "i8", "t": "i8", "t_label": "i4"})
        rows = rows.sort_values("line_no")
        q, r, apart = nearest(np.stack(queries["z"].to_numpy()), np.stack(rows["z"].to_numpy()), k, metric, queries["dk"].to_numpy())
        return pd.DataFrame({"q": queries["q"].to_numpy()[q], "t": rows["line_no"].to_numpy()[r], "t_label": rows["label"].to_numpy()[r], "d": apart})

    return run


def _search(index: Index, routed: DataFrame, k: int) -> DataFrame:
    """Candidates (k per query and block) for queries routed to cells: ``q, cell, z``, and ``dk``, how far to look."""
    qcounts = routed.groupBy("cell").agg(F.count(F.lit(1)).alias("nq"))
    qcounts = qcounts.withColumn("qblocks", F.greatest(F.lit(1), F.ceil(F.col("nq") / F.lit(QUERY_BLOCK))).cast("int"))
    cells = index.cells.select("cell", "chunks").join(qcounts.select("cell", "qblocks"), "cell")
    cells = F.broadcast(cells)
    q = routed.join(cells, "cell").withColumn("qblock", F.pmod(F.xxhash64(F.col("q")), F.col("qblocks")).cast("int"))
    q = q.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select("cell", "chunk", "qblock", "q", "z", "dk")
    # Of equal vectors only the first k can be among the nearest.
    t = index.rows.where(F.col("copy") <= k).join(cells, "cell").withColumn("qblock", F.explode(F.sequence(F.lit(0), F.col("qblocks") - 1)))
    t = t.select("cell", "chunk", "qblock", "line_no", "label", "z")
    keys = ["cell", "chunk", "qblock"]
    return q.groupBy(*keys).cogroup(t.groupBy(*keys)).applyInPandas(_block_search(k, index.metric), CANDIDATE_SCHEMA)


def _top_k(cands: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("q").orderBy("d", "t")
    return cands.dropDuplicates(["q", "t"]).withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= k)


def neighbours(index: Index, queries: DataFrame, k: int = 5) -> DataFrame:
    """The exact k nearest training rows of each query (``line_no``, ``z``): q, t, t_label, d, rn."""
    if k > K_MAX:
        raise ValueError(f"k may be at most {K_MAX}")
    q = queries.select(F.col("line_no").cast("long").alias("q"), "z")
    q = q.withColumn("home", _home("z", index.pivots, index.metric)["cell"]).checkpoint()
    first = _top_k(_search(index, q.select("q", F.col("home").alias("cell"), "z", F.lit(math.inf).alias("dk")), k), k).checkpoint()
    kth = first.groupBy("q").agg(F.count(F.lit(1)).alias("n"), F.max("d").alias("dk"))
    bound = q.join(kth, "q", "left").withColumn(
        "dk", F.when(F.coalesce(F.col("n"), F.lit(0)) >= k, F.col("dk")).otherwise(F.lit(math.inf))
    )
    bound = bound.select("q", "z", "home", "dk", _cells_within("z", "dk", index).alias("cells")).checkpoint()
    other = bound.select("q", "z", "dk", "home", F.explode("cells").alias("cell")).filter("cell <> home")
    second = _search(index, other.select("q", "cell", "z", "dk"), k)
    return _top_k(first.drop("rn").unionByName(second), k)


def vote(nbrs: DataFrame, weights: str = "uniform") -> DataFrame:
    """Prediction and phishing score (vote share of label 0) per query; vote ties go to label 0."""
    if weights == "distance":
        zero = F.max((F.col("d") <= 0).cast("int")).over(Window.partitionBy("q"))
        wgt = F.when(zero == 1, F.when(F.col("d") <= 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(F.lit(1.0) / F.col("d"))
    else:
        wgt = F.lit(1.0)
    weighted = nbrs.withColumn("__w", wgt)
    agg = weighted.groupBy("q").agg(
        F.sum(F.when(F.col("t_label") == 0, F.col("__w")).otherwise(F.lit(0.0))).alias("w0"),
        F.sum(F.col("__w")).alias("wt"),
    )
    share = F.when(F.col("wt") > 0, F.col("w0") / F.col("wt")).otherwise(F.lit(0.0))
    return agg.select(
        F.col("q").alias("line_no"),
        F.when(F.col("w0") >= F.col("wt") - F.col("w0"), F.lit(0)).otherwise(F.lit(1)).cast("int").alias("pred_label"),
        share.alias("phishing_score"),
    )


def classify(index: Index, queries: DataFrame, k: int = 5, weights: str = "uniform") -> DataFrame:
    """Queries with ``pred_label`` and ``phishing_score`` from their k nearest training rows."""
    asked = queries.groupBy("z").agg(F.min("line_no").alias("line_no"))  # equal vectors have the same neighbours
    votes = vote(neighbours(index, asked, k), weights).join(asked, "line_no").drop("line_no")
    return queries.join(votes, "z", "left").select(*queries.columns, "pred_label", "phishing_score")


SPACE = {"k": choice(*range(3, K_MAX + 1, 2)), "metric": choice("manhattan", "euclidean"), "weights": choice("uniform", "distance")}


def votes(near: np.ndarray, labels: np.ndarray, weights: str) -> np.ndarray:
    """The label that the 1, 2, 3, ... nearest rows vote for, per query (line); ties go to 0."""
    weight = np.ones(near.shape)
    if weights == "distance":
        same = near[:, :1] == 0
        weight = np.where(same, near == 0, 1 / np.where(near > 0, near, 1))
    zeros, all_ = (weight * (labels == 0)).cumsum(axis=1), weight.cumsum(axis=1)
    return (zeros < all_ - zeros).astype(int)


def search(spark: SparkSession, rows: Rows, n_iter: int = CANDIDATES, seed: int = 42) -> tuple[list[dict], list[float]]:
    """Candidates of a seeded search, and their mean F1 of label 1 over the folds.

    Every task finds the nearest rows of one block of held-out rows once, scaled like the
    rows they are compared with, and lets all candidates vote on them.
    """
    candidates = draw_candidates(SPACE, n_iter, seed)
    metrics = sorted({c["metric"] for c in candidates})
    blocks = max(1, math.ceil(len(rows.y) / FOLDS / QUERY_STEP))
    shared = spark.sparkContext.broadcast(rows)

    def score(task: int) -> pd.DataFrame:
        (which, fold), block = divmod(int(task) // blocks, FOLDS), int(task) % blocks
        data, metric = shared.value, metrics[which]
        fitted, asked = data.fold != fold, np.flatnonzero(data.fold == fold)[block::blocks]
        out = {"candidate": [], "fold": [], "hits": [], "ones": []}
        if fitted.any() and len(asked):
            spread = data.x[fitted].std(axis=0)
            z = (data.x - data.x[fitted].mean(axis=0)) / np.where(spread > 0, spread, 1)
            _, best, near = (part.reshape(len(asked), -1) for part in nearest(z[asked], z[fitted], K_MAX, metric))
            labels, y = data.y[fitted][best], data.y[asked]
            for k, candidate in enumerate(candidates):
                if candidate["metric"] == metric:
                    guess = votes(near, labels, candidate["weights"])[:, min(candidate["k"], near.shape[1]) - 1]
                    for name, value in zip(out, (k, fold, int((guess & y).sum()), int(guess.sum() + y.sum()))):
                        out[name].append(value)
        return pd.DataFrame(out)

    counted = run_tasks(spark, len(metrics) * FOLDS * blocks, score, "candidate int, fold int, hits long, ones long")
    per_fold = counted.groupBy("candidate", "fold").agg((2 * F.sum("hits") / F.greatest(F.sum("ones"), F.lit(1))).alias("f1"))
    scores = {r["candidate"]: r["f1"] for r in per_fold.groupBy("candidate").agg((F.sum("f1") / FOLDS).alias("f1")).collect()}
    return candidates, [scores.get(k, 0.0) for k in range(n_iter)]
