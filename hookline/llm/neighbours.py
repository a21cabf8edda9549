"""Approximate nearest neighbours over one-bit codes of randomly rotated vectors.

A vector's direction from the centre of all vectors is turned by a random rotation into
``bits`` dimensions, and only the signs of the result are kept. With two numbers beside
them, the length and how well the signs match the direction, they give an unbiased
estimate of the inner product with any query, and a bound on its error that a true
product exceeds with a small, known probability.

The codes are read twice. The first reading takes the vectors that look nearest; their
exact distances give each query a radius that its k nearest cannot exceed. The second
takes every vector that may lie within the radius by its bound. Only those are measured.

Codes and queries meet in a grid of blocks. Of equal vectors only as many as one query
can return take part, so a vector repeated any number of times costs nothing.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hookline.llm.common import map_rows, materialize
from hookline.llm.topk import usable

BITS = 256
# Standard deviations of the estimate's error that the bound covers.
CONFIDENCE = 2.5
# Vectors measured per query and result to find the radius.
FIRST = 2
QUERY_BLOCK = 512
CODE_BLOCK = 8192
# Codes that one grid cell covers.
SLOT_ROWS = 1 << 16


def rotation(width: int, bits: int, seed: int = 42) -> np.ndarray:
    """A random (width, bits) matrix with orthonormal rows."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(max(bits, width), width)))[0].T


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of each rotated vector, its length, and the inner product of signs and direction."""
    length = np.linalg.norm(vectors, axis=1)
    turned = vectors / np.where(length > 0, length, 1)[:, None] @ turn
    match = np.abs(turned).sum(axis=1) / np.sqrt(turn.shape[1])
    return np.packbits(turned > 0, axis=1), length, np.where(length > 0, match, 1)


def distances(
    queries: np.ndarray, codes: np.ndarray, length: np.ndarray, match: np.ndarray, turn: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimated squared distances of queries and coded vectors, and their least likely values."""
    bits = turn.shape[1]
    signs = np.unpackbits(codes, axis=1, count=bits).astype("f4") * 2 - 1
    own = np.linalg.norm(queries, axis=1)
    products = (queries @ turn).astype("f4") @ signs.T / np.sqrt(bits) / match
    error = CONFIDENCE * np.sqrt(np.maximum(1 - match**2, 0) / (bits - 1)) / match
    near = own[:, None] ** 2 + length**2 - 2 * length * products
    return near, near - 2 * own[:, None] * length * error - 1e-5 * (own[:, None] ** 2 + length**2)


def _dense(vectors: list[list[float]], width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _floats(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values, "<f8").tobytes()


def _measured(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """``pairs`` of query and vector with their exact distance."""
    zero = F.lit(0.0)
    parts = F.zip_with("asked", "vector", lambda a, b: F.pow(F.coalesce(a, zero) - F.coalesce(b, zero), F.lit(2.0)))
    return pairs.join(vectors.select(F.col("id").alias("vec_id"), "vector"), "vec_id").select(
        "query_id", "query", "vec_id", F.sqrt(F.aggregate(parts, zero, lambda s, x: s + x)).alias("score")
    ).distinct()


def nearest(rows: DataFrame, queries: DataFrame, k: int, bits: int = BITS) -> DataFrame:
    """Each query's ``k`` nearest vectors by Euclidean distance: query_id, rank (from 1), vec_id, score.

    Both inputs hold (id long, vector array<double>). Null vectors, zero vectors and ones
    with null or infinite components or NaN take no part. Missing trailing components
    count as 0. A query never finds its own id; equal distances go to the smaller id.
    Equal rows count once; if an id has several vectors, each can be found and asked for.
    Queries that find nothing, and empty inputs, give no row.

    Distances are exact. A true neighbour is missed only if its code misleads by more
    than ``CONFIDENCE`` standard deviations; more ``bits`` make the search faster.
    """
    able = usable("vector") & F.exists("vector", lambda x: x != 0)
    copies = Window.partitionBy("vector").orderBy("id")
    held = rows.select("id", F.col("vector").cast("array<double>").alias("vector")).where(able).distinct()
    held = materialize(held.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    asked = queries.select("id", F.col("vector").cast("array<double>").alias("vector")).where(able).distinct()
    asked = materialize(asked.select(F.col("id").alias("query_id"), F.xxhash64("vector").alias("query"), F.col("vector").alias("asked")), "queries")
    n_held, width = held.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_asked = asked.count()
    if not n_held or not n_asked:
        return asked.select("query_id", F.lit(0).alias("rank"), F.col("query_id").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)
    width = max(width, asked.agg(F.max(F.size("asked"))).first()[0])
    centre = np.array(held.agg(*(F.avg(F.coalesce(F.get("vector", F.lit(n)), F.lit(0.0))) for n in range(width))).first())
    turn = rotation(width, max(bits, width))
    groups, slots = -(-n_asked // QUERY_BLOCK), -(-n_held // SLOT_ROWS)

    def code(rows: dict[str, list]) -> dict[str, list]:
        signs, length, match = encode(_dense(rows["vector"], width) - centre, turn)
        return {"ids": [np.array(rows["id"], "<i8").tobytes()], "codes": [signs.tobytes()], "length": [_floats(length)], "match": [_floats(match)]}

    coded = materialize(map_rows(held, code, "ids binary, codes binary, length binary, match binary", CODE_BLOCK), "codes").select(
        "*", F.pmod(F.xxhash64("ids"), F.lit(slots)).cast("int").alias("slot"),
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"),
    )

    def gather(rows: dict[str, list]) -> dict[str, list]:
        whole = {c: [np.array(rows[c], "<i8").tobytes()] for c in ("query_id", "query")}
        return whole | {"vectors": [_floats(_dense(rows["asked"], width) - centre)], "radius": [_floats(np.array(rows["radius"]))]}

    def scan(asked: DataFrame, keep: int | None) -> DataFrame:
        """Vectors within each query's radius, or its ``keep`` nearest of every block, by their codes."""

        def search(rows: dict[str, list]) -> dict[str, list]:
            ids, length, match = (np.frombuffer(rows[c][0], t) for c, t in (("ids", "<i8"), ("length", "<f8"), ("match", "<f8")))
            names, keys = (np.frombuffer(rows[c][0], "<i8") for c in ("query_id", "query"))
            codes = np.frombuffer(rows["codes"][0], "u1").reshape(len(ids), -1)
            near, least = distances(np.frombuffer(rows["vectors"][0], "<f8").reshape(len(names), -1), codes, length, match, turn)
            near[names[:, None] == ids] = least[names[:, None] == ids] = np.inf
            if keep is None:
                at, found = np.nonzero((least <= np.frombuffer(rows["radius"][0], "<f8")[:, None] ** 2) & (least < np.inf))
            else:
                found = np.argpartition(near, min(keep, len(ids)) - 1, axis=1)[:, :keep]
                at, found = np.repeat(np.arange(len(names)), found.shape[1]), found.ravel()
                at, found = at[near[at, found] < np.inf], found[near[at, found] < np.inf]
            return {"query_id": names[at], "query": keys[at], "vec_id": ids[found], "near": near[at, found].astype("f8")}

        dealt = asked.repartition(groups)
        blocks = map_rows(dealt, gather, "query_id binary, query binary, vectors binary, radius binary", QUERY_BLOCK * 2).select(
            "*", F.spark_partition_id().alias("group"), F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot")
        )
        return map_rows(coded.join(blocks, ["group", "slot"]).drop("group", "slot"), search, "query_id long, query long, vec_id long, near double", 1)

    def best(found: DataFrame, n: int, *order: Column | str) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id", "query").orderBy(*order))).where(F.col("rank") <= n)

    first = best(scan(asked.withColumn("radius", F.lit(0.0)), FIRST * k), FIRST * k, "near", "vec_id").join(asked, ["query_id", "query"])
    radius = best(_measured(first, held), k, "score", "vec_id").groupBy("query_id", "query").agg(
        F.when(F.count("*") == k, F.max("score")).otherwise(float("inf")).alias("radius")
    )
    bounded = materialize(asked.join(radius, ["query_id", "query"]), "radii")
    within = scan(bounded, None).join(bounded, ["query_id", "query"])
    return best(_measured(within, held), k, "score", "vec_id").select("query_id", "rank", "vec_id", "score")
