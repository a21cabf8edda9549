"""Exact top-k search by inner product over sorted lists, without random access.

Every dimension of a block of vectors is a list sorted by value. A query reads all
lists in step, from the end that its weight favours. A vector seen in a list adds
its real share to both of its score bounds; in the others, the value reached so far
bounds what it can still add, and the list's last value what it adds at least.
Reading stops once no vector outside the k best lower bounds can reach them by its
upper bound; only vectors that still can are scored exactly.

Queries and vectors meet in a grid of blocks, so that no task holds either side
whole and a vector repeated any number of times is spread like any other.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hookline.llm.common import map_rows

QUERY_BLOCK = 1024
VECTOR_BLOCK = 4096
SLOT_ROWS = 8192
# Shares of the lists read before the bounds are compared; the last reads them whole.
DEPTHS = (0.06, 0.25, 1.0)
BLOCK = "ids binary, width int, vectors binary"


def usable(vector: str) -> Column:
    """True for vectors that are not null and hold only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite


def _pack(rows: dict[str, list]) -> dict[str, list]:
    """One block of the rows; shorter vectors are padded with zeros."""
    width = max(map(len, rows["vector"]))
    vectors = np.zeros((len(rows["id"]), width), "<i8")
    for k, v in enumerate(rows["vector"]):
        vectors[k, : len(v)] = v
    order = np.argsort(rows["id"], kind="stable")
    return {"ids": [np.array(rows["id"], "<i8")[order].tobytes()], "width": [width], "vectors": [vectors[order].tobytes()]}


def _unpack(ids: bytes, width: int, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(ids, "<i8")
    return found, np.frombuffer(vectors, "<i8").reshape(len(found), width)


def _exact_type(queries: np.ndarray, vectors: np.ndarray) -> type:
    """The fastest number type in which every inner product of the two is exact."""
    most = int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * max(1, queries.shape[1])
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else object


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best vectors of a block, as (query index, vector id, score); ids must ascend.

    A query never finds a vector with its own id; equal scores go to the smaller id.
    """
    width = max(queries.shape[1], vectors.shape[1])
    kind = _exact_type(queries, vectors)
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1]))).astype(kind)
    vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1]))).astype(kind)
    lists = np.sort(vectors, axis=0)
    least, most = lists[0], lists[-1]
    active, found = np.arange(len(queries)), []
    for share in DEPTHS:
        depth = min(len(ids), math.ceil(share * len(ids)))
        from_top, from_bottom = lists[-depth], lists[depth - 1]
        up, down = np.maximum(queries[active], 0), np.minimum(queries[active], 0)
        own = query_ids[active, None] == ids
        if depth == len(ids):
            lower = upper = queries[active] @ vectors.T
        else:
            seen = np.where(vectors >= from_top, vectors, least), np.where(vectors <= from_bottom, vectors, most)
            lower = up @ seen[0].T + down @ seen[1].T
            upper = up @ np.maximum(vectors, from_top).T + down @ np.minimum(vectors, from_bottom).T
        lower = np.where(own, -np.inf, lower)
        bar = np.partition(lower, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(active), -np.inf)
        able = (upper >= bar[:, None]) & ~own
        # Reading pays until few vectors are left to score.
        done = (able.sum(axis=1) <= 8 * k) | (depth == len(ids))
        for row in np.flatnonzero(done):
            left = np.flatnonzero(able[row])
            scores = vectors[left] @ queries[active[row]]
            best = np.argsort(-scores, kind="stable")[:k]
            found.append((np.full(len(best), active[row]), ids[left[best]], scores[best].astype("int64")))
        active = active[~done]
        if not len(active):
            break
    parts = zip(*found)
    return tuple(np.concatenate(p) for p in parts) if found else (np.zeros(0, "int64"),) * 3


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` highest inner products: query_id, rank (from 1), vec_id, score.

    Both inputs hold (id long, vector array<long>) without nulls. Missing trailing
    components count as 0. Equal query rows count once; repeated vectors are each
    a result. Queries that find nothing, and empty inputs, give no row.
    """
    queries = queries.dropDuplicates(["id", "vector"])
    n_queries, n_vectors = queries.count(), vectors.count()
    groups, slots = -(-n_queries // QUERY_BLOCK) or 1, -(-n_vectors // SLOT_ROWS) or 1
    dealt = queries.select("id", "vector").repartition(groups)
    asked = map_rows(dealt, _pack, BLOCK, QUERY_BLOCK * 2).select(
        F.spark_partition_id().alias("group"), F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"),
        F.col("ids").alias("q_ids"), F.col("width").alias("q_width"), F.col("vectors").alias("q_vectors"),
    )
    held = map_rows(vectors.select("id", "vector"), _pack, BLOCK, VECTOR_BLOCK).select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"),
        F.pmod(F.xxhash64("ids"), F.lit(slots)).cast("int").alias("slot"), "ids", "width", "vectors",
    )

    def search(rows: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {"query_id": [], "query": [], "vec_id": [], "score": []}
        for q_ids, q_width, q_vectors, ids, width, block in zip(
            *(rows[c] for c in ("q_ids", "q_width", "q_vectors", "ids", "width", "vectors"))
        ):
            (names, weights), (found, values) = _unpack(q_ids, q_width, q_vectors), _unpack(ids, width, block)
            at, best, scores = search_block(names, weights, found, values, k)
            keys = np.array([zlib.crc32(w.tobytes()) for w in weights], "int64")  # tells queries of one id apart
            for name, part in zip(out, (names[at], keys[at], best, scores)):
                out[name].extend(part.tolist())
        return out

    # Each block of queries goes to every slot. That makes far more bytes than the few queries it comes
    # from, by which Spark would judge them small enough to collect and broadcast.
    pairs = held.join(asked.hint("merge"), ["group", "slot"]).select("q_ids", "q_width", "q_vectors", "ids", "width", "vectors")
    near = map_rows(pairs, search, "query_id long, query long, vec_id long, score long", 1)
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
