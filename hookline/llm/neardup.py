"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

Documents are sets of word shingles. Equal sets form one class, so that copies cost no
comparisons. Classes that agree in a whole band of their MinHash signature are
candidates. A candidate pair's signatures are compared batch by batch; it is dropped as
soon as the posterior probability that its similarity reaches the threshold falls below
``MISS``. What is left is verified on the full shingle sets.

Large groups must not be expanded into all their pairs. First every member of a band's
bucket is compared with one pivot, another one in each band, which connects nearly all
of a group. Then only pairs are compared whose components still differ, in blocks that
split large buckets over many tasks. They are verified there, and only links that join
components come out. Pairs inside one component cannot change it.
"""

from __future__ import annotations

import math
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hookline.llm.common import map_groups, map_rows, materialize, worker_cache
from hookline.llm.graph import components
from hookline.operators.common import bounded_broadcast

SHINGLE_WORDS = 5
THRESHOLD = 80  # percent
# 40 bands of 5 hashes: a pair right at 80 per cent shares none with a probability of 1e-7.
HASHES, BAND_HASHES = 200, 5
BATCH = 40
MISS = 1e-6
BLOCK = 1024
PAIRS_AT_ONCE = 16384
_MIX = np.uint64(0x9E3779B97F4A7C15)
_NUMBERS = np.random.default_rng(20240229).integers(1, 1 << 63, (2, HASHES), dtype="uint64")
_FACTORS, _SHIFTS = _NUMBERS[0] | np.uint64(1), _NUMBERS[1]


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of ``size`` words.

    Words are what stands between ASCII white space, with A-Z lower-cased. With fewer
    words, all of them are one shingle; without any, there is none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    known = worker_cache("shingles")
    if len(known) > 250_000:
        known.clear()
    for w in words:
        if w not in known:
            known[w] = int.from_bytes(blake2b(w, digest_size=8).digest(), "little")
    values = np.fromiter((known[w] for w in words), "uint64", len(words))
    size = min(size, len(values))
    if not size:
        return values
    n = len(values) - size + 1
    total = np.full(n, size, "uint64")
    for k in range(size):
        total = (total ^ values[k : k + n]) * _MIX
        total ^= total >> np.uint64(32)
    return np.unique(total)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The MinHash signature of a shingle set."""
    low = np.full(HASHES, np.iinfo("uint64").max, "uint64")
    for at in range(0, len(hashes), 256):
        low = np.minimum(low, (hashes[at : at + 256, None] * _FACTORS + _SHIFTS).min(axis=0))
    return low >> np.uint64(24)


def least_matches(compared: int, threshold: float, miss: float = MISS) -> int:
    """The fewest equal hashes among ``compared`` for which a pair stays a candidate.

    With a uniform prior, the posterior probability that the similarity reaches the
    threshold after m matches is that of at most m successes in ``compared`` + 1 trials.
    """
    total = 0.0
    for m in range(compared + 1):
        total += math.comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if total >= miss:
            return m
    return compared


def _survive(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of two sketch matrices stay candidates, comparing a batch of hashes at a time."""
    rows, matches = np.arange(len(left)), np.zeros(len(left), "int32")
    for end in range(BATCH, HASHES + 1, BATCH):
        matches = matches + (left[rows, end - BATCH : end] == right[rows, end - BATCH : end]).sum(axis=1)
        kept = matches >= least_matches(end, threshold)
        rows, matches = rows[kept], matches[kept]
    return rows


def _sketches(column: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(column), "u1").reshape(-1, HASHES)


def describe_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per row: doc_id, n_shingles, digest of the set, keys of its bands, one byte per signature hash."""

    def describe(rows: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {"doc_id": rows["doc_id"], "n_shingles": [], "digest": [], "bands": [], "sketch": []}
        for text in rows["text"]:
            found = shingles(text, size)
            low = signature(found).reshape(-1, BAND_HASHES)
            keys = np.arange(len(low), dtype="uint64") * _MIX
            for k in range(BAND_HASHES):
                keys = (keys ^ low[:, k]) * _MIX
                keys ^= keys >> np.uint64(32)
            out["n_shingles"].append(len(found))
            out["digest"].append(blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            out["bands"].append(keys.view("int64"))
            out["sketch"].append(low.astype("u1").tobytes())
        return out

    schema = "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary"
    return map_rows(docs.select("doc_id", "text"), describe, schema)


def _screen(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """The candidate pairs (a, b) whose signatures leave the threshold possible."""
    sketches = classes.select("id", "sketch")
    both = pairs.join(sketches.toDF("a", "left"), "a").join(sketches.toDF("b", "right"), "b").select("a", "b", "left", "right")

    def screen(rows: dict[str, list]) -> dict[str, list]:
        kept = _survive(_sketches(rows["left"]), _sketches(rows["right"]), threshold)
        return {"a": np.array(rows["a"])[kept], "b": np.array(rows["b"])[kept]}

    return map_rows(both, screen, "a long, b long", 4096)


def _sets(ids: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """(id, set) with the full shingle set of each document in ``ids`` (one column)."""
    asked = bounded_broadcast(ids.toDF("doc_id").distinct())

    def gather(rows: dict[str, list]) -> dict[str, list]:
        return {"id": rows["doc_id"], "set": [shingles(t, size).tobytes() for t in rows["text"]]}

    sets = map_rows(docs.select("doc_id", "text").join(asked, "doc_id", "left_semi"), gather, "id long, set binary")
    return materialize(sets, "shingle-sets")


def _verify(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold."""
    sets = _sets(pairs.select(F.explode(F.array("a", "b"))), docs, size)
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b").select("a", "b", "left", "right")

    def verify(rows: dict[str, list]) -> dict[str, list]:
        kept = []
        for k, (left, right) in enumerate(zip(rows["left"], rows["right"])):
            x, y = np.frombuffer(left, "uint64"), np.frombuffer(right, "uint64")
            shared = len(np.intersect1d(x, y, assume_unique=True))
            if 100 * shared >= percent * (len(x) + len(y) - shared):
                kept.append(k)
        return {"a": [rows["a"][k] for k in kept], "b": [rows["b"][k] for k in kept]}

    return map_rows(both, verify, "a long, b long")


def _candidates(group: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of a block's pairs that lie in different components and pass the signature test, by first row.

    A pair that shares several buckets is reported for that of its first common band only. The
    bands' whole keys tell which that is: signature bytes may agree where the buckets differ.
    """
    ids, component, band = group["id"].to_numpy(), group["component"].to_numpy(), group["band"][0].as_py()
    keys = group["bands"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    sketch, upper, alone = _sketches(group["sketch"].to_pylist()), group["upper"].to_numpy(), group["alone"][0].as_py()
    left, right = (np.arange(len(ids)),) * 2 if alone else (np.flatnonzero(upper), np.flatnonzero(~upper))
    found = [(left[:0], left[:0])]
    step = max(1, PAIRS_AT_ONCE // max(1, len(right)))
    for at in range(0, len(left), step):
        a, b = (x.ravel() for x in np.meshgrid(left[at : at + step], right, indexing="ij"))
        apart = component[a] != component[b]
        if alone:
            apart &= ids[a] < ids[b]
        a, b = a[apart], b[apart]
        kept = _survive(sketch[a], sketch[b], threshold)
        a, b = a[kept], b[kept]
        first = (keys[a] == keys[b]).argmax(axis=1) == band
        found.append((a[first], b[first]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _joining_links(group: pa.Table, threshold: float, percent: int) -> tuple[list[int], list[int]]:
    """Verified links (a, b) that join a block's components: one for each two that meet, not one for each pair."""
    a, b = _candidates(group, threshold)
    ids, component = group["id"].to_numpy(), group["component"].to_numpy().copy()
    sets = [np.frombuffer(x, "uint64") for x in group["set"].to_pylist()]
    sizes = np.array([len(x) for x in sets])
    ends = np.cumsum(sizes)
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    links: tuple[list[int], list[int]] = ([], [])
    firsts, starts = np.unique(a, return_index=True)
    for x, others in zip(firsts, np.split(b, starts[1:])):
        others = others[component[others] != component[x]]
        if not len(others):
            continue
        held = np.zeros(len(values), bool)
        held[place[ends[x] - sizes[x] : ends[x]]] = True
        shared = np.add.reduceat(held[place], ends - sizes, dtype="int64")[others]
        others = others[100 * shared >= percent * (sizes[x] + sizes[others] - shared)]
        met, first = np.unique(component[others], return_index=True)
        links[0].extend([ids[x]] * len(met))
        links[1].extend(ids[others[first]])
        component[np.isin(component, met)] = component[x]
    return links


def _cross_links(members: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between components that share buckets; ``members`` has (band, bucket, id, component).

    Large buckets are compared in pairs of blocks. Members of a bucket's largest component
    have blocks of their own, which meet only those of the others. A first pass over the signatures finds
    the members that have a candidate at all; only these meet again with their full sets.
    Pairs never leave their block: what comes out are the links that join components.
    """
    mixed = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    members = members.join(mixed.where("low <> high").select("bucket"), "bucket")
    counts = members.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.max("n").alias("mains"), F.sum("n").alias("size")
    )
    small = F.col("size") <= BLOCK
    blocks = counts.select(
        "bucket", "main", F.when(small, 1).otherwise(F.ceil((F.col("size") - F.col("mains")) / BLOCK)).cast("int").alias("rest"),
        F.when(small, 0).otherwise(F.ceil(F.col("mains") / BLOCK)).cast("int").alias("main_blocks"),
    )
    in_main = (F.col("component") == F.col("main")) & (F.col("main_blocks") > 0)
    number = F.abs(F.xxhash64("id") % (1 << 31))
    own = F.when(in_main, F.col("rest") + number % F.greatest("main_blocks", F.lit(1))).otherwise(number % F.col("rest")).cast("int")
    last = F.when(in_main, F.col("rest")).otherwise(F.col("rest") + F.col("main_blocks")) - 1
    placed = members.join(blocks, "bucket").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    placed = placed.select(
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "band", "id", "component",
        (F.col("own") > F.col("other")).alias("upper"), (F.col("own") == F.col("other")).alias("alone"),
    ).join(classes.select("id", "bands", "sketch"), "id")
    columns = ["group", "band", "id", "component", "upper", "alone", "bands", "sketch"]

    def screen(group: pa.Table) -> pa.RecordBatch:
        rows = group.select(columns).take(np.unique(np.concatenate(_candidates(group, percent / 100)))).combine_chunks()
        return pa.RecordBatch.from_arrays([pa.array(rows[c].to_pylist(), rows[c].type) for c in columns], names=columns)

    def link(group: pa.Table) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in _joining_links(group, percent / 100, percent)], names=["a", "b"])

    schema = "group long, band int, id long, component long, upper boolean, alone boolean, bands array<long>, sketch binary"
    left = materialize(map_groups(placed, "group", screen, schema), "cross-members")
    return map_groups(left.join(_sets(left.select("id"), docs, size), "id"), "group", link, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = THRESHOLD) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Documents are linked when their shingle sets share at least ``percent`` per cent of
    their union. ``component_id`` is the smallest doc_id that links lead to; the document
    that has it is ``kept``. Documents without words are linked with nothing.
    """
    threshold = percent / 100
    described = materialize(describe_sets(docs, size), "signatures")
    classes = described.where("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")
    )
    classes = materialize(classes, "classes")
    members = classes.select("id", F.posexplode("bands").alias("band", "bucket"))
    pivots = members.groupBy("bucket").agg(F.min_by("id", F.xxhash64("id", "bucket")).alias("pivot"), F.count("*").alias("n")).where("n > 1")
    stars = members.join(pivots, "bucket").where("id <> pivot")
    stars = stars.select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()
    tried = materialize(_screen(stars, classes, threshold), "pivot-pairs")
    links = materialize(_verify(tried, docs, size, percent), "pivot-links")
    found = components(links)

    placed = members.join(found, "id", "left").select("band", "bucket", "id", F.coalesce("component", "id").alias("component"))
    found = components(found.toDF("a", "b").union(_cross_links(placed, classes, docs, size, percent)))

    joined = classes.select("digest", "id").join(found, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return described.select("doc_id", "n_shingles", "digest").join(joined, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = THRESHOLD) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates; rows with a null doc_id stay."""
    copies = materialize(near_duplicates(docs, size, percent).where("NOT kept").select("doc_id"), "copies")
    return docs.join(bounded_broadcast(copies.distinct()), "doc_id", "left_anti")
