"""Remove passages that occur more than once, by longest-previous-factor arrays.

A passage counts when at least ``length`` bytes in a row also start somewhere else. Sorting
all suffixes of a corpus at once is not needed to find them. Each window of ``length``
bytes picks an anchor, its gram with the smallest hash, so equal windows pick the
same gram at the same place. Windows of neighbouring starts mostly share their
anchor; together they are a run. Only runs that share their gram can hold equal windows.

Runs with the same bytes throughout are settled by counting. Of the others, one per
content is brought together with those of the same gram. There their suffixes are
sorted, and the next and previous smaller positions in that order give each window's
earlier match, as in a longest-previous-factor array cut off at ``length``. A gram
with very many runs is dealt in blocks, each pair of which meets in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hookline.llm.common import map_groups, map_rows, materialize

LENGTH = 200
GRAM = 48
BLOCK = 512
# Bytes of context that are sorted together.
SORT_ROWS = 4096
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(715517).integers(1, 1 << 63, 256, dtype="uint64")
_powers = [np.ones(1, "uint64"), np.ones(1, "uint64")]
RUN = "doc long, version long, first int, count int, gram long, content long"


def _grow_powers(size: int) -> None:
    """Powers of the hash base and of its inverse, up to ``size``."""
    if len(_powers[0]) < size:
        size = max(size, 2 * len(_powers[0]))
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, "uint64")
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def find_runs(texts: list[bytes], length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: (text index, first window, windows, gram hash, content hash)."""
    data = np.frombuffer(b"".join(texts), "u1")
    if len(data) < length:
        return (np.zeros(0, "int64"),) * 5
    _grow_powers(len(data) + 1)
    sums = np.concatenate([np.zeros(1, "uint64"), np.cumsum(_BYTES[data] * _powers[0][: len(data)], dtype="uint64")])
    grams = _mix((sums[gram:] - sums[:-gram]) * _powers[1][: len(data) - gram + 1])
    # The smallest gram of every window, by doubling the reach.
    low, at = (grams >> np.uint64(32)).astype("uint32"), np.arange(len(grams), dtype="int32")
    reach, wanted = 1, length - gram + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        other = low[step:] < low[:-step]
        at, low = np.where(other, at[step:], at[:-step]), np.minimum(low[step:], low[:-step])
        reach += step
    ends = np.cumsum([len(t) for t in texts])
    starts = ends - [len(t) for t in texts]
    # Windows lie within one text.
    firsts = [np.arange(a, b - length + 1) for a, b in zip(starts.tolist(), ends.tolist()) if b - a >= length]
    if not firsts:
        return (np.zeros(0, "int64"),) * 5
    window = np.concatenate(firsts)
    anchor = at[window]
    cut = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(window) != 1)) + 1
    begin = np.concatenate([[0], cut])
    count = np.diff(np.concatenate([begin, [len(window)]]))
    first, anchor = window[begin], anchor[begin]
    text = np.searchsorted(ends, first, side="right")
    content = (sums[first + count + length - 1] - sums[first]) * _powers[1][first]
    content = _mix(content + (count * 65536 + anchor - first).astype("uint64") * np.uint64(_BASE))
    return text, first - starts[text], count, grams[anchor].view("int64"), content.view("int64")


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The rank of every suffix of ``data`` (non-negative integers) by its first ``length`` items; equal ones share it."""
    ranks, reach = np.unique(data, return_inverse=True)[1], 1
    while reach < length:
        step = min(reach, length - reach)
        following = np.concatenate([ranks[step:] + 1, np.zeros(min(step, len(ranks)), ranks.dtype)])[: len(ranks)]
        ranks = np.unique(ranks * (len(ranks) + 2) + following, return_inverse=True)[1]
        reach += step
    return ranks


def repeated_windows(ranks: np.ndarray, order: np.ndarray, keep_first: bool) -> np.ndarray:
    """Which windows also occur elsewhere, or earlier if the first is kept.

    In suffix order, windows of equal rank are neighbours. One of them has an earlier
    match unless its ``order`` is the smallest among them.
    """
    by_suffix = np.lexsort((order, ranks))
    same = np.diff(ranks[by_suffix]) == 0
    found = np.zeros(len(ranks), bool)
    found[by_suffix[1:][same]] = True
    if not keep_first:
        found[by_suffix[:-1][same]] = True
    return found


def _to_spans(marked: np.ndarray) -> np.ndarray:
    """(first, end) of each stretch of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype("i1"))).reshape(-1, 2)


def repeated_spans(keyed: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """(doc, version, first, count) of windows that repeat; ``keyed`` has doc, version and text."""

    def cut(rows: dict[str, list]) -> dict[str, object]:
        text, first, count, gram, content = find_runs([_encode(t) for t in rows["text"]], length, min(GRAM, length))
        doc, version = (np.array(rows[c], "int64")[text] for c in ("doc", "version"))
        return {"doc": doc, "version": version, "first": first, "count": count, "gram": gram, "content": content}

    runs = materialize(map_rows(keyed, cut, RUN), "runs")
    shared = runs.groupBy("gram").count().where("count > 1").select("gram")
    runs = materialize(runs.join(shared, "gram"), "shared-runs")
    one = F.min(F.struct("doc", "version", "first", "count")).alias("one")
    contents = materialize(runs.groupBy("gram", "content").agg(F.count("*").alias("copies"), one), "contents")
    copied = runs.join(contents.where("copies > 1").select("gram", "content", "one"), ["gram", "content"])
    if keep_first:
        copied = copied.where(F.struct("doc", "version", "first", "count") > F.col("one"))
    copied = copied.select("doc", "version", "first", "count")

    blocks = contents.groupBy("gram").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n"))
    asked = contents.join(blocks.where("n > 1").select("gram", "blocks"), "gram")
    asked = asked.groupBy(F.col("one.doc").alias("doc"), F.col("one.version").alias("version")).agg(
        F.collect_list(F.struct(F.col("one.first").alias("first"), F.col("one.count").alias("count"), "gram", "blocks")).alias("runs")
    )

    def show(rows: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {k: [] for k in ("doc", "version", "first", "count", "gram", "blocks", "context")}
        for doc, version, text, wanted in zip(rows["doc"], rows["version"], rows["text"], rows["runs"]):
            data = _encode(text)
            for run in wanted:
                context = data[run["first"] : run["first"] + run["count"] + length - 1]
                for name, value in zip(out, (doc, version, run["first"], run["count"], run["gram"], run["blocks"], context)):
                    out[name].append(value)
        return out

    schema = "doc long, version long, first int, count int, gram long, blocks int, context binary"
    shown = map_rows(keyed.dropDuplicates(["doc", "version"]).join(asked, ["doc", "version"]), show, schema)
    own = F.pmod(F.xxhash64("doc", "first"), F.col("blocks")).cast("int")
    met = shown.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumn("group", F.xxhash64("gram", F.least("own", "other"), F.greatest("own", "other")))

    def compare(table: pa.Table) -> pa.RecordBatch:
        contexts, group = table["context"].to_pylist(), np.unique(table["group"].to_numpy(), return_inverse=True)[1]
        sizes = np.array([len(c) for c in contexts])
        data = np.frombuffer(b"".join(contexts), "u1").astype("int64") + 256 * np.repeat(group, sizes)
        starts, count = np.cumsum(sizes) - sizes, table["count"].to_numpy().astype("int64")
        window = np.repeat(starts - (np.cumsum(count) - count), count) + np.arange(count.sum())
        place = np.lexsort((table["first"].to_numpy(), table["version"].to_numpy(), table["doc"].to_numpy()))
        order = np.empty(len(place), "int64")
        order[place] = np.arange(len(place))
        order = np.repeat(order, count) * (1 << 32) + window
        marked = np.zeros(len(data), bool)
        marked[window] = repeated_windows(suffix_ranks(data, length)[window], order, keep_first)
        spans = _to_spans(marked)  # contexts end in length - 1 bytes where no window starts
        of = np.searchsorted(starts, spans[:, 0], side="right") - 1
        first = table["first"].to_numpy()[of] + spans[:, 0] - starts[of]
        columns = (table["doc"].to_numpy()[of], table["version"].to_numpy()[of], first, spans[:, 1] - spans[:, 0])
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
            names=["doc", "version", "first", "count"],
        )

    met = met.select("group", "doc", "version", "first", "count", "context")
    return copied.union(map_groups(met, "group", compare, "doc long, version long, first int, count int", SORT_ROWS))


def _encode(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, ``spans`` removed as (first, end) and the bytes ``kept``.

    Every byte in a string of ``length`` bytes that also starts elsewhere in the table
    is removed; with ``keep_first``, the earliest place by doc_id and position keeps it.
    Strings are judged on the input. A null text is empty; equal rows repeat each other.
    """
    keyed = docs.select(
        F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("version"),
        F.col("doc_id"), "text",
    )
    found = repeated_spans(keyed.select("doc", "version", "text"), length, keep_first)
    found = found.groupBy("doc", "version").agg(F.collect_list(F.struct("first", "count")).alias("found"))

    def remove(rows: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {"doc_id": rows["doc_id"], "n_bytes": [], "spans": [], "kept": []}
        for text, found in zip(rows["text"], rows["found"]):
            data = np.frombuffer(_encode(text), "u1")
            gone = np.zeros(len(data), bool)
            for span in found or ():
                gone[span["first"] : span["first"] + span["count"] + length - 1] = True
            out["n_bytes"].append(len(data))
            out["spans"].append([{"first": a, "end": b} for a, b in _to_spans(gone).tolist()])
            out["kept"].append(data[~gone].tobytes())
        return out

    joined = keyed.join(found, ["doc", "version"], "left").select("doc_id", "text", "found")
    return map_rows(joined, remove, "doc_id long, n_bytes long, spans array<struct<first: long, end: long>>, kept binary")
