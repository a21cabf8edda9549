"""Pack documents' tokens into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut; every other piece stays whole. Pieces
above a third of the capacity are large: at most two share a sequence, so they are
paired greedily, longest first with the longest partner that still fits. The rest
go, longest first, into the tightest gap that holds them.

Only the number of pieces of each length matters to that plan, and there are at
most ``capacity`` lengths, so the plan is made from a histogram and its size does
not depend on the corpus. Pieces then find their places by their rank within their
length, counted per task and summed over tasks.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hookline.llm.common import map_rows, materialize
from hookline.llm.tokens import encoder
from hookline.operators.common import bounded_broadcast

CAPACITY = 1024
PIECES = "doc_id long, piece int, start long, length long, ids binary, task long, slot long"
# For each length, which of its pieces (by rank) go into which run of sequences that are filled alike.
_RUN = pa.struct([(name, pa.int64()) for name in ("low", "high", "copies", "sequence", "offset")])
PLAN = pa.schema([("length", pa.int64()), ("runs", pa.list_(_RUN))])


def cut_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces (doc_id, piece, start, length, ids, task, slot) of at most ``capacity`` tokens.

    Each document is its text's ids and then ``end_id``; a null text is empty. Of a
    document that has to be cut, the first piece is the one that may be short.
    ``ids`` holds little-endian unsigned 32-bit integers. ``slot`` counts the earlier
    pieces of the same length that the same ``task`` cut.
    """
    end = np.array([end_id], "<u4").tobytes()
    cut_before: dict[int, Counter[int]] = defaultdict(Counter)  # pieces by length, of each task

    def cut(rows: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {k: [] for k in ("doc_id", "piece", "start", "length", "ids", "task", "slot")}
        task = TaskContext.get().partitionId()
        seen = cut_before[task]
        for doc, ids in zip(rows["doc_id"], encoder(vocabulary).encode(rows["text"])):
            ids += end
            n = len(ids) // 4
            edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
            for k, (a, b) in enumerate(zip(edges, edges[1:])):
                for name, value in zip(out, (doc, k, a, b - a, ids[4 * a : 4 * b], task, seen[b - a])):
                    out[name].append(value)
                seen[b - a] += 1
        return out

    return map_rows(docs.select("doc_id", "text"), cut, PIECES)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[tuple[int, int]]]]:
    """Sequences for ``counts`` pieces of each length, as (how many alike, [(length, copies), ...])."""
    left = [counts.get(n, 0) for n in range(capacity + 1)]
    gaps: dict[int, list[tuple[int, list[tuple[int, int]]]]] = defaultdict(list)
    third = capacity // 3
    for a in range(capacity, third, -1):
        b = min(a, capacity - a)
        while left[a] and b > third:
            pairs = left[a] // 2 if a == b else min(left[a], left[b])
            if pairs:
                left[a] -= pairs
                left[b] -= pairs
                gaps[capacity - a - b].append((pairs, [(a, 1), (b, 1)]))
            b -= 1
        if left[a]:
            gaps[capacity - a].append((left[a], [(a, 1)]))
            left[a] = 0
    for size in range(third, 0, -1):
        for gap in range(size, capacity):
            while left[size] and gaps[gap]:
                many, held = gaps[gap].pop()
                left[size] = _fill(gaps, many, held, gap, size, left[size])
        if left[size]:
            many = -(-left[size] // (capacity // size))
            left[size] = _fill(gaps, many, [], capacity, size, left[size])
    return [group for gap in sorted(gaps) for group in gaps[gap]]


def _fill(gaps, many: int, held: list[tuple[int, int]], gap: int, size: int, left: int) -> int:
    """Put up to ``left`` pieces of ``size`` into ``many`` sequences with ``gap`` free; returns what is left."""
    each = gap // size
    full = min(many, left // each)
    if full:
        gaps[gap - each * size].append((full, [*held, (size, each)]))
        left -= full * each
        many -= full
    if many and left:  # fewer than one sequence takes
        gaps[gap - left * size].append((1, [*held, (size, left)]))
        left, many = 0, many - 1
    if many:
        gaps[gap].append((many, held))
    return left


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` of ``cut_documents`` with sequence_id and offset, and without task and slot.

    Columns may have been added or dropped, but for length, task and slot. An empty
    table gives an empty result. Equal pieces are separate pieces.
    """
    columns = [c for c in pieces.columns if c not in ("task", "slot")]
    row = F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row")
    numbered = materialize(pieces.select(row, "length", "task", "slot"), "pieces")
    sums = numbered.groupBy("length", "task").agg(F.count("*").alias("many"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("length", "task", F.coalesce(F.sum("many").over(before), F.lit(0)).alias("before"), "many")
    # At most one row per length comes to the driver.
    counts = {r["length"]: r["n"] for r in sums.groupBy("length").agg(F.sum("many").alias("n")).collect()}

    runs: dict[int, list[dict[str, int]]] = defaultdict(list)
    taken: dict[int, int] = defaultdict(int)
    sequence = 0
    for many, held in plan_sequences(counts, capacity):
        offset = 0
        for size, copies in held:
            high = taken[size] + many * copies
            runs[size].append({"low": taken[size], "high": high, "copies": copies, "sequence": sequence, "offset": offset})
            taken[size] = high
            offset += size * copies
        sequence += many
    # As an Arrow table, because Spark would start further Python workers to read Python rows.
    plan = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist([{"length": size, "runs": found} for size, found in runs.items()], schema=PLAN)
    )
    placed = (
        numbered.join(bounded_broadcast(sums.drop("many")), ["length", "task"])
        .join(F.broadcast(plan), "length")  # at most ``capacity`` rows
        .withColumn("rank", F.col("before") + F.col("slot"))
        .withColumn("run", F.element_at(F.filter("runs", lambda r: (r.low <= F.col("rank")) & (F.col("rank") < r.high)), 1))
        .withColumn("rank", F.col("rank") - F.col("run.low"))
    )
    return placed.select(
        *(F.col(f"row.`{c}`") for c in columns),
        (F.col("run.sequence") + F.floor(F.col("rank") / F.col("run.copies"))).cast("long").alias("sequence_id"),
        (F.col("run.offset") + F.pmod(F.col("rank"), F.col("run.copies")) * F.col("length")).cast("long").alias("offset"),
    )
