"""Exact first-k rows and exact positions without single-task sorts.

A window over a whole group (or an unpartitioned ``orderBy().limit(k)`` with a
large k) puts the group's rows into one task. Here the rows are first counted
per coarse *bucket* whose order agrees with the sort order (a prefix of the
sort key with a hash prefix); the tiny count table gives each bucket its
offset. Buckets wholly inside the cut are taken without sorting, buckets wholly
outside are dropped, and only the one boundary bucket per group is ranked by a
window, so every task sees about n / buckets rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hookline.operators.common import bounded_broadcast

# Bound on count rows (groups x buckets) shipped by broadcast.
MAX_COUNT_ROWS = 4_000_000


def _bucket_offsets(df: DataFrame, groups: list[str], buckets: list[str]) -> DataFrame:
    counts = df.groupBy(*groups, *buckets).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*groups).orderBy(*buckets).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("__before", F.coalesce(F.sum("__n").over(w), F.lit(0)))


def first_rows(
    df: DataFrame,
    groups: list[str],
    buckets: list[Column],
    order: list[Column],
    limit: Column | int,
) -> DataFrame:
    """The first ``limit`` rows of every group in ``order`` (exact; ties beyond ``order`` arbitrary).

    ``buckets`` must be coarsenings of the leading sort keys, so that ordering by
    the buckets never contradicts ``order``. ``limit`` may be a column computed
    from the group columns (a per-group quota).
    """
    bnames = [f"__b{i}" for i in range(len(buckets))]
    tagged = df.select("*", *[b.alias(n) for b, n in zip(buckets, bnames)])
    lim = F.lit(limit) if isinstance(limit, int) else limit
    offsets = _bucket_offsets(tagged, groups, bnames).withColumn("__limit", lim)
    offsets = offsets.withColumn(
        "__fate",
        F.when(F.col("__before") + F.col("__n") <= F.col("__limit"), F.lit("all"))
        .when(F.col("__before") < F.col("__limit"), F.lit("part"))
        .otherwise(F.lit("none")),
    ).filter(F.col("__fate") != "none")
    offsets = offsets.select(*groups, *bnames, "__fate", "__before", "__limit").cache()
    side = bounded_broadcast(offsets, MAX_COUNT_ROWS)
    joined = tagged.join(side, [*groups, *bnames], "inner")
    whole = joined.filter(F.col("__fate") == "all")
    part = joined.filter(F.col("__fate") == "part")
    w = Window.partitionBy(*groups, *bnames).orderBy(*order)
    part = part.withColumn("__rn", F.row_number().over(w)).filter(
        F.col("__rn") <= F.col("__limit") - F.col("__before")
    ).drop("__rn")
    out = whole.unionByName(part)
    return out.drop(*bnames, "__fate", "__before", "__limit")


def positions(
    df: DataFrame,
    groups: list[str],
    buckets: list[Column],
    order: list[Column],
    out_col: str = "position",
) -> DataFrame:
    """Exact 0-based position of every row within its group in ``order``.

    Rows are ranked inside (group, bucket) partitions and shifted by the bucket's
    offset, so the largest task holds one bucket, not one group.
    """
    bnames = [f"__b{i}" for i in range(len(buckets))]
    tagged = df.select("*", *[b.alias(n) for b, n in zip(buckets, bnames)])
    offsets = _bucket_offsets(tagged, groups, bnames).select(*groups, *bnames, "__before").cache()
    side = bounded_broadcast(offsets, MAX_COUNT_ROWS)
    w = Window.partitionBy(*groups, *bnames).orderBy(*order)
    ranked = tagged.withColumn("__rn", F.row_number().over(w))
    joined = ranked.join(side, [*groups, *bnames], "inner")
    return joined.withColumn(out_col, (F.col("__before") + F.col("__rn") - 1).cast("long")).drop(
        *bnames, "__before", "__rn"
    )
