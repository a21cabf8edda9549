"""Reproducible stratified splits and folds with exact per-class counts.

Rows are ordered within their class by a seeded hash of a stable key (then by
the key), so the split depends only on the data and the seed, never on
partitioning. Exact positions come from ``ranking.positions``: counts per
(class, hash bucket) give offsets, and rows are ranked only inside their
bucket, so no task holds a whole class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hookline.functions.hashing import hash_bucket, seeded_unit_hash
from hookline.operators.cleaning import dedupe_first
from hookline.operators.ranking import positions

DEFAULT_SEED = 42
DEFAULT_TEST_SHARE = 0.2
BUCKET_BITS = 12


def _positions(df: DataFrame, label: str, key: str, seed: int) -> DataFrame:
    u = seeded_unit_hash(seed, key)
    tagged = df.withColumn("__u", u)
    ranked = positions(
        tagged,
        groups=[label],
        buckets=[hash_bucket(F.col("__u"), BUCKET_BITS)],
        order=[F.col("__u"), F.col(key)],
        out_col="__pos",
    )
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
    return ranked.join(F.broadcast(sizes), label).drop("__u")


def _test_count(n: F.Column, share: float) -> F.Column:
    """round(share * n) with halves up, in exact integer arithmetic for shares with few decimals."""
    scale = 10_000
    s = int(round(share * scale))
    return F.floor((n * (2 * s) + scale) / (2 * scale))


def stratified_split(
    df: DataFrame, label: str = "label", key: str = "line_no", seed: int = DEFAULT_SEED,
    test_share: float = DEFAULT_TEST_SHARE, out_col: str = "split",
) -> DataFrame:
    """Add ``split`` = 'test' for exactly round(share * n) rows of every class, else 'train'."""
    ranked = _positions(df, label, key, seed)
    is_test = F.col("__pos") < _test_count(F.col("__n"), test_share)
    return ranked.withColumn(out_col, F.when(is_test, F.lit("test")).otherwise(F.lit("train"))).drop("__pos", "__n")


def stratified_folds(
    df: DataFrame, k: int = 3, label: str = "label", key: str = "line_no", seed: int = DEFAULT_SEED, out_col: str = "fold"
) -> DataFrame:
    """Add ``fold`` in 0..k-1; per class, fold sizes differ by at most one."""
    ranked = _positions(df, label, key, seed + 1)
    return ranked.withColumn(out_col, (F.col("__pos") % k).cast("int")).drop("__pos", "__n")


def split_by_url(
    df: DataFrame, label: str = "label", url: str = "url", order: str = "line_no", seed: int = DEFAULT_SEED,
    test_share: float = DEFAULT_TEST_SHARE,
) -> DataFrame:
    """Stratified split of URLs (class of each URL's first row) that keeps all rows of a URL together."""
    first = dedupe_first(df, url, order, [label]).select(url, label)
    decided = stratified_split(first, label=label, key=url, seed=seed, test_share=test_share)
    return df.join(decided.select(url, "split"), url, "inner")
