"""Small shared operator helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side we are willing to ship to every executor by hint.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the side's row count.

    Above the bound the plain DataFrame is returned, and the optimizer (with AQE)
    chooses a shuffle join instead.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before heavy per-row work on an under-partitioned source.

    A large table arrives in many scan partitions and passes through unchanged;
    a small one (say, a single Parquet row group) would otherwise leave the whole
    projection to one task, so it is dealt round-robin into one partition per core.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Fail before any job runs when a required column is missing."""
    have = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.lower() not in have]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


def column_ci(df: DataFrame, name: str) -> str:
    """The first column whose trimmed name equals ``name`` ignoring case."""
    for c in df.columns:
        if c.strip().lower() == name.lower():
            return c
    raise ValueError(f"input lacks required column: {name}")
