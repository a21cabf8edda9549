"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hookline.session import scratch_path
from hookline.sources.tables import read_table

# Rows handled together inside a task, so that very long texts never pile up.
BATCH_ROWS = 512
# Bytes that Spark hands a Python worker at once. Its default of 64 MB is held several times over,
# on both sides, while a batch of texts is converted.
BATCH_BYTES = 8 << 20
# Bytes of a row group in stored tables. A task holds one whole while it writes, and texts are large.
ROW_GROUP_BYTES = 32 << 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table: doc_id and text first, then whatever else it has."""
    return read_table(spark, folder, "documents")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Cuts the lineage the way ``checkpoint()`` does, but as a columnar table whose
    columns can be pruned. It survives the loss of any executor.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession) -> None:
    """Let this session hand Python workers at most ``BATCH_BYTES`` at once."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


_cache: list = ["", {}]


def worker_cache(kind: str) -> dict:
    """What this Python worker keeps between tasks for one kind of work; asking for another kind frees it."""
    if _cache[0] != kind:
        _cache[:] = [kind, {}]
        give_back_memory()
    return _cache[1]


def give_back_memory() -> None:
    """Return memory that this process has freed to the system, where its C library can."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def ascii_lower(text: str) -> str:
    """Lower-case A-Z and nothing else."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def map_rows(
    df: DataFrame, handle: Callable[[dict[str, list]], dict[str, object]], schema: str, rows: int = BATCH_ROWS
) -> DataFrame:
    """Apply ``handle`` to column lists of at most ``rows`` rows inside each task.

    ``handle`` maps input columns (as Python lists) to output columns (lists or
    arrays); it may return any number of rows.
    """
    bound_batches(df.sparkSession)
    arrow = to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                out = handle(batch.slice(at, rows).to_pydict())
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)
        give_back_memory()

    return df.mapInArrow(run, schema)


def map_groups(
    df: DataFrame, key: str, handle: Callable[[pa.Table], pa.RecordBatch], schema: str, rows: int = 1
) -> DataFrame:
    """Apply ``handle`` to tables that hold whole groups of equal ``key`` (a long), in key order.

    A table holds one group, or several until there are at least ``rows`` rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            starts = np.flatnonzero(np.diff(rest[key].to_numpy())) + 1
            at = 0
            for start in starts.tolist():
                if start - at >= rows:
                    yield handle(rest.slice(at, start - at))
                    at = start
            rest = rest.slice(at)  # its last group may go on
        if rest is not None and rest.num_rows:
            yield handle(rest)
        give_back_memory()

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)
