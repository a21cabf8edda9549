"""Jobs that run the two streams over the study's tables and return their output.

The tables are single Parquet files; file streams read a directory or a glob,
so the source is a glob matching exactly the table's file. Output, state and
checkpoints go to a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hookline.session import scratch_path
from hookline.sources import files
from hookline.sources.tables import BLOCKLIST_ENTRIES, FEED_SNAPSHOTS, LOOKUP_REQUESTS, read_table
from hookline.streaming import feed_watch, lookup_stream

FEED_LOG_COLUMNS = ["url", "discover_time", "brand", "first_seen"]


def table_glob(folder: str, name: str) -> str:
    """A glob that matches exactly ``{folder}/{name}.parquet``."""
    return f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def feed_new_entries_stream(spark: SparkSession, tables: str, base: str | None = None) -> DataFrame:
    """Run the feed watcher over the snapshot table and return every emitted row."""
    root = base or scratch_path(spark, "feed_watch")
    log = f"{root}/log"
    if not files.exists(spark, log):
        files.write_header_only(spark, FEED_LOG_COLUMNS, log)
    feed_watch.watch_feed(spark, table_glob(tables, FEED_SNAPSHOTS), f"{root}/out", log, f"{root}/checkpoint", final=True)
    return feed_watch.read_emitted(spark, f"{root}/out")


def blocklist_lookup_stream(spark: SparkSession, tables: str, base: str | None = None) -> DataFrame:
    """Run the lookup stream over the request table and return the result table."""
    root = base or scratch_path(spark, "lookup_stream")
    entries = read_table(spark, tables, BLOCKLIST_ENTRIES)
    lookup_stream.lookup_stream(
        spark, table_glob(tables, LOOKUP_REQUESTS), entries, f"{root}/results", f"{root}/checkpoint"
    )
    return spark.read.parquet(f"{root}/results").select(*lookup_stream.RESULT_COLUMNS)
