"""Typed readers for the study's Parquet tables.

Each table lives at ``{folder}/{name}.parquet``. Readers select only the columns
a job needs, so the Parquet scan prunes the rest and filters push down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CRAWL_PAGES = "crawl_pages"
FEED_SNAPSHOTS = "feed_snapshots"
LOOKUP_REQUESTS = "lookup_requests"
BLOCKLIST_ENTRIES = "blocklist_entries"
LABELED_URLS = "labeled_urls"
DETECTOR_VERDICTS = "detector_verdicts"
SUFFIX_RULES = "suffix_rules"

TABLES = [CRAWL_PAGES, FEED_SNAPSHOTS, LOOKUP_REQUESTS, BLOCKLIST_ENTRIES, LABELED_URLS, DETECTOR_VERDICTS, SUFFIX_RULES]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan one table, optionally pruned to ``columns``."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def tables_mark(spark: SparkSession, folder: str, names: tuple[str, ...] = (LABELED_URLS, SUFFIX_RULES)) -> str:
    """Tells the present state of some tables: it changes with the names, sizes and times of their files."""
    marks, context = [folder], spark.sparkContext
    for name in names:
        path = context._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        files = path.getFileSystem(context._jsc.hadoopConfiguration()).listStatus(path)
        marks += sorted(f"{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}" for f in files)
    return "\n".join(marks)
