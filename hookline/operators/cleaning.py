"""Cleaning of labelled lists, URL lists, feed snapshots, lookup requests and verdicts.

All operators are narrow projections and filters, so they fuse into the scan's
whole-stage code and push nothing through Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hookline.functions.text import non_blank, strip
from hookline.operators.common import column_ci

FEED_COLUMNS = ["url", "discover_time", "brand", "ip_address"]


# Decimal number text, as Python's float() reads it (Java's parser also takes forms like "1d").
DECIMAL_TEXT = r"^[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?$"


def clean_label(col) -> F.Column:
    """The integer label when the stripped text reads as a number equal to 0 or 1, else null."""
    text = strip(col)
    num = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return F.when(num == 0.0, F.lit(0)).when(num == 1.0, F.lit(1)).cast("int")


def clean_labeled(df: DataFrame) -> DataFrame:
    """Rows with a non-empty stripped URL and a label numerically equal to 0 or 1.

    The URL and label columns are found by name ignoring case and surrounding
    space; a missing one fails before any job runs. ``'NA'`` is a URL like any
    other; repeats and conflicting labels are kept.
    """
    url_c = column_ci(df, "url")
    label_c = column_ci(df, "label")
    label = clean_label(F.col(label_c))
    keep = [c for c in df.columns if c not in (url_c, label_c)]
    out = df.select(*keep, strip(F.col(url_c)).alias("url"), label.alias("label"))
    return out.filter((F.col("url").isNotNull()) & (F.length("url") > 0) & F.col("label").isNotNull())


def read_url_list(df: DataFrame) -> DataFrame:
    """Stripped, non-empty URLs of a list; every other column but the URL is kept as is."""
    url_c = column_ci(df, "url")
    keep = [c for c in df.columns if c != url_c and c.lower() not in ("label",)]
    return df.filter(non_blank(F.col(url_c))).select(*keep, strip(F.col(url_c)).alias("url"))


def normalize_strings(df: DataFrame, columns: list[str]) -> DataFrame:
    """Null becomes '' and every listed column is stripped; other columns pass through."""
    exprs = []
    for c in df.columns:
        if c in columns:
            exprs.append(strip(F.coalesce(F.col(c).cast("string"), F.lit(""))).alias(c))
        else:
            exprs.append(F.col(c))
    for c in columns:
        if c not in df.columns:
            exprs.append(F.lit("").alias(c))
    return df.select(*exprs)


def read_feed(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Feed snapshot rows with every feed column as stripped text, nulls as ''."""
    cols = columns or FEED_COLUMNS
    return normalize_strings(df, cols).select("snapshot_id", *cols)


def read_lookup_requests(df: DataFrame) -> DataFrame:
    """Records with a usable URL, URL stripped; times unchanged."""
    return df.filter(non_blank("url")).select(
        "post_id", strip("url").alias("url"), "discover_time", "pulled_time"
    )


def read_verdicts(df: DataFrame) -> DataFrame:
    """``url`` (stripped) and integer ``label``; the job fails on any label other than 0 or 1."""
    label = F.col("label")
    checked = F.when(label.isin(0, 1), label.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("verdict label is not 0 or 1: "), F.coalesce(label.cast("string"), F.lit("null"))))
    )
    # The filter keeps every row; unlike a column, no query can leave it out.
    return df.filter(checked.isNotNull()).select(strip("url").alias("url"), label.cast("int").alias("label"))


def dedupe_first(df: DataFrame, key: str, order: str, value_cols: list[str]) -> DataFrame:
    """One row per key: the one with the lowest ``order`` value.

    ``min_by`` is aggregated partially before the shuffle, so a key holding a
    large share of the rows costs one row per map task, not one hot task.
    """
    packed = F.struct(*[F.col(c) for c in [order, *value_cols]])
    agg = df.groupBy(key).agg(F.min_by(packed, F.col(order)).alias("__first"))
    return agg.select(key, *[F.col(f"__first.{c}").alias(c) for c in [order, *value_cols]])
