"""URL table to feature table.

Decoding, splitting and the suffix split are projected once per row and shared
by all 27 features, which then land in a single projection: no Python worker,
no shuffle, only broadcast joins against the small suffix-rules table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hookline.functions.features import FEATURE_NAMES, FeatureBuilder, UrlContext, feature_columns
from hookline.functions.urls import decode_url, url_parts
from hookline.operators.common import spread
from hookline.operators.domains import split_domains

PART_COLUMNS = ["scheme", "netloc", "path", "query", "fragment"]
DOMAIN_COLUMNS = ["subdomain", "domain", "suffix"]


def decode_urls(df: DataFrame, url_col: str = "url", out_col: str = "decoded") -> DataFrame:
    """Add the stripped, once-decoded URL."""
    return df.withColumn(out_col, decode_url(F.col(url_col)))


def split_urls(df: DataFrame, decoded_col: str = "decoded") -> DataFrame:
    """Add scheme, netloc, path, query and fragment of the decoded URL."""
    parts = url_parts(F.col(decoded_col))
    return df.select("*", *[parts[p].alias(p) for p in PART_COLUMNS])


def url_context(decoded_col: str = "decoded") -> UrlContext:
    return UrlContext(
        u=F.col(decoded_col),
        scheme=F.col("scheme"),
        netloc=F.col("netloc"),
        path=F.col("path"),
        query=F.col("query"),
        fragment=F.col("fragment"),
        subdomain=F.col("subdomain"),
        domain=F.col("domain"),
        suffix=F.col("suffix"),
    )


def with_url_parts(df: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """Decoded URL, its parts and its suffix split, side by side with the input columns."""
    out = decode_urls(spread(df), url_col, "decoded")
    out = split_urls(out, "decoded")
    return split_domains(out, "decoded", rules)


def url_features(
    df: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    keep: list[str] | None = None,
    builders: Mapping[str, FeatureBuilder] | None = None,
) -> DataFrame:
    """``keep`` columns, the decoded URL as ``url``, then the chosen features in order."""
    keep = keep or []
    parts = with_url_parts(df, rules, url_col)
    ctx = url_context("decoded")
    return parts.select(*[F.col(c) for c in keep if c != "url"], F.col("decoded").alias("url"), *feature_columns(ctx, builders))


FEATURE_TABLE_COLUMNS = ["url", "label", *FEATURE_NAMES]


def feature_table(labeled: DataFrame, rules: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Feature rows of a clean labelled table: keep columns, url (decoded), label, then F1-F27."""
    keep = keep or []
    parts = with_url_parts(labeled, rules, "url")
    ctx = url_context("decoded")
    return parts.select(
        *[F.col(c) for c in keep],
        F.col("decoded").alias("url"),
        F.col("label").cast("int").alias("label"),
        *feature_columns(ctx),
    )
