"""Jobs that profile the feature table and the labelled URL list, and split it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.functions.features import FEATURE_NAMES
from hookline.operators import profile, splits
from hookline.plans.urls import CLEAN_ROWS_SQL, clean_labeled, features_of_clean
from hookline.session import checkpoint_root
from hookline.sources.tables import tables_mark

NUMERIC_COLUMNS = ["label", *FEATURE_NAMES]
LENGTH_QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


_FEATURE_ROWS: dict[tuple[str, str], DataFrame] = {}


def feature_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Feature table rows with ``line_no`` and ``dataset``.

    The feature table is the one expensive input every profile and model job
    shares, so it is computed once per session and state of the tables, and written
    to the shared checkpoint folder; later jobs read the stored rows.
    """
    key = (spark.sparkContext.applicationId, tables_mark(spark, tables))
    if key not in _FEATURE_ROWS:
        checkpoint_root(spark)
        _FEATURE_ROWS[key] = features_of_clean(spark, tables, keep=["line_no", "dataset"]).checkpoint()
    return _FEATURE_ROWS[key]


def column_profile(spark: SparkSession, tables: str) -> DataFrame:
    rows = feature_rows(spark, tables).select("url", *NUMERIC_COLUMNS)
    return profile.column_profile(rows)


def describe_features(spark: SparkSession, tables: str) -> DataFrame:
    return profile.describe(feature_rows(spark, tables), NUMERIC_COLUMNS)


def describe_features_approx(spark: SparkSession, tables: str) -> DataFrame:
    return profile.describe(feature_rows(spark, tables), NUMERIC_COLUMNS, approx_accuracy=10_000)


def class_balance(spark: SparkSession, tables: str, dataset: str | None = None) -> DataFrame:
    rows = clean_labeled(spark, tables)
    if dataset is not None:
        rows = rows.filter(F.col("dataset") == dataset)
    return profile.class_balance(rows)


def feature_histograms(spark: SparkSession, tables: str) -> DataFrame:
    return profile.histograms(feature_rows(spark, tables), NUMERIC_COLUMNS)


def feature_correlations(spark: SparkSession, tables: str) -> DataFrame:
    return profile.correlations(feature_rows(spark, tables), NUMERIC_COLUMNS)


def url_tokens(spark: SparkSession, tables: str) -> DataFrame:
    return profile.url_tokens(clean_labeled(spark, tables))


def url_length_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    return profile.length_quantiles(clean_labeled(spark, tables), LENGTH_QUANTILES)


def training_rows(spark: SparkSession, tables: str) -> DataFrame:
    return clean_labeled(spark, tables).filter(F.col("dataset") == "training")


def stratified_split(spark: SparkSession, tables: str, seed: int = splits.DEFAULT_SEED) -> DataFrame:
    """Training rows split 80/20 into train and test within each class."""
    return splits.stratified_split(training_rows(spark, tables), seed=seed).select("line_no", "label", "split")


def stratified_folds(spark: SparkSession, tables: str, seed: int = splits.DEFAULT_SEED) -> DataFrame:
    split = splits.stratified_split(training_rows(spark, tables), seed=seed)
    train = split.filter(F.col("split") == "train")
    return splits.stratified_folds(train, seed=seed).select("line_no", "label", "fold")


def split_by_url(spark: SparkSession, tables: str, seed: int = splits.DEFAULT_SEED) -> DataFrame:
    return splits.split_by_url(training_rows(spark, tables), seed=seed).select("line_no", "url", "split")


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.
CLASS_BALANCE_SQL = f"""
WITH c AS ({CLEAN_ROWS_SQL}), n AS (SELECT label, count(*) AS rows FROM c GROUP BY label)
SELECT label, CASE label WHEN 0 THEN 'phishing' ELSE 'legitimate' END AS class_name, rows::BIGINT AS rows,
       floor((rows * 20000 + (SELECT sum(rows) FROM n)) / (2 * (SELECT sum(rows) FROM n))) / 100.0 AS percent
FROM n
"""

URL_TOKENS_SQL = f"""
WITH c AS ({CLEAN_ROWS_SQL}),
t AS (SELECT label, lower(unnest(regexp_extract_all(url, '\\p{{L}}{{2,}}'))) AS token FROM c),
n AS (SELECT label, token, count(*) AS occurrences FROM t WHERE token NOT IN ('http', 'https', 'www', 'com') GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY occurrences DESC, token) AS rank FROM n)
SELECT label::INTEGER AS label, token, occurrences::BIGINT AS occurrences, rank::INTEGER AS rank FROM r WHERE rank <= 200
"""
