"""Jobs over labelled URL lists: cleaning, decoding, splitting and the feature table.

Each job takes a session and the folder holding the study's tables and returns
a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.functions.features import (
    COUNT_FEATURES,
    DOMAIN_FEATURES,
    FEATURE_NAMES,
    KEYWORD_FEATURES,
    PART_FEATURES,
    feature_columns,
)
from hookline.operators import cleaning
from hookline.operators.featurize import PART_COLUMNS, feature_table, url_context, with_url_parts
from hookline.session import scratch_path
from hookline.sources import files
from hookline.sources.tables import LABELED_URLS, SUFFIX_RULES, read_table
from hookline.functions.text import WHITESPACE_SQL as _WS
from hookline.operators.cleaning import DECIMAL_TEXT as _DEC


def labeled(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, LABELED_URLS)


def rules(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, SUFFIX_RULES, ["rule", "section"])


def clean_labeled(spark: SparkSession, tables: str) -> DataFrame:
    """Clean labelled rows: stripped non-empty URL, label 0 or 1."""
    out = cleaning.clean_labeled(labeled(spark, tables))
    return out.select("line_no", "url", "label", "dataset")


def read_url_list(spark: SparkSession, tables: str) -> DataFrame:
    """Stripped, non-empty URLs of the labelled list, repeats kept."""
    out = cleaning.read_url_list(labeled(spark, tables).select("line_no", "url"))
    return out.select("line_no", "url")


def _parts(spark: SparkSession, tables: str) -> DataFrame:
    return with_url_parts(read_url_list(spark, tables), rules(spark, tables), "url")


def decode_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Each listed URL stripped and percent-decoded once."""
    from hookline.operators.featurize import decode_urls as decode

    return decode(read_url_list(spark, tables)).select("line_no", "url", "decoded")


def split_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Scheme, netloc, path, query and fragment of each decoded URL."""
    from hookline.operators.featurize import decode_urls as decode
    from hookline.operators.featurize import split_urls as split

    return split(decode(read_url_list(spark, tables))).select("line_no", *PART_COLUMNS)


def split_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Subdomain, registrable domain and public suffix of each decoded URL's host."""
    return _parts(spark, tables).select("line_no", "subdomain", "domain", "suffix")


def _feature_subset(spark: SparkSession, tables: str, names: list[str]) -> DataFrame:
    from hookline.functions.features import FEATURE_BUILDERS

    chosen = {n: FEATURE_BUILDERS[n] for n in names}
    return _parts(spark, tables).select("line_no", *feature_columns(url_context("decoded"), chosen))


def url_count_features(spark: SparkSession, tables: str) -> DataFrame:
    """Character-count features of each decoded URL."""
    return _feature_subset(spark, tables, COUNT_FEATURES)


def url_part_features(spark: SparkSession, tables: str) -> DataFrame:
    """Features read from the parsed parts of each decoded URL."""
    return _feature_subset(spark, tables, PART_FEATURES)


def url_keyword_features(spark: SparkSession, tables: str) -> DataFrame:
    """Word-list features of each decoded URL."""
    return _feature_subset(spark, tables, KEYWORD_FEATURES)


def url_domain_features(spark: SparkSession, tables: str) -> DataFrame:
    """Suffix-based features of each decoded URL."""
    return _feature_subset(spark, tables, DOMAIN_FEATURES)


def features_of_clean(spark: SparkSession, tables: str, keep: list[str] | None = None) -> DataFrame:
    """Feature rows of every clean labelled row (not written anywhere)."""
    clean = cleaning.clean_labeled(labeled(spark, tables))
    return feature_table(clean, rules(spark, tables), keep=keep if keep is not None else ["line_no"])


FEATURE_TABLE_ORDER = ["line_no", "url", "label", *FEATURE_NAMES]


def append_feature_table(df: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Append feature rows in the fixed column order; an existing target must have that order."""
    spark = df.sparkSession
    existing = files.target_columns(spark, target, fmt)
    if existing is not None and [c.strip() for c in existing] != FEATURE_TABLE_ORDER:
        raise ValueError("feature table at target has a different column order")
    files.append_table(df.select(*FEATURE_TABLE_ORDER), target, fmt)


def url_feature_table(spark: SparkSession, tables: str, target: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Compute the 27-feature table of the clean labelled list and append it to ``target``.

    Without a target, a new table is created under the session's checkpoint
    folder. The returned DataFrame reads the written table back.
    """
    path = target or scratch_path(spark, "feature_table")
    rows = features_of_clean(spark, tables)
    append_feature_table(rows, path, fmt)
    if fmt == "parquet":
        return spark.read.parquet(path).select(*FEATURE_TABLE_ORDER)
    return rows.select(*FEATURE_TABLE_ORDER)


def dedupe_first_per_url(spark: SparkSession, tables: str) -> DataFrame:
    """First clean row per URL in file order."""
    clean = cleaning.clean_labeled(labeled(spark, tables))
    return cleaning.dedupe_first(clean, "url", "line_no", ["label"]).select("url", "line_no", "label")


def export_evaluation_urls(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Write the evaluation URLs, unlabelled, as a one-column CSV with a header; return them."""
    clean = cleaning.clean_labeled(labeled(spark, tables))
    urls = clean.filter(F.col("dataset") == "evaluation").select("url")
    path = target or scratch_path(spark, "evaluation_urls")
    files.write_new_table(urls, path, "csv")
    return files.read_csv(spark, path).select("url")


def write_by_label(spark: SparkSession, tables: str, phishing_out: str | None = None, legitimate_out: str | None = None) -> DataFrame:
    """Append clean label-0 rows to the phishing output and label-1 rows to the legitimate one.

    Returns the rows that this run wrote per label.
    """
    written = _split_by_class(spark, tables, phishing_out, legitimate_out)
    return written.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))


def _split_by_class(spark: SparkSession, tables: str, phishing_out: str | None, legitimate_out: str | None) -> DataFrame:
    clean = cleaning.clean_labeled(labeled(spark, tables)).select("line_no", "url", "label")
    p_out = phishing_out or scratch_path(spark, "phishing")
    l_out = legitimate_out or scratch_path(spark, "legitimate")
    staged = clean.checkpoint()
    for label, path in ((0, p_out), (1, l_out)):
        files.append_table(staged.filter(F.col("label") == label).select("url", "label"), path, "parquet")
    return staged


def split_labeled_by_class(
    spark: SparkSession, tables: str, phishing_out: str | None = None, legitimate_out: str | None = None, report_out: str | None = None
) -> DataFrame:
    """Clean the list, write each class to its own output and return the rows written.

    The rows written per class are logged and stored in ``report_out``.
    """
    written = _split_by_class(spark, tables, phishing_out, legitimate_out)
    counts = {"phishing": 0, "legitimate": 0}
    for label, rows in written.groupBy("label").count().collect():
        counts["legitimate" if label else "phishing"] = rows
    files.report_counts(spark, counts, report_out or scratch_path(spark, "class-counts"))
    return written.select("line_no", "url", "label")


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

CLEAN_ROWS_SQL = f"""
SELECT line_no, trim(url, {_WS}) AS url,
       CAST(TRY_CAST(trim(label, {_WS}) AS DOUBLE) AS INTEGER) AS label, dataset
FROM labeled_urls
WHERE url IS NOT NULL AND length(trim(url, {_WS})) > 0
  AND regexp_matches(trim(label, {_WS}), '{_DEC}')
  AND TRY_CAST(trim(label, {_WS}) AS DOUBLE) IN (0, 1)
"""

CLEAN_LABELED_SQL = CLEAN_ROWS_SQL

READ_URL_LIST_SQL = f"""
SELECT line_no, trim(url, {_WS}) AS url FROM labeled_urls
WHERE url IS NOT NULL AND length(trim(url, {_WS})) > 0
"""

DEDUPE_FIRST_PER_URL_SQL = f"""
WITH c AS ({CLEAN_ROWS_SQL})
SELECT url, min(line_no) AS line_no, arg_min(label, line_no) AS label FROM c GROUP BY url
"""

EXPORT_EVALUATION_URLS_SQL = f"WITH c AS ({CLEAN_ROWS_SQL}) SELECT url FROM c WHERE dataset = 'evaluation'"

WRITE_BY_LABEL_SQL = f"WITH c AS ({CLEAN_ROWS_SQL}) SELECT label, count(*)::BIGINT AS rows FROM c GROUP BY label"

SPLIT_LABELED_BY_CLASS_SQL = f"WITH c AS ({CLEAN_ROWS_SQL}) SELECT line_no, url, label FROM c"
