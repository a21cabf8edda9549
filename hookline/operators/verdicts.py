"""Pairing truth labels with detector verdicts.

Truth is a cleaned labelled list; verdicts are an outside detector's export.
Both sides are keyed by the stripped URL text, compared exactly (case
matters). Joins keep every matching pair, so repeated URLs multiply, which is
what the evaluation counts; aligned variants keep one row per URL per side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hookline.functions.text import strip
from hookline.operators.cleaning import dedupe_first


def detector_rows(verdicts: DataFrame, detector: str | None = None) -> DataFrame:
    """Verdict rows (optionally of one detector) with the URL stripped."""
    v = verdicts if detector is None else verdicts.filter(F.col("detector") == detector)
    cols = [F.col("detector")] if "detector" in v.columns else []
    extra = [F.col("phishing_score")] if "phishing_score" in v.columns else []
    return v.select(*cols, strip("url").alias("url"), F.col("label").cast("int").alias("label"), *extra)


def join_verdicts(truth: DataFrame, verdicts: DataFrame, by_detector: bool = False) -> DataFrame:
    """Every (truth row, verdict row) pair on URL: ``url, true_label, pred_label`` (and detector, score)."""
    t = truth.select("url", F.col("label").alias("true_label"))
    keep = ["detector"] if by_detector and "detector" in verdicts.columns else []
    score = ["phishing_score"] if "phishing_score" in verdicts.columns else []
    v = verdicts.select(*keep, "url", F.col("label").alias("pred_label"), *score)
    return t.join(v, "url", "inner").select(*keep, "url", "true_label", "pred_label", *score)


def common_urls(truth: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Distinct URLs present on both sides."""
    return truth.select("url").intersect(verdicts.select("url"))


def label_conflicts(rows: DataFrame, source: F.Column | str) -> DataFrame:
    """Per source: distinct URLs, and URLs carrying both labels."""
    src = F.col(source) if isinstance(source, str) else source
    per_url = rows.groupBy(src.alias("source"), "url").agg(F.countDistinct("label").alias("labels"))
    return per_url.groupBy("source").agg(
        F.count(F.lit(1)).alias("urls"),
        F.count(F.when(F.col("labels") > 1, True)).alias("conflicting_urls"),
    )


def verdict_coverage(truth: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per detector: rows on each side, joined pairs, distinct URLs on each side and in common."""
    t_counts = truth.groupBy("url").agg(F.count(F.lit(1)).alias("t_n"))
    v_counts = verdicts.groupBy("detector", "url").agg(F.count(F.lit(1)).alias("v_n"))
    joined = v_counts.join(t_counts, "url", "left")
    per_detector = joined.groupBy("detector").agg(
        F.sum("v_n").alias("verdict_rows"),
        F.count(F.lit(1)).alias("verdict_urls"),
        F.coalesce(F.sum(F.col("v_n") * F.col("t_n")), F.lit(0)).alias("pairs"),
        F.count("t_n").alias("common_urls"),
    )
    totals = t_counts.agg(F.sum("t_n").alias("truth_rows"), F.count(F.lit(1)).alias("truth_urls"))
    # A global aggregate is exactly one row, so the hint is always safe.
    one = F.lit(1).alias("__one")
    joined_totals = per_detector.select("*", one).join(F.broadcast(totals.select("*", one)), "__one")
    return joined_totals.select(
        "detector",
        F.coalesce(F.col("truth_rows"), F.lit(0)).cast("long").alias("truth_rows"),
        F.col("verdict_rows").cast("long"),
        F.col("pairs").cast("long"),
        F.coalesce(F.col("truth_urls"), F.lit(0)).cast("long").alias("truth_urls"),
        F.col("verdict_urls").cast("long"),
        F.col("common_urls").cast("long"),
    )


def align_tables(truth: DataFrame, verdicts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides cut to their common URLs, one row per URL each.

    Truth keeps its lowest ``line_no`` per URL; verdicts keep label 0 before 1.
    """
    common = common_urls(truth, verdicts)
    t = truth.join(common, "url", "left_semi")
    v = verdicts.join(common, "url", "left_semi")
    t1 = dedupe_first(t, "url", "line_no", ["label"])
    v1 = v.groupBy("url").agg(F.min("label").alias("label"))
    return t1, v1
