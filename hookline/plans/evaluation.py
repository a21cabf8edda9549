"""Jobs that score outside detectors against the labelled evaluation list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.operators import cleaning, metrics, verdicts
from hookline.session import scratch_path
from hookline.sources import files
from hookline.sources.tables import DETECTOR_VERDICTS, LABELED_URLS, read_table
from hookline.functions.text import WHITESPACE_SQL as _WS
from hookline.plans.urls import CLEAN_ROWS_SQL as _CLEAN

DEFAULT_DETECTOR = "chat_model"


def evaluation_truth(spark: SparkSession, tables: str) -> DataFrame:
    clean = cleaning.clean_labeled(read_table(spark, tables, LABELED_URLS))
    return clean.filter(F.col("dataset") == "evaluation").select("line_no", "url", "label")


def all_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    return verdicts.detector_rows(read_table(spark, tables, DETECTOR_VERDICTS))


def read_verdicts(spark: SparkSession, tables: str, detector: str = DEFAULT_DETECTOR) -> DataFrame:
    """One detector's verdicts as (url, label); fails on labels other than 0 or 1."""
    raw = read_table(spark, tables, DETECTOR_VERDICTS).filter(F.col("detector") == detector)
    return cleaning.read_verdicts(raw)


def join_verdicts(spark: SparkSession, tables: str, detector: str = DEFAULT_DETECTOR) -> DataFrame:
    """Truth and verdict label of every matching (truth row, verdict row) pair of one detector."""
    v = verdicts.detector_rows(read_table(spark, tables, DETECTOR_VERDICTS), detector)
    return verdicts.join_verdicts(evaluation_truth(spark, tables), v.drop("phishing_score")).select(
        "url", "true_label", "pred_label"
    )


def _pairs(spark: SparkSession, tables: str) -> DataFrame:
    return verdicts.join_verdicts(evaluation_truth(spark, tables), all_verdicts(spark, tables), by_detector=True)


def common_urls(spark: SparkSession, tables: str, detector: str = DEFAULT_DETECTOR) -> DataFrame:
    v = verdicts.detector_rows(read_table(spark, tables, DETECTOR_VERDICTS), detector)
    return verdicts.common_urls(evaluation_truth(spark, tables), v)


def label_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Per source (the labelled list, then each detector): distinct URLs and URLs with both labels."""
    clean = cleaning.clean_labeled(read_table(spark, tables, LABELED_URLS)).select("url", "label")
    truth = clean.select(F.lit("labeled").alias("source"), "url", "label")
    v = all_verdicts(spark, tables).select(F.col("detector").alias("source"), "url", "label")
    return verdicts.label_conflicts(truth.unionByName(v), "source").select(
        "source", F.col("urls").cast("long"), F.col("conflicting_urls").cast("long")
    )


def verdict_coverage(spark: SparkSession, tables: str) -> DataFrame:
    return verdicts.verdict_coverage(evaluation_truth(spark, tables), all_verdicts(spark, tables))


def accuracy(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.accuracy(_pairs(spark, tables), ["detector"])


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.confusion_matrix(_pairs(spark, tables), ["detector"])


def classification_report(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.classification_report(_pairs(spark, tables), ["detector"])


def _scored_pairs(spark: SparkSession, tables: str) -> DataFrame:
    scored = all_verdicts(spark, tables).filter(F.col("phishing_score").isNotNull())
    return verdicts.join_verdicts(evaluation_truth(spark, tables), scored, by_detector=True)


def roc_curve(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.roc_curve(_scored_pairs(spark, tables), ["detector"])


def roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.roc_auc(_scored_pairs(spark, tables), ["detector"])


def verdict_roc(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.hard_label_roc(_pairs(spark, tables), ["detector"], positive=1)


def verdict_evaluation(spark: SparkSession, tables: str, detector: str = DEFAULT_DETECTOR) -> DataFrame:
    """One detector's scorecard as (metric, value) rows."""
    truth = evaluation_truth(spark, tables)
    v = verdicts.detector_rows(read_table(spark, tables, DETECTOR_VERDICTS), detector).drop("phishing_score")
    pairs = verdicts.join_verdicts(truth, v)
    t_conf = verdicts.label_conflicts(truth.select("url", "label"), F.lit("t"))
    v_conf = verdicts.label_conflicts(v.select("url", "label"), F.lit("v"))
    counts = metrics.cell_counts(pairs, [])
    c = {k: F.col(k) for k in ("n00", "n01", "n10", "n11")}
    p0, r0, f0, _ = metrics._class_stats(c, 0)
    p1, r1, f1, _ = metrics._class_stats(c, 1)
    n = F.col("n")
    card = counts.select(
        F.lit(1).alias("k"),
        n.alias("matched_rows"),
        metrics._div0(c["n00"] + c["n11"], n).alias("accuracy"),
        p0.alias("precision_0"), r0.alias("recall_0"), f0.alias("f1_0"),
        p1.alias("precision_1"), r1.alias("recall_1"), f1.alias("f1_1"),
        ((r0 + r1) / 2).alias("auc"),
    )
    sides = (
        truth.agg(F.count(F.lit(1)).alias("truth_rows")).select(F.lit(1).alias("k"), "*")
        .join(v.agg(F.count(F.lit(1)).alias("verdict_rows")).select(F.lit(1).alias("k"), "*"), "k")
        .join(t_conf.select(F.lit(1).alias("k"), F.col("conflicting_urls").alias("truth_conflicts")), "k", "left")
        .join(v_conf.select(F.lit(1).alias("k"), F.col("conflicting_urls").alias("verdict_conflicts")), "k", "left")
    )
    wide = sides.join(card, "k")
    names = [
        "truth_conflicts", "verdict_conflicts", "truth_rows", "verdict_rows", "matched_rows", "accuracy",
        "precision_0", "recall_0", "f1_0", "precision_1", "recall_1", "f1_1", "auc",
    ]
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias("value")) for m in names])
    return wide.select(F.inline(rows))


def align_evaluation_sets(
    spark: SparkSession, tables: str, detector: str = DEFAULT_DETECTOR, out_dir: str | None = None
) -> DataFrame:
    """Both sides cut to common URLs, one row per URL each; joined labels returned.

    Writes ``truth``, ``verdicts`` and ``report`` (rows before and after on each side) to new
    folders below ``out_dir``.
    """
    truth = evaluation_truth(spark, tables)
    v = verdicts.detector_rows(read_table(spark, tables, DETECTOR_VERDICTS), detector).drop("phishing_score")
    t1, v1 = verdicts.align_tables(truth, v)
    base = out_dir or scratch_path(spark, "aligned")
    files.write_new_table(t1.select("url", "label"), f"{base}/truth", "parquet")
    files.write_new_table(v1.select("url", "label"), f"{base}/verdicts", "parquet")
    a, b = spark.read.parquet(f"{base}/truth"), spark.read.parquet(f"{base}/verdicts")
    sides = {"truth_before": truth, "truth_after": a, "verdicts_before": v, "verdicts_after": b}
    files.report_counts(spark, {side: rows.count() for side, rows in sides.items()}, f"{base}/report")
    return a.select("url", F.col("label").alias("true_label")).join(b.select("url", F.col("label").alias("pred_label")), "url")


def detector_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """All outside detectors on the deduplicated evaluation labels with one family of metrics."""
    truth = cleaning.dedupe_first(evaluation_truth(spark, tables), "url", "line_no", ["label"])
    v = all_verdicts(spark, tables)
    # First verdict per (detector, url) by label, then score with nulls first.
    order = F.struct(F.col("label"), F.col("phishing_score").isNotNull().cast("int"), F.col("phishing_score"))
    first = v.groupBy("detector", "url").agg(F.min_by(F.struct("label", "phishing_score"), order).alias("m"))
    v1 = first.select("detector", "url", F.col("m.label").alias("label"), F.col("m.phishing_score").alias("phishing_score"))
    pairs = verdicts.join_verdicts(truth, v1, by_detector=True)
    base = pairs.groupBy("detector").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg((F.col("true_label") == F.col("pred_label")).cast("double")).alias("accuracy"),
        F.min(F.col("phishing_score").isNotNull()).alias("all_scored"),
    )
    f1 = metrics.f1_for(pairs, ["detector"], positive=0).withColumnRenamed("f1", "f1_phishing")
    score_auc = metrics.roc_auc(pairs.filter(F.col("phishing_score").isNotNull()), ["detector"]).withColumnRenamed("auc", "score_auc")
    hard = metrics.hard_label_roc(pairs, ["detector"], positive=0).filter(F.col("point") == 1).select(
        "detector", F.col("auc").alias("hard_auc")
    )
    out = base.join(f1, "detector").join(score_auc, "detector", "left").join(hard, "detector")
    return out.select(
        "detector",
        F.col("pairs").cast("long"),
        "accuracy",
        "f1_phishing",
        F.when(F.col("all_scored"), F.col("score_auc")).otherwise(F.col("hard_auc")).alias("auc"),
    )


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

_TRUTH = f"SELECT line_no, url, label FROM ({_CLEAN}) WHERE dataset = 'evaluation'"
_VERDICTS = f"SELECT detector, trim(url, {_WS}) AS url, label, phishing_score FROM detector_verdicts"
_PAIRS = f"""
SELECT v.detector, t.url, t.label AS true_label, v.label AS pred_label, v.phishing_score
FROM ({_TRUTH}) t JOIN ({_VERDICTS}) v ON t.url = v.url
"""

READ_VERDICTS_SQL = f"SELECT url, label FROM ({_VERDICTS}) WHERE detector = '{DEFAULT_DETECTOR}'"

JOIN_VERDICTS_SQL = f"SELECT url, true_label, pred_label FROM ({_PAIRS}) WHERE detector = '{DEFAULT_DETECTOR}'"

COMMON_URLS_SQL = f"""
SELECT url FROM ({_TRUTH}) INTERSECT SELECT url FROM ({_VERDICTS}) WHERE detector = '{DEFAULT_DETECTOR}'
"""

LABEL_CONFLICTS_SQL = f"""
WITH s AS (SELECT 'labeled' AS source, url, label FROM ({_CLEAN})
           UNION ALL SELECT detector, url, label FROM ({_VERDICTS})),
u AS (SELECT source, url, count(DISTINCT label) AS k FROM s GROUP BY ALL)
SELECT source, count(*)::BIGINT AS urls, count(*) FILTER (WHERE k > 1)::BIGINT AS conflicting_urls FROM u GROUP BY source
"""

VERDICT_COVERAGE_SQL = f"""
WITH t AS ({_TRUTH}), v AS ({_VERDICTS}),
d AS (SELECT detector, count(*) AS verdict_rows, count(DISTINCT url) AS verdict_urls FROM v GROUP BY detector),
p AS (SELECT v.detector, count(*) AS pairs FROM t JOIN v ON t.url = v.url GROUP BY v.detector),
c AS (SELECT v.detector, count(DISTINCT v.url) AS common_urls FROM v WHERE v.url IN (SELECT url FROM t) GROUP BY v.detector)
SELECT d.detector, (SELECT count(*) FROM t)::BIGINT AS truth_rows, d.verdict_rows::BIGINT AS verdict_rows,
       coalesce(p.pairs, 0)::BIGINT AS pairs, (SELECT count(DISTINCT url) FROM t)::BIGINT AS truth_urls,
       d.verdict_urls::BIGINT AS verdict_urls, coalesce(c.common_urls, 0)::BIGINT AS common_urls
FROM d LEFT JOIN p USING (detector) LEFT JOIN c USING (detector)
"""

ACCURACY_SQL = f"""
SELECT detector, avg(CASE WHEN true_label = pred_label THEN 1.0 ELSE 0.0 END) AS accuracy FROM ({_PAIRS}) GROUP BY detector
"""

CONFUSION_MATRIX_SQL = f"""
WITH p AS ({_PAIRS}),
grid AS (SELECT d.detector, t.true_label, q.pred_label
         FROM (SELECT DISTINCT detector FROM p) d, (VALUES (0), (1)) t(true_label), (VALUES (0), (1)) q(pred_label))
SELECT g.detector, g.true_label::INTEGER AS true_label, g.pred_label::INTEGER AS pred_label,
       count(p.url)::BIGINT AS pairs
FROM grid g LEFT JOIN p ON p.detector = g.detector AND p.true_label = g.true_label AND p.pred_label = g.pred_label
GROUP BY ALL
"""

ROC_AUC_SQL = f"""
WITH p AS (SELECT * FROM ({_PAIRS}) WHERE phishing_score IS NOT NULL),
s AS (SELECT detector, phishing_score, count(*) FILTER (WHERE true_label = 0) AS pos,
             count(*) FILTER (WHERE true_label <> 0) AS neg FROM p GROUP BY ALL),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY detector ORDER BY phishing_score
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
             sum(pos) OVER (PARTITION BY detector) AS P, sum(neg) OVER (PARTITION BY detector) AS N FROM s)
SELECT detector, CASE WHEN max(P) > 0 AND max(N) > 0
       THEN sum(pos * (neg_below + 0.5 * neg)) / (max(P) * max(N)) END AS auc
FROM c GROUP BY detector
"""

VERDICT_ROC_SQL = f"""
WITH p AS ({_PAIRS}),
r AS (SELECT detector,
             count(*) FILTER (WHERE true_label = 1 AND pred_label = 1) / nullif(count(*) FILTER (WHERE true_label = 1), 0) AS tpr,
             count(*) FILTER (WHERE true_label = 0 AND pred_label = 1) / nullif(count(*) FILTER (WHERE true_label = 0), 0) AS fpr
      FROM p GROUP BY detector)
SELECT detector, pt.point::INTEGER AS point,
       CASE pt.point WHEN 0 THEN 0.0 WHEN 1 THEN fpr ELSE 1.0 END AS fpr,
       CASE pt.point WHEN 0 THEN 0.0 WHEN 1 THEN tpr ELSE 1.0 END AS tpr,
       (1.0 + tpr - fpr) / 2 AS auc
FROM r, (VALUES (0), (1), (2)) pt(point)
"""
