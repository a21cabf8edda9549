"""Jobs that question labels, data and trained models before they are relied on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hookline.functions.text import strip
from hookline.operators import blocklist, cleaning, featurize, metrics
from hookline.plans import evaluation, exposure, models, urls
from hookline.plans.profiling import NUMERIC_COLUMNS, feature_rows
from hookline.session import scratch_path
from hookline.sources.tables import BLOCKLIST_ENTRIES, CRAWL_PAGES, FEED_SNAPSHOTS, read_table

SETS = ("training", "evaluation")


def _stripped(spark: SparkSession, tables: str, table: str, column: str) -> DataFrame:
    """The distinct texts of one column as ``url``, without white space around them."""
    return read_table(spark, tables, table, [column]).select(strip(F.col(column)).alias("url")).distinct()


def dataset_shift(spark: SparkSession, tables: str) -> DataFrame:
    """How far training and evaluation rows differ, per column of the feature table.

    ``shift`` is the Kolmogorov-Smirnov distance of the two distributions: 0 for equal
    ones, 1 if they do not overlap. Equal values are counted before anything is sorted.
    """
    rows = feature_rows(spark, tables).select("dataset", *(F.col(c).cast("double").alias(c) for c in NUMERIC_COLUMNS))
    label = F.col("label")
    moments = []
    for c in NUMERIC_COLUMNS:
        parts = [F.lit(c).alias("column")]
        for s in SETS:
            own, truth = (F.when(F.col("dataset") == s, x) for x in (F.col(c), label))
            varied = (F.min(own) < F.max(own)) & (F.min(truth) < F.max(truth))
            together = F.try_divide(F.covar_pop(own, truth), F.stddev_pop(own) * F.stddev_pop(truth))
            parts += [F.avg(own).alias(f"mean_{s}"), F.when(varied, together).alias(f"label_correlation_{s}")]
        moments.append(F.struct(*parts))
    profile = rows.agg(F.array(*moments).alias("all")).select(F.inline("all"))

    pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in NUMERIC_COLUMNS))).alias("at")
    counts = [F.count(F.when(F.col("dataset") == s, True)).alias(s) for s in SETS]
    values = rows.select("dataset", pairs).select("dataset", "at.*").groupBy("column", "value").agg(*counts)
    upto, whole = Window.partitionBy("column").orderBy("value"), Window.partitionBy("column")
    shares = [F.try_divide(F.sum(s).over(upto), F.sum(s).over(whole)) for s in SETS]
    shift = values.select("column", F.abs(shares[0] - shares[1]).alias("gap")).groupBy("column").agg(F.max("gap").alias("shift"))
    return profile.join(F.broadcast(shift), "column", "left").select(
        "column", *(f"mean_{s}" for s in SETS), *(f"label_correlation_{s}" for s in SETS), "shift"
    )


def label_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled URLs whose label another source contradicts, with the sources that do.

    A legitimate URL is contradicted by the feed and the blocklist, a phishing one by the
    crawl, and either by another row of the list with the same URL and the other label.
    """
    rows = urls.clean_labeled(spark, tables).select("line_no", "url", "label")
    listed = blocklist.first_matches(read_table(spark, tables, BLOCKLIST_ENTRIES)).select("url").distinct()
    known = {"in_feed": _stripped(spark, tables, FEED_SNAPSHOTS, "url"), "listed": listed, "in_crawl": _stripped(spark, tables, CRAWL_PAGES, "page")}
    by_url = rows.groupBy("url").agg((F.min("label") < F.max("label")).alias("other_label"))
    for flag, found in known.items():
        by_url = by_url.join(found.withColumn(flag, F.lit(True)), "url", "left")
    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in ("in_feed", "listed", "in_crawl", "other_label")]
    flagged = by_url.select("url", *flags)
    doubt = F.when(F.col("label") == 1, F.col("in_feed") | F.col("listed")).otherwise(F.col("in_crawl")) | F.col("other_label")
    return rows.join(flagged, "url").where(doubt).select("line_no", "url", "label", "in_feed", "listed", "in_crawl", "other_label")


def unseen_domain_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Every trained model's recall per class, by how much of an evaluation URL training also held."""
    seen = exposure.evaluation_overlap(spark, tables).select("line_no", "seen")
    scored = models.model_scores(spark, tables).where("set = 'evaluation'").join(seen, "line_no")
    right = (F.col("pred_label") == F.col("true_label")).cast("double")
    return scored.groupBy("model", "seen", F.col("true_label").alias("label")).agg(F.count("*").alias("rows"), F.avg(right).alias("recall"))


def detector_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Trained models, the blocklist and outside detectors on the evaluation URLs that all of them judged."""
    truth = cleaning.dedupe_first(evaluation.evaluation_truth(spark, tables), "url", "line_no", ["label"])
    truth = truth.select("url", "line_no", F.col("label").alias("true_label")).checkpoint()
    trained = models.model_scores(spark, tables).where("set = 'evaluation'").join(truth.select("line_no", "url"), "line_no")
    listed = blocklist.label_by_matches(truth, blocklist.first_matches(read_table(spark, tables, BLOCKLIST_ENTRIES)))
    outside = evaluation.all_verdicts(spark, tables).groupBy("detector", "url").agg(F.min("label").alias("pred_label"))
    verdicts = reduce(DataFrame.unionByName, [
        trained.select(F.col("model").alias("detector"), "url", "pred_label"),
        listed.select(F.lit("blocklist").alias("detector"), "url", F.col("label").alias("pred_label")), outside,
    ])
    judged = verdicts.join(truth, "url").select("detector", "url", "true_label", "pred_label").checkpoint()
    detectors = verdicts.select("detector").distinct().count()
    common = judged.groupBy("url").count().where(F.col("count") == detectors).select("url")
    pairs = judged.join(common, "url")
    scores = metrics.cell_counts(pairs, ["detector"]).select("detector", F.col("n").alias("urls")).join(metrics.accuracy(pairs, ["detector"]), "detector")
    scores = scores.join(metrics.f1_for(pairs, ["detector"], 0), "detector")
    # One row per detector, so a single window partition stays tiny.
    place = F.row_number().over(Window.orderBy(F.desc("accuracy"), "detector"))
    return scores.select("detector", "urls", "accuracy", F.col("f1").alias("f1_phishing"), place.alias("position"))


def crawl_false_alarms(spark: SparkSession, tables: str, model: str = "forest", alarms_out: str | None = None) -> DataFrame:
    """How often a trained classifier takes crawled pages for phishing, by the popularity of their site.

    Pages that the model learned from are left out. Every false alarm is written to
    ``alarms_out`` with its score.
    """
    pages = read_table(spark, tables, CRAWL_PAGES, ["page", "rank"]).select(strip(F.col("page")).alias("page"), "rank")
    learned = urls.clean_labeled(spark, tables).where("dataset = 'training'").select(F.col("url").alias("page")).distinct()
    new = pages.groupBy("page").agg(F.min("rank").alias("rank")).join(learned, "page", "left_anti")
    rows = featurize.url_features(new, urls.rules(spark, tables), url_col="page", keep=["page", "rank"])
    if model == "knn":
        rows = models.prepare(spark, tables).standardizer.transform(rows, "z").withColumn("line_no", F.xxhash64("page"))
    path = scratch_path(spark, "scored-pages")
    models.score_saved(spark, tables, model, rows).select("page", "rank", "pred_label", "phishing_score").write.parquet(path)
    scored = spark.read.parquet(path)
    alarms = scored.where("pred_label = 0").drop("pred_label")
    alarms.write.parquet(alarms_out or scratch_path(spark, "false-alarms"))
    false = F.count(F.when(F.col("pred_label") == 0, True))
    return scored.groupBy("rank").agg(
        F.count("*").alias("pages"), false.alias("false_alarms"), (false / F.count("*")).alias("false_alarm_rate")
    )
