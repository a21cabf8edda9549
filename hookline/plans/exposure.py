"""Jobs that follow phishing URLs through feed and blocklist, and that question the evaluation list itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hookline.functions.text import WHITESPACE_SQL as _WS
from hookline.functions.text import non_blank, strip
from hookline.functions.times import feed_time_to_instant
from hookline.operators import cleaning
from hookline.operators.blocklist import COUNTED_THREAT_TYPES
from hookline.operators.domains import url_host
from hookline.operators.featurize import FEATURE_TABLE_COLUMNS, decode_urls, feature_table, with_url_parts
from hookline.plans import evaluation, feeds, sampling, urls
from hookline.plans.urls import CLEAN_ROWS_SQL as _CLEAN
from hookline.session import scratch_path
from hookline.sources import files
from hookline.sources.tables import BLOCKLIST_ENTRIES, CRAWL_PAGES, FEED_SNAPSHOTS, LOOKUP_REQUESTS, read_table


def feed_spells(spark: SparkSession, tables: str) -> DataFrame:
    """Per URL, its unbroken runs of snapshots; a run that reaches the newest snapshot is still open."""
    feed = read_table(spark, tables, FEED_SNAPSHOTS)
    listed = feed.filter(non_blank("url")).select(strip("url").alias("url"), "snapshot_id").distinct()
    by_time = Window.partitionBy("url").orderBy("snapshot_id")
    runs = listed.withColumn("run", F.col("snapshot_id") - F.row_number().over(by_time)).groupBy("url", "run").agg(
        F.min("snapshot_id").alias("first_snapshot"), F.max("snapshot_id").alias("last_snapshot"), F.count(F.lit(1)).alias("snapshots")
    )
    newest = feed.agg(F.max("snapshot_id").alias("last_snapshot")).withColumn("open", F.lit(True))
    spell = F.row_number().over(Window.partitionBy("url").orderBy("first_snapshot")).cast("int")
    return runs.join(F.broadcast(newest), "last_snapshot", "left").select(  # one row
        "url", spell.alias("spell"), "first_snapshot", "last_snapshot", "snapshots", F.coalesce("open", F.lit(False)).alias("open")
    )


def _first_listings(spark: SparkSession, tables: str) -> DataFrame:
    counted = read_table(spark, tables, BLOCKLIST_ENTRIES).filter(F.col("threat_type").isin(COUNTED_THREAT_TYPES))
    return counted.groupBy(F.col("threat.url").alias("url")).agg(F.min("listed_at").alias("listed_at"))


def blocklist_delay(spark: SparkSession, tables: str) -> DataFrame:
    """Per feed URL, the seconds from its first discovery to its first counted listing, null if never listed."""
    feed = read_table(spark, tables, FEED_SNAPSHOTS).filter(non_blank("url"))
    seen = feed.select(strip("url").alias("url"), "discover_time").distinct().groupBy("url").agg(
        F.min(feed_time_to_instant(F.col("discover_time"))).alias("discovered_at")
    )
    delay = F.col("listed_at").cast("double") - F.col("discovered_at").cast("double")
    return seen.join(_first_listings(spark, tables), "url", "left").select("url", "discovered_at", "listed_at", delay.alias("delay_seconds"))


def _truth(spark: SparkSession, tables: str) -> DataFrame:
    """The first evaluation row of each URL."""
    return cleaning.dedupe_first(evaluation.evaluation_truth(spark, tables), "url", "line_no", ["label"]).select("url", "label")


def blocklist_evaluation(spark: SparkSession, tables: str) -> DataFrame:
    """Per class, how well the blocklist did with what it listed when each URL was first looked up."""
    requests = read_table(spark, tables, LOOKUP_REQUESTS).filter(non_blank("url"))
    asked = requests.groupBy(strip("url").alias("url")).agg(F.min("posted_at").alias("posted_at"))
    judged = _truth(spark, tables).join(asked, "url").join(_first_listings(spark, tables), "url", "left").select(
        "label", F.when(F.col("listed_at") <= F.col("posted_at"), 0).otherwise(1).alias("verdict")
    )

    def row(label: int) -> F.Column:
        true, said = F.col("label") == label, F.col("verdict") == label
        n = [F.count_if(c) for c in (true, said, true & said)]
        return F.struct(F.lit(label).alias("label"), *[c.alias(k) for c, k in zip(n, ("urls", "predicted", "correct"))])

    def share(part: str, whole: F.Column) -> F.Column:
        return F.when(whole > 0, F.col(part) / whole).otherwise(0.0)

    return judged.agg(F.array(row(0), row(1)).alias("rows")).select(F.inline("rows")).select(
        "*", share("correct", F.col("predicted")).alias("precision"), share("correct", F.col("urls")).alias("recall"),
        (2 * share("correct", F.col("predicted") + F.col("urls"))).alias("f1"),
    )


def _verdict_per_url(spark: SparkSession, tables: str) -> DataFrame:
    return evaluation.all_verdicts(spark, tables).groupBy("detector", "url").agg(F.min("label").alias("verdict"))


def detector_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Per pair of detectors, the evaluation URLs that both judged and the share on which they agree."""
    known = _verdict_per_url(spark, tables)
    on_list = known.join(evaluation.evaluation_truth(spark, tables).select("url").distinct(), "url", "left_semi")
    a, b = (on_list.select("url", F.col("detector").alias(f"detector_{k}"), F.col("verdict").alias(k)) for k in "ab")
    met = a.join(b, "url").filter("detector_a < detector_b").groupBy("detector_a", "detector_b").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("a") == F.col("b")).cast("double")).alias("agreement")
    )
    names = known.agg(F.collect_set("detector").alias("names"))  # a handful of detectors
    pairs = names.select("names", F.explode("names").alias("detector_a")).select("detector_a", F.explode("names").alias("detector_b"))
    return pairs.filter("detector_a < detector_b").join(met, ["detector_a", "detector_b"], "left").select(
        "detector_a", "detector_b", F.coalesce("n", F.lit(0)).cast("long").alias("common_urls"), "agreement"
    )


def detector_accuracy_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy of each detector on evaluation URLs found in the feed, in the crawl, or only in the list."""
    truth = _truth(spark, tables)
    feed = read_table(spark, tables, FEED_SNAPSHOTS).select(strip("url").alias("url"), F.lit("feed").alias("source"))
    crawl = read_table(spark, tables, CRAWL_PAGES).select(strip("page").alias("url"), F.lit("crawl").alias("source"))
    found = feed.union(crawl).join(truth, "url", "left_semi").distinct()
    judged = truth.join(_verdict_per_url(spark, tables), "url").join(found, "url", "left")
    return judged.groupBy("detector", F.coalesce("source", F.lit("list")).alias("source")).agg(
        F.count(F.lit(1)).alias("urls"), F.avg((F.col("label") == F.col("verdict")).cast("double")).alias("accuracy")
    )


def url_host_table(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct lower-cased host with its suffix split and its number of distinct URLs."""
    listed = urls.read_url_list(spark, tables).select("url").distinct()
    parts = with_url_parts(listed, urls.rules(spark, tables), "url").withColumn("host", F.lower(url_host(F.col("decoded"))))
    split = [F.min(F.lower(c)).alias(c) for c in ("subdomain", "domain", "suffix")]
    return parts.filter("host <> ''").groupBy("host").agg(*split, F.count(F.lit(1)).alias("urls"))


def evaluation_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Per evaluation row, the closest thing that training also holds: its URL, its host, its domain or none."""
    clean = with_url_parts(urls.clean_labeled(spark, tables), urls.rules(spark, tables), "url")
    clean = clean.select("line_no", "url", "label", "dataset", *[F.lower(c).alias(c) for c in ("subdomain", "domain", "suffix")])
    training, out = clean.filter("dataset = 'training'"), clean.filter("dataset = 'evaluation'")
    levels = {"url": ["url"], "host": ["subdomain", "domain", "suffix"], "domain": ["domain", "suffix"]}
    for level, keys in levels.items():
        rows = training if level == "url" else training.filter("domain <> ''")
        out = out.join(rows.groupBy(*keys).agg(F.collect_set("label").alias(f"{level}_labels")), keys, "left")
    seen = F.coalesce(*[F.when(F.col(f"{k}_labels").isNotNull(), F.lit(k)) for k in levels], F.lit("none"))
    labels = F.coalesce(*[f"{k}_labels" for k in levels])
    return out.select("line_no", "label", seen.alias("seen"), F.array_contains(labels, F.col("label")).alias("same_label"))


def build_study_dataset(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Features of the phishing URLs new in the feed and of the sampled benign pages, written as a new table."""
    phishing = feeds.snapshot_diff(spark, tables).select("url", F.lit(0).alias("label"))
    benign = sampling.benign_quota_sample(spark, tables).select("url", F.lit(1).alias("label"))
    found = decode_urls(phishing.union(benign).filter(non_blank("url")).distinct())
    one_each = found.groupBy("decoded", "label").agg(F.min("url").alias("url")).select("url", "label")
    path = target or scratch_path(spark, "study_dataset")
    files.write_new_table(feature_table(one_each, urls.rules(spark, tables)).select(*FEATURE_TABLE_COLUMNS), path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.
_COUNTED = ", ".join(f"'{t}'" for t in COUNTED_THREAT_TYPES)
_LISTED = f"SELECT threat.url AS url, min(listed_at) AS listed_at FROM blocklist_entries WHERE threat_type IN ({_COUNTED}) GROUP BY 1"
_FIRST_TRUTH = f"SELECT url, arg_min(label, line_no) AS label FROM ({_CLEAN}) WHERE dataset = 'evaluation' GROUP BY url"
_VERDICTS = f"SELECT detector, trim(url, {_WS}) AS url, min(label) AS verdict FROM detector_verdicts GROUP BY ALL"

FEED_SPELLS_SQL = f"""
WITH f AS (SELECT DISTINCT trim(url, {_WS}) AS url, snapshot_id AS s FROM feed_snapshots WHERE trim(url, {_WS}) <> ''),
starts AS (SELECT * FROM f WHERE NOT EXISTS (SELECT 1 FROM f p WHERE p.url = f.url AND p.s = f.s - 1)),
ends AS (SELECT * FROM f WHERE NOT EXISTS (SELECT 1 FROM f n WHERE n.url = f.url AND n.s = f.s + 1)),
spells AS (SELECT starts.url, starts.s AS first, min(ends.s) AS last FROM starts JOIN ends ON ends.url = starts.url AND ends.s >= starts.s GROUP BY ALL)
SELECT url, row_number() OVER (PARTITION BY url ORDER BY first) AS spell, first AS first_snapshot, last AS last_snapshot,
       last - first + 1 AS snapshots, last = (SELECT max(snapshot_id) FROM feed_snapshots) AS open
FROM spells
"""

BLOCKLIST_DELAY_SQL = f"""
WITH f AS (
  SELECT trim(url, {_WS}) AS url,
         min(strptime(trim(replace(discover_time, 'UTC', ''), {_WS}), '%d-%m-%Y %H:%M:%S') AT TIME ZONE 'UTC') AS discovered_at
  FROM feed_snapshots WHERE trim(url, {_WS}) <> '' GROUP BY 1)
SELECT url, discovered_at, listed_at, epoch(listed_at) - epoch(discovered_at) AS delay_seconds FROM f LEFT JOIN ({_LISTED}) USING (url)
"""

BLOCKLIST_EVALUATION_SQL = f"""
WITH j AS (
  SELECT label, CASE WHEN listed_at <= posted_at THEN 0 ELSE 1 END AS verdict
  FROM ({_FIRST_TRUTH}) JOIN (SELECT trim(url, {_WS}) AS url, min(posted_at) AS posted_at FROM lookup_requests GROUP BY 1) USING (url)
  LEFT JOIN ({_LISTED}) USING (url)),
n AS (SELECT k AS label, count(*) FILTER (j.label = k) AS urls, count(*) FILTER (verdict = k) AS predicted,
             count(*) FILTER (j.label = k AND verdict = k) AS correct FROM j, (VALUES (0), (1)) v(k) GROUP BY k)
SELECT *, coalesce(correct / nullif(predicted, 0), 0) AS precision, coalesce(correct / nullif(urls, 0), 0) AS recall,
       coalesce(2 * correct / nullif(predicted + urls, 0), 0) AS f1 FROM n
"""

DETECTOR_AGREEMENT_SQL = f"""
WITH v AS ({_VERDICTS}), e AS ({_FIRST_TRUTH})
SELECT a.detector AS detector_a, b.detector AS detector_b, count(*) AS common_urls, avg((a.verdict = b.verdict)::INT) AS agreement
FROM v a JOIN v b ON a.url = b.url AND a.detector < b.detector WHERE a.url IN (SELECT url FROM e) GROUP BY ALL
"""

DETECTOR_ACCURACY_BY_SOURCE_SQL = f"""
WITH j AS (SELECT * FROM ({_FIRST_TRUTH}) JOIN ({_VERDICTS}) USING (url)),
s AS (SELECT trim(url, {_WS}) AS url, 'feed' AS source FROM feed_snapshots UNION SELECT trim(page, {_WS}), 'crawl' FROM crawl_pages)
SELECT detector, coalesce(source, 'list') AS source, count(*) AS urls, avg((label = verdict)::INT) AS accuracy
FROM j LEFT JOIN s USING (url) GROUP BY ALL
"""
