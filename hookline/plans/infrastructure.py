"""Jobs on the hosts, addresses and domains behind URLs, for blocking and takedown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.functions.text import non_blank, strip
from hookline.operators.blocklist import COUNTED_THREAT_TYPES
from hookline.operators.components import connected_groups
from hookline.operators.domains import url_host
from hookline.operators.featurize import decode_urls, with_url_parts
from hookline.plans import feeds, urls
from hookline.sources.tables import BLOCKLIST_ENTRIES, CRAWL_PAGES, FEED_SNAPSHOTS, read_table


def phishing_campaigns(spark: SparkSession, tables: str) -> DataFrame:
    """Every feed URL with its campaign: the URLs connected by shared hosts or hosting addresses.

    A campaign is named by its first URL. A URL without a host and address is its own
    campaign. URLs of one host always belong together, so only hosts are connected.
    """
    listed = feeds.read_feed(spark, tables).filter("url <> ''").select("url", "ip_address").distinct()
    found = decode_urls(listed).withColumn("host", F.lower(url_host(F.col("decoded"))))
    site = F.when(F.col("host") != "", F.concat(F.lit("host "), "host")).otherwise(F.concat(F.lit("url "), "url"))
    found = found.select("url", "host", "ip_address", site.alias("member")).checkpoint()
    groups = connected_groups(found.select("member", F.expr("nullif(ip_address, '')").alias("tie")))
    sites = found.select("url", "host", "member").distinct().join(groups, "member")
    hosts = sites.groupBy("group", "member").agg(F.min("url").alias("first"), F.count("*").alias("urls"), F.max("host").alias("host"))
    campaigns = hosts.groupBy("group").agg(
        F.min("first").alias("campaign"), F.sum("urls").alias("campaign_urls"), F.count_if(F.col("host") != "").alias("campaign_hosts")
    )
    return sites.join(campaigns, "group").select("url", "campaign", "campaign_urls", "campaign_hosts")


def domain_reputation(spark: SparkSession, tables: str) -> DataFrame:
    """What crawl, feed and blocklist know of each registrable domain: its best rank and the URLs each source holds.

    A host without a public suffix, such as an IP address, stands for itself.
    """
    listings = read_table(spark, tables, BLOCKLIST_ENTRIES).filter(F.col("threat_type").isin(COUNTED_THREAT_TYPES))
    sources = {
        "crawled_urls": read_table(spark, tables, CRAWL_PAGES).select(F.col("page").alias("url"), F.col("rank").cast("long")),
        "feed_urls": read_table(spark, tables, FEED_SNAPSHOTS).select("url", F.lit(None).cast("long").alias("rank")),
        "listed_urls": listings.select(F.col("threat.url").alias("url"), F.lit(None).cast("long").alias("rank")),
    }
    rows = None
    for name, source in sources.items():
        part = source.filter(non_blank("url")).select(strip("url").alias("url"), "rank", *(F.lit(int(s == name)).alias(s) for s in sources))
        rows = part if rows is None else rows.union(part)
    known = rows.groupBy("url").agg(F.min("rank").alias("rank"), *(F.max(s).alias(s) for s in sources))
    parts = with_url_parts(known, urls.rules(spark, tables), "url").withColumn("host", url_host(F.col("decoded")))
    whole = (F.col("domain") == "") | (F.col("suffix") == "")
    name = F.lower(F.when(whole, F.col("host")).otherwise(F.concat_ws(".", "domain", "suffix")))
    return parts.filter("host <> ''").groupBy(name.alias("registrable_domain")).agg(
        F.min("rank").alias("best_rank"), *(F.sum(s).alias(s) for s in sources)
    )
