"""Connected components of a link table, by rounds of shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hookline.llm.common import materialize


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a long, b long) but the components' own smallest ids.

    ``component`` is the smallest id that can be reached. Every round links each id's
    neighbours to the smallest id among them, first its larger and then its smaller
    ones, until only stars around the smallest ids are left. Links stay distributed, and
    an id with very many of them is only ever joined with its one minimum.
    """
    now = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    now, mark = _settle(now)
    while True:
        both = now.union(now.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        now = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = now.groupBy("u").agg(F.min("v").alias("m"))
        moved = now.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now, new_mark = _settle(moved.union(least).distinct())
        if new_mark == mark:
            return now.toDF("id", "component")
        mark = new_mark


def _settle(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links as a stored table, with a mark that tells whether they changed."""
    stored = materialize(links, "links")
    row = stored.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first()
    return stored, tuple(row)
