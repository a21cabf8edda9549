"""Benign sampler invariants and exact first-k selection."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from hookline.functions.hashing import url_hash
from hookline.operators import ranking


def test_first_rows_is_exact(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["x", "y"]), rng.choice([1, 2, 3]), rng.randint(0, 10**6), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, r long, h long, id long")
    got = ranking.first_rows(df, ["g"], [F.col("r"), F.shiftright(F.col("h"), 10)], [F.col("r"), F.col("h"), F.col("id")],
                             F.when(F.col("g") == "x", F.lit(700)).otherwise(F.lit(5000)))
    got_ids = sorted(r.id for r in got.collect())
    want = []
    for g, lim in (("x", 700), ("y", 5000)):
        want += [row[3] for row in sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2], r[3]))[:lim]]
    assert got_ids == sorted(want)


def _crawl(spark):
    # Made-up crawl rows: one hot origin, ties in rank, duplicates, an upper-case scheme and ftp.
    rows = []
    d = dt.date(2025, 10, 1)
    for i in range(400):
        rows.append((f"https://hot.example/p{i}", d, "desktop", 1000, i % 5 == 0))
    for i in range(300):
        rows.append((f"http://s{i % 30}.example/p{i}", d, "desktop", 5000 * (1 + i % 3), i % 2 == 0))
    rows += [("HTTPS://UP.example/", d, "desktop", 1000, True), ("ftp://f.example/x", d, "desktop", 1000, False)]
    rows += [("https://hot.example/p1", d, "desktop", 1000, False)]
    rows += [("https://other.example/", dt.date(2025, 9, 1), "desktop", 1000, True), ("https://m.example/", d, "mobile", 1000, True)]
    return spark.createDataFrame(rows, "page string, date date, client string, rank long, is_root_page boolean")


def test_url_hash_matches_md5(spark):
    import hashlib

    df = spark.createDataFrame([("https://a/é",)], "u string")
    got = df.select(url_hash("u")).collect()[0][0]
    assert got == int(hashlib.md5("https://a/é".encode()).hexdigest()[:15], 16)
