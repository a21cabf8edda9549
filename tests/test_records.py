"""Cleaning, feed diffs, local times, blocklist labelling and file round trips."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest
from pyspark.errors import PySparkException

from hookline.operators import cleaning

UTC = dt.timezone.utc


def test_clean_labels(spark):
    rows = [(1, " a ", "0"), (2, "b", "1.0"), (3, "c", "2"), (4, "d", "phishing"), (5, "e", ""), (6, "f", None),
            (7, "　\t", "1"), (8, None, "1"), (9, "NA", " 1"), (10, "g", "1e0"), (11, "h", "0.5"), (12, "a", "1")]
    df = spark.createDataFrame(rows, "line_no long, URL string, Label string")
    got = sorted((r.line_no, r.url, r.label) for r in cleaning.clean_labeled(df).collect())
    assert got == [(1, "a", 0), (2, "b", 1), (9, "NA", 1), (10, "g", 1), (12, "a", 1)]


def test_clean_requires_columns(spark):
    df = spark.createDataFrame([(1, "x")], "line_no long, link string")
    with pytest.raises(ValueError):
        cleaning.clean_labeled(df)


def test_dedupe_first(spark):
    df = spark.createDataFrame([(3, "a", 1), (1, "a", 0), (2, "b", 1), (5, "A", 1)], "line_no long, url string, label int")
    got = sorted(tuple(r) for r in cleaning.dedupe_first(df, "url", "line_no", ["label"]).collect())
    assert got == [("A", 5, 1), ("a", 1, 0), ("b", 2, 1)]


def test_read_verdicts_fails_on_bad_label(spark):
    df = spark.createDataFrame([(" u ", 0), ("v", 2)], "url string, label int")
    with pytest.raises(PySparkException):
        cleaning.read_verdicts(df).collect()


def _feed(spark, snapshots):
    rows = []
    for sid, urls in enumerate(snapshots, start=1):
        for u in urls:
            rows.append((sid, dt.datetime(2025, 10, 26, 0, 0, tzinfo=UTC) + dt.timedelta(minutes=5 * sid), u, "26-10-2025 00:30:00 UTC", None, ""))
    return spark.createDataFrame(rows, "snapshot_id long, pulled_at timestamp, url string, discover_time string, brand string, ip_address string")


def _entries(spark):
    rows = [
        (3, ("http://a/",), "MALWARE", "ANY_PLATFORM", "URL", "300s"),
        (1, ("http://a/",), "SOCIAL_ENGINEERING", "ANY_PLATFORM", "URL", "300s"),
        (2, ("http://b/",), "SUSPICIOUS", "ANY_PLATFORM", "URL", "300s"),
        (4, None, "MALWARE", "ANY_PLATFORM", "URL", "300s"),
        (5, ("http://ü/",), "MALWARE", "WINDOWS", "URL", "600s"),
    ]
    return spark.createDataFrame(
        rows, "entry_id long, threat struct<url:string>, threat_type string, platform_type string, threat_entry_type string, cache_duration string"
    )
