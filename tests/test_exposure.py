"""Host table, overlap of training and evaluation, and the study dataset."""

from __future__ import annotations

import shutil

import pytest

from hookline.plans import exposure

# Made-up lines: (url, label, dataset).
LINES = [
    ("http://u:p@WWW.Example.co.uk:80/a", "0", "training"),
    ("http://www.example.co.uk/b", "0", "training"),
    ("http://www.example.co.uk/b", "0", "training"),
    (" http://www.example.co.uk/b\t", "1", "evaluation"),
    ("https://www.EXAMPLE.co.uk/new", "0", "evaluation"),
    ("https://shop.example.co.uk/", "1", "evaluation"),
    ("https://other.com/", "1", "evaluation"),
    ("/no-host", "1", "evaluation"),
    (None, "1", "evaluation"),
]


@pytest.fixture(scope="module")
def lists(spark, tables, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("lists"))
    rows = [(k, *line) for k, line in enumerate(LINES)]
    spark.createDataFrame(rows, "line_no long, url string, label string, dataset string").write.parquet(f"{folder}/labeled_urls.parquet")
    shutil.copy(f"{tables}/suffix_rules.parquet", folder)
    return folder


def test_hosts_are_counted_without_regard_to_case(spark, lists):
    rows = {r.host: tuple(r)[1:] for r in exposure.url_host_table(spark, lists).collect()}
    assert rows["www.example.co.uk"] == ("www", "example", "co.uk", 3)
    assert rows["shop.example.co.uk"] == ("shop", "example", "co.uk", 1)
    assert rows["other.com"] == ("", "other", "com", 1)
    assert "" not in rows


def test_overlap_names_the_closest_match(spark, lists):
    rows = {r.line_no: (r.seen, r.same_label) for r in exposure.evaluation_overlap(spark, lists).collect()}
    assert rows == {3: ("url", False), 4: ("host", True), 5: ("domain", False), 6: ("none", None), 7: ("none", None)}
