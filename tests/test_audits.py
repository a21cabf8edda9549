"""Audits of labels, data sets and trained models against plain counts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from hookline.functions.features import FEATURE_NAMES
from hookline.plans import audits, evaluation, exposure, models, profiling, urls


def test_labels_that_other_sources_contradict(spark, tmp_path):
    # Made-up lines: (url, label), with feed, listings and crawl that know some of them.
    lines = [("http://a.de/", "1"), (" http://a.de/", "0"), ("http://b.de/", "1"), ("http://c.de/", "0"), ("http://d.de/", "1"),
             ("http://d.de", "1"), ("http://e.de/", "0"), ("http://e.de/", "x"), (None, "0")]
    folder = str(tmp_path)
    spark.createDataFrame([(k, u, v, "training") for k, (u, v) in enumerate(lines)], "line_no long, url string, label string, dataset string"
                          ).write.parquet(f"{folder}/labeled_urls.parquet")
    spark.createDataFrame([(1, "\thttp://b.de/ "), (2, "http://b.de/"), (2, "http://c.de/")], "snapshot_id long, url string"
                          ).write.parquet(f"{folder}/feed_snapshots.parquet")
    listing = "entry_id long, threat struct<url: string>, threat_type string, platform_type string, threat_entry_type string, cache_duration string, listed_at timestamp"
    now = dt.datetime(2025, 1, 1)
    spark.createDataFrame([(1, ("http://d.de/",), "MALWARE", "", "", "", now), (2, ("http://d.de",), "SUSPICIOUS", "", "", "", now),
                           (3, None, "MALWARE", "", "", "", now)], listing).write.parquet(f"{folder}/blocklist_entries.parquet")
    spark.createDataFrame([("http://c.de/", 1), ("http://c.de/", 2), ("http://b.de/", 1)], "page string, rank long").write.parquet(f"{folder}/crawl_pages.parquet")
    got = {r.line_no: tuple(r)[2:] for r in audits.label_audit(spark, folder).collect()}
    assert got == {
        0: (1, False, False, False, True), 1: (0, False, False, False, True), 2: (1, True, False, True, False),
        3: (0, True, False, True, False), 4: (1, False, True, False, False),
    }


def test_shift_equals_comparing_sorted_values(spark, small_tables):
    rows = profiling.feature_rows(spark, small_tables).select("dataset", "label", *FEATURE_NAMES).toPandas()
    parts = {s: rows[rows["dataset"] == s] for s in audits.SETS}
    got = {r.column: r for r in audits.dataset_shift(spark, small_tables).collect()}
    assert set(got) == {"label", *FEATURE_NAMES}
    for c, r in got.items():
        a, b = (np.sort(parts[s][c].to_numpy(float)) for s in audits.SETS)
        at = np.concatenate([a, b])
        gap = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
        assert r.shift == pytest.approx(gap) and r.mean_training == pytest.approx(a.mean()) and r.mean_evaluation == pytest.approx(b.mean())
        own, truth = parts["training"][c].to_numpy(float), parts["training"]["label"].to_numpy(float)
        want = np.corrcoef(own, truth)[0, 1] if own.std() > 0 else None
        assert r.label_correlation_training == (want if want is None else pytest.approx(want, abs=1e-9))


def test_every_trained_model_is_reported_on_all_rows(spark, small_tables):
    seen = exposure.evaluation_overlap(spark, small_tables).groupBy("seen", "label").count().collect()
    rows = audits.unseen_domain_accuracy(spark, small_tables).collect()
    assert {(r.model, r.seen, r.label): r.rows for r in rows} == {(m, s, v): n for s, v, n in seen for m in models.ALL_MODELS}
    assert all(0 <= r.recall <= 1 for r in rows)
    report = models.trained_model_report(spark, small_tables).where("row_name = 'accuracy'").collect()
    accuracy = {(r.model, r.set): (r.f1, r.support) for r in report}
    assert set(accuracy) == {(m, s) for m in models.ALL_MODELS for s in ("train", "test", "evaluation")}
    compared = {(r.model, r.set): (pytest.approx(r.accuracy), r.rows) for r in models.model_comparison(spark, small_tables).collect()}
    assert compared == {k: v for k, v in accuracy.items() if k[1] != "train"}
    ends = models.trained_model_roc(spark, small_tables).groupBy("model", "set").agg({"fpr": "max", "tpr": "max"}).collect()
    assert len(ends) == 2 * len(models.ALL_MODELS) and all(tuple(r)[2:] == (1.0, 1.0) for r in ends)


def test_leaderboard_counts_urls_that_all_detectors_judged(spark, small_tables):
    board = sorted(audits.detector_leaderboard(spark, small_tables).collect(), key=lambda r: r.position)
    outside = {}
    for r in evaluation.all_verdicts(spark, small_tables).collect():
        outside.setdefault(r.detector, {}).setdefault(r.url, []).append(r.label)
    truth = {}
    for r in sorted(evaluation.evaluation_truth(spark, small_tables).collect(), key=lambda r: r.line_no):
        truth.setdefault(r.url, r.label)
    common = set(truth).intersection(*outside.values())
    assert {r.detector for r in board} == {*models.ALL_MODELS, "blocklist", *outside} and {r.urls for r in board} == {len(common)}
    assert [r.position for r in board] == list(range(1, len(board) + 1)) and board == sorted(board, key=lambda r: (-r.accuracy, r.detector))
    for r in board:
        if r.detector in outside:
            assert r.accuracy == pytest.approx(np.mean([min(outside[r.detector][u]) == truth[u] for u in common]))


def test_false_alarms_cover_new_pages_only(spark, small_tables, tmp_path):
    rows = audits.crawl_false_alarms(spark, small_tables, "tree", f"{tmp_path}/alarms").collect()
    learned = {r.url for r in urls.clean_labeled(spark, small_tables).where("dataset = 'training'").collect()}
    ranks = {}
    for r in spark.read.parquet(f"{small_tables}/crawl_pages.parquet").collect():
        if r.page.strip() not in learned:
            ranks.setdefault(r.page.strip(), []).append(r["rank"])
    best = [min((x for x in v if x is not None), default=None) for v in ranks.values()]
    assert {r["rank"]: r.pages for r in rows} == {x: best.count(x) for x in set(best)}
    alarms = spark.read.parquet(f"{tmp_path}/alarms").collect()
    assert len(alarms) == sum(r.false_alarms for r in rows) and {a.page for a in alarms} <= set(ranks)


def test_reports_of_rows_written(spark, small_tables, tmp_path):
    aligned = evaluation.align_evaluation_sets(spark, small_tables, out_dir=f"{tmp_path}/aligned").count()
    report = dict(map(tuple, spark.read.parquet(f"{tmp_path}/aligned/report").collect()))
    assert report["truth_after"] == report["verdicts_after"] == aligned
    assert report["truth_before"] == evaluation.evaluation_truth(spark, small_tables).count() > aligned
    rows = urls.split_labeled_by_class(spark, small_tables, report_out=f"{tmp_path}/counts").collect()
    counts = dict(map(tuple, spark.read.parquet(f"{tmp_path}/counts").collect()))
    assert counts == {"phishing": sum(r.label == 0 for r in rows), "legitimate": sum(r.label == 1 for r in rows)}
