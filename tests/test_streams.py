"""Streams over landed files must equal the batch results, also across a restart."""

from __future__ import annotations

import datetime as dt
import os

from hookline.operators import cleaning
from hookline.streaming import feed_watch, lookup_stream

UTC = dt.timezone.utc
SCHEMA = "snapshot_id long, pulled_at timestamp, url string, discover_time string, brand string, ip_address string"


def _snapshot(spark, sid, urls):
    t = dt.datetime(2025, 10, 26, 0, 0, tzinfo=UTC) + dt.timedelta(minutes=5 * sid)
    rows = [(sid, t, u, "26-10-2025 00:30:00 UTC", "", None) for u in urls]
    return spark.createDataFrame(rows, SCHEMA)


def _land(spark, folder, sid, urls):
    _snapshot(spark, sid, urls).coalesce(1).write.parquet(os.path.join(folder, f"snapshot={sid:05d}"))


def test_running_watcher_waits_for_growing_snapshots(spark, workdir):
    out, log = os.path.join(workdir, "out"), os.path.join(workdir, "log")
    polls = [[(1, ["a"]), (2, ["a"])], [(2, ["b"]), (3, ["b", "c"])], [(4, ["c"])]]
    seen = []
    for n, poll in enumerate(polls):
        batch = _snapshot(spark, *poll[0])
        for sid, urls in poll[1:]:
            batch = batch.union(_snapshot(spark, sid, urls))
        for _ in range(2):  # the second time as after a failure
            growing = feed_watch.store_rows(batch, n, out)
            feed_watch.emit_new_entries(spark, out, log, cleaning.FEED_COLUMNS, growing=growing)
        seen.append(sorted((r.snapshot_id, r.url) for r in feed_watch.read_emitted(spark, out).collect()))
    assert seen == [[], [(2, "b")], [(2, "b"), (3, "c")]]
