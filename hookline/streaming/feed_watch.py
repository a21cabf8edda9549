"""Watch a phishing feed as a stream and emit each snapshot's new entries.

The feed is re-published in full at every poll; a snapshot's new entries are
its rows absent from the snapshot before it. Every micro-batch stores its
normalized rows, and snapshot ``s`` is compared with the stored ``s - 1`` by an
anti-join, as in the batch diff. Repeats within a snapshot are all emitted; rows
that leave and return are new again, and so are edited rows.

Files may arrive in any order and in pieces: a snapshot waits until the one
before it is there and no longer growing. A run over what has landed compares
after it has read everything; a running watcher compares after each poll, and
leaves out snapshots whose predecessor got rows in that same poll. The first
snapshot is the baseline and emits nothing.

Every write goes to a folder of its own and counts once a one-file record names
it, so a write cut short is ignored, and a restart neither loses nor repeats rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hookline.functions.times import feed_time_to_local_text, instant_to_local_text
from hookline.operators.cleaning import FEED_COLUMNS, normalize_strings
from hookline.operators.feeds import align_to
from hookline.sources import files

_TEXTS = "url string, discover_time string, brand string, ip_address string"
STORED_SCHEMA = f"snapshot_id long, pulled_at timestamp, {_TEXTS}, piece string"
EMITTED_SCHEMA = f"snapshot_id long, {_TEXTS}, request_discover_time string, pulled_time string, step string"
# What a stored piece holds, one row per snapshot; and which of it a step has compared.
ARRIVALS_SCHEMA = "batch long, piece string, snapshot_id long"
STEPS_SCHEMA = "step string, piece string, snapshot_id long"


def request_fields(rows: DataFrame) -> DataFrame:
    """The emitted rows with the lookup request fields."""
    return rows.select(
        "snapshot_id", *FEED_COLUMNS,
        feed_time_to_local_text(F.col("discover_time")).alias("request_discover_time"),
        instant_to_local_text(F.col("pulled_at")).alias("pulled_time"),
    )


def _records(spark: SparkSession, path: str, schema: str) -> list[Row]:
    """All records so far: about one per poll."""
    return spark.read.schema(schema).parquet(path).collect() if files.exists(spark, path) else []


def _record(spark: SparkSession, rows: list[tuple], path: str, schema: str) -> None:
    """Append records as one file, which appears whole or not at all."""
    files.append_table(spark.createDataFrame(rows, schema).coalesce(1), path)


def store_rows(batch: DataFrame, batch_id: int, out_dir: str) -> set[int]:
    """Store a micro-batch's normalized rows, unless an earlier try did; returns its snapshot ids."""
    spark = batch.sparkSession
    arrivals = f"{out_dir}/arrivals"
    known = {r["snapshot_id"] for r in _records(spark, arrivals, ARRIVALS_SCHEMA) if r["batch"] == batch_id}
    if known:
        return known
    piece = f"{batch_id:010d}-{uuid.uuid4().hex}"
    path = f"{out_dir}/snapshots/piece={piece}"
    rows = normalize_strings(batch.where("snapshot_id IS NOT NULL"), FEED_COLUMNS)
    rows.select(F.col("snapshot_id").cast("long"), F.col("pulled_at").cast("timestamp"), *FEED_COLUMNS).write.parquet(path)
    ids = {r[0] for r in spark.read.parquet(path).select("snapshot_id").distinct().collect()}
    if ids:
        _record(spark, [(batch_id, piece, i) for i in sorted(ids)], arrivals, ARRIVALS_SCHEMA)
    return ids


def emit_new_entries(
    spark: SparkSession, out_dir: str, log_path: str, header: list[str], growing: Collection[int] = (), final: bool = False
) -> None:
    """Compare every stored snapshot whose predecessor is there and not ``growing``, and publish its new rows.

    With ``final``, no snapshot is still to come: behind a gap, all rows are new.
    """
    arrived = _records(spark, f"{out_dir}/arrivals", ARRIVALS_SCHEMA)
    compared = _records(spark, f"{out_dir}/steps", STEPS_SCHEMA)
    done = {(r["piece"], r["snapshot_id"]) for r in compared}
    known = {r["snapshot_id"] for r in arrived}
    settled = known.difference(growing)
    ready = {
        (r["piece"], r["snapshot_id"])
        for r in arrived
        if r["snapshot_id"] - 1 in settled or (final and r["snapshot_id"] - 1 not in known and r["snapshot_id"] > min(known))
    } - done
    if not ready:
        return
    asked = {s for _, s in ready}
    pieces = sorted({r["piece"] for r in arrived if r["snapshot_id"] in asked or r["snapshot_id"] + 1 in asked})
    stored = spark.read.schema(STORED_SCHEMA).parquet(f"{out_dir}/snapshots").where(F.col("piece").isin(pieces))
    chosen = spark.createDataFrame(sorted(ready), "piece string, snapshot_id long")
    previous = stored.select((F.col("snapshot_id") + 1).alias("snapshot_id"), *FEED_COLUMNS)
    new = stored.join(F.broadcast(chosen), ["piece", "snapshot_id"]).join(previous, ["snapshot_id", *FEED_COLUMNS], "left_anti")

    step = f"{len({r['step'] for r in compared}):010d}-{uuid.uuid4().hex}"
    emitted = f"{out_dir}/emitted/step={step}"
    request_fields(new).write.parquet(emitted)
    rows = spark.read.parquet(emitted)
    files.write_new_table(align_to(rows, header), f"{log_path}/_staging/{step}", "csv")
    requests = rows.select("snapshot_id", "url", F.col("request_discover_time").alias("discover_time"), "pulled_time")
    if not requests.isEmpty():
        files.write_new_table(requests, f"{out_dir}/requests/_staging/{step}")
    _record(spark, [(step, p, s) for p, s in sorted(ready)], f"{out_dir}/steps", STEPS_SCHEMA)
    _publish(spark, out_dir, log_path, step)


def _publish(spark: SparkSession, out_dir: str, log_path: str, step: str) -> None:
    """Move a recorded step's files into the log and the requests; what has been moved stays."""
    for target in (log_path, f"{out_dir}/requests"):
        files.publish_parts(spark, f"{target}/_staging/{step}", target, step)


def watch_feed(
    spark: SparkSession,
    source: str,
    out_dir: str,
    log_path: str,
    checkpoint: str,
    available_now: bool = True,
    poll_seconds: int = 300,
    max_files_per_trigger: int | None = None,
    final: bool = False,
):
    """Run the feed watcher from a snapshot file source to the log, requests and emitted-rows sinks.

    ``source`` is a directory (or glob) of Parquet snapshot files with
    ``snapshot_id``, ``pulled_at`` and the feed columns. Returns the finished
    (``available_now``) or running query. ``final`` says that a finished run has
    seen all snapshots there will ever be, so that none waits for a missing one.
    """
    schema = spark.read.parquet(source).schema
    header = files.target_columns(spark, log_path, "csv") or list(FEED_COLUMNS)
    steps = {r["step"] for r in _records(spark, f"{out_dir}/steps", STEPS_SCHEMA)}
    if steps:  # the last one may have been cut short while its files were moved
        _publish(spark, out_dir, log_path, max(steps))
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        ids = store_rows(batch, batch_id, out_dir)
        if not available_now:
            emit_new_entries(spark, out_dir, log_path, header, growing=ids)

    writer = reader.parquet(source).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{poll_seconds} seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        emit_new_entries(spark, out_dir, log_path, header, final=final)
    return query


def read_emitted(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every row the watcher emitted so far."""
    steps = sorted({r["step"] for r in _records(spark, f"{out_dir}/steps", STEPS_SCHEMA)})
    if not steps:
        return spark.createDataFrame([], EMITTED_SCHEMA).drop("step")
    return spark.read.schema(EMITTED_SCHEMA).parquet(f"{out_dir}/emitted").where(F.col("step").isin(steps)).drop("step")
