"""Label arriving lookup requests against the blocklist, as a restartable stream.

Posts of request records arrive as files. Each micro-batch keeps the records
with a usable URL, joins them (stream-static, on the exact URL) to the first
counted listing per URL, and appends one result row per record to a Parquet
table. The file sink and the checkpoint make the output exactly-once: a
restart neither loses nor repeats posts. The first matches are written once
per run before the stream starts, so micro-batches join a stored table instead
of re-aggregating the whole blocklist each time. ``request_time`` is the micro-batch's
processing time in Berlin text, one value for every post of the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.functions.text import non_blank, strip
from hookline.functions.times import instant_to_local_text
from hookline.operators.blocklist import NO_MATCH, first_matches
from hookline.session import scratch_path
from hookline.sources import files

RESULT_COLUMNS = ["post_id", "url", "match_json_obj", "discover_time", "pulled_time", "request_time", "label"]


def label_requests(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """Result rows of request records (batch or streaming) given first matches per URL."""
    usable = requests.filter(non_blank("url")).withColumn("url", strip("url"))
    joined = usable.join(matches.select("url", "entry_id", "match_json_obj"), "url", "left")
    return joined.select(
        "post_id",
        "url",
        F.coalesce(F.col("match_json_obj"), F.lit(NO_MATCH)).alias("match_json_obj"),
        F.coalesce(F.col("discover_time"), F.lit("")).alias("discover_time"),
        F.coalesce(F.col("pulled_time"), F.lit("")).alias("pulled_time"),
        instant_to_local_text(F.current_timestamp()).alias("request_time"),
        F.when(F.col("entry_id").isNotNull(), F.lit(0)).otherwise(F.lit(1)).cast("int").alias("label"),
    )


def lookup_stream(
    spark: SparkSession,
    source: str,
    entries: DataFrame,
    results_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Run the labelling stream from request files at ``source`` to the result table."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = reader.parquet(source).select("post_id", "url", "discover_time", "pulled_time")
    matches_path = scratch_path(spark, "first_matches")
    files.write_new_table(first_matches(entries), matches_path)
    results = label_requests(records, spark.read.parquet(matches_path))
    writer = (
        results.writeStream.format("parquet")
        .option("path", results_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
