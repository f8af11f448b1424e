"""Stream ingestion of the envelope feed into a records table and a rejects table.

The feed is read as a stream with a declared schema. Each non-empty micro-batch is
decoded once, on the executors, and written under its epoch id with dynamic partition
overwrite, so a micro-batch that Spark replays after a failure replaces its own output
instead of adding to it. Line ids taken in are kept by arrival day; a line delivered
again is recognised there, however late it comes, and no late line is lost. The
checkpoint keeps source offsets, so a restart neither loses nor repeats records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.operators.prepare import day_batch
from sentimill.sources import envelopes
from sentimill.sources.paths import path_exists
from sentimill.sources.tables import read_table_stream

# Bounds what one micro-batch holds; the outcome does not depend on it.
FILES_PER_TRIGGER = 1_000

_UNIT = "line_id bigint, arrived_at timestamp, piece int, record_key string"
RECORD_SCHEMAS = {
    "tweets": f"{_UNIT}, text string, raw_label string, label int, epoch bigint",
    "messages": f"{_UNIT}, length int, subject string, body string, raw_label string, label int, epoch bigint",
}
REJECT_SCHEMA = f"{_UNIT}, feed string, reason string, epoch bigint"


def _write_epoch(df: DataFrame, path: str, epoch_id: int, *keys: str) -> None:
    (df.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys, "epoch").parquet(path))


def _new_lines(spark: SparkSession, batch: DataFrame, seen_path: str, epoch_id: int) -> DataFrame:
    """The micro-batch's distinct lines that no other epoch took in.

    Replays share the arrival time of their line, so only the ids of the arrival days
    in the micro-batch are read.
    """
    lines = (envelopes.distinct_lines(batch)
             .withColumn("arrival_day", day_batch(F.col("arrived_at"))))
    if not path_exists(spark, seen_path):
        return lines
    days = [r["arrival_day"] for r in
            batch.select(day_batch(F.col("arrived_at")).alias("arrival_day")).distinct().collect()]
    seen = (spark.read.parquet(seen_path)
            .filter(F.col("arrival_day").isin(*days) & (F.col("epoch") != epoch_id)).select("line_id"))
    return lines.join(seen, "line_id", "left_anti")


def socket_lines(spark: SparkSession, host: str, port: int, feed: str) -> DataFrame:
    """The live socket feed as a stream shaped like the envelope table.

    The socket carries no line id, so one is hashed from the arrival time and the line.
    Spark's socket source cannot replay: lines in flight when a job fails are lost, so
    jobs that must survive failures read the envelope files instead. No connection is
    made until a query on the stream starts.
    """
    raw = (spark.readStream.format("socket").option("host", host).option("port", port)
           .option("includeTimestamp", True).load())
    return raw.select(F.xxhash64("timestamp", "value").alias("line_id"), F.lit(feed).alias("feed"),
                      F.col("timestamp").alias("arrived_at"), "value")


def take_in(spark: SparkSession, batch: DataFrame, feed: str, out_dir: str, epoch_id: int) -> None:
    """Decode a micro-batch of one feed and write its records, its rejects and the ids of its lines."""
    accept = envelopes.accepted_tweets if feed == "tweets" else envelopes.accepted_messages
    new = _new_lines(spark, batch, f"{out_dir}/lines", epoch_id).persist()
    units = envelopes.classified_units(new).persist()
    try:
        _write_epoch(accept(units), f"{out_dir}/records", epoch_id)
        _write_epoch(envelopes.rejected_units(units), f"{out_dir}/rejects", epoch_id)
        _write_epoch(new.select("line_id", "arrival_day").hint("rebalance", "arrival_day"),
                     f"{out_dir}/lines", epoch_id, "arrival_day")
    finally:
        units.unpersist()
        new.unpersist()


def ingest_feed(spark: SparkSession, data_dir: str, feed: str, out_dir: str,
                available_now: bool = True, processing_time: str = "1 second",
                source: DataFrame | None = None):
    """Run the ingestion stream for one feed; returns the finished (or running) query.

    ``source`` replaces the envelope files with another stream of the same shape, such
    as :func:`socket_lines` (which needs ``available_now=False``).
    """
    if feed not in envelopes.FEEDS:
        raise ValueError(f"unknown feed {feed!r}")
    if source is None:
        source = read_table_stream(spark, data_dir, "envelopes", max_files_per_trigger=FILES_PER_TRIGGER)
    lines = source.filter(F.col("feed") == feed)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if not batch.isEmpty():
            take_in(spark, batch, feed, out_dir, epoch_id)

    writer = (lines.writeStream.foreachBatch(handle)
              .option("checkpointLocation", f"{out_dir}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that a stream writes; before it has written any row, an empty one."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def read_records(spark: SparkSession, out_dir: str, feed: str) -> DataFrame:
    """The accepted records of a feed; without any the table is empty."""
    return read_or_empty(spark, f"{out_dir}/records", RECORD_SCHEMAS[feed])


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected pieces and records; without any the table is empty."""
    return read_or_empty(spark, f"{out_dir}/rejects", REJECT_SCHEMA)
