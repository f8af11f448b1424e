"""Feed jobs: split, decode, unnest and project envelope lines; ingestion and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.functions.text import code_points, trim_spaces
from sentimill.operators.word2vec import freeze
from sentimill.plans.tweet_text import batch_of, in_arrival_order
from sentimill.session import new_run_dir
from sentimill.sources import envelopes
from sentimill.sources.tables import read_table
from sentimill.streaming import ingest


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.distinct_lines(read_table(spark, data_dir, "envelopes"))


def split_stream_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line split at every line feed into numbered pieces."""
    return envelopes.split_pieces(_lines(spark, data_dir)).select("line_id", "piece", "value")


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each piece: whether it is one JSON object and how many distinct records it holds."""
    decoded = envelopes.decode_pieces(envelopes.split_pieces(_lines(spark, data_dir)))
    return decoded.select("line_id", "piece", "ok",
                          F.when(F.col("ok"), F.size("entries")).cast("int").alias("n_records"))


def _records(spark, data_dir):
    return envelopes.unnest_records(envelopes.decode_pieces(envelopes.split_pieces(_lines(spark, data_dir))))


def unnest_envelope_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct record key with its three raw fields as text."""
    return _records(spark, data_dir).select("line_id", "piece", "record_key", "feature0", "feature1", "feature2")


def project_tweet_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweet records with both fields: untrimmed text and space-trimmed raw label."""
    rec = _records(spark, data_dir)
    return (rec.filter((F.col("feed") == "tweets") & F.col("feature0").isNotNull() & F.col("feature1").isNotNull())
            .select("line_id", "piece", "record_key", F.col("feature1").alias("tweet"),
                    trim_spaces(F.col("feature0")).alias("sentiment")))


def project_message_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message records with all fields: body length before trimming and trimmed fields."""
    rec = _records(spark, data_dir)
    complete = F.col("feature0").isNotNull() & F.col("feature1").isNotNull() & F.col("feature2").isNotNull()
    return (rec.filter((F.col("feed") == "messages") & complete)
            .select("line_id", "piece", "record_key", code_points(F.col("feature1")).cast("int").alias("length"),
                    trim_spaces(F.col("feature0")).alias("subject"), trim_spaces(F.col("feature1")).alias("body"),
                    trim_spaces(F.col("feature2")).alias("label")))


def reject_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected piece or record of both feeds, with the first reason that applies."""
    return envelopes.rejects(_lines(spark, data_dir)).select("line_id", "feed", "piece", "record_key", "reason")


def rejects_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected units and distinct lines per feed and reason."""
    return (envelopes.rejects(_lines(spark, data_dir)).groupBy("feed", "reason")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("line_id").alias("n_lines")))


def ingest_tweet_envelopes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the tweet feed into a records table (and rejects); return the records."""
    out = out_dir or new_run_dir(spark, "ingest-tweets")
    ingest.ingest_feed(spark, data_dir, "tweets", out)
    return ingest.read_records(spark, out, "tweets").select("line_id", "piece", "record_key", "text", "raw_label", "label")


def ingest_message_envelopes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the mail feed into a records table (and rejects); return the records."""
    out = out_dir or new_run_dir(spark, "ingest-messages")
    ingest.ingest_feed(spark, data_dir, "messages", out)
    return ingest.read_records(spark, out, "messages").select(
        "line_id", "piece", "record_key", "length", "subject", "body", "raw_label", "label")


def one_second_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines grouped into one-second arrival batches, with accepted and rejected counts."""
    lines = _lines(spark, data_dir)
    rejected = F.col("reason").isNotNull()
    per_line = (envelopes.classified_units(lines).groupBy("line_id")
                .agg(F.count_if(~rejected).alias("ok_records"), F.count_if(rejected).alias("bad_units")))
    return (lines.select("line_id", "feed", F.date_trunc("second", "arrived_at").alias("batch_start"))
            .join(per_line, "line_id", "left")
            .groupBy("feed", "batch_start")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.coalesce(F.sum("ok_records"), F.lit(0)).cast("bigint").alias("n_records"),
                 F.coalesce(F.sum("bad_units"), F.lit(0)).cast("bigint").alias("n_rejected")))


def build_tweet_feed(spark: SparkSession, data_dir: str, batch_size: int = 3000) -> DataFrame:
    """Stored tweets as feed lines, one JSON object per batch in arrival order, also written as text files.

    The files can be read as a stream. Missing texts and labels become JSON null.
    """
    rows = in_arrival_order(spark, data_dir)
    record = F.struct(F.col("target").alias("feature0"), F.col("text").alias("feature1"))
    place = F.pmod(F.col("position") - 1, F.lit(batch_size))
    records = F.array_sort(F.collect_list(F.struct(place.alias("place"), record.alias("record"))))
    entries = F.transform("records", lambda r: F.struct(r["place"].cast("string"), r["record"]))
    lines = (rows.groupBy(batch_of(F.col("position"), batch_size).alias("batch_id")).agg(records.alias("records"))
             .select("batch_id", F.size("records").cast("bigint").alias("n_records"),
                     F.to_json(F.map_from_entries(entries), {"ignoreNullFields": "false"}).alias("value")))
    root = new_run_dir(spark, "tweet-feed")
    lines = freeze(spark, lines, f"{root}/lines")
    lines.select("value").write.text(f"{root}/feed")
    return lines
