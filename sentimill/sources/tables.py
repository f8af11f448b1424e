"""Readers for the service's input tables, with declared schemas.

Every reader takes the folder holding the tables; each table is one Parquet dataset
named ``<table>.parquet`` in it. Declared schemas keep batch and stream reads identical
and let Catalyst prune columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sentimill.sources.paths import is_folder

TWEETS_SCHEMA = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("handle", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("target", T.StringType()),
])

PAST_TWEETS_SCHEMA = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])

MESSAGES_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("sender", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("verdict", T.StringType()),
])

ENVELOPES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

METRIC_LOGS_SCHEMA = T.StructType([
    T.StructField("log_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("prediction", T.IntegerType()),
])

SAVED_MODELS_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("learner", T.StringType()),
    T.StructField("recipe", T.StringType()),
    T.StructField("num_features", T.IntegerType()),
    T.StructField("classes", T.ArrayType(T.StructType([
        T.StructField("raw_label", T.StringType()),
        T.StructField("label", T.IntegerType()),
    ]))),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("steps", T.LongType()),
    T.StructField("shards", T.IntegerType()),
    T.StructField("last_batch_id", T.LongType()),
    T.StructField("saved_at", T.TimestampType()),
])

MODEL_PARAMS_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("slot", T.IntegerType()),
    T.StructField("bucket", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])

SCHEMAS = {
    "tweets": TWEETS_SCHEMA,
    "past_tweets": PAST_TWEETS_SCHEMA,
    "messages": MESSAGES_SCHEMA,
    "envelopes": ENVELOPES_SCHEMA,
    "metric_logs": METRIC_LOGS_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "saved_models": SAVED_MODELS_SCHEMA,
    "model_params": MODEL_PARAMS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one input table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one input table: new files under it arrive as micro-batches.

    A table may be a single file or a folder of files; both are read through the
    folder that holds them, filtered to the table's name.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
