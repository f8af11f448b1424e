"""The model learned straight from the tweet feed: its metrics, and its versions over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.session import new_run_dir
from sentimill.streaming.feed_learning import FeedLearner

METRIC_COLUMNS = ["n_train", "n_test", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1", "r2", "max_f1"]


def _learned(spark: SparkSession, data_dir: str, job: str) -> FeedLearner:
    learner = FeedLearner(spark, new_run_dir(spark, job))
    learner.run(data_dir)
    return learner


def feed_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes learned from the raw feed: metrics of every one-second batch."""
    return _learned(spark, data_dir, "feed-sentiment").metrics().select(
        F.timestamp_micros("at").alias("batch_start"), *METRIC_COLUMNS)


def restore_monthly_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's model as it stood after the last batch of each month, restored from its store."""
    learner = _learned(spark, data_dir, "monthly-models")
    # One row per calendar month, in UTC whatever the session's time zone.
    month = F.trunc(F.date_from_unix_date(F.col("day").cast("int")), "month")
    ends = learner.metrics().groupBy(month.alias("month")).agg(F.max("at").alias("at")).orderBy("month").collect()
    models = [learner.store.restore(end["at"]).filter("n > 0")
              .select(F.lit(end["month"]).alias("month"), "label", "bucket", "n") for end in ends]
    return reduce(DataFrame.union, models) if models else spark.createDataFrame([], "month date, label int, bucket int, n bigint")
