"""Input preparation: exact-duplicate removal, labels, day batches and the split.

Rows become learning examples in three steps. Exact repeated deliveries count once.
The raw label is trimmed of U+0020 spaces and mapped through a declared label map;
rows with another label or no text are excluded, with a reason. Each row gets the
whole-day batch of its arrival time and a train/test side from a hash of its id, so
the split is reproducible and independent of partitioning and batch order.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentimill.functions.text import trim_spaces

# Day batches count whole days from this instant (UTC).
BATCH_EPOCH = "2026-04-01 00:00:00"
MICROS_PER_DAY = 86_400_000_000

SPLIT_SEED = 42
TRAIN_PERCENT = 75

# Raw sentiment labels of the tweet feed: '0' negative, '4' positive.
TWEET_LABELS = {"0": 0, "4": 1}
# Raw verdicts of the mail feed.
MESSAGE_LABELS = {"ham": 0, "spam": 1}


def day_batch(ts: Column, epoch: str = BATCH_EPOCH) -> Column:
    """Whole days from ``epoch``, read as UTC in any session time zone, to ``ts``."""
    start = F.lit(int(datetime.fromisoformat(epoch).replace(tzinfo=timezone.utc).timestamp()) * 1_000_000)
    return F.floor((F.unix_micros(ts) - start) / F.lit(MICROS_PER_DAY)).cast("bigint")


def split_value(row_id: Column, seed: int = SPLIT_SEED) -> Column:
    """0..99 from the first 8 hex digits of md5('<seed>:<id>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), row_id.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def is_train(row_id: Column, train_percent: int = TRAIN_PERCENT, seed: int = SPLIT_SEED) -> Column:
    return split_value(row_id, seed) < F.lit(train_percent)


def map_label(raw: Column, label_map: dict[str, int]) -> Column:
    """Label number of a trimmed raw label, null for labels outside the map."""
    expr = None
    for key, value in label_map.items():
        expr = (F.when(raw == key, F.lit(value)) if expr is None
                else expr.when(raw == key, F.lit(value)))
    return expr.otherwise(F.lit(None)).cast("int")


def exclusion_reason(text: Column, raw_label: Column, label: Column) -> Column:
    """Why a row cannot be a learning example, or null when it can."""
    return (F.when(text.isNull(), F.lit("null_text"))
            .when(raw_label.isNull(), F.lit("null_label"))
            .when(label.isNull(), F.lit("unknown_label")))


def label_tweets(tweets: DataFrame, train_percent: int = TRAIN_PERCENT,
                 dedupe: bool = True) -> DataFrame:
    """All distinct tweet rows with batch_id, label, is_train and exclusion reason."""
    rows = tweets.dropDuplicates() if dedupe else tweets
    raw = trim_spaces(F.col("target"))
    label = map_label(raw, TWEET_LABELS)
    return rows.select(
        "tweet_id", "received_at", "posted_at", "handle", "text", "target",
        day_batch(F.col("received_at")).alias("batch_id"),
        label.alias("label"),
        is_train(F.col("tweet_id"), train_percent).alias("is_train"),
        exclusion_reason(F.col("text"), raw, label).alias("reason"),
    )


def kept_tweets(tweets: DataFrame, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Learning examples of the tweet feed: one row per distinct kept row."""
    return (label_tweets(tweets, train_percent).filter(F.col("reason").isNull())
            .select("tweet_id", "received_at", "text", "target", "batch_id", "label", "is_train"))


def rejected_tweets(tweets: DataFrame) -> DataFrame:
    """Distinct tweet rows that are excluded from learning, with the reason."""
    return (label_tweets(tweets).filter(F.col("reason").isNotNull())
            .select("tweet_id", "received_at", "text", "target", "batch_id", "reason"))


def label_messages(messages: DataFrame, train_percent: int = TRAIN_PERCENT,
                   dedupe: bool = True) -> DataFrame:
    """All distinct mail rows with batch_id, label, is_train and exclusion reason."""
    rows = messages.dropDuplicates() if dedupe else messages
    raw = trim_spaces(F.col("verdict"))
    label = map_label(raw, MESSAGE_LABELS)
    return rows.select(
        "message_id", "received_at", "sender", "subject", "body", "verdict",
        day_batch(F.col("received_at")).alias("batch_id"),
        label.alias("label"),
        is_train(F.col("message_id"), train_percent).alias("is_train"),
        exclusion_reason(F.col("body"), raw, label).alias("reason"),
    )


def kept_messages(messages: DataFrame, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Learning examples of the mail feed, text in ``text``."""
    return (label_messages(messages, train_percent).filter(F.col("reason").isNull())
            .select(F.col("message_id").alias("row_id"), "received_at",
                    F.col("body").alias("text"), "batch_id", "label", "is_train"))
