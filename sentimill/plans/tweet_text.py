"""Text, feature and batch reports over the tweet table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentimill.functions import hashing, text
from sentimill.operators import features, heavy_hitters, prepare
from sentimill.session import new_run_dir
from sentimill.sources.tables import read_table


def _tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweets")


def _distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tweets(spark, data_dir).select("text").filter(F.col("text").isNotNull()).distinct()


def strip_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct text with mentions, hashtags and entity names replaced by a space."""
    return _distinct_texts(spark, data_dir).select(
        "text", text.strip_mentions(F.col("text")).alias("cleaned"))


def remove_pattern_matches(spark: SparkSession, data_dir: str,
                           pattern: str = text.AT_WORD_PATTERN) -> DataFrame:
    """Each distinct text with every match of ``pattern`` deleted in one pass."""
    return _distinct_texts(spark, data_dir).select(
        "text", text.remove_matches(F.col("text"), pattern).alias("cleaned"))


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct text lower-cased and split at single white-space characters."""
    return text.tokenize_whitespace(_distinct_texts(spark, data_dir), "text", "tokens")


def tokenize_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct text lower-cased and cut into runs of ASCII word characters."""
    return text.tokenize_regex(_distinct_texts(spark, data_dir), "text", "tokens")


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct text's cleaned, whitespace-split tokens without stop words."""
    return features.filtered_tokens(_distinct_texts(spark, data_dir), "text", "filtered")


def bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct text's adjacent filtered tokens joined by one space."""
    return features.recipe_terms(_distinct_texts(spark, data_dir), "bigram", "text", "bigrams")


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct text, bigram counts in each of the 8,000 hash buckets.

    Every row repeats its text, so a long text would be written thousands of times. With the longest
    texts first, a written column holds most of them once, in its dictionary.
    """
    texts = _distinct_texts(spark, data_dir).sortWithinPartitions(F.char_length("text").desc())
    feats = features.featurize(texts, "bigram")
    return feats.select("text", F.inline_outer("features")).filter(F.col("bucket").isNotNull()).select(
        "text", F.col("bucket").cast("int"), F.col("tf").cast("bigint"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept tweets with their day batch, label and reproducible 75/25 split."""
    return prepare.kept_tweets(_tweets(spark, data_dir))


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw labels numbered by falling frequency (ties by label), fitted once."""
    raw = (_tweets(spark, data_dir).dropDuplicates()
           .select(text.trim_spaces(F.col("target")).alias("raw_label"))
           .filter(F.col("raw_label").isNotNull()))
    counts = raw.groupBy("raw_label").agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct label: a global order over this small set is cheap.
    rank = Window.orderBy(F.col("n").desc(), F.col("raw_label").asc())
    return counts.select("raw_label", "n", (F.row_number().over(rank) - 1).cast("int").alias("label"))


def _featurized(spark, data_dir, recipe: str, train_percent: int = prepare.TRAIN_PERCENT):
    kept = prepare.kept_tweets(_tweets(spark, data_dir), train_percent)
    return features.featurize(kept, recipe).select(
        "tweet_id", "received_at", "batch_id", "label", "is_train", "features")


def features_bigram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed bigram counts of each kept tweet, with its batch, label and split."""
    return _featurized(spark, data_dir, "bigram")


def features_unigram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed filtered-token counts of each kept tweet."""
    return _featurized(spark, data_dir, "unigram")


def features_raw_bigram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed bigram counts of the uncleaned text, with a 70/30 split."""
    return _featurized(spark, data_dir, "raw_bigram", train_percent=70)


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day batch: rows received, distinct rows, kept rows and each side of the split."""
    tweets = _tweets(spark, data_dir)
    received = (tweets.select(prepare.day_batch(F.col("received_at")).alias("batch_id"))
                .groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_received")))
    labelled = prepare.label_tweets(tweets)
    distinct = labelled.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_if(F.col("reason").isNull()).alias("n_kept"),
        F.count_if(F.col("reason").isNull() & F.col("is_train")).alias("n_train"),
        F.count_if(F.col("reason").isNull() & ~F.col("is_train")).alias("n_test"))
    return received.join(distinct, "batch_id").select(
        "batch_id", "n_received", "n_distinct", "n_kept", "n_train", "n_test")


def distinct_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day batch, the sorted distinct labels of its training rows."""
    kept = prepare.kept_tweets(_tweets(spark, data_dir)).filter("is_train")
    return (kept.select("batch_id", "label").distinct().groupBy("batch_id")
            .agg(F.sort_array(F.collect_list("label")).alias("classes")))


def batch_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day batch: class counts, positive share, majority and whether it flipped."""
    kept = prepare.kept_tweets(_tweets(spark, data_dir))
    counts = kept.groupBy("batch_id").agg(
        F.count_if(F.col("label") == 0).alias("n_neg"),
        F.count_if(F.col("label") == 1).alias("n_pos"))
    majority = F.when(F.col("n_pos") > F.col("n_neg"), 1).otherwise(0)
    # One row per batch: the ordered window runs over the batch list only.
    order = Window.orderBy("batch_id")
    return (counts.withColumn("pos_share", F.col("n_pos") / (F.col("n_neg") + F.col("n_pos")))
            .withColumn("majority", majority.cast("int"))
            .withColumn("flipped", F.coalesce(F.lag("majority").over(order) != F.col("majority"),
                                              F.lit(False)))
            .select("batch_id", "n_neg", "n_pos", "pos_share", "majority", "flipped"))


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day batch, accuracy of predicting the majority training label so far."""
    return majority_baseline_of(prepare.kept_tweets(_tweets(spark, data_dir)))


def majority_baseline_of(kept: DataFrame) -> DataFrame:
    per_batch = kept.groupBy("batch_id").agg(
        F.count_if(F.col("is_train") & (F.col("label") == 0)).alias("train_0"),
        F.count_if(F.col("is_train") & (F.col("label") == 1)).alias("train_1"),
        F.count_if(~F.col("is_train")).alias("n_test"),
        F.count_if(~F.col("is_train") & (F.col("label") == 0)).alias("test_0"),
        F.count_if(~F.col("is_train") & (F.col("label") == 1)).alias("test_1"))
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    out = (per_batch.withColumn("cum_0", F.sum("train_0").over(upto))
           .withColumn("cum_1", F.sum("train_1").over(upto))
           .withColumn("majority", F.when(F.col("cum_1") > F.col("cum_0"), 1).otherwise(0).cast("int")))
    return (out.filter(F.col("n_test") > 0)
            .select("batch_id", "majority", "n_test",
                    (F.when(F.col("majority") == 1, F.col("test_1")).otherwise(F.col("test_0"))
                     / F.col("n_test")).alias("accuracy")))


def _kept_terms(spark, data_dir):
    kept = prepare.kept_tweets(_tweets(spark, data_dir))
    out = features.filtered_tokens(kept, "text", "filtered")
    return text.bigrams(out, "filtered", "bigrams")


def batch_token_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day batch: rows, filtered tokens, bigrams, distinct bigrams and rows without any."""
    terms = _kept_terms(spark, data_dir)
    sizes = terms.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.size("filtered")).cast("bigint").alias("n_tokens"),
        F.sum(F.size("bigrams")).cast("bigint").alias("n_bigrams"),
        F.count_if(F.size("bigrams") == 0).alias("n_empty"))
    distinct = (terms.select("batch_id", F.explode_outer("bigrams").alias("bigram"))
                .filter(F.col("bigram").isNotNull()).distinct()
                .groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_distinct_bigrams")))
    return (sizes.join(distinct, "batch_id", "left")
            .select("batch_id", "n_rows", "n_tokens", "n_bigrams",
                    F.coalesce("n_distinct_bigrams", F.lit(0)).cast("bigint").alias("n_distinct_bigrams"),
                    "n_empty"))


def top_bigrams_per_class(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent bigrams per label (ties by bigram)."""
    terms = _kept_terms(spark, data_dir)
    counts = (terms.select("label", F.explode_outer("bigrams").alias("bigram"))
              .filter(F.col("bigram").isNotNull())
              .groupBy("label", "bigram").agg(F.count(F.lit(1)).alias("n")))
    # The rank filter lets Spark keep only the top k of each label per task before the
    # shuffle, so no task sees a label's whole vocabulary.
    rank = Window.partitionBy("label").orderBy(F.col("n").desc(), F.col("bigram").asc())
    return (counts.withColumn("rank", F.row_number().over(rank).cast("int"))
            .filter(F.col("rank") <= k).select("label", "rank", "bigram", "n"))


def approx_top_bigrams_per_class(spark: SparkSession, data_dir: str, k: int = 20,
                                  relative_error: float = 0.001) -> DataFrame:
    """The k most frequent bigrams per label from bounded per-task summaries.

    Counts are within ``relative_error`` times the label's bigram total of the truth;
    the shuffle carries at most 1 / relative_error rows per label and task.
    """
    terms = _kept_terms(spark, data_dir)
    top = heavy_hitters.approx_top_terms(terms, ["label"], "bigrams", k, relative_error)
    return top.select(F.col("label").cast("int"), "rank", F.col("term").alias("bigram"), "n_est")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day batch, total bigrams and a HyperLogLog++ estimate of distinct bigrams."""
    terms = _kept_terms(spark, data_dir)
    return (terms.select("batch_id", F.explode_outer("bigrams").alias("bigram"))
            .groupBy("batch_id").agg(F.count("bigram").alias("n_bigrams"),
                                      F.approx_count_distinct("bigram", 0.01).alias("approx_distinct")))


def hash_bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bucket: distinct bigram terms sharing it, their occurrences and the top term."""
    terms = _kept_terms(spark, data_dir)
    counts = (terms.select(F.explode_outer("bigrams").alias("term"))
              .filter(F.col("term").isNotNull())
              .groupBy("term").agg(F.count(F.lit(1)).alias("n")))
    bucketed = hashing.term_buckets(counts, "term", "bucket")
    return bucketed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_terms"),
        F.sum("n").cast("bigint").alias("n_occurrences"),
        F.min_by("term", F.struct((-F.col("n")).alias("neg_n"), F.col("term"))).alias("top_term"))


ARRIVAL_ORDER = ("received_at", "tweet_id", "posted_at", "handle", "text", "target")


def in_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tweets with their ``position`` (from 1) in arrival order.

    Rows are sorted over range partitions of the full order and written with their place in their
    partition. The counts of earlier partitions (one small aggregate) then give each partition's offset, so
    even a minute that holds a third of all rows is spread over tasks.
    """
    order = [F.col(c).asc_nulls_first() for c in ARRIVAL_ORDER]
    placed = (_tweets(spark, data_dir).dropDuplicates().repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("__id", F.monotonically_increasing_id()))
    path = f"{new_run_dir(spark, 'arrival-order')}/rows"
    placed.write.parquet(path)
    # The identifier holds the partition above its lowest 33 bits, and the place within it below.
    rows = (spark.read.schema(placed.schema).parquet(path)
            .withColumns({"__part": F.shiftright("__id", 33), "__place": F.col("__id").bitwiseAND(F.lit((1 << 33) - 1))}))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("__part").agg(F.count("*").alias("n")).select(
        "__part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__offset"))
    return (rows.join(F.broadcast(offsets), "__part")
            .withColumn("position", F.col("__offset") + F.col("__place") + 1).select(*ARRIVAL_ORDER, "position"))


def batch_of(position: Column, batch_size: int) -> Column:
    return F.floor((position - 1) / batch_size).cast("bigint")


def assign_batches(spark: SparkSession, data_dir: str, batch_size: int = 3000) -> DataFrame:
    """Distinct rows cut into fixed-size batches in arrival order."""
    return in_arrival_order(spark, data_dir).select("tweet_id", "received_at", "text", "target",
                                                    batch_of(F.col("position"), batch_size).alias("batch_id"))


def text_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body length profile of mail messages by trimmed verdict."""
    rows = read_table(spark, data_dir, "messages").dropDuplicates()
    key = F.coalesce(text.trim_spaces(F.col("verdict")), F.lit("null")).alias("verdict_key")
    length = text.code_points(F.col("body"))
    return (rows.select(key, length.alias("len"))
            .groupBy("verdict_key").agg(
                F.count(F.lit(1)).alias("n"),
                F.count_if(F.col("len").isNull()).alias("n_null_body"),
                F.min("len").cast("bigint").alias("min_len"),
                F.max("len").cast("bigint").alias("max_len"),
                F.avg("len").alias("avg_len")))
