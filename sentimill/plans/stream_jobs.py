"""Streaming learning jobs over the tweet and mail tables.

Each job reads its table as a stream, learns batch by batch into a fresh versioned
store under the shared folder, and returns the per-batch metrics table it wrote.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.operators import prepare, word2vec
from sentimill.operators.kmeans import Centres
from sentimill.plans import word2vec_jobs
from sentimill.session import new_run_dir
from sentimill.sources import saved_models
from sentimill.sources.model_store import ModelStore
from sentimill.sources.tables import read_table_stream
from sentimill.streaming.learners import (EmbeddingLinearLearner, KMeansLearner, LinearLearner,
                                          NaiveBayesLearner)
from sentimill.streaming.learning import StopRequested, read_metrics, run_learning_stream
from sentimill.streaming.top_terms import TopBigrams

SAVED_KMEANS_MODEL = 106
# Bounds what one micro-batch stages; the outcome does not depend on it.
FILES_PER_TRIGGER = 1_000


def tweet_rows(train_percent: int = prepare.TRAIN_PERCENT):
    """Label a micro-batch of tweets for learning."""
    def label(batch: DataFrame) -> DataFrame:
        rows = prepare.label_tweets(batch, train_percent, dedupe=False)
        return rows.select(F.col("tweet_id").alias("row_id"),
                           F.xxhash64("received_at", "posted_at", "handle", "text", "target").alias("row_hash"),
                           "received_at", "text", "batch_id", "label", "is_train", "reason",
                           F.col("target").alias("raw_label"))
    return label


def message_rows(train_percent: int = prepare.TRAIN_PERCENT):
    """Label a micro-batch of mail messages; the body is the text."""
    def label(batch: DataFrame) -> DataFrame:
        rows = prepare.label_messages(batch, train_percent, dedupe=False)
        return rows.select(F.col("message_id").alias("row_id"),
                           F.xxhash64("received_at", "sender", "subject", "body", "verdict").alias("row_hash"),
                           "received_at", F.col("body").alias("text"), "batch_id", "label", "is_train", "reason",
                           F.col("verdict").alias("raw_label"))
    return label


def run_job(spark: SparkSession, data_dir: str, table: str, learner, label_rows, job: str,
            run_dir: str | None = None, **kw) -> tuple[ModelStore, bool]:
    root = run_dir or new_run_dir(spark, job)
    store = ModelStore(spark, f"{root}/store", run_id=job)
    stream = read_table_stream(spark, data_dir, table, max_files_per_trigger=FILES_PER_TRIGGER)
    finished = run_learning_stream(spark, stream, label_rows, learner, store, f"{root}/checkpoint", **kw)
    return store, finished


def _tweet_job(spark, data_dir, learner, job, train_percent=prepare.TRAIN_PERCENT, **kw) -> DataFrame:
    store, _ = run_job(spark, data_dir, "tweets", learner, tweet_rows(train_percent), job, **kw)
    return read_metrics(store)


def _message_job(spark, data_dir, learner, job, **kw) -> DataFrame:
    store, _ = run_job(spark, data_dir, "messages", learner, message_rows(), job, **kw)
    return read_metrics(store)


def nb_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: incremental multinomial naive Bayes on tweets, per day batch."""
    return _tweet_job(spark, data_dir, NaiveBayesLearner("multinomial", recipe="bigram",
                                                         classes=prepare.TWEET_LABELS), "nb-sentiment")


def spam_nb_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental multinomial naive Bayes spam filter on mail bodies."""
    return _message_job(spark, data_dir, NaiveBayesLearner("multinomial", recipe="bigram",
                                                           classes=prepare.MESSAGE_LABELS), "spam-nb")


def spam_bernoulli_nb_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental Bernoulli naive Bayes spam filter on unigram presence."""
    return _message_job(spark, data_dir, NaiveBayesLearner("bernoulli", recipe="unigram",
                                                           classes=prepare.MESSAGE_LABELS), "spam-bnb")


def sgd_logistic_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic-loss SGD on bigram tweet features, per day batch."""
    return _tweet_job(spark, data_dir, LinearLearner("log", recipe="bigram", classes=prepare.TWEET_LABELS),
                      "sgd-logistic")


def sgd_hinge_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hinge-loss SGD (linear SVM) on unigram tweet features, per day batch."""
    return _tweet_job(spark, data_dir, LinearLearner("hinge", recipe="unigram", classes=prepare.TWEET_LABELS),
                      "sgd-hinge")


def passive_aggressive_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passive-aggressive (PA-I) on unigram tweet features, per day batch."""
    return _tweet_job(spark, data_dir, LinearLearner("pa", recipe="unigram", classes=prepare.TWEET_LABELS),
                      "passive-aggressive")


def sgd_raw_bigram_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hinge SGD on uncleaned bigrams with a 70/30 split, resuming from its store."""
    return _tweet_job(spark, data_dir, LinearLearner("hinge", recipe="raw_bigram", classes=prepare.TWEET_LABELS),
                      "sgd-raw-bigram", train_percent=70)


def spam_sgd_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hinge SGD spam filter on bigrams of mail bodies, per day batch."""
    return _message_job(spark, data_dir, LinearLearner("hinge", recipe="bigram", classes=prepare.MESSAGE_LABELS),
                        "spam-sgd")


def sgd_word2vec_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hinge SGD on mean word vectors of tweets, per day batch.

    The vectors are learned from the tweets before the first batch and stay frozen, so
    every batch's features mean the same thing and hold nothing of later batches.
    """
    root = new_run_dir(spark, "sgd-word2vec")
    vectors = word2vec_jobs.past_vectors(spark, data_dir, root)
    size = word2vec.table_bytes(vectors, word2vec.VECTOR_SIZE)
    learner = EmbeddingLinearLearner(vectors, word2vec.VECTOR_SIZE, vectors_bytes=size, loss="hinge",
                                     classes=prepare.TWEET_LABELS)
    return _tweet_job(spark, data_dir, learner, "sgd-word2vec", run_dir=root)


def approx_top_bigrams_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent bigrams per day batch and label, from summaries kept on the stream."""
    summaries = TopBigrams(spark, new_run_dir(spark, "top-bigrams"))
    summaries.run(data_dir)
    return summaries.top().select("batch_id", "label", "rank", F.col("term").alias("bigram"), "n_est")


def saved_centres(spark: SparkSession, data_dir: str, model_id: int = SAVED_KMEANS_MODEL) -> tuple[Centres, int]:
    coords, sizes, width = saved_models.centres(spark, data_dir, model_id)
    return Centres({k: np.asarray(v) for k, v in coords.items()}, sizes), width


def kmeans_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mini-batch k-means from saved centres; the cluster is taken as the prediction."""
    centres, width = saved_centres(spark, data_dir)
    return _tweet_job(spark, data_dir, KMeansLearner(centres, recipe="bigram", width=width), "kmeans")


def resume_after_restart(spark: SparkSession, data_dir: str, first_stop: int = 44, crash_at: int = 60,
                         segment_batches: int = 15) -> DataFrame:
    """The flagship run in legs: stopped after a commit, stopped again mid-batch, resumed.

    Leg one stops once the batch ``first_stop`` is committed; leg two stops after
    writing the state of the segment holding ``crash_at`` but before committing it;
    the last leg restarts from the checkpoint and the store and runs to the end.
    The metrics it wrote equal those of one unbroken run.
    """
    root = new_run_dir(spark, "resume")
    learner = lambda: NaiveBayesLearner("multinomial", recipe="bigram", classes=prepare.TWEET_LABELS)

    def stop_after_commit(segment):
        if first_stop in segment:
            raise StopRequested(f"StopRequested after {first_stop}")

    def stop_before_commit(segment):
        if crash_at in segment:
            raise StopRequested(f"StopRequested before committing {crash_at}")

    legs = [dict(on_committed=stop_after_commit), dict(on_states_written=stop_before_commit), {}]
    store = None
    for leg in legs:
        store, finished = run_job(spark, data_dir, "tweets", learner(), tweet_rows(), "nb-sentiment",
                                  run_dir=root, segment_batches=segment_batches, **leg)
    return read_metrics(store)


def save_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one naive Bayes version per day batch and report what each holds."""
    store, _ = run_job(spark, data_dir, "tweets", NaiveBayesLearner("multinomial", recipe="bigram",
                                                                    classes=prepare.TWEET_LABELS),
                       tweet_rows(), "save-versions")
    def total(slot: int, docs: bool) -> Column:
        chosen = (F.col("slot") == slot) & (F.col("bucket").isNull() == docs)
        return F.coalesce(F.sum(F.when(chosen, F.col("value"))), F.lit(0)).cast("bigint")

    return store.committed_states().groupBy(F.col("version").cast("bigint").alias("version")).agg(
        total(0, True).alias("docs_0"), total(1, True).alias("docs_1"),
        total(0, False).alias("terms_0"), total(1, False).alias("terms_1"),
        F.count("bucket").alias("n_buckets"))
