"""Rows that arrive in several deliveries give the results of a single one."""

import os

import pytest
from pyspark.sql import functions as F

from sentimill.operators import prepare
from sentimill.plans import stream_jobs
from sentimill.sources.model_store import ModelStore
from sentimill.sources.tables import read_table
from sentimill.streaming import ingest
from sentimill.streaming.learners import NaiveBayesLearner
from sentimill.streaming.learning import StopRequested, read_metrics


def deliver(rows, folder, table, name):
    """Add one Parquet file to a table folder, as a delivery does."""
    part = f"{folder}/{name}"
    rows.coalesce(1).write.parquet(part)
    target = f"{folder}/{table}.parquet"
    os.makedirs(target, exist_ok=True)
    written = next(f for f in os.listdir(part) if f.endswith(".parquet"))
    os.link(f"{part}/{written}", f"{target}/{name}.parquet")


def learn(spark, data_dir, run_dir, **kw):
    learner = NaiveBayesLearner("multinomial", recipe="bigram", classes=prepare.TWEET_LABELS)
    store, _ = stream_jobs.run_job(spark, data_dir, "tweets", learner, stream_jobs.tweet_rows(), "deliveries",
                                   run_dir=run_dir, **kw)
    return store


def same(left, right):
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_learning_stream_keeps_rows_of_later_deliveries(spark, tiny, tmp_path):
    tweets = read_table(spark, tiny, "tweets").filter(prepare.day_batch(F.col("received_at")).between(3, 8))
    newer = F.hour("received_at") >= 12
    whole, split = str(tmp_path / "whole"), str(tmp_path / "split")
    deliver(tweets, whole, "tweets", "all")
    once = learn(spark, whole, f"{whole}/run")

    deliver(tweets.filter(newer), split, "tweets", "first")
    learn(spark, split, f"{split}/run")
    # The second delivery holds older rows of the same days and repeats some of the first.
    deliver(tweets.filter(~newer | (F.col("tweet_id") % 3 == 0)), split, "tweets", "second")
    twice = learn(spark, split, f"{split}/run")

    assert once.metrics().count() > 3
    assert same(read_metrics(once), read_metrics(twice))
    assert same(once.committed_states(), twice.committed_states())
    assert once.best_version() == twice.best_version()
    rejects = lambda store: spark.read.parquet(store.rejects_path).select("row_id", "row_hash", "reason", "batch_id")
    assert same(rejects(once), rejects(twice))


def test_staging_notes_the_days_of_a_delivery(spark, tmp_path):
    # Made-up rows: day 5 brings a repeated row and an excluded one, day 3 only excluded ones, day 4 only a good one.
    rows = [(5, 1, None), (5, 1, None), (5, 2, "null_text"), (3, 3, "null_label"), (3, None, "null_text"), (4, None, None)]
    store = ModelStore(spark, str(tmp_path), "days")
    for epoch in (0, 1):
        days = store.stage_rows(spark.createDataFrame(rows, "batch_id bigint, row_id bigint, reason string"), epoch)
        assert list(days.items()) == [(3, False), (4, True), (5, True)]
    assert store.staged().count() == 12
    assert store.without_repeats(store.staged()).count() == 5


def test_a_restart_learns_from_the_rows_already_staged(spark, tiny, tmp_path):
    tweets = read_table(spark, tiny, "tweets").filter(prepare.day_batch(F.col("received_at")).between(3, 8))
    source, run = str(tmp_path / "in"), str(tmp_path / "run")
    deliver(tweets.filter("tweet_id % 2 = 0"), source, "tweets", "first")

    def stop(segment):
        raise StopRequested("StopRequested")

    store = learn(spark, source, run, segment_batches=2, on_states_written=stop)
    files = set(store.staged().inputFiles())
    assert store.manifests() is None and files
    store = learn(spark, source, run, segment_batches=2)
    assert set(store.staged().inputFiles()) == files
    assert same(read_metrics(store), read_metrics(learn(spark, source, str(tmp_path / "unbroken"))))

    # A stream without the old checkpoint counts its deliveries anew: its first one holds other rows.
    deliver(tweets.filter("tweet_id % 2 = 1"), source, "tweets", "second")
    os.rename(f"{run}/checkpoint", f"{run}/old")
    learn(spark, source, run)
    assert store.without_repeats(store.staged()).count() == tweets.distinct().count()


@pytest.mark.parametrize("feed", ["tweets", "messages"])
def test_ingestion_keeps_lines_of_later_deliveries(spark, tiny, tmp_path, feed):
    lines = read_table(spark, tiny, "envelopes")
    middle = lines.agg(F.percentile_approx(F.unix_micros("arrived_at"), 0.5)).first()[0]
    newer = F.unix_micros("arrived_at") >= middle
    whole, split = str(tmp_path / "whole"), str(tmp_path / "split")
    deliver(lines, whole, "envelopes", "all")
    ingest.ingest_feed(spark, whole, feed, f"{whole}/out")
    deliver(lines.filter(newer), split, "envelopes", "first")
    ingest.ingest_feed(spark, split, feed, f"{split}/out")
    deliver(lines.filter(~newer | (F.col("line_id") % 3 == 0)), split, "envelopes", "second")
    ingest.ingest_feed(spark, split, feed, f"{split}/out")
    records = [ingest.read_records(spark, f"{d}/out", feed).drop("epoch") for d in (whole, split)]
    rejects = [ingest.read_rejects(spark, f"{d}/out").drop("epoch") for d in (whole, split)]
    assert records[0].count() > 0 and same(*records) and same(*rejects)
