"""Streams over folder tables behind a URI, over empty tables, and over days that train nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sentimill.operators import prepare
from sentimill.plans import feed_jobs, feed_learning_jobs, stream_jobs
from sentimill.sources.tables import SCHEMAS, TWEETS_SCHEMA, read_table
from sentimill.streaming.learning import read_metrics
from tests.test_deliveries import deliver, learn, same

STREAMS = {
    "tweets": [stream_jobs.nb_sentiment_stream, stream_jobs.resume_after_restart, stream_jobs.save_model_version,
               stream_jobs.sgd_hinge_sentiment_stream],
    "messages": [stream_jobs.spam_nb_stream, stream_jobs.spam_bernoulli_nb_stream, stream_jobs.spam_sgd_stream],
    "envelopes": [feed_jobs.ingest_tweet_envelopes, feed_jobs.ingest_message_envelopes,
                  feed_learning_jobs.feed_sentiment_stream, feed_learning_jobs.restore_monthly_models],
}


@pytest.mark.parametrize("table", sorted(STREAMS))
def test_an_empty_table_gives_an_empty_result(spark, tmp_path, table):
    deliver(spark.createDataFrame([], SCHEMAS[table]), str(tmp_path), table, "nothing")
    for stream in STREAMS[table]:
        assert stream(spark, str(tmp_path)).count() == 0, stream.__name__


def test_a_folder_behind_a_uri_reads_like_its_path(spark, tiny, tmp_path):
    lines = read_table(spark, tiny, "envelopes")
    for part in range(3):
        deliver(lines.filter(F.col("line_id") % 3 == part), str(tmp_path), "envelopes", f"part{part}")
    plain, uri = (feed_jobs.ingest_tweet_envelopes(spark, d) for d in (str(tmp_path), f"file://{tmp_path}"))
    assert plain.count() > 0 and same(plain, uri)


def test_days_before_the_first_training_row(spark, tmp_path):
    start = dt.datetime(2026, 4, 1, 12)
    sides = {r["i"]: r["t"] for r in spark.range(1, 60).select(F.col("id").alias("i"), prepare.is_train(F.col("id")).alias("t")).collect()}
    tests, train = [i for i in sides if not sides[i]], [i for i in sides if sides[i]]
    # Day 0 only tests, day 1 trains one positive tweet, day 2 tests again; the texts are made up.
    days = [(tests[0], 0, "4"), (tests[1], 0, "0"), (train[0], 1, "4"), (tests[2], 2, "4")]
    rows = [(i, start + dt.timedelta(days=d), start, "me", "good day today", target) for i, d, target in days]
    deliver(spark.createDataFrame(rows, TWEETS_SCHEMA), str(tmp_path), "tweets", "all")
    store = learn(spark, str(tmp_path), f"{tmp_path}/run")
    got = {r["batch_id"]: (r["n_train"], r["n_test"], r["tp"], r["fp"], r["fn"], r["tn"], r["accuracy"])
           for r in read_metrics(store).collect()}
    assert got == {0: (0, 2, 0, 0, 1, 1, 0.5), 1: (1, 0, 0, 0, 0, 0, None), 2: (0, 1, 1, 0, 0, 0, 1.0)}
    versions = {r["version"]: tuple(r)[1:] for r in stream_jobs.save_model_version(spark, str(tmp_path)).collect()}
    assert versions == {0: (0, 0, 0, 0, 0), 1: (0, 1, 0, 2, 2), 2: (0, 1, 0, 2, 2)}
