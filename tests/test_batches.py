"""Batches and envelopes under settings other than the library's own session."""

from sentimill.plans import tweet_text
from sentimill.sources.envelopes import decode_pieces


def test_fixed_size_batches_do_not_depend_on_reused_exchanges(spark, small):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        sizes = [r["count"] for r in tweet_text.assign_batches(spark, small)
                 .groupBy("batch_id").count().orderBy("batch_id").collect()]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert set(sizes[:-1]) == {3000} and 0 < sizes[-1] <= 3000


def test_day_batches_are_utc_days_in_any_session_zone(spark, tiny):
    want = {tuple(r) for r in tweet_text.train_test_split(spark, tiny).select("tweet_id", "batch_id").collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = {tuple(r) for r in tweet_text.train_test_split(spark, tiny).select("tweet_id", "batch_id").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == want


def test_a_piece_is_exactly_one_json_object(spark):
    # Deliberately damaged envelope pieces.
    pieces = ['{"0": {"feature0": 4}}', "{}", '{"0": 1}{"1": 2}', '{"0": 1} }', '{"0": ', "", '{"0": 1},{"1": 2}']
    df = spark.createDataFrame([(k, p) for k, p in enumerate(pieces)], "line_id long, value string")
    assert [r.ok for r in decode_pieces(df).orderBy("line_id").collect()] == [True, True] + [False] * 5
