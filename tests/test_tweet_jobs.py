"""Arrival order, the built feed, summaries on the stream, thresholds and hashtags, worked out in plain Python."""

import json
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sentimill.operators import features, prepare
from sentimill.operators.naive_bayes import NaiveBayesModel, nb_counts
from sentimill.plans import feed_jobs, naive_bayes_jobs, tweet_text
from sentimill.sources import envelopes
from sentimill.sources.tables import read_table
from sentimill.streaming.top_terms import TopBigrams
from tests.test_deliveries import deliver


def in_order(spark, data_dir):
    """Distinct tweets in arrival order: nulls first, strings in binary order."""
    rows = [r.asDict() for r in read_table(spark, data_dir, "tweets").distinct().collect()]
    return sorted(rows, key=lambda r: [(0,) if r[c] is None else (1, r[c].encode() if isinstance(r[c], str) else r[c])
                                       for c in tweet_text.ARRIVAL_ORDER])


def test_positions_follow_the_full_order(spark, odd):
    want = [tuple(r[c] for c in tweet_text.ARRIVAL_ORDER) for r in in_order(spark, odd)]
    got = sorted(tweet_text.in_arrival_order(spark, odd).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in got] == list(range(1, len(want) + 1))
    assert [tuple(r)[:-1] for r in got] == want


def test_built_feed_gives_every_tweet_back(spark, odd):
    rows = in_order(spark, odd)
    lines = sorted(feed_jobs.build_tweet_feed(spark, odd, batch_size=100).collect(), key=lambda r: r["batch_id"])
    assert [r["n_records"] for r in lines] == [len(rows[k:k + 100]) for k in range(0, len(rows), 100)]
    found = []
    for line in lines:
        assert not re.search("[\x00-\x1f]", line["value"])
        records = json.loads(line["value"])
        found += [records[str(k)] for k in range(len(records))]
    assert found == [{"feature0": r["target"], "feature1": r["text"]} for r in rows]
    as_feed = spark.createDataFrame([(r["batch_id"], "tweets", None, r["value"]) for r in lines],
                                    "line_id long, feed string, arrived_at timestamp, value string")
    accepted = envelopes.accepted_tweets(envelopes.unnest_records(envelopes.decode_pieces(envelopes.split_pieces(as_feed))))
    assert accepted.count() == sum(r["text"] is not None and (r["target"] or "").strip(" ") in ("0", "4") for r in rows)


@pytest.mark.parametrize("relative_error", [0.001, 0.02])
def test_summaries_hold_their_bounds_over_several_deliveries(spark, tiny, tmp_path, relative_error):
    tweets = read_table(spark, tiny, "tweets")
    part = F.pmod(F.xxhash64("tweet_id", "text"), F.lit(3))
    for k in range(3):
        # Each delivery repeats a third of the rows of the one before.
        deliver(tweets.filter((part == k) | ((part == k - 1) & (F.col("tweet_id") % 3 == 0))), str(tmp_path), "tweets", f"part{k}")
        stream = TopBigrams(spark, f"{tmp_path}/run", relative_error)
        stream.run(str(tmp_path))
    # A replayed micro-batch changes nothing.
    before = sorted(map(tuple, stream.top().collect()))
    stream.handle(spark.read.parquet(f"{tmp_path}/tweets.parquet/part2.parquet"), 2)
    assert sorted(map(tuple, stream.top().collect())) == before

    true = defaultdict(Counter)
    for r in features.recipe_terms(prepare.label_tweets(tweets).filter("reason IS NULL"), "bigram").collect():
        true[r["batch_id"], r["label"]].update(r["terms"])
    got = defaultdict(dict)
    for batch, label, _, term, n in before:
        got[batch, label][term] = n
    assert set(got) == {k for k, terms in true.items() if terms}
    for k, listed in got.items():
        error, exact = relative_error * sum(true[k].values()), true[k]
        ordered = sorted(exact.values(), reverse=True)
        assert len(listed) == min(20, len(exact))
        assert all(abs(n - exact[t]) <= error for t, n in listed.items())
        assert {t for t, n in exact.items() if len(ordered) < 20 or n > ordered[19] + 2 * error} <= set(listed)


def test_every_threshold_of_the_curve(spark, tiny):
    rows = features.featurize(prepare.kept_tweets(read_table(spark, tiny, "tweets")), "bigram")
    model = NaiveBayesModel.from_state(nb_counts(rows.filter("is_train")))
    margins = []
    for r in rows.filter(~F.col("is_train")).collect():
        score = [model.base[c] + sum(tf * model.weights[c][b] for b, tf in r["features"]) for c in (0, 1)]
        margins.append((score[1] - score[0], r["label"]))
    got = naive_bayes_jobs.precision_recall_curve(spark, tiny).collect()
    assert len(got) > 10 and min(got, key=lambda r: r["threshold"])[3:5] == (0, 0)
    for r in got:
        at = [y for m, y in margins if m >= r["threshold"] - 0.0005000001]
        assert (r["tp"], r["fp"]) == (sum(at), len(at) - sum(at))
        assert r["precision"] == pytest.approx(sum(at) / len(at)) and r["tp"] + r["fp"] + r["fn"] + r["tn"] == len(margins)
        assert r["recall"] == pytest.approx(sum(at) / sum(y for _, y in margins))


def test_hashtags_by_day(spark, odd):
    predicted = {r["text"]: r["prediction"] for r in naive_bayes_jobs.predict_nb(spark, odd).collect()}
    want = defaultdict(list)
    rows = read_table(spark, odd, "tweets").distinct().withColumn("day", prepare.day_batch(F.col("received_at"))).collect()
    for r in rows:
        tags = {m[1:].lower() for m in re.findall(r"[@#&][A-Za-z0-9-]+", r["text"] or "") if m[0] == "#"}
        for tag in tags:
            want[r["day"], tag].append(predicted[r["text"]])
    got = {(r["batch_id"], r["hashtag"]): (r["n_tweets"], r["n_positive"], r["positive_share"])
           for r in naive_bayes_jobs.hashtag_sentiment(spark, odd).collect()}
    assert got == {k: (len(p), sum(p), sum(p) / len(p)) for k, p in want.items()} and got


def test_term_counts_start_with_the_longest_texts(spark, tiny):
    rows = tweet_text.hashed_term_counts(spark, tiny).select(F.spark_partition_id().alias("part"), F.char_length("text").alias("n"))
    lengths = {}
    for r in rows.collect():
        lengths.setdefault(r["part"], []).append(r["n"])
    assert lengths and all(n == sorted(n, reverse=True) for n in lengths.values())


def test_features_of_all_recipes_cut_texts_once(spark, capsys):
    texts = spark.createDataFrame([("The @cat sat - on a Mat ",), ("",), (None,), ("one",)], "text string")
    wanted = {"a": ("bigram", 50), "b": ("bigram", 8000), "c": ("unigram", 50), "d": ("raw_bigram", 50)}
    together = features.featurize_all(texts, wanted)
    assert together.columns == ["text", *wanted]
    for column, (recipe, width) in wanted.items():
        alone = features.featurize(texts, recipe, width=width).select("text", "features")
        assert sorted(map(str, together.select("text", F.col(column).alias("features")).collect())) == sorted(map(str, alone.collect()))
    together.select("a", "b", "c").explain()
    assert capsys.readouterr().out.count("regexp_replace") == 1
