"""The model learned from the raw feed, its store of versions, and repeated, late and failed deliveries."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sentimill.operators import features, prepare
from sentimill.plans import feed_jobs, feed_learning_jobs
from sentimill.sources.change_store import MICROS_PER_DAY, ChangeStore
from sentimill.sources.tables import read_table
from sentimill.streaming.feed_learning import FeedLearner
from tests.test_deliveries import deliver, same


def replay(spark, data_dir):
    """Metrics by batch, trained and scored one batch after the other, and the counts after each."""
    records = feed_jobs.ingest_tweet_envelopes(spark, data_dir)
    arrived = read_table(spark, data_dir, "envelopes").groupBy("line_id").agg(F.min(F.unix_micros("arrived_at")).alias("us"))
    rows = features.featurize(records.join(arrived, "line_id").withColumn(
        "is_train", prepare.is_train(F.concat_ws(":", "line_id", "piece", "record_key"))), "bigram").collect()
    batches = defaultdict(list)
    for r in rows:
        batches[r["us"] // 1_000_000 * 1_000_000].append(r)
    docs, terms, size, out, versions = Counter(), Counter(), Counter(), {}, {}
    for at in sorted(batches):
        for r in batches[at]:
            if r["is_train"]:
                docs[r["label"]] += 1
                for bucket, tf in r["features"]:
                    terms[r["label"], bucket] += tf
                    size[r["label"]] += tf
        conf = Counter()
        for r in batches[at]:
            if not r["is_train"]:
                scores = {c: round(math.log(docs[c] / sum(docs.values())) + sum(
                    tf * math.log((terms[c, b] + 1) / (size[c] + 8000)) for b, tf in r["features"]), 9) for c in docs}
                conf[r["label"], min(scores, key=lambda c: (-scores[c], c)) if scores else 0] += 1
        trained = sum(r["is_train"] for r in batches[at])
        out[at] = (trained, len(batches[at]) - trained, conf[1, 1], conf[0, 1], conf[1, 0], conf[0, 0])
        versions[at] = {**{(c, None): n for c, n in docs.items()}, **terms}
    return out, versions


def counts_of(model):
    return {(r["label"], r["bucket"]): r["n"] for r in model.collect()}


def test_feed_stream_equals_a_replay_in_plain_python(spark, tiny, tmp_path):
    learner = FeedLearner(spark, str(tmp_path), snapshot_rows=100)
    learner.run(tiny)
    want, versions = replay(spark, tiny)
    got = {r["at"]: r for r in learner.metrics().collect()}
    assert {at: tuple(r[c] for c in ("n_train", "n_test", "tp", "fp", "fn", "tn")) for at, r in got.items()} == want
    assert learner.store._snapshots().select("day").distinct().count() > 2
    moments, best = sorted(versions), 0.0
    for at in moments:
        best = max(best, got[at]["f1"] or 0.0)
        assert got[at]["max_f1"] == pytest.approx(best)
    for at in (moments[0], moments[len(moments) // 2], moments[-1]):
        assert counts_of(learner.store.restore(at)) == versions[at]
    assert counts_of(learner.marked("latest")) == versions[moments[-1]]
    top = min((at for at in moments if got[at]["f1"]), key=lambda at: (-got[at]["f1"], at))
    assert counts_of(learner.marked("best")) == versions[top]


def test_deliveries_in_any_order_and_a_failure_change_nothing(spark, small, tmp_path, monkeypatch):
    lines = read_table(spark, small, "envelopes").filter("feed = 'tweets'")
    whole, split = str(tmp_path / "whole"), str(tmp_path / "split")
    deliver(lines, whole, "envelopes", "all")
    once = FeedLearner(spark, f"{whole}/run")
    once.run(whole)

    late = F.xxhash64("line_id") % 3 == 0
    deliver(lines.filter(~late), split, "envelopes", "first")
    twice = FeedLearner(spark, f"{split}/run", snapshot_rows=500)
    with monkeypatch.context() as failing:
        failing.setattr(twice, "_mark", lambda: 1 / 0)
        with pytest.raises(StreamingQueryException):
            twice.run(split)
    assert twice.store.last_epoch() == -1
    twice.run(split)
    # The second delivery holds lines from before those of the first, and repeats some of these.
    deliver(lines.filter(late | (F.col("line_id") % 4 == 0)), split, "envelopes", "second")
    resumed = FeedLearner(spark, f"{split}/run", snapshot_rows=500)
    resumed.run(split)

    assert once.metrics().count() > 10 and same(once.metrics(), resumed.metrics())
    middle = sorted(r["at"] for r in once.metrics().collect())[5]
    assert same(once.store.restore(middle), resumed.store.restore(middle))
    assert same(once.marked("best"), resumed.marked("best"))


def test_store_keeps_changes_and_snapshots(spark, tmp_path):
    store = ChangeStore(spark, str(tmp_path), snapshot_rows=2)
    schema, day = "at bigint, label int, bucket int, n bigint", MICROS_PER_DAY
    store.add(spark.createDataFrame([(5, 0, None, 1), (5, 0, 7, 2), (day + 5, 0, 7, 1), (3 * day, 1, 7, 4)], schema), 0)
    assert store.restore(9 * day).count() == 0
    store.commit(0)
    assert {r["day"] for r in store._snapshots().collect()} == {1}
    store.add(spark.createDataFrame([(6, 0, 7, 10)], schema), 1)
    store.commit(1)
    assert counts_of(store.restore(5)) == {(0, None): 1, (0, 7): 2}
    assert counts_of(store.restore(day + 4)) == {(0, None): 1, (0, 7): 12}
    assert counts_of(store.restore(3 * day)) == {(0, None): 1, (0, 7): 13, (1, 7): 4}
    assert counts_of(store.restore(3 * day, epoch=0)) == {(0, None): 1, (0, 7): 3, (1, 7): 4}


def test_monthly_models_only_grow(spark, small):
    rows = feed_learning_jobs.restore_monthly_models(spark, small).collect()
    months = sorted({r["month"] for r in rows})
    assert len(months) == 3 and len({(r["month"], r["label"], r["bucket"]) for r in rows}) == len(rows)
    models = [{(r["label"], r["bucket"]): r["n"] for r in rows if r["month"] == m} for m in months]
    for earlier, later in zip(models, models[1:]):
        assert all(later[k] >= n > 0 for k, n in earlier.items())
