"""Linear learners against a plain NumPy statement of the update rules."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentimill.operators import features, prepare
from sentimill.operators.linear import LinearModel, mixed_update, pass_rows, pass_terms, sequential_update
from sentimill.plans import linear_jobs
from sentimill.sources.tables import read_table


def naive_pass(rows, loss, width=8000, alpha=1e-4, c=1.0):
    """Row-by-row dense statement of the rules, the reference for the tests."""
    w = np.zeros(width)
    b = 0.0
    t = 1
    for idx, val, y in rows:
        x = np.zeros(width)
        x[idx] = val
        p = float(w @ x) + b
        if loss == "pa":
            xx = float(x @ x)
            if xx == 0:
                continue
            tau = min(c, max(0.0, 1 - y * p) / xx)
            w = w + tau * y * x
            b += tau * y
            continue
        eta = 1.0 / (alpha * (1000 + t - 1))
        g = y / (1 + math.exp(y * p)) if loss == "log" else (y if y * p <= 1 else 0.0)
        w = max(0.0, 1 - eta * alpha) * w + eta * g * x
        b += eta * g
        t += 1
    return w, b


def _rows(seed=3, n=300, width=8000):
    rng = np.random.default_rng(seed)
    out = []
    for i in range(n):
        k = int(rng.integers(0, 6))
        idx = np.sort(rng.choice(width, size=k, replace=False))
        val = rng.integers(1, 3, size=k).astype(float)
        y = 1.0 if (idx.sum() % 2 == 0) else -1.0
        out.append((idx, val, y))
    return out


@pytest.mark.parametrize("loss", ["log", "hinge", "pa"])
def test_pass_rows_matches_dense_rules(loss):
    rows = _rows()
    want_w, want_b = naive_pass(rows, loss)
    for exact in (True, False):
        w, b, _ = pass_rows(np.zeros(8000), 0.0, 1, [r[0] for r in rows], [r[1] for r in rows],
                            [r[2] for r in rows], loss, exact=exact)
        assert np.allclose(w, want_w, rtol=1e-9, atol=1e-12)
        assert b == pytest.approx(want_b, rel=1e-9, abs=1e-12)


@pytest.mark.parametrize("loss", ["log", "hinge", "pa"])
def test_pass_over_terms_equals_the_exact_pass(loss):
    rows = _rows()
    want, want_b, _ = pass_rows(np.zeros(8000), 0.0, 1, *zip(*rows), loss, exact=True)
    starts = np.cumsum([0] + [len(r[0]) for r in rows]).tolist()
    terms, tfs = (np.concatenate([r[k] for r in rows]).tolist() for k in (0, 1))
    got, b, _ = pass_terms(np.zeros(8000), 0.0, 1, starts, terms, tfs, [r[2] for r in rows], loss)
    assert np.allclose(got, want, rtol=1e-12, atol=1e-14) and b == pytest.approx(want_b)


def _train(spark, data_dir, recipe):
    kept = prepare.kept_tweets(read_table(spark, data_dir, "tweets")).filter("is_train")
    return features.featurize(kept, recipe)


@pytest.mark.parametrize("name,recipe,loss", [("sgd_hinge_update", "unigram", "hinge"),
                                               ("passive_aggressive_update", "unigram", "pa")])
def test_single_pass_queries_match_dense_rules(spark, tiny, name, recipe, loss):
    train = _train(spark, tiny, recipe).orderBy(*linear_jobs.PASS_ORDER).collect()
    rows = [(np.array([f["bucket"] for f in r["features"]], dtype=int),
             np.array([f["tf"] for f in r["features"]], dtype=float), 1.0 if r["label"] == 1 else -1.0) for r in train]
    want_w, want_b = naive_pass(rows, loss)
    got = {r["bucket"]: r["weight"] for r in getattr(linear_jobs, name)(spark, tiny).collect()}
    assert got.pop(None) == pytest.approx(want_b, rel=1e-9, abs=1e-12)
    nz = set(np.flatnonzero(want_w))
    assert set(got) == nz
    for j, v in got.items():
        assert v == pytest.approx(want_w[j], rel=1e-9, abs=1e-12)


def test_chunked_pass_equals_one_chunk(spark, tiny, tmp_path):
    train = _train(spark, tiny, "unigram")
    order = ["batch_id", "received_at", "tweet_id", "text"]
    one = sequential_update(spark, train, LinearModel.zeros(8000), "hinge", order, str(tmp_path / "a"))
    many = sequential_update(spark, train, LinearModel.zeros(8000), "hinge", order, str(tmp_path / "b"),
                             chunk_rows=97)
    assert np.allclose(one.weights, many.weights, rtol=1e-12, atol=1e-14)
    assert one.intercept == pytest.approx(many.intercept)


@pytest.fixture
def counted_rows(spark):
    """Rows of one term each, and how often one of them was computed."""
    computed = spark.sparkContext.accumulator(0)

    def term(k):
        computed.add(1)
        return [(k % 7, 1)]
    features_of = F.udf(term, "array<struct<bucket int, tf bigint>>")
    return spark.range(1000).select("id", (F.col("id") % 2).cast("int").alias("label"), features_of("id").alias("features")), computed


@pytest.mark.parametrize("loss", ["hinge", "pa"])
def test_rows_of_a_sequential_pass_are_computed_once(spark, tmp_path, counted_rows, loss):
    rows, computed = counted_rows
    got = sequential_update(spark, rows, LinearModel.zeros(8), loss, ["id"], str(tmp_path), chunk_rows=300)
    want_w, want_b = naive_pass([([k % 7], [1.0], 2.0 * (k % 2) - 1) for k in range(1000)], loss, width=8)
    assert computed.value == 1000
    assert np.allclose(got.weights, want_w, rtol=1e-9) and got.intercept == pytest.approx(want_b)


def _dense(row):
    return (np.array([f["bucket"] for f in row["features"]], dtype=int),
            np.array([f["tf"] for f in row["features"]], dtype=float), 1.0 if row["label"] == 1 else -1.0)


@pytest.mark.parametrize("loss", ["log", "hinge", "pa"])
@pytest.mark.parametrize("shards", [1, 5])
def test_mixing_averages_a_sequential_pass_per_shard(spark, tiny, loss, shards):
    order = ["received_at", "row_id", "text"]
    train = _train(spark, tiny, "unigram").filter(F.col("batch_id") == 3).withColumnRenamed("tweet_id", "row_id")
    mixed = mixed_update(spark, train, LinearModel.zeros(8000), loss, order, ["row_id"], shards=shards)
    shard = F.pmod(F.xxhash64(F.lit(17), "row_id"), F.lit(shards))
    rows = train.withColumn("shard", shard).orderBy(*order).collect()
    want_w, want_b = np.zeros(8000), 0.0
    for s in range(shards):
        part = [_dense(r) for r in rows if r["shard"] == s]
        w, b = naive_pass(part, loss)
        want_w += w * len(part) / len(rows)
        want_b += b * len(part) / len(rows)
    assert np.allclose(mixed.weights, want_w, rtol=1e-9, atol=1e-12)
    assert mixed.intercept == pytest.approx(want_b, rel=1e-9, abs=1e-12)


def test_a_batch_without_rows_leaves_the_model(spark, tiny):
    train = _train(spark, tiny, "unigram").filter("false").withColumnRenamed("tweet_id", "row_id")
    model = LinearModel(np.arange(8000.0), 2.0, 7)
    assert mixed_update(spark, train, model, "log", ["row_id"], ["row_id"]) is model


@pytest.mark.parametrize("job,beats", [("sgd_logistic_sentiment_stream", 0.02), ("sgd_hinge_sentiment_stream", 0.02),
                                       ("passive_aggressive_sentiment_stream", 0.02)])
def test_linear_streams_beat_the_majority(spark, small, job, beats):
    from sentimill.plans import stream_jobs, tweet_text

    got = {r["batch_id"]: r for r in getattr(stream_jobs, job)(spark, small).collect() if r["batch_id"] >= 7}
    base = {r["batch_id"]: r["accuracy"] for r in tweet_text.majority_baseline(spark, small).collect()}
    tests = sum(r["n_test"] for r in got.values())
    right = sum(r["tp"] + r["tn"] for r in got.values())
    majority = sum((base[b] or 0.0) * r["n_test"] for b, r in got.items())
    assert all(r["tp"] + r["fp"] + r["fn"] + r["tn"] == r["n_test"] for r in got.values())
    assert right / tests >= majority / tests + beats


def test_word2vec_stream_counts_add_up_and_it_learns(spark, small):
    from sentimill.plans import stream_jobs

    got = stream_jobs.sgd_word2vec_stream(spark, small).collect()
    nb = {r["batch_id"]: r for r in stream_jobs.nb_sentiment_stream(spark, small).collect()}
    assert {r["batch_id"] for r in got} == set(nb)
    for r in got:
        assert (r["n_train"], r["n_test"]) == (nb[r["batch_id"]]["n_train"], nb[r["batch_id"]]["n_test"])
        assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == r["n_test"]
        assert math.isfinite(r["max_f1"])
        if r["n_test"] > 0:
            assert 0.0 <= r["accuracy"] <= 1.0
        else:
            assert r["accuracy"] is None
    tp, fp, fn, tn = (sum(r[c] for r in got) for c in ("tp", "fp", "fn", "tn"))
    assert tp + tn > max(tp + fn, fp + tn) + 0.02 * (tp + fp + fn + tn)
