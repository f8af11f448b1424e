"""Word vectors from co-occurrence, and what is learned on them."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentimill.operators import cooccurrence, prepare, word2vec
from sentimill.operators.linear import LinearModel
from sentimill.plans import comparison_jobs, word2vec_jobs
from sentimill.plans.naive_bayes_jobs import nb_one_shot_holdout
from sentimill.sources.tables import read_table
from sentimill.streaming.learners import EmbeddingLinearLearner, LinearLearner
from tests.test_deliveries import deliver


def test_vectors_factorize_the_pair_counts(spark, tmp_path):
    # Made-up texts over ten words, one of them rare and one always alone.
    rng = np.random.default_rng(4)
    texts = [[f"w{k}" for k in rng.zipf(1.5, rng.integers(0, 12)) if k < 9] for _ in range(200)] + [["alone"]] * 5 + [["rare", "w1"]] * 4
    got = cooccurrence.learn_vectors(spark.createDataFrame([(t,) for t in texts], "words array<string>"), str(tmp_path), width=16)
    vectors = {r["word"]: np.array(r["vector"]) for r in got.collect()}
    total = Counter(w for t in texts for w in t)
    assert set(vectors) == {w for w, n in total.items() if n >= 5}
    pairs = Counter(tuple(sorted((t[i], t[j]))) for t in texts for i in range(len(t)) for j in range(i + 1, min(len(t), i + 6)))
    words = sorted(vectors)
    matrix = np.array([[np.log1p(pairs[tuple(sorted((a, b)))]) for b in words] for a in words])
    # With more columns than words nothing is lost, so the vectors have the matrix's inner products.
    found = np.array([vectors[w] for w in words])
    assert found @ found.T == pytest.approx(matrix @ matrix.T, abs=1e-6)
    assert not vectors["alone"].any()


def test_vectors_of_nothing(spark, tmp_path):
    assert cooccurrence.learn_vectors(spark.createDataFrame([([],)], "words array<string>"), str(tmp_path)).count() == 0


def test_held_out_quality_of_word_vectors(spark, small):
    got = word2vec_jobs.word2vec_holdout(spark, small).first()
    bayes = nb_one_shot_holdout(spark, small).first()
    assert got["tp"] + got["fp"] + got["fn"] + got["tn"] == got["n_test"] == bayes["n_test"] >= 2_000
    assert got["nb_accuracy"] == bayes["accuracy"]
    assert got["accuracy"] > got["majority_accuracy"] + 0.02


def test_sequential_pass_over_word_vectors(spark, tiny):
    got = {r["word"]: r for r in word2vec_jobs.sgd_word2vec_update(spark, tiny).collect()}
    order = ["batch_id", "received_at", "tweet_id", "text", "label"]
    rows = word2vec.word_tokens(prepare.kept_tweets(read_table(spark, tiny, "tweets")).filter("is_train")).collect()
    w, b, t = np.zeros(100), 0.0, 1
    for r in sorted(rows, key=lambda r: [r[c] if c != "text" else r[c].encode() for c in order]):
        x = sum((np.array(got[word]["vector"]) for word in r["words"] if word in got), np.zeros(100)) / max(1, len(r["words"]))
        y, eta = 2 * r["label"] - 1, 1 / (1e-4 * (1000 + t - 1))
        wrong = y * (w @ x + b) <= 1
        w = w * (1 - eta * 1e-4) + (eta * y * x if wrong else 0)
        b, t = b + (eta * y if wrong else 0), t + 1
    assert got[None]["vector"] == pytest.approx(w.tolist(), rel=1e-6, abs=1e-6)
    assert got[None]["intercept"] == pytest.approx(b, rel=1e-6)
    assert set(got) - {None} <= {word for r in rows for word in r["words"]}


def test_classifiers_on_the_same_rows(spark, small):
    rows = {r["learner"]: r.asDict() for r in comparison_jobs.classifier_comparison(spark, small).collect()}
    bayes = nb_one_shot_holdout(spark, small).first().asDict()
    assert {k: v for k, v in rows["multinomial_nb"].items() if k in bayes} == bayes
    assert all(r["tp"] + r["fp"] + r["fn"] + r["tn"] == r["n_test"] == bayes["n_test"] for r in rows.values())
    ranked = sorted(rows.values(), key=lambda r: (-r["f1"], -r["accuracy"], r["learner"]))
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4, 5]
    kept = prepare.kept_tweets(read_table(spark, small, "tweets"))
    share = {r["label"]: (r["train"], r["test"]) for r in kept.groupBy("label").agg(
        F.count_if("is_train").alias("train"), F.count_if(~F.col("is_train")).alias("test")).collect()}
    majority = max(share.values())[1] / bayes["n_test"]
    assert min(rows[k]["accuracy"] for k in comparison_jobs.LINEAR) > majority + 0.02


def test_comparison_without_tweets(spark, tiny, tmp_path):
    deliver(read_table(spark, tiny, "tweets").filter("false"), str(tmp_path), "tweets", "nothing")
    rows = comparison_jobs.classifier_comparison(spark, str(tmp_path)).collect()
    assert len(rows) == 5 and all(r["n_test"] == 0 and r["accuracy"] is None for r in rows)


def test_sums_of_vectors_do_not_sort(spark, tmp_path, monkeypatch):
    seen = []
    times = cooccurrence._times
    monkeypatch.setattr(cooccurrence, "_times", lambda *a: seen.append(int(spark.conf.get(cooccurrence.SUMS))) or times(*a))
    before = spark.conf.get(cooccurrence.SUMS)
    cooccurrence.learn_vectors(spark.createDataFrame([(["a", "b"],)] * 5, "words array<string>"), str(tmp_path), width=4)
    assert len(seen) == 3 and min(seen) >= 1 << 20
    assert spark.conf.get(cooccurrence.SUMS) == before


def test_word_vector_stream_caches_words_alone(spark):
    vectors = spark.createDataFrame([("good", [1.0, 0.0])], "word string, vector array<double>")
    learner = EmbeddingLinearLearner(vectors, 2, vectors_bytes=100)
    cached = learner.featurize(spark.createDataFrame([(1, "good day")], "row_id int, text string"))
    assert cached.columns == ["row_id", "text", "__words"]
    assert [tuple(f) for f in learner.vectorize(cached).first()["features"]] == [(0, 0.5), (1, 0.0)]


def test_products_are_the_same_with_shared_vectors(spark):
    vectors = spark.createDataFrame([("a", [1.0, 2.0]), ("b", [0.5, -1.0])], "word string, vector array<double>")
    pairs = spark.createDataFrame([("a", "a", 1.0), ("a", "b", 2.0), ("b", "a", 2.0), ("b", "other", 7.0), ("c", "other", 1.0)],
                                  "word string, other string, weight double").coalesce(1)
    products = lambda *shared: {r["word"]: r["vector"] for r in cooccurrence._times(pairs, vectors, *shared).collect()}
    assert products(word2vec.shared_vectors(vectors, 2)) == products() == {"a": [2.0, 0.0], "b": [2.0, 4.0]}


def test_shards_look_word_vectors_up(spark):
    vectors = spark.createDataFrame([("good", [1.0, 0.0]), ("bad", [0.0, 1.0])], "word string, vector array<double>")
    learner = EmbeddingLinearLearner(vectors, 2, vectors_bytes=100, loss="hinge")
    rows = spark.range(60).selectExpr("id AS row_id", "id AS row_hash", "id AS received_at", "CAST(id % 2 AS int) AS label",
                                      "IF(id % 2 = 1, 'good day', 'bad') AS text")
    cached, start = learner.featurize(rows), LinearModel.zeros(2)
    want = LinearLearner.update(learner, spark, cached, start)
    got = learner.update(spark, cached, start)
    assert got.weights == pytest.approx(want.weights) and got.intercept == pytest.approx(want.intercept) and got.steps == want.steps
    assert got.weights[0] > got.weights[1]
