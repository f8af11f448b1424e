"""Word2Vec: tokens, frozen vectors and document means against Spark's own transform."""

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from sentimill.operators import prepare, word2vec
from sentimill.plans import word2vec_jobs
from sentimill.sources.tables import read_table


def test_word_tokens_drop_stop_words_and_keep_order(spark):
    df = spark.createDataFrame([(1, "The cat, the HAT!  and a cat"), (2, None), (3, "--- ...")],
                               "id int, text string")
    got = {r["id"]: r["words"] for r in word2vec.word_tokens(df).collect()}
    assert got == {1: ["cat", "hat", "cat"], 2: [], 3: []}


@pytest.fixture(scope="module")
def toy(spark):
    sentences = ["red apple sweet fruit", "green apple sour fruit", "red car fast road",
                 "blue car slow road", "sweet red fruit", "fast blue car"] * 20
    df = spark.createDataFrame([(i, s.split()) for i, s in enumerate(sentences)], "id int, words array<string>")
    model = word2vec.fit(df, "words", vector_size=8, min_count=1, num_partitions=1)
    return df, model, {w for s in sentences for w in s.split()}


def test_vector_table_width_and_finite(toy):
    _, model, vocabulary = toy
    vectors = word2vec.vector_table(model).collect()
    assert {r["word"] for r in vectors} == vocabulary
    for r in vectors:
        assert len(r["vector"]) == 8
        assert all(math.isfinite(x) for x in r["vector"])


@pytest.mark.parametrize("limit", [word2vec.BROADCAST_LIMIT_BYTES, -1])
def test_document_vectors_equal_spark_mean(spark, toy, limit):
    df, model, _ = toy
    # Odd rows: an unknown word (counted in the length), an empty list and a repeat.
    extra = spark.createDataFrame([(1000, ["red", "unknownword"]), (1001, []), (1002, ["car", "car"])],
                                  "id int, words array<string>")
    docs = df.unionByName(extra)
    vectors = word2vec.vector_table(model)
    ours = {r["id"]: r["vector"] for r in
            word2vec.document_vectors(docs, "words", vectors, 8, broadcast_limit=limit).collect()}
    spark_mean = {r["id"]: r["v"] for r in
                  model.transform(docs).select("id", vector_to_array("__w2v").alias("v")).collect()}
    assert ours.keys() == spark_mean.keys()
    for i, v in spark_mean.items():
        assert ours[i] == pytest.approx(v, abs=1e-6)
    assert ours[1001] == [0.0] * 8


def test_features_word2vec_one_row_per_kept_tweet(spark, odd):
    feats = word2vec_jobs.features_word2vec(spark, odd, vector_size=16)
    kept = prepare.kept_tweets(read_table(spark, odd, "tweets"))
    assert feats.count() == kept.count()
    bad = feats.filter((F.size("vector") != 16) | F.exists("vector", lambda x: F.isnan(x) | x.isNull()))
    assert bad.count() == 0


def test_means_of_lists_of_all_lengths(spark):
    rng = np.random.default_rng(3)
    vectors = {f"w{k}": rng.normal(size=3) for k in range(20)}
    lists = [[f"w{k}" for k in rng.integers(0, 25, rng.integers(0, 12))] for _ in range(600)] + [["w1"] * 700, None]
    shared = spark.sparkContext.broadcast((pa.array(list(vectors)), np.array(list(vectors.values()))))
    got = word2vec.mean_lookup(shared, 3)(pa.array(lists, pa.list_(pa.string())))
    want = [sum((vectors.get(w, np.zeros(3)) for w in words or []), np.zeros(3)) / max(1, len(words or [])) for words in lists]
    assert got == pytest.approx(np.array(want))
    assert word2vec.mean_lookup(shared, 3)(pa.array([], pa.list_(pa.string()))).shape == (0, 3)


def test_lookup_holds_no_vector_for_every_token(spark):
    shared = spark.sparkContext.broadcast((pa.array(["a", "b"]), np.ones((2, 100))))
    tokens = pa.array([["a", "b"] * 1_000] * 100)
    tracemalloc.start()
    try:
        means = word2vec.mean_lookup(shared, 100)(tokens)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (means == 1).all()
    # A vector for each of the 200,000 tokens would take 160 MB.
    assert peak < 40e6
