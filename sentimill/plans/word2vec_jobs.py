"""Word vector jobs: frozen vectors, tweets as their mean, and whether these help a classifier."""

from __future__ import annotations

from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.functions import metrics
from sentimill.operators import cooccurrence, prepare, word2vec
from sentimill.operators.linear import LinearModel, sequential_update
from sentimill.plans.linear_jobs import PASS_ORDER
from sentimill.plans.naive_bayes_jobs import nb_one_shot_holdout
from sentimill.session import new_run_dir
from sentimill.sources.tables import read_table


def frozen_vectors(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                   vector_size: int = word2vec.VECTOR_SIZE) -> DataFrame:
    """Fit word vectors once on the kept training tweets and write them under ``run_dir``.

    Only training rows are read, so the held-out rows never shape the embedding.
    """
    root = run_dir or new_run_dir(spark, "word2vec")
    kept = prepare.kept_tweets(read_table(spark, data_dir, "tweets")).filter("is_train")
    model = word2vec.fit(word2vec.word_tokens(kept, "text", "words"), "words", vector_size)
    return word2vec.freeze(spark, word2vec.vector_table(model), f"{root}/vectors")


def word2vec_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned vocabulary: one row per word with its 100-wide vector."""
    return frozen_vectors(spark, data_dir)


def features_word2vec(spark: SparkSession, data_dir: str,
                      vector_size: int = word2vec.VECTOR_SIZE) -> DataFrame:
    """Each kept tweet as the mean of its word vectors, with its batch, label and split."""
    vectors = frozen_vectors(spark, data_dir, vector_size=vector_size)
    # The full distinct rows, not their learning projection, so that kept rows equal in
    # every projected column (they differ in posting time or handle) stay apart.
    kept = prepare.label_tweets(read_table(spark, data_dir, "tweets")).filter(F.col("reason").isNull())
    docs = word2vec.word_tokens(kept, "text", "words")
    return (word2vec.document_vectors(docs, "words", vectors, vector_size)
            .select("tweet_id", "received_at", "batch_id", "label", "is_train", "vector"))


def past_vectors(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Word vectors learned from the tweets before the first batch."""
    texts = read_table(spark, data_dir, "past_tweets").distinct().filter("text IS NOT NULL")
    return cooccurrence.learn_vectors(word2vec.word_tokens(texts).select("words"), f"{root}/past-vectors")


def _kept_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept tweets with their words."""
    return word2vec.word_tokens(prepare.label_tweets(read_table(spark, data_dir, "tweets")).filter("reason IS NULL"))


def _shared(vectors: DataFrame) -> Broadcast | None:
    """A copy of the vectors for every task, unless they are too many."""
    size = word2vec.table_bytes(vectors, word2vec.VECTOR_SIZE)
    return word2vec.shared_vectors(vectors, word2vec.VECTOR_SIZE) if size <= word2vec.BROADCAST_LIMIT_BYTES else None


def word2vec_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of a logistic regression on mean word vectors, beside naive Bayes and the majority class.

    Without training rows everything is predicted 0.
    """
    root = new_run_dir(spark, "word2vec-holdout")
    vectors = past_vectors(spark, data_dir, root)
    shared = _shared(vectors)
    # A vector takes ten times the space of the words, so the words are stored.
    # Equal rows are merged when the vectors are too many to be shared, so each row has a key.
    words = _kept_words(spark, data_dir).select("label", "is_train", F.monotonically_increasing_id().alias("row"), "words")
    rows = word2vec.freeze(spark, words, f"{root}/words")
    train, test = (word2vec.document_vectors(rows.filter(side), "words", vectors, word2vec.VECTOR_SIZE, shared=shared)
                   .select("label", array_to_vector("vector").alias("features")) for side in ("is_train", "NOT is_train"))
    trained = {r["label"]: r["count"] for r in rows.filter("is_train").groupBy("label").count().collect()}
    if len(trained) == 2:
        scored = LogisticRegression(maxIter=50, regParam=1e-5).fit(train).transform(test)
    else:
        scored = test.withColumn("prediction", F.lit(max(trained, default=0)))
    majority = max(sorted(trained), key=trained.get, default=0)
    counts = scored.groupBy().agg(*(F.count_if((F.col("label") == y) & (F.col("prediction") == p)).alias(name)
                                    for name, y, p in (("tp", 1, 1), ("fp", 0, 1), ("fn", 1, 0), ("tn", 0, 0))),
                                  F.count("*").alias("n_test"), F.avg((F.col("label") == majority).cast("int")).alias("majority_accuracy"))
    bayes = nb_one_shot_holdout(spark, data_dir).first()["accuracy"]
    return (metrics.with_metrics(counts)
            .withColumns({"n_train": F.lit(sum(trained.values())).cast("bigint"), "nb_accuracy": F.lit(bayes).cast("double")})
            .select("n_train", "n_test", "tp", "fp", "fn", "tn", *metrics.METRIC_COLUMNS, "nb_accuracy", "majority_accuracy"))


def sgd_word2vec_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hinge SGD weights after one sequential pass over mean word vectors, and the vectors used."""
    root = new_run_dir(spark, "sgd-word2vec-update")
    vectors = past_vectors(spark, data_dir, root)
    train = _kept_words(spark, data_dir).filter("is_train")
    shared, column, lookup = _shared(vectors), "words", None
    if shared:
        lookup = word2vec.mean_lookup(shared, word2vec.VECTOR_SIZE)
    else:
        train, column = word2vec.document_vectors(train, column, vectors, word2vec.VECTOR_SIZE), "vector"
    model = sequential_update(spark, train, LinearModel.zeros(word2vec.VECTOR_SIZE), "hinge", [*PASS_ORDER, "label"],
                              f"{root}/chunks", features_col=column, lookup=lookup)
    # Copies of a row add no words.
    texts = prepare.label_tweets(read_table(spark, data_dir, "tweets"), dedupe=False).filter("reason IS NULL AND is_train")
    used = (word2vec.word_tokens(texts)
            .select(F.explode("words").alias("word")).distinct())
    weights = spark.createDataFrame([(None, model.weights.tolist(), float(model.intercept))],
                                    "word string, vector array<double>, intercept double")
    return vectors.join(used, "word", "left_semi").withColumn("intercept", F.lit(None).cast("double")).union(weights)
