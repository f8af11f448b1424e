"""Every classifier on the same tweets, to choose one for use."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentimill.functions import metrics
from sentimill.functions.hashing import DEFAULT_WIDTH
from sentimill.operators import features, prepare
from sentimill.operators.kmeans import Centres, batch_sums, seed_centres
from sentimill.operators.linear import LinearModel, mixed_update
from sentimill.operators.naive_bayes import NaiveBayesModel, nb_counts
from sentimill.operators.word2vec import freeze
from sentimill.session import new_run_dir
from sentimill.sources.tables import read_table

# Passes of the linear learners and steps of k-means over the training rows.
PASSES = 3
LINEAR = {"sgd_logistic": ("log", "bigram"), "sgd_hinge": ("hinge", "unigram"), "passive_aggressive": ("pa", "unigram")}


def _linear(spark: SparkSession, train: DataFrame, loss: str, features_col: str) -> LinearModel:
    model = LinearModel.zeros(DEFAULT_WIDTH)
    for _ in range(PASSES):
        model = mixed_update(spark, train, model, loss, ["order"], ["order"], features_col=features_col)
    return model


def _clusters(train: DataFrame) -> Column:
    """The most frequent training label of the nearest of two clusters found without labels."""
    chosen = seed_centres(train, 2, "order", "bigram")
    if not chosen:
        return F.lit(0)
    coords = {}
    for k, row in enumerate(chosen):
        coords[k] = np.zeros(DEFAULT_WIDTH)
        for bucket, tf in row["bigram"]:
            coords[k][bucket] = tf
    centres = Centres(coords, {k: 0.0 for k in coords})
    for _ in range(PASSES):
        centres = centres.step(*batch_sums(train, Centres(centres.coords, {}), "bigram"))
    nearest = centres.assign(F.col("bigram"))
    votes = {r["k"]: r["positive"] for r in train.groupBy(nearest.alias("k")).agg(
        (F.count_if(F.col("label") == 1) > F.count_if(F.col("label") == 0)).alias("positive")).collect()}
    return nearest.isin([k for k, positive in votes.items() if positive]).cast("int")


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each classifier trained on all training tweets and ranked by its quality on all test tweets.

    Both kinds of features are computed once and stored. All classifiers score a test row in one scan.
    """
    kept = prepare.kept_tweets(read_table(spark, data_dir, "tweets"))
    both = features.featurize_all(kept, {recipe: (recipe, DEFAULT_WIDTH) for recipe in ("bigram", "unigram")})
    order = F.xxhash64("tweet_id", "received_at", "text", "target")
    rows = freeze(spark, both.select(order.alias("order"), "label", "is_train", "bigram", "unigram"),
                  f"{new_run_dir(spark, 'comparison')}/features")
    train = rows.filter("is_train")
    chosen = {"multinomial_nb": F.coalesce(NaiveBayesModel.from_state(nb_counts(train, features_col="bigram")).predict(F.col("bigram")), F.lit(0)),
              "kmeans": _clusters(train)}
    for learner, (loss, recipe) in LINEAR.items():
        chosen[learner] = _linear(spark, train, loss, recipe).predict(F.col(recipe))
    guesses = F.array(*(F.struct(F.lit(name).alias("learner"), guess.cast("int").alias("prediction")) for name, guess in chosen.items()))
    scored = rows.filter("NOT is_train").select("label", F.inline(guesses))
    learners = spark.createDataFrame([(name,) for name in chosen], "learner string")
    counts = (learners.join(metrics.confusion_counts(scored, ["learner"], n_name="n_test"), "learner", "left").fillna(0)
              .withColumn("n_train", F.lit(train.count()).cast("bigint")))
    best = Window.orderBy(F.desc_nulls_last("f1"), F.desc_nulls_last("accuracy"), "learner")
    return metrics.with_metrics(counts).select("learner", "n_train", "n_test", "tp", "fp", "fn", "tn", *metrics.METRIC_COLUMNS,
                                               F.row_number().over(best).cast("int").alias("rank"))
