"""Linear-model jobs: exact sequential passes over all training tweets, and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.operators import features, prepare
from sentimill.operators.linear import LinearModel, sequential_update, weights_frame
from sentimill.session import new_run_dir
from sentimill.sources import saved_models
from sentimill.sources.tables import read_table

import numpy as np

SAVED_LOGISTIC_MODEL = 103
PASS_ORDER = ["batch_id", "received_at", "tweet_id", "text"]


def _single_pass(spark: SparkSession, data_dir: str, recipe: str, loss: str) -> DataFrame:
    kept = prepare.kept_tweets(read_table(spark, data_dir, "tweets")).filter("is_train")
    train = features.featurize(kept, recipe)
    model = sequential_update(spark, train, LinearModel.zeros(8000), loss, PASS_ORDER,
                              f"{new_run_dir(spark, 'single-pass')}/chunks")
    return spark.createDataFrame(weights_frame(model), "bucket int, weight double")


def sgd_logistic_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic SGD weights after one sequential pass over all training tweets (bigrams)."""
    return _single_pass(spark, data_dir, "bigram", "log")


def sgd_hinge_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hinge SGD weights after one sequential pass over all training tweets (unigrams)."""
    return _single_pass(spark, data_dir, "unigram", "hinge")


def passive_aggressive_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """PA-I weights after one sequential pass over all training tweets (unigrams)."""
    return _single_pass(spark, data_dir, "unigram", "pa")


def predict_linear(spark: SparkSession, data_dir: str, model_id: int = SAVED_LOGISTIC_MODEL) -> DataFrame:
    """Margin and prediction of every distinct tweet text with a saved linear model."""
    weights, intercept, width = saved_models.linear_weights(spark, data_dir, model_id)
    row = saved_models.model_row(spark, data_dir, model_id)
    model = LinearModel(np.asarray(weights), intercept)
    texts = read_table(spark, data_dir, "tweets").select("text").filter(F.col("text").isNotNull()).distinct()
    feats = features.featurize(texts, row["recipe"], width=width)
    margin = model.margin(F.col("features"))
    return feats.select("text", margin.alias("margin")).withColumn(
        "prediction", F.when(F.round("margin", 9) > 0, 1).otherwise(0).cast("int"))
