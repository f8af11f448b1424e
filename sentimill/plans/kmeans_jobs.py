"""k-means jobs: seeding, one mini-batch step, assignment and cluster-label metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.functions import metrics
from sentimill.operators import features, prepare
from sentimill.operators.kmeans import batch_sums, seed_centres
from sentimill.plans.stream_jobs import SAVED_KMEANS_MODEL, saved_centres
from sentimill.sources.tables import read_table


def _kept_features(spark, data_dir):
    return features.featurize(prepare.kept_tweets(read_table(spark, data_dir, "tweets")), "bigram")


def assign_cluster(spark: SparkSession, data_dir: str, model_id: int = SAVED_KMEANS_MODEL) -> DataFrame:
    """Nearest saved centre of every distinct tweet text, with both distances."""
    centres, width = saved_centres(spark, data_dir, model_id)
    texts = read_table(spark, data_dir, "tweets").select("text").filter(F.col("text").isNotNull()).distinct()
    feats = features.featurize(texts, "bigram", width=width)
    return feats.select("text", centres.assign(F.col("features")).alias("cluster"),
                        centres.distance(F.col("features"), 0).alias("dist_0"),
                        centres.distance(F.col("features"), 1).alias("dist_1"))


def minibatch_kmeans_update(spark: SparkSession, data_dir: str, model_id: int = SAVED_KMEANS_MODEL) -> DataFrame:
    """Saved centres moved by one mini-batch step over all training tweets."""
    centres, width = saved_centres(spark, data_dir, model_id)
    train = _kept_features(spark, data_dir).filter("is_train")
    sums, counts = batch_sums(train, centres)
    moved = centres.step(sums, counts)
    return spark.createDataFrame(moved.state_rows(), "cluster int, bucket int, value double")


def cluster_label_metrics(spark: SparkSession, data_dir: str, model_id: int = SAVED_KMEANS_MODEL) -> DataFrame:
    """Per day batch, metrics of frozen clusters as predictions, raw and majority-mapped."""
    centres, width = saved_centres(spark, data_dir, model_id)
    rows = _kept_features(spark, data_dir).withColumn("cluster", centres.assign(F.col("features")))
    votes = (rows.filter("is_train").groupBy("cluster")
             .agg(F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1")))
    mapping = votes.select("cluster", F.when(F.col("n1") > F.col("n0"), 1).otherwise(0).alias("mapped"))
    test = (rows.filter(~F.col("is_train")).join(F.broadcast(mapping), "cluster", "left")
            .withColumn("mapped", F.coalesce("mapped", F.lit(0))))
    y = F.col("label")

    def counts(pred, suffix):
        p = F.col(pred)
        return [F.count_if((y == 1) & (p == 1)).alias(f"tp{suffix}"), F.count_if((y == 0) & (p == 1)).alias(f"fp{suffix}"),
                F.count_if((y == 1) & (p != 1)).alias(f"fn{suffix}"), F.count_if((y == 0) & (p != 1)).alias(f"tn{suffix}")]

    agg = test.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_test"), *counts("cluster", "_r"), *counts("mapped", "_m"))
    raw = metrics.metric_columns(F.col("tp_r"), F.col("fp_r"), F.col("fn_r"), F.col("tn_r"))
    mapped = metrics.metric_columns(F.col("tp_m"), F.col("fp_m"), F.col("fn_m"), F.col("tn_m"))
    return agg.select("batch_id", "n_test", raw["accuracy"].alias("accuracy_raw"), raw["f1"].alias("f1_raw"),
                      mapped["accuracy"].alias("accuracy_mapped"), mapped["f1"].alias("f1_mapped"))


def kmeans_seed(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """k-means++ starting centres drawn from the first batch of training tweets."""
    train = _kept_features(spark, data_dir).filter("is_train")
    first = train.agg(F.min("batch_id").alias("b")).collect()[0]["b"]
    batch = train.filter(F.col("batch_id") == first).withColumn(
        "seed_key", F.concat_ws(":", F.col("tweet_id").cast("string"), F.col("received_at").cast("string")))
    chosen = seed_centres(batch, k, "seed_key")
    rows = [(i, r["seed_key"], int(f["bucket"]), float(f["tf"])) for i, r in enumerate(chosen) for f in r["features"]]
    return spark.createDataFrame(rows, "cluster int, seed_key string, bucket int, value double")
