"""Readers for saved models: the version catalogue and the parameter table.

``saved_models`` has one row per saved version; ``model_params`` holds the numbers:
naive Bayes counts (slot = class; the null-bucket row is the class's document count),
linear weights (slot null; the intercept lives in the catalogue) and k-means centres
(slot = cluster; the null-bucket row is the cluster size). Buckets with value 0 are
absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sentimill.sources.tables import read_table


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_models")


def model_row(spark: SparkSession, data_dir: str, model_id: int) -> Row:
    """The catalogue row of one model (one row; the id is unique)."""
    rows = catalogue(spark, data_dir).filter(F.col("model_id") == model_id).limit(2).collect()
    if len(rows) != 1:
        raise KeyError(f"model {model_id} is not in the catalogue")
    return rows[0]


def model_params(spark: SparkSession, data_dir: str, model_id: int) -> DataFrame:
    """Parameter rows of one model; the filter reaches the Parquet scan."""
    return (read_table(spark, data_dir, "model_params").filter(F.col("model_id") == model_id)
            .select("slot", "bucket", "value").dropDuplicates())


def nb_state(spark: SparkSession, data_dir: str, model_id: int) -> DataFrame:
    """A saved naive Bayes model as a count state ``(label, bucket, n)``."""
    return model_params(spark, data_dir, model_id).select(
        F.col("slot").cast("int").alias("label"), F.col("bucket").cast("int").alias("bucket"),
        F.col("value").cast("bigint").alias("n"))


def label_map(row: Row) -> dict[str, int]:
    """Raw label to label number, from the catalogue's classes column."""
    return {c["raw_label"]: int(c["label"]) for c in (row["classes"] or [])}


def linear_weights(spark: SparkSession, data_dir: str, model_id: int) -> tuple[list[float], float, int]:
    """Dense weights, intercept and width of a saved linear model (width-bounded)."""
    row = model_row(spark, data_dir, model_id)
    width = int(row["num_features"])
    weights = [0.0] * width
    for p in model_params(spark, data_dir, model_id).filter(F.col("bucket").isNotNull()).collect():
        weights[int(p["bucket"])] = float(p["value"])
    return weights, float(row["intercept"] or 0.0), width


def centres(spark: SparkSession, data_dir: str, model_id: int) -> tuple[dict[int, list[float]], dict[int, float], int]:
    """Dense centres and sizes of a saved k-means model (clusters x width)."""
    row = model_row(spark, data_dir, model_id)
    width = int(row["num_features"])
    coords: dict[int, list[float]] = {}
    sizes: dict[int, float] = {}
    for p in model_params(spark, data_dir, model_id).collect():
        cluster = int(p["slot"])
        coords.setdefault(cluster, [0.0] * width)
        if p["bucket"] is None:
            sizes[cluster] = float(p["value"])
        else:
            coords[cluster][int(p["bucket"])] = float(p["value"])
    for cluster in coords:
        sizes.setdefault(cluster, 0.0)
    return coords, sizes, width
