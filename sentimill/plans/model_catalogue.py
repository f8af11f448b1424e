"""Model catalogue jobs: latest versions, version history and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentimill.session import new_run_dir
from sentimill.sources.model_store import ModelStore
from sentimill.sources.tables import read_table


def load_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model name, its latest version with the number and sum of its parameters."""
    cat = read_table(spark, data_dir, "saved_models")
    latest = cat.groupBy("name").agg(F.max_by(F.struct("model_id", "version", "learner", "recipe"), "version").alias("m"))
    params = (read_table(spark, data_dir, "model_params").groupBy("model_id")
              .agg(F.count(F.lit(1)).alias("n_params"), F.sum("value").alias("total_value")))
    return (latest.select("name", "m.*").join(params, "model_id", "left")
            .select("name", "model_id", "version", "learner", "recipe",
                    F.coalesce("n_params", F.lit(0)).cast("bigint").alias("n_params"), "total_value"))


def model_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved version with its rank, previous version and whether it is the latest."""
    cat = read_table(spark, data_dir, "saved_models")
    by_name = Window.partitionBy("name").orderBy("version")
    return cat.select("model_id", "name", "version", "learner", "saved_at",
                      F.row_number().over(by_name).cast("int").alias("version_rank"),
                      F.lag("version").over(by_name).alias("previous_version"),
                      (F.col("version") == F.max("version").over(Window.partitionBy("name"))).alias("is_latest"))


def materialize_catalogue(spark: SparkSession, data_dir: str, root: str) -> dict[str, ModelStore]:
    """Write every saved model as a version of a store per model name."""
    cat = read_table(spark, data_dir, "saved_models")
    params = read_table(spark, data_dir, "model_params")
    names = sorted(r["name"] for r in cat.select("name").distinct().collect())
    stores = {}
    for name in names:
        store = ModelStore(spark, f"{root}/{name}", run_id=name)
        versions = cat.filter(F.col("name") == name).select("model_id", "version", "learner", "recipe", "num_features")
        states = params.join(F.broadcast(versions), "model_id").select("version", "slot", "bucket", "value")
        store.write_states(states)
        for v in versions.collect():
            store.write_manifests([int(v["version"])], v["learner"], v["recipe"], int(v["num_features"]), None)
        stores[name] = store
    return stores


def prune_model_versions(spark: SparkSession, data_dir: str, keep: int = 2) -> DataFrame:
    """Versions a keep-latest-two retention deletes; their state and manifest are removed.

    The catalogue is first written as versioned stores in a new run folder; pruning
    then deletes the state and manifest folders of older versions there.
    """
    root = new_run_dir(spark, "catalogue")
    stores = materialize_catalogue(spark, data_dir, root)
    pruned = []
    for name, store in stores.items():
        pruned += [(name, int(v)) for v in store.prune(keep_latest=keep, keep_best=False)]
    cat = read_table(spark, data_dir, "saved_models").select("model_id", "name", "version")
    gone = spark.createDataFrame(pruned, "name string, version int")
    return cat.join(gone, ["name", "version"], "left_semi").select("model_id", "name", "version")
