"""Versioned model store: one state folder per model version, manifest written last.

Layout under a run's root folder (any Hadoop file system path):

- ``state/version=<v>/``: the model's numbers as ``(slot INT, bucket INT, value DOUBLE)``,
  the same layout as the ``model_params`` table (slot = class or cluster; bucket null
  for per-class document counts, cluster sizes or the intercept);
- ``manifest/version=<v>/``: one row naming learner, recipe, width, label map, step
  count and the last batch trained on. A version exists only once its manifest does;
- ``metrics/batch_id=<b>/``: one metrics row per batch, keyed by run and batch;
- ``counts/batch_id=<b>/``: what a naive Bayes model counted in one batch;
- ``rows/batch_id=<b>/epoch=<e>/``: the labelled rows of every delivery, by day batch;
- ``delivery/``: the days of the last delivery whose rows are staged in full;
- ``features/``: rows of the batches that are being learned, deleted afterwards;
- ``best/``: the best version so far; ``rejects/batch_id=<b>/``: excluded rows with a reason.

Writes use dynamic partition overwrite, so rewriting a version or batch replaces it
rather than duplicating it, which makes replays after a failure harmless.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentimill.sources.paths import delete_path, path_exists

STATE_SCHEMA = T.StructType([
    T.StructField("slot", T.IntegerType()),
    T.StructField("bucket", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("learner", T.StringType()),
    T.StructField("recipe", T.StringType()),
    T.StructField("num_features", T.IntegerType()),
    T.StructField("classes", T.StringType()),
    T.StructField("params", T.StringType()),
    T.StructField("last_batch_id", T.LongType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("epoch", T.LongType()),
])

DELIVERY_SCHEMA = "stream_id string, epoch bigint, batch_id bigint, learns boolean"

FEATURE_FILE_ROWS = 50_000


def _overwrite_partitions(df: DataFrame, path: str, *keys: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(path))


class ModelStore:
    """One run's versions, metrics and rejects under ``root``."""

    def __init__(self, spark: SparkSession, root: str, run_id: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id

    @property
    def state_path(self) -> str:
        return f"{self.root}/state"

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/manifest"

    @property
    def metrics_path(self) -> str:
        return f"{self.root}/metrics"

    @property
    def rejects_path(self) -> str:
        return f"{self.root}/rejects"

    @property
    def rows_path(self) -> str:
        return f"{self.root}/rows"

    @property
    def delivery_path(self) -> str:
        return f"{self.root}/delivery"

    @property
    def best_path(self) -> str:
        return f"{self.root}/best"

    # -- versions -------------------------------------------------------------
    def write_states(self, states: DataFrame) -> None:
        """Write ``(version, slot, bucket, value)`` rows, replacing those versions."""
        out = states.select(F.col("version").cast("bigint"), F.col("slot").cast("int"),
                            F.col("bucket").cast("int"), F.col("value").cast("double"))
        _overwrite_partitions(out.repartition("version"), self.state_path, "version")

    def write_manifests(self, versions: list[int], learner: str, recipe: str, width: int,
                        classes: dict | None, params: dict[int, dict] | None = None,
                        epoch_id: int | None = None) -> None:
        """Commit versions: their manifests are written after their states.

        ``epoch_id`` is the last delivery whose rows the versions hold.
        """
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        rows = [(int(v), self.run_id, learner, recipe, int(width), json.dumps(classes or {}),
                 json.dumps((params or {}).get(v, {})), int(v), now, epoch_id) for v in versions]
        df = self.spark.createDataFrame(rows, MANIFEST_SCHEMA)
        _overwrite_partitions(df.coalesce(1), self.manifest_path, "version")

    def manifests(self) -> DataFrame | None:
        if not path_exists(self.spark, self.manifest_path):
            return None
        return self.spark.read.parquet(self.manifest_path)

    def committed_versions(self) -> list[int]:
        """Versions with a manifest (one small row each)."""
        m = self.manifests()
        if m is None:
            return []
        return sorted(int(r["version"]) for r in m.select("version").distinct().collect())

    def current_version(self, first_batch: int, epoch_id: int) -> int | None:
        """The last version that a delivery touching ``first_batch`` and later leaves valid.

        These are the versions before that batch and those that the delivery itself,
        when replayed, had committed.
        """
        m = self.manifests()
        if m is None:
            return None
        valid = (F.col("version") < first_batch) | (F.col("epoch") >= epoch_id)
        return m.filter(valid).agg(F.max("version").alias("v")).first()["v"]

    def manifest(self, version: int):
        m = self.manifests()
        rows = m.filter(F.col("version") == version).limit(1).collect() if m is not None else []
        return rows[0] if rows else None

    def load_state(self, version: int) -> DataFrame:
        """State rows of one version; the filter prunes to its folder."""
        return (self.spark.read.parquet(self.state_path).filter(F.col("version") == version)
                .select("slot", "bucket", "value"))

    def load_states(self, versions: list[int]) -> DataFrame:
        return (self.spark.read.parquet(self.state_path)
                .filter(F.col("version").isin(*[int(v) for v in versions])))

    def committed_states(self) -> DataFrame:
        """State rows of committed versions; a version without any has one row of nulls."""
        m = self.manifests()
        if m is None:
            return self.spark.createDataFrame([], "version bigint, slot int, bucket int, value double")
        return m.select("version").join(self.spark.read.schema("slot int, bucket int, value double, version bigint")
                                        .parquet(self.state_path), "version", "left")

    def prune(self, keep_latest: int = 2, keep_best: bool = True) -> list[int]:
        """Delete state and manifest of all but the latest versions (and the best)."""
        versions = self.committed_versions()
        keep = set(versions[-keep_latest:]) if keep_latest > 0 else set()
        if keep_best:
            best = self.best_version()
            if best is not None:
                keep.add(best)
        pruned = [v for v in versions if v not in keep]
        for v in pruned:
            delete_path(self.spark, f"{self.manifest_path}/version={v}")
            delete_path(self.spark, f"{self.state_path}/version={v}")
        return pruned

    # -- counts of single batches ---------------------------------------------
    @property
    def counts_path(self) -> str:
        return f"{self.root}/counts"

    def write_counts(self, counts: DataFrame) -> None:
        """Write ``(batch_id, label, bucket, n)`` rows, replacing those batches."""
        _overwrite_partitions(counts.repartition("batch_id"), self.counts_path, "batch_id")

    def counts(self, batches: list[int]) -> DataFrame:
        """The counts of some batches; one without training rows has none."""
        return (self.spark.read.schema("batch_id bigint, label int, bucket int, n bigint").parquet(self.counts_path)
                .filter(F.col("batch_id").isin(*batches)).select("batch_id", "label", "bucket", "n"))

    # -- metrics --------------------------------------------------------------
    def write_metrics(self, metrics: DataFrame) -> None:
        out = metrics.withColumn("run_id", F.lit(self.run_id))
        # One small file per batch; repartition (not coalesce) keeps the scoring that
        # produces the rows parallel and only gathers the finished rows.
        _overwrite_partitions(out.repartition(1), self.metrics_path, "batch_id")

    def metrics(self) -> DataFrame | None:
        """The metrics rows, or None before the first batch."""
        if not path_exists(self.spark, self.metrics_path):
            return None
        return self.spark.read.parquet(self.metrics_path)

    def max_f1_before(self, batch_id: int) -> float:
        m = self.metrics()
        if m is None:
            return 0.0
        row = m.filter(F.col("batch_id") < batch_id).agg(F.max("f1").alias("m")).collect()[0]
        return float(row["m"]) if row["m"] is not None else 0.0

    def mark_best(self) -> None:
        """Record the best committed version: highest F1 above 0, earliest on ties."""
        m = self.metrics()
        if m is None:
            return
        rank = Window.orderBy(F.col("f1").desc(), F.col("batch_id").asc())
        best = (m.filter(F.col("f1") > 0).withColumn("__r", F.row_number().over(rank))
                .filter(F.col("__r") == 1)
                .select(F.lit(self.run_id).alias("run_id"), F.col("batch_id").alias("version"), "f1"))
        best.coalesce(1).write.mode("overwrite").parquet(self.best_path)

    def best_version(self) -> int | None:
        if not path_exists(self.spark, self.best_path):
            return None
        rows = self.spark.read.parquet(self.best_path).collect()
        return int(rows[0]["version"]) if rows else None

    # -- input rows -----------------------------------------------------------
    def stage_rows(self, labelled: DataFrame, epoch_id: int) -> dict[int, bool]:
        """Keep a delivery's labelled rows; staging the same epoch again replaces them.

        Returns the day batches that it touches, in order, and whether each got rows to learn
        from. They are noted while the rows are written, so that no row is read again for them.
        """
        seen = Observation()
        day = F.struct("batch_id", F.col("reason").isNull().alias("kept"))
        rows = (labelled.withColumn("epoch", F.lit(int(epoch_id)).cast("bigint"))
                .observe(seen, F.collect_set(day).alias("days")))
        # Rebalancing gathers small days into few files and splits large ones over tasks.
        _overwrite_partitions(rows.hint("rebalance", "batch_id"), self.rows_path, "batch_id", "epoch")
        return dict(sorted((int(d["batch_id"]), d["kept"]) for d in seen.get["days"]))

    def note_delivery(self, stream_id: str, epoch_id: int, days: dict[int, bool]) -> None:
        """Note the days of a delivery that is taken in: its rows are staged and its rejects written.

        Only the last delivery of a stream can come again, so the note replaces the one before it.
        """
        rows = [(stream_id, int(epoch_id), day, learns) for day, learns in days.items()]
        (self.spark.createDataFrame(rows, DELIVERY_SCHEMA).coalesce(1)
         .write.mode("overwrite").parquet(self.delivery_path))

    def noted_delivery(self, stream_id: str, epoch_id: int) -> dict[int, bool]:
        """What :meth:`stage_rows` returned for a delivery that is taken in; empty for any other."""
        if not path_exists(self.spark, self.delivery_path):
            return {}
        noted = self.spark.read.schema(DELIVERY_SCHEMA).parquet(self.delivery_path)
        own = noted.filter((F.col("stream_id") == stream_id) & (F.col("epoch") == epoch_id))
        return dict(sorted((r["batch_id"], r["learns"]) for r in own.collect()))

    def staged(self) -> DataFrame:
        """The staged rows of all deliveries, as they are now."""
        return self.spark.read.parquet(self.rows_path)

    @staticmethod
    def batches_of(staged: DataFrame) -> list[int]:
        """The day batches of staged rows, in order."""
        return sorted(int(r["batch_id"]) for r in staged.select("batch_id").distinct().collect())

    @staticmethod
    def without_repeats(staged: DataFrame) -> DataFrame:
        """Staged rows with exact repeats dropped, also those of different deliveries."""
        return (staged.drop("epoch").dropDuplicates()
                .withColumn("batch_id", F.col("batch_id").cast("bigint")))

    @contextmanager
    def features_by_batch(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Rows that are read one batch at a time: written by day batch, and deleted after use."""
        path = f"{self.root}/features/{uuid.uuid4().hex}"
        # A large day gets several files, so that many tasks read it.
        (rows.hint("rebalance", "batch_id").write.option("maxRecordsPerFile", FEATURE_FILE_ROWS)
         .partitionBy("batch_id").parquet(path))
        try:
            yield self.spark.read.schema(rows.schema).parquet(path)
        finally:
            delete_path(self.spark, path)

    def write_rejects(self, rejects: DataFrame) -> None:
        """Replace the excluded rows of the day batches that ``rejects`` holds."""
        _overwrite_partitions(rejects, self.rejects_path, "batch_id")
