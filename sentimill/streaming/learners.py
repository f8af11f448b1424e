"""Learners for the incremental stream: train on a batch first, then score its test rows.

Each learner advances a model over a segment of consecutive day batches, starting
from the last committed version in the store, and returns for every batch its state
rows and confusion counts:

- naive Bayes (multinomial or Bernoulli) needs no loop: the counts of every batch are
  stored, and every version of the segment is a running sum of them, computed in one
  plan. A late row changes the counts of its own batch alone, so of all other batches
  only the test rows are read again;
- linear models and k-means depend on the previous batch's model, so they loop over
  the segment's batches; each step is one distributed job and only the model
  (width-bounded) passes through the driver.

Test rows are scored where they are, with one broadcast array of weights per version;
a segment has as many versions as ``MODEL_BYTES`` hold.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.functions import metrics
from sentimill.functions.constants import dense_array, sparse_dot, sparse_norm2
from sentimill.functions.hashing import DEFAULT_WIDTH
from sentimill.operators import features as feature_recipes
from sentimill.operators import word2vec
from sentimill.operators.kmeans import Centres, batch_sums
from sentimill.operators.linear import ALPHA, SHARDS, LinearModel, mixed_update, predict_from_margin
from sentimill.operators.naive_bayes import cumulative_versions, nb_counts, predict_versioned, version_models

KEY_COLS = ["row_id", "row_hash"]
ORDER_COLS = ["received_at", "row_id", "text"]
MODEL_BYTES = 32 << 20


def segment_counts(scored: DataFrame, trained: DataFrame) -> DataFrame:
    """Per batch: n_train (from ``trained``), n_test and the confusion counts of the scored rows."""
    tested = metrics.confusion_counts(scored, ["batch_id"], n_name="n_test")
    counts = ("n_train", "n_test", "tp", "fp", "fn", "tn")
    return (trained.join(tested, "batch_id", "full")
            .select("batch_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]))


def trained_rows(rows: DataFrame) -> DataFrame:
    """The number of training rows by batch, zeros included."""
    return rows.groupBy("batch_id").agg(F.count_if("is_train").alias("n_train"))


class Learner:
    name = "learner"
    kind = ""
    arrays = 2
    #: Batches are read one after another. Their rows are kept in files by batch, so that each step reads its own alone.
    one_by_one = False

    def __init__(self, recipe: str = "bigram", width: int = DEFAULT_WIDTH, classes: dict | None = None):
        self.recipe = recipe
        self.width = width
        self.classes = classes or {}

    def featurize(self, kept: DataFrame) -> DataFrame:
        return feature_recipes.featurize(kept, self.recipe, width=self.width)

    def params(self, version: int) -> dict:
        return {}

    @property
    def segment_batches(self) -> int:
        """Versions whose arrays fit ``MODEL_BYTES``."""
        return max(1, MODEL_BYTES // (8 * self.width * self.arrays))

    def rows_to_read(self, touched: list[int]) -> Column:
        """Which rows of the pending batches :meth:`advance` needs, when ``touched`` have new ones."""
        return F.lit(True)

    def advance(self, spark: SparkSession, store, prior_version: int | None, rows: DataFrame,
                batch_ids: list[int], touched: list[int]) -> DataFrame:
        """Write the segment's states and return its per-batch counts."""
        raise NotImplementedError


class NaiveBayesLearner(Learner):
    def __init__(self, kind: str = "multinomial", **kw):
        super().__init__(**kw)
        self.kind = kind
        self.name = "multinomial_nb" if kind == "multinomial" else "bernoulli_nb"

    def featurize(self, kept: DataFrame) -> DataFrame:
        out = super().featurize(kept)
        if self.kind == "bernoulli":
            out = out.withColumn("features", feature_recipes.presence("features"))
        return out

    def rows_to_read(self, touched):
        return ~F.col("is_train") | F.col("batch_id").isin(*touched)

    def advance(self, spark, store, prior_version, rows, batch_ids, touched):
        prior = None
        if prior_version is not None:
            prior = store.load_state(prior_version).select(
                F.col("slot").alias("label"), "bucket", F.col("value").cast("bigint").alias("n"))
        store.write_counts(nb_counts(rows.filter("is_train"), by=["batch_id"]))
        per_batch = store.counts(batch_ids)
        versions = cumulative_versions(prior, per_batch, batch_ids)
        store.write_states(versions.select("version", F.col("label").alias("slot"), "bucket",
                                           F.col("n").cast("double").alias("value")))
        written = (store.load_states(batch_ids)
                   .select("version", F.col("slot").alias("label"), "bucket", F.col("value").cast("bigint").alias("n")))
        labels = sorted(set(self.classes.values())) or [0, 1]
        test = rows.filter(~F.col("is_train")).withColumn("version", F.col("batch_id"))
        scored = predict_versioned(test, version_models(written, labels, self.kind, self.width), labels)
        trained = per_batch.filter("bucket IS NULL").groupBy("batch_id").agg(F.sum("n").alias("n_train"))
        return segment_counts(scored, trained)


class LinearLearner(Learner):
    """Logistic or hinge SGD, or passive-aggressive, with per-batch parameter mixing."""

    one_by_one = True

    def __init__(self, loss: str = "log", alpha: float = ALPHA, shards: int = SHARDS, **kw):
        super().__init__(**kw)
        self.loss = loss
        self.alpha = alpha
        self.shards = shards
        self.name = {"log": "sgd_logistic", "hinge": "sgd_hinge", "pa": "passive_aggressive"}[loss]
        self._steps: dict[int, int] = {}

    def params(self, version):
        return {"loss": self.loss, "alpha": self.alpha, "steps": self._steps.get(version),
                "shards": self.shards}

    def vectorize(self, rows: DataFrame) -> DataFrame:
        """The last step to a row's ``features``, done each time that a part of the kept rows is used."""
        return rows

    def update(self, spark: SparkSession, rows: DataFrame, model: LinearModel) -> LinearModel:
        """The model after one batch of training rows."""
        return mixed_update(spark, self.vectorize(rows), model, self.loss, ORDER_COLS, KEY_COLS, self.shards, self.alpha)

    def _load(self, store, version) -> LinearModel:
        if version is None:
            return LinearModel.zeros(self.width)
        w = np.zeros(self.width)
        b = 0.0
        for r in store.load_state(version).collect():
            if r["bucket"] is None:
                b = float(r["value"])
            else:
                w[int(r["bucket"])] = float(r["value"])
        manifest = store.manifest(version)
        steps = json.loads(manifest["params"]).get("steps") or 1
        return LinearModel(w, b, int(steps))

    def advance(self, spark, store, prior_version, rows, batch_ids, touched):
        model = self._load(store, prior_version)
        train = rows.filter("is_train")
        frames = []
        for b in batch_ids:
            model = self.update(spark, train.filter(F.col("batch_id") == b), model)
            self._steps[b] = model.steps
            frames.append(model.state_frame(b))
        store.write_states(state_table(spark, frames))
        scored = score_linear_versioned(self.vectorize(rows.filter(~F.col("is_train"))), store.load_states(batch_ids), self.width)
        return segment_counts(scored, trained_rows(rows))


class EmbeddingLinearLearner(LinearLearner):
    """A linear learner on frozen mean word vectors instead of hashed term counts.

    ``vectors`` is a written word-vector table; the model width is the vector size. Rows are kept
    with their words, which take a small part of the space of their vectors.
    """

    def __init__(self, vectors: DataFrame, vector_size: int, vectors_bytes: int | None = None, **kw):
        super().__init__(recipe="word2vec", width=vector_size, **kw)
        self.vectors = vectors
        self.vectors_bytes = vectors_bytes
        small = vectors_bytes is not None and vectors_bytes <= word2vec.BROADCAST_LIMIT_BYTES
        self.shared = word2vec.shared_vectors(vectors, vector_size) if small else None
        self.name = f"{self.name}_word2vec"

    def featurize(self, kept: DataFrame) -> DataFrame:
        return word2vec.word_tokens(kept, "text", "__words")

    def vectorize(self, rows):
        docs = word2vec.document_vectors(rows, "__words", self.vectors, self.width, "__vector",
                                         vectors_bytes=self.vectors_bytes, shared=self.shared)
        return docs.withColumn("features", word2vec.dense_features("__vector")).drop("__vector")

    def update(self, spark, rows, model):
        if self.shared is None:
            return super().update(spark, rows, model)
        # Words are shuffled to the shards, and each shard looks their vectors up.
        return mixed_update(spark, rows, model, self.loss, ORDER_COLS, KEY_COLS, self.shards, self.alpha, "__words",
                            lookup=word2vec.mean_lookup(self.shared, self.width))


def _arrays(states: DataFrame, width: int) -> DataFrame:
    """Store rows as one array per version and slot, with the value of the null bucket apart."""
    entry = F.when(F.col("bucket").isNotNull(), F.struct("bucket", "value"))
    return (states.groupBy(F.col("version").alias("batch_id"), "slot")
            .agg(F.max(F.when(F.col("bucket").isNull(), F.col("value"))).alias("constant"), F.collect_list(entry).alias("entries"))
            .select("batch_id", "slot", "constant", dense_array(F.col("entries"), width).alias("array")))


def score_linear_versioned(test: DataFrame, weights: DataFrame, width: int) -> DataFrame:
    """Score test rows against their batch's weights: margin = b + sum tf * w."""
    margin = F.col("constant") + sparse_dot(F.col("features"), F.col("array"))
    return (test.join(F.broadcast(_arrays(weights, width)), "batch_id")
            .withColumn("prediction", predict_from_margin(margin)).drop("slot", "constant", "array"))


class KMeansLearner(Learner):
    """Mini-batch k-means; the cluster number is taken as the prediction."""

    name = "minibatch_kmeans"
    one_by_one = True

    def __init__(self, initial: Centres, **kw):
        super().__init__(**kw)
        self.initial = initial

    def _load(self, store, version) -> Centres:
        if version is None:
            return self.initial
        coords, sizes = {}, {}
        for r in store.load_state(version).collect():
            k = int(r["slot"])
            coords.setdefault(k, np.zeros(self.width))
            if r["bucket"] is None:
                sizes[k] = float(r["value"])
            else:
                coords[k][int(r["bucket"])] = float(r["value"])
        return Centres(coords, sizes)

    def advance(self, spark, store, prior_version, rows, batch_ids, touched):
        centres = self._load(store, prior_version)
        train = rows.filter("is_train")
        frames = []
        for b in batch_ids:
            sums, counts = batch_sums(train.filter(F.col("batch_id") == b), centres)
            centres = centres.step(sums, counts)
            frames.append(centres.state_frame(b))
        store.write_states(state_table(spark, frames))
        scored = assign_versioned(rows.filter(~F.col("is_train")), store.load_states(batch_ids), self.width)
        return segment_counts(scored, trained_rows(rows))


def state_table(spark: SparkSession, frames: list[pd.DataFrame]) -> DataFrame:
    """Store rows (version, slot, bucket, value); a missing slot or bucket becomes null."""
    table = pd.concat(frames, ignore_index=True)[["version", "slot", "bucket", "value"]].astype(
        {"version": "int64", "slot": "Int32", "bucket": "Int32", "value": "float64"})
    return spark.createDataFrame(pa.Table.from_pandas(table, preserve_index=False),
                                 "version long, slot int, bucket int, value double")


def assign_versioned(test: DataFrame, states: DataFrame, width: int) -> DataFrame:
    """Nearest centre of the row's batch version; prediction = cluster."""
    norm = F.aggregate("array", F.lit(0.0), lambda a, c: a + c * c)
    centres = (_arrays(states, width).withColumn("norm", norm).groupBy("batch_id")
               .agg(F.array_sort(F.collect_list(F.struct(F.col("slot").alias("cluster"), "norm", "array"))).alias("centres")))
    distances = F.transform("centres", lambda c: F.struct(
        F.round(sparse_norm2(F.col("features")) + c["norm"] - 2 * sparse_dot(F.col("features"), c["array"]), 9).alias("d"),
        c["cluster"].alias("cluster")))
    return (test.join(F.broadcast(centres), "batch_id")
            .withColumn("prediction", F.array_min(distances)["cluster"]).drop("centres"))
