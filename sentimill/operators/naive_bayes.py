"""Multinomial and Bernoulli naive Bayes as DataFrame jobs.

State is a table of counts: ``(label, bucket, n)`` with term (or document) counts per
class and bucket, plus one ``bucket IS NULL`` row per class holding its number of
training documents. Counts only add, so a model is updated batch by batch with a
partial-plus-final aggregate and a union, and incremental training equals one-shot
training exactly, whatever the batch order or partitioning.

Scoring uses additive smoothing (alpha = 1):

- multinomial: ``score(c) = ln(n_c / n) + sum_j tf_j ln((N_cj + 1) / (N_c + D))``;
- Bernoulli: ``q_cj = (docs_cj + 1) / (n_c + 2)``, adding ``ln q_cj`` for present
  buckets and ``ln(1 - q_cj)`` for absent ones.

Scores are compared rounded to 9 decimals, ties go to the lower label, and a class
without training documents is never chosen.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentimill.functions.constants import double_array, sparse_dot
from sentimill.functions.hashing import DEFAULT_WIDTH

SCORE_DECIMALS = 9

# The worker code below travels with its job: executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def nb_counts(train: DataFrame, by: list[str] | None = None,
              features_col: str = "features") -> DataFrame:
    """Count state of training rows: term counts per (label, bucket), docs per label.

    Every row's features get one extra entry with a null bucket and tf 1, so a single
    aggregate over one scan yields both the term counts and, in the null bucket, the
    number of documents.
    """
    by = list(by or [])
    element = train.schema[features_col].dataType.elementType
    marker = F.array(F.struct(F.lit(None).cast(element["bucket"].dataType).alias("bucket"),
                              F.lit(1).cast(element["tf"].dataType).alias("tf")))
    # explode_outer plus a null filter: a plain explode lets the optimizer push a
    # non-empty check below the caller's dedup and featurize every row twice.
    entries = F.concat(F.coalesce(F.col(features_col), F.array().cast(train.schema[features_col].dataType)),
                       marker)
    return (train.select(*by, "label", F.explode_outer(entries).alias("f"))
            .filter(F.col("f").isNotNull())
            .groupBy(*by, "label", F.col("f.bucket").alias("bucket"))
            .agg(F.sum("f.tf").cast("bigint").alias("n"))
            .select(*by, "label", "bucket", "n"))


def merge_counts(*states: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Sum several count states into one."""
    by = list(by or [])
    union = states[0]
    for other in states[1:]:
        union = union.unionByName(other)
    return (union.groupBy(*by, "label", "bucket").agg(F.sum("n").cast("bigint").alias("n"))
            .select(*by, "label", "bucket", "n"))


def class_weights(kind: str, n_c: int, total: int, counts: np.ndarray) -> tuple[float, np.ndarray]:
    """A class's base score and its weight for one occurrence in each bucket.

    ``n_c`` of ``total`` training rows have the class; ``counts`` holds its count in every bucket.
    """
    prior = math.log(n_c / total)
    if kind == "multinomial":
        # The smoothed probability of absent buckets multiplies tf, so it sits in every
        # weight; the base is the prior alone.
        return prior, np.log((counts + 1.0) / (counts.sum() + len(counts)))
    if kind == "bernoulli":
        q = (counts + 1.0) / (n_c + 2.0)
        return prior + float(np.log(1.0 - q).sum()), np.log(q) - np.log(1.0 - q)
    raise ValueError(f"unknown naive Bayes kind {kind!r}")


@dataclass
class NaiveBayesModel:
    """A frozen model, small enough to travel inside the plan (classes x width)."""

    kind: str
    width: int
    docs: dict[int, int]
    base: dict[int, float] = field(default_factory=dict)
    weights: dict[int, list[float]] = field(default_factory=dict)

    @property
    def labels(self) -> list[int]:
        return sorted(self.docs)

    @classmethod
    def from_state(cls, state: DataFrame, kind: str = "multinomial",
                   width: int = DEFAULT_WIDTH) -> "NaiveBayesModel":
        """Build from a count state. The state has at most classes x (width + 1) rows."""
        docs: dict[int, int] = {}
        counts: dict[int, dict[int, float]] = {}
        for row in state.select("label", "bucket", "n").collect():
            if row["bucket"] is None:
                docs[row["label"]] = docs.get(row["label"], 0) + int(row["n"])
            else:
                counts.setdefault(row["label"], {})[row["bucket"]] = float(row["n"])
        for label in counts:
            docs.setdefault(label, 0)
        return cls.from_counts(docs, counts, kind, width)

    @classmethod
    def from_counts(cls, docs: dict[int, int], counts: dict[int, dict[int, float]],
                    kind: str = "multinomial", width: int = DEFAULT_WIDTH) -> "NaiveBayesModel":
        total = sum(docs.values())
        model = cls(kind=kind, width=width, docs=dict(docs))
        for label, n_c in docs.items():
            if n_c > 0:
                dense = np.zeros(width)
                for bucket, n in counts.get(label, {}).items():
                    dense[bucket] = n
                base, weights = class_weights(kind, n_c, total, dense)
                model.base[label], model.weights[label] = base, weights.tolist()
        return model

    def score(self, features: Column, label: int) -> Column:
        """Score of one class for rows with the given features (null if never chosen)."""
        if label not in self.weights:
            return F.lit(None).cast("double")
        return F.lit(self.base[label]) + sparse_dot(features, double_array(self.weights[label]))

    def predict(self, features: Column) -> Column:
        return choose_class({c: self.score(features, c) for c in self.labels})


def choose_class(scores: dict[int, Column]) -> Column:
    """Label with the highest score rounded to 9 decimals; ties to the lower label.

    Null scores (classes without training documents) never win.
    """
    candidates = [F.when(s.isNotNull(), F.struct(F.round(s, SCORE_DECIMALS).alias("s"),
                                                 F.lit(-label).alias("neg")))
                  for label, s in sorted(scores.items())]
    if not candidates:
        return F.lit(None).cast("int")
    best = candidates[0] if len(candidates) == 1 else F.greatest(*candidates)
    return (-best.getField("neg")).cast("int")


def cumulative_versions(prior: DataFrame | None, batch_counts: DataFrame,
                        batch_ids: list[int]) -> DataFrame:
    """Model versions after each batch: prior state plus all counts up to the batch.

    ``batch_counts`` holds ``(batch_id, label, bucket, n)``; the result holds
    ``(version, label, bucket, n)`` for every version in ``batch_ids`` and every
    (label, bucket) seen by then. Each (label, bucket) is one window partition whose
    size is the number of batches, so the work is bounded by versions x classes x
    width whatever the row count.
    """
    batch_ids = sorted(int(b) for b in batch_ids)
    first = batch_ids[0]
    parts = batch_counts.select("batch_id", "label", "bucket", "n")
    if prior is not None:
        parts = parts.unionByName(prior.select(F.lit(first - 1).cast("bigint").alias("batch_id"),
                                               "label", "bucket", "n"))
    changes = parts.groupBy("batch_id", "label", "bucket").agg(F.sum("n").alias("n"))
    w = Window.partitionBy("label", "bucket").orderBy("batch_id")
    changes = (changes.withColumn("cum", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("next_batch", F.lead("batch_id").over(w)))
    versions = F.array(*[F.lit(b).cast("bigint") for b in batch_ids])
    spans = F.filter(versions, lambda v: (v >= F.col("batch_id")) & (
        F.col("next_batch").isNull() | (v < F.col("next_batch"))))
    return (changes.select(F.explode(spans).alias("version"), "label", "bucket",
                           F.col("cum").cast("bigint").alias("n")))


def version_models(states: DataFrame, labels: list[int], kind: str = "multinomial",
                   width: int = DEFAULT_WIDTH) -> DataFrame:
    """One row per version: for each label its base and a weight for every bucket.

    ``states`` holds ``(version, label, bucket, n)`` counts. A class without training
    documents has a null base, so it is never chosen.
    """
    def build(state: pa.Table) -> pa.Table:
        label, n = (state.column(c).to_numpy() for c in ("label", "n"))
        bucket = state.column("bucket").fill_null(-1).to_numpy()
        docs = {c: int(n[(label == c) & (bucket < 0)].sum()) for c in labels}
        bases, weights = [], []
        for c in labels:
            own = (label == c) & (bucket >= 0)
            counts = np.bincount(bucket[own], n[own], width)
            base, each = class_weights(kind, docs[c], sum(docs.values()), counts) if docs[c] else (None, None)
            bases.append(base)
            weights.append(each)
        return pa.table({"version": state.column("version")[:1], "base": pa.array([bases], pa.list_(pa.float64())),
                         "weights": pa.array([weights], pa.list_(pa.list_(pa.float64())))})

    return (states.select(F.col("version").cast("bigint").alias("version"), "label", "bucket", "n").groupBy("version")
            .applyInArrow(build, "version long, base array<double>, weights array<array<double>>"))


def predict_versioned(rows: DataFrame, models: DataFrame, labels: list[int]) -> DataFrame:
    """Add ``prediction``, each row scored with the model named in its ``version`` column.

    The models of :func:`version_models` are broadcast, so rows are scored where they are. The
    caller bounds their number. A row whose version has not seen any training row gets 0.
    """
    scores = {c: F.col("base")[k] + sparse_dot(F.col("features"), F.col("weights")[k]) for k, c in enumerate(labels)}
    return (rows.join(F.broadcast(models), "version", "left")
            .withColumns({f"score_{c}": score for c, score in scores.items()})
            .withColumn("prediction", F.coalesce(choose_class({c: F.col(f"score_{c}") for c in labels}), F.lit(0)))
            .drop("base", "weights"))


def predict_as_of(tests: DataFrame, changes: DataFrame, labels: list[int], key_cols: list[str],
                  width: int = DEFAULT_WIDTH) -> DataFrame:
    """Score each row with the multinomial model as it stood at the row's own moment.

    ``tests`` has the key columns, ``at`` and ``features``; ``changes`` holds ``(at, label, bucket, n)``
    counts, each of which belongs to the model from ``at`` on. Returns the key columns and ``prediction``, 0
    while no row has trained. No model is built: for each bucket, the counts that rows ask for are read off
    its running sums. A bucket's history has one row per moment, however many rows train or are scored.
    """
    docs, total = F.lit(-1), F.lit(-2)
    step = {f"n_{c}": F.when(F.col("label") == c, F.col("n")).otherwise(0) for c in labels}
    by_bucket = changes.select("at", F.explode(F.when(F.col("bucket").isNull(), F.array(docs))
                                               .otherwise(F.array(F.col("bucket"), total))).alias("bucket"),
                               *(c.alias(name) for name, c in step.items()))
    asks = F.concat(F.transform("features", lambda f: F.struct(f["bucket"].alias("bucket"), f["tf"].alias("tf"))),
                    F.array(*(F.struct(k.alias("bucket"), F.lit(0).cast("bigint").alias("tf")) for k in (docs, total))))
    terms = tests.select(*key_cols, "at", F.inline(asks))
    wanted = terms.select("at", "bucket").distinct()
    history = (by_bucket.withColumn("asked", F.lit(False))
               .unionByName(wanted.withColumns({**{name: F.lit(0).cast("bigint") for name in step}, "asked": F.lit(True)}))
               .groupBy("bucket", "at").agg(*(F.sum(name).alias(name) for name in step), F.max("asked").alias("asked")))
    upto = Window.partitionBy("bucket").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    known = (history.select("bucket", "at", "asked", *(F.sum(name).over(upto).alias(name) for name in step))
             .filter("asked").drop("asked"))
    own = F.col("bucket") >= 0
    sums = terms.join(known, ["at", "bucket"]).groupBy(*key_cols).agg(F.sum("tf").alias("tf"), *(
        e for c in labels for e in (F.max(F.when(F.col("bucket") == docs, F.col(f"n_{c}"))).alias(f"docs_{c}"),
                                    F.max(F.when(F.col("bucket") == total, F.col(f"n_{c}"))).alias(f"terms_{c}"),
                                    F.coalesce(F.sum(F.when(own, F.col("tf") * F.log(F.col(f"n_{c}") + 1))), F.lit(0.0)).alias(f"sum_{c}"))))
    everyone = sum((F.col(f"docs_{c}") for c in labels), F.lit(0))
    scores = {c: F.when(F.col(f"docs_{c}") > 0, F.log(F.col(f"docs_{c}") / everyone) + F.col(f"sum_{c}")
                        - F.col("tf") * F.log(F.col(f"terms_{c}") + width)) for c in labels}
    return (sums.select(*key_cols, *(score.alias(f"score_{c}") for c, score in scores.items()))
            .select(*key_cols, F.coalesce(choose_class({c: F.col(f"score_{c}") for c in labels}), F.lit(0)).alias("prediction")))
