"""Linear learners: SGD with log or hinge loss (L2), and passive-aggressive (PA-I).

Update rules, with ``y`` in {-1, +1} and ``p = w.x + b``:

- SGD, ``alpha = 1e-4``, ``eta = 1 / (alpha (t0 + t - 1))`` with ``t0 = alpha^(-3/4)``
  (1,000) and ``t`` counting rows from 1 across batches:
  ``w = max(0, 1 - eta alpha) w + eta g x`` and ``b = b + eta g``; log loss has
  ``g = y / (1 + exp(y p))``, hinge loss ``g = y`` when ``y p <= 1``, else 0;
- PA-I, ``C = 1``: ``tau = min(C, max(0, 1 - y p) / x.x)``, ``w = w + tau y x``,
  ``b = b + tau y``; all-zero rows are skipped.

A pass over rows is inherently sequential. Two distributed forms are offered:

- :func:`mixed_update` (parameter mixing): a batch's rows are spread by a hash of their
  key over a fixed number of shards, whatever the batch's size; every shard starts from
  the broadcast model and passes over its rows in order, reading them in Arrow batches,
  and the shard models are averaged weighted by rows;
- :func:`sequential_update`: the exact single pass in a global order, over range
  chunks of bounded size processed one after another, the model carried between them.

Only models pass through the driver: one of width doubles per shard.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat
from operator import mul

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentimill.functions.constants import double_array, sparse_dot

# The per-shard trainer runs in Python workers; ship this module's code with it so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALPHA = 1e-4
PA_C = 1.0
# Shards of a batch in parameter mixing. The learned model depends on it, so it is part
# of the rule and never follows the data's size.
SHARDS = 16
CHUNK_ROWS = 1_000_000
LOSSES = ("log", "hinge", "pa")


def t0_for(alpha: float) -> float:
    return round(alpha ** -0.75, 6)


@dataclass
class LinearModel:
    weights: np.ndarray
    intercept: float = 0.0
    steps: int = 1

    @classmethod
    def zeros(cls, width: int) -> "LinearModel":
        return cls(np.zeros(width, dtype=np.float64), 0.0, 1)

    @property
    def width(self) -> int:
        return int(self.weights.shape[0])

    def margin(self, features: Column) -> Column:
        return F.lit(float(self.intercept)) + sparse_dot(features, double_array(self.weights.tolist()))

    def predict(self, features: Column) -> Column:
        return predict_from_margin(self.margin(features))

    def state_frame(self, version: int) -> pd.DataFrame:
        """Non-zero weights and the intercept as store rows for one version."""
        nz = np.flatnonzero(self.weights)
        rows = pd.DataFrame({"version": np.int64(version), "slot": pd.array([None] * (len(nz) + 1), dtype="Int32"),
                             "bucket": pd.array(list(nz) + [None], dtype="Int32"),
                             "value": np.append(self.weights[nz], self.intercept)})
        return rows


def predict_from_margin(margin: Column) -> Column:
    return F.when(F.round(margin, 9) > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def _log_gradient(y: float, p: float) -> float:
    z = y * p
    if z > 35.0:
        return y * math.exp(-z)
    return y / (1.0 + math.exp(z))


def pass_rows(weights: np.ndarray, intercept: float, steps: int, buckets, tfs, ys,
              loss: str, alpha: float = ALPHA, c: float = PA_C, exact: bool = False):
    """One sequential pass over rows given as bucket arrays, tf arrays and y in {-1,1}.

    By default SGD keeps ``w = scale * v`` so the L2 shrink costs O(1) per row, the
    scale folded back into ``v`` before it can underflow. ``exact`` applies the shrink
    to every weight on every row instead, which reproduces the plain arithmetic of
    the update rule bit for bit.
    """
    v = np.array(weights, dtype=np.float64, copy=True)
    b = float(intercept)
    t = int(steps)
    if loss == "pa":
        for idx, val, y in zip(buckets, tfs, ys):
            idx = np.asarray(idx, dtype=np.int64)
            val = np.asarray(val, dtype=np.float64)
            xx = float(np.dot(val, val))
            if xx == 0.0:
                continue
            p = float(np.dot(v[idx], val)) + b
            tau = min(c, max(0.0, 1.0 - y * p) / xx)
            if tau != 0.0:
                v[idx] += tau * y * val
                b += tau * y
        return v, b, t
    t0 = t0_for(alpha)
    if exact:
        for idx, val, y in zip(buckets, tfs, ys):
            idx = np.asarray(idx, dtype=np.int64)
            val = np.asarray(val, dtype=np.float64)
            eta = 1.0 / (alpha * (t0 + t - 1))
            p = float(np.dot(v[idx], val)) + b
            g = _log_gradient(y, p) if loss == "log" else (y if y * p <= 1.0 else 0.0)
            v *= max(0.0, 1.0 - eta * alpha)
            if g != 0.0:
                v[idx] += eta * g * val
                b += eta * g
            t += 1
        return v, b, t
    scale = 1.0
    for idx, val, y in zip(buckets, tfs, ys):
        idx = np.asarray(idx, dtype=np.int64)
        val = np.asarray(val, dtype=np.float64)
        eta = 1.0 / (alpha * (t0 + t - 1))
        p = scale * float(np.dot(v[idx], val)) + b
        if loss == "log":
            g = _log_gradient(y, p)
        else:
            g = y if y * p <= 1.0 else 0.0
        scale *= max(0.0, 1.0 - eta * alpha)
        if scale == 0.0:
            v[:] = 0.0
            scale = 1.0
        if g != 0.0:
            v[idx] += (eta * g / scale) * val
            b += eta * g
        t += 1
        if scale < 1e-100:
            v *= scale
            scale = 1.0
    return v * scale, b, t


def pass_terms(weights: np.ndarray, intercept: float, steps: int, starts: list[int], buckets: list[int],
               tfs: list[float], ys: list[float], loss: str, alpha: float = ALPHA, c: float = PA_C):
    """The exact :func:`pass_rows` for rows of a few terms each, which are faster one by one than as arrays.

    Row k has the terms from ``starts[k]`` up to ``starts[k + 1]``.
    """
    v = np.array(weights, dtype=np.float64, copy=True)
    # Without a shrink of all weights a list serves, whose numbers are read and set faster.
    w, b, t, t0 = v.tolist() if loss == "pa" else memoryview(v), float(intercept), int(steps), t0_for(alpha)
    for start, end, y in zip(starts, starts[1:], ys):
        idx, val = buckets[start:end], tfs[start:end]
        p = sum(map(mul, map(w.__getitem__, idx), val)) + b
        if loss == "pa":
            xx = sum(map(mul, val, val))
            step = y * min(c, max(0.0, 1.0 - y * p) / xx) if xx else 0.0
        else:
            eta = 1.0 / (alpha * (t0 + t - 1))
            step = eta * (_log_gradient(y, p) if loss == "log" else (y if y * p <= 1.0 else 0.0))
            np.multiply(v, max(0.0, 1.0 - eta * alpha), v)
            t += 1
        if step:
            for i, x in zip(idx, val):
                w[i] += step * x
            b += step
    return np.array(w), b, t


_RESULT_SCHEMA = T.StructType([
    T.StructField("shard", T.IntegerType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("steps", T.LongType()),
    T.StructField("n", T.LongType()),
])


def _trainer(bc_weights, intercept: float, steps: int, loss: str, alpha: float, lookup=None):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, b, t, n = bc_weights.value, intercept, steps, 0
        for batch in batches:
            ys = np.where(batch.column("label").to_numpy() == 1, 1.0, -1.0)
            values = batch.column("__v")
            if "__b" in batch.schema.names:
                starts = np.concatenate(([0], np.cumsum(pc.list_value_length(values).to_numpy())))
                w, b, t = pass_terms(w, b, t, starts.tolist(), batch.column("__b").flatten().to_numpy().tolist(),
                                     values.flatten().to_numpy().tolist(), ys.tolist(), loss, alpha)
            else:
                rows = lookup(values) if lookup else values.flatten().to_numpy().reshape(-1, len(w))
                w, b, t = pass_rows(w, b, t, repeat(np.arange(len(w))), rows, ys, loss, alpha, exact=True)
            n += batch.num_rows
        if n:
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int32()), *map(pa.array, ([w.tolist()], [float(b)], [int(t)], [n]))],
                ["shard", "weights", "intercept", "steps", "n"])
    return train


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of rows as one numbered row, so that a sorted chunk can be read back in order without sorting its rows."""
    for block, batch in enumerate(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as stream:
            stream.write_batch(batch)
        yield pa.RecordBatch.from_pydict({"block": [block], "rows": [sink.getvalue().to_pybytes()]})


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in batch.column("rows"):
            yield from pa.ipc.open_stream(rows.as_buffer())


def _prepared(rows: DataFrame, order_cols: list[str], features_col: str) -> DataFrame:
    features = F.col(features_col)
    if isinstance(rows.schema[features_col].dataType.elementType, T.StructType):
        values = [features.getField("bucket").alias("__b"), features.getField("tf").alias("__v")]
    else:
        values = [features.alias("__v")]
    return rows.select(*(c for c in order_cols if c != "label"), "label", *values)


def mixed_update(spark: SparkSession, rows: DataFrame, model: LinearModel, loss: str,
                 order_cols: list[str], key_cols: list[str], shards: int = SHARDS, alpha: float = ALPHA,
                 features_col: str = "features", shard_seed: int = 17,
                 lookup: Callable[[pa.Array], np.ndarray] | None = None) -> LinearModel:
    """One pass of a batch with parameter mixing over hash shards; returns the new model.

    Without rows the model stays as it is. ``features_col`` and ``lookup`` are those of
    :func:`sequential_update`; what ``lookup`` makes of the features is not shuffled.
    """
    bc = spark.sparkContext.broadcast(model.weights)
    try:
        shard = F.pmod(F.xxhash64(F.lit(shard_seed), *[F.col(c) for c in key_cols]), F.lit(shards)).cast("int")
        prepared = _prepared(rows.withColumn("__shard", shard), order_cols + ["__shard"], features_col)
        results = (prepared.repartitionById(shards, F.col("__shard")).sortWithinPartitions(*order_cols)
                   .select(*(c for c in ("label", "__b", "__v") if c in prepared.columns))
                   .mapInArrow(_trainer(bc, model.intercept, model.steps, loss, alpha, lookup), _RESULT_SCHEMA)
                   .collect())
    finally:
        bc.unpersist()
    return _average(sorted(results, key=lambda r: r["shard"]), model)


def _average(results, model: LinearModel) -> LinearModel:
    if not results:
        return model
    total = sum(int(r["n"]) for r in results)
    w = np.zeros(model.width)
    b = 0.0
    for r in results:
        share = int(r["n"]) / total
        w += share * np.asarray(r["weights"], dtype=np.float64)
        b += share * float(r["intercept"])
    steps = max(int(r["steps"]) for r in results)
    return LinearModel(w, b, steps)


def sequential_update(spark: SparkSession, rows: DataFrame, model: LinearModel, loss: str,
                      order_cols: list[str], work_dir: str, chunk_rows: int = CHUNK_ROWS,
                      alpha: float = ALPHA, features_col: str = "features",
                      lookup: Callable[[pa.Array], np.ndarray] | None = None) -> LinearModel:
    """The exact single pass over ``rows`` in ``order_cols`` order.

    Rows are written once to ``work_dir``, then range-partitioned into contiguous chunks of
    at most about ``chunk_rows``, which are sorted side by side and written as blocks of rows.
    The chunks are then passed over one after another, each in one task that does nothing
    else. ``features_col`` has hashed terms or dense vectors, or anything that ``lookup``
    turns into dense vectors, a batch at a time, so that these need not be stored.
    """
    prepared = _prepared(rows, order_cols, features_col)
    used = [c for c in ("label", "__b", "__v") if c in prepared.columns]
    # Counting the rows and finding the chunks' bounds would each compute them anew.
    prepared.write.mode("overwrite").parquet(f"{work_dir}/rows")
    stored = spark.read.schema(prepared.schema).parquet(f"{work_dir}/rows")
    n = stored.count()
    if n == 0:
        return model
    chunks = max(1, math.ceil(n / chunk_rows))
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    (stored.repartitionByRange(chunks, *order).sortWithinPartitions(*order).select(*used)
     .mapInArrow(_packed, "block bigint, rows binary").withColumn("chunk", F.spark_partition_id())
     .write.mode("overwrite").partitionBy("chunk").parquet(f"{work_dir}/blocks"))
    blocks = spark.read.schema("block bigint, rows binary, chunk int").parquet(f"{work_dir}/blocks")
    for chunk in sorted(r["chunk"] for r in blocks.select("chunk").distinct().collect()):
        bc = spark.sparkContext.broadcast(model.weights)
        train = _trainer(bc, model.intercept, model.steps, loss, alpha, lookup)
        try:
            r = (blocks.filter(F.col("chunk") == chunk).coalesce(1).sortWithinPartitions("block").select("rows")
                 .mapInArrow(lambda packed: train(_unpacked(packed)), _RESULT_SCHEMA).first())
        finally:
            bc.unpersist()
        model = LinearModel(np.asarray(r["weights"], dtype=np.float64), float(r["intercept"]), int(r["steps"]))
    return model


def weights_frame(model: LinearModel) -> list[tuple]:
    """(bucket, weight) rows for non-zero weights, then (None, intercept)."""
    nz = np.flatnonzero(model.weights)
    return [(int(i), float(model.weights[i])) for i in nz] + [(None, float(model.intercept))]
