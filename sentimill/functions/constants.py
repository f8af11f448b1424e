"""Small constant arrays (model weights) as foldable literal columns.

A bounded model, such as per-bucket log likelihoods over the hashed width, is sent to
the tasks inside the plan as one literal array. Scoring a row is then a map-side
``aggregate`` over its few non-zero buckets, with no join and no shuffle.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_array(values) -> Column:
    """A literal ARRAY<DOUBLE>; Catalyst folds the parse into a constant."""
    clean = [None if (v is None or (isinstance(v, float) and math.isnan(v))) else float(v)
             for v in values]
    return F.from_json(F.lit(json.dumps(clean)), "array<double>")


def sparse_dot(features: Column, weights: Column) -> Column:
    """sum(tf * weights[bucket]) over an ARRAY<STRUCT<bucket, tf>> column."""
    return F.aggregate(features, F.lit(0.0), lambda acc, f: acc + f.getField("tf").cast("double")
                       * F.element_at(weights, f.getField("bucket") + 1))


def sparse_norm2(features: Column) -> Column:
    """sum(tf^2), the squared Euclidean norm of a sparse count vector."""
    return F.aggregate(features, F.lit(0.0), lambda acc, f: acc + (f.getField("tf") * f.getField("tf")).cast("double"))


def dense_array(entries: Column, width: int) -> Column:
    """An ARRAY<DOUBLE> of ``width`` values from (bucket, value) entries; absent buckets hold 0."""
    def fill(found: list) -> list:
        out = [0.0] * width
        for e in found:
            out[e["bucket"]] = e["value"]
        return out
    return F.udf(fill, "array<double>", useArrow=True)(entries)
