"""Mini-batch k-means on hashed term counts.

Centres are dense vectors over the hashed width with a size ``n`` each. A row joins
the centre with the smallest squared Euclidean distance (compared rounded to 9
decimals, ties to the lower cluster). A mini-batch step assigns the batch to the
old centres, then moves each centre to ``(n c + sum x) / (n + m)`` with ``n += m``;
a centre that receives no rows stays. Distances need only the row's non-zero
buckets: ``|x - c|^2 = |c|^2 + sum_j (x_j^2 - 2 x_j c_j)``.

Seeding follows k-means++: the first centre is drawn uniformly and each next one
with probability proportional to the squared distance to the nearest chosen
centre, using an exponential race (smallest ``-ln(u) / weight``) on a hash-derived
uniform ``u``, which is one distributed aggregate per centre.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentimill.functions.constants import double_array, sparse_dot, sparse_norm2

# Sums are made in Python workers; ship this module's code with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DIST_DECIMALS = 9


@dataclass
class Centres:
    coords: dict[int, np.ndarray]
    sizes: dict[int, float]

    @property
    def clusters(self) -> list[int]:
        return sorted(self.coords)

    def distance(self, features: Column, cluster: int) -> Column:
        c = self.coords[cluster]
        return (F.lit(float(np.dot(c, c))) + sparse_norm2(features)
                - 2.0 * sparse_dot(features, double_array(c.tolist())))

    def assign(self, features: Column) -> Column:
        """Nearest cluster; ties go to the lower cluster number."""
        cands = [F.struct(F.round(-self.distance(features, k), DIST_DECIMALS).alias("neg_d"),
                          F.lit(-k).alias("neg_k")) for k in self.clusters]
        best = cands[0] if len(cands) == 1 else F.greatest(*cands)
        return (-best.getField("neg_k")).cast("int")

    def step(self, sums: dict[int, dict[int, float]], counts: dict[int, int]) -> "Centres":
        """Move centres towards the assigned rows' sums."""
        coords, sizes = {}, {}
        for k in self.clusters:
            m = counts.get(k, 0)
            n = self.sizes.get(k, 0.0)
            if m == 0:
                coords[k], sizes[k] = self.coords[k].copy(), n
                continue
            s = np.zeros_like(self.coords[k])
            for bucket, value in sums.get(k, {}).items():
                s[bucket] = value
            coords[k] = (n * self.coords[k] + s) / (n + m)
            sizes[k] = n + m
        return Centres(coords, sizes)

    def state_rows(self) -> list[tuple]:
        """(slot, bucket, value) rows: non-zero coordinates, then the size row."""
        rows = []
        for k in self.clusters:
            nz = np.flatnonzero(self.coords[k])
            rows += [(k, int(i), float(self.coords[k][i])) for i in nz]
            rows.append((k, None, float(self.sizes[k])))
        return rows

    def state_frame(self, version: int) -> pd.DataFrame:
        """The same rows for one version, as a frame."""
        frames = []
        for k in self.clusters:
            nz = np.flatnonzero(self.coords[k])
            frames.append(pd.DataFrame({"version": version, "slot": k, "bucket": [*nz.astype(float), np.nan],
                                        "value": [*self.coords[k][nz], float(self.sizes[k])]}))
        return pd.concat(frames, ignore_index=True)


_SUMS = "cluster int, bucket int, s bigint"


def _sums_of_nearest(centres: Centres):
    """A function from Arrow batches of features to sums by nearest centre and bucket; bucket null counts the rows."""
    clusters, coords = centres.clusters, np.stack([centres.coords[k] for k in centres.clusters])
    norms, width, decimals = [float(np.dot(c, c)) for c in coords], coords.shape[1], DIST_DECIMALS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(coords.shape), np.zeros(len(clusters), dtype=np.int64)
        for batch in batches:
            lists, n = batch.column(0), batch.num_rows
            row, terms = pc.list_parent_indices(lists).to_numpy(), lists.flatten()
            bucket, tf = terms.field("bucket").to_numpy(), terms.field("tf").to_numpy().astype(float)
            own = np.bincount(row, tf * tf, n)
            distances = [norm + own - 2.0 * np.bincount(row, tf * c[bucket], n) for norm, c in zip(norms, coords)]
            # The first of equal distances is that of the lower cluster.
            nearest = np.argmin(np.round(distances, decimals), axis=0)
            counts += np.bincount(nearest, minlength=len(clusters))
            sums += np.bincount(nearest[row] * width + bucket, tf, sums.size).reshape(sums.shape)
        k, j = np.nonzero(sums)
        which, names = np.flatnonzero(counts), np.array(clusters)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([names[k], names[which]]), pa.int32()),
            pa.array([*j.tolist(), *[None] * len(which)], pa.int32()),
            pa.array(np.concatenate([sums[k, j].astype(np.int64), counts[which]]), pa.int64())], ["cluster", "bucket", "s"])
    return run


def batch_sums(rows: DataFrame, centres: Centres, features_col: str = "features"):
    """Assign rows to ``centres`` and return per-cluster bucket sums and row counts.

    The centres travel with the function that the tasks run, so the plan stays small. The result is
    bounded by clusters x width, so it is collected.
    """
    totals = (rows.select(features_col).mapInArrow(_sums_of_nearest(centres), _SUMS)
              .groupBy("cluster", "bucket").agg(F.sum("s").alias("s")).collect())
    sums: dict[int, dict[int, float]] = {}
    counts: dict[int, int] = {}
    for r in totals:
        if r["bucket"] is None:
            counts[int(r["cluster"])] = int(r["s"])
        else:
            sums.setdefault(int(r["cluster"]), {})[int(r["bucket"])] = float(r["s"])
    return sums, counts


def uniform_of(key: Column, seed: int) -> Column:
    """A uniform number in (0, 1] from a hash of the key."""
    h = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)).cast("double")
    return (h + 1.0) / float(1 << 52)


def seed_centres(rows: DataFrame, k: int, key_col: str, features_col: str = "features",
                 seed: int = 1) -> list:
    """Pick ``k`` rows by k-means++ seeding; returns the chosen rows (key and features)."""
    chosen = []
    u = uniform_of(F.col(key_col), seed)
    first = rows.select(key_col, features_col).withColumn("__race", -F.log(u)).orderBy("__race").limit(1).collect()
    if not first:
        return chosen
    chosen.append(first[0])
    width_bound = 1 + max([f["bucket"] for r in chosen for f in r[features_col]] + [0])
    for i in range(1, k):
        dists = []
        for r in chosen:
            c = {f["bucket"]: float(f["tf"]) for f in r[features_col]}
            width = max(width_bound, 1 + max(c.keys(), default=0))
            dense = [0.0] * width
            for b, v in c.items():
                dense[b] = v
            cnorm = sum(v * v for v in c.values())
            safe = F.filter(F.col(features_col), lambda f: f.getField("bucket") < width)
            cross = sparse_dot(safe, double_array(dense))
            dists.append(F.lit(cnorm) + sparse_norm2(F.col(features_col)) - 2.0 * cross)
        d2 = dists[0] if len(dists) == 1 else F.least(*dists)
        u_i = uniform_of(F.col(key_col), seed + i)
        nxt = (rows.select(key_col, features_col).withColumn("__d2", d2).filter(F.col("__d2") > 0)
               .withColumn("__race", -F.log(u_i) / F.col("__d2")).orderBy("__race").limit(1).collect())
        if not nxt:
            break
        chosen.append(nxt[0])
    return chosen
