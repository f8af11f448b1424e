"""Mini-batch k-means against a plain NumPy statement of its rules."""

import os
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentimill.operators import features, kmeans, prepare
from sentimill.plans import kmeans_jobs, stream_jobs
from sentimill.sources.model_store import ModelStore
from sentimill.sources.tables import read_table

WIDTH = 8000


def dense(row, width=WIDTH):
    x = np.zeros(width)
    for f in row["features"]:
        x[f["bucket"]] += f["tf"]
    return x


def nearest(x, centres):
    """Smallest squared distance to 9 decimals, ties to the lower cluster."""
    return min(sorted(centres), key=lambda k: (round(float(((x - centres[k]) ** 2).sum()), 9), k))


def step(rows, centres, sizes):
    members = {k: [] for k in centres}
    for x in rows:
        members[nearest(x, centres)].append(x)
    for k, xs in members.items():
        if xs:
            centres[k] = (sizes[k] * centres[k] + np.sum(xs, axis=0)) / (sizes[k] + len(xs))
            sizes[k] += len(xs)


def kept_rows(spark, data_dir):
    kept = prepare.kept_tweets(read_table(spark, data_dir, "tweets"))
    return features.featurize(kept, "bigram").orderBy("batch_id").collect()


def saved(spark, data_dir):
    centres, _ = stream_jobs.saved_centres(spark, data_dir)
    return {k: v.copy() for k, v in centres.coords.items()}, dict(centres.sizes)


def test_a_batch_moves_centres_and_ties_go_to_the_lower_cluster(spark):
    point = lambda *buckets: [(b, 1) for b in buckets]
    rows = spark.createDataFrame([(point(0),), (point(0),), (point(1),), (point(2),), (point(),)],
                                 "features array<struct<bucket int, tf bigint>>")
    start = kmeans.Centres({0: np.array([1.0, 0, 0]), 1: np.array([0, 1.0, 0]), 2: np.array([9.0, 9, 9])},
                           {0: 1.0, 1: 0.0, 2: 4.0})
    moved = start.step(*kmeans.batch_sums(rows, start))
    # The third bucket's row and the empty row are as far from cluster 0 as from cluster 1.
    assert moved.sizes == {0: 5.0, 1: 1.0, 2: 4.0}
    assert np.allclose(moved.coords[0], [3 / 5, 0, 1 / 5])
    assert np.allclose(moved.coords[1], [0, 1, 0])
    assert np.allclose(moved.coords[2], [9, 9, 9])


def test_seeding_takes_distinct_points_and_prefers_far_ones(spark):
    rows = spark.range(300).select(
        F.col("id"), F.array(F.struct((F.col("id") == 7).cast("int").alias("bucket"),
                                      F.when(F.col("id") == 7, 1000).otherwise(1).cast("bigint").alias("tf")))
        .alias("features"))
    for seed in range(1, 6):
        chosen = kmeans.seed_centres(rows, 3, "id", seed=seed)
        # Only two different points exist, and the far one is a single row among 300.
        assert len(chosen) == 2 and 7 in {r["id"] for r in chosen}
    assert kmeans.seed_centres(rows.filter("false"), 2, "id") == []


def test_update_query_is_one_step_from_the_saved_centres(spark, tiny):
    centres, sizes = saved(spark, tiny)
    step([dense(r) for r in kept_rows(spark, tiny) if r["is_train"]], centres, sizes)
    got = {k: np.zeros(WIDTH) for k in centres}
    for r in kmeans_jobs.minibatch_kmeans_update(spark, tiny).collect():
        if r["bucket"] is None:
            assert r["value"] == pytest.approx(sizes[r["cluster"]])
        else:
            got[r["cluster"]][r["bucket"]] = r["value"]
    for k in centres:
        assert np.allclose(got[k], centres[k], atol=1e-9)


def test_stream_learns_each_batch_before_assigning_it(spark, tiny):
    centres, sizes = saved(spark, tiny)
    want = {}
    for batch, rows in groupby(kept_rows(spark, tiny), key=lambda r: r["batch_id"]):
        rows = list(rows)
        step([dense(r) for r in rows if r["is_train"]], centres, sizes)
        pairs = [(r["label"], nearest(dense(r), centres)) for r in rows if not r["is_train"]]
        want[batch] = tuple(pairs.count(p) for p in ((1, 1), (0, 1), (1, 0), (0, 0)))
    got = {r["batch_id"]: (r["tp"], r["fp"], r["fn"], r["tn"])
           for r in stream_jobs.kmeans_sentiment_stream(spark, tiny).collect()}
    assert got == want


def test_a_batch_is_read_from_its_own_files(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path / "store"), run_id="files")
    rows = spark.createDataFrame([(b, i, [(i, 1)]) for b in range(3) for i in range(4)],
                                 "batch_id bigint, row_id bigint, features array<struct<bucket int, tf bigint>>")
    with store.features_by_batch(rows) as kept:
        assert kept.schema["batch_id"].dataType == rows.schema["batch_id"].dataType
        second = kept.filter("batch_id = 1")
        assert sorted(r["row_id"] for r in second.collect()) == [0, 1, 2, 3]
        assert {f.rsplit("/", 2)[1] for f in (r[0] for r in second.select(F.input_file_name()).distinct().collect())} == {"batch_id=1"}
        folder = kept.inputFiles()[0].removeprefix("file://").rsplit("/", 2)[0]
        assert os.path.isdir(folder)
    assert not os.path.exists(folder)
