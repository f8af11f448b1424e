"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimill.llm.common import written


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges by one edge from each node to its root, the smallest node."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    pairs = [(x, root(x)) for x in list(parent)]
    pairs = [(x, top) for x, top in pairs if x != top]
    yield pa.record_batch([pa.array([p[k] for p in pairs], pa.int64()) for k in range(2)],
                          names=["a", "b"])


def connected_components(edges: DataFrame, job: str) -> DataFrame:
    """(node, component) for every node of the edges (a, b); component is the smallest node.

    Each partition first joins its edges by union-find. Then every node hangs its larger
    neighbours, and after that its smaller ones, under its smallest neighbour, until nothing
    moves; the number of turns grows with the logarithm of the longest path. Both steps are
    aggregates and joins, so no component has to fit in one task. Edges are written between
    turns.
    """
    def smallest(e: DataFrame) -> DataFrame:
        return e.groupBy("a").agg(F.min("b").alias("low"))

    edges = written(edges.filter("a != b").mapInArrow(_union_find, "a long, b long"), job)
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = (both.join(smallest(both), "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        small = large.join(smallest(large), "a")
        small = (small.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(small.select("a", F.col("low").alias("b"))).distinct())
        edges = written(small, job)
        now = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == before:
            break
        before = now
    tops = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        tops.select(F.col("b").alias("node"), F.col("b").alias("component")))
