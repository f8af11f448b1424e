"""Near duplicates by SuperMinHash signatures, banding, verification and union-find.

SuperMinHash gives every element a random permutation of the signature's positions: the
element offers position p its rank there plus a random fraction. As ranks rise in step for
all elements, a signature is complete once each position holds a value below the current
rank, which for a text of ordinary length is after a few of the 200 ranks. The estimate has a
lower variance than that of independent minima.

Candidates come from equal bands. The hub of a bucket is the member that meets most others
over all its buckets, such as the original among its edited copies. Each document is first
compared with its most frequent hub, which joins a group of thousands of copies with one
comparison each. Only members that this leaves outside their hub's component are then
compared with the rest of the bucket. Every link
is confirmed on both documents' full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentimill.llm.common import hashed_shingles, hashed_words, mix, slices, whole_text, written
from sentimill.llm.components import connected_components

SHINGLE = 5
PERCENT = 75
#: 40 bands of 5: two sets at the threshold share no band with probability 2e-5.
BANDS, ROWS = 40, 5
POSITIONS = BANDS * ROWS
#: Positions whose last four bits form the sketch, and how many must agree. At a similarity
#: of 0.75, 98 agree on average with a standard deviation below 5.
SKETCH, AGREE = 128, 72
#: Bits of the parity sketch. A bit tells whether an odd number of shingles fall on it, so two
#: sketches differ in no more bits than the sets do in shingles.
PARITY = 1024
ELEMENTS = 100_000
SHAPE_SCHEMA = ("doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, "
                "sketch array<long>, parity array<long>")


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Distinct 5-word shingles as sorted hashes; fewer words count as one shingle."""
    if not len(words):
        return words
    if len(words) < SHINGLE:
        return hashed_shingles(words, len(words)) ^ np.uint64(len(words))
    return np.unique(hashed_shingles(words, SHINGLE))


def superminhash(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``POSITIONS`` values for each set; an empty set keeps the largest value."""
    out = np.full((len(sets), POSITIONS), np.iinfo(np.uint64).max, np.uint64)
    start = 0
    while start < len(sets):
        stop, size = start, 0
        while stop < len(sets) and (stop == start or size + len(sets[stop]) <= ELEMENTS):
            size += len(sets[stop])
            stop += 1
        _fill(out[start:stop], sets[start:stop])
        start = stop
    return out


def _fill(out: np.ndarray, sets: list[np.ndarray]) -> None:
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element = np.concatenate(sets)
    ranks = np.tile(np.arange(POSITIONS, dtype=np.uint8), (len(element), 1))
    flat = out.reshape(-1)
    for rank in range(POSITIONS):
        if not len(element):
            return
        drawn = mix(element + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64))
        pick = rank + (drawn & np.uint64(0xFFFFF)).astype(np.int64) % (POSITIONS - rank)
        at = np.arange(len(element))
        position = ranks[at, pick]
        ranks[at, pick] = ranks[:, rank]
        np.minimum.at(flat, owner * POSITIONS + position,
                      (np.uint64(rank) << np.uint64(48)) | (drawn >> np.uint64(20)))
        open_sets = out.max(axis=1) >= (np.uint64(rank + 1) << np.uint64(48))
        going = open_sets[owner]
        if not going.all():
            owner, element, ranks = owner[going], element[going], ranks[going]


def _lists(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(0, rows * width + 1, width, dtype=np.int32),
                                    pa.array(np.ascontiguousarray(values).reshape(-1).view(np.int64)))


def parity_sketch(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``PARITY`` bits for each set, packed into 64-bit words."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    spot = (np.concatenate(sets) & np.uint64(PARITY - 1)).astype(np.int64)
    odd = np.bincount(owner * PARITY + spot, minlength=len(sets) * PARITY) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64).reshape(len(sets), PARITY // 64)


def _document_sets(texts: pa.Array) -> list[np.ndarray]:
    words, starts = hashed_words(texts)
    return [shingle_set(words[a:b]) for a, b in zip(starts[:-1], starts[1:])]


def _shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        sets = _document_sets(part.column("text"))
        minima = superminhash(sets)
        bands = np.zeros((len(sets), BANDS), np.uint64)
        for k in range(ROWS):
            bands = mix(bands + minima[:, k::ROWS] + np.uint64(k + 1))
        bands += np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        bits = (minima[:, :SKETCH] & np.uint64(15)).reshape(len(sets), SKETCH // 16, 16)
        sketch = (bits << (np.arange(16, dtype=np.uint64) * np.uint64(4))).sum(axis=2, dtype=np.uint64)
        sums = np.array([[mix(s).sum(dtype=np.uint64), mix(s ^ np.uint64(0x5555)).sum(dtype=np.uint64)]
                         for s in sets], np.uint64).reshape(len(sets), 2).view(np.int64)
        yield pa.record_batch(
            [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array(sums[:, 0]), pa.array(sums[:, 1]), _lists(bands), _lists(sketch),
             _lists(parity_sketch(sets))],
            names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch", "parity"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        sets = _document_sets(part.column("text"))
        ends = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
        items = pa.array(np.concatenate(sets).view(np.int64)) if sets else pa.array([], pa.int64())
        yield pa.record_batch([part.column("doc_id"), pa.ListArray.from_arrays(ends, items)],
                              names=["node", "items"])


def _alike(a: str, b: str) -> Column:
    """Whether the similarity is possible by the parity sketches and likely by the signatures.

    Sets of similarity 0.75 differ in a seventh of their summed sizes at most.
    """
    low = F.lit(0x1111111111111111)
    agree = differ = F.lit(0)
    for k in range(SKETCH // 16):
        x = F.col(f"{a}.sketch")[k].bitwiseXOR(F.col(f"{b}.sketch")[k])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        agree = agree + (16 - F.bit_count(x.bitwiseAND(low)))
    for k in range(PARITY // 64):
        differ = differ + F.bit_count(F.col(f"{a}.parity")[k].bitwiseXOR(F.col(f"{b}.parity")[k]))
    sizes = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    return ((100 + PERCENT) * differ <= (100 - PERCENT) * sizes) & (agree >= AGREE)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("items").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("items").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - shared
    return (pairs.join(left, "a").join(right, "b").filter(100 * shared >= PERCENT * union)
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Component of each document under links of similarity 0.75 on distinct 5-word shingles.

    Columns: doc_id, n_shingles, component_id (smallest doc_id reachable), kept. A text with
    fewer than five words is one shingle; one without words, or null, is linked with nothing
    and stays. Rows that share a doc_id count as one document with several texts. A row
    without a doc_id is linked with nothing, has a null component_id and stays. An empty
    table gives an empty result; further columns are ignored.
    """
    shapes = written(docs.select("doc_id", whole_text().alias("text"))
                     .mapInArrow(_shapes, SHAPE_SCHEMA), "near-dedup")
    linked = shapes.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = written(linked.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node")),
                      "near-dedup")
    copies = linked.join(classes, ["set_a", "set_b"]).select(F.col("doc_id").alias("a"), F.col("node").alias("b"))

    first = linked.join(classes.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
    members = first.select(F.explode("bands").alias("band"), F.col("doc_id").alias("node"))
    shared = members.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    members = written(members.join(shared, "band"), "near-dedup")
    central = members.groupBy("node").agg(F.sum("size").alias("met"))
    tops = (members.join(central, "node").groupBy("band")
            .agg(F.max(F.struct("met", F.bitwise_not("node").alias("order"))).alias("top"))
            .select("band", F.bitwise_not("top.order").alias("top")))
    members = written(members.select("band", "node").join(tops, "band"), "near-dedup")
    shape = first.select(F.col("doc_id").alias("node"), F.struct("n_shingles", "sketch", "parity").alias("shape"))

    nodes = members.select(F.col("node").alias("doc_id")).distinct()
    sets = written(docs.select("doc_id", whole_text().alias("text")).join(nodes, "doc_id", "left_semi")
                   .mapInArrow(_sets, "node long, items array<long>"), "near-dedup")

    stars = (members.filter("node != top").groupBy("node", "top").agg(F.count("*").alias("bands"))
             .groupBy("node").agg(F.max(F.struct("bands", "top")).alias("best"))
             .select(F.col("node").alias("a"), F.col("best.top").alias("b")))
    links = written(_confirmed(stars, sets), "near-dedup")

    grouped = connected_components(links, "near-dedup")
    placed = (members.join(grouped, "node", "left")
              .withColumn("component", F.coalesce("component", "node"))
              .join(shape, "node"))
    tops = grouped.select(F.col("node").alias("top"), F.col("component").alias("top_component"))
    placed = placed.join(tops, "top", "left").withColumn(
        "top_component", F.coalesce("top_component", "top"))
    outside = placed.filter("component != top_component")
    rest = outside.alias("x").join(placed.alias("y"), F.expr("x.band = y.band AND x.component != y.component")
                                   & _alike("x.shape", "y.shape"))
    pairs = written(rest.select(F.greatest("x.node", "y.node").alias("a"),
                                F.least("x.node", "y.node").alias("b")).distinct(), "near-dedup")
    edges = copies.union(links).union(_confirmed(pairs, sets))
    components = connected_components(edges, "near-dedup")
    return (shapes.join(components, shapes.doc_id == components.node, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the first document of each component, columns unchanged.

    Null and empty texts and rows without a doc_id stay. Rows that share a doc_id stay or go together. An
    empty table gives an empty result.
    """
    dropped = near_duplicates(docs).filter("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
