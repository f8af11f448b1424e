"""Removal of repeated passages by bucket-pointer refinement of text suffixes.

Suffixes start in buckets of their first bytes. Those that share a bucket are sorted by the bucket
identifiers of later offsets, which splits the bucket; the new buckets are refined in the same way, from
50 bytes to 200, and whoever is left alone drops out. In the end the bytes themselves are compared.

Only few suffixes take part. Of the 50-byte buckets in each 200-byte window, the one with the least
identifier is the window's anchor, wherever the window stands. An anchor that occurs once closes all its
windows. Where all windows of an anchor are the same in several places, they are repeated as a whole.
Only for anchors that occur with different surroundings are the windows themselves refined: the text
around each is sent once to the task that holds the anchor. An anchor with more than ``GROUP`` different
surroundings would fill a task, so its windows are dealt over all tasks by two hashes of their 200 bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimill.llm.common import Steps, mix, slices, whole_text

LENGTH, FIRST, ANCHOR = 200, 25, 50
REACH = LENGTH - ANCHOR + 1
#: Suffixes handled at once; longer texts go through in overlapping pieces.
PIECE = (1 << 20) - LENGTH
#: Surroundings of one anchor that one task compares.
GROUP = 8_192
#: Bytes of text whose windows are refined together.
REFINED = 2 << 20
ANCHOR_SCHEMA = "anchor long, around long, doc long, first int, last int"
STRETCH_SCHEMA = "anchor long, check long, doc long, first int, alone boolean, stretch binary"


def refine(buckets: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Bucket identifiers of joined strings from those of their two parts."""
    out = buckets[:len(later)] * np.uint64(0x9E3779B97F4A7C15)
    out += later
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(29)
    return out


def bucket_ids(data: np.ndarray, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Bucket identifiers of every 50-byte and every 200-byte string of the data."""
    one = mix(np.arange(seed, seed + 256, dtype=np.uint64))[data]
    two = refine(one, one[1:])
    four = refine(two, two[2:])
    eight = refine(four, four[4:])
    short = refine(refine(refine(eight, eight[8:]), eight[16:]), one[24:])
    middle = refine(short, short[FIRST:])
    long = refine(middle, middle[ANCHOR:])
    return middle, refine(long, long[2 * ANCHOR:])


def _anchors_of(data: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor, surroundings, first and last window start for each run of windows of one anchor."""
    for start in range(0, max(0, len(data) - LENGTH + 1), PIECE):
        middle, full = bucket_ids(data[start:start + PIECE + LENGTH - 1])
        place = np.uint64((1 << 20) - 1)
        low = (middle & ~place) | np.arange(len(middle), dtype=np.uint64)
        size = 1
        while 2 * size <= REACH:
            low = np.minimum(low[:-size], low[size:])
            size *= 2
        low = np.minimum(low[:len(full)], low[REACH - size:REACH - size + len(full)])
        at = (low & place).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(np.diff(at)) + 1))
        last = np.concatenate((first[1:], [len(at)])) - 1
        shape = ((at[first] - first) * LENGTH + last - first).astype(np.uint64)
        yield middle[at[first]], refine(refine(full[first], full[last]), shape), first + start, last + start


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, limit=2 << 20):
        rows = []
        for doc, text in zip(part.column("doc").to_pylist(), part.column("text")):
            for anchor, around, first, last in _anchors_of(np.frombuffer(text.as_buffer(), np.uint8)):
                rows.append((anchor, around, np.full(len(first), doc), first, last))
        if rows:
            anchor, around, doc, first, last = map(np.concatenate, zip(*rows))
            yield pa.record_batch(
                [pa.array(anchor.view(np.int64)), pa.array(around.view(np.int64)), pa.array(doc, pa.int64()),
                 pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                names=["anchor", "around", "doc", "first", "last"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around each asked anchor, or, for anchors in too many places, its windows' hashes."""
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary())
    names = ["anchor", "check", "doc", "first", "alone", "stretch"]
    for part in slices(batches, limit=2 << 20):
        rows = []
        for doc, text, asked in zip(part.column("doc").to_pylist(), part.column("text"), part.column("asked").to_pylist()):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            for ask in asked:
                first, stretch = ask["first"], data[ask["first"]:ask["last"] + LENGTH]
                if not ask["crowded"]:
                    rows.append((ask["anchor"], 0, doc, first, ask["alone"], stretch.tobytes()))
                    continue
                for k, (one, two) in enumerate(zip(*(bucket_ids(stretch, seed)[1].view(np.int64).tolist() for seed in (1, 1_001)))):
                    rows.append((one, two, doc, first + k, ask["alone"], None))
        if rows:
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=names)


def repeated_windows(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Those of the starts whose 200 bytes also begin at another one of them."""
    ids = bucket_ids(data)[0]
    bucket = np.zeros(len(starts), np.int64)
    for offset in range(0, LENGTH, ANCHOR):
        later = ids[starts + offset]
        order = np.lexsort((later, bucket))
        starts, bucket, later = starts[order], bucket[order], later[order]
        bucket = np.cumsum(np.concatenate(([0], (bucket[1:] != bucket[:-1]) | (later[1:] != later[:-1]))))[:len(starts)]
        shared = np.bincount(bucket)[bucket] > 1 if len(bucket) else np.zeros(0, bool)
        starts, bucket = starts[shared], bucket[shared]
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    found = []
    while len(starts):
        # Identifiers are hashes: compare every member's bytes with those of its bucket's first.
        head = np.searchsorted(bucket, bucket)
        same = np.concatenate([(strings[starts[k:k + 8_192]] == strings[starts[head[k:k + 8_192]]]).all(axis=1)
                               for k in range(0, len(starts), 8_192)])
        found.append(starts[same & (np.bincount(head, same)[head] > 1)])
        starts, bucket = starts[~same], bucket[~same]
    return np.concatenate(found) if found else starts


def _refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows in stretches sorted by anchor, a few whole anchors at a time."""
    held: list[tuple] = []
    size = 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "doc", "first", "alone", "stretch"))):
            if size > REFINED and row[0] != held[-1][0]:
                yield _runs(held)
                held, size = [], 0
            held.append(row)
            size += len(row[4])
    if held:
        yield _runs(held)


def _runs(rows: list[tuple]) -> pa.RecordBatch:
    data = np.frombuffer(b"".join(r[4] for r in rows), np.uint8)
    sizes = np.array([len(r[4]) for r in rows])
    begin, windows = np.cumsum(sizes) - sizes, sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(rows)), windows)
    starts = np.arange(len(owner)) + np.repeat(begin - np.cumsum(windows) + windows, windows)
    found = np.sort(repeated_windows(data, starts))
    own = np.searchsorted(begin, found, side="right") - 1
    alone = np.array([r[3] for r in rows])[own]
    found, own = found[alone], own[alone]
    new = np.concatenate(([True], (np.diff(found) != 1) | (np.diff(own) != 0)))[:len(found)]
    first, end = np.flatnonzero(new), np.flatnonzero(np.concatenate((new[1:], [True]))[:len(found)])
    shift = np.array([r[2] for r in rows]) - begin
    return pa.record_batch([pa.array(np.array([r[1] for r in rows])[own[first]], pa.int64()),
                            pa.array((found[first] + shift[own[first]]).astype(np.int32)),
                            pa.array((found[end] + shift[own[first]]).astype(np.int32))], names=["doc", "first", "last"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the bytes that repeated windows cover."""
    for part in slices(batches):
        out = []
        for doc_id, text, found in zip(part.column("doc_id").to_pylist(), part.column("text"),
                                       part.column("found").to_pylist()):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            edge = np.zeros(len(data) + 1, np.int32)
            for x in found or ():
                edge[x["first"]] += 1
                edge[x["last"] + LENGTH] -= 1
            gone = np.cumsum(edge[:-1]) > 0
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(len(gone) > 0 and gone[0])
            left = data[~gone].tobytes()
            out.append((doc_id, len(data), len(data) - len(left), spans, hashlib.sha256(left).hexdigest(), left))
        kinds = (*[pa.int64()] * 4, pa.string(), pa.binary())
        yield pa.record_batch([pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds)],
                              names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte of a 200-byte string that also starts elsewhere in the corpus.

    Columns: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes), kept_sha256 and kept
    (the bytes left; a cut can fall inside a character). Repeats may overlap and lie in one
    document; none crosses documents. Null and empty texts have nothing to remove. Repeated
    rows repeat each other, so both lose what is 200 bytes or longer. An empty table gives an
    empty result.
    """
    steps = Steps(docs.sparkSession, "suffix-dedup")
    texts = docs.select("doc_id", whole_text().alias("text")).withColumn(
        "doc", F.xxhash64("doc_id", "text")).withColumn("text", F.col("text").cast("binary"))
    every = steps.write(texts.select("doc", "text").mapInArrow(_anchors, ANCHOR_SCHEMA), "every-anchor")
    often = every.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    anchors = steps.write(every.join(often, "anchor"), "anchors")
    steps.drop("every-anchor")
    kinds = steps.write(anchors.groupBy("anchor", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "first", "last")).alias("one")), "kinds")
    whole = steps.write(anchors.join(kinds.filter("n > 1").select("anchor", "around"), ["anchor", "around"])
                        .select("doc", "first", "last"), "whole")
    steps.drop("anchors")

    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    ask = F.struct("one.first", "one.last", "anchor", (F.col("n") == 1).alias("alone"), (F.col("kinds") > GROUP).alias("crowded"))
    asked = kinds.join(mixed, "anchor").groupBy("one.doc").agg(F.collect_list(ask).alias("asked"))
    around = steps.write(texts.select("doc", "text").join(asked, "doc").mapInArrow(_stretches, STRETCH_SCHEMA), "stretches")
    steps.drop("kinds")
    refined = (around.filter("stretch IS NOT NULL").repartition("anchor").sortWithinPartitions("anchor")
               .mapInArrow(_refine, "doc long, first int, last int"))
    windows = around.filter("stretch IS NULL").select("anchor", "check", "doc", "first", "alone")
    shared = windows.groupBy("anchor", "check").agg(F.count("*").alias("n")).filter("n > 1").select("anchor", "check")
    single = windows.filter("alone").join(shared, ["anchor", "check"]).select("doc", "first", F.col("first").alias("last"))

    found = steps.write(whole.union(refined).union(single).groupBy("doc").agg(
        F.collect_list(F.struct("first", "last")).alias("found")), "found")
    steps.drop("whole", "stretches")
    return texts.join(found, "doc", "left").select("doc_id", "text", "found").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
