"""Exact duplicates through an index of live digests in cuckoo filters.

Every document is reduced to the SHA-256 of its text without white space. The digests are
dealt over shards; each shard keeps a cuckoo filter of short fingerprints whose slots point
into the stored keys, so a lookup touches two small buckets and only a fingerprint hit is
compared with a stored digest. Keys can be taken out again, and a filter that overflows is
rebuilt at twice the size from the stored keys.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentimill.llm.common import whole_text, written

SLOTS = 4
MAX_MOVES = 200
#: A digest's documents are pre-aggregated into so many rows at most before they meet.
SALTS = 32
LIVE_SCHEMA = "text_sha256 string, keep_id long, keep_points long, group_size long"


class CuckooIndex:
    """Cuckoo filter over stored keys: ``find``, ``insert`` and ``delete`` by 32-byte digest.

    A key's fingerprint lies in one of two buckets of four slots. ``keys`` and ``values``
    hold what the slots point to; freed places are used again.
    """

    def __init__(self, buckets: int = 256):
        self.keys: list[bytes | None] = []
        self.values: list[object] = []
        self.free: list[int] = []
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.table: list[list[tuple[int, int]]] = [[] for _ in range(buckets)]
        self.random = random.Random(buckets)

    def _places(self, key: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(key[:2], "little")
        first = int.from_bytes(key[2:10], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ ((mark * 0x5BD1E995 + 1) & self.mask)

    def find(self, key: bytes) -> int | None:
        """Number of the stored key, after a fingerprint hit was compared with it."""
        mark, first, second = self._places(key)
        for bucket in (first, second):
            for seen, at in self.table[bucket]:
                if seen == mark and self.keys[at] == key:
                    return at
        return None

    def insert(self, key: bytes, value: object) -> int:
        """Store a key that ``find`` does not know."""
        if self.free:
            at = self.free.pop()
            self.keys[at], self.values[at] = key, value
        else:
            at = len(self.keys)
            self.keys.append(key)
            self.values.append(value)
        if not self._place(key, at):
            self._grow()
        return at

    def _place(self, key: bytes, at: int) -> bool:
        mark, first, second = self._places(key)
        bucket = first if len(self.table[first]) < SLOTS else second
        for _ in range(MAX_MOVES):
            slots = self.table[bucket]
            if len(slots) < SLOTS:
                slots.append((mark, at))
                return True
            k = self.random.randrange(SLOTS)
            (mark, at), slots[k] = slots[k], (mark, at)
            bucket = self._other(bucket, mark)
        return False

    def _grow(self) -> None:
        buckets = 2 * len(self.table)
        while True:
            self._clear(buckets)
            if all(self._place(key, at) for at, key in enumerate(self.keys) if key is not None):
                return
            buckets *= 2

    def delete(self, key: bytes) -> bool:
        """Take a key out; false if it is not stored."""
        at = self.find(key)
        if at is None:
            return False
        mark, first, second = self._places(key)
        for bucket in (first, second):
            if (mark, at) in self.table[bucket]:
                self.table[bucket].remove((mark, at))
                break
        self.keys[at] = self.values[at] = None
        self.free.append(at)
        return True


def _index_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index = CuckooIndex()
    for batch in batches:
        for digest, keep, points, size, drop in zip(*(c.to_pylist() for c in batch.columns)):
            key = bytes.fromhex(digest)
            if drop:
                index.delete(key)
                continue
            at = index.find(key)
            if at is None:
                index.insert(key, (keep, points, size))
                continue
            kept, most, so_far = index.values[at]
            if (points, keep is not None, ~(keep or 0)) > (most, kept is not None, ~(kept or 0)):
                kept, most = keep, points
            index.values[at] = (kept, most, so_far + size)
    live = [at for at, key in enumerate(index.keys) if key is not None]
    for start in range(0, len(live), 50_000):
        part = live[start:start + 50_000]
        rows = [index.values[at] for at in part]
        yield pa.record_batch([pa.array([index.keys[at].hex() for at in part]),
                               *(pa.array([r[k] for r in rows], pa.int64()) for k in range(3))],
                              names=["text_sha256", "keep_id", "keep_points", "group_size"])


def normalised_sha256(column: str = "text") -> Column:
    """SHA-256 (lower-case hex) of the text without its ASCII white space; null is empty."""
    return F.sha2(F.regexp_replace(whole_text(column), r"[\x20\x09-\x0D]+", "").cast("binary"), 256)


def document_digests(docs: DataFrame) -> DataFrame:
    """doc_id, text_sha256 and the text's length in code points, one row per row of ``docs``."""
    return docs.select("doc_id", normalised_sha256().alias("text_sha256"),
                       F.length(whole_text()).cast("long").alias("points"))


def live_digests(digests: DataFrame, live: DataFrame | None = None,
                 dropped: DataFrame | None = None) -> DataFrame:
    """The index after ``digests`` came in: one row per live digest.

    ``live`` is the result of an earlier call; ``dropped`` (text_sha256) names content to
    take out of it before the new documents are added, so that it counts as new if it comes
    again. The keeper is the longest text, then the smallest doc_id; a null doc_id comes
    after all others. A digest's documents are pre-aggregated first, so a text that a third
    of the corpus repeats reaches its shard as ``SALTS`` rows.
    """
    best = F.max(F.struct("points", F.bitwise_not("doc_id").alias("order")))
    rows = (digests.groupBy("text_sha256", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"))
            .agg(best.alias("best"), F.count("*").alias("group_size"))
            .select("text_sha256", F.bitwise_not("best.order").alias("keep_id"),
                    F.col("best.points").alias("keep_points"), "group_size",
                    F.lit(False).alias("drop"), F.lit(2).alias("turn")))
    if live is not None:
        rows = rows.unionByName(live.select(
            "text_sha256", "keep_id", "keep_points", "group_size",
            F.lit(False).alias("drop"), F.lit(0).alias("turn")))
    if dropped is not None:
        none = F.lit(None).cast("long")
        rows = rows.unionByName(dropped.select(
            "text_sha256", none.alias("keep_id"), none.alias("keep_points"),
            none.alias("group_size"), F.lit(True).alias("drop"), F.lit(1).alias("turn")))
    return (rows.repartition("text_sha256").sortWithinPartitions("turn").drop("turn")
            .mapInArrow(_index_shard, LIVE_SCHEMA))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal without white space; all rows come back.

    Columns: doc_id, keep_id (the row that stays: longest text, then smallest doc_id),
    group_size, kept, text_sha256. Null and empty texts are equal to each other and to texts
    of white space. Repeated rows count one by one in group_size and share their verdict. A
    row without a doc_id is kept only where its whole group has none. An empty table gives an
    empty result; further columns are ignored.
    """
    digests = written(document_digests(docs), "exact-dedup")
    live = live_digests(digests).drop("keep_points")
    return digests.join(live, "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, columns unchanged.

    Null, empty and blank texts count as one text. Of rows that repeat doc_id and text one stays.
    A row without a doc_id is judged like any other. An empty table gives an empty result.
    """
    keep = written(exact_duplicates(docs).filter("kept")
                   .groupBy("doc_id", "text_sha256").agg(F.count("*").alias("rows")), "exact-dedup")
    rows = docs.select(F.struct("*").alias("doc"), normalised_sha256().alias("digest"))
    found = rows.join(keep, F.col("doc.doc_id").eqNullSafe(keep.doc_id)
                      & (F.col("digest") == keep.text_sha256))
    once = found.filter("rows = 1").select("doc.*")
    if keep.filter("rows > 1").isEmpty():
        return once
    again = found.filter("rows > 1").dropDuplicates(["doc_id", "text_sha256"])
    return once.unionByName(again.select("doc.*"))
