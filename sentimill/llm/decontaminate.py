"""Benchmark passages in documents, by SimHash over windows of each item's size.

A window can only match an item if nearly all of its shingles occur in the benchmark, which a
running sum decides exactly. The windows left get a 64-bit SimHash and are looked up among the
items of their size in eight blocks of eight bits: two fingerprints within 23 bits agree in
one block up to two bits, so no such pair is missed. The similarity of the shingles, weighted
by how often they occur, then decides. A document shorter than an item is one window as a
whole, as long as it has enough shingles to be that similar.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimill.llm.common import (drop_by_text, hashed_shingles, hashed_words, mix, slices, whole_text,
                                   written)

SHINGLE = 5
PERCENT = 75
RADIUS = 23
BLOCKS = 8
NEAR = RADIUS // BLOCKS
#: Items that are held in memory at a time; a larger benchmark is searched in several turns.
ITEMS = 50_000
#: Shingles that a window and an item must share at least, as a part of both sizes' sum.
SHARED = PERCENT / (100 + PERCENT)
FILTER = 1 << 22
LEAK_SCHEMA = "doc_id long, item_id long, first_word long, n_words long, similarity double"


def simhash(shingles: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of windows, one row of shingle hashes each, as eight bytes."""
    bits = np.unpackbits(mix(shingles).view(np.uint8).reshape(*shingles.shape, 8), axis=-1)
    return np.packbits(2 * bits.sum(axis=1, dtype=np.int64) > shingles.shape[1], axis=-1)


class _SameSize:
    """Items of one size with their fingerprints, findable by blocks."""

    def __init__(self, ids: list[int], shingles: np.ndarray):
        self.ids, self.bags = ids, [Counter(row.tolist()) for row in shingles]
        self.prints = simhash(shingles)
        flips = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))
        self.near = flips <= NEAR

    def candidates(self, prints: np.ndarray) -> np.ndarray:
        """(window, item) pairs of fingerprints within the radius."""
        found = np.zeros((len(prints), len(self.ids)), bool)
        for k in range(BLOCKS):
            values, where = np.unique(prints[:, k], return_inverse=True)
            found |= self.near[values][:, self.prints[:, k]][where]
        pairs = np.argwhere(found)
        apart = np.bitwise_count(prints[pairs[:, 0]] ^ self.prints[pairs[:, 1]]).sum(axis=1)
        return pairs[apart <= RADIUS]


def _similarity(a: Counter, b: Counter) -> float:
    shared = sum((a & b).values())
    return shared / (a.total() + b.total() - shared)


def _searcher(items: list[tuple[int, str]]) -> Callable[[pa.Array], Iterator[tuple]]:
    """A function from texts to their leaks, each after the number of its text."""
    words, starts = hashed_words(pc.utf8_lower(pa.array([t for _, t in items], pa.string())))
    by_size: dict[int, list] = defaultdict(list)
    for (item_id, _), a, b in zip(items, starts[:-1], starts[1:]):
        if b - a >= SHINGLE:
            by_size[b - a].append((item_id, hashed_shingles(words[a:b], SHINGLE)))
    sizes = {n: _SameSize([i for i, _ in rows], np.stack([s for _, s in rows]))
             for n, rows in sorted(by_size.items())}
    known = np.unique(np.concatenate([s for rows in by_size.values() for _, s in rows])) \
        if by_size else np.empty(0, np.uint64)
    likely = np.zeros(FILTER, bool)
    likely[(known & np.uint64(FILTER - 1)).astype(np.int64)] = True

    def search(texts: pa.Array) -> Iterator[tuple]:
        words, starts = hashed_words(pc.utf8_lower(texts))
        shingles = hashed_shingles(words, SHINGLE)
        hit = likely[(shingles & np.uint64(FILTER - 1)).astype(np.int64)]
        hit[hit] = np.isin(shingles[hit], known)
        count = np.concatenate(([0], np.cumsum(hit)))
        for row, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
            last = max(a, b - SHINGLE + 1)
            if count[min(last, len(hit))] > count[min(a, len(hit))]:
                yield from ((row, *leak) for leak in _leaks(shingles[a:last], count[a:last + 1], sizes))
    return search


def _search(items: list[tuple[int, str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _searcher(items)
        for part in slices(batches):
            ids = part.column("doc_id")
            out = [(ids[row].as_py(), *leak) for row, *leak in search(part.column("text"))]
            kinds = (*[pa.int64()] * 4, pa.float64())
            yield pa.record_batch([pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds)],
                                  names=["doc_id", "item_id", "first_word", "n_words", "similarity"])
    return run


def _leaks(shingles: np.ndarray, count: np.ndarray, sizes: dict[int, _SameSize]) -> Iterator[tuple]:
    """For each item found in one document: its id, first word, number of words, similarity."""
    for n_words, items in sizes.items():
        width = n_words - SHINGLE + 1
        size = min(width, len(shingles))
        if 100 * size < PERCENT * width:
            break
        full = np.flatnonzero(count[size:] - count[:-size] >= SHARED * (size + width) - 1e-9)
        best: dict[int, tuple] = {}
        for few in np.array_split(full, len(full) * size // 1_000_000 + 1):
            if not len(few):
                continue
            windows = np.lib.stride_tricks.sliding_window_view(shingles, size)[few]
            for window, item in items.candidates(simhash(windows)).tolist():
                alike = _similarity(Counter(windows[window].tolist()), items.bags[item])
                if 100 * alike >= PERCENT - 1e-9 and alike > best.get(item, (0, 0))[0]:
                    best[item] = (alike, int(few[window]))
        yield from ((items.ids[k], at, size + SHINGLE - 1, alike) for k, (alike, at) in best.items())


def _turns(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items, as many at a time as are held in memory; one empty turn if none."""
    items = benchmark.filter("text IS NOT NULL").select("item_id", "text")
    turns = max(1, -(-items.count() // ITEMS))
    for turn in range(turns):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn).collect()
        yield [(r.item_id, r.text) for r in own]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each benchmark item (item_id, text) found in a document.

    Columns: doc_id, item_id, first_word and n_words of the best window, and similarity (0.75
    or more on weighted 5-word shingles, upper and lower case alike). Items with fewer than five words are too short to
    tell and match nothing, as do null and empty texts. Repeated rows come back each; an
    empty table on either side gives an empty result.
    """
    texts = docs.select("doc_id", whole_text().alias("text"))
    found = None
    for items in _turns(benchmark):
        rows = texts.mapInArrow(_search(items), LEAK_SCHEMA)
        found = rows if found is None else found.union(rows)
    return found


def _holds(items: list[tuple[int, str]]) -> Callable[[], Callable[[pa.Array], np.ndarray]]:
    def prepare() -> Callable[[pa.Array], np.ndarray]:
        search = _searcher(items)

        def marked(texts: pa.Array) -> np.ndarray:
            found = np.zeros(len(texts), bool)
            found[[row for row, *_ in search(texts)]] = True
            return found
        return marked
    return prepare


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item, columns unchanged.

    Between the turns of a large benchmark the rows left are written, so that a task holds
    the items of one turn only.
    """
    left = None
    for items in _turns(benchmark):
        left = drop_by_text(docs if left is None else written(left, "leaks"), _holds(items))
    return left
