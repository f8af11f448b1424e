"""Text quality by a factorisation machine over words, structure and metadata.

A document is a sparse vector: its words, hashed into buckets and weighted by their count, a few
statistics of its structure such as the share of symbols or of repeated words, and its metadata.
The machine gives every entry a weight and a short factor, and every pair of entries the product
of their factors. The pairs cost no more than the entries: over each factor, the sum of all pair
products is half the difference between the square of the sum and the sum of the squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentimill.llm.common import hashed_words, slices, whole_text, written

#: Labelled documents of each class that the machine learns from, at most.
SAMPLE = 3_000
WORDS = 1 << 14
FACTORS = 8
#: The fit takes this many steps of this many documents, however few there are to learn from.
STEPS, BATCH, RATE, PENALTY = 600, 64, 0.05, 1e-4
#: Documents count as good from this score.
GOOD = 0.3
#: Characters whose shares describe a text's structure.
GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?", b"'\"()-", b"#$%&*|", b"<>{}[]\\/=+_~^@`",
          b"\n", b" \t\x0b\f\r", bytes(range(128, 256)))
STATISTICS = len(GROUPS) + 6


def _structure(texts: pa.Array, n_chars: np.ndarray, sizes: np.ndarray, distinct: np.ndarray,
               top: np.ndarray, twice: np.ndarray) -> np.ndarray:
    """Statistics of each text: shares of characters, lengths, repetition and the given n_chars."""
    data = [t.as_buffer() for t in texts.cast(pa.binary())]
    bytes_of = np.array([np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in data]).reshape(-1, 256)
    length = bytes_of.sum(axis=1)
    shares = [bytes_of[:, list(group)].sum(axis=1) / np.maximum(length, 1) for group in GROUPS]
    words = np.maximum(sizes, 1)
    return np.column_stack([*(np.sqrt(s) for s in shares), np.log1p(sizes) / 5, distinct / words, np.sqrt(top / words),
                            np.sqrt(twice / words), np.log1p(length / words) / 2, np.log1p(np.nan_to_num(n_chars)) / 5])


def _entries(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The documents' entries one after the other: where each starts, the entries and amounts.

    The statistics take the first entries; the words' amounts have length one in each document.
    """
    texts = part.column("text")
    words, starts = hashed_words(texts)
    sizes = np.diff(starts)
    row = np.repeat(np.arange(len(sizes)), sizes)
    keys, counts = np.unique(row * WORDS + (words % np.uint64(WORDS)).astype(np.int64), return_counts=True)
    owner, amount = keys // WORDS, np.log1p(counts)
    distinct = np.bincount(owner, minlength=len(sizes))
    top = np.zeros(len(sizes))
    np.maximum.at(top, owner, counts)
    amount = amount / np.sqrt(np.bincount(owner, amount ** 2, len(sizes)))[owner]
    twice = np.bincount(row[1:][(words[1:] == words[:-1]) & (row[1:] == row[:-1])], minlength=len(sizes))
    n_chars = part.column("n_chars").cast(pa.float64()).to_numpy(zero_copy_only=False)
    shape = _structure(texts, n_chars, sizes, distinct, top, twice)
    begin = np.concatenate(([0], np.cumsum(distinct + STATISTICS)))
    entry, value = np.empty(begin[-1], np.int32), np.empty(begin[-1], np.float32)
    fixed = begin[:-1, None] + np.arange(STATISTICS)
    entry[fixed], value[fixed] = np.arange(STATISTICS), shape
    place = np.arange(len(keys)) + (owner + 1) * STATISTICS
    entry[place], value[place] = keys % WORDS + STATISTICS, amount
    return begin, entry, value


@dataclass
class FactorisationMachine:
    """A bias, and for each entry a weight and its factors side by side."""

    bias: float
    table: np.ndarray

    def _parts(self, starts: np.ndarray, entry: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, ...]:
        each = self.table[entry] * value[:, None]
        sums = np.add.reduceat(each, starts[:-1], axis=0)
        squares = np.add.reduceat(each[:, 1:] ** 2, starts[:-1], axis=0)
        z = self.bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(axis=1)
        return each, sums, 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def score(self, starts: np.ndarray, entry: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The probability of good quality of each document."""
        return self._parts(starts, entry, value)[2].astype(np.float64)


def _train(starts: np.ndarray, entry: np.ndarray, value: np.ndarray, good: np.ndarray) -> FactorisationMachine:
    """Fit by stochastic gradients with a step size for each parameter (AdaGrad)."""
    rng = np.random.default_rng(1)
    table = np.zeros((WORDS + STATISTICS, 1 + FACTORS), np.float32)
    table[:, 1:] = rng.normal(0, 0.05, (len(table), FACTORS))
    model, seen, bias_seen = FactorisationMachine(0.0, table), np.full_like(table, 1e-2), 1e-2
    batches = max(1, len(good) // BATCH)
    for _ in range(-(-STEPS // batches)):
        for rows in np.array_split(rng.permutation(len(good)), batches):
            sizes = starts[rows + 1] - starts[rows]
            cuts = np.concatenate(([0], np.cumsum(sizes)))
            at = np.arange(cuts[-1]) + np.repeat(starts[rows] - cuts[:-1], sizes)
            each, sums, score = model._parts(cuts, entry[at], value[at])
            slope = score - good[rows]
            owner = np.repeat(np.arange(len(rows)), sizes)
            pull = sums[owner] - each
            pull[:, 0] = 1
            used, spot = np.unique(entry[at], return_inverse=True)
            step = np.zeros((len(used), 1 + FACTORS), np.float32)
            np.add.at(step, spot, pull * (slope[owner] * value[at])[:, None])
            step = step / len(rows) + PENALTY * table[used]
            seen[used] += step ** 2
            table[used] -= RATE * step / np.sqrt(seen[used])
            bias_seen += slope.mean() ** 2
            model.bias -= RATE * slope.mean() / np.sqrt(bias_seen)
    return model


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        starts, entry, value = _entries(part)
        ends = starts.astype(np.int32)
        yield pa.record_batch([part.column("good"), pa.ListArray.from_arrays(ends, entry),
                               pa.ListArray.from_arrays(ends, value)], names=["good", "entries", "amounts"])


def _inputs(docs: DataFrame) -> list[Column]:
    """Text and n_chars; a table without n_chars has it null everywhere."""
    known = F.col("n_chars").cast("long") if "n_chars" in docs.columns else F.lit(None).cast("long")
    return [whole_text().alias("text"), known.alias("n_chars")]


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorisationMachine:
    """Learn from labelled documents.

    ``labels`` (doc_id, quality) are the rows to learn from. Of each class, the ``sample`` rows with
    the smallest hash of doc_id are used, so what reaches the driver has at most 2 * ``sample``
    rows of ``WORDS`` entries. The bias then makes up for the classes' true shares. Without
    rows of both classes, all texts score alike.
    """
    rows = labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("good"))
    few = [rows.filter(F.col("good") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in (0, 1)]
    known = (docs.select("doc_id", *_inputs(docs)).join(F.broadcast(few[0].union(few[1])), "doc_id")
             .select("good", "text", "n_chars"))
    found = written(known.mapInArrow(_described, "good int, entries array<int>, amounts array<float>"), "quality").toArrow()
    shares = {r.good: r["count"] for r in rows.groupBy("good").count().collect()}
    found = found.combine_chunks()
    good = found.column("good").to_numpy()
    if not 0 < good.sum() < len(good):
        return FactorisationMachine(0.0, np.zeros((WORDS + STATISTICS, 1 + FACTORS), np.float32))
    lists = found.column("entries").combine_chunks()
    model = _train(np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy()))), lists.flatten().to_numpy(),
                   found.column("amounts").combine_chunks().flatten().to_numpy(), good)
    model.bias += float(np.log(shares[1] / shares[0]) - np.log(good.sum() / (len(good) - good.sum())))
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.3) for every row.

    Null texts count as empty, which have no words but still a length; repeated rows come back each;
    an empty table gives an empty result. Columns other than text and n_chars play no part.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.record_batch([part.column("doc_id"), pa.array(model.score(*_entries(part)))], names=["doc_id", "score"])
    return (docs.select("doc_id", *_inputs(docs)).mapInArrow(score, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))
