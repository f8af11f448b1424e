"""How the filters of a cleaning recipe interact, for every order in which they could run.

Each document becomes a truth table: a 32-bit word whose bit S is set when the document survives
the subset S of the five filters. The words are added up position by position with carry-save
adders, which turn three words into a sum and a carry word with a few bit operations, so one pass
gives the survivors of all 32 subsets. Everything that is reported about any order of the filters
is a difference between two of these counts.

The filters reject a document that

- A: has under 50 words (runs of anything but the six ASCII white-space characters);
- B: has fewer than 65 distinct words in 100;
- C: has more than 5 capitals A to Z in 100 characters;
- D: holds one of ``#$%&*|``;
- E: has the text of a document with a smaller doc_id.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentimill.llm.common import whole_text, written

FILTERS = "ABCDE"
ALL = (1 << len(FILTERS)) - 1
SPACE = " \t\n\x0b\f\r"
#: For each set of failed filters, the word of the subsets that the document survives.
TRUTH = np.array([sum(1 << kept for kept in range(ALL + 1) if not kept & failed)
                  for failed in range(ALL + 1)], np.uint32)
#: Rows whose words are counted: all of them, those of good quality and the toxic ones.
COUNTS = ("docs", "good", "toxic")


def _content_failures(text: Column) -> Column:
    """Bits of the filters A to D that reject a text."""
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.split(trimmed, r"[\x20\x09-\x0D]+")
    n = F.when(trimmed == "", 0).otherwise(F.size(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    failed = (n < 50, (n > 0) & (100 * F.size(F.array_distinct(words)) < 65 * n),
              100 * capitals.cast("long") > 5 * F.length(text), F.rlike(text, F.lit("[#$%&*|]")))
    return sum((F.when(f, 1 << k).otherwise(0) for k, f in enumerate(failed)), F.lit(0))


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set, by carry-save addition."""
    total, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            n = len(words) // 3
            a, b, c = words[:n], words[n:2 * n], words[2 * n:3 * n]
            half = a ^ b
            carries.append((a & b) | (half & c))
            words = np.concatenate((half ^ c, words[3 * n:]))
        for word in words:
            total += weight * ((int(word) >> np.arange(32)) & 1)
        words, weight = np.concatenate(carries), 2 * weight
    return total


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Survivors of every subset of filters, by part, for each batch of documents."""
    for batch in batches:
        words = TRUTH[batch.column("failed").to_numpy()]
        parts = batch.column("part").dictionary_encode()
        part = parts.indices.to_numpy()
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(len(parts.dictionary) + 1))
        marks = [np.ones(len(words), bool), *(batch.column(c).to_numpy(zero_copy_only=False) for c in COUNTS[1:])]
        sums = [np.concatenate([np.empty(0, np.int64), *(positional_counts(words[rows[mark[rows]]])
                                for rows in np.split(order, cuts[1:-1]))]) for mark in marks] if len(words) else \
            [np.empty(0, np.int64)] * len(COUNTS)
        names = parts.dictionary.take(pa.array(np.repeat(np.arange(len(parts.dictionary)), 32)))
        subsets = np.tile(np.arange(32, dtype=np.int32), len(parts.dictionary))
        yield pa.record_batch([names, pa.array(subsets), *map(pa.array, sums)], names=["part", "subset", *COUNTS])


def _steps() -> Column:
    """Every order of the filters with its steps: the filter and the subset that ran before."""
    steps = [{"filter_order": "".join(order), "step": k + 1, "own": 1 << FILTERS.index(order[k]),
              "before": sum(1 << FILTERS.index(f) for f in order[:k])}
             for order in permutations(FILTERS) for k in range(len(FILTERS))]
    return F.explode(F.from_json(F.lit(json.dumps(steps)),
                                 "array<struct<filter_order string, step int, own int, before int>>"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, zeros included.

    ``part`` is the document's source, empty where null. Columns: kept (after the step), removed (by
    it), redundant (rejected by its filter but gone before), unique_fails (rejected by its filter
    alone), good_lost and toxic_lost (removed rows that ``labels`` marks with quality 1 or toxic 1),
    and shapley (what its filter removes, summed over all orders).

    Null texts count as empty. Rows that share a doc_id count each and are no copies of one another;
    a row without a doc_id has no labels and is no copy. A document is good or toxic when any of
    its label rows says so. An empty table gives an empty result; further columns are ignored.
    """
    text = whole_text()
    rows = written(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                               F.unhex(F.sha2(text, 256)).alias("digest"), _content_failures(text).alias("failed")),
                   "filter-audit")
    first = rows.filter("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    judged = (rows.join(first.withColumn("first", F.lit(True)), ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
              .select("part", (F.col("failed") + F.when(copy, 1 << FILTERS.index("E")).otherwise(0)).alias("failed"),
                      *(F.coalesce(c, F.lit(False)).alias(c) for c in COUNTS[1:])))
    sums = (judged.mapInArrow(_survivors, "part string, subset int, docs long, good long, toxic long")
            .groupBy("part", "subset").agg(*(F.sum(c).alias(c) for c in COUNTS)))
    tables = sums.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("subset", *COUNTS))).alias("alive"))

    def alive(count: str, subset: Column | int) -> Column:
        return F.col("alive")[subset][count]

    before, own = F.col("s.before"), F.col("s.own")
    after = before + own
    removed = alive("docs", before) - alive("docs", after)
    counted = tables.select("part", "alive", _steps().alias("s")).select(
        "part", "s.filter_order", "s.step", own.alias("own"), alive("docs", after).alias("kept"), removed.alias("removed"),
        (alive("docs", 0) - alive("docs", own) - removed).alias("redundant"),
        (alive("docs", ALL - own) - alive("docs", ALL)).alias("unique_fails"),
        (alive("good", before) - alive("good", after)).alias("good_lost"),
        (alive("toxic", before) - alive("toxic", after)).alias("toxic_lost"))
    return counted.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")
