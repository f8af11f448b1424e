"""Approximate most frequent terms per key with mergeable Misra-Gries summaries.

Each task keeps, per key, at most ``capacity`` counters over the terms it reads. Exact
counts of Arrow batches are gathered first; each time there are ``PENDING_COUNTERS`` of
them, they are added to the counters, which are then cut back: the (capacity + 1)-th
largest count is subtracted from all of them and the ``capacity`` largest are kept. So the
work follows the number of terms, however many keys there are. Each cut removes
that amount from at least capacity + 1 counters, so a term's count is under-estimated
by at most n / (capacity + 1), with n the key's occurrences in the task. Summing the
task summaries per (key, term) keeps the bound with n the key's total occurrences.

Only the summaries are shuffled (at most ``capacity`` rows per key and task), so the
shuffle does not grow with the vocabulary, and a key holding most of the rows is still
spread over every task that reads it.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# The summaries are made in Python workers; ship this module's code with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Counts that a task gathers before it merges and cuts them: some tens of megabytes.
PENDING_COUNTERS = 1 << 20


def capacity_for(relative_error: float) -> int:
    """Counters per key so that the count error stays below ``relative_error`` times n."""
    return math.floor(1.0 / relative_error)


def reduce_counters(counts: pd.Series, capacity: int) -> pd.Series:
    """Cut one key's counters to at most ``capacity`` (the Misra-Gries decrement)."""
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    return counts.nlargest(capacity) - cut


def _cut(counts: pa.Table, key_cols: list[str], capacity: int) -> pa.Table:
    """Cut the counters of every key to at most ``capacity``."""
    n = counts["n_est"].to_pandas()
    keys = counts.select(key_cols).to_pandas(integer_object_nulls=True)
    parts = n.groupby([keys[c] for c in key_cols], dropna=False, sort=False) if key_cols else [(None, n)]
    kept = pd.concat([reduce_counters(part, capacity) for _, part in parts])
    return counts.take(pa.array(kept.index)).drop_columns("n_est").append_column("n_est", pa.array(kept, pa.int64()))


def _summarize(key_cols: list[str], terms_col: str, capacity: int, out_schema: pa.Schema):
    group_cols = [*key_cols, "term"]

    def counted(rows: pa.Table, column: str, how: str) -> pa.Table:
        sums = rows.group_by(group_cols, use_threads=False).aggregate([(column, how)])
        return sums.select([*group_cols, f"{column}_{how}"]).rename_columns([*group_cols, "n_est"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.Table] = []
        size = 0

        def merged() -> pa.Table:
            return _cut(counted(pa.concat_tables(pending), "n_est", "sum"), key_cols, capacity)

        for batch in batches:
            # Exact counts of this Arrow batch, computed by Arrow's own kernels.
            lists = batch.column(terms_col)
            parents = pc.list_parent_indices(lists)
            flat = pa.table({**{k: pc.take(batch.column(k), parents) for k in key_cols}, "term": pc.list_flatten(lists)})
            flat = flat.filter(pc.is_valid(flat["term"]))
            if flat.num_rows == 0:
                continue
            pending.append(counted(flat, "term", "count"))
            size += pending[-1].num_rows
            if size >= PENDING_COUNTERS:
                pending, size = [merged()], 0
        if pending:
            yield from merged().select(out_schema.names).cast(out_schema).to_batches()

    return run


def summarize_terms(df: DataFrame, key_cols: list[str], terms_col: str, capacity: int) -> DataFrame:
    """Each task's counters ``(keys, term, n_est)``, summed: at most ``capacity`` per key and task."""
    key_fields = [df.schema[c] for c in key_cols]
    schema = T.StructType([*key_fields, T.StructField("term", T.StringType()),
                           T.StructField("n_est", T.LongType())])
    out_schema = pa.schema([pa.field(f.name, to_arrow_type(f.dataType)) for f in schema.fields])
    summaries = df.select(*key_cols, terms_col).mapInArrow(
        _summarize(key_cols, terms_col, capacity, out_schema), schema)
    return summaries.groupBy(*key_cols, "term").agg(F.sum("n_est").cast("bigint").alias("n_est"))


def cut_summaries(summaries: DataFrame, key_cols: list[str], capacity: int) -> DataFrame:
    """Sum counters of several summaries and cut each key's back to ``capacity``.

    The error bounds of the summaries add up to that of their joint number of occurrences, however
    often and in whatever order they are merged (Agarwal et al., *Mergeable Summaries*, 2012).
    """
    by_key = Window.partitionBy(*key_cols)
    summed = summaries.groupBy(*key_cols, "term").agg(F.sum("n_est").cast("bigint").alias("n_est"))
    ranked = (summed.withColumn("__rank", F.row_number().over(by_key.orderBy(F.desc("n_est"), "term")))
              .filter(F.col("__rank") <= capacity + 1)
              .withColumn("__cut", F.coalesce(F.max(F.when(F.col("__rank") == capacity + 1, F.col("n_est"))).over(by_key), F.lit(0))))
    return ranked.filter(F.col("__rank") <= capacity).select(*key_cols, "term", (F.col("n_est") - F.col("__cut")).alias("n_est"))


def top_terms(summaries: DataFrame, key_cols: list[str], k: int) -> DataFrame:
    """Each key's k largest counters, ranked; ties by term."""
    rank = Window.partitionBy(*key_cols).orderBy(F.col("n_est").desc(), F.col("term").asc())
    return (summaries.withColumn("rank", F.row_number().over(rank).cast("int"))
            .filter(F.col("rank") <= k).select(*key_cols, "rank", "term", "n_est"))


def approx_top_terms(df: DataFrame, key_cols: list[str], terms_col: str, k: int,
                     relative_error: float = 0.001) -> DataFrame:
    """Per key, the k terms with the largest estimated counts: key, rank, term, n_est.

    ``terms_col`` is an array of strings; each element counts once. Estimates never
    exceed the true count and are at most ``relative_error`` times the key's total
    below it, so every term whose true count beats the true k-th count by more than
    twice that margin is listed. Ties rank by term.
    """
    return top_terms(summarize_terms(df, key_cols, terms_col, capacity_for(relative_error)), key_cols, k)
