"""Written intermediate tables and word access shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.session import new_run_dir
from sentimill.sources.paths import delete_path

SLICE_BYTES = 4 << 20
TIDY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, job: str) -> DataFrame:
    """Write rows to the cluster's shared folder and read them back.

    Cuts the lineage: a lost executor costs one stage's tasks, never the steps before.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Steps:
    """Tables that a job writes on its way, each of which can go once others have replaced it.

    Spark's shuffle files go with the write that needed them, so a job takes the disk of one step.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root = spark, new_run_dir(spark, job)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write rows and read them back."""
        before = self.spark.conf.get(TIDY)
        self.spark.conf.set(TIDY, "true")
        try:
            df.write.parquet(f"{self.root}/{name}")
        finally:
            self.spark.conf.set(TIDY, before)
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables that this object wrote."""
        for name in names:
            delete_path(self.spark, f"{self.root}/{name}")


def whole_text(column: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into pieces of whole rows holding about ``limit`` bytes of text."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False)
        ends = np.cumsum(np.nan_to_num(sizes.astype(np.float64)))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        pa.default_memory_pool().release_unused()


def drop_by_text(docs: DataFrame, prepare: Callable[[], Callable[[pa.Array], np.ndarray]]) -> DataFrame:
    """``docs`` without the rows whose text is marked, columns unchanged.

    ``prepare`` is called once a task and returns the function that marks texts. Every row is
    judged by its own text, so null and repeated ids make no difference.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = prepare()
        for part in slices(batches):
            yield part.filter(pa.array(~marked(pc.fill_null(part.column("text"), ""))))
    return docs.mapInArrow(run, docs.schema)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words as 64-bit hashes, with each text's start among them (one more than texts).

    Words are runs of anything but the six ASCII white-space characters; A to Z count as
    their lower-case letters. Each distinct word of the array is hashed once.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, starts = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    if not filled.all():
        starts = np.concatenate(([0], np.cumsum(filled)))[starts]
        words = words.filter(pa.array(filled))
    coded = words.dictionary_encode()
    if not len(coded):
        return np.empty(0, np.uint64), starts
    each = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return mix(each)[coded.indices.to_numpy()], starts


def hashed_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash for every run of ``size`` consecutive words."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += words[k:k + n] * (mix(np.uint64([k + 1])) | np.uint64(1))
    return mix(total)
