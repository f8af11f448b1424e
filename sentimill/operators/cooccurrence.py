"""Word vectors from co-occurrence counts, learned without a list of words in one place when there are many.

Words that stand within a few words of one another are counted as pairs. The logarithms of the
counts form a matrix, one row and one column per word, whose leading directions are found by a
randomized factorization: the matrix is multiplied with random signs, then twice with the result,
made orthonormal each time. A multiplication looks up the vectors of the pairs' second words and sums
them over the first. Vectors that are small enough go to every task for this; more of them are joined with
the pairs, and then only products of the vectors' own width reach the driver.

Reference: Halko, Martinsson and Tropp, *Finding Structure with Randomness*, 2011.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.operators.word2vec import (BROADCAST_LIMIT_BYTES, MIN_COUNT, VECTOR_SIZE, freeze, shared_vectors,
                                          table_bytes)

# The matrix steps run in Python workers; ship this module's code with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 5
ROUNDS = 2
SUMS = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"


def pair_weights(tokens: DataFrame, tokens_col: str, vocabulary: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(word, other, weight)`` in both directions for all pairs within ``window`` words."""
    words, n = F.col(tokens_col), F.size(tokens_col)
    near = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(window)), lambda d: F.zip_with(
        F.slice(words, F.lit(1), F.greatest(n - d, F.lit(0))), F.slice(words, d + 1, n),
        lambda a, b: F.struct(F.least(a, b).alias("word"), F.greatest(a, b).alias("other")))))
    counts = tokens.select(F.inline(near)).groupBy("word", "other").agg(F.count("*").alias("n"))
    known = vocabulary.select("word")
    counts = (counts.join(known, "word", "left_semi")
              .join(known.withColumnRenamed("word", "other"), "other", "left_semi")
              .select("word", "other", F.log1p("n").alias("weight")))
    one, back = F.struct("word", "other", "weight"), F.struct(F.col("other").alias("word"), F.col("word").alias("other"), "weight")
    # Both directions come from one row, so that pairs are counted once.
    return counts.select(F.inline(F.when(F.col("word") == F.col("other"), F.array(one)).otherwise(F.array(one, back))))


@contextmanager
def _sums_in_memory(spark: SparkSession) -> Iterator[None]:
    """Let a task sum the vectors of up to a million words in memory.

    By default it would sort its rows from 128 words on, each with a whole vector, and spill them.
    """
    before = spark.conf.get(SUMS)
    spark.conf.set(SUMS, str(1 << 20))
    try:
        yield
    finally:
        spark.conf.set(SUMS, before)


def _weighted_sums(shared: Broadcast):
    """A function from batches of pairs, each word's together, to the weighted sums of their second words' vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, matrix = shared.value
        for batch in batches:
            place = pc.index_in(batch.column("other"), value_set=words)
            batch, place = batch.filter(place.is_valid()), place.drop_null().to_numpy()
            if not len(place):
                continue
            codes = batch.column("word").dictionary_encode().indices.to_numpy()
            starts = np.flatnonzero(np.diff(codes, prepend=-1))
            sums = np.add.reduceat(matrix[place] * batch.column("weight").to_numpy()[:, None], starts, axis=0)
            ends = np.arange(len(starts) + 1, dtype=np.int32) * np.int32(matrix.shape[1])
            yield pa.RecordBatch.from_arrays([batch.column("word").take(pa.array(starts)),
                                              pa.ListArray.from_arrays(ends, sums.ravel())], ["word", "vector"])
    return run


def _times(pairs: DataFrame, vectors: DataFrame, shared: Broadcast | None = None) -> DataFrame:
    """The pairs' matrix times the vectors, one row per word that has a pair.

    With a ``shared`` copy of the vectors, tasks send on sums alone; otherwise pairs and vectors are joined.
    """
    if shared is not None:
        sums = pairs.select("word", "other", "weight").mapInArrow(_weighted_sums(shared), "word string, vector array<double>")
        summed = sums.groupBy("word").agg(Summarizer.sum(array_to_vector("vector")).alias("sum"))
        return summed.select("word", vector_to_array("sum").alias("vector"))
    second = vectors.select(F.col("word").alias("other"), array_to_vector("vector").alias("vector"))
    summed = pairs.join(second, "other").groupBy("word").agg(Summarizer.sum(F.col("vector"), F.col("weight")).alias("sum"))
    return summed.select("word", vector_to_array("sum").alias("vector"))


def _gram(vectors: DataFrame, width: int) -> np.ndarray:
    """The products of the vectors' columns with one another, summed on the executors."""
    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for frame in frames:
            rows = np.stack(frame["vector"]) if len(frame) else np.zeros((0, width))
            total += rows.T @ rows
        yield pd.DataFrame({"row": range(width), "products": list(total)})

    sums = (vectors.select("vector").mapInPandas(partial, "row int, products array<double>")
            .groupBy("row").agg(Summarizer.sum(array_to_vector("products")).alias("sum")).orderBy("row").collect())
    return np.array([r["sum"].toArray() for r in sums]).reshape(-1, width)


def _orthonormal(vectors: DataFrame, width: int) -> DataFrame:
    """The vectors with their columns made orthonormal."""
    gram = _gram(vectors, width)
    values, directions = np.linalg.eigh(gram if len(gram) else np.zeros((width, width)))
    # Directions that the words don't reach stay zero.
    turn = directions * np.where(values > values.max() * 1e-12, 1 / np.sqrt(np.maximum(values, 1e-300)), 0.0)

    def apply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(vector=list(np.stack(frame["vector"]) @ turn))
    return vectors.mapInPandas(apply, "word string, vector array<double>")


def learn_vectors(tokens: DataFrame, work_dir: str, tokens_col: str = "words", width: int = VECTOR_SIZE,
                  min_count: int = MIN_COUNT) -> DataFrame:
    """A frozen table ``(word, vector)`` with every word that occurs ``min_count`` times or more.

    Steps are written under ``work_dir``. A word without any pair has the zero vector, and so have all
    words when there are no pairs. Repeated runs give the same vectors up to rounding.
    """
    spark = tokens.sparkSession
    vocabulary = freeze(spark, tokens.select(F.explode(tokens_col).alias("word")).groupBy("word").count()
                        .filter(F.col("count") >= min_count), f"{work_dir}/vocabulary")
    # A word's pairs stand together, so that a task sends on few sums for it.
    pairs = freeze(spark, pair_weights(tokens, tokens_col, vocabulary).repartition("word").sortWithinPartitions("word"),
                   f"{work_dir}/pairs")
    small = table_bytes(vocabulary, width) <= BROADCAST_LIMIT_BYTES

    def times(vectors: DataFrame) -> DataFrame:
        return _times(pairs, vectors, shared_vectors(vectors, width) if small else None)

    sign = F.transform(F.sequence(F.lit(1), F.lit(width)), lambda k: 2.0 * F.pmod(F.xxhash64("word", k), F.lit(2)) - 1.0)
    vectors = vocabulary.select("word", sign.alias("vector"))
    with _sums_in_memory(spark):
        for turn in range(ROUNDS):
            product = freeze(spark, times(vectors), f"{work_dir}/product{turn}")
            vectors = freeze(spark, _orthonormal(product, width), f"{work_dir}/basis{turn}")
        zero = F.array_repeat(F.lit(0.0), width)
        found = vocabulary.select("word").join(times(vectors), "word", "left")
        return freeze(spark, found.select("word", F.coalesce("vector", zero).alias("vector")), f"{work_dir}/vectors")
