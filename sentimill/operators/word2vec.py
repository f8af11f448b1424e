"""Word vectors learned once from tweet tokens, and documents as mean word vectors.

Tokens are the lower-cased runs of ASCII word characters with the English stop words
removed (the plain list, without '-'). Spark ML's ``Word2Vec`` learns the vectors once,
with a fixed seed; the vectors are then written as a table and read back, so every
later batch sees the same frozen embedding.

A document vector is the sum of the vectors of its known words divided by its number
of tokens (unknown words count as zeros), which is what ``Word2VecModel.transform``
computes; a document without tokens gets the zero vector. When the vector table's
measured size is under a limit (Spark's Word2Vec already holds and broadcasts the whole
table while training), each task looks tokens up in a broadcast copy with numpy and
nothing is shuffled. Beyond the limit the exploded tokens are joined with the table
on the word, adaptive execution splitting a hot word's partition, and summed per
document.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.ml.feature import StopWordsRemover, Word2Vec, Word2VecModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentimill.functions import text

# The lookup runs in Python workers; ship this module's code with it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VECTOR_SIZE = 100
MIN_COUNT = 5
SEED = 42
MAX_ITER = 1
# Largest vector table (bytes, as estimated below) that is broadcast to every task.
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024
# Estimated bytes of one word string in the vector table, besides its vector.
WORD_BYTES = 48
# Lists of tokens whose vectors are summed side by side.
LOOKUP_ROWS = 256


def word_tokens(df: DataFrame, text_col: str = "text", output_col: str = "words") -> DataFrame:
    """Add the regex tokens of ``text_col`` without English stop words."""
    tokens = f"__{output_col}_tokens"
    out = text.tokenize_regex(df, text_col, tokens)
    # The remover fails on null lists; a null text has no tokens.
    out = out.withColumn(tokens, F.coalesce(F.col(tokens), F.array().cast("array<string>")))
    out = StopWordsRemover(inputCol=tokens, outputCol=output_col,
                           stopWords=StopWordsRemover.loadDefaultStopWords("english"),
                           caseSensitive=False).transform(out)
    return out.drop(tokens)


def fit(tokens: DataFrame, tokens_col: str = "words", vector_size: int = VECTOR_SIZE,
        min_count: int = MIN_COUNT, seed: int = SEED, num_partitions: int | None = None,
        max_iter: int = MAX_ITER) -> Word2VecModel:
    """Learn word vectors; training runs on ``num_partitions`` tasks (default: parallelism).

    Spark's Word2Vec trains one copy of the vectors per partition and merges them
    with a shuffle of vocabulary x width values per partition every iteration, so on
    a large cluster pass a bounded ``num_partitions`` rather than the full parallelism.
    """
    spark = tokens.sparkSession
    parts = num_partitions or max(1, spark.sparkContext.defaultParallelism)
    w2v = Word2Vec(vectorSize=vector_size, minCount=min_count, seed=seed, numPartitions=parts,
                   maxIter=max_iter, inputCol=tokens_col, outputCol="__w2v")
    return w2v.fit(tokens.select(tokens_col))


def vector_table(model: Word2VecModel) -> DataFrame:
    """The model's vocabulary as ``word STRING, vector ARRAY<DOUBLE>``."""
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def freeze(spark: SparkSession, vectors: DataFrame, path: str) -> DataFrame:
    """Write the vector table once and read it back: later jobs never refit or recompute it."""
    vectors.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def table_bytes(vectors: DataFrame, vector_size: int) -> int:
    """Estimated in-memory size of a vector table (one count over the table)."""
    return vectors.count() * (vector_size * 8 + WORD_BYTES)


def mean_lookup(shared: Broadcast, vector_size: int) -> Callable[[pa.Array], np.ndarray]:
    """A function from lists of tokens to their mean vectors, one row per list."""
    def means(tokens: pa.Array) -> np.ndarray:
        words, matrix = shared.value
        lengths = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy()
        found = pc.fill_null(pc.index_in(tokens.flatten(), value_set=words), -1).to_numpy()
        known = found >= 0
        counts = np.bincount(np.repeat(np.arange(len(tokens)), lengths)[known], minlength=len(tokens))
        found, starts = found[known], np.cumsum(counts) - counts
        sums = np.zeros((len(tokens), vector_size))
        # Longest lists first: those with a k-th word then stand in front, and a few hundred sums stay in the cache.
        order = np.argsort(-counts, kind="stable")
        for at in range(0, len(order), LOOKUP_ROWS):
            some = order[at:at + LOOKUP_ROWS]
            total = np.zeros((len(some), vector_size))
            for k in range(counts[some[0]]):
                n = np.count_nonzero(counts[some] > k)
                total[:n] += matrix[found[starts[some[:n]] + k]]
            sums[some] = total
        return sums / np.maximum(lengths, 1)[:, None]
    return means


def _lookup_means(shared: Broadcast, keys: list[str], tokens_col: str, output_col: str, vector_size: int):
    means = mean_lookup(shared, vector_size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.arange(batch.num_rows + 1, dtype=np.int32) * np.int32(vector_size)
            vectors = pa.ListArray.from_arrays(starts, means(batch.column(tokens_col)).ravel())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keys), vectors], [*keys, output_col])
    return run


def shared_vectors(vectors: DataFrame, vector_size: int) -> Broadcast:
    """The words and their matrix, sent to every task once."""
    table = vectors.select("word", "vector").toArrow()
    matrix = pc.list_flatten(table["vector"]).to_numpy().reshape(-1, vector_size)
    return vectors.sparkSession.sparkContext.broadcast((table["word"].combine_chunks(), matrix))


def document_vectors(docs: DataFrame, tokens_col: str, vectors: DataFrame, vector_size: int,
                     output_col: str = "vector", broadcast_limit: int = BROADCAST_LIMIT_BYTES,
                     vectors_bytes: int | None = None, shared: Broadcast | None = None) -> DataFrame:
    """Replace ``tokens_col`` by the mean word vector ``output_col`` (ARRAY<DOUBLE>).

    Under ``broadcast_limit`` the vector table goes to every task once and each Arrow
    batch of documents is looked up with numpy: no shuffle. Beyond it, the exploded
    tokens are joined with the table on the word and summed per document; every other
    column of ``docs`` is then the grouping key and must identify a row (rows equal in
    all of them are merged, as exact duplicates would be). Callers that look up one table
    many times pass its ``shared`` copy.
    """
    keys = [c for c in docs.columns if c != tokens_col]
    if shared is None:
        size = vectors_bytes if vectors_bytes is not None else table_bytes(vectors, vector_size)
        shared = shared_vectors(vectors, vector_size) if size <= broadcast_limit else None
    if shared is not None:
        schema = T.StructType([docs.schema[c] for c in keys]
                              + [T.StructField(output_col, T.ArrayType(T.DoubleType()))])
        return docs.select(*keys, tokens_col).mapInArrow(
            _lookup_means(shared, keys, tokens_col, output_col, vector_size), schema)
    table = vectors.select("word", array_to_vector("vector").alias("__vec"))
    zero = array_to_vector(F.array_repeat(F.lit(0.0), vector_size))
    words = (docs.select(*keys, F.size(tokens_col).alias("__n"), F.explode_outer(tokens_col).alias("word"))
             .join(table, "word", "left")
             .select(*keys, "__n", F.coalesce(F.col("__vec"), zero).alias("__vec")))
    sums = words.groupBy(*keys, "__n").agg(Summarizer.sum(F.col("__vec")).alias("__sum"))
    mean = F.transform(vector_to_array("__sum"), lambda x: x / F.greatest(F.col("__n"), F.lit(1)).cast("double"))
    return sums.select(*keys, mean.alias(output_col))


def dense_features(vector_col: str = "vector"):
    """A dense vector as ``ARRAY<STRUCT<bucket INT, tf DOUBLE>>`` with buckets 0..d-1."""
    return F.transform(F.col(vector_col), lambda x, i: F.struct(i.cast("int").alias("bucket"),
                                                                x.cast("double").alias("tf")))
