"""Feature hashing: terms to buckets, and per-row term counts.

Buckets are those of Spark ML's ``HashingTF``: MurmurHash3 x86 32-bit with seed 42
over the term's UTF-8 bytes, read as a signed integer, then the non-negative
remainder modulo the width. (SQL ``hash`` differs from it on terms whose byte
length is not a multiple of four, so it is not used.)

Counts leave the sparse ML vector as ``ARRAY<STRUCT<bucket INT, tf BIGINT>>``,
sorted by bucket, which SQL can explode, join and aggregate.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_WIDTH = 8000

def sparse_entries(vector: Column) -> Column:
    """(bucket, tf) pairs of a sparse count vector, in bucket order, tf > 0 only.

    The vector's index and value arrays are zipped outside any lambda.
    """
    parsed = F.unwrap_udt(vector)
    pairs = F.zip_with(parsed.getField("indices"), parsed.getField("values"), lambda i, v: F.struct(
        i.alias("bucket"), v.cast("bigint").alias("tf")))
    return F.filter(pairs, lambda p: p.getField("tf") > 0)


def hashed_counts(df: DataFrame, terms_col: str, output_col: str,
                  width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``output_col``: the hashed term counts of the array column ``terms_col``."""
    vec_col = f"__{output_col}_vec"
    hashed = HashingTF(inputCol=terms_col, outputCol=vec_col, numFeatures=width).transform(df)
    return hashed.withColumn(output_col, sparse_entries(F.col(vec_col))).drop(vec_col)


def term_buckets(df: DataFrame, term_col: str, output_col: str,
                 width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``output_col``: the bucket of the single string ``term_col``."""
    arr_col = f"__{output_col}_arr"
    with_arr = df.withColumn(arr_col, F.array(F.col(term_col)))
    counted = hashed_counts(with_arr, arr_col, f"__{output_col}_f", width)
    return (counted.withColumn(output_col, F.col(f"__{output_col}_f")[0].getField("bucket"))
            .drop(arr_col, f"__{output_col}_f"))
