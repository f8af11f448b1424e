"""Cleaning pipeline over the ``documents`` table, from toxicity to token ids.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as Parquet
and read again as the next stage's documents. All stages but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentimill.llm import decontaminate, exact_dedup, jobs, near_dedup, toxicity, word_bpe
from sentimill.llm.common import written
from sentimill.sources.tables import read_table

# A quarter of the encoder's usual block: executors still hold memory of the stages before.
BPE_BLOCK_BYTES = 8 << 20


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, data_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each near-duplicate group."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    return decontaminate.drop_leaking(docs, read_table(spark, data_dir, "benchmark"))


def encode_words(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids and decoded text of each document."""
    return word_bpe.encode_decode(docs, jobs.tokenizer_path("word_bpe_49k.json"), BPE_BLOCK_BYTES)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("word BPE", encode_words),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "corpus-pipeline")
    return docs
