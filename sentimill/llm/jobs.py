"""Corpus jobs over a folder of Parquet tables: each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.llm import (chat_perspectives, decontaminate, exact_dedup, filter_audit, language_masks, near_dedup,
                           quality, secret_ownership, suffix_dedup, token_records, toxicity, word_bpe)
from sentimill.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold_of(folds: int) -> Column:
    """A document's fold by the checksum of its id, for holding documents out."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def chat_perspectives_by_speaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as training text for each of its speakers."""
    return chat_perspectives.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that stand elsewhere too."""
    return suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"),
                                    read_table(spark, data_dir, "benchmark"))


def word_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return word_bpe.encoding_digests(word_bpe.encode_decode(
        read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its near-duplicate component."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The model learned from labelled documents of four folds in five."""
    return toxicity.learn_toxicity(read_table(spark, data_dir, "documents"),
                                   read_table(spark, data_dir, "labels").filter(fold_of(5) != 0))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, with a mark on those held out of learning."""
    scored = toxicity.score_toxicity(read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    return scored.select("doc_id", F.coalesce(fold_of(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def token_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents written as token records, and what a reader finds in the files."""
    index, folder = token_records.write_token_records(
        read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return token_records.record_summary(index, folder)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, and whether others hold them too."""
    return secret_ownership.find_secrets(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from three folds in four."""
    docs = read_table(spark, data_dir, "documents")
    model = language_masks.learn_languages(docs.filter(fold_of(4) != 2))
    return language_masks.predict_language(docs, model).select(
        "doc_id", F.coalesce(fold_of(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, with a mark on those held out of learning."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.learn_quality(docs, read_table(spark, data_dir, "labels").filter(fold_of(5) != 0))
    return quality.score_quality(docs, model).select(
        "doc_id", F.coalesce(fold_of(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each filter removes in every order, by source."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
