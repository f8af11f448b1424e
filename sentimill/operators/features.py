"""Feature recipes: text to hashed term counts.

A recipe names the cleaning and term steps; the learners only see
``features ARRAY<STRUCT<bucket INT, tf BIGINT>>``:

- ``bigram``: strip mentions, whitespace tokens, stop words dropped, bigrams;
- ``unigram``: the same filtered tokens as terms, empty tokens included;
- ``raw_bigram``: bigrams of the uncleaned text (no mention stripping).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimill.functions import hashing, text

RECIPES = ("bigram", "unigram", "raw_bigram")


def filtered_tokens(df: DataFrame, text_col: str = "text", output_col: str = "filtered",
                    clean: bool = True) -> DataFrame:
    """Add the stop-word-filtered whitespace tokens of ``text_col`` (non-null)."""
    cleaned = "__cleaned"
    # The ML tokenizer fails on null; the optimizer may evaluate it before a caller's
    # null filter, so the input is made total here.
    source = F.coalesce(F.col(text_col), F.lit(""))
    out = df.withColumn(cleaned, text.strip_mentions(source) if clean else source)
    out = text.tokenize_whitespace(out, cleaned, "__tokens")
    out = text.remove_stopwords(out, "__tokens", output_col)
    return out.drop(cleaned, "__tokens")


def recipe_terms(df: DataFrame, recipe: str, text_col: str = "text",
                 output_col: str = "terms") -> DataFrame:
    """Add the recipe's list of terms for each row."""
    if recipe not in RECIPES:
        raise ValueError(f"unknown recipe {recipe!r}; expected one of {RECIPES}")
    out = filtered_tokens(df, text_col, "__filtered", clean=(recipe != "raw_bigram"))
    if recipe == "unigram":
        return out.withColumnRenamed("__filtered", output_col)
    return text.bigrams(out, "__filtered", output_col).drop("__filtered")


def featurize(df: DataFrame, recipe: str = "bigram", text_col: str = "text",
              width: int = hashing.DEFAULT_WIDTH, output_col: str = "features",
              keep_terms: bool = False) -> DataFrame:
    """Add hashed term counts of the recipe as ``output_col``; no row is dropped."""
    out = recipe_terms(df, recipe, text_col, "__terms")
    out = hashing.hashed_counts(out, "__terms", output_col, width)
    if keep_terms:
        return out.withColumnRenamed("__terms", "terms")
    return out.drop("__terms")


def featurize_all(df: DataFrame, wanted: dict[str, tuple[str, int]], text_col: str = "text") -> DataFrame:
    """Add a column of hashed term counts for each (recipe, width); texts are cut into tokens once for all that clean them alike."""
    tokens, terms = {}, {}
    for recipe in dict.fromkeys(recipe for recipe, _ in wanted.values()):
        clean = recipe != "raw_bigram"
        if clean not in tokens:
            tokens[clean] = f"__tokens_{len(tokens)}"
            df = filtered_tokens(df, text_col, tokens[clean], clean=clean)
        terms[recipe] = tokens[clean]
        if recipe != "unigram":
            terms[recipe] = f"__terms_{recipe}"
            df = text.bigrams(df, tokens[clean], terms[recipe])
    for column, (recipe, width) in wanted.items():
        df = hashing.hashed_counts(df, terms[recipe], column, width)
    return df.drop(*tokens.values(), *terms.values())


def presence(features_col: str = "features"):
    """The features as bucket presence (tf = 1) for Bernoulli models."""
    return F.transform(F.col(features_col), lambda f: F.struct(
        f.getField("bucket").alias("bucket"), F.lit(1).cast("bigint").alias("tf")))
