"""Text cleaning and tokenization, as Spark column expressions and ML transformers.

The stages match the service's feature recipe: replace mentions, hashtags and
entity names with a space, lower-case and split at single white-space characters,
drop English stop words and '-', then join adjacent tokens into bigrams. All of it
runs in the JVM (regular expressions and Spark ML transformers), so no row leaves
the executors.
"""

from __future__ import annotations

from pyspark.ml.feature import NGram, RegexTokenizer, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A mention, hashtag or HTML entity name: '@', '#' or '&' and a run of ASCII letters,
# digits or hyphens. Each match becomes one space.
MENTION_PATTERN = r"[@#&][A-Za-z0-9-]+"

# The pattern the cleaning helper deletes by default: '@' and any run of word characters.
AT_WORD_PATTERN = r"@\w*"

# Tokens dropped besides the English stop words.
EXTRA_STOP_WORDS = ["-"]


def strip_mentions(text: Column) -> Column:
    """Replace each mention, hashtag or entity name with a single space."""
    return F.regexp_replace(text, MENTION_PATTERN, " ")


def remove_matches(text: Column, pattern: str = AT_WORD_PATTERN) -> Column:
    """Delete every non-overlapping match of ``pattern`` in one left-to-right pass."""
    return F.regexp_replace(text, pattern, "")


def trim_spaces(value: Column) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and line feeds stay."""
    return F.btrim(value, F.lit(" "))


def code_points(value: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(value)


def english_stop_words() -> list[str]:
    """Spark ML's English stop-word list (181 words) plus '-'."""
    return StopWordsRemover.loadDefaultStopWords("english") + EXTRA_STOP_WORDS


def tokenize_whitespace(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Lower-case and split at each single white-space character.

    Leading and inner empty tokens stay; trailing ones are dropped. A null input
    gives null.
    """
    safe = f"__{output_col}_in"
    out = df.withColumn(safe, F.coalesce(F.col(input_col), F.lit("")))
    out = Tokenizer(inputCol=safe, outputCol=output_col).transform(out)
    return out.withColumn(output_col, F.when(F.col(input_col).isNotNull(), F.col(output_col))).drop(safe)


def tokenize_regex(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Lower-case and keep the maximal runs of ASCII word characters, in order."""
    safe = f"__{output_col}_in"
    out = df.withColumn(safe, F.coalesce(F.col(input_col), F.lit("")))
    out = RegexTokenizer(inputCol=safe, outputCol=output_col, pattern=r"\W",
                         gaps=True, minTokenLength=1, toLowercase=True).transform(out)
    return out.withColumn(output_col, F.when(F.col(input_col).isNotNull(), F.col(output_col))).drop(safe)


def remove_stopwords(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Drop stop words (ignoring case) and '-'; order, repeats and empty tokens stay."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col,
                            stopWords=english_stop_words(), caseSensitive=False).transform(df)


def bigrams(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Join each adjacent pair of tokens with one space; under two tokens give []."""
    return NGram(n=2, inputCol=input_col, outputCol=output_col).transform(df)
