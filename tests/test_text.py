"""Text stages: mention stripping, tokenizers, stop words, bigrams and hashing."""

from pyspark.sql import functions as F

from sentimill.functions import hashing, text
from sentimill.operators import features

# Made-up tweet texts for the tests.
CASES = [
    ("@bob I love this #happy day", ["", "", "love", "", "", "day"], [" ", " love", "love ", " ", " day"],
     ["bob", "i", "love", "this", "happy", "day"]),
    ("Not good - at all!", ["good", "all!"], ["good all!"], ["not", "good", "at", "all"]),
    ("fish &amp; chips", ["fish", "", ";", "chips"], ["fish ", " ;", "; chips"], ["fish", "amp", "chips"]),
    ("@a_b hi", ["", "_b", "hi"], [" _b", "_b hi"], ["a_b", "hi"]),
    ("mail me@x.com", ["mail", ".com"], ["mail .com"], ["mail", "me", "x", "com"]),
    ("Good day  ", ["good", "day"], ["good day"], ["good", "day"]),
    ("good  day", ["good", "", "day"], ["good ", " day"], ["good", "day"]),
    ("café don't", ["café"], [], ["caf", "don", "t"]),
    ("@only", [], [], ["only"]),
    ("", [""], [], []),
]


def test_filtered_tokens_bigrams_and_regex_tokens(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "text string")
    out = features.filtered_tokens(df, "text", "filtered")
    out = text.bigrams(out, "filtered", "bigrams")
    out = text.tokenize_regex(out, "text", "rx")
    got = {r["text"]: r for r in out.collect()}
    for raw, filtered, bigrams, rx in CASES:
        assert got[raw]["filtered"] == filtered, raw
        assert got[raw]["bigrams"] == bigrams, raw
        assert got[raw]["rx"] == rx, raw


def test_strip_mentions_and_remove_matches(spark):
    df = spark.createDataFrame([("@a_b hi",), ("fish &amp; chips",), ("mail me@x.com",), ("a@@b @",)], "text string")
    got = {r["text"]: (r["s"], r["m"]) for r in df.select(
        "text", text.strip_mentions(F.col("text")).alias("s"), text.remove_matches(F.col("text")).alias("m")).collect()}
    assert got["@a_b hi"] == (" _b hi", " hi")
    assert got["fish &amp; chips"] == ("fish  ; chips", "fish &amp; chips")
    assert got["mail me@x.com"] == ("mail me .com", "mail me.com")
    assert got["a@@b @"] == ("a@  @", "a ")


def test_whitespace_tokenizer_edges(spark):
    df = spark.createDataFrame([("Good day  ",), ("good  day",), ("",), (" \t ",), ("A\tB\nC",), (None,)], "text string")
    got = {r["text"]: r["tokens"] for r in text.tokenize_whitespace(df, "text", "tokens").collect()}
    assert got["Good day  "] == ["good", "day"]
    assert got["good  day"] == ["good", "", "day"]
    assert got[""] == [""]
    assert got[" \t "] == []
    assert got["A\tB\nC"] == ["a", "b", "c"]
    assert got[None] is None


def test_hash_buckets_match_hashing_tf(spark):
    expected = {"": 1372, " ": 4528, "good": 6168, "bad": 1956, "day": 1133, "love": 240,
                " love": 5388, "good day": 2727, "café": 2061, "日本語": 1400}
    df = spark.createDataFrame([(k,) for k in expected], "term string")
    got = {r["term"]: r["bucket"] for r in hashing.term_buckets(df, "term", "bucket").collect()}
    assert got == expected


def test_hashed_counts_sum_to_terms(spark):
    df = spark.createDataFrame([(["a b", "a b", "c d"],), ([],), (["", ""],)], "terms array<string>")
    rows = hashing.hashed_counts(df, "terms", "features").collect()
    for r in rows:
        assert sum(f["tf"] for f in r["features"]) == len(r["terms"])
        buckets = [f["bucket"] for f in r["features"]]
        assert buckets == sorted(buckets)
    empty = [r for r in rows if r["terms"] == []][0]
    assert empty["features"] == []
    pair = [r for r in rows if r["terms"] == ["", ""]][0]
    assert pair["features"] == [{"bucket": 1372, "tf": 2}] or [f.asDict() for f in pair["features"]] == [{"bucket": 1372, "tf": 2}]


def test_stop_word_list_size():
    from sentimill.functions.text import EXTRA_STOP_WORDS
    assert EXTRA_STOP_WORDS == ["-"]
