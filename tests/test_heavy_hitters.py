"""Approximate top terms: Misra-Gries bounds against exact counts."""

from collections import Counter

import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sentimill.operators import heavy_hitters
from sentimill.operators.heavy_hitters import approx_top_terms, capacity_for, reduce_counters
from sentimill.plans import tweet_text


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=50), min_size=0, max_size=40),
       st.integers(min_value=1, max_value=10))
def test_reduce_counters_keeps_at_most_capacity_and_never_raises(counts, capacity):
    s = pd.Series(counts, index=[f"t{i}" for i in range(len(counts))], dtype="int64")
    out = reduce_counters(s, capacity)
    # All places are used, so equally frequent terms leave counters of zero rather than none.
    assert len(out) == min(capacity, len(counts))
    assert (out >= 0).all()
    for term, n in out.items():
        assert n <= s[term]
    # The cut is the (capacity + 1)-th largest count, at most total / (capacity + 1).
    cut = 0 if len(s) <= capacity else sorted(counts, reverse=True)[capacity]
    assert cut * (capacity + 1) <= sum(counts)
    for term, n in s.items():
        assert out.get(term, 0) >= n - cut


def _check_against_exact(result, exact_counts, k, relative_error):
    """Contract of approx_top_terms, checked against exact counts per key."""
    for key, counts in exact_counts.items():
        total = sum(counts.values())
        e = relative_error * total
        got = sorted([r for r in result if r["key"] == key], key=lambda r: r["rank"])
        assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
        assert len(got) == min(k, len(counts))
        for r in got:
            assert counts[r["term"]] - e <= r["n_est"] <= counts[r["term"]]
        assert [r["n_est"] for r in got] == sorted((r["n_est"] for r in got), reverse=True)
        ordered = sorted(counts.values(), reverse=True)
        kth = ordered[min(k, len(ordered)) - 1]
        must = {t for t, n in counts.items() if n > kth + 2 * e}
        assert must <= {r["term"] for r in got}


def test_approx_top_terms_bounds_with_a_hot_key_and_odd_rows(spark):
    # A hot key with most rows, a skewed vocabulary, empty and null term lists and a
    # null key; split over several partitions so summaries are merged.
    rows = []
    for i in range(3000):
        terms = [f"w{i % 7}", f"w{(i * 31) % 97}", f"rare{i}"]
        if i % 5 == 0:
            terms.append("hot")
        rows.append(("a", terms))
    for i in range(400):
        rows.append(("b", [f"v{i % 3}", f"v{i % 41}"]))
    rows += [("b", []), ("a", None), (None, ["x", "x", "y"])]
    df = spark.createDataFrame(rows, "key string, terms array<string>").repartition(5)
    k, rel = 5, 0.01
    result = [r.asDict() for r in approx_top_terms(df, ["key"], "terms", k, rel).collect()]
    exact = {}
    for key, terms in rows:
        for t in terms or []:
            exact.setdefault(key, Counter())[t] += 1
    # Summaries have capacity_for(rel) = 100 counters: with 3 000+ distinct terms under
    # key "a" the cut is exercised.
    assert capacity_for(rel) == 100
    _check_against_exact(result, exact, k, rel)


def test_approx_top_bigrams_match_exact_within_bounds(spark, odd):
    k, rel = 20, 0.001
    exact_rows = tweet_text.top_bigrams_per_class(spark, odd, k=10**9).collect()
    exact = {}
    for r in exact_rows:
        exact.setdefault(r["label"], Counter())[r["bigram"]] = r["n"]
    approx = [dict(key=r["label"], rank=r["rank"], term=r["bigram"], n_est=r["n_est"])
              for r in tweet_text.approx_top_bigrams_per_class(spark, odd, k, rel).collect()]
    _check_against_exact(approx, exact, k, rel)


def test_counters_are_not_cut_for_every_batch(monkeypatch):
    cuts = []
    monkeypatch.setattr(heavy_hitters, "reduce_counters", lambda n, capacity: cuts.append(1) or reduce_counters(n, capacity))
    batches = [pa.RecordBatch.from_pydict({"key": [k % 20 for k in range(100)], "terms": [[f"w{k}", f"x{b}"] for k in range(100)]})
               for b in range(50)]
    schema = pa.schema({"key": pa.int64(), "term": pa.string(), "n_est": pa.int64()})
    found = pa.Table.from_batches(heavy_hitters._summarize(["key"], "terms", 1000, schema)(iter(batches)))
    assert sum(found["n_est"].to_pylist()) == 10_000
    # Twenty keys, each cut once.
    assert len(cuts) == 20


def test_summary_merges_what_it_gathered(monkeypatch):
    monkeypatch.setattr(heavy_hitters, "PENDING_COUNTERS", 30)
    batches = [pa.RecordBatch.from_pydict({"key": [None, "a"], "terms": [["x", "x"], ["x", f"rare{b}"]]}) for b in range(40)]
    schema = pa.schema({"key": pa.string(), "term": pa.string(), "n_est": pa.int64()})
    found = pa.Table.from_batches(heavy_hitters._summarize(["key"], "terms", 10, schema)(iter(batches))).to_pylist()
    counts = {(r["key"], r["term"]): r["n_est"] for r in found}
    assert counts[None, "x"] == 80
    assert 40 - 80 / 11 <= counts["a", "x"] <= 40
    assert len(counts) <= 11
