"""Toxicity by a weighted lexicon, found by an Aho-Corasick automaton in folded text.

Folding lower-cases, strips accents, turns look-alike letters of other scripts and digits or
signs that stand for letters into plain letters, and leaves one space between words. Lexicon
terms are whole words, or word beginnings that continue, weighted by how much more often
toxic documents hold them. An exception phrase that covers a term silences it: given phrases, and
words that clean documents hold as well although they begin like a term. The summed weights
of the distinct words found and the text's length give the score through a logistic function.
"""

from __future__ import annotations

import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentimill.llm.common import drop_by_text, hashed_shingles, hashed_words, slices, whole_text, written

#: Labelled documents of each class that the lexicon is learned from, at most. They bound the lexicon.
SAMPLE = 20_000
LEAST_WEIGHT = 2.0
#: Texts are rejected from this score.
TOXIC = 0.5
#: Least weight times number of toxic documents: chance gives one term in e^20 as much.
LEAST_EVIDENCE = 20.0
BEGINNINGS = range(4, 11)
#: Letters of other scripts that look like Latin ones.
LOOKALIKES = dict(zip("аеорсухіјѕһԁԛԝвнкмтзαεοριυνκτχγ", "aeopcyxijshdqwbhkmt3aeopiuvktxy"))
#: Digits and signs that stand for letters. One stands for i and l, which count as the same.
SIGNS = {"0": "o", "1": "i", "l": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Harmless phrases around words that are insults elsewhere.
PHRASES = ("trash can", "trash bag", "trash bin", "class clown", "clown fish", "pond scum",
           "sore loser")


class _Fold(dict):
    """Translation table that works out each character once."""

    def __missing__(self, code: int) -> str:
        out = ""
        for c in unicodedata.normalize("NFKD", chr(code).lower()):
            c = LOOKALIKES.get(c, c)
            c = SIGNS.get(c, c)
            kind = unicodedata.category(c)
            out += c if kind[0] in "LN" else "" if kind in ("Mn", "Cf") else " "
        self[code] = out
        return out


_FOLD = _Fold()


def fold(text: str) -> str:
    """The folded words of a text between single spaces, with a space at both ends."""
    return f" {' '.join(text.translate(_FOLD).split())} "


@dataclass
class ToxicityModel:
    """Terms with weights; a term ending in a space is a whole word. Then the logistic fit."""

    terms: dict[str, float]
    exceptions: tuple[str, ...]
    fit: list[float] = field(default_factory=lambda: [-3.0, 1.0, 0.0])

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            found.add_word(term, (len(term), weight, term[-1] != " "))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None, False))
        if len(found):
            found.make_automaton()
        return found


def _features(automaton, text: str) -> tuple[float, float]:
    """Summed weight of the words that terms match, and the logarithm of the word count."""
    folded = fold(text)
    best: dict[int, float] = {}
    words: dict[str, float] = {}
    # Exceptions come in the order of their ends; whatever a later one covers joins those before it.
    silent: list[tuple[int, int]] = []
    if len(automaton):
        for end, (size, weight, open_end) in automaton.iter(folded):
            start = end - size + 1
            if weight is None:
                while silent and start <= silent[-1][1]:
                    start = min(start, silent.pop()[0])
                silent.append((start, end))
            elif not open_end or folded[end + 1] != " ":
                best[start] = max(best.get(start, 0.0), weight)
    for at, weight in best.items():
        k = bisect_right(silent, at, key=itemgetter(0)) - 1
        if k < 0 or at >= silent[k][1]:
            words[folded[at + 1:folded.index(" ", at + 1)]] = weight
    return sum(words.values()), float(np.log1p(folded.count(" ") - 1))


def _scorer(model: ToxicityModel) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function from texts to their features and scores."""
    automaton = model.automaton()

    def score(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        both = np.array([_features(automaton, t) for t in texts.to_pylist()])
        z = both @ np.array(model.fit[1:]) + model.fit[0]
        return both, 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    return score


def _measure(model: ToxicityModel, keep: tuple[str, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _scorer(model)
        for part in slices(batches):
            both, score = scores(part.column("text"))
            yield pa.record_batch([*(part.column(c) for c in keep), *map(pa.array, (*both.T, score))],
                                  names=[*keep, "weight", "length", "score"])
    return run


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each class that hold a term, summed over the batch."""
    from collections import Counter

    for part in slices(batches):
        seen: Counter = Counter()
        for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
            words = set(fold(text).split())
            terms = {f" {w} " for w in words}
            terms.update(f" {w[:n]}" for w in words for n in BEGINNINGS if n < len(w))
            seen.update((t, toxic) for t in terms)
        yield pa.record_batch([pa.array([t for t, _ in seen]), pa.array([y for _, y in seen], pa.int32()),
                               pa.array(seen.values(), pa.int64())], names=["term", "toxic", "n"])


def _logistic(x: np.ndarray, y: np.ndarray) -> list[float]:
    """Newton's method with a small penalty."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + 0.1 * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return w.tolist()


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the least and the greatest shingle hash, which near copies share."""
    for part in slices(batches):
        words, starts = hashed_words(part.column("text"))
        sets = [hashed_shingles(words[a:b], min(5, b - a)) for a, b in zip(starts[:-1], starts[1:])]
        marks = ([int(f(s)) >> 1 if len(s) else 0 for s in sets] for f in (np.min, np.max))
        yield pa.record_batch([*part.columns, *(pa.array(m, pa.int64()) for m in marks)],
                              names=[*part.schema.names, "least", "most"])


def _one_of_each(texts: DataFrame) -> DataFrame:
    """Drop copies and most near copies, whose words would all look like terms."""
    return (texts.mapInArrow(_marks, "text string, toxic int, least long, most long")
            .groupBy("least").agg(F.min(F.struct("most", "text", "toxic")).alias("row")).select("row.*")
            .groupBy("most").agg(F.min(F.struct("text", "toxic")).alias("row")).select("row.*"))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn terms, weights and the logistic fit from labelled documents.

    ``labels`` (doc_id, toxic) are the rows to learn from. Of each class, the ``sample`` rows
    with the smallest hash of doc_id are used. Without rows of both classes, all texts get a
    low score.
    """
    rows = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").select(
        "doc_id", F.col("toxic").cast("int").alias("toxic"))
    few = [rows.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
           for k in (0, 1)]
    texts = written(_one_of_each(
        docs.select("doc_id", whole_text().alias("text"))
        .join(F.broadcast(few[0].union(few[1])), "doc_id").select("text", "toxic")), "toxicity")
    sizes = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, ())
    counts = written(texts.mapInArrow(_terms, "term string, toxic int, n long").groupBy("term")
              .agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"),
                   F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("clean")), "toxicity")
    weight: Column = (F.log((F.col("toxic") + 0.5) / (sizes[1] + 1))
                      - F.log((F.col("clean") + 0.5) / (sizes[0] + 1)))
    top = (counts.withColumn("weight", weight).filter(
               (F.col("weight") >= LEAST_WEIGHT) & (F.col("weight") * F.col("toxic") >= LEAST_EVIDENCE)).collect())
    begin = docs.sparkSession.createDataFrame(
        [(r.term,) for r in top if r.term[-1] != " "], "begin string")
    harmless = (counts.filter(F.col("term").endswith(" ") & (F.col("clean") > 0)).filter(weight < LEAST_WEIGHT / 2)
                .select("term", F.explode(F.array(*(F.substring("term", 1, n + 1) for n in BEGINNINGS))).alias("begin"))
                .join(F.broadcast(begin), "begin", "left_semi").select("term").distinct().collect())
    model = ToxicityModel({r.term: r.weight for r in top},
                          (*(fold(p) for p in PHRASES), *(r.term for r in harmless)))
    found = texts.mapInArrow(_measure(model, ("toxic",)), "toxic int, weight double, length double, score double").collect()
    model.fit = _logistic(np.array([(r.weight, r.length) for r in found]), np.array([r.toxic for r in found]))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5) for every row.

    Null and empty texts are scored like a text without any term; repeated rows come back
    each; an empty table gives an empty result.
    """
    return (docs.select("doc_id", whole_text().alias("text"))
            .mapInArrow(_measure(model, ("doc_id",)), "doc_id long, weight double, length double, score double")
            .select("doc_id", "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the rows whose text the model rejects, columns unchanged."""
    def prepare() -> Callable[[pa.Array], np.ndarray]:
        scores = _scorer(model)
        return lambda texts: scores(texts)[1] >= TOXIC
    return drop_by_text(docs, prepare)
