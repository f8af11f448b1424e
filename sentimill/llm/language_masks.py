"""Language identification with n-gram filters that hold one bit for each language.

A Bloom filter for each language would need a lookup for each. Here the filters are sliced by
bit: every cell holds a mask of the languages that set it, and the conjunction of an n-gram's
cells names all languages whose filter contains it. A mask has as many 64-bit words as the
languages need. A text's n-grams are counted for each
language, the counts are corrected for the filter's false positives, and the highest share
decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentimill.llm.common import mix, slices, whole_text, written

GRAM = 4
#: Documents of each language that the filters are learned from, at most, and how often a language must
#: use an n-gram: rarer ones are mostly names and errors.
SAMPLE = 3_000
LEAST = 3
#: Parts into which a language's documents are dealt when the sample is drawn.
PARTS = 64
#: Cells for each n-gram of the largest language, and the bits that a cell's number can have.
ROOM, FEWEST_BITS, MOST_BITS = 16, 16, 21
HASHES = 3
WORD = 64
NOTHING = "und"


def letter_table() -> np.ndarray:
    """Whether each code point is a letter, one bit each."""
    return np.packbits(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))


def grams(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of lower-case letters with word ends, each one's text, and letters by text."""
    lower = [f" {t.lower()} " for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in lower])
    code = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    letter = (letters[code >> np.uint64(3)] >> (7 - (code & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
    kept = letter | np.concatenate((letter[1:], [False])) | np.concatenate(([False], letter[:-1]))
    code, owner, letter = np.where(letter, code, np.uint64(32))[kept], owner[kept], letter[kept]
    n = max(0, len(code) - GRAM + 1)
    total = np.zeros(n, np.uint64)
    for k in range(GRAM):
        total = total * np.uint64(0x110000) + code[k:k + n]
    whole = (owner[:n] == owner[GRAM - 1:]) if n else np.empty(0, bool)
    return mix(total[whole]), owner[:n][whole], np.bincount(owner[letter], minlength=len(texts))


def _cells(gram: np.ndarray, bits: int) -> list[np.ndarray]:
    return [((gram >> np.uint64(bits * k)) & np.uint64((1 << bits) - 1)).astype(np.int64) for k in range(HASHES)]


@dataclass
class LanguageModel:
    """Languages, and for each 64 of them a row of masks, one for every cell."""

    languages: list[str]
    masks: np.ndarray
    false_positives: np.ndarray
    letters: np.ndarray

    @property
    def bits(self) -> int:
        return self.masks.shape[1].bit_length() - 1

    def contained(self, gram: np.ndarray) -> Iterator[np.ndarray]:
        """For each 64 languages, the mask of those whose filter contains each n-gram."""
        for masks in self.masks:
            found = np.full(len(gram), np.iinfo(np.uint64).max, np.uint64)
            for cells in _cells(gram, self.bits):
                found &= masks[cells]
            yield found


def _count(letters: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=2 << 20):
            names = part.column("lang").to_pylist()
            order = {name: k for k, name in enumerate(sorted(set(names)))}
            gram, owner, _ = grams(part.column("text").to_pylist(), letters)
            lang = np.array([order[x] for x in names])[owner]
            for name, k in order.items():
                each, n = np.unique(gram[lang == k], return_counts=True)
                yield pa.record_batch([pa.array([name] * len(each), pa.string()), pa.array(each.view(np.int64)),
                                       pa.array(n, pa.int64())], names=["lang", "gram", "n"])
    return run


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn the filters from rows with a language.

    Of each language, the ``sample`` documents with the smallest hash of doc_id are read; its
    filter holds all n-grams that they use ``LEAST`` times or more. The filters grow with the largest
    language's n-grams. They are put together on the executors, so the driver gets one row per cell.
    """
    known = docs.filter("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    few = known.select("doc_id", "lang", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(PARTS)).alias("part"))
    for keys in (("lang", "part"), ("lang",)):
        turn = Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id")
        few = few.withColumn("turn", F.row_number().over(turn)).filter(F.col("turn") <= sample).drop("turn")
    texts = known.select("doc_id", "lang", "text").join(few.select("doc_id", "lang").distinct(),
                                                         ["doc_id", "lang"], "left_semi")
    letters = letter_table()
    counts = written(texts.select("lang", "text").mapInArrow(_count(letters), "lang string, gram long, n long")
                     .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "languages")
    # A small sample may use nothing so often; then everything counts.
    sizes = {r.lang: (r.often or r.all, LEAST if r.often else 1) for r in counts.groupBy("lang").agg(
        F.count_if(F.col("n") >= LEAST).alias("often"), F.count("*").alias("all")).collect()}
    names = sorted(sizes)
    bits = min(MOST_BITS, max(FEWEST_BITS, (ROOM * max((n for n, _ in sizes.values()), default=0)).bit_length()))
    masks = np.zeros((-(-len(names) // WORD), 1 << bits), np.uint64)
    if names:
        order = counts.sparkSession.createDataFrame(
            [(name, k // WORD, (1 << k % WORD) - (1 << 64 if k % WORD == WORD - 1 else 0), sizes[name][1])
             for k, name in enumerate(names)], "lang string, word int, mask long, least int")
        cell = F.explode(F.array(*(F.shiftrightunsigned("gram", bits * k).bitwiseAND(F.lit((1 << bits) - 1)) for k in range(HASHES))))
        found = (counts.join(F.broadcast(order), "lang").filter("n >= least").select("word", "mask", cell.alias("cell"))
                 .groupBy("word", "cell").agg(F.bit_or("mask").alias("mask")).toArrow())
        word, cells, mask = (found.column(c).to_numpy() for c in ("word", "cell", "mask"))
        masks[word, cells] = mask.view(np.uint64)
    rates = [np.mean((masks[k // WORD] >> np.uint64(k % WORD)) & np.uint64(1)) ** HASHES for k in range(len(names))]
    return LanguageModel(names, masks, np.array(rates), letters)


def _predict(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = np.array([*model.languages, NOTHING], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=2 << 20):
            texts = part.column("text").to_pylist()
            gram, owner, letters = grams(texts, model.letters)
            n = np.maximum(1, np.bincount(owner, minlength=len(texts)))
            share = np.zeros((len(texts), len(model.languages) + 1))
            for first, found in zip(range(0, len(model.languages), WORD), model.contained(gram)):
                for k, rate in enumerate(model.false_positives[first:first + WORD]):
                    bit = ((found >> np.uint64(k)) & np.uint64(1)).astype(np.float64)
                    share[:, first + k] = np.clip((np.bincount(owner, bit, len(texts)) / n - rate) / (1 - rate), 0, 1)
            best = np.where(letters > 0, share[:, :-1].argmax(axis=1) if model.languages else 0, len(names) - 1)
            score = np.where(letters > 0, share[np.arange(len(texts)), best], 0.0)
            yield pa.record_batch([part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)],
                                  names=["doc_id", "lang_pred", "score"])
    return run


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (corrected share of the text's n-grams) for every row.

    A null text or one without letters is ``und`` with score 0, and so is every text if no
    language was learned. Repeated rows come back each; an empty table gives an empty result.
    """
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        _predict(model), "doc_id long, lang_pred string, score double")
