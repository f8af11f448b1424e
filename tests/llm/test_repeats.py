"""Removal of repeated passages against looking up every 200-byte string; all texts are made up."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from sentimill.llm import suffix_dedup
from sentimill.llm.suffix_dedup import LENGTH, remove_repeats, repeated_windows


def without_repeats(texts):
    """Per text its size, removed bytes, runs of them and the hash of what is left."""
    seen = Counter(t[p:p + LENGTH] for t in texts for p in range(len(t) - LENGTH + 1))
    for t in texts:
        gone = bytearray(len(t))
        for p in range(len(t) - LENGTH + 1):
            if seen[t[p:p + LENGTH]] > 1:
                gone[p:p + LENGTH] = b"\1" * LENGTH
        left = bytes(c for c, g in zip(t, gone) if not g)
        yield len(t), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(left).hexdigest()


def made_up_texts():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, page = prose(70), prose(400)
    texts = [None, "", "short", "x" * 199, "x" * 200, "x" * 201, "ab" * 400, page, page]
    for _ in range(40):
        words = page.split()
        for k in rng.sample(range(len(words)), rng.randint(1, 6)):
            words[k] = word()
        texts.append(" ".join(words))
    texts += [f"{prose(rng.randint(0, 60))} {passage[rng.randint(0, 40):]} {prose(rng.randint(0, 60))}" for _ in range(60)]
    return texts + [prose(3_000), prose(200) + passage + prose(5) + passage]


@pytest.mark.parametrize("group", [suffix_dedup.GROUP, 3, 0])
def test_equal_to_looking_up_every_string(spark, monkeypatch, group):
    monkeypatch.setattr(suffix_dedup, "GROUP", group)
    texts = made_up_texts()
    rows = [(k % 100, t, "clash") for k, t in enumerate(texts)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, doc string")).collect()
    want = [(k % 100, *w) for k, w in enumerate(without_repeats([(t or "").encode() for t in texts]))]
    assert Counter(tuple(r)[:5] for r in got) == Counter(want)


def test_equal_identifiers_of_different_strings_are_told_apart(monkeypatch):
    rng = np.random.default_rng(2)
    one, two = rng.integers(0, 256, (2, LENGTH), dtype=np.uint8)
    data = np.concatenate((one, two, one, two, rng.integers(0, 256, LENGTH, dtype=np.uint8)))
    monkeypatch.setattr(suffix_dedup, "bucket_ids", lambda data, seed=1: (np.zeros(len(data), np.uint64), None))
    assert sorted(repeated_windows(data, np.arange(0, len(data), LENGTH))) == [0, 200, 400, 600]
