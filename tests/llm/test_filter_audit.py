"""The filter audit against applying every order of the filters in plain Python; all texts are made up."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from sentimill.llm.filter_audit import audit_filters, positional_counts

COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def apply_in_every_order(docs, labels):
    """{(part, order, step): the seven counts}, by running the filters one after the other."""
    rows = []
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": doc_id is not None and any((t or "") == text and i is not None and i < doc_id for i, t, _ in docs)}
        rows.append((source or "", fails, *labels.get(doc_id, (None, None))))
    out = {}
    for part in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [r for r in left if r[1][f]]
                left = [r for r in left if not r[1][f]]
                shapley[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(r[1][f] for r in own) - len(gone),
                    sum(r[1][f] and sum(r[1].values()) == 1 for r in own), sum(r[2] == 1 for r in gone),
                    sum(r[3] == 1 for r in gone), f]
        for key, counts in out.items():
            if key[0] == part:
                counts[6] = shapley[counts[6]]
    return out


def made_up_docs(n=300):
    rng = random.Random(7)
    words = [a + b for a in ("ka", "lo", "mi", "nu", "Re", "SO") for b in "abcdefghijklmnop"]
    docs = [(0, None, "web"), (1, "", None), (2, " \t\n\x0b", ""), (3, "é" * 40 + " A", "web"), (4, "long " * 40_000, "web")]
    for i in range(5, n):
        pool = rng.sample(words, rng.choice((20, 60, 96)))
        text = rng.choice((" ", "\n", "\x85 ")).join(rng.choice(pool) for _ in range(rng.choice((10, 49, 50, 90))))
        docs.append((i, rng.choice((text, text + " $", rng.choice(docs)[1])), rng.choice(("web", "web", "mail", None))))
    return docs + [(7, docs[7][1], "web"), (None, docs[8][1], "mail")]


def test_audit_equals_running_the_filters(spark):
    docs = made_up_docs()
    labels = {i: (i % 3 and 1, i % 5 == 0 and 1 or None) for i in range(0, 250)}
    got = audit_filters(spark.createDataFrame([(*d, "clash", 1) for d in docs],
                                              "doc_id long, text string, source string, part string, failed int"),
                        spark.createDataFrame([(i, int(q), t) for i, (q, t) in labels.items()],
                                              "doc_id long, quality int, toxic int")).collect()
    want = apply_in_every_order(docs, labels)
    assert len(got) == len(want) == 3 * 600
    assert {(r["part"], r["filter_order"], r["step"]): [r[c] for c in COLUMNS] for r in got} == want


def test_audit_of_nothing(spark):
    assert audit_filters(spark.createDataFrame([], "doc_id long, text string, source string"),
                         spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 10, 1_001])
def test_carry_save_counts(n):
    words = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
    assert positional_counts(words).tolist() == [int(((words >> k) & 1).sum()) for k in range(32)]
