"""Hard negatives against scoring every pair in plain Python; all vectors are made up."""

import math
import random

import pytest
from pyspark.sql import functions as F

from sentimill.llm import hard_negatives
from sentimill.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, windows string, score double"


def score_all_pairs(rows, every):
    """All result rows, by ranking every other row for each anchor."""
    usable = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            found = (label, [math.floor(256 * x) for x in vector])
            usable[i] = min(usable.get(i, found), found)
    out = set()
    for a, (label, vector) in usable.items():
        if a % every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, own == label)
                        for i, (own, v) in usable.items() if i != a)
        for p, positive in [(-s, i) for s, i, same in ranked if same][:5]:
            fit = [(-s, i) for s, i, same in ranked if not same and 50 * p <= 100 * -s <= 95 * p][:3]
            out |= {(a, positive, k, i, p, s) for k, (s, i) in enumerate(fit, 1)}
    return out


def vectors(n, width, labels, seed):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.1) for _ in range(width)] for _ in range(5)]
    for i in range(n):
        centre = rng.choice(centres)
        vector = [struct_float(c + rng.gauss(0, 0.06) * (k < width / 2)) for k, c in enumerate(centre)]
        yield i, min(rng.randrange(2 * labels), labels) if labels else 0, vector


def struct_float(x):
    """The nearest 32-bit float."""
    import struct
    return struct.unpack("f", struct.pack("f", x))[0]


ODD = [(901, None, [0.1] * 16), (902, 1, None), (903, 1, [None] * 16), (904, 1, [float("nan")] * 16), (None, 1, [0.1] * 16),
       (905, 1, [float("inf")] + [0.0] * 15), (910, 1, []), (911, 1, [0.5]), (920, 2, [0.0] * 16), (0, 9, [0.3] * 16)]


@pytest.mark.parametrize("n, labels", [(800, 4), (300, 150), (40, 0)])
def test_equal_to_scoring_all_pairs(spark, n, labels):
    rows = list(vectors(n, 16, labels, n))
    rows += ODD + [(i + 2_000, label, v) for i, label, v in rows[:60]] + rows[:20]
    got = mine_hard_negatives(spark.createDataFrame([(*r, "clash", 1.0) for r in rows], SCHEMA), F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in got.collect()]
    want = score_all_pairs(rows, 10)
    assert len(got) == len(want) and set(got) == want
    assert want or not labels


def test_one_group_and_many_give_the_same(spark, monkeypatch):
    rows = spark.createDataFrame([(*r, "clash", 1.0) for r in vectors(600, 16, 3, 5)], SCHEMA)
    found = []
    for groups in (1, 7):
        monkeypatch.setattr(hard_negatives, "GROUPS", groups)
        found.append({tuple(r) for r in mine_hard_negatives(rows, F.col("vec_id") % 20 == 0).collect()})
    assert found[0] == found[1] and found[0]


def test_nothing_to_mine(spark):
    rows = spark.createDataFrame([(1, 1, [0.5], "", 0.0)], SCHEMA)
    assert mine_hard_negatives(rows.filter("false"), F.lit(True)).count() == 0
    assert mine_hard_negatives(rows, F.lit(True)).count() == 0
    assert mine_hard_negatives(rows, F.lit(False)).count() == 0
