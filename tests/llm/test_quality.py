"""The factorisation machine: its pair sums, what it learns on held-out texts, odd rows."""

import os
from itertools import combinations

import numpy as np
import pytest

from sentimill.llm import jobs
from sentimill.llm.quality import FactorisationMachine, learn_quality, score_quality


def test_pairs_equal_their_sum_one_by_one():
    rng = np.random.default_rng(3)
    model = FactorisationMachine(0.2, rng.normal(size=(20, 5)))
    entry, value = np.array([1, 4, 9, 0, 4]), rng.normal(size=5)
    got = model.score(np.array([0, 3, 5]), entry, value)
    for score, rows in zip(got, (range(3), range(3, 5))):
        z = 0.2 + sum(model.table[entry[i], 0] * value[i] for i in rows) + sum(
            model.table[entry[i], 1:] @ model.table[entry[j], 1:] * value[i] * value[j] for i, j in combinations(rows, 2))
        assert score == pytest.approx(1 / (1 + np.exp(-z)))


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = jobs.document_quality(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    assert len(scored) > 50
    assert np.mean([r.predicted == r.quality for r in scored]) > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", 0), (3, "word " * 200_000, 1), (3, "word", 4), (None, "a $ b", 5)],
                                 "doc_id long, text string, n_chars int").selectExpr("*", "'clash' AS good", "1 AS score")
    labels = spark.createDataFrame([(2, 0), (3, 1), (1, None), (None, 1), (9, 1)], "doc_id long, quality int")
    for learned in (learn_quality(docs, labels), learn_quality(docs, labels.filter("quality = 1")), learn_quality(docs.filter("false"), labels)):
        got = score_quality(docs, learned).collect()
        assert sorted(r.doc_id or 0 for r in got) == [0, 1, 2, 3, 3]
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    assert score_quality(docs.filter("false").drop("n_chars"), learned).count() == 0
