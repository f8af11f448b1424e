"""Naive Bayes: counts, scoring and the incremental stream against a brute-force model."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sentimill.operators import features, prepare
from sentimill.operators.naive_bayes import NaiveBayesModel, cumulative_versions, nb_counts
from sentimill.plans import naive_bayes_jobs, stream_jobs, tweet_text
from sentimill.sources.tables import read_table


def brute_scores(train_rows, feats, width=8000, kind="multinomial"):
    """Plain-Python naive Bayes class scores of one row."""
    docs = defaultdict(int)
    counts = defaultdict(lambda: defaultdict(float))
    for r in train_rows:
        docs[r["label"]] += 1
        for f in r["features"]:
            counts[r["label"]][f["bucket"]] += (f["tf"] if kind == "multinomial" else 1)
    n = sum(docs.values())
    scores = {}
    for c, n_c in docs.items():
        if kind == "multinomial":
            denom = sum(counts[c].values()) + width
            s = math.log(n_c / n)
            for f in feats:
                s += f["tf"] * math.log((counts[c].get(f["bucket"], 0) + 1) / denom)
        else:
            present = {f["bucket"] for f in feats}
            s = math.log(n_c / n)
            for j in range(width):
                q = (counts[c].get(j, 0) + 1) / (n_c + 2)
                s += math.log(q) if j in present else math.log(1 - q)
        scores[c] = s
    return scores


def brute_predict(scores):
    best = max(scores.items(), key=lambda kv: (round(kv[1], 9), -kv[0]))
    return best[0]


@pytest.fixture(scope="module")
def tiny_features(spark, tiny):
    return [r.asDict(recursive=True) for r in tweet_text.features_bigram(spark, tiny).collect()]


def test_incremental_counts_equal_one_shot(spark, tiny):
    feats = tweet_text.features_bigram(spark, tiny).filter("is_train")
    one_shot = {(r["label"], r["bucket"]): r["n"] for r in nb_counts(feats).collect()}
    per_batch = nb_counts(feats, by=["batch_id"])
    summed = defaultdict(int)
    for r in per_batch.collect():
        summed[(r["label"], r["bucket"])] += r["n"]
    assert dict(summed) == one_shot
    reparted = {(r["label"], r["bucket"]): r["n"] for r in nb_counts(feats.repartition(3)).collect()}
    assert reparted == one_shot


def test_cumulative_versions_are_running_sums(spark):
    counts = spark.createDataFrame([(1, 0, 5, 2), (3, 0, 5, 1), (3, 1, None, 4)],
                                   "batch_id long, label int, bucket int, n long")
    prior = spark.createDataFrame([(0, 5, 10), (1, 7, 1)], "label int, bucket int, n long")
    got = {(r["version"], r["label"], r["bucket"]): r["n"]
           for r in cumulative_versions(prior, counts, [1, 2, 3]).collect()}
    assert got == {(1, 0, 5): 12, (2, 0, 5): 12, (3, 0, 5): 13, (1, 1, 7): 1, (2, 1, 7): 1,
                   (3, 1, 7): 1, (3, 1, None): 4}


def test_one_shot_holdout_matches_brute_force(spark, tiny, tiny_features):
    train = [r for r in tiny_features if r["is_train"]]
    tp = fp = fn = tn = 0
    for r in tiny_features:
        if r["is_train"]:
            continue
        p = brute_predict(brute_scores(train, r["features"]))
        tp += r["label"] == 1 and p == 1
        fp += r["label"] == 0 and p == 1
        fn += r["label"] == 1 and p == 0
        tn += r["label"] == 0 and p == 0
    got = naive_bayes_jobs.nb_one_shot_holdout(spark, tiny).collect()[0]
    assert (got["tp"], got["fp"], got["fn"], got["tn"]) == (tp, fp, fn, tn)
    assert got["n_train"] == len(train)


def test_frozen_model_scores_match_brute_force(spark, tiny_features):
    train = [r for r in tiny_features if r["is_train"]]
    state = nb_counts(spark.createDataFrame(
        [(r["label"], r["features"]) for r in train], "label int, features array<struct<bucket:int,tf:bigint>>"))
    model = NaiveBayesModel.from_state(state)
    sample = tiny_features[:40]
    df = spark.createDataFrame([(i, r["features"]) for i, r in enumerate(sample)],
                               "i int, features array<struct<bucket:int,tf:bigint>>")
    got = {r["i"]: r for r in df.select("i", model.score(F.col("features"), 0).alias("s0"),
                                        model.score(F.col("features"), 1).alias("s1"),
                                        model.predict(F.col("features")).alias("p")).collect()}
    for i, r in enumerate(sample):
        want = brute_scores(train, r["features"])
        assert got[i]["s0"] == pytest.approx(want[0], rel=1e-12)
        assert got[i]["s1"] == pytest.approx(want[1], rel=1e-12)
        assert got[i]["p"] == brute_predict(want)


def test_stream_matches_brute_force_per_batch(spark, tiny, tiny_features):
    got = {r["batch_id"]: r for r in stream_jobs.nb_sentiment_stream(spark, tiny).collect()}
    by_batch = defaultdict(list)
    for r in tiny_features:
        by_batch[r["batch_id"]].append(r)
    seen_train = []
    best = 0.0
    for b in sorted(by_batch):
        rows = by_batch[b]
        seen_train += [r for r in rows if r["is_train"]]
        conf = [0, 0, 0, 0]
        for r in rows:
            if r["is_train"]:
                continue
            p = brute_predict(brute_scores(seen_train, r["features"]))
            conf[{(1, 1): 0, (0, 1): 1, (1, 0): 2, (0, 0): 3}[(r["label"], p)]] += 1
        g = got[b]
        assert (g["tp"], g["fp"], g["fn"], g["tn"]) == tuple(conf), b
        assert g["n_train"] == sum(r["is_train"] for r in rows)
        assert g["n_test"] == sum(not r["is_train"] for r in rows)
        if g["f1"] is not None:
            best = max(best, g["f1"])
        assert g["max_f1"] == pytest.approx(best)
    assert set(got) == set(by_batch)


def test_resume_after_restart_equals_unbroken_run(spark, tiny):
    unbroken = sorted(tuple(r) for r in stream_jobs.nb_sentiment_stream(spark, tiny).collect())
    resumed = sorted(tuple(r) for r in stream_jobs.resume_after_restart(spark, tiny).collect())
    assert resumed == unbroken


def test_bernoulli_stream_matches_brute_force(spark, tiny):
    kept = prepare.kept_messages(read_table(spark, tiny, "messages"))
    feats = [r.asDict(recursive=True) for r in features.featurize(kept, "unigram").collect()]
    got = {r["batch_id"]: r for r in stream_jobs.spam_bernoulli_nb_stream(spark, tiny).collect()}
    by_batch = defaultdict(list)
    for r in feats:
        by_batch[r["batch_id"]].append(r)
    seen = []
    for b in sorted(by_batch)[:30]:
        seen += [r for r in by_batch[b] if r["is_train"]]
        conf = [0, 0, 0, 0]
        for r in by_batch[b]:
            if r["is_train"]:
                continue
            p = brute_predict(brute_scores(seen, r["features"], kind="bernoulli")) if seen else 0
            conf[{(1, 1): 0, (0, 1): 1, (1, 0): 2, (0, 0): 3}[(r["label"], p)]] += 1
        assert (got[b]["tp"], got[b]["fp"], got[b]["fn"], got[b]["tn"]) == tuple(conf), b


def test_bernoulli_update_counts_documents_per_bucket(spark, odd):
    state = naive_bayes_jobs.bernoulli_nb_update(spark, odd)
    kept = prepare.kept_messages(read_table(spark, odd, "messages")).filter("is_train")
    rows = features.featurize(kept, "unigram").select("label", "features").collect()
    docs = defaultdict(int)
    per_bucket = defaultdict(int)
    for r in rows:
        docs[r["label"]] += 1
        for b in {f["bucket"] for f in r["features"]}:
            per_bucket[(r["label"], b)] += 1
    got = {(r["label"], r["bucket"]): r["docs"] for r in state.collect()}
    want = dict(per_bucket)
    want.update({(label, None): n for label, n in docs.items()})
    assert got == want


@pytest.mark.parametrize("job", ["nb_width_sweep", "nb_recipe_comparison"])
def test_comparisons_read_the_tweets_once(spark, tiny, job):
    # What is left to do reads the stored features alone.
    files = getattr(naive_bayes_jobs, job)(spark, tiny).inputFiles()
    assert files and not any("tweets" in f for f in files)
