"""Corpus operators against plain Python versions on generated rows; all texts are made up."""

import hashlib
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest

from sentimill.llm import decontaminate, exact_dedup, language_masks, near_dedup, secret_ownership, toxicity

SPACE = "[\x20\x09-\x0d]"


def generated_docs(n=250, seed=5):
    """Nulls, empty texts, copies, near copies of several degrees, repeated rows and one long text."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 6))) for _ in range(300)]
    texts = [None, "", " \n", "one", "One two", "one\ttwo", " ".join(rng.choices(vocabulary, k=40_000))]
    while len(texts) < n:
        kind = rng.random()
        if kind < 0.4 or len(texts) < 20:
            texts.append(" ".join(rng.choices(vocabulary, k=rng.randint(3, 120))))
            continue
        words = (rng.choice(texts[7:]) or "x").split()
        if kind < 0.9:
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(rng.choice((" ", "\n", "  ")).join(words))
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def rows():
    return generated_docs()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "web", "clash") for r in rows], "doc_id long, text string, source string, node string")


def test_near_duplicates_link_every_similar_pair(docs, rows):
    sets = {}
    for i, text in rows:
        words = re.split(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        words = [w for w in words if w]
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} if words else set()
    top = {i: i for i in sets}

    def root(i):
        while top[i] != i:
            i = top[i]
        return i
    for i in sets:
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) > 0:
                a, b = sorted((root(i), root(j)))
                top[b] = a
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {(i, len(s), root(i), root(i) == i) for i, s in sets.items()}
    assert sum(r[3] for r in got) < len(rows) - 30


def test_exact_duplicates_keep_the_longest_copy(docs, rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(SPACE, "", text or ""), []).append((-len(text or ""), i))
    want = {(i, min(group)[1], len(group), min(group)[1] == i, hashlib.sha256(plain.encode()).hexdigest())
            for plain, group in groups.items() for _, i in group}
    got = exact_dedup.exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert {tuple(r) for r in got.collect()} == want and len(want) > len(groups)


def test_leaks_of_every_window(spark, docs, rows):
    rng = random.Random(9)
    items = {k: " ".join((text or "").split()[3:3 + rng.randint(5, 40)]) for k, text in rng.sample(rows[7:], 12)}
    shingles = lambda words: Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
    want = set()
    for item_id, item in items.items():
        bag = shingles(item.split())
        for i, text in rows:
            words = (text or "").split()
            size = min(len(words), len(item.split()))
            for k in range(len(words) - size + 1) if bag and size > 4 else ():
                own = shingles(words[k:k + size])
                shared = (own & bag).total()
                if 100 * shared >= 75 * (own.total() + bag.total() - shared):
                    want.add((i, item_id))
                    break
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()} == want and len(want) > 12


def base_spans(text):
    found = []
    for k, (kind, pattern, least) in enumerate((
            ("assign", r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
            ("access", "(AKIA[A-Z0-9]+)", 20), ("hex", "([0-9a-f]+)", 24))):
        found += [(m.start(), k, m.end(), kind) for m in re.finditer(pattern, text, re.I if k == 0 else 0) if len(m[1]) >= least]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


def test_secrets_of_the_three_patterns(spark):
    # Invented credentials; none of them ever opened anything.
    rng = random.Random(3)
    bits = ["password = ", "TOKEN:", 'api_key"="', "apikey='", "secret", "AKIA", " é ", "\n", "=", "0f3a" * 6, "ABCD1234" * 2, "x9_/", "deadbeef"]
    texts = [None, ""] + ["".join(rng.choices(bits, k=rng.randint(1, 40))) for _ in range(300)]
    docs = spark.createDataFrame([(k, t, "a") for k, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: r for r in secret_ownership.find_secrets(docs).collect()}
    for k, text in enumerate(texts):
        want = base_spans(text or "")
        assert got[k].base_sha256 == hashlib.sha256(want.encode()).hexdigest(), text
        assert (got[k].n_assign, got[k].n_access, got[k].n_hex) == tuple(want.count(kind) for kind in ("assign", "access", "hex"))
    assert secret_ownership.find_secrets(docs.filter("false")).count() == 0


def test_a_value_in_many_repositories_is_an_example(spark):
    # An invented credential.
    rows = [(k, "password=Zx81kQpw77ab", "a", k // 2) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, repo long")
    assert {(r.n_live, r.n_copied) for r in secret_ownership.find_secrets(docs, repository="repo").collect()} == {(0, 1)}
    few = docs.filter("repo < 5")
    assert {(r.n_live, r.n_copied) for r in secret_ownership.find_secrets(few, repository="repo").collect()} == {(1, 0)}


def test_texts_full_of_matches_take_no_square_time(spark):
    # Invented credentials and an invented insult.
    docs = spark.createDataFrame([(1, "token=abcdef12345 " * 60_000, "a")], "doc_id long, text string, source string")
    start = time.monotonic()
    assert secret_ownership.find_secrets(docs).first().n_assign == 60_000
    model = toxicity.ToxicityModel({toxicity.fold("blorg"): 3.0}, (toxicity.fold("blorg bin"),))
    assert toxicity._features(model.automaton(), "blorg bin " * 200_000 + "blorg")[0] == 3.0
    assert toxicity._features(model.automaton(), "blorg bin " * 200_000)[0] == 0.0
    assert time.monotonic() - start < 60


def test_language_filters_hold_every_frequent_gram(spark):
    letters = language_masks.letter_table()
    code = np.random.default_rng(1).integers(0, 0x110000, 5_000)
    assert all((letters[c >> 3] >> (7 - (c & 7)) & 1) == chr(c).isalpha() for c in code.tolist())
    # Two invented languages; a third of all rows would be one hot group.
    rows = [(k, " ".join(random.Random(k).choices([f"{a}{b}{a}" for a in own for b in own], k=50)), lang)
            for k, (lang, own) in enumerate([("aa", "abcdefgh"), ("zz", "uvwxyz")] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_masks.learn_languages(docs)
    for k, lang in enumerate(model.languages):
        gram, _, _ = language_masks.grams([t for _, t, own in rows if own == lang], letters)
        each, n = np.unique(gram, return_counts=True)
        mask = next(model.contained(each[n >= language_masks.LEAST]))
        assert (mask >> np.uint64(k) & np.uint64(1)).all()
    assert [tuple(r)[1] for r in sorted(language_masks.predict_language(docs, model).collect())] == [r[2] for r in rows]


def test_every_fold_uses_the_id_as_text(spark):
    from sentimill.llm.jobs import fold_of

    got = spark.range(50).withColumnRenamed("id", "doc_id").select("doc_id", fold_of(5).alias("fold")).collect()
    assert all(r.fold == zlib.crc32(str(r.doc_id).encode()) % 5 for r in got)
