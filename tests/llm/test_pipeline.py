"""The whole cleaning pipeline on a small corpus that is made up for the test."""

import os
import random

import corpus_pipeline
from sentimill.llm.word_bpe import load_tokenizer

WORDS = [a + b + c for a in ("ka", "lo", "mi", "nu") for b in ("ba", "de", "fi") for c in ("", "s", "no", "ru")]


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_every_stage_takes_effect(spark, tmp_path):
    # "blorg" is an invented insult.
    rows = {k: prose(k) + (" you blorg" if k % 2 else " you friend") for k in range(60)}
    kept = {100: prose(100), 101: prose(101), 102: "", 110: prose(110) + "!", 120: "short text", 130: prose(130, 5_000)}
    gone = {103: None, 111: prose(110) + " !", 112: prose(110) + "! more words", 113: "a " + prose(110) + "!",
            140: prose(1) + " BL0RG", 150: prose(150, 30) + " " + prose(999, 40) + " " + prose(151, 20), 151: prose(999, 40)}
    item = prose(999, 40)
    docs = [(k, t, "en", "web", len(t or ""), "clash") for k, t in {**rows, **kept, **gone}.items()]
    for name, table, schema in (
            ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long, node string"),
            ("labels", [(k, 1, k % 2) for k in range(60)], "doc_id long, quality int, toxic int"),
            ("benchmark", [(1, item), (2, None)], "item_id long, text string")):
        spark.createDataFrame(table, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    stage_rows = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, stage_rows, str(tmp_path)).columns == stage_rows.columns

    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    clean = {k: t for k, t in rows.items() if k % 2 == 0} | kept
    # Of the group of near copies the first document stays, whichever text of the exact copies it has.
    assert set(found) - {111, 110} == set(clean) - {110} and len({110, 111} & set(found)) == 1
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = load_tokenizer(f.read())
    for k, text in clean.items():
        if k in found:
            assert bytes(found[k]["decoded"]).decode() == tokenizer.decode(
                tokenizer.encode(text, add_special_tokens=False).ids, skip_special_tokens=False)
