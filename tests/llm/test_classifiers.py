"""Toxicity, quality and language: accuracy on texts that were not learned from, and odd inputs."""

from __future__ import annotations

import random

import numpy as np
from helpers import documents, words

from fareflow.llm import language, quality, toxicity


def store(spark, folder, texts, langs=None, **labels):
    documents(spark, texts, langs=langs).write.parquet(f"{folder}/documents.parquet")
    rows = [(i, *(int(v[i]) for v in labels.values())) for i in range(len(texts))]
    spark.createDataFrame(rows, ", ".join(["doc_id long", *(f"{k} int" for k in labels)])).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_toxic_texts_are_told_apart(spark, tmp_path):
    rng = random.Random(4)
    texts, toxic = [], []
    for i in range(600):
        own = words(i, rng.randrange(20, 200))
        toxic.append(i % 4 == 0)
        for _ in range(3 * toxic[-1]):  # made-up insults with changing endings
            own.insert(rng.randrange(len(own)), rng.choice(["Grumblo", "zorkfi"]) + rng.choice(["n", "st", "mar", "!"]))
        texts.append(" ".join(own))
    folder = store(spark, tmp_path, [*texts, None, ""], toxic=[*toxic, 0, 0])
    got = {r.doc_id: r for r in toxicity.toxicity_scores(spark, folder).collect()}
    kept = [i for i in range(600) if got[i].held_out]
    assert 120 < len(kept) < 280
    assert np.mean([got[i].predicted == toxic[i] for i in kept]) > 0.97
    assert got[600].score == got[601].score < 0.7
    docs = documents(spark, texts).withColumnRenamed("source", "toxicity")
    left = toxicity.drop_toxic(spark, docs, folder)
    assert left.columns == docs.columns and abs(left.count() - 450) < 10


def test_without_labels_every_text_gets_a_score(spark, tmp_path):
    folder = store(spark, tmp_path, ["a b", None], toxic=[0, 0], quality=[1, 1])
    empty = spark.read.parquet(f"{folder}/labels.parquet").limit(0)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert toxicity.score(docs, toxicity.fit(docs, empty.selectExpr("doc_id", "toxic AS label"))).where("score < 0.01").count() == 2
    stats = quality.described(docs)
    model = quality.fit(stats.selectExpr("stats", "1D AS label").limit(0))
    assert [r.score for r in quality.scored(stats, model, ["doc_id"]).collect()] == [0.5, 0.5]


def test_junk_texts_score_low(spark, tmp_path):
    rng = random.Random(6)
    texts, good = [], []
    for i in range(600):
        own = words(i, rng.randrange(5, 200))
        good.append(i % 3 > 0)
        texts.append(" ".join(own) + "." if good[-1] else "$$$ ".join(own).upper())
    folder = store(spark, tmp_path, [*texts, None, ""], quality=[*good, 0, 0])
    got = {r.doc_id: r for r in quality.quality_scores(spark, folder).collect()}
    kept = [i for i in range(600) if got[i].held_out]
    assert np.mean([got[i].predicted == good[i] for i in kept]) > 0.97
    assert all(0 <= r.score <= 1 for r in got.values()) and len(got) == 602


def test_isotonic_pools_falling_neighbours():
    raw, share = quality.isotonic(np.arange(4.0), np.full(4, 10.0), np.array([1.0, 6.0, 4.0, 9.0]))
    assert raw.tolist() == [0, 0, 1, 2, 3, 3]
    assert share.tolist() == [1.5 / 11, 1.5 / 11, 10.5 / 21, 10.5 / 21, 9.5 / 11, 9.5 / 11]


def test_languages_are_told_apart(spark, tmp_path):
    rng = random.Random(8)
    sounds = {"aa": ["ka", "to", "mi"], "bb": ["schu", "ber", "tz"], "cc": ["ño", "ka", "ción"]}  # made-up languages
    langs = [rng.choice(list(sounds)) for _ in range(400)]
    texts = [" ".join("".join(rng.choice(sounds[g]) for _ in range(3)) for _ in range(rng.randrange(3, 60))) for g in langs]
    docs = documents(spark, [*texts, None, "", "12 ?!", "Ω"], langs=[*langs, "aa", None, "bb", None])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in language.document_languages(spark, str(tmp_path)).collect()}
    kept = [i for i in range(400) if got[i].held_out]
    assert np.mean([got[i].lang_pred == langs[i] for i in kept]) > 0.97
    assert [got[i].lang_pred for i in (400, 401, 402)] == ["und"] * 3
    assert got[403].lang_pred in sounds and len(got) == 404
    assert language.identify(docs, language.learn(docs.limit(0))).where("lang_pred = 'und'").count() == 404


def test_texts_of_one_to_three_letters_have_a_language(spark):
    texts = ["a ka mi. a to", "ø blå. ø sjø"] * 20  # made-up languages
    model = language.learn(documents(spark, texts, langs=["aa", "bb"] * 20))
    got = language.identify(documents(spark, ["ø", "sjø", "a", "mi"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["bb", "bb", "aa", "aa"] and all(r.score > 0 for r in got)
