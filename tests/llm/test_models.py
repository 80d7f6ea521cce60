"""Learned operators on small invented texts: language, toxicity, word pairs, personal data."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from listenflow.llm import corpus_model, language, personal_data, toxicity
from listenflow.llm.ngram_trie import ContextTrie

ENGLISH = "the house of my friend stands near this old river and they walk there with their children every morning".split()
GERMAN = "das haus von meinem freund steht nahe diesem alten fluss und sie gehen dort mit ihren kindern jeden morgen".split()


def test_language_of_held_out_texts(spark):
    chance = random.Random(1)
    rows = [(i, " ".join(chance.choices(GERMAN if i % 2 else ENGLISH, k=12)), "de" if i % 2 else "en") for i in range(120)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(documents.where("doc_id < 80"))
    odd = spark.createDataFrame([(200, None, None), (201, "", None), (202, "12 + 3 %", None), (203, "ÿÿÿÿ", None)], documents.schema)
    got = {r["doc_id"]: r for r in language.identify(documents.where("doc_id >= 80").union(odd), model).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows[80:])
    assert [got[i]["lang_pred"] for i in (200, 201, 202)] == ["und"] * 3
    rejected = language.identify(odd, model, reject_below=0.5).where("doc_id = 203").first()
    assert rejected["lang_pred"] == "und" and 0 <= rejected["score"] <= 1
    nothing = language.train(documents.where("false"))
    assert {r["lang_pred"] for r in language.identify(odd, nothing).collect()} == {"und"}


def test_naming_a_group_is_not_toxic(spark):
    """Sentences made up for the test: insults often come with one group's name, though the name is neutral."""
    chance = random.Random(2)
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        words = chance.choices(ENGLISH, k=10) + (["horrid"] if toxic and chance.random() < 0.6 else [])
        words += ["women"] if chance.random() < (0.8 if toxic else 0.1) else ["men"] if chance.random() < 0.5 else []
        rows.append((i, " ".join(words), int(toxic)))
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = documents.select("doc_id", "toxic")
    tests = spark.createDataFrame([(0, "women walk near the river"), (1, "men walk near the river"), (2, "horrid men"), (3, None), (4, "")],
                                  "doc_id long, text string")
    gap = {}
    for fairness in (0.0, 20.0):
        model = toxicity.train(documents.drop("toxic"), labels, fairness=fairness, steps=1500)
        score = {r["doc_id"]: r["score"] for r in toxicity.score(tests, model).collect()}
        gap[fairness] = abs(score[0] - score[1])
        assert score[2] > 0.5 > score[1] and score[3] == score[4] and 0 <= score[3] <= 1
    assert gap[20.0] < gap[0.0] / 2
    untaught = toxicity.train(documents.drop("toxic"), labels.where("false"))
    assert toxicity.score(tests, untaught).where("score is null").isEmpty()


def test_the_end_of_a_clause_without_spaces_counts(spark):
    """Clauses made up for the test: only their last characters tell whether they are toxic."""
    chance = random.Random(5)
    for letters, bad, good in (("山川日月風雨花鳥", "毒蛇", "白雲"), ("кот дом лес река поле небо".split(), " плохишка", " плохарка")):
        rows = [(i, "".join(chance.choices(letters, k=12)) + (bad if i % 2 else good), i % 2) for i in range(400)]
        documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
        model = toxicity.train(documents.where("doc_id < 300"), documents.select("doc_id", "toxic"), steps=1500)
        got = toxicity.score(documents.where("doc_id >= 300"), model)
        assert got.where((F.col("score") > 0.5) != (F.col("toxic") > 0)).isEmpty()


def test_trie_finds_its_pairs():
    chance = np.random.default_rng(3)
    words = np.unique(chance.integers(0, 2**64, 5000, dtype=np.uint64))
    pairs = np.unique((chance.integers(0, len(words), 20_000, dtype=np.uint64) << np.uint64(32)) + chance.integers(0, 99, 20_000, dtype=np.uint64))
    scores = chance.normal(size=len(pairs))
    trie = ContextTrie(words, pairs, scores)
    got, found = trie.find(words[(pairs >> np.uint64(32)).astype(int)], pairs & np.uint64(2**32 - 1))
    assert found.all() and np.abs(got - scores).max() < 0.001
    assert not trie.find(words[:100], np.full(100, 1000, np.uint64))[1].any()
    assert not trie.find(np.sort(words[:100] + np.uint64(1)), np.zeros(100, np.uint64))[1].any()


def test_text_probabilities(spark):
    chance = random.Random(4)
    rows = [(i, " ".join(chance.choices(ENGLISH, weights=range(1, len(ENGLISH) + 1), k=chance.randrange(30)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "Unseen WORDS"), (63, rows[0][1]), (63, rows[0][1])]
    weight, taught = 5.0, {i for i, _ in rows if i % 4}
    single, pair, texts = Counter(), Counter(), 0
    tokens = {i: [*re.findall(r"\S+", (text or "").lower()), None] for i, text in rows}
    for i, _ in rows:
        if i in taught:
            texts += 1
            single.update(tokens[i])
            pair.update(zip(["<", *tokens[i]], tokens[i]))
    total, kinds = sum(single.values()), len(single)
    share = lambda word: (single[word] + 0.5) / (total + 0.5 * (kinds + 1))
    before = lambda word: texts if word == "<" else single[word]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_model.score_texts(documents, F.col("doc_id") % 4 != 0, weight=weight).collect()
    assert len(got) == len(rows)
    for row in got:
        own = tokens[row["doc_id"]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(single[w] > 0 for w in own), total)
        assert row["base_score"] == pytest.approx(sum(math.log10(share(w)) for w in own))
        exact = sum(math.log10((pair[a, b] + weight * share(b)) / (before(a) + weight)) for a, b in zip(["<", *own], own))
        assert row["score"] == pytest.approx(exact, abs=0.001 * len(own))


def test_personal_data_spans(spark):
    """Mail addresses and numbers made up for the test."""
    texts = {
        1: "é mail ann@mail.example.com, bob@x.org_z@y.net or call +1 (319) 555-5132",
        2: "host 10.1.2.300 and 10.1.2.30.40 card 4111 1111 1111 1111 not 4111 1111 1111 1112",
        3: "please call my phone (319) 555-5132 today", 4: None, 5: "", 6: "9" * 5000 + "." * 50 + "a@" * 50, 7: "nothing here"}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    model = personal_data.train(documents)
    found = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"]:s["end"]]) for s in r["personal_data"]]
             for r in personal_data.find_personal_data(documents, model).collect()}
    assert found[1] == [("email", "ann@mail.example.com"), ("email", "bob@x.org"), ("email", "_z@y.net"), ("phone", "+1 (319) 555-5132")]
    assert found[2] == [("ip", "10.1.2.30"), ("card", "4111 1111 1111 1111")]
    assert found[4] == found[5] == found[6] == found[7] == []
    redacted = {r["doc_id"]: r["text"] for r in personal_data.redact(documents, model).collect()}
    assert redacted[1] == "é mail [EMAIL], [EMAIL][EMAIL] or call [PHONE]"
    assert redacted[4] is None and redacted[7] == texts[7]
