"""Repeated passages, repeated bytes and near copies, each against a plain version over small invented texts."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import combinations

import pytest

from listenflow.llm import repeated_bytes, repeated_passages, similar_documents

WORD = r"[^\x20\x09-\x0D]+"


def invented_rows() -> list[tuple[int | None, str | None]]:
    """Texts made up for the test: shared passages, exact and near copies, odd and empty ones."""
    chance = random.Random(5)
    words = ["the", "Sea", "höhe", "日本", "x", "of", "and", "river", "stone", "!", "walk", "seven"]
    text = lambda n: " ".join(chance.choice(words) + str(chance.randrange(40)) for _ in range(n))
    passage, original = text(70), text(120)
    rows: list[tuple[int | None, str | None]] = [(i, f"{text(30)} {passage}\n{text(chance.randrange(40))}") for i in range(20)]
    for i in range(20, 50):
        copy = original.split(" ")
        for _ in range(chance.randrange(6)):
            copy[chance.randrange(len(copy))] = text(1)
        rows.append((i, " ".join(copy)))
    rows += [(50, original), (51, original), (51, original), (52, None), (53, ""), (54, " \t\n"), (55, "one two"),
             (56, "One  two"), (57, "a" * 300), (58, "ab" * 200), (59, text(3000)), (60, "x " * 120), (61, "same"), (62, "same")]
    return rows


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(invented_rows(), "doc_id long, text string")


def expected_rest(parts, length, smaller, join):
    """For each row in order: how many parts, how many removed, and a digest of the rest."""
    seen, found = {}, []
    for doc_id, units in parts:
        removed = [False] * len(units)
        for start in range(len(units) - length + 1):
            first = seen.setdefault(tuple(units[start:start + length]), (doc_id, start))
            if smaller(first, (doc_id, start)):
                removed[start:start + length] = [True] * length
        rest = join([unit for unit, gone in zip(units, removed, strict=True) if not gone])
        found.append((doc_id, len(units), sum(removed), sha256(rest).hexdigest()))
    return found


def test_passages_of_earlier_documents_go(documents):
    rows = sorted(set(invented_rows()), key=lambda row: row[0])
    expected = expected_rest([(i, re.findall(WORD, text or "")) for i, text in rows], 50,
                             lambda first, here: first[0] < here[0], lambda words: " ".join(words).encode())
    got = repeated_passages.without_repeats(documents, block_bytes=4000).drop("kept").collect()
    assert set(map(tuple, got)) == set(expected)
    assert len(got) == len(invented_rows())


def test_earlier_strings_go(documents):
    rows = sorted(set(invented_rows()), key=lambda row: row[0])
    expected = expected_rest([(i, list((text or "").encode())) for i, text in rows], 100,
                             lambda first, here: first != here, bytes)
    got = repeated_bytes.without_repeats(documents.distinct(), block_bytes=4000).drop("kept", "n_spans").collect()
    assert sorted(map(tuple, got)) == expected


def test_no_documents_no_rows(spark, documents):
    empty = documents.where("false")
    assert repeated_passages.without_repeats(empty).isEmpty()
    assert repeated_bytes.without_repeats(empty).isEmpty()
    assert similar_documents.similar_groups(empty).isEmpty()


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(WORD, re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_share_a_component(documents):
    sets = {i: shingles(text) for i, text in invented_rows()}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = similar_documents.similar_groups(documents).collect()
    assert len(got) == len(invented_rows())
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in got} == {
        i: (len(sets[i]), component[i]) for i in sets}


def test_copies_of_texts_made_of_popular_passages(spark):
    """Texts made up for the test: each holds 7 of 30 passages; 40 have a copy with one other word."""
    chance = random.Random(11)
    passages = [" ".join(f"w{chance.randrange(5000)}" for _ in range(100)) for _ in range(30)]
    texts = [" ".join(chance.sample(passages, 7)) for _ in range(400)]
    texts += [text.replace(text.split(" ")[350], "other", 1) for text in texts[-40:]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row["doc_id"]: row["component_id"] for row in similar_documents.similar_groups(rows).collect()}
    sets = [shingles(text) for text in texts]
    component = list(range(len(texts)))
    for a, b in combinations(component[:], 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            component = [component[a] if c == component[b] else c for c in component]
    assert got == dict(enumerate(component))


def test_every_link_of_a_family_around_the_limit(spark, monkeypatch):
    """Texts made up for the test: 300 copies of one text of 240 words, each with up to 30 other words, and short ones."""
    monkeypatch.setattr(similar_documents, "REGION_ROWS", 16)
    chance = random.Random(12)
    original = [f"w{chance.randrange(9000)}" for _ in range(240)]
    texts = []
    for size in [240] * 300 + [chance.randrange(1, 70) for _ in range(200)]:
        copy, edits = original[:size], chance.randrange(31 if size == 240 else 3)
        for _ in range(edits // 2 + 1 if edits else 0):
            at = chance.randrange(len(copy))
            copy[at:at + 2] = [f"x{chance.randrange(10**6)}" for _ in copy[at:at + 2]]
        texts.append(" ".join(copy))
    rows = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    got = {row["doc_id"]: row["component_id"] for row in similar_documents.similar_groups(rows).collect()}
    sets = {i: shingles(text) for i, text in enumerate(texts, 1)}
    component = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if component[a] != component[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    assert got == component
    assert 50 < len(set(component.values())) < 450


def test_rows_without_id_stay_alone(spark):
    rows = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (3, "a b c d e f")], "doc_id long, text string")
    assert sorted(similar_documents.similar_groups(rows).collect(), key=str) == [(3, 2, 3), (None, 2, None), (None, 2, None)]
