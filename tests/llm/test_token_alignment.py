"""Token alignment against a plain version, over small texts made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import tokenizers

from listenflow.llm import token_alignment

BYTE_MODEL, PIECE_MODEL = (os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in
                           ("byte_bpe_50k.json", "piece_bpe_32k.model"))
needs_models = pytest.mark.skipif(not os.path.exists(BYTE_MODEL), reason="TOKENIZER_DIR names no vocabularies")


def invented_texts() -> list[str | None]:
    chance = random.Random(9)
    parts = ["the ", "Übergröße ", "日本語の文。", "🙂🙂", "tokenization", "  ", "\n\n", "<|endoftext|>", "</s>", "0123456789 ", "don't ",
             "\x00", "aaaaaaaaaaaa", "́"]
    texts = ["".join(chance.choice(parts) for _ in range(chance.randrange(1, 40))) for _ in range(150)]
    return texts + [None, "", " ", "▁ is another space", texts[0], "x" * 5000, "".join(chance.choice("abcdefgh") for _ in range(5000))]


def plain(texts, a, b):
    """Groups and overlaps by comparing every token of A with every one of B in its group."""
    rows, links = [], []
    for text in texts:
        ids = [v.encode([text or ""])[0] for v in (a, b)]
        if not text or any(b"".join(v.tokens[i] for i in x) != b" " + text.encode() for v, x in zip((a, b), ids)):
            rows.append((0, 0, 0, ""))
            links.append([])
            continue
        spans = []
        for v, x in zip((a, b), ids):
            end, found = 0, []
            for i in x:
                found.append((end, end := end + len(v.tokens[i]), i))
            spans.append(found)
        cuts = sorted({end for _, end, _ in spans[0]} & {end for _, end, _ in spans[1]})
        groups, here, low = [], [], 0
        for cut in cuts:
            sides = [[x for x in side if low <= x[0] and x[1] <= cut] for side in spans]
            groups.append("|".join(",".join(str(i) for *_, i in side) for side in sides))
            here += [(x[2], y[2]) for x in sides[0] for y in sides[1] if x[0] < y[1] and y[0] < x[1]]
            low = cut
        rows.append((len(ids[0]), len(ids[1]), len(cuts), ";".join(groups)))
        links.append(here)
    holders = Counter(pair for here in links for pair in set(here))
    best = Counter()
    for (x, _), n in holders.items():
        best[x] = max(best[x], n)
    return [(*row, len(here), sum(holders[x] == best[x[0]] for x in here), sum(holders[x] for x in here))
            for row, here in zip(rows, links)]


@needs_models
def test_groups_and_links(spark):
    texts = invented_texts()
    with open(BYTE_MODEL, "rb") as a, open(PIECE_MODEL, "rb") as b:
        expected = plain(texts, token_alignment.byte_vocabulary(a.read()), token_alignment.piece_vocabulary(b.read()))
    documents = spark.createDataFrame([(i, text, i) for i, text in enumerate(texts)], "doc_id long, text string, block long")
    got = token_alignment.aligned_tokens(documents, BYTE_MODEL, PIECE_MODEL).orderBy("doc_id").collect()
    assert [(r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum) for r in got] == expected
    assert sum(row[0] > 0 for row in expected) > 100
    assert all((row["groups_sha256"] == "") == (row["n_a"] == 0) for row in got)
    assert token_alignment.aligned_tokens(documents.where("false"), BYTE_MODEL, PIECE_MODEL).isEmpty()


@needs_models
def test_byte_ids_are_those_of_the_tokenizers_library():
    tokenizer = tokenizers.Tokenizer.from_file(BYTE_MODEL)
    tokenizer.encode_special_tokens = True
    texts = [text or "" for text in invented_texts()] + [f"a{chr(c)}1{chr(c)} {chr(c)}" for c in range(0xD800)]
    texts += ["a" + " " * size + "b" for size in (9_999, 1_000_000)]
    with open(BYTE_MODEL, "rb") as file:
        got = token_alignment.byte_vocabulary(file.read()).encode(texts)
    assert got == [x.ids for x in tokenizer.encode_batch([" " + text for text in texts], add_special_tokens=False)]


def test_cuts_wherever_they_lie():
    chance = np.random.default_rng(3)
    for share in (0.0, 0.001, 0.1, 0.5, 1.0):
        a, b = (np.flatnonzero(chance.random(20_000) < 0.4) for _ in range(2))
        both = np.flatnonzero(chance.random(20_000) < share * 0.4)
        a, b = np.union1d(np.setdiff1d(a, b), both), np.union1d(np.setdiff1d(b, a), both)
        low, high = np.array([0, 700, 700]), np.array([700, 700, len(a)])
        assert (token_alignment.shared_cuts(a, b, low, high) == np.flatnonzero(np.isin(a, b))).all()
