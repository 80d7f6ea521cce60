"""Vector search, benchmark passages and vocabulary pieces against plain versions."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
import sentencepiece

from listenflow.llm import contamination, pieces, vector_search


@pytest.mark.parametrize("spread", [0.0, 2.0])
def test_best_products(spark, spread):
    chance = np.random.default_rng(6)
    vectors = (chance.normal(size=(400, 6)) * np.exp(spread * chance.normal(size=(400, 1)))).tolist()
    vectors[7] = vectors[8]  # a tie
    odd = [(900, None), (1000, []), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [math.nan] * 6), (903, [math.inf] * 6), (3, vectors[3])]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<double>")
    whole = np.floor(np.array(vectors) * 1024).astype(np.int64)
    expected = []
    for query in range(0, 400, 40):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort([np.arange(400), -scores]) if i != query][:10]
        expected += [(query, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    numbers = vector_search.whole_numbers(table)
    got = vector_search.top_products(numbers, numbers.where("vec_id % 40 = 0"), sample=50, block_rows=64, query_rows=4)
    assert sorted(map(tuple, got.collect())) == expected
    few = numbers.where("vec_id < 3")
    assert vector_search.top_products(few, few.where("vec_id = 0")).count() == 2


def plain_distance(a: bytes, b: bytes) -> int:
    """The fewest edits between ``a`` and a beginning of ``b``."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return min(row)


def test_edit_distance():
    chance = random.Random(7)
    for _ in range(300):
        a, b = (bytes(chance.choices(b"abc", k=chance.randrange(low, 40))) for low in (1, 0))
        assert contamination.edit_distance(a, b)[0] == plain_distance(a, b)


def test_disturbed_passages_are_found(spark):
    """Passages and deliberately corrupted copies of them, made up for the test."""
    chance = random.Random(8)
    syllables = ["ra", "ti", "so", "men", "lu", "ka", "be", "no", "vi", "du"]
    text = lambda n: " ".join("".join(chance.choices(syllables, k=chance.randrange(1, 5))) for _ in range(n))
    passages = [(i, text(35)) for i in range(10)]
    rows = []
    for i in range(200):
        copy = list(passages[i % 10][1])
        for _ in range(i % 4):
            copy[chance.randrange(len(copy))] = chance.choice("xyz")
        rows.append((i, f"{text(40)} {''.join(copy).upper()} {text(20)}"))
    clean = [(i, text(100)) for i in range(200, 260)] + [(300, None), (301, ""), (302, "short")]
    documents = spark.createDataFrame(rows + clean, "doc_id long, text string")
    table = spark.createDataFrame([*passages, (90, None), (91, "")], "item_id long, text string")
    found = {r["doc_id"]: [p["item_id"] for p in r["passages"]] for r in contamination.find_passages(documents, table).collect()}
    assert np.mean([found[i] == [i % 10] for i, _ in rows]) >= 0.95
    assert all(found[i] == [i % 10] for i, _ in rows if i % 4 == 0)
    assert all(found[i] == [] for i, _ in clean)
    none = contamination.find_passages(documents, table.where("false"))
    assert none.where("size(passages) > 0").isEmpty()


def test_pieces_equal_the_library_and_give_the_text_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, library = pieces.load_model(path), sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["", None, " ", "Hello  world\nnew  line.\t x é 漢 ", "   x", "日本語 テスト 🎉", "\x00a \x00", "ab" * 500, " " * 40 + "z",
             "newest lowest widest", "Çà et là", "the " * 300]
    documents = spark.createDataFrame([(i, text, "kept") for i, text in enumerate(texts)], "doc_id long, text string, token_ids string")
    rows = pieces.decode(pieces.encode(documents, model), model).orderBy("doc_id").collect()
    assert [row["token_ids"] for row in rows] == library.encode([text or "" for text in texts])
    assert [row["decoded"] for row in rows] == [text or "" for text in texts]
    assert pieces.encode(documents.where("false"), model).isEmpty()
