"""Removal of repeated lines against a plain version, over small texts made up for the test."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa

from listenflow.llm import repeated_lines

SPACE = " \t\n\v\f\r"


def invented_rows() -> list[tuple[int | None, str | None]]:
    chance = random.Random(3)
    common = ["All rights reserved.", "  all RIGHTS reserved.\t", "HÖHE über dem Meer", "höhe über dem meer", "short", "日本語の長い一行です。",
              "日本語の長い一行です", "", "  ", "\r", "0123456789", "012345678", "x" * 5000]
    rows = [(i, "\n".join(chance.choice(common) if chance.random() < .5 else f"line {chance.randrange(10**6)} of {i}"
                          for _ in range(chance.randrange(12)))) for i in range(300)]
    return rows + [(300, None), (301, ""), (302, "\n\n"), (5, "All rights reserved.\nanother row of document five"),
                   (303, "repeated at home\nrepeated at home"), (None, "repeated at home"), (None, None)]


def plain(rows, min_chars=10):
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))
    last = float("inf")
    first: dict[str, float] = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), last), last if doc is None else doc)
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or first[key(x)] >= (last if doc is None else doc)]
        yield doc, len(lines), len(lines) - len(kept), sha256("\n".join(kept).encode()).hexdigest()


def test_lines_of_earlier_documents_go(spark):
    rows = invented_rows()
    documents = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, block string")
    got = repeated_lines.without_repeated_lines(documents, block_bytes=3000)
    assert sorted(map(tuple, got.drop("kept").collect()), key=str) == sorted(plain(rows), key=str)
    first = got.where("doc_id = 303").first()
    assert bytes(first["kept"]) == b"repeated at home\nrepeated at home"


def test_no_documents_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_lines.without_repeated_lines(empty).isEmpty()


def test_filters_never_miss_a_repeat():
    chance = np.random.default_rng(1)
    sent = [np.unique(chance.integers(0, 30_000, 4000, np.uint64)) * np.uint64(0x9E3779B97F4A7C15) for _ in range(6)]
    every, times = np.unique(np.concatenate(sent), return_counts=True)
    table = pa.table({"shard": [0] * 6, "block": list(range(6)), "hashes": [x.tobytes() for x in sent],
                      "several": [np.packbits(np.zeros(len(x), bool)).tobytes() for x in sent]})
    wrong = 0
    for hashes, bits in zip(sent, repeated_lines.seen_again(table).column("suspected").to_pylist(), strict=True):
        suspected = np.unpackbits(np.frombuffer(bits, np.uint8))[:len(hashes)].astype(bool)
        repeated = np.isin(hashes, every[times > 1])
        assert suspected[repeated].all()
        wrong += (suspected & ~repeated).sum()
    assert wrong < 0.02 * len(every)
