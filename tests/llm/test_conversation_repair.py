"""Repair of conversations against a search over all edits, on short conversations made up for the test."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256

import pytest

from listenflow.llm import conversation_repair as repair

SPACE = " \t\n\v\f\r"


def turns_of(rows):
    return sorted(((turn, role if role is not None else " ", text if text is not None else " ") for turn, role, text in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode()))


def plain(rows):
    """Faults, and the cheapest edits by a best-first search over (turns done, roles so far)."""
    rows = turns_of(rows)
    faults, seen = [], set()
    for _, role, text in rows:
        said = text.strip(SPACE)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else
                      "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, state, kept = heapq.heappop(heap)
        if at == len(rows) and state in ("", "a"):
            break
        if (at, state) in done:
            continue
        done.add((at, state))
        due = "assistant" if state == "u" else "user"
        heapq.heappush(heap, (cost + 5, audit + "I", at, due[0], (*kept, f"{due}:")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, state, kept))
            if faults[at] in (None, "truncated"):
                more = 5 if faults[at] else 0
                heapq.heappush(heap, (cost + 1 + more, audit + "R", at + 1, due[0], (*kept, f"{due}:{text}")))
                if role[:1] == due[0] or (role[:1] == "s" and state == ""):
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, role[0], (*kept, f"{role}:{text}")))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *[faults.count(x) for x in ("blank", "duplicate", "truncated")], illegal, cost, audit,
            sha256("\n".join(kept).encode()).hexdigest())


def invented_conversations():
    chance = random.Random(8)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Hello.", "Yes!", "And then", "", " \n", None, "Why? ", "日本。", "Fine."] + [f"Number {i}." for i in range(12)]
    found = {}
    for conv_id in range(250):
        size = chance.randrange(1, 10)
        found[conv_id] = [(chance.choice([None, *range(12)]) if conv_id % 3 else i,
                           ("user", "assistant")[i % 2] if chance.random() < .6 else chance.choice(roles), chance.choice(texts))
                          for i in range(size)]
    found[None] = [(0, "user", "Hello."), (1, "assistant", "Hello.")]
    return found


@pytest.fixture(scope="module")
def conversations():
    return invented_conversations()


def test_cheapest_repair(spark, conversations):
    rows = [(conv_id, *turn, 1) for conv_id, turns in conversations.items() for turn in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, row int")
    got = {row[0]: tuple(row[1:]) for row in repair.repair_report(frame).collect()}
    assert got == {conv_id: plain(turns) for conv_id, turns in conversations.items()}


def test_conversation_in_several_runs(spark, monkeypatch):
    chance = random.Random(2)
    turns = [(i, chance.choice(["user", "assistant"]), f"Turn {i}" + chance.choice([".", ".", ""])) for i in range(9000)]
    frame = spark.createDataFrame([(7, *turn) for turn in turns], "conv_id long, turn long, role string, text string")
    (got,) = repair.repair_report(frame).collect()
    assert tuple(got[1:]) == plain(turns)


def test_conversations_without_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_report(none).isEmpty()
    ids = spark.createDataFrame([(4,), (4,)], "conv_id long")
    assert [tuple(row) for row in repair.repair_report(none, ids).collect()] == [(4, 0, 0, 0, 0, 0, 0, "", sha256().hexdigest())]


def test_grammar_gives_the_sequences_back():
    chance = random.Random(4)
    sequences = ["".join(chance.choice("uad") for _ in range(chance.randrange(1, 60))) for _ in range(80)] + ["u" * 33]
    short, rules = repair.grammar(sequences)
    spelled = list(repair.SYMBOLS)
    for left, right in rules:
        spelled.append(spelled[left] + spelled[right])
    assert ["".join(spelled[code] for code in codes) for codes in short] == sequences
    assert sum(map(len, short)) < sum(map(len, sequences)) / 2
    assert all(re.fullmatch("[uad]+", rule) for rule in spelled[len(repair.SYMBOLS):])
