"""Repair the turns of conversations with as few edits as possible.

A repaired conversation has an optional system turn, then user and assistant in turns, and ends with the assistant.
A turn becomes one symbol: its role's initial and whether it must go or is cut short. All that the repair needs to know about
a run of symbols is its transfer matrix: for each role before the run and each role after it, the cheapest edits and
their cost. The matrix of two runs in a row is the min-plus product of theirs, so runs that many conversations
share are found as the rules of one Re-Pair grammar and worked out once, and a long conversation needs no more memory at a
time than a short one has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenflow.llm.components import stored

#: What an edit costs; a turn that is cut short and stays costs more.
KEEP, REROLE, DELETE, INSERT, STAYS_TRUNCATED = 0, 1, 2, 5, 5

WHITE_SPACE = " \t\n\v\f\r"

#: States: nothing yet, after the system turn, after a user's, after the assistant's; and the role that leads on.
STATES = range(4)
LEADS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ENDS = (0, 3)

#: A turn that must go, whatever its role. Others are their role's initial, a capital when cut short.
MUST_GO = "d"
SYMBOLS = MUST_GO + "suaxSUAX"

#: Turns of a conversation that are handled as one sequence.
RUN = 4096
#: Pairs of symbols are replaced while each pass over the sequences replaces one place in so many.
WORTH_A_PASS = 256

Rope = "str | tuple[Rope, Rope]"
Edits = tuple[int, Rope]
Matrix = list[list[Edits | None]]


def _text(rope: Rope) -> str:
    """The letters of a rope: a text, or two ropes in a row."""
    found, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            found.append(part)
        else:
            left += part[1], part[0]
    return "".join(found)


def _comes_first(a: Rope, b: Rope) -> bool:
    """Is rope ``a`` before ``b`` in the order of texts? Parts that both share are not read.

    Edits of equal cost for the same turns never continue each other, so one that has ended is equal.
    """
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, str) and isinstance(y, str):
            size = min(len(x), len(y))
            if x[:size] != y[:size]:
                return x[:size] < y[:size]
            left += [x[size:]] if x[size:] else []
            right += [y[size:]] if y[size:] else []
        else:
            left += [x] if isinstance(x, str) else [x[1], x[0]]
            right += [y] if isinstance(y, str) else [y[1], y[0]]
    return False


def _cheaper(a: Edits | None, b: Edits | None) -> Edits | None:
    if a is None or b is None:
        return a or b
    return b if b[0] < a[0] or (b[0] == a[0] and _comes_first(b[1], a[1])) else a


def _times(a: Matrix, b: Matrix) -> Matrix:
    """The cheapest edits through both runs, for each state before and after."""
    out: Matrix = [[None] * len(STATES) for _ in STATES]
    for start in STATES:
        for middle in STATES:
            first = a[start][middle]
            for end in STATES if first else ():
                second = b[middle][end]
                if second:
                    both = first[0] + second[0], (first[1], second[1]) if first[1] and second[1] else first[1] or second[1]
                    out[start][end] = _cheaper(out[start][end], both)
    return out


def _matrix(edits: Iterable[tuple[int, int, int, str]]) -> Matrix:
    out: Matrix = [[None] * len(STATES) for _ in STATES]
    for start, end, cost, letter in edits:
        out[start][end] = _cheaper(out[start][end], (cost, letter))
    return out


#: Any number of new turns.
_ONE_OR_NONE = _matrix([(s, s, 0, "") for s in STATES] + [(s, to, INSERT, "I") for (s, r), to in LEADS.items() if r != "s"])
INSERTS = reduce(_times, [_ONE_OR_NONE] * len(STATES))


def _turn_matrix(symbol: str) -> Matrix:
    """What can become of one turn, and of new ones after it."""
    edits = [(s, s, DELETE, "D") for s in STATES]
    if symbol != MUST_GO:
        more = STAYS_TRUNCATED if symbol.isupper() else 0
        edits += [(s, to, KEEP + more, "K") for (s, role), to in LEADS.items() if role == symbol.lower()]
        edits += [(s, to, REROLE + more, "R") for (s, role), to in LEADS.items() if role != "s"]
    return _times(_matrix(edits), INSERTS)


def grammar(sequences: list[str]) -> tuple[list[np.ndarray], list[tuple[int, int]]]:
    """Re-Pair: replace the most frequent pair of symbols by a new one, again and again.

    Returns the shortened sequences and the pair behind each new symbol; numbers below ``len(SYMBOLS)`` are those of turns.
    """
    codes = {symbol: code for code, symbol in enumerate(SYMBOLS)}
    line = np.array([code for sequence in sequences for code in [*map(codes.__getitem__, sequence), -1]], np.int64)
    rules: list[tuple[int, int]] = []
    while True:
        size = len(SYMBOLS) + len(rules)
        pairs = np.where((line[:-1] >= 0) & (line[1:] >= 0), line[:-1] * size + line[1:], size * size)
        times = np.bincount(pairs, minlength=size * size + 1)[:-1]
        best = int(times.argmax())
        if times[best] < 2 or times[best] * WORTH_A_PASS < len(line):
            ends = np.flatnonzero(line < 0)
            return [part[part >= 0] for part in np.split(line, ends)[:-1]], rules
        places = np.flatnonzero(pairs == best)
        new_run = np.diff(places, prepend=-2) > 1  # of three equal symbols in a row, only two make a pair
        order = np.arange(len(places))
        places = places[(order - np.maximum.accumulate(np.where(new_run, order, 0))) % 2 == 0]
        rules.append(divmod(best, size))
        line[places] = size
        line = np.delete(line, places + 1)


def sequence_matrices(sequences: set[str]) -> dict[str, Matrix]:
    """Each sequence's transfer matrix; what they have in common is worked out once."""
    named = sorted(sequences)
    short, rules = grammar(named)
    known = [_turn_matrix(symbol) for symbol in SYMBOLS]
    for left, right in rules:
        known.append(_times(known[left], known[right]))
    found = {}
    for name, codes in zip(named, short, strict=True):
        parts = [known[code] for code in codes]
        while len(parts) > 1:
            parts = [_times(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        found[name] = parts[0]
    return found


def cheapest(matrix: Matrix) -> tuple[int, str]:
    """The cost and the letters of the edits that make a whole conversation right."""
    whole = _times([INSERTS[0], *[[None] * len(STATES)] * 3], matrix)[0]
    cost, letters = reduce(_cheaper, [whole[state] for state in ENDS])
    return cost, _text(letters)


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs (conv_id, symbols) in order to one row of edits for each conversation."""
    conversation, matrix, schema = None, None, pa.schema([("conv_id", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])
    for batch in batches:
        ids, sequences = batch.column("conv_id").to_pylist(), batch.column("symbols").to_pylist()
        shared, done = sequence_matrices(set(sequences)), []
        for conv_id, symbols in zip(ids, sequences, strict=True):
            if matrix is not None and conv_id == conversation:
                matrix = _times(matrix, shared[symbols])
                continue
            if matrix is not None:
                done.append((conversation, *cheapest(matrix)))
            conversation, matrix = conv_id, shared[symbols]
        yield pa.record_batch(list(zip(*done, strict=True)) or [[]] * 3, schema=schema)
    if matrix is not None:
        yield pa.record_batch([[x] for x in (conversation, *cheapest(matrix))], schema=schema)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order, each conversation's after a row 0 with its edits as text, to the repaired turns."""
    letters, at, before = "", 0, ""
    for batch in batches:
        out = []
        for conv_id, row, role, text in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
            if row == 0:
                letters, at, before, place = text, 0, "", 0
            else:
                if letters[at] != "D":
                    role = role if letters[at] == "K" else "assistant" if before == "u" else "user"
                    before, place = role[0], place + 1
                    out.append((conv_id, place, role, text))
                at += 1
            while letters[at:at + 1] == "I":
                role = "assistant" if before == "u" else "user"
                before, place, at = role[0], place + 1, at + 1
                out.append((conv_id, place, role, ""))
        yield pa.record_batch(list(zip(*out, strict=True)) or [[]] * 4, schema=pa.schema(
            [("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())]))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns in order to a digest of each conversation, ``role:text`` on a line for each turn."""
    conversation, digest, schema = None, None, pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
    for batch in batches:
        done = []
        for conv_id, place, role, text in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
            if place == 1:
                if digest:
                    done.append((conversation, digest.hexdigest()))
                conversation, digest = conv_id, sha256()
            digest.update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode())
        yield pa.record_batch(list(zip(*done, strict=True)) or [[]] * 2, schema=schema)
    if digest:
        yield pa.record_batch([[conversation], [digest.hexdigest()]], schema=schema)


def marked_turns(conversations: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) with their row in the conversation, first fault and symbol.

    Rows are in order of turn (null first), then role and text. A null role or text counts as one space. ``fault`` is
    blank (no text), duplicate (an earlier row has the same role and text), truncated (no full stop, exclamation or
    question mark at the end) or null.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                                 F.coalesce("text", F.lit(" ")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("row")
    said = F.rtrim("text", F.lit(WHITE_SPACE))
    initial = F.substring("role", 1, 1)
    turns = (turns.withColumn("row", F.row_number().over(order).cast("long"))
             .withColumn("new_turn", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order)))
             .withColumn("illegal", ~F.concat(F.lag(initial).over(order), initial).isin("su", "ua", "au")))
    turns = turns.withColumn("fault", F.when(said == "", "blank").when(F.row_number().over(copies) > 1, "duplicate")
                             .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated"))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return turns.withColumn("symbol", F.when(F.col("fault") == "truncated", F.upper(known))
                            .when(F.col("fault").isNotNull(), MUST_GO).otherwise(known))


def cheapest_edits(turns: DataFrame) -> DataFrame:
    """For marked turns: each conversation's conv_id, cost and audit, the letters of its edits in order.

    K keeps a turn, R gives it the role that is due, D deletes it, I inserts an empty one. Of equally cheap edits, the
    letters first in order win. Sequences of up to 4,096 turns are handled as one, longer conversations in several.
    """
    run = F.floor((F.col("row") - 1) / RUN)
    symbols = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("row", "symbol"))), lambda x: x["symbol"]), "")
    runs = turns.groupBy("conv_id", run.alias("run")).agg(symbols.alias("symbols"))
    runs = runs.repartition("conv_id").sortWithinPartitions("conv_id", "run").select("conv_id", "symbols")
    return runs.mapInArrow(_repairs, "conv_id long, cost long, audit string")


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations (conv_id, place, role, text); each partition holds whole ones, in order."""
    opening = edits.select("conv_id", F.lit(0).cast("long").alias("row"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = opening.union(turns.select("conv_id", "row", "role", "text"))
    return (both.repartition("conv_id").sortWithinPartitions("conv_id", "row")
            .mapInArrow(_edited, "conv_id long, place long, role string, text string"))


def repair_report(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation (conv_id, turn, role, text), and the cheapest way to put it right.

    Returns conv_id; gaps, the turn numbers missing between the first and the last; how many turns are blank,
    duplicate and truncated, and how many follow a role that they must not; the cost and audit of the repair; and
    repaired_sha256, a digest of the repaired turns. Conversations named in ``conv_ids`` have a row even if they have no turns. A
    null conv_id is one conversation. Other columns are ignored.
    """
    turns = marked_turns(conversations)
    edits = stored(cheapest_edits(turns), "repairs")
    count = lambda condition: F.count(F.when(condition, 1))
    faults = turns.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - count(F.col("new_turn"))).alias("gaps"),
        *[count(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        count(F.col("illegal")).alias("illegal"))
    digests = repaired_turns(turns, edits).mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    rows = faults.unionByName(edits, True).unionByName(digests, True)
    if conv_ids is not None:
        rows = rows.unionByName(conv_ids.select("conv_id"), True)
    empty = {"audit": "", "repaired_sha256": sha256().hexdigest()}
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", *empty]
    return rows.groupBy("conv_id").agg(*[F.coalesce(F.max(x), F.lit(empty.get(x, 0))).alias(x) for x in names])
