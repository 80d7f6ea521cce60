"""Which strings of a block of texts also start in an earlier document?

Texts are dealt into blocks by document. A block names each string it asks about by a
64-bit hash and sends each name once, with the first document that has it, to the name's
shard. The shard answers with one bit per name: does a smaller doc_id have it too? However
common a string is, a block sends it once. Names can come in families, such as long
strings around the same short one; a family shares a shard, which also answers whether
a name has others in its family.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUESTIONS = "shard int, block long, part int, names binary, families binary, firsts binary, doc_ids binary"
ANSWERS = "shard int, block long, part int, earlier binary, related binary"
_QUESTION_FIELDS = pa.schema([("shard", pa.int32()), ("block", pa.int64()), ("part", pa.int32()), ("names", pa.binary()),
                              ("families", pa.binary()), ("firsts", pa.binary()), ("doc_ids", pa.binary())])


def in_blocks(documents: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Documents (doc_id, text) with a block of about ``block_bytes`` of text, and how many shards suit them."""
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    shards = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), blocks // 4)
    return documents.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")), shards


def in_order(block: pa.Table) -> tuple[np.ndarray, pa.Array]:
    """The doc_ids and texts of a block by doc_id and text, the same whenever a task runs."""
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    ids = block.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
    text = block.column("text")
    return ids, text.chunk(0) if text.num_chunks else pa.array([], pa.string())


def distinct_names(names: np.ndarray, shards: int, families: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Each name's first place, by shard; the edges of the shards; and every name's place among the distinct."""
    _, first, place = np.unique(names, return_index=True, return_inverse=True)
    shard = ((names if families is None else families)[first] % np.uint64(shards)).astype(np.int32)
    order = np.argsort(shard, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return first[order], np.searchsorted(shard[order], np.arange(shards + 1)), rank[place]


def questions(block: int, part: int, ids: np.ndarray, names: np.ndarray, text: np.ndarray, shards: int,
              families: np.ndarray | None = None) -> pa.Table:
    """Rows for the shards: a block's distinct names and the doc_id that has each first.

    ``text`` must not fall, so that a name's first place is its earliest. ``part`` tells
    several questions of a block apart.
    """
    first, edges, _ = distinct_names(names, shards, families)
    rows = []
    for shard in np.flatnonzero(np.diff(edges)):
        run = first[edges[shard]:edges[shard + 1]]
        own, place = np.unique(text[run], return_inverse=True)
        rows.append((shard, block, part, names[run].tobytes(), None if families is None else families[run].tobytes(),
                     place.astype(np.uint32).tobytes(), ids[own].tobytes()))
    columns = zip(*rows, strict=True) if rows else [[]] * len(_QUESTION_FIELDS)
    return pa.table([pa.array(column, field.type) for column, field in zip(columns, _QUESTION_FIELDS, strict=True)],
                    schema=_QUESTION_FIELDS)


def answered(table: pa.Table) -> pa.Table:
    """For each name that a block sent: has an earlier document of another block got it, has it relatives?"""
    names = [np.frombuffer(x, np.uint64) for x in table.column("names").to_pylist()]
    firsts = [np.frombuffer(ids, np.int64)[np.frombuffer(first, np.uint32)] for ids, first in
              zip(table.column("doc_ids").to_pylist(), table.column("firsts").to_pylist(), strict=True)]
    every, first = np.concatenate(names), np.concatenate(firsts)
    order = np.lexsort([first, every])
    new = np.concatenate(([True], every[order][1:] != every[order][:-1]))
    earlier = np.zeros(len(every), bool)
    earlier[order] = first[order] > first[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    related = np.zeros(len(every), bool)
    if table.column("families")[0].is_valid:
        family = np.frombuffer(b"".join(table.column("families").to_pylist()), np.uint64)
        _, member, of_family = np.unique(family, return_index=True, return_inverse=True)
        mixed = np.bincount(of_family, every != every[member][of_family]) > 0
        related = mixed[of_family]
    cuts = np.cumsum([len(x) for x in names])[:-1]
    bits = [pa.array([np.packbits(x).tobytes() for x in np.split(flags, cuts)], pa.binary()) for flags in (earlier, related)]
    return table.select(["shard", "block", "part"]).append_column("earlier", bits[0]).append_column("related", bits[1])


def ask(asked: DataFrame) -> DataFrame:
    """The shards' answers to the blocks' questions."""
    return asked.groupBy("shard").applyInArrow(answered, ANSWERS)


def read_answers(answers: pa.Table, part: int, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a block's distinct names: has an earlier document of another block got them, have they relatives?"""
    flags = np.zeros((2, edges[-1]), bool)
    for row in answers.to_pylist():
        if row["part"] == part:
            low, high = edges[row["shard"]], edges[row["shard"] + 1]
            for side, name in enumerate(("earlier", "related")):
                flags[side, low:high] = np.unpackbits(np.frombuffer(row[name], np.uint8))[:high - low]
    return flags[0], flags[1]


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the runs of ``length`` from each start?"""
    edge = np.bincount(starts, minlength=size + 1) - np.bincount(starts + length, minlength=size + 1)
    return np.cumsum(edge)[:size] > 0


def results(ids: np.ndarray, removed: dict[str, np.ndarray], kept: list[bytes]) -> pa.Table:
    """One row for each document of a block: its doc_id, counts, and the digest and bytes of what is left."""
    known = pa.array(ids, mask=ids == np.iinfo(np.int64).max)
    return pa.table({"doc_id": known, **removed, "kept_sha256": [sha256(text).hexdigest() for text in kept],
                     "kept": pa.array(kept, pa.binary())})
