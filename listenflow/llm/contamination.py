"""Benchmark passages in documents, found through an embedding of edit distance into Hamming distance.

A random walk reads a text and sometimes repeats a character; which ones depends only on
the step and the character. Two texts with few edits between them soon walk in step again,
so their walks agree on most steps. Comparing a few random steps at a time, many
times over, finds such pairs by equal keys. Every pair found is then checked by its
exact edit distance. Windows of a document are only embedded where enough short
strings of the benchmark occur, which holds for every window within the allowed edits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listenflow.llm.session import prepare
from listenflow.llm.text_arrays import LOWER, pieces, run_hashes, run_starts, text_bytes, word_bounds

_GRAM = 8
_GRAM_BITS = 24
_WALKS, _TABLES, _STEPS_PER_KEY = 2, 48, 4
_SIZE_RATIO = 1.25

#: Keys that a window and a passage must share. With a third of the steps disturbed by
#: edits, 9 of 48 are shared on average.
_AGREEING_TABLES = 3


@dataclass(frozen=True)
class PassageIndex:
    """Benchmark passages, the short strings they hold, and their keys by length class."""

    ids: np.ndarray
    texts: list[bytes]
    grams: np.ndarray
    classes: list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]
    edits: float


def walk_keys(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Keys (tables x texts) of the walks over the first ``size`` bytes from each start."""
    random = np.random.default_rng(size)
    steps = 2 * size
    moves = random.integers(0, 2, (steps, _WALKS, 256), dtype=np.int64)
    chosen = np.sort(random.integers(0, steps, (_TABLES, _STEPS_PER_KEY)), axis=1)
    keys = np.zeros((_TABLES, len(starts)), np.int64)
    at = np.repeat(starts[None], _WALKS, axis=0)
    walk = np.arange(_WALKS)[:, None]
    padded = np.append(data, np.uint8(0))
    tables = [np.flatnonzero((chosen == step).any(axis=1)) for step in range(steps)]
    for step in range(steps):
        read = np.where(at < stops, padded[np.minimum(at, len(data))], 0)
        for table in tables[step]:
            keys[table] = keys[table] * 256 + read[table % _WALKS]
        at = at + moves[step][walk, read]
    return keys


def index_passages(ids: np.ndarray, texts: pa.Array, edits: float) -> PassageIndex:
    """Prepare passages for the search; those shorter than three short strings are left out."""
    data, offsets = text_bytes(texts)
    data, sizes = LOWER[data], np.diff(offsets)
    grams = np.zeros(1 << _GRAM_BITS, bool)
    at, _ = run_starts(offsets, _GRAM)
    grams[(run_hashes(data, _GRAM)[at] >> np.uint64(64 - _GRAM_BITS)).astype(np.int64)] = True
    classes, low = [], 3 * _GRAM
    while low <= sizes.max(initial=0):
        high = int(low * _SIZE_RATIO) + 1
        own = np.flatnonzero((sizes >= low) & (sizes < high))
        if len(own):
            classes.append((low, high, own, *sorted_keys(walk_keys(data, offsets[own], offsets[own + 1], low))))
        low = high
    return PassageIndex(ids, [data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], grams, classes, edits)


def sorted_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys with their table in front, in order, and the text of each."""
    tagged = (keys + (np.arange(len(keys))[:, None] << 32)).ravel()
    order = np.argsort(tagged, kind="stable")
    return tagged[order], order % keys.shape[1]


def candidates(index: PassageIndex, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pairs of a start in ``data`` and a passage that share enough keys, as rows."""
    starts, _, firsts = word_bounds(data, offsets)
    stops = np.repeat(offsets[1:], np.diff(firsts))
    hit = index.grams[(run_hashes(data, _GRAM) >> np.uint64(64 - _GRAM_BITS)).astype(np.int64)]
    hits = np.concatenate(([0], np.cumsum(hit, dtype=np.int32)))
    found = [np.zeros((0, 2), np.int64)]
    for low, high, own, keys, passage in index.classes:
        needed = low - _GRAM + 1 - _GRAM * int(index.edits * high)
        end = np.minimum(starts + low - _GRAM + 1, len(hits) - 1)
        likely = np.flatnonzero((hits[end] - hits[np.minimum(starts, len(hits) - 1)] >= needed)
                                & (starts + low * (1 - index.edits) <= stops))
        for some in np.array_split(likely, len(likely) // 50_000 + 1):
            if len(some):
                asked = (walk_keys(data, starts[some], stops[some], low) + (np.arange(_TABLES)[:, None] << 32)).ravel()
                first, last = np.searchsorted(keys, asked), np.searchsorted(keys, asked, "right")
                count = last - first
                place = np.repeat(first - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
                window = np.repeat(np.tile(starts[some], _TABLES), count)
                pair, agreeing = np.unique(window * len(index.ids) + own[passage[place]], return_counts=True)
                pair = pair[agreeing >= _AGREEING_TABLES]
                found.append(np.stack([pair // len(index.ids), pair % len(index.ids)], axis=1))
    return np.concatenate(found)


def edit_distance(passage: bytes, text: bytes) -> tuple[int, int]:
    """The fewest edits from a passage to any beginning of a text, and that beginning's length.

    One column of the distance table at a time, its differences packed into whole numbers.
    """
    size = len(passage)
    mask, top = (1 << size) - 1, 1 << (size - 1)
    where: dict[int, int] = {}
    for i, symbol in enumerate(passage):
        where[symbol] = where.get(symbol, 0) | 1 << i
    up, down, distance = mask, 0, size
    best = (size, 0)
    for length, symbol in enumerate(text, 1):
        same = where.get(symbol, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | ~(diagonal | up) & mask, up & diagonal
        distance += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = (right_up << 1 | 1) & mask, right_down << 1 & mask
        up, down = right_down | ~(diagonal | right_up) & mask, right_up & diagonal
        best = min(best, (distance, length))
    return best


def find_in_texts(texts: pa.Array, index: PassageIndex) -> pa.Array:
    """For each text, its best match with every passage in it: item_id, start, end (bytes) and edits."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    whole = data.tobytes()
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for start, item in candidates(index, data, offsets).tolist():
        text = int(np.searchsorted(offsets, start, "right")) - 1
        if best.get((text, item), (1,))[0] == 0:
            continue
        passage = index.texts[item]
        allowed = int(index.edits * len(passage))
        window = whole[start:min(start + len(passage) + allowed, int(offsets[text + 1]))]
        edits, length = (0, len(passage)) if window.startswith(passage) else edit_distance(passage, window)
        if edits <= allowed:
            at = start - int(offsets[text])
            best[text, item] = min(best.get((text, item), (allowed + 1, 0, 0)), (edits, at, at + length))
    found = [[] for _ in range(len(texts))]
    for (text, item), (edits, start, end) in sorted(best.items()):
        found[text].append({"item_id": int(index.ids[item]), "start": start, "end": end, "edits": edits})
    return pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()),
                                               ("edits", pa.int64())])))


def find_passages(documents: DataFrame, passages: DataFrame, edits: float = 0.05, block_rows: int = 20_000,
                  name: str = "passages") -> DataFrame:
    """``documents`` with an array of the passages (item_id, text) that each text holds.

    A passage is found where a document's words begin like it within ``edits`` edits for
    each of its bytes, A to Z lower-cased. Passages are searched in blocks of
    ``block_rows``, so what a task holds is bounded; each block is another pass. Texts
    that are null or empty hold none; passages under 24 bytes are not searched.
    """
    spark = documents.sparkSession
    passages = passages.where(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select("item_id", "text").distinct()
    blocks = max(1, -(-passages.count() // block_rows))
    found = []
    for block in range(blocks):
        rows = passages.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        texts = pa.array(rows.column("text").to_pylist(), pa.string())
        index = index_passages(rows.column("item_id").to_numpy(), texts, edits)
        found.append(searcher(spark.sparkContext.broadcast(index))("text"))
    return documents.withColumn(name, F.flatten(F.array(*found)))


def searcher(index: Broadcast[PassageIndex]) -> Callable[[str], Column]:
    """A function of a text column that finds the passages of one index."""

    @F.arrow_udf("array<struct<item_id:long,start:long,end:long,edits:long>>")
    def searched(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([find_in_texts(texts[:0], index.value),
                                 *(find_in_texts(texts[piece], index.value) for piece in pieces(texts))])

    return searched


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark passages? Returns doc_id, item_id, start, end and edits."""
    prepare(spark)
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", F.explode("passages").alias("passage")).select("doc_id", "passage.*")
