"""Remove every string of 100 bytes that also starts earlier in the corpus.

Positions are ranked by ever longer strings, and only those still tied with another go on.
Comparing all positions from the start would shuffle many times the corpus, so the first
round ranks one position for each run of windows: the smallest 32-byte string in a
window, which equal windows share. The second round ranks by everything the run's windows
cover: a tie there settles the whole run. Only runs that agree in the short
string and differ in the long one are ranked window by window, at the full length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from listenflow.llm.repeats import (QUESTIONS, ask, covered, distinct_names, in_blocks, in_order, questions, read_answers,
                                    results)
from listenflow.llm.text_arrays import run_hashes, run_starts, span_hashes, text_bytes
from listenflow.session import prepare

_SHORT = 32


@dataclass(frozen=True)
class WindowRuns:
    """A block's windows (start and text of each), the run of each, and each run's ranks and text."""

    data: np.ndarray
    offsets: np.ndarray
    at: np.ndarray
    text: np.ndarray
    run: np.ndarray
    short: np.ndarray
    whole: np.ndarray
    run_text: np.ndarray


def window_runs(texts: pa.Array, length: int) -> WindowRuns:
    """Runs of consecutive windows that share their smallest short string (the leftmost, if it repeats)."""
    data, offsets = text_bytes(texts)
    at, text = run_starts(offsets, length)
    none = np.zeros(0, np.uint64)
    if not len(at):
        return WindowRuns(data, offsets, at, text, at, none, none, at)
    names = run_hashes(data, _SHORT)
    place = np.uint64((1 << len(names).bit_length()) - 1)
    least, width, size = (names & ~place) | np.arange(len(names), dtype=np.uint64), 1, length - _SHORT + 1
    while width < size:
        step = min(width, size - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least[at] & place).astype(np.int64)
    new = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))
    first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(at)) - 1
    return WindowRuns(data, offsets, at, text, np.cumsum(new) - 1, names[anchor[first]],
                      span_hashes(data, at[first], at[last] + length), text[first])


def tied_windows(runs: WindowRuns, answers: pa.Table, shards: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which runs are settled as repeats, which windows must be ranked at full length, and their names."""
    first, edges, place = distinct_names(runs.whole, shards, runs.short)
    earlier, related = read_answers(answers, 0, edges)
    repeated = earlier[place] | (np.arange(len(runs.whole)) != first[place])
    tied = np.flatnonzero((related[place] & ~repeated)[runs.run])
    names = run_hashes(runs.data, length)[runs.at[tied]] if len(tied) else np.zeros(0, np.uint64)
    return repeated, tied, names


def without_repeats(documents: DataFrame, length: int = 100, block_bytes: int = 2 << 20) -> DataFrame:
    """Each document (doc_id, text) without the bytes of strings that start earlier.

    Earlier means in a smaller doc_id, or further left in the same document; strings
    never cross documents and are judged on the whole input. Returns doc_id, n_bytes,
    n_removed, n_spans (separate removed runs), kept_sha256 and kept, the remaining bytes.
    Null texts are empty. Rows of one doc_id count as one after the other, by text; a null doc_id
    counts as the largest. ``length`` must be over 32.
    """
    blocks, shards = in_blocks(documents, block_bytes)

    def first_round(key: tuple, block: pa.Table) -> pa.Table:
        ids, texts = in_order(block)
        runs = window_runs(texts, length)
        return questions(key[0].as_py(), 0, ids, runs.whole, runs.run_text, shards, runs.short)

    def second_round(key: tuple, block: pa.Table, answers: pa.Table) -> pa.Table:
        ids, texts = in_order(block)
        runs = window_runs(texts, length)
        _, tied, names = tied_windows(runs, answers, shards, length)
        return questions(key[0].as_py(), 1, ids, names, runs.text[tied], shards)

    def kept(block: pa.Table, answers: pa.Table) -> pa.Table:
        ids, texts = in_order(block)
        runs = window_runs(texts, length)
        repeated, tied, names = tied_windows(runs, answers, shards, length)
        first, edges, place = distinct_names(names, shards)
        window = repeated[runs.run]
        window[tied] = read_answers(answers, 1, edges)[0][place] | (np.arange(len(names)) != first[place])
        removed = covered(runs.at[window], length, len(runs.data))

        begins = removed.copy()
        begins[1:] &= ~removed[:-1]
        own = runs.offsets[:-1][np.diff(runs.offsets) > 0]
        begins[own] = removed[own]
        total, spans = (np.concatenate(([0], np.cumsum(x)))[runs.offsets] for x in (removed, begins))
        left, edges = runs.data[~removed].tobytes(), runs.offsets - total
        return results(ids, {"n_bytes": np.diff(runs.offsets), "n_removed": np.diff(total), "n_spans": np.diff(spans)},
                       [left[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)])

    by_block = blocks.groupBy("block")
    by_run = ask(by_block.applyInArrow(first_round, QUESTIONS))
    by_window = ask(by_block.cogroup(by_run.groupBy("block")).applyInArrow(second_round, QUESTIONS))
    return by_block.cogroup(by_run.union(by_window).groupBy("block")).applyInArrow(
        kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def document_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document are new? Returns the counts and a digest of what is left."""
    prepare(spark)
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return without_repeats(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
