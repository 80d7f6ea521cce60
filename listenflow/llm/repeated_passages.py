"""Remove passages of 50 words or more that an earlier document already has.

Every word starts a suffix of its document. Two documents share a passage exactly if two of
their suffixes agree in their first 50 words, that is, meet at a node that deep in
the tree of all suffixes. Only these nodes matter here, so suffixes are partitioned by the
whole 50-word prefix, and each partition finds the nodes with more than one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from listenflow.llm.repeats import (QUESTIONS, ask, covered, distinct_names, in_blocks, in_order, questions, read_answers,
                                    results)
from listenflow.llm.text_arrays import run_hashes, run_starts, span_hashes, text_bytes, word_bounds
from listenflow.session import prepare

_RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept binary"


def suffix_prefixes(texts: pa.Array, words: int) -> tuple[np.ndarray, ...]:
    """The bytes of all texts, their word bounds, and each passage's first word, text and name."""
    data, offsets = text_bytes(texts)
    starts, ends, firsts = word_bounds(data, offsets)
    at, text = run_starts(firsts, words)
    return data, starts, ends, firsts, at, text, run_hashes(span_hashes(data, starts, ends), words)[at]


def without_repeats(documents: DataFrame, words: int = 50, block_bytes: int = 4 << 20) -> DataFrame:
    """Each document (doc_id, text) without the words of passages that start in one with a smaller doc_id.

    Returns doc_id, n_words, n_removed, kept_sha256 and kept, the UTF-8 bytes of the kept
    words joined by one space. Passages are judged on the whole input. Null and empty texts have no words.
    Rows of one doc_id don't remove each other's words; a null doc_id counts as the largest.
    """
    blocks, shards = in_blocks(documents, block_bytes)

    def asked(key: tuple, block: pa.Table) -> pa.Table:
        ids, texts = in_order(block)
        *_, text, names = suffix_prefixes(texts, words)
        return questions(key[0].as_py(), 0, ids, names, text, shards)

    def kept(block: pa.Table, answers: pa.Table) -> pa.Table:
        ids, texts = in_order(block)
        data, starts, ends, firsts, at, text, names = suffix_prefixes(texts, words)
        first, edges, place = distinct_names(names, shards)
        elsewhere, _ = read_answers(answers, 0, edges)
        removed = covered(at[elsewhere[place] | (ids[text] > ids[text[first]][place])], words, len(starts))

        size = np.where(removed, 0, ends - starts + 1)  # each kept word and a space
        edges = np.concatenate(([0], np.cumsum(size)))
        source = np.repeat(starts - edges[:-1], size) + np.arange(edges[-1])
        out = np.append(data, np.uint8(32))[source]
        out[edges[1:][~removed] - 1] = 32
        bounds = edges[firsts]
        whole = out.tobytes()
        left = [whole[a:max(a, b - 1)] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        count = np.concatenate(([0], np.cumsum(removed)))
        return results(ids, {"n_words": np.diff(firsts), "n_removed": np.diff(count[firsts])}, left)

    answers = ask(blocks.groupBy("block").applyInArrow(asked, QUESTIONS))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(kept, _RESULT)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document do earlier ones already say? Returns the counts and a digest of what is left."""
    prepare(spark)
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return without_repeats(documents).select("doc_id", "n_words", "n_removed", "kept_sha256")
