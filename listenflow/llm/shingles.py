"""Sets of word shingles: their elements and exact similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from listenflow.llm.text_arrays import LOWER, mixed, run_hashes, run_starts, span_hashes, text_bytes, word_bounds


def shingle_sets(texts: pa.Array, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles (hashes) of all texts, by text and value, and where each text's begin.

    A shingle is ``words`` consecutive words, A to Z lower-cased. A text with fewer words
    has one shingle of all of them; a text without words has none.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, firsts = word_bounds(data, offsets)
    word = span_hashes(data, starts, ends)
    at, text = run_starts(firsts, words)
    shingle = run_hashes(word, words)[at]
    counts = np.diff(firsts)
    for length in range(1, words):
        short = np.flatnonzero(counts == length)
        if len(short):
            shingle = np.concatenate([shingle, mixed(run_hashes(word, length)[firsts[short]] + np.uint64(length))])
            text = np.concatenate([text, short])
    order = np.lexsort([shingle, text])
    text, shingle = text[order], shingle[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    return shingle[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def shared_elements(left: pa.Array, right: pa.Array, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """How many shingles two columns of texts share row by row, and how many they have together."""
    (a, a_firsts), (b, b_firsts) = shingle_sets(left, words), shingle_sets(right, words)
    row = np.concatenate([np.repeat(np.arange(len(left)), np.diff(firsts)) for firsts in (a_firsts, b_firsts)])
    element = np.concatenate([a, b])
    order = np.lexsort([element, row])
    row, element = row[order], element[order]
    twice = (row[1:] == row[:-1]) & (element[1:] == element[:-1])
    both = np.bincount(row[1:][twice], minlength=len(left))
    return both, np.diff(a_firsts) + np.diff(b_firsts) - both
