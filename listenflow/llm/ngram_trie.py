"""A compact two-level trie of words and their contexts, in memory-mapped arrays.

Both levels are non-decreasing sequences in Elias-Fano form: each value's low bytes are
stored as they are, its high part in unary as a bit among about two per value. A word's
contexts are a run of the second level, where each value carries the word's place
in front, so the runs together keep rising and one form serves both levels.
"""

from __future__ import annotations

import tempfile
from collections.abc import Mapping

import numpy as np

_BLOCK = 4096


def packed(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
    """The arrays that hold a non-decreasing sequence of 64-bit values."""
    spread = int(values[-1]).bit_length() - len(values).bit_length() if len(values) else 0
    low_bytes = min(7, max(0, -(-spread // 8)))
    high = (values >> np.uint64(8 * low_bytes)).astype(np.int64)
    places = high + np.arange(len(values))
    bits = np.zeros(int(places[-1]) + 1 if len(values) else 0, bool)
    bits[places] = True
    low = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :low_bytes]
    return {f"{name}_first": values[::_BLOCK], f"{name}_place": places[::_BLOCK], f"{name}_high": np.packbits(bits),
            f"{name}_low": np.ascontiguousarray(low)}


def decoded(levels: Mapping[str, np.ndarray], name: str, block: int) -> np.ndarray:
    """One block of a packed sequence."""
    low = levels[f"{name}_low"][block * _BLOCK:(block + 1) * _BLOCK]
    places = levels[f"{name}_place"]
    begin = int(places[block])
    end = int(places[block + 1]) if block + 1 < len(places) else len(levels[f"{name}_high"]) * 8
    bits = np.unpackbits(levels[f"{name}_high"][begin // 8:-(-end // 8)])
    high = np.flatnonzero(bits[begin % 8:begin % 8 + end - begin])[:len(low)] + begin - block * _BLOCK - np.arange(len(low))
    whole = np.zeros((len(low), 8), np.uint8)
    whole[:, :low.shape[1]] = low
    return (high.astype(np.uint64) << np.uint64(8 * low.shape[1])) + whole.view("<u8")[:, 0]


def successors(levels: Mapping[str, np.ndarray], name: str, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the rising ``wanted`` values: the place of the first value not below it, and is it equal?"""
    firsts = levels[f"{name}_first"]
    place, equal = np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    if not len(firsts):
        return place, equal
    block = np.maximum(np.searchsorted(firsts, wanted, "right") - 1, 0)
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(block)) + 1, [len(wanted)]))
    for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
        if begin < end:
            values, asked = decoded(levels, name, int(block[begin])), wanted[begin:end]
            at = np.searchsorted(values, asked)
            place[begin:end] = at + block[begin] * _BLOCK
            equal[begin:end] = values[np.minimum(at, len(values) - 1)] == asked
    return place, equal


class ContextTrie:
    """Words, the words seen before them, and a quantised value for each pair.

    ``words`` are distinct rising 64-bit names; ``pairs`` are rising values of
    (place of the word << 32) + 32-bit name of the word before; ``scores`` belong to the pairs.
    """

    def __init__(self, words: np.ndarray, pairs: np.ndarray, scores: np.ndarray, step: float = 2.0**-11) -> None:
        self.step, self.lowest = step, float(scores.min()) if len(scores) else 0.0
        quantised = np.minimum(np.rint((scores - self.lowest) / step), 65535).astype(np.uint16)
        self.levels = mapped({**packed(words, "word"), **packed(pairs, "pair"), "score": quantised})

    def find(self, words: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score of each (word, word before), and whether the trie has the pair; words must rise."""
        place, known = successors(self.levels, "word", words)
        wanted = (place.astype(np.uint64) << np.uint64(32)) + before
        order = np.argsort(wanted, kind="stable")
        at, equal = np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        at[order], equal[order] = successors(self.levels, "pair", wanted[order])
        scores = np.zeros(len(words))
        found = known & equal
        scores[found] = self.levels["score"][at[found]] * self.step + self.lowest
        return scores, found


def mapped(arrays: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The same arrays, backed by a nameless temporary file that goes when they do."""
    with tempfile.TemporaryFile() as file:
        begins = {}
        for name, array in arrays.items():
            begins[name] = file.seek(-(-file.tell() // 8) * 8)
            file.write(array.tobytes())
        file.write(b"\0")
        file.flush()
        whole = np.memmap(file, np.uint8, "r")
    return {name: whole[begins[name]:begins[name] + array.nbytes].view(array.dtype).reshape(array.shape)
            for name, array in arrays.items()}
