"""Texts of an Arrow batch as numpy arrays: bytes, words and hashes of word runs.

A word is a maximal run of bytes other than space and the ASCII control
characters 9 to 13. All functions work on a whole batch at once, so a task needs
memory for one batch and no Python loop runs per text or word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[32, *range(9, 14)]] = True

#: Everything in ASCII but letters; bytes of other scripts count as letters.
NOT_LETTER = np.arange(256) < 128
NOT_LETTER[[*range(65, 91), *range(97, 123)]] = False

#: Lower-cases A to Z only.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE, _RUN_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_WORDS_AT_ONCE = 1 << 16


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one more than texts)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column) or ends[-1] == ends[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                separator: np.ndarray = SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the number of the first word of each text (one more than texts)."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~separator[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[offsets] = inside[offsets]  # two texts never share a word
    starts = np.flatnonzero(begins)
    stops = inside[:-1] & ~inside[1:]
    cut = offsets[(offsets > 0) & (offsets < len(data))]
    stops[cut - 1] = inside[cut - 1]
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < size:
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(max(size, 1 << 20), base, np.uint64)
            table[0] = 1
            _powers[key] = np.cumprod(table)
    return _powers["up"], _powers["down"]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value's information over all of its bits (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; the spans are in order, by start and by end."""
    out = np.zeros(len(starts), np.uint64)
    for low in range(0, len(starts), _WORDS_AT_ONCE):
        first, last = starts[low:low + _WORDS_AT_ONCE], ends[low:low + _WORDS_AT_ONCE]
        begin, size = first[0], last[-1] - first[0]
        up, down = _power_tables(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_CODES[data[begin:begin + size]] * up[:size], out=sums[1:])
        out[low:low + len(first)] = (sums[last - begin] - sums[first - begin]) * down[first - begin]
    return mixed(out)


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive values, by doubling; empty if there are fewer.

    Runs that cross from one text into the next are the caller's to leave out
    (``run_starts``).
    """
    count = len(values) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    done, done_length, block, block_length = None, 0, values.astype(np.uint64), 1
    while True:
        if length & block_length:
            if done is None:
                done = block
            else:
                factor = np.uint64(pow(_RUN_BASE, block_length, 1 << 64))
                tail = block[done_length:]
                size = min(len(done), len(tail))
                done = done[:size] * factor + tail[:size]
            done_length += block_length
        if done_length == length:
            return mixed(done[:count])
        factor = np.uint64(pow(_RUN_BASE, block_length, 1 << 64))
        block = block[:-block_length] * factor + block[block_length:]
        block_length *= 2


def run_starts(firsts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``length`` values start without leaving their text, and each run's text.

    ``firsts`` holds the first value of each text (one more than texts).
    """
    counts = np.maximum(np.diff(firsts) - length + 1, 0)
    texts = np.repeat(np.arange(len(counts)), counts)
    skipped = np.repeat(firsts[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
    return np.arange(len(texts)) + skipped, texts


def pieces(texts: pa.Array, max_bytes: int = 4 << 20, max_rows: int = 1 << 16) -> Iterator[slice]:
    """Runs of texts with about ``max_bytes`` bytes together, one text at least."""
    if not len(texts):
        return
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    piece = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
    row = np.arange(len(texts)) // max_rows
    cuts = [0, *(np.flatnonzero(np.diff(piece) | np.diff(row)) + 1), len(texts)]
    yield from map(slice, cuts[:-1], cuts[1:])


def in_pieces(texts: pa.Array, function: Callable[[pa.Array], np.ndarray], **limits: int) -> np.ndarray:
    """``function`` of the texts, called for a few megabytes at a time."""
    found = [function(texts[piece]) for piece in pieces(texts, **limits)]
    return np.concatenate(found) if found else function(texts)
