"""Encode texts into the pieces of a SentencePiece model, and decode them again.

A batch's distinct words are laid end to end and their suffixes sorted. Each piece of the
vocabulary is then found everywhere at once, as a range of the suffix array. The matches
are edges from one position to another; taken by position, each position keeps the one
piece that ends there in the encoding of the word so far. That piece is known locally:
merging pairs by rank gives a sequence exactly if it keeps each two neighbours apart.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from listenflow.llm.session import prepare
from listenflow.llm.text_arrays import pieces, span_hashes, text_bytes

_NONE = np.iinfo(np.int32).max
_PAIR_BITS, _WORD_BITS, _POOL = 22, 20, 1 << 23

#: Bytes of text whose distinct words share a suffix array.
_BYTES_AT_ONCE = 2 << 20


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary: each piece's bytes (a space for the space mark), and how merging builds it.

    ``right_edges[p]`` are the pieces that end where ``p`` ends while it is being merged,
    ``p`` first, and ``right_until`` the ranks of the merges that replace them; the left
    ones likewise. ``pairs`` (left << 32 | right) are all pairs that can merge, with their ranks.
    """

    texts: np.ndarray
    sizes: np.ndarray
    matched: np.ndarray
    byte_ids: np.ndarray
    right_edges: np.ndarray
    right_until: np.ndarray
    left_edges: np.ndarray
    left_until: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray


def load_model(path: str) -> PieceModel:
    """Read a BPE vocabulary with byte fallback; spaces may only stand at the start of a piece."""
    source = SentencePieceProcessor(model_file=path)
    count = source.get_piece_size()
    names = [source.id_to_piece(i).replace("▁", " ") for i in range(count)]
    plain = [not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i) or source.is_unused(i)) for i in range(count)]
    ids = {name: i for i, name in enumerate(names) if plain[i]}
    if any(" " in name.lstrip(" ") for name in ids):
        raise ValueError("pieces with a space inside are not supported")
    scores = np.array([source.get_score(i) for i in range(count)])
    ranks = np.searchsorted(np.unique(-scores), -scores).astype(np.int32)

    pairs = {(ids[name[:cut]], ids[name[cut:]]): i for name, i in ids.items()
             for cut in range(1, len(name)) if name[:cut] in ids and name[cut:] in ids}
    halves = {i: merged_halves([ids[c] for c in name], pairs, ranks) if all(c in ids for c in name) else None
              for name, i in ids.items()}
    matched = np.array([i for name, i in ids.items() if len(name) == 1 or halves[i]], np.int32)

    def edges(side: int) -> tuple[np.ndarray, np.ndarray]:
        chains = [[i] for i in range(count)]
        for chain in chains:
            while halves.get(chain[-1]):
                chain.append(halves[chain[-1]][side])
        width = max(map(len, chains))
        until = [[_NONE, *(ranks[p] for p in chain[:-1])] for chain in chains]
        return (np.array([c + [-1] * (width - len(c)) for c in chains], np.int32),
                np.array([u + [-1] * (width - len(u)) for u in until], np.int32))

    order = sorted(pairs)
    texts = np.array([names[i].encode() if plain[i] else b"" for i in range(count)], object)
    byte_ids = np.array([source.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    texts[byte_ids] = [bytes([b]) for b in range(256)]
    return PieceModel(texts, np.array([len(t) for t in texts], np.int32), matched, byte_ids, *edges(1), *edges(0),
                      np.array([a << 32 | b for a, b in order], np.int64), ranks[[pairs[pair] for pair in order]])


def merged_halves(parts: list[int], pairs: dict[tuple[int, int], int], ranks: np.ndarray) -> tuple[int, int] | None:
    """The two pieces whose merge completes a piece; None if merging by rank doesn't end in one piece."""
    while len(parts) > 1:
        options = [(ranks[pairs[pair]], at) for at, pair in enumerate(zip(parts, parts[1:])) if pair in pairs]
        if not options:
            return None
        _, at = min(options)
        if len(parts) == 2:
            return parts[0], parts[1]
        parts = [*parts[:at], pairs[parts[at], parts[at + 1]], *parts[at + 2:]]
    return None


class Memory:
    """What a worker process has found out with a model, in tables of fixed size.

    A newer entry takes the place of an older one with the same slot; when the pool of
    ids is full, the words start anew.
    """

    current: Memory | None = None

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.pair, self.apart = np.full(1 << _PAIR_BITS, -1, np.int64), np.zeros(1 << _PAIR_BITS, bool)
        self.word, self.begin = np.zeros(1 << _WORD_BITS, np.uint64), np.zeros(1 << _WORD_BITS, np.int64)
        self.count, self.pool, self.used = np.zeros(1 << _WORD_BITS, np.int32), np.zeros(_POOL, np.int32), 0

    @classmethod
    def of(cls, model: PieceModel) -> Memory:
        """The process's memory, new if the model is another one."""
        if cls.current is None or cls.current.model is not model:
            cls.current = cls(model)
        return cls.current


def stay_apart(model: PieceModel, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Does merging the joined bytes of two pieces give these two again?

    It does unless, while both are being built, a pair across their border merges first.
    Answers are kept in a table of fixed size.
    """
    memory = Memory.of(model)
    pair = (left.astype(np.int64) << 32) | right
    slot = (pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _PAIR_BITS)).astype(np.int64)
    new = np.unique(pair[memory.pair[slot] != pair])
    if len(new):
        a, b = new >> 32, new & 0xFFFFFFFF
        apart = np.ones(len(new), bool)
        for i in range(model.right_edges.shape[1]):
            for j in range(model.left_edges.shape[1]):
                x, y = model.right_edges[a, i].astype(np.int64), model.left_edges[b, j]
                both = np.flatnonzero((x >= 0) & (y >= 0) & apart)
                if len(both):
                    wanted = x[both] << 32 | y[both]
                    at = np.minimum(np.searchsorted(model.pairs, wanted), len(model.pairs) - 1)
                    rank = model.pair_ranks[at]
                    first = (rank < model.right_until[a[both], i]) & (rank <= model.left_until[b[both], j])
                    apart[both[first & (model.pairs[at] == wanted)]] = False
        places = (new.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _PAIR_BITS)).astype(np.int64)
        found = apart[np.minimum(np.searchsorted(new, pair), len(new) - 1)]
        answers = np.where(memory.pair[slot] == pair, memory.apart[slot], found)
        memory.pair[places], memory.apart[places] = new, apart
        return answers
    return memory.apart[slot]


def encoded_words(model: PieceModel, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of distinct words, one after the other, and where each word's begin."""
    sizes = ends - starts
    begins = np.concatenate(([0], np.cumsum(sizes + 1)))  # a zero byte after each word
    text = np.zeros(begins[-1], np.uint8)
    inside = np.ones(len(text), bool)
    inside[begins[1:] - 1] = False
    text[inside] = data[np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())]

    longest = int(model.sizes[model.matched].max())
    windows = np.lib.stride_tricks.sliding_window_view(np.concatenate([text, np.zeros(longest, np.uint8)]), longest)
    suffixes = np.ascontiguousarray(windows[:len(text)]).view(f"S{longest}")[:, 0]
    order = np.argsort(suffixes, kind="stable").astype(np.int32)
    suffixes = suffixes[order]
    names = model.texts[model.matched]
    low = np.searchsorted(suffixes, np.array(list(names), f"S{longest}"))
    high = np.searchsorted(suffixes, np.array([n.ljust(longest, b"\xff") for n in names], f"S{longest}"))
    del suffixes
    counts = high - low
    piece = np.repeat(model.matched, counts)
    start = order[np.repeat(low - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())]
    end = start + model.sizes[piece]

    last = np.full(len(text) + 1, -1, np.int32)  # the piece that ends at a position
    known = np.zeros(len(text), bool)
    known[start] = True
    unknown = np.flatnonzero(inside & ~known)
    wide = model.sizes[piece] > 1  # bytes inside a known character aren't unknown
    opened, closed = (np.bincount(edge, minlength=len(text) + 1) for edge in (start[wide] + 1, end[wide]))
    unknown = unknown[np.cumsum(opened - closed)[unknown] == 0]
    last[unknown + 1] = model.byte_ids[text[unknown]]

    word_start = np.repeat(begins[:-1], sizes + 1)
    offset = end - word_start[start]
    by_offset = np.argsort(offset.astype(np.min_scalar_type(offset.max(initial=0))), kind="stable")
    start, end, piece, offset = start[by_offset], end[by_offset], piece[by_offset], offset[by_offset]
    cuts = np.flatnonzero(np.concatenate(([True], offset[1:] != offset[:-1], [True]))) if len(offset) else []
    is_byte = np.zeros(len(model.sizes), bool)
    is_byte[model.byte_ids] = True
    for begin, stop in zip(cuts[:-1], cuts[1:], strict=True):
        at, new = start[begin:stop], piece[begin:stop]
        before = last[at]
        free = (at == word_start[at]) | is_byte[before]
        free[~free] = stay_apart(model, before[~free], new[~free])
        last[end[begin:stop][free]] = new[free]

    used = np.zeros(len(text) + 1, bool)
    at = begins[1:] - 1
    first = begins[:-1]
    while len(at):
        used[at] = True
        at = at - model.sizes[last[at]]
        more = at > first
        at, first = at[more], first[more]
    places = np.flatnonzero(used)
    return last[places], np.searchsorted(places, begins + 1)


def remembered_words(model: PieceModel, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                     names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A pool of piece ids, and where in it each distinct word's begin and how many they are."""
    memory, slot = Memory.of(model), (names >> np.uint64(64 - _WORD_BITS)).astype(np.int64)
    new = np.flatnonzero(memory.word[slot] != names)
    if memory.used + (ends - starts)[new].sum() > len(memory.pool):
        memory.word[:], memory.used, new = 0, 0, np.arange(len(names))
        memory.pool = np.zeros(max(_POOL, (ends - starts).sum()), np.int32)
    begin, count = memory.begin[slot], memory.count[slot]
    if len(new):
        ids, places = encoded_words(model, data, starts[new], ends[new])
        begin[new], count[new] = memory.used + places[:-1], np.diff(places)
        memory.pool[memory.used:memory.used + len(ids)] = ids
        memory.used += len(ids)
        memory.word[slot[new]], memory.begin[slot[new]], memory.count[slot[new]] = names[new], begin[new], count[new]
    return memory.pool, begin, count


def encode_texts(texts: pa.Array, model: PieceModel) -> pa.Array:
    """Lists of piece ids; a null or empty text has none."""
    texts = pc.fill_null(texts, "")
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
    texts = pc.replace_substring(texts, "▁", " ")
    data, offsets = text_bytes(texts)
    begins = data == 32
    begins[1:] &= data[:-1] != 32
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))
    names, first, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    if not len(first):
        return pa.array([[]] * len(texts), pa.list_(pa.int32()))
    pool, begin, count = remembered_words(model, data, starts[first], ends[first], names)
    counts = count[word]
    chosen = np.repeat(begin[word] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
    edges = np.concatenate(([0], np.cumsum(counts)))[np.searchsorted(starts, offsets)]
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(pool[chosen]))


def decode_ids(lists: pa.Array, model: PieceModel) -> pa.Array:
    """The texts of lists of piece ids, without the space that encoding put in front."""
    ids = lists.flatten().to_numpy(zero_copy_only=False)
    sizes = model.sizes[ids]
    whole = np.frombuffer(b"".join(model.texts), np.uint8)
    begins = np.concatenate(([0], np.cumsum(model.sizes)[:-1]))[ids]
    ends = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    data = whole[np.repeat(begins - ends[:-1], sizes) + np.arange(ends[-1])]
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    edges = ends[np.concatenate(([0], np.cumsum(counts)))].astype(np.int64)
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(edges), pa.py_buffer(data)])
    return pc.utf8_slice_codeunits(texts.cast(pa.large_string()), 1).cast(pa.string())


def encode(documents: DataFrame, model: PieceModel, name: str = "token_ids") -> DataFrame:
    """``documents`` with the piece ids of each text; the column replaces one of the same name."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *(encode_texts(texts[piece], shared.value)
                                                                   for piece in pieces(texts, max_bytes=_BYTES_AT_ONCE))])

    return documents.withColumn(name, encoded("text"))


def decode(encoded: DataFrame, model: PieceModel, ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """``encoded`` with the text of each list of piece ids (null: empty)."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        return decode_ids(lists, shared.value)

    return encoded.withColumn(name, decoded(ids))


def document_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Which vocabulary pieces make up each document, and do they give its text back?

    Returns doc_id, n_tokens, token_ids and restored. The model is
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names, if no path is given.
    """
    prepare(spark)
    model = load_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return decode(encode(documents, model), model).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))
