"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens. Places where tokens of both end cut the text into groups, such as two
tokens of one that spell the same as three of the other. The places are found by divide and conquer: bisection
tells whether a token end near the middle of a stretch is one of the other tokenizer's too; what lies on both sides
of it is searched in the same way. All stretches of a batch of texts are searched at once.

Across the corpus, tokens that overlap in many documents are each other's translation.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from listenflow.llm.components import stored
from listenflow.llm.session import prepare
from listenflow.llm.text_arrays import pieces

#: Bytes of text whose alignment is kept in one row between the two steps.
BLOCK_BYTES = 2 << 20

#: The words that a byte-level BPE never merges across.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_SPACE = 10_000

_DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string"
_COLUMNS = [field.split()[0] for field in _DOCUMENT.split(", ")]
_BLOCK = (f"block string, documents array<struct<{_DOCUMENT}>>, a array<long>, b array<long>, holders array<long>, "
          "pairs binary, times binary, sizes binary")


def byte_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves, and the other bytes, in order, for those from U+0100 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(others)}


class Vocabulary:
    """A tokenizer with the bytes that each of its tokens stands for."""

    def __init__(self, tokens: list[bytes], encode):
        self.tokens, self.encode = tokens, encode
        self.sizes = np.array([len(token) for token in tokens], np.int64)
        width = len(str(len(tokens))) + 1
        #: Each id as decimal text before each of the marks that may follow it.
        self.spelled = {mark: np.array([f"{i}{mark}" for i in range(len(tokens))], f"S{width}") for mark in ",|;"}


@lru_cache(maxsize=2)
def byte_vocabulary(model: bytes) -> Vocabulary:
    """A byte-level BPE in the JSON format of the tokenizers library; texts get a space in front.

    The ids must be in order of the merges. Special tokens are ordinary text. Very long white space overflows the stack of the
    faster library, so texts with it go to the other one.
    """
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    read = json.loads(model)
    alphabet, special = byte_alphabet(), {token["content"] for token in read["added_tokens"]}
    ranks = {bytes(map(alphabet.__getitem__, name)): i for name, i in read["model"]["vocab"].items() if name not in special}
    encoding = Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.encode_special_tokens = True

    def encode(text: str) -> list[int]:
        if len(text) > LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
            return tokenizer.encode(text, add_special_tokens=False).ids
        return encoding.encode_ordinary(text)

    return Vocabulary(tokens, lambda texts: [encode(" " + text) for text in texts])


@lru_cache(maxsize=2)
def piece_vocabulary(model: bytes) -> Vocabulary:
    """A SentencePiece model, which puts a space in front of texts itself."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    piece = lambda i: (bytes([int(processor.id_to_piece(i)[3:-1], 16)]) if processor.is_byte(i) else
                       b"" if processor.is_control(i) or processor.is_unknown(i) else
                       processor.id_to_piece(i).replace("▁", " ").encode())
    return Vocabulary([piece(i) for i in range(processor.get_piece_size())],
                      lambda texts: processor.encode(texts, num_threads=1))


def shared_cuts(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which of the ends ``a`` are also ends in ``b``? Searched from each ``low`` up to its ``high``.

    Each round looks around the middle of every open stretch, in a window that grows until it holds a common end. The
    nearest one splits the stretch; what the window has ruled out is not looked at again. A stretch without one is closed.
    """
    found = []
    low, high = low[low < high], high[low < high]
    while len(low):
        middle, reach = (low + high) // 2, 1
        seeking, parts = np.arange(len(low)), []
        while len(seeking):
            center = middle[seeking]
            first = np.maximum(low[seeking], center - reach + 1)
            last = np.minimum(high[seeking], center + reach)
            size = last - first
            begins = np.cumsum(size) - size
            place = np.arange(size.sum()) + np.repeat(first - begins, size)
            common = b[np.minimum(np.searchsorted(b, a[place]), len(b) - 1)] == a[place]
            away = place - np.repeat(center, size)
            rank = np.where(common, 2 * np.abs(away) + (away > 0), np.iinfo(np.int64).max)
            nearest = np.minimum.reduceat(rank, begins)
            hit = nearest < np.iinfo(np.int64).max
            distance, after = nearest[hit] // 2, nearest[hit] % 2
            cut = center[hit] + np.where(after, distance, -distance)
            found.append(cut)
            parts += [(low[seeking[hit]], center[hit] - distance),
                      (np.maximum(center[hit] + distance, cut + 1), high[seeking[hit]])]
            seeking = seeking[~hit & ((first > low[seeking]) | (last < high[seeking]))]
            reach *= 4
        low, high = (np.concatenate(side) for side in zip(*parts, strict=True))
        low, high = low[low < high], high[low < high]
    return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)


def _spelling(ids: list[list[int]], texts: list[bytes], tokens: list[bytes]) -> list[bool]:
    """For each text: do its tokens spell it?"""
    return [b"".join([tokens[i] for i in row]) == text for row, text in zip(ids, texts, strict=True)]


def align(texts: list[str | None], a: Vocabulary, b: Vocabulary) -> dict[str, np.ndarray | list]:
    """Tokens, groups and overlaps of a batch of texts.

    ``n_a``, ``n_b``, ``n_groups`` and ``groups`` are for each text; ``text``, ``link_a`` and ``link_b`` are the
    text and the two ids of each pair of overlapping tokens.
    """
    ids_a, ids_b = a.encode([x or "" for x in texts]), b.encode([x or "" for x in texts])
    spelled = [b" " + x.encode() if x else b"" for x in texts]
    right = [bool(text) and x and y for text, x, y in
             zip(spelled, _spelling(ids_a, spelled, a.tokens), _spelling(ids_b, spelled, b.tokens), strict=True)]
    sides = []
    for ids, vocabulary in ((ids_a, a), (ids_b, b)):
        counts = np.array([len(x) if ok else 0 for x, ok in zip(ids, right, strict=True)], np.int64)
        flat = np.fromiter(chain.from_iterable(compress(ids, right)), np.int64, counts.sum())
        sides.append((flat, np.cumsum(vocabulary.sizes[flat]), counts, np.concatenate(([0], np.cumsum(counts)))))
    (flat_a, ends_a, n_a, edges_a), (flat_b, ends_b, n_b, edges_b) = sides

    used = np.flatnonzero(n_a)
    cuts = np.concatenate((shared_cuts(ends_a, ends_b, edges_a[used], edges_a[used + 1] - 1), edges_a[used + 1] - 1))
    closes_a, closes_b = np.zeros(len(flat_a), bool), np.zeros(len(flat_b), bool)
    closes_a[cuts] = True
    closes_b[np.searchsorted(ends_b, ends_a[cuts])] = True
    closed = np.concatenate(([0], np.cumsum(closes_a)))

    # A group's tokens of A come first, so each token's place follows from how many of the other side are before it.
    before_b = np.concatenate(([0], np.flatnonzero(closes_b) + 1))
    before_a = np.concatenate(([0], np.flatnonzero(closes_a) + 1))
    out = np.zeros(len(flat_a) + len(flat_b), a.spelled[","].dtype if len(a.tokens) > len(b.tokens) else b.spelled[","].dtype)
    place_a = np.arange(len(flat_a)) + before_b[closed[:-1]]
    place_b = np.arange(len(flat_b)) + before_a[np.cumsum(closes_b) - closes_b + 1] if len(flat_b) else np.zeros(0, np.int64)
    out[place_a] = np.where(closes_a, a.spelled["|"][flat_a], a.spelled[","][flat_a])
    out[place_b] = np.where(closes_b, b.spelled[";"][flat_b], b.spelled[","][flat_b])
    edges = edges_a + edges_b
    groups = [out[low:high].tobytes().replace(b"\0", b"")[:-1].decode() for low, high in zip(edges[:-1], edges[1:], strict=True)]

    # Between two neighbouring ends lies exactly one pair of overlapping tokens.
    inner = np.flatnonzero(~closes_b)
    inner = inner[ends_a[np.searchsorted(ends_a, ends_b[inner])] != ends_b[inner]] if len(inner) else inner
    token_a = np.concatenate((np.arange(len(flat_a)), np.searchsorted(ends_a, ends_b[inner])))
    token_b = np.concatenate((np.searchsorted(ends_b, ends_a), inner))
    return {"n_a": n_a, "n_b": n_b, "n_groups": np.diff(closed[edges_a]), "groups": groups,
            "text": np.searchsorted(edges_a, token_a, "right") - 1, "link_a": flat_a[token_a], "link_b": flat_b[token_b]}


def aligned_block(ids: list[int | None], texts: list[str | None], a: Vocabulary, b: Vocabulary, with_groups: bool) -> dict:
    """One row for a few megabytes of text: its documents, the pairs of ids that overlap in them, and which has which."""
    found = align(texts, a, b)
    span = len(a.tokens) * len(b.tokens)
    links, times = np.unique(found["text"] * span + found["link_a"] * len(b.tokens) + found["link_b"], return_counts=True)
    text, pair = np.divmod(links, span)
    pairs, place, holders = np.unique(pair, return_inverse=True, return_counts=True)
    count = lambda texts_of: np.bincount(texts_of, minlength=len(texts))
    digests = [sha256(groups.encode()).hexdigest() if groups else "" for groups in found["groups"]]
    rows = zip(ids, found["n_a"].tolist(), found["n_b"].tolist(), found["n_groups"].tolist(), count(found["text"]).tolist(),
               digests, found["groups"] if with_groups else [None] * len(texts), strict=True)
    return {"block": uuid.uuid4().hex, "documents": [dict(zip(_COLUMNS, row, strict=True)) for row in rows],
            "a": (pairs // len(b.tokens)).tolist(), "b": (pairs % len(b.tokens)).tolist(), "holders": holders.tolist(),
            **{name: values.astype(np.uint32).tobytes() for name, values in
               (("pairs", place), ("times", times), ("sizes", count(text)))}}


def _with_counts(blocks: pa.Table, counts: pa.Table) -> pa.Table:
    """A block's documents with how common their links are; ``counts`` has a row for each of its pairs, in any order."""
    documents = pa.Table.from_struct_array(blocks.column("documents").combine_chunks().flatten())
    pairs, times, sizes = (np.frombuffer(blocks.column(name)[0].as_py(), np.uint32) for name in ("pairs", "times", "sizes"))
    holders, best = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
    place = counts.column("place").to_numpy()
    holders[place], best[place] = counts.column("documents").to_numpy(), counts.column("best").to_numpy()
    edges = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    total = lambda values: np.diff(np.concatenate(([0], np.cumsum(values[pairs] * times)))[edges])
    return documents.append_column("n_best", pa.array(total(best))).append_column("count_sum", pa.array(total(holders)))


def linked_ids(blocks: DataFrame) -> DataFrame:
    """For ids a and b of overlapping tokens: in how many ``documents`` they overlap, and whether that is ``best`` for a."""
    pairs = blocks.select(F.explode(F.arrays_zip("a", "b", "holders")).alias("pair")).select("pair.*")
    pairs = pairs.groupBy("a", "b").agg(F.sum("holders").alias("documents"))
    most = pairs.groupBy("a").agg(F.max("documents").alias("most"))
    return pairs.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).cast("int").alias("best"))


def aligned_tokens(documents: DataFrame, byte_model: str, piece_model: str, with_groups: bool = True) -> DataFrame:
    """How the tokens of a byte-level BPE (A) and of a SentencePiece model (B) match in each document (doc_id, text).

    Returns doc_id; n_a and n_b, the numbers of tokens; n_groups; n_links, the pairs of overlapping tokens; groups, such as
    ``5,7|31;8|90,4`` with A's ids before B's (null unless ``with_groups``), and its digest; n_best, the links to the id that
    most documents link with the A id; and count_sum, the documents with the same link, summed over the links. A null or empty
    text has no tokens, nor has one that either tokenizer changes. Repeated rows count each; other columns are ignored.
    The models are read from files on the driver.
    """
    spark = documents.sparkSession
    models, schema = [], to_arrow_schema(StructType.fromDDL(_BLOCK))
    for path in (byte_model, piece_model):
        with open(path, "rb") as file:
            models.append(spark.sparkContext.broadcast(file.read()))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_vocabulary(models[0].value), piece_vocabulary(models[1].value)
        for batch in batches:
            for piece in pieces(batch.column("text"), BLOCK_BYTES):
                ids, texts = (batch.column(name)[piece].to_pylist() for name in ("doc_id", "text"))
                yield pa.RecordBatch.from_pylist([aligned_block(ids, texts, a, b, with_groups)], schema)

    blocks = stored(documents.select("doc_id", "text").mapInArrow(aligned, _BLOCK), "aligned")
    pairs = blocks.select(F.col("block").alias("holder"), F.posexplode(F.arrays_zip("a", "b")).alias("place", "pair"))
    counts = (pairs.select("holder", "place", "pair.*").join(linked_ids(blocks), ["a", "b"])
              .select("holder", "place", "documents", "best"))
    return (blocks.select("block", "documents", "pairs", "times", "sizes").groupBy("block").cogroup(counts.groupBy("holder"))
            .applyInArrow(_with_counts, f"{_DOCUMENT}, n_best long, count_sum long"))


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well do two tokenizers' tokens match in each document? The vocabularies are in the folder TOKENIZER_DIR names."""
    prepare(spark)
    byte_model, piece_model = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in
                               ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return aligned_tokens(documents, byte_model, piece_model, with_groups=False).drop("groups")
