"""How likely is each text under a word-pair model of the whole corpus?

The model's tables grow with the corpus, so no task holds all of them. Every word has a
shard (a frequent word has many, one for each group of words before it), and all places
where the word occurs are sent there in packed form. A shard counts the training texts'
pairs, writes them to a compact trie and scores all its places against it. A text's
log-probability is a sum over its places, so partial sums per shard are enough:

    P(word | before) = (pairs + weight * P(word)) / (count(before) + weight)

needs the numerator where ``word`` lives and the denominator where ``before`` lives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listenflow.llm.components import stored
from listenflow.llm.folds import in_fold
from listenflow.llm.ngram_trie import ContextTrie
from listenflow.llm.session import prepare
from listenflow.llm.text_arrays import LOWER, mixed, pieces, span_hashes, text_bytes, word_bounds

#: Names of the marks before the first word and after the last one.
START, END = np.uint64(1), np.uint64(2)

#: Words with at least this share of all tokens are spread over many shards.
FREQUENT = 0.001

_MAX_TEXTS = 1 << 15


@dataclass(frozen=True)
class CorpusTotals:
    """Training totals: texts, tokens, distinct tokens, and the counts of frequent words."""

    texts: int
    tokens: int
    distinct: int
    frequent: dict[int, int]
    weight: float

    def log_share(self, counts: np.ndarray) -> np.ndarray:
        """log10 of each token's smoothed share, from its count."""
        return np.log10(counts + 0.5) - math.log10(self.tokens + 0.5 * (self.distinct + 1))


def token_names(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's name, the name of the one before and its text; every text ends with a mark."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, firsts = word_bounds(data, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(firsts) + 1)
    token = np.full(len(text), END)
    last = firsts[1:] + np.arange(len(texts))
    is_word = np.ones(len(text), bool)
    is_word[last] = False
    token[is_word] = span_hashes(data, starts, ends)
    before = np.concatenate(([START], token[:-1]))
    before[firsts[:-1] + np.arange(len(texts))] = START
    return token, before, text


def by_shard(shard: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """The runs of a sorted array of shards."""
    edges = np.searchsorted(shard, np.arange(shards + 1))
    for number in np.flatnonzero(np.diff(edges)):
        yield int(number), slice(edges[number], edges[number + 1])


def train(documents: DataFrame, training: Column, shards: int, weight: float) -> CorpusTotals:
    """Count the words of the training documents, each word in its shard."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text"), max_rows=_MAX_TEXTS):
                names, counts = np.unique(token_names(batch.column("text")[piece])[0], return_counts=True)
                order = np.argsort(names % np.uint64(shards), kind="stable")
                names, counts = names[order], counts[order].astype(np.uint32)
                rows = [(n, names[run].tobytes(), counts[run].tobytes())
                        for n, run in by_shard(names % np.uint64(shards), shards)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in
                     zip(zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.binary()), strict=True)],
                    ["shard", "names", "counts"])

    def summed(table: pa.Table) -> pa.Table:
        names = np.frombuffer(b"".join(table.column("names").to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.uint32)
        words, place = np.unique(names, return_inverse=True)
        totals = np.bincount(place, counts).astype(np.int64)
        often = totals >= totals.sum() * FREQUENT
        return pa.table({"tokens": [totals.sum(), *[0] * often.sum()], "distinct": [len(words), *[0] * often.sum()],
                         "word": pa.array([None, *words[often].view(np.int64).tolist()], pa.int64()),
                         "count": [0, *totals[often]]})

    chosen = documents.where(training)
    parts = stored(chosen.select("text").mapInArrow(counted, "shard int, names binary, counts binary")
                   .groupBy("shard").applyInArrow(summed, "tokens long, distinct long, word long, count long"), "words")
    tokens, distinct = parts.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    frequent = {row["word"]: row["count"] for row in parts.where(F.col("count") > max(tokens * FREQUENT, 1)).collect()}
    return CorpusTotals(chosen.count(), tokens, distinct, frequent, weight)


def placed_tokens(documents: DataFrame, totals: CorpusTotals, shards: int) -> DataFrame:
    """Rows of packed tokens for each shard and block of texts.

    Each word is sent once with its number of places, a place as the word before (32 bits)
    and the text's number in the block. One row of a block also carries its doc_ids.
    """
    frequent = np.array(sorted(totals.frequent), np.int64).view(np.uint64)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in pieces(batch.column("text"), max_rows=_MAX_TEXTS):
                part = batch.slice(piece.start, piece.stop - piece.start)
                token, before, text = token_names(part.column("text"))
                spread = np.isin(token, frequent)
                shard = ((token + np.where(spread, mixed(before), np.uint64(0))) % np.uint64(shards)).astype(np.int32)
                order = np.lexsort([token, shard])
                token, before, text, shard = token[order], before[order], text[order].astype(np.uint16), shard[order]
                trained = np.packbits(part.column("trained").to_numpy(zero_copy_only=False)).tobytes()
                sizes = np.bincount(text, minlength=part.num_rows)
                rows = []
                for number, run in by_shard(shard, shards):
                    own = token[run]
                    first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
                    times = np.diff(np.append(first, len(own))).astype(np.uint32)
                    rows.append((number, block, own[first].tobytes(), times.tobytes(),
                                 before[run].astype(np.uint32).tobytes(), text[run].tobytes(), trained, part.num_rows,
                                 None if rows else part.column("doc_id").to_pylist(), None if rows else sizes.tolist()))
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in
                                                  zip(zip(*rows, strict=True), PLACES, strict=True)], schema=PLACES)
                block += 1

    return documents.mapInArrow(placed, "shard int, block long, words binary, times binary, before binary, text binary, "
                                        "trained binary, texts int, doc_ids array<long>, sizes array<long>")


PLACES = pa.schema([("shard", pa.int32()), ("block", pa.int64()), ("words", pa.binary()), ("times", pa.binary()),
                    ("before", pa.binary()), ("text", pa.binary()), ("trained", pa.binary()), ("texts", pa.int32()),
                    ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64()))])


def shard_sums(table: pa.Table, totals: CorpusTotals) -> pa.Table:
    """Build one shard's trie from its training places and sum up the scores of all its places."""
    rows = table.to_pylist()
    places = []
    for row in rows:
        word = np.repeat(np.frombuffer(row["words"], np.uint64), np.frombuffer(row["times"], np.uint32))
        text = np.frombuffer(row["text"], np.uint16)
        trained = np.unpackbits(np.frombuffer(row["trained"], np.uint8))[:row["texts"]].astype(bool)[text]
        places.append((word, np.frombuffer(row["before"], np.uint32), text, trained))
    training = np.concatenate([word[trained] for word, _, _, trained in places])
    frequent = np.array(list(totals.frequent), np.int64).view(np.uint64)
    words = np.unique(np.concatenate([training, frequent]))
    place = np.searchsorted(words, training)
    counts = np.bincount(place, minlength=len(words))
    counts[np.searchsorted(words, frequent)] = list(totals.frequent.values())  # their places are in many shards
    pair = (place.astype(np.uint64) << np.uint64(32)) + np.concatenate([before[trained] for _, before, _, trained in places])
    pairs, seen = np.unique(pair, return_counts=True)
    share = totals.weight * 10 ** totals.log_share(counts)
    trie = ContextTrie(words, pairs, np.log10(seen + share[(pairs >> np.uint64(32)).astype(np.int64)]))
    del pair, pairs, place

    sums = {"base": [], "known": [], "score": []}
    for row, (word, before, text, _) in zip(rows, places, strict=True):
        at = np.minimum(np.searchsorted(words, word), max(len(words) - 1, 0))
        count = np.where(words[at] == word, counts[at], 0) if len(words) else np.zeros(len(word), np.int64)
        base = totals.log_share(count)
        score, found = trie.find(word, before)
        score = np.where(found, score, base + math.log10(totals.weight))
        score -= np.where(word == END, 0, np.log10(count + totals.weight))
        for name, value in (("base", base), ("known", count > 0), ("score", score)):
            sums[name].append(np.bincount(text, value, row["texts"]).tobytes())
    return table.select(["block", "doc_ids", "sizes"]).append_column("base", pa.array(sums["base"])).append_column(
        "known", pa.array(sums["known"])).append_column("score", pa.array(sums["score"]))


def block_scores(table: pa.Table, totals: CorpusTotals) -> pa.Table:
    """Add up the partial sums of one block of texts."""
    total = {name: np.sum([np.frombuffer(part, np.float64) for part in table.column(name).to_pylist()], axis=0)
             for name in ("base", "known", "score")}
    ids, sizes = (next(x for x in table.column(name).to_pylist() if x is not None) for name in ("doc_ids", "sizes"))
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_tokens": pa.array(sizes, pa.int64()),
                     "n_known": total["known"].astype(np.int64), "base_score": total["base"],
                     "score": total["score"] - math.log10(totals.texts + totals.weight)})


def score_texts(documents: DataFrame, training: Column, weight: float = 64.0, shard_tokens: int = 2_000_000) -> DataFrame:
    """Score every text (doc_id, text) by a model of the ``training`` ones.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that training texts
    have), train_tokens, base_score (log10 probability by word shares alone) and score
    (by word pairs). A null or empty text is its end alone. ``weight`` is how many
    places the word shares count for beside the pairs. About ``shard_tokens`` places meet in a task.
    """
    spark = documents.sparkSession
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select("doc_id", "text", training.alias("trained"))
    totals = train(rows, F.col("trained"), least, weight)
    shards = max(least, totals.tokens // shard_tokens)
    sums = (placed_tokens(rows, totals, shards).groupBy("shard")
            .applyInArrow(lambda table: shard_sums(table, totals),
                          "block long, doc_ids array<long>, sizes array<long>, base binary, known binary, score binary"))
    return sums.groupBy("block").applyInArrow(
        lambda table: block_scores(table, totals),
        "doc_id long, n_tokens long, n_known long, base_score double, score double").withColumn(
        "train_tokens", F.lit(totals.tokens).cast("long"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each document under a model of the others? A fifth is held out of the model."""
    prepare(spark)
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = in_fold("doc_id", 5, 1)
    return score_texts(documents, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
