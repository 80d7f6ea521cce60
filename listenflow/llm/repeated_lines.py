"""Remove lines that an earlier document already has, such as menus, licences and footers.

Most lines occur once, and their text never leaves its document. Every block of documents
sends a 64-bit hash of each of its lines to the hash's shard. A shard keeps two Bloom
filters: one of hashes seen once, one of those seen again. Only lines in the second filter
are suspected repeats; their 128-bit digests are shuffled, which rules out false alarms and
finds the first document with each line.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenflow.llm.repeats import distinct_names, results
from listenflow.llm.text_arrays import LOWER, SEPARATOR, span_hashes, text_bytes
from listenflow.session import prepare

#: Bits of a Bloom filter for each hash it may hold, and how many of them each hash sets.
BITS_PER_HASH = 16
SPOTS = 4

_NO_ID = np.iinfo(np.int64).max
_QUESTIONS = "shard int, block long, hashes binary, several binary"
_ANSWERS = "shard int, block long, suspected binary"
_SUSPECTS = "block long, line binary, first long, last long"
_RESULT = "doc_id long, n_lines long, n_dropped long, kept_sha256 string, kept binary"


class Lines:
    """The lines of a block of documents and their keys: white space stripped, A to Z lower-cased."""

    def __init__(self, block: pa.Table, min_chars: int):
        self.ids = block.column("doc_id").fill_null(_NO_ID).to_numpy()
        self.data, offsets = text_bytes(block.column("text").combine_chunks())
        breaks = np.flatnonzero(self.data == 10)
        self.starts = np.sort(np.concatenate((offsets[:-1], breaks + 1)), kind="stable")
        self.ends = np.sort(np.concatenate((breaks, offsets[1:])), kind="stable")
        self.counts = np.searchsorted(breaks, offsets[1:]) - np.searchsorted(breaks, offsets[:-1]) + 1
        self.doc = np.repeat(self.ids, self.counts)

        self.lower = LOWER[self.data]
        solid = np.flatnonzero(~SEPARATOR[self.data])
        low, high = np.searchsorted(solid, self.starts), np.searchsorted(solid, self.ends)
        inside = np.append(solid, 0)
        self.key_starts = np.where(low < high, inside[low], self.starts)
        self.key_ends = np.where(low < high, inside[high - 1] + 1, self.starts)
        chars = np.concatenate(([0], np.cumsum((self.data & 0xC0) != 0x80)))
        #: Lines with a key long enough to count, and the hash of each one's key.
        self.judged = np.flatnonzero(chars[self.key_ends] - chars[self.key_starts] >= min_chars)
        self.hashes = span_hashes(self.lower, self.key_starts[self.judged], self.key_ends[self.judged])

    def digest(self, line: int) -> bytes:
        """128 bits that stand for a line's key."""
        return blake2b(self.lower[self.key_starts[line]:self.key_ends[line]], digest_size=16).digest()


def _spots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The bits that each hash sets in a filter of that many (a power of two), one row for each."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return (hashes + np.arange(SPOTS, dtype=np.uint64)[:, None] * step) & np.uint64(bits - 1)


def _add(bloom: np.ndarray, spots: np.ndarray) -> None:
    np.bitwise_or.at(bloom, (spots >> np.uint64(3)).ravel(), np.uint8(1) << (spots & np.uint64(7)).astype(np.uint8).ravel())


def _holds(bloom: np.ndarray, spots: np.ndarray) -> np.ndarray:
    return (bloom[spots >> np.uint64(3)] >> (spots & np.uint64(7)).astype(np.uint8) & 1).all(axis=0)


def seen_again(table: pa.Table) -> pa.Table:
    """For each hash sent to a shard: may another document have it too? Never a wrong no, rarely a wrong yes."""
    sent = [np.frombuffer(x, np.uint64) for x in table.column("hashes").to_pylist()]
    several = [np.unpackbits(np.frombuffer(x, np.uint8))[:len(y)].astype(bool)
               for x, y in zip(table.column("several").to_pylist(), sent, strict=True)]
    bits = 1 << (BITS_PER_HASH * sum(map(len, sent))).bit_length()
    once, again = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
    for hashes, at_home in zip(sent, several, strict=True):
        spots = _spots(hashes, bits)
        _add(again, spots[:, _holds(once, spots) | at_home])
        _add(once, spots)
    suspected = [np.packbits(_holds(again, _spots(hashes, bits))).tobytes() for hashes in sent]
    return table.select(["shard", "block"]).append_column("suspected", pa.array(suspected, pa.binary()))


def without_repeated_lines(documents: DataFrame, min_chars: int = 10, block_bytes: int = 4 << 20) -> DataFrame:
    """Each document (doc_id, text) without the lines that a document with a smaller doc_id has.

    Lines are compared without the white space around them and without the case of A to Z;
    those with fewer than ``min_chars`` characters stay. The first document keeps all its copies of a line.

    Returns doc_id, n_lines, n_dropped, kept_sha256 and kept, the UTF-8 bytes of the kept lines joined
    by line breaks. A null or empty text has one empty line. Rows of one doc_id count as one document;
    rows without an id count as one, too, which comes last. Other columns are ignored.
    """
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = total // block_bytes + 1
    shards = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), count // 8)
    blocks = documents.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).alias("block"))

    def asked(key: tuple, block: pa.Table) -> pa.Table:
        lines = Lines(block, min_chars)
        first, edges, place = distinct_names(lines.hashes, shards)
        low, high = np.full(len(first), _NO_ID), np.full(len(first), np.iinfo(np.int64).min)
        np.minimum.at(low, place, lines.doc[lines.judged])
        np.maximum.at(high, place, lines.doc[lines.judged])
        used = np.flatnonzero(np.diff(edges))
        runs = [slice(edges[shard], edges[shard + 1]) for shard in used]
        return pa.table({"shard": pa.array(used, pa.int32()), "block": pa.array([key[0].as_py()] * len(used), pa.int64()),
                         "hashes": pa.array([lines.hashes[first[run]].tobytes() for run in runs], pa.binary()),
                         "several": pa.array([np.packbits(low[run] < high[run]).tobytes() for run in runs], pa.binary())})

    def suspects(key: tuple, block: pa.Table, answers: pa.Table) -> pa.Table:
        lines = Lines(block, min_chars)
        _, edges, place = distinct_names(lines.hashes, shards)
        suspected = np.zeros(edges[-1], bool)
        for shard, bits in zip(answers.column("shard").to_pylist(), answers.column("suspected").to_pylist(), strict=True):
            low, high = edges[shard], edges[shard + 1]
            suspected[low:high] = np.unpackbits(np.frombuffer(bits, np.uint8))[:high - low]
        found: dict[bytes, tuple[int, int]] = {}
        for line in lines.judged[suspected[place]].tolist():
            digest, doc = lines.digest(line), int(lines.doc[line])
            first, last = found.get(digest, (doc, doc))
            found[digest] = min(first, doc), max(last, doc)
        return pa.table({"block": pa.array([key[0].as_py()] * len(found), pa.int64()), "line": pa.array(found, pa.binary()),
                         "first": pa.array([first for first, _ in found.values()], pa.int64()),
                         "last": pa.array([last for _, last in found.values()], pa.int64())})

    def kept(block: pa.Table, repeated: pa.Table) -> pa.Table:
        lines = Lines(block, min_chars)
        owner = dict(zip(repeated.column("line").to_pylist(), repeated.column("first").to_pylist(), strict=True))
        stays = np.ones(len(lines.starts), bool)
        for line in lines.judged.tolist() if owner else []:
            stays[line] = lines.doc[line] <= owner.get(lines.digest(line), _NO_ID)
        whole, edges = lines.data.tobytes(), np.concatenate(([0], np.cumsum(lines.counts)))
        left = [b"\n".join([whole[lines.starts[i]:lines.ends[i]] for i in np.flatnonzero(stays[a:b]) + a])
                for a, b in zip(edges[:-1], edges[1:], strict=True)]
        dropped = np.concatenate(([0], np.cumsum(~stays)))
        return results(lines.ids, {"n_lines": lines.counts, "n_dropped": np.diff(dropped[edges])}, left)

    by_block = blocks.groupBy("block")
    answers = by_block.applyInArrow(asked, _QUESTIONS).groupBy("shard").applyInArrow(seen_again, _ANSWERS)
    lines = by_block.cogroup(answers.groupBy("block")).applyInArrow(suspects, _SUSPECTS)
    repeated = lines.groupBy("line").agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first < last")
    repeated = lines.select("block", "line", "last").join(repeated.select("line", "first"), "line").where("last > first")
    return by_block.cogroup(repeated.groupBy("block")).applyInArrow(kept, _RESULT)


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each document do earlier ones already have? Returns the counts and a digest of what is left."""
    prepare(spark)
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return without_repeated_lines(documents).select("doc_id", "n_lines", "n_dropped", "kept_sha256")
