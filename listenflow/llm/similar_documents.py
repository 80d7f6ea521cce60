"""Near-duplicate documents: an exact similarity join on the Jaccard distance of word shingles.

The hash range is cut into slices, a few for every ten shingles of a document. Two sets within the radius differ in so few
shingles that many slices hold the same shingles in both; each such slice is a key that they share. Keys are counted over the
whole corpus first. Of any two sets that link, both have a common key among their rarest ones, as many as
shingles may differ and one more. A document whose rarest keys occur nowhere else therefore has no partner, and isn't looked at again,
whatever popular passages it quotes.

The others form regions, one for each common key. Every document is compared with the pivot that it shares most
keys with, so a family of copies is joined without making its pairs. Where a region still holds documents of
different groups, these are compared by signatures that never overrate a distance, and exactly if those allow a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenflow.llm.components import smallest_reachable, stored
from listenflow.llm.shingles import shared_elements, shingle_sets
from listenflow.llm.text_arrays import mixed, pieces
from listenflow.session import prepare

#: Sets up to this size have a key for each shingle instead of one for each slice.
SMALL_SET = 64

#: A region is spread over one more task for each time it has so many documents.
REGION_ROWS = 1 << 10

#: Pairs of signatures that are compared at a time.
_PAIRS_AT_ONCE = 1 << 18

_QUESTIONS = "shard int, block long, keys binary"
_ANSWERS = "shard int, block long, commonness binary"
_SETS = "doc_id long, size long, name_1 long, name_2 long, sign binary, keys array<struct<key long, commonness int>>"


def may_differ(size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """In how many shingles two sets of these sizes can differ and still link."""
    return (100 - percent) * (size_a + size_b) // (100 + percent)


class Sets:
    """The shingle sets of a block of texts, with a key for every slice that isn't empty.

    Two sets need the same slices, so a set is cut as suits its own size and, if that differs, as suits its largest partners.
    More than enough slices hold something: for sets of over 64 shingles the chance of fewer is below 10^-14.
    """

    def __init__(self, texts: pa.Array, percent: int):
        self.shingle, self.firsts = shingle_sets(texts)
        self.size = np.diff(self.firsts)
        largest = self.size * 100 // percent
        self.bits = self._bits(self.size, percent)
        wider = self._bits(largest, percent)
        cuts = [self._keys(self.bits), self._keys(np.where(wider > self.bits, wider, -1))]
        #: The text, cut (0 or 1) and value of each key.
        self.text, self.keys = (np.concatenate(part) for part in zip(*cuts, strict=True))
        self.cut = np.repeat([0, 1], [len(keys) for _, keys in cuts])
        #: How many of the rarest keys of a cut hold one that any partner has, too.
        self.needed = may_differ(self.size, largest, percent) + 1

    @staticmethod
    def _bits(size: np.ndarray, percent: int) -> np.ndarray:
        """The slices are 2 to the power of this; 0 stands for one slice for each shingle."""
        return np.where(size <= SMALL_SET, 0, np.frexp(may_differ(size, size, percent).astype(float))[1] + 1)

    def _keys(self, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text = np.repeat(np.arange(len(self.size)), self.size)
        used = bits[text] >= 0
        text, shingle = text[used], self.shingle[used]
        bits = bits[text].astype(np.uint64)
        slot = np.where(bits == 0, shingle, shingle >> (np.uint64(64) - np.maximum(bits, np.uint64(1))))
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (slot[1:] != slot[:-1])
        begins = np.flatnonzero(new)
        content = np.add.reduceat(mixed(shingle), begins) if len(begins) else shingle
        return text[begins], mixed(content + bits[begins] * np.uint64(0x9E3779B97F4A7C15))

    def names(self) -> list[np.ndarray]:
        """A 128-bit name of each set, as two columns."""
        sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(self.shingle + np.uint64(seed))))) for seed in (1, 2)]
        return [(total[self.firsts[1:]] - total[self.firsts[:-1]]).view(np.int64) for total in sums]

    def signature(self, text: int) -> bytes:
        """One bit for each of so many slots: is the number of shingles in it odd? A shingle more or less changes one bit."""
        slots = 256 << max(0, int(self.bits[text]) - 6)
        own = mixed(self.shingle[self.firsts[text]:self.firsts[text + 1]]) & np.uint64(slots - 1)
        return np.packbits(np.bincount(own.astype(np.int64), minlength=slots) & 1, bitorder="little").tobytes()


def commonness(table: pa.Table) -> pa.Table:
    """For each key sent to a shard: how many sets have it, as the number of binary digits of that count."""
    sent = [np.frombuffer(keys, np.uint64) for keys in table.column("keys").to_pylist()]
    _, place, count = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
    digits = np.frexp(count.astype(float))[1].astype(np.uint8)[place]
    parts = np.split(digits, np.cumsum([len(keys) for keys in sent])[:-1])
    return table.select(["shard", "block"]).append_column("commonness", pa.array([part.tobytes() for part in parts], pa.binary()))


def shingled(documents: DataFrame, percent: int, block_bytes: int = 4 << 20) -> DataFrame:
    """For each document (doc_id, text): its set's size, name, signature and those of its rarest keys that others have, too."""
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = total // block_bytes + 1
    shards = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), count // 4)
    blocks = documents.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).alias("block")).groupBy("block")

    def by_shard(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shard = (keys % np.uint64(shards)).astype(np.int64)
        order = np.lexsort([keys, shard])
        return order, np.searchsorted(shard[order], np.arange(shards + 1))

    def asked(key: tuple, block: pa.Table) -> pa.Table:
        keys = Sets(block.column("text").combine_chunks(), percent).keys
        order, edges = by_shard(keys)
        used = np.flatnonzero(np.diff(edges))
        return pa.table({"shard": pa.array(used, pa.int32()), "block": pa.array([key[0].as_py()] * len(used), pa.int64()),
                         "keys": pa.array([keys[order[edges[i]:edges[i + 1]]].tobytes() for i in used], pa.binary())})

    def answered(block: pa.Table, answers: pa.Table) -> pa.Table:
        sets = Sets(block.column("text").combine_chunks(), percent)
        order, edges = by_shard(sets.keys)
        common = np.zeros(len(order), np.uint8)
        for shard, digits in zip(answers.column("shard").to_pylist(), answers.column("commonness").to_pylist(), strict=True):
            common[order[edges[shard]:edges[shard + 1]]] = np.frombuffer(digits, np.uint8)
        order = np.lexsort([sets.keys, common, sets.cut, sets.text])
        text, cut = sets.text[order], sets.cut[order]
        first = np.ones(len(order), bool)
        first[1:] = (text[1:] != text[:-1]) | (cut[1:] != cut[:-1])
        place = np.arange(len(order))
        rank = place - np.maximum.accumulate(np.where(first, place, 0))
        kept = order[(rank < sets.needed[text]) & (common[order] > 1)]
        ends = np.searchsorted(sets.text[kept], np.arange(len(sets.size) + 1))
        keys = pa.StructArray.from_arrays([pa.array(sets.keys[kept].view(np.int64)), pa.array(common[kept].astype(np.int32))],
                                          ["key", "commonness"])
        signs = [sets.signature(i) if ends[i] < ends[i + 1] else None for i in range(len(sets.size))]
        names = sets.names()
        return pa.table({"doc_id": block.column("doc_id"), "size": sets.size, "name_1": names[0], "name_2": names[1],
                         "sign": pa.array(signs, pa.binary()), "keys": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), keys)})

    answers = blocks.applyInArrow(asked, _QUESTIONS).groupBy("shard").applyInArrow(commonness, _ANSWERS)
    return blocks.cogroup(answers.groupBy("block")).applyInArrow(answered, _SETS)


def regions(sets: DataFrame) -> DataFrame:
    """One row for each set and key that several sets have, with the region's ``pivot``, the smallest doc_id.

    How common a key is tells over how many tasks its region is spread.
    """
    parts = F.greatest(F.lit(1), F.pow(F.lit(2), F.col("commonness")) / REGION_ROWS).cast("int")
    rows = sets.select("doc_id", F.explode("keys").alias("at")).select("doc_id", "at.*")
    pivots = (rows.groupBy("key", "commonness").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")).where("pivot < last")
              .select("key", "pivot", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")))
    return rows.withColumn("part", F.pmod(F.hash("doc_id"), parts)).join(pivots, ["key", "part"]).select("key", "part", "doc_id", "pivot")


def typical_pairs(rows: DataFrame) -> DataFrame:
    """Each set (a) with the pivot (b) that it shares most regions with."""
    shared = rows.where("doc_id <> pivot").groupBy("doc_id", "pivot").agg(F.count("*").alias("keys"))
    return shared.groupBy(F.col("doc_id").alias("a")).agg(F.max_by("pivot", F.struct("keys", "pivot")).alias("b"))


def _folded(signs: list[bytes]) -> np.ndarray:
    """Signatures as rows of equal length; longer ones are folded onto the shortest."""
    width = min(map(len, signs))
    rows = np.empty((len(signs), width // 8), np.uint64)
    for row, sign in zip(rows, signs, strict=True):
        row[:] = np.bitwise_xor.reduce(np.frombuffer(sign, np.uint64).reshape(-1, width // 8), axis=0)
    return rows


def pairs_within(ids: np.ndarray, groups: np.ndarray, sizes: np.ndarray, signs: list[bytes], percent: int) -> Iterator[np.ndarray]:
    """Pairs of a region's sets that are in different groups and may link, by size and signature.

    The members of the largest group are compared with all others, but not with each other.
    """
    names, place, members = np.unique(groups, return_inverse=True, return_counts=True)
    if len(names) < 2:
        return
    order = np.argsort(place == members.argmax(), kind="stable")  # the largest group comes last
    ids, groups, sizes, rows = ids[order], groups[order], sizes[order], _folded([signs[i] for i in order])
    others = len(ids) - members.max()
    step = max(1, _PAIRS_AT_ONCE // len(ids))
    for low in range(0, others, step):
        high = min(low + step, others)
        here, there = sizes[low:high, None], sizes[None, low:]
        possible = ((groups[low:high, None] != groups[None, low:]) & (np.minimum(here, there) * 100 >= np.maximum(here, there) * percent)
                    & (np.arange(low, high)[:, None] < np.arange(low, len(ids))[None]))
        a, b = np.nonzero(possible)
        for run in range(0, len(a), _PAIRS_AT_ONCE):
            x, y = a[run:run + _PAIRS_AT_ONCE] + low, b[run:run + _PAIRS_AT_ONCE] + low
            differ = np.bitwise_count(rows[x] ^ rows[y]).sum(axis=1, dtype=np.int64)
            near = differ <= may_differ(sizes[x], sizes[y], percent)
            yield np.stack([np.minimum(ids[x], ids[y])[near], np.maximum(ids[x], ids[y])[near]])


def pairs_apart(sets: DataFrame, rows: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that share a region, may link, and are in different ``groups`` (node, component)."""
    rows = rows.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "key", "part", "doc_id", F.coalesce("component", "doc_id").alias("group"))
    mixed_regions = (rows.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.max("part").alias("parts"))
                     .where("low < high").select("key", F.explode(F.sequence(F.lit(0), "parts")).alias("part")))
    shards = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    left = (rows.join(mixed_regions, ["key", "part"]).join(sets.select("doc_id", "size", "sign"), "doc_id")
            .select(F.pmod("key", F.lit(shards)).alias("shard"), "key", "doc_id", "group", "size", "sign"))

    def compared(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("doc_id", "ascending")])
        key, ids, group, size = (table.column(name).to_numpy() for name in ("key", "doc_id", "group", "size"))
        signs = table.column("sign").to_pylist()
        edges = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1), len(key)]
        found = [np.zeros((2, 0), np.int64)]
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            found += pairs_within(ids[low:high], group[low:high], size[low:high], signs[low:high], percent)
        a, b = np.unique(np.concatenate(found, axis=1), axis=1)
        return pa.table({"a": a, "b": b})

    return left.groupBy("shard").applyInArrow(compared, "a long, b long").distinct()


def links(documents: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose texts share at least ``percent`` of their shingles, counted exactly."""

    @F.arrow_udf("boolean")
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        found = [np.zeros(0, bool)]
        for piece in pieces(left, max_rows=1024):
            both, either = shared_elements(left[piece], right[piece])
            found.append(100 * both >= percent * either)
        return pa.array(np.concatenate(found))

    texts = documents.select("doc_id", "text")
    return (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .where(linked("text_a", "text_b")).select("a", "b"))


def similar_groups(documents: DataFrame, percent: int = 80) -> DataFrame:
    """For every document (doc_id, text): n_shingles and component_id, the smallest id reachable by links.

    Documents link when they share at least ``percent`` of their five-word shingles.
    Texts without words link with nothing; equal sets always link. Rows that repeat a
    doc_id are returned as often and belong together; rows without a doc_id are alone
    and get none.
    """
    every = stored(shingled(documents, percent), "shingled")
    name = ["size", "name_1", "name_2"]
    sets = stored(every.where("size > 0 and doc_id is not null").groupBy(*name).agg(
        F.min("doc_id").alias("doc_id"), F.any_value("sign").alias("sign"), F.any_value("keys").alias("keys")), "sets")
    rows = stored(regions(sets), "regions")
    copies = (every.select("doc_id", *name).join(sets.select(*name, F.col("doc_id").alias("b")), name).where("doc_id <> b")
              .select(F.col("doc_id").alias("a"), "b"))
    groups = stored(smallest_reachable(links(documents, typical_pairs(rows), percent).union(copies)), "groups")
    more = stored(links(documents, pairs_apart(sets, rows, groups, percent), percent), "more-links")
    if not more.isEmpty():
        groups = smallest_reachable(more.union(groups))
    return (every.select("doc_id", "size").join(groups, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other? Returns doc_id, n_shingles and component_id."""
    prepare(spark)
    return similar_groups(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
