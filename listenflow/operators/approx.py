"""Cheap approximate reports: distinct artists and most played artists from sketches of fixed size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01
#: Artists tracked by the sketch of the most played ones.
TRACKED_ARTISTS = 10_000
#: Artists listed with estimate 0 in case the sketch finds too few that stand out.
SPARE_ARTISTS = 1024


def approx_unique_artists(plays: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact play count and a HyperLogLog++ estimate of distinct non-NULL artists (deterministic)."""
    return plays.agg(F.count(F.lit(1)).alias("total_tracks"),
                     F.approx_count_distinct("artist", rsd).cast("long").alias("unique_artists_estimate"))


def approx_top_artists(plays: DataFrame, k: int = 8, tracked: int = TRACKED_ARTISTS) -> DataFrame:
    """The ``k`` most played artists (NULL is one), estimated in one pass; all of them if there are fewer.

    The sketch only reports artists that stand out from its error. Where all are
    played about equally, the list is filled up with some that exist, at estimate 0,
    which is then as close.
    """
    named = plays.select(F.coalesce(F.concat(F.lit("+"), "artist"), F.lit("-")).alias("name"))
    found = named.agg(F.expr(f"approx_top_k(name, {k}, {tracked})").alias("top")).select(F.inline("top"))
    spare = (named.groupBy(F.pmod(F.xxhash64("name"), F.lit(SPARE_ARTISTS))).agg(F.min("name").alias("item"))
             .select("item", F.lit(0).cast("long").alias("count")))
    best = found.select("item", "count").union(spare).groupBy("item").agg(F.max("count").alias("plays_estimate"))
    artist = F.when(F.startswith("item", F.lit("+")), F.substr("item", F.lit(2)))
    return (best.select(artist.alias("artist"), "plays_estimate")
            .orderBy(F.desc("plays_estimate"), F.asc_nulls_first("artist")).limit(k))
