"""The dashboard reports over stored plays, overall or per group (``by``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenflow.functions import (
    ARTIST_CHARS,
    TITLE_CHARS,
    format_local_time,
    format_score,
    local_hour,
    mood_badge,
    mood_colour,
    mood_zone,
    round_score,
    to_local_time,
    truncate_text,
)

TOP_ARTISTS = 8
RECENT_PLAYS = 20

LATEST_COLUMNS = ["id", "track_name", "artist", "album", "mood_label", "valence", "energy", "played_at"]


def top_artists(plays: DataFrame, k: int = TOP_ARTISTS, by: list[str] | None = None) -> DataFrame:
    """The ``k`` most played artists (NULL is a group), most plays first, ties by artist.

    Counting is a partial aggregation, so a hot artist costs one row per
    task; the top-k is taken on the small per-artist counts.
    """
    by = by or []
    counts = plays.groupBy(*by, "artist").agg(F.count(F.lit(1)).alias("plays"))
    order = [F.desc("plays"), F.asc_nulls_first("artist")]
    if not by:
        return counts.orderBy(*order).limit(k)
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(*by, F.col("rank").cast("int"), "artist", "plays")


def mood_distribution(plays: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Plays per stored label and its share of all plays (of the group's plays with ``by``)."""
    by = by or []
    counts = plays.groupBy(*by, "mood_label").agg(F.count(F.lit(1)).alias("count"))
    # The window runs over the aggregated rows: a handful of labels per group.
    total = F.sum("count").over(Window.partitionBy(*by))
    out = counts.withColumn("share", (F.col("count") / total).cast("double"))
    return out.orderBy(*by, F.desc("count"), F.asc("mood_label")) if not by else out


def mood_pie_slices(plays: DataFrame) -> DataFrame:
    """The mood distribution with each label's chart colour."""
    return mood_distribution(plays).withColumn("colour", mood_colour("mood_label"))


def peak_hours(plays: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Plays and mean valence per hour of day in Indian Standard Time, in hour order."""
    by = by or []
    out = (plays.groupBy(*by, local_hour("played_at").alias("hour"))
           .agg(F.count(F.lit(1)).alias("plays"), F.avg("valence").alias("avg_mood")))
    return out.orderBy(F.asc_nulls_last("hour")) if not by else out


def summary_stats(plays: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Plays logged, exact distinct artists, mean valence and energy."""
    by = by or []
    aggs = [F.count(F.lit(1)).alias("total_tracks"), F.count_distinct("artist").alias("unique_artists"),
            F.avg("valence").alias("avg_valence"), F.avg("energy").alias("avg_energy")]
    return plays.groupBy(*by).agg(*aggs) if by else plays.agg(*aggs)


def summary_tiles(stats: DataFrame) -> DataFrame:
    """The summary figures as shown: averages as fixed two-place text."""
    return stats.select("total_tracks", "unique_artists",
                        format_score("avg_valence").alias("avg_mood_text"),
                        format_score("avg_energy").alias("avg_energy_text"))


def _newest_first():
    # Newest first as the plays database orders: NULL times and ids rank newest.
    return [F.desc_nulls_first("played_at"), F.desc_nulls_first("event_id"), F.desc("id")]


def latest_play(plays: DataFrame, by: list[str] | None = None, columns: list[str] | None = None) -> DataFrame:
    """The newest play (per group with ``by``); NULL play times count as newest."""
    columns = columns or LATEST_COLUMNS
    by = by or []
    if not by:
        return plays.orderBy(*_newest_first()).limit(1).select(*columns)
    # The greatest of (no time, time, no event id, event id, id) is the newest row;
    # a max aggregation keeps the hot listener's work spread over tasks.
    key = F.struct(F.col("played_at").isNull().alias("a"), F.col("played_at").alias("b"),
                   F.col("event_id").isNull().alias("c"), F.col("event_id").alias("d"), F.col("id").alias("e"),
                   F.struct(*columns).alias("row"))
    return plays.groupBy(*by).agg(F.max(key).alias("_k")).select(*by, *[F.col("_k")["row"][c].alias(c) for c in columns])


#: Headings of the recent-tracks table, in column order.
RECENT_HEADINGS = {"played_at": "Time (IST)", "track_name": "Track", "artist": "Artist", "album": "Album",
                   "mood_label": "Mood", "valence": "Valence", "energy": "Energy", "source": "Source"}


def display_columns(df: DataFrame) -> DataFrame:
    """Rename the recent-tracks columns to the table's headings."""
    return df.withColumnsRenamed(RECENT_HEADINGS)


def recent_plays(plays: DataFrame, k: int = RECENT_PLAYS) -> DataFrame:
    """The ``k`` newest plays formatted for the recent-tracks table (time in IST, scores to two places)."""
    top = plays.orderBy(*_newest_first()).limit(k)
    formatted = top.select(
        format_local_time("played_at").alias("played_at"), "track_name", "artist", "album", "mood_label",
        round_score("valence").alias("valence"), round_score("energy").alias("energy"), "source")
    return display_columns(formatted)


def now_playing_tile(latest: DataFrame) -> DataFrame:
    """The last-played tiles: shortened title and artist, mood badge, valence text."""
    return latest.select(
        truncate_text("track_name", TITLE_CHARS).alias("track_text"),
        truncate_text("artist", ARTIST_CHARS).alias("artist_text"),
        mood_badge("mood_label").alias("mood_text"),
        format_score("valence").alias("valence_text"),
    )


def mood_timeline(plays: DataFrame, ids: list[str] | None = None) -> DataFrame:
    """Every play, oldest first, with its wall-clock time in India; ``ids`` are the columns that tell plays apart."""
    ids = ids or ["id"]
    return (plays.select(*ids, to_local_time("played_at").alias("played_at_local"), "valence", "energy",
                         "track_name", "artist", "mood_label", "played_at", "event_id")
            .orderBy(F.asc_nulls_last("played_at"), F.asc("event_id"), *ids)
            .drop("played_at", "event_id"))


def mood_zones(plays: DataFrame) -> DataFrame:
    """Each play's mood chart band."""
    return plays.select("id", "valence", mood_zone("valence").alias("zone"))
