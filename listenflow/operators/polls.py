"""Player-snapshot operators: classify each poll and resolve it to at most one play event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenflow.functions import parse_api_time

#: A history item older than this (poll time minus item time) is stale; equal is fresh.
FRESHNESS_MICROS = 600 * 1_000_000

NOW_PLAYING = "now_playing"
HISTORY = "history"
STALE = "stale"
BAD_TIME = "bad_time"
NOTHING = "nothing"

CURRENT_SOURCE = "currently_playing"
RECENT_SOURCE = "recently_played"


def _once(flat: DataFrame) -> DataFrame:
    # Copies of a poll are identical rows, so after flattening a plain distinct
    # removes them: a hash aggregation that collapses copies before the shuffle.
    return flat.distinct()


def usable_track(track: Column) -> Column:
    """The track names an album and a first artist."""
    return track.isNotNull() & track["album"].isNotNull() & F.get(track["artists"], 0).isNotNull()


def primary_artist(artists: Column) -> Column:
    """Name of the first credited artist; NULL for an empty or NULL list (never an error)."""
    return F.get(artists, 0)["name"]


def is_fresh(polled_at: Column, item_time: Column) -> Column:
    """A history item at most ten minutes older than the poll; equal and future times pass."""
    return (F.unix_micros(polled_at) - F.unix_micros(item_time)) <= F.lit(FRESHNESS_MICROS)


def track_fields(track: Column) -> list[Column]:
    """What a play event takes from the player's track."""
    return [
        track["id"].alias("track_id"),
        track["name"].alias("track_name"),
        primary_artist(track["artists"]).alias("artist"),
        track["album"]["name"].alias("album"),
        track["duration_ms"].alias("duration_ms"),
    ]


def now_playing_usable() -> Column:
    """The player is playing a full track: item, album and a first artist are present."""
    np = F.col("now_playing")
    return np.isNotNull() & F.coalesce(np["is_playing"], F.lit(False)) & usable_track(np["item"])


def history_item() -> Column:
    """The first element of the poll's history; NULL when there is none."""
    return F.get(F.col("recent")["items"], 0)


def _history_checks() -> tuple[Column, Column, Column, Column]:
    item = history_item()
    item_time = parse_api_time(item["played_at"])
    stale = ~is_fresh(F.col("polled_at"), item_time)
    return item, item_time, stale, usable_track(item["track"])


def poll_outcome() -> Column:
    """What the producer would publish from the poll, or why it publishes nothing."""
    item, item_time, stale, usable = _history_checks()
    return (F.when(now_playing_usable(), NOW_PLAYING)
            .when(item.isNull(), NOTHING)
            .when(item_time.isNull(), BAD_TIME)
            .when(stale, STALE)
            .when(~usable, NOTHING)
            .otherwise(HISTORY))


def classify_polls(polls: DataFrame) -> DataFrame:
    """Each distinct poll with its outcome."""
    return _once(polls.select("poll_id", "listener_id", "polled_at", poll_outcome().alias("outcome")))


def poll_outcome_counts(classified: DataFrame) -> DataFrame:
    """Distinct polls per outcome, most frequent first."""
    return (classified.groupBy("outcome").agg(F.count(F.lit(1)).alias("polls"))
            .orderBy(F.desc("polls"), F.asc("outcome")))


def parse_history_times(polls: DataFrame) -> DataFrame:
    """Every history element's time text and its strict parse, numbered from 1."""
    items = polls.select("poll_id", F.posexplode(F.col("recent")["items"]).alias("pos", "item"))
    return _once(items.select(
        "poll_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("item")["played_at"].alias("played_at_text"),
        parse_api_time(F.col("item")["played_at"]).alias("played_at"),
    ))


_EVENT_HEAD = ["poll_id", "listener_id", "polled_at"]


def extract_now_playing(polls: DataFrame) -> DataFrame:
    """The now-playing track of each poll whose player is really playing a full track."""
    np_item = F.col("now_playing")["item"]
    return _once(polls.where(now_playing_usable())
                 .select(*_EVENT_HEAD, *track_fields(np_item), F.lit(CURRENT_SOURCE).alias("source")))


def extract_recent_play(polls: DataFrame) -> DataFrame:
    """The first history item of each poll when its time is valid, fresh and its track usable."""
    item, item_time, stale, usable = _history_checks()
    return _once(polls.where(item_time.isNotNull() & ~stale & usable)
                 .select(*_EVENT_HEAD, *track_fields(item["track"]), F.lit(RECENT_SOURCE).alias("source"),
                         item_time.alias("item_played_at")))


def resolve_plays(polls: DataFrame, dedupe: bool = True) -> DataFrame:
    """At most one event per poll: the now-playing track, else the fresh history item.

    The fallback is per event: a paused player, a missing item or album, or
    no artist sends the whole poll to its history. With ``dedupe`` false the
    copies of a poll are kept (a stream drops them in its state instead).
    """
    item = history_item()
    outcome = poll_outcome()
    playing = F.col("_outcome") == NOW_PLAYING
    chosen = F.when(playing, F.col("now_playing")["item"]).otherwise(item["track"])
    source = F.when(playing, F.lit(CURRENT_SOURCE)).otherwise(F.lit(RECENT_SOURCE))
    flat = (polls.withColumn("_outcome", outcome)
            .where(F.col("_outcome").isin(NOW_PLAYING, HISTORY))
            .select(*_EVENT_HEAD, *track_fields(chosen), source.alias("source")))
    return _once(flat) if dedupe else flat
