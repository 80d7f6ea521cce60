"""Plays that a listener's history shows but that no poll caught."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenflow.functions import parse_api_time
from listenflow.operators.ordered import time_bucket, with_running_max
from listenflow.operators.polls import FRESHNESS_MICROS, resolve_plays, track_fields, usable_track


def history_plays(polls: DataFrame) -> DataFrame:
    """Each play in the polls' histories once: all items with a valid time and a usable track, whatever their age.

    A play is a listener's track at a whole second. Polls may describe it differently; the latest one counts.
    """
    items = polls.select("listener_id", "polled_at", "poll_id", F.posexplode("recent.items").alias("pos", "item"))
    timed = items.withColumn("played_at", F.date_trunc("second", parse_api_time(F.col("item")["played_at"])))
    tracks = timed.where(F.col("played_at").isNotNull() & usable_track(F.col("item")["track"])).select(
        "listener_id", "played_at", "polled_at", "poll_id", "pos", *track_fields(F.col("item")["track"]))
    known = ["track_name", "artist", "album", "duration_ms"]
    latest = F.max_by(F.struct(*known), F.struct("polled_at", "poll_id", -F.col("pos"))).alias("_known")
    return tracks.groupBy("listener_id", "track_id", "played_at").agg(latest).select(
        "listener_id", "track_id", "played_at", "_known.*")


def missed_plays(polls: DataFrame) -> DataFrame:
    """The plays of the histories for which no event of the same listener and track exists.

    An event belongs to a play if its poll came at most the track's length before the time in the history, or up to ten
    minutes after it. Only the latest event up to then matters, so events are looked up in time order
    and never joined with all plays of a track.
    """
    limit = F.timestamp_micros(F.unix_micros("played_at") + FRESHNESS_MICROS)
    plays = history_plays(polls).withColumns({"_time": limit, "_event": F.lit(None).cast("timestamp")})
    events = (resolve_plays(polls).select("listener_id", "track_id", F.col("polled_at").alias("_time")).distinct()
              .withColumn("_event", F.col("_time")))
    both = with_running_max(plays.unionByName(events, allowMissingColumns=True), ["listener_id", "track_id"], "_time", "_event",
                            time_bucket("_time"), "_latest")
    began = F.unix_micros("played_at") - F.coalesce("duration_ms", F.lit(0)) * 1000
    caught = F.coalesce(F.unix_micros("_latest") >= began, F.lit(False))
    return both.where(F.col("played_at").isNotNull() & ~caught).drop("_time", "_event", "_latest")
