"""Listening sessions: the consumer's per-artist session marks and per-listener sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenflow.functions import session_text
from listenflow.operators.ordered import (
    DEFAULT_BUCKET_SECONDS,
    with_gap_sessions,
    with_previous,
    with_time_buckets,
)

#: A gap longer than this opens a new session; exactly this long continues it.
SESSION_GAP_MINUTES = 30

#: Order of stored plays within a group.
PLAY_ORDER = ["played_at", "event_id", "id"]


def _attach(rows: DataFrame, per_time: DataFrame, keys: list[str], time_col: str, cols: list[str]) -> DataFrame:
    """Join per-(group, time) results onto the rows, NULL-safe on keys and time.

    A group of copies of one play is a single hot join key here; adaptive
    execution splits such a skewed partition over several tasks.
    """
    right = per_time.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                            F.col(time_col).alias("_kt"), *cols)
    cond = [rows[k].eqNullSafe(right[f"_k{i}"]) for i, k in enumerate(keys)]
    cond.append(rows[time_col].eqNullSafe(right["_kt"]))
    return rows.join(right, on=cond, how="left").drop(*[f"_k{i}" for i in range(len(keys))], "_kt")


def previous_play(plays: DataFrame, keys: list[str], order: list[str], time_col: str = "played_at",
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``prev_played_at``: the previous row's time in the group's order (NULL for the first).

    Rows sharing a group and a time (copies of a play, replays) are first
    collapsed map-side to one row per (group, time) holding the first of them
    in the order; the ordered scan runs on those. Back on the rows, the first
    of each tie takes the previous distinct time and the others their own time.
    """
    order_fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    times = plays.groupBy(*keys, time_col).agg(F.min(F.struct(*order_fields)).alias("_first"))
    times = with_time_buckets(times, time_col, bucket_seconds)
    times = with_previous(times, keys, [time_col], F.col("_bucket"), [time_col], "_prev")
    out = _attach(plays, times, keys, time_col, ["_first", "_prev"])
    is_first = F.lit(True)
    for i, c in enumerate(order):
        is_first = is_first & F.col(c).eqNullSafe(F.col("_first")[f"_o{i}"])
    prev = F.when(is_first, F.col("_prev")[time_col]).otherwise(F.col(time_col))
    return out.withColumn("prev_played_at", prev).drop("_first", "_prev")


def gap_minutes(time_col: str = "played_at", prev_col: str = "prev_played_at"):
    """Whole seconds between a play and the previous one, in minutes; NULL if either is NULL."""
    return ((F.unix_seconds(F.col(time_col)) - F.unix_seconds(F.col(prev_col))) / F.lit(60.0)).cast("double")


def flag_new_session(gap: str = "gap_minutes", prev_col: str = "prev_played_at",
                     limit_minutes: int = SESSION_GAP_MINUTES):
    """1 when the gap exceeds the limit or there is no previous time, else 0 (exactly the limit continues)."""
    return (F.when(F.col(gap) > F.lit(float(limit_minutes)), 1)
            .when(F.col(prev_col).isNull(), 1).otherwise(0).cast("int"))


def mark_session_start(flag: str = "new_session", time_col: str = "played_at"):
    """The start time as ``yyyy-MM-dd HH:mm:ss`` on a session's first row, else NULL."""
    return F.when(F.col(flag) == 1, session_text(F.col(time_col)))


def mark_sessions(plays: DataFrame, keys: list[str] | None = None, order: list[str] | None = None,
                  time_col: str = "played_at", gap_minutes_limit: int = SESSION_GAP_MINUTES,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Mark session starts per group as the consumer does within one batch.

    Adds ``prev_played_at`` (previous row's time in the group's order, NULLs
    first), ``gap_minutes``, ``new_session`` (1 when the gap exceeds the limit
    or there is no previous time) and ``session_id`` (the start time as text
    on a session's first row, else NULL). The default group is the artist.
    """
    keys = ["artist"] if keys is None else keys
    order = PLAY_ORDER if order is None else order
    out = previous_play(plays, keys, order, time_col, bucket_seconds)
    return (out.withColumn("gap_minutes", gap_minutes(time_col))
            .withColumn("new_session", flag_new_session(limit_minutes=gap_minutes_limit))
            .withColumn("session_id", mark_session_start(time_col=time_col)))


def sessionize(plays: DataFrame, keys: list[str] | None = None, order: list[str] | None = None,
               time_col: str = "played_at", gap_minutes: int = SESSION_GAP_MINUTES,
               bucket_seconds: int = DEFAULT_BUCKET_SECONDS, name: str = "session_start") -> DataFrame:
    """Assign every play to its group's listening session (default group: the listener).

    A play starts a session when it is the group's first timed play or comes
    more than ``gap_minutes`` after the previous one, whatever the artist.
    ``session_start`` is the first play time of the session; plays without a
    time get NULL and do not affect others. ``order`` is accepted for symmetry
    with :func:`mark_sessions`; ties in time never change a session.
    """
    keys = ["listener_id"] if keys is None else keys
    timed = plays.where(F.col(time_col).isNotNull())
    untimed = plays.where(F.col(time_col).isNull()).withColumn(name, F.lit(None).cast("timestamp"))
    # The session of a play depends only on its group's distinct play times, so
    # copies and replays collapse map-side before the ordered scan.
    times = with_time_buckets(timed.select(*keys, time_col).distinct(), time_col, bucket_seconds)
    starts = with_gap_sessions(times, keys, [time_col], time_col, F.col("_bucket"),
                               gap_minutes * 60 * 1_000_000, name)
    return _attach(timed, starts, keys, time_col, [name]).unionByName(untimed)


def session_summary(sessions: DataFrame, keys: list[str] | None = None, name: str = "session_start") -> DataFrame:
    """One row per session: plays, distinct tracks, last play, length in minutes, mean valence."""
    keys = ["listener_id"] if keys is None else keys
    agg = (sessions.where(F.col(name).isNotNull())
           .groupBy(*keys, name)
           .agg(F.count(F.lit(1)).alias("plays"),
                F.count_distinct("track_id").alias("distinct_tracks"),
                F.max("played_at").alias("last_played_at"),
                F.avg("valence").alias("avg_valence")))
    minutes = (F.unix_micros("last_played_at") - F.unix_micros(name)) / F.lit(60_000_000.0)
    return agg.select(*keys, name, "plays", "distinct_tracks", "last_played_at",
                      minutes.cast("double").alias("minutes"), "avg_valence")


def artist_session_summary(plays: DataFrame) -> DataFrame:
    """The sessions that the consumer marks per artist, beside the ids stored for them and the listeners' own sessions.

    One row per artist session: plays, last play, length in minutes, the distinct session ids stored in its rows, and the
    distinct listening sessions that its plays belong to. Plays without a time are in none.
    """
    timed = plays.where(F.col("played_at").isNotNull()).select("artist", "listener_id", "played_at", "session_id")
    both = sessionize(sessionize(timed, name="_listening"), keys=["artist"])
    minutes = (F.unix_micros(F.max("played_at")) - F.unix_micros("session_start")) / F.lit(60_000_000.0)
    return both.groupBy("artist", "session_start").agg(
        F.count(F.lit(1)).alias("plays"), F.max("played_at").alias("last_played_at"), minutes.alias("minutes"),
        F.count_distinct("session_id").alias("stored_session_ids"),
        F.count_distinct(F.struct("listener_id", "_listening")).alias("listener_sessions"))
