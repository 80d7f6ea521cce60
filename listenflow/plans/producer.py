"""Producer jobs: landed snapshots to play events, mood scores, published messages and saved state."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenflow.functions import derive_played_at, epoch_seconds, label_mood
from listenflow.operators import changes, enrichment, polls, recovery, sessions
from listenflow.operators.events import encode_events
from listenflow.session import prepare, run_dir
from listenflow.sources import (
    read_last_track_state,
    read_mood_responses,
    read_polls,
    write_replacing,
)
from listenflow.sources.sinks import publish_events


def _polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_polls(prepare(spark), tables_dir)


def classify_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct poll with what the producer would publish from it."""
    return polls.classify_polls(_polls(spark, tables_dir))


def poll_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct polls per outcome."""
    return polls.poll_outcome_counts(polls.classify_polls(_polls(spark, tables_dir)))


def parse_api_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every history element's time text and its strict parse."""
    return polls.parse_history_times(_polls(spark, tables_dir))


def extract_now_playing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Now-playing events of polls whose player is playing a full track."""
    return polls.extract_now_playing(_polls(spark, tables_dir))


def extract_recent_play(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh first-history-item events."""
    return polls.extract_recent_play(_polls(spark, tables_dir))


def resolve_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At most one play event per poll."""
    return polls.resolve_plays(_polls(spark, tables_dir))


def drop_consecutive_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved events without consecutive repeats of a listener's track, no saved state."""
    return changes.drop_consecutive_repeats(polls.resolve_plays(_polls(spark, tables_dir)))


def drop_repeats_from_saved_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved events without repeats, starting from each listener's saved last track."""
    prepare(spark)
    return _kept_events(spark, tables_dir)


def _kept_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    resolved = polls.resolve_plays(read_polls(spark, tables_dir))
    return changes.drop_consecutive_repeats(resolved, read_last_track_state(spark, tables_dir))


def save_last_track_state(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The new saved state after a run: each listener's last published track.

    Writes the state table (replacing the previous one) and returns it.
    """
    prepare(spark)
    state = changes.save_last_track_state(_kept_events(spark, tables_dir), read_last_track_state(spark, tables_dir))
    path = state_dir or run_dir(spark, "last-track-state")
    write_replacing(state, path)
    return spark.read.parquet(path).select("listener_id", "last_track_id", "updated")


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrichment.parse_mood_responses(read_mood_responses(prepare(spark), tables_dir))


def parse_mood_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model reply parsed into four scores, or the fallback."""
    return _parsed(spark, tables_dir)


def latest_track_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One score set per (title, artist)."""
    return enrichment.latest_track_features(_parsed(spark, tables_dir))


def attach_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved play events with their mood scores."""
    features = enrichment.latest_track_features(_parsed(spark, tables_dir))
    resolved = polls.resolve_plays(read_polls(spark, tables_dir))
    out = enrichment.attach_features(resolved, features)
    return out.select("poll_id", "listener_id", "track_name", "artist", *enrichment.SCORES, "is_fallback")


def build_mood_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks of new events that still lack a usable score, with a prompt each."""
    parsed = _parsed(spark, tables_dir)
    return enrichment.build_mood_requests(_kept_events(spark, tables_dir), parsed)


def compare_mood_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the model's replies for the same track disagree, to judge whether scoring it once is enough."""
    return enrichment.compare_mood_replies(_parsed(spark, tables_dir))


def fallback_tracks_to_retry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose every reply fell back."""
    return enrichment.fallback_tracks_to_retry(_parsed(spark, tables_dir))


PRODUCED_COLUMNS = ["poll_id", "listener_id", "track_id", "track_name", "artist", "album", "duration_ms",
                    "timestamp", "source", *enrichment.SCORES]


def scored_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept events with mood scores, in message form (epoch seconds of the poll time)."""
    prepare(spark)
    kept = _kept_events(spark, tables_dir)
    features = enrichment.latest_track_features(_parsed(spark, tables_dir))
    scored = enrichment.attach_features(kept, features, keep_flag=False)
    return scored.withColumn("timestamp", epoch_seconds("polled_at")).withColumn("event_id", F.col("poll_id"))


def produce_play_events(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                        publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Turn landed snapshots into new play events, publish them and save the state.

    The kept, scored events are written once; the log messages and the new
    last-track state are derived from that written table, so neither the
    scoring nor the scan of the polls runs twice. Each event's id is its
    poll's id, unique per event. ``publish`` takes the encoded messages (column
    ``value``, beside event_id and polled_at) instead of the log folder, to send them to Kafka say.
    """
    work = work_dir or run_dir(spark, "produce")
    scored = scored_events(spark, tables_dir)
    scored.write.mode("overwrite").parquet(f"{work}/events")
    produced = spark.read.parquet(f"{work}/events")
    run_id = work.rstrip("/").rsplit("/", 1)[-1]
    if publish is None:
        publish_events(produced, f"{work}/log", run_id=run_id)
    else:
        publish(encode_events(produced, keep=["event_id", "polled_at"]))
    state = changes.save_last_track_state(produced, read_last_track_state(spark, tables_dir))
    write_replacing(state, f"{work}/last_track_state")
    return produced.select(*PRODUCED_COLUMNS)


def snapshots_to_stored_plays(spark: SparkSession, tables_dir: str, table_dir: str | None = None,
                              run_id: str | None = None) -> DataFrame:
    """Backfill stored plays straight from snapshots, as the consumer would store them.

    The play time is the poll time cut to the second, the label follows the
    consumer's rule and sessions are marked per artist as in one micro-batch.
    The rows are appended to the stored plays table as the folder
    ``run=<run_id>``, so repeating a run replaces its rows instead of adding
    them twice; the run's rows are returned. The scored events are written
    once to a work folder first, so the session marks, which read them in
    several branches, do not recompute the whole snapshot pipeline.
    """
    work = run_dir(spark, "snapshot-events")
    scored_events(spark, tables_dir).write.mode("overwrite").parquet(work)
    scored = spark.read.parquet(work)
    plays = (scored.withColumn("played_at", derive_played_at("timestamp"))
             .withColumn("mood_label", label_mood("valence")))
    marked = sessions.mark_sessions(plays, keys=["artist"], order=["played_at", "poll_id"])
    out = marked.select("poll_id", "listener_id", "track_id", "track_name", "artist", "album", "duration_ms",
                        "played_at", "source", *enrichment.SCORES, "session_id", "mood_label")
    path = table_dir or run_dir(spark, "stored-plays")
    run_path = f"{path.rstrip('/')}/run={run_id or uuid.uuid4().hex[:12]}"
    out.write.mode("overwrite").parquet(run_path)
    return spark.read.parquet(run_path).select(*out.columns)


def recover_missed_plays(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Publish the plays that histories show but no poll caught, so that gaps in polling lose nothing.

    Their event ids follow from listener, track and time, and are negative, unlike those of polls: a
    second run publishes the same events, which a backfill stores once.
    """
    work = work_dir or run_dir(spark, "missed-plays")
    features = enrichment.latest_track_features(_parsed(spark, tables_dir))
    missed = enrichment.attach_features(recovery.missed_plays(read_polls(spark, tables_dir)), features, keep_flag=False)
    missed.write.mode("overwrite").parquet(f"{work}/plays")
    written = spark.read.parquet(f"{work}/plays")
    event_id = F.xxhash64("listener_id", "track_id", "played_at").bitwiseOR(F.lit(-(1 << 63)))
    events = written.withColumns({"timestamp": epoch_seconds("played_at"), "source": F.lit(polls.RECENT_SOURCE), "event_id": event_id})
    publish_events(events, f"{work}/log", run_id=work.rstrip("/").rsplit("/", 1)[-1])
    return written.select("listener_id", "track_id", "played_at", "track_name", "artist", "album", "duration_ms", *enrichment.SCORES)
