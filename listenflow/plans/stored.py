"""Jobs that maintain or analyse the stored plays table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenflow import schemas
from listenflow.operators import approx, enrichment, events, sessions, storage
from listenflow.plans.backfill import backfill
from listenflow.session import prepare, run_dir
from listenflow.sources import (
    read_listening_log,
    read_mood_responses,
    read_play_messages,
    write_by_play_date,
    write_log_messages,
)
from listenflow.sources.stored_plays import StoredPlays


def _plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_listening_log(prepare(spark), tables_dir)


def dedupe_replayed_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored plays without copies left by a log replay (first stored copy kept)."""
    return storage.dedupe_replayed_plays(_plays(spark, tables_dir))


DEDUPE_REPLAYED_PLAYS_SQL = """
SELECT * FROM listening_log WHERE event_id IS NULL
UNION ALL
SELECT * FROM listening_log l WHERE event_id IS NOT NULL
  AND id = (SELECT min(id) FROM listening_log m WHERE m.event_id = l.event_id)
"""


def audit_mood_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored plays whose label disagrees with the consumer's rule."""
    return storage.audit_mood_labels(_plays(spark, tables_dir))


AUDIT_MOOD_LABELS_SQL = """
SELECT * FROM (
  SELECT id, valence, mood_label,
    CASE WHEN valence IS NULL THEN 'Sad' WHEN isnan(valence) THEN 'Happy'
         WHEN valence > 0.7 THEN 'Happy' WHEN valence > 0.5 THEN 'Positive'
         WHEN valence > 0.3 THEN 'Neutral' WHEN valence > 0.1 THEN 'Melancholic' ELSE 'Sad' END AS expected_label
  FROM listening_log) t
WHERE mood_label IS DISTINCT FROM expected_label
"""


def export_listening_log_by_day(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the stored plays as one folder per UTC play date and read the export back.

    A rewrite replaces the dates it covers, so running the export again
    leaves the same rows.
    """
    plays = storage.with_play_date(_plays(spark, tables_dir))
    path = out_dir or run_dir(spark, "plays-by-day")
    write_by_play_date(plays, path)
    return spark.read.parquet(path).select(*schemas.LOG_COLUMNS, "play_date")


def mark_artist_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session starts per artist over the stored plays, as the consumer marks a batch."""
    marked = sessions.mark_sessions(_plays(spark, tables_dir), keys=["artist"])
    return marked.select("id", "artist", "played_at", "prev_played_at", "gap_minutes", "new_session", "session_id")


def mark_listener_artist_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session starts per (listener, artist)."""
    marked = sessions.mark_sessions(_plays(spark, tables_dir), keys=["listener_id", "artist"])
    return marked.select("id", "listener_id", "artist", "played_at", "prev_played_at", "gap_minutes",
                         "new_session", "session_id")


_MARK_SQL = """
SELECT id, {keys}, played_at, prev_played_at, gap_minutes, new_session::INTEGER AS new_session,
  CASE WHEN new_session = 1 THEN strftime(played_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') END AS session_id
FROM (
  SELECT *, CASE WHEN gap_minutes > 30 OR prev_played_at IS NULL THEN 1 ELSE 0 END AS new_session FROM (
    SELECT id, {keys}, played_at, prev_played_at,
      ((epoch(played_at)::BIGINT - epoch(prev_played_at)::BIGINT) / 60.0)::DOUBLE AS gap_minutes FROM (
      SELECT *, lag(played_at) OVER (PARTITION BY {keys}
        ORDER BY played_at ASC NULLS FIRST, event_id ASC NULLS FIRST, id) AS prev_played_at
      FROM listening_log) a) b) c
"""
MARK_ARTIST_SESSIONS_SQL = _MARK_SQL.format(keys="artist")
MARK_LISTENER_ARTIST_SESSIONS_SQL = _MARK_SQL.format(keys="listener_id, artist")


def sessionize_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored play with its listener's session start."""
    return sessions.sessionize(_plays(spark, tables_dir)).select("id", "listener_id", "played_at", "session_start")


SESSIONIZE_PLAYS_SQL = """
WITH timed AS (
  SELECT id, listener_id, played_at, event_id,
    lag(played_at) OVER (PARTITION BY listener_id ORDER BY played_at, event_id ASC NULLS FIRST, id) AS prev
  FROM listening_log WHERE played_at IS NOT NULL),
starts AS (
  SELECT *, CASE WHEN prev IS NULL OR epoch_us(played_at) - epoch_us(prev) > 1800000000 THEN played_at END AS s
  FROM timed)
SELECT id, listener_id, played_at,
  max(s) OVER (PARTITION BY listener_id ORDER BY played_at, event_id ASC NULLS FIRST, id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start
FROM starts
UNION ALL
SELECT id, listener_id, played_at, NULL::TIMESTAMPTZ AS session_start FROM listening_log WHERE played_at IS NULL
"""


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listening session with plays, distinct tracks, length and mean valence."""
    return sessions.session_summary(sessions.sessionize(_plays(spark, tables_dir)))


SESSION_SUMMARY_SQL = f"""
WITH s AS ({SESSIONIZE_PLAYS_SQL}),
j AS (SELECT s.session_start, l.* FROM s JOIN listening_log l USING (id))
SELECT listener_id, session_start, count(*)::BIGINT AS plays, count(DISTINCT track_id)::BIGINT AS distinct_tracks,
  max(played_at) AS last_played_at,
  ((epoch_us(max(played_at)) - epoch_us(session_start)) / 60000000.0)::DOUBLE AS minutes,
  avg(valence)::DOUBLE AS avg_valence
FROM j WHERE session_start IS NOT NULL GROUP BY listener_id, session_start
"""


def session_summary_per_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist sessions beside the session ids stored for their plays and the listening sessions these belong to."""
    return sessions.artist_session_summary(_plays(spark, tables_dir))


SESSION_SUMMARY_PER_ARTIST_SQL = f"""
WITH listening AS ({SESSIONIZE_PLAYS_SQL}),
marked AS (
  SELECT id, artist, played_at, event_id, CASE WHEN new_session = 1 THEN played_at END AS opens
  FROM ({MARK_ARTIST_SESSIONS_SQL}) JOIN (SELECT id, event_id FROM listening_log) USING (id) WHERE played_at IS NOT NULL),
placed AS (
  SELECT *, max(opens) OVER (PARTITION BY artist ORDER BY played_at, event_id ASC NULLS FIRST, id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS artist_session FROM marked)
SELECT p.artist, artist_session AS session_start, count(*)::BIGINT AS plays, max(p.played_at) AS last_played_at,
  ((epoch_us(max(p.played_at)) - epoch_us(artist_session)) / 60000000.0)::DOUBLE AS minutes,
  count(DISTINCT l.session_id)::BIGINT AS stored_session_ids,
  count(DISTINCT (coalesce(s.listener_id, -1), s.session_start))::BIGINT AS listener_sessions
FROM placed p JOIN listening_log l USING (id) JOIN listening s USING (id) GROUP BY p.artist, artist_session
"""


def reconcile_log_with_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which events of the log were never stored, stored more than once, or stored with other values?"""
    plays = _plays(spark, tables_dir)
    return storage.reconcile(events.with_played_at(events.decode_events(read_play_messages(spark, tables_dir))), plays)


def rescore_fallback_plays(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Give plays stored with the default scores those that the model has found since, and label them anew.

    The updated table is kept under the work folder, where the first run puts the stored plays; only dates with changes
    are written again. Returns each play's scores and label, and whether they came from this run.
    """
    plays = _plays(spark, tables_dir)
    work = work_dir or run_dir(spark, "rescored-plays")
    table = StoredPlays(spark, f"{work}/plays", schemas.DATED_LOG)
    if table.merged_through() < 0:
        table.rewrite(storage.with_play_date(plays), 0)
    features = enrichment.latest_track_features(enrichment.parse_mood_responses(read_mood_responses(spark, tables_dir)))
    changes = storage.rescore_fallback_plays(table.read(), features)
    changes = changes.select("id", *schemas.SCORES, "mood_label", "play_date")
    changes.write.mode("overwrite").parquet(f"{work}/changes")
    changes = spark.read.parquet(f"{work}/changes")
    table.update(changes)
    rescored = changes.select("id", F.lit(True).alias("rescored"))
    return table.read().join(rescored, "id", "left").select(
        "id", *schemas.SCORES, "mood_label", F.coalesce("rescored", F.lit(False)).alias("rescored"))


def repair_listening_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the stored plays: no replayed copies, labels by the current rule, a listening session on every play.

    The repaired table is written by play date; the given one stays as it is.
    """
    repaired = storage.with_play_date(storage.repair_plays(_plays(spark, tables_dir)))
    table = StoredPlays(spark, out_dir or run_dir(spark, "repaired-plays"), schemas.DATED_LOG)
    table.rewrite(repaired, 0)
    return table.read().select(*schemas.LOG_COLUMNS)


REPAIR_LISTENING_LOG_SQL = f"""
WITH kept AS ({DEDUPE_REPLAYED_PLAYS_SQL}),
placed AS ({SESSIONIZE_PLAYS_SQL.replace("listening_log", "kept")})
SELECT k.* REPLACE (
  strftime(p.session_start AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS session_id,
  CASE WHEN valence IS NULL THEN 'Sad' WHEN isnan(valence) THEN 'Happy'
       WHEN valence > 0.7 THEN 'Happy' WHEN valence > 0.5 THEN 'Positive'
       WHEN valence > 0.3 THEN 'Neutral' WHEN valence > 0.1 THEN 'Melancholic' ELSE 'Sad' END AS mood_label)
FROM kept k JOIN placed p USING (id)
"""


def approx_unique_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact play count and an estimate of distinct artists."""
    return approx.approx_unique_artists(_plays(spark, tables_dir))


def approx_top_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most played artists from one pass of bounded per-task summaries."""
    return approx.approx_top_artists(_plays(spark, tables_dir))


def republish_stored_plays(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Encode stored plays as log messages, append them to a log folder, return (id, value)."""
    plays = _plays(spark, tables_dir)
    messages = events.encode_events(events.stored_plays_as_events(plays), keep=["id"])
    path = log_dir or run_dir(spark, "republished-log")
    messages.write.mode("overwrite").parquet(f"{path}/messages")
    written = spark.read.parquet(f"{path}/messages")
    write_log_messages(written, f"{path}/log", run_id=path.rstrip("/").rsplit("/", 1)[-1])
    return written.select("id", "value")


def backfill_listening_log(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Merge log events missing from the stored plays table into it.

    The stored table is the given ``listening_log`` plus an appended folder in
    the work folder; only events whose event_id is stored nowhere are added,
    so a rerun adds nothing. Records without an event_id go to a quarantine
    folder instead.
    """
    prepare(spark)
    work = work_dir or run_dir(spark, "backfill")
    return backfill(spark, read_listening_log(spark, tables_dir), read_play_messages(spark, tables_dir), work)
