"""Reports on listeners' habits, from the stored plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listenflow.operators import habits, storage
from listenflow.plans.stored import DEDUPE_REPLAYED_PLAYS_SQL, SESSIONIZE_PLAYS_SQL
from listenflow.session import prepare, run_dir
from listenflow.sources import read_listening_log


def listening_recap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's months in review: plays, minutes, newly found artists, favourites and mood."""
    return habits.listening_recap(storage.dedupe_replayed_plays(read_listening_log(prepare(spark), tables_dir)))


LISTENING_RECAP_SQL = f"""
WITH kept AS (
  SELECT *, date_trunc('month', (played_at AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE)::DATE AS month
  FROM ({DEDUPE_REPLAYED_PLAYS_SQL}) WHERE played_at IS NOT NULL),
firsts AS (SELECT listener_id, artist, min(month) AS month FROM kept WHERE artist IS NOT NULL GROUP BY listener_id, artist),
found AS (SELECT listener_id, month, count(*) AS n FROM firsts GROUP BY listener_id, month),
artists AS (
  SELECT listener_id, month, artist, row_number() OVER (PARTITION BY listener_id, month ORDER BY count(*) DESC, artist) AS place
  FROM kept WHERE artist IS NOT NULL GROUP BY listener_id, month, artist),
tracks AS (
  SELECT listener_id, month, track_name, artist,
    row_number() OVER (PARTITION BY listener_id, month ORDER BY count(*) DESC, track_name, artist) AS place
  FROM kept WHERE artist IS NOT NULL AND track_name IS NOT NULL GROUP BY listener_id, month, track_name, artist),
moods AS (
  SELECT listener_id, month, mood_label, row_number() OVER (PARTITION BY listener_id, month ORDER BY count(*) DESC, mood_label) AS place
  FROM kept GROUP BY listener_id, month, mood_label),
totals AS (
  SELECT listener_id, month, count(*) AS plays, sum(duration_ms) / 60000.0 AS minutes, count(DISTINCT artist) AS artists,
    avg(valence) AS avg_valence
  FROM kept GROUP BY listener_id, month)
SELECT t.listener_id, t.month, plays, minutes::DOUBLE, artists, coalesce(f.n, 0), a.artist, k.track_name, k.artist, m.mood_label, avg_valence
FROM totals t
LEFT JOIN found f ON f.listener_id IS NOT DISTINCT FROM t.listener_id AND f.month = t.month
LEFT JOIN artists a ON a.listener_id IS NOT DISTINCT FROM t.listener_id AND a.month = t.month AND a.place = 1
LEFT JOIN tracks k ON k.listener_id IS NOT DISTINCT FROM t.listener_id AND k.month = t.month AND k.place = 1
LEFT JOIN moods m ON m.listener_id IS NOT DISTINCT FROM t.listener_id AND m.month = t.month AND m.place = 1
"""


def similar_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each artist, the ten most typically played in the same listening sessions, to suggest what to play next."""
    heard = habits.artists_by_session(read_listening_log(prepare(spark), tables_dir))
    path = run_dir(spark, "artists-by-session")
    heard.write.parquet(path)
    return habits.similar_artists(spark.read.schema(heard.schema).parquet(path))


SIMILAR_ARTISTS_SQL = f"""
WITH heard AS (
  SELECT DISTINCT s.listener_id, s.session_start, l.artist FROM ({SESSIONIZE_PLAYS_SQL}) s JOIN listening_log l ON l.id = s.id
  WHERE s.listener_id IS NOT NULL AND l.artist IS NOT NULL AND s.session_start IS NOT NULL),
counts AS (SELECT artist, count(*) AS n FROM heard GROUP BY artist),
pairs AS (
  SELECT a.artist, b.artist AS similar_artist, count(*) AS shared
  FROM heard a JOIN heard b ON a.listener_id = b.listener_id AND a.session_start = b.session_start AND a.artist <> b.artist
  GROUP BY a.artist, b.artist HAVING count(*) >= 3),
rated AS (
  SELECT p.*, shared::DOUBLE / (a.n + b.n - shared) AS similarity
  FROM pairs p JOIN counts a ON a.artist = p.artist JOIN counts b ON b.artist = p.similar_artist)
SELECT * FROM (
  SELECT artist, row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, shared DESC, similar_artist) AS position,
    similar_artist, shared, similarity
  FROM rated) WHERE position <= 10
"""
