"""Dashboard jobs over the stored plays table, overall and per listener.

Each job takes the folder holding the tables and returns a lazy DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over views named
after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listenflow.operators import reports
from listenflow.session import prepare
from listenflow.sources import read_listening_log


def _plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_listening_log(prepare(spark), tables_dir)


def top_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight most played artists, for the bar chart."""
    return reports.top_artists(_plays(spark, tables_dir))


TOP_ARTISTS_SQL = """
SELECT artist, count(*)::BIGINT AS plays
FROM listening_log GROUP BY artist
ORDER BY plays DESC, artist ASC NULLS FIRST LIMIT 8
"""


def top_artists_per_listener(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's eight most played artists, ranked."""
    return reports.top_artists(_plays(spark, tables_dir), by=["listener_id"])


TOP_ARTISTS_PER_LISTENER_SQL = """
SELECT listener_id, rank::INTEGER AS rank, artist, plays FROM (
  SELECT listener_id, artist, count(*)::BIGINT AS plays,
         row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, artist ASC NULLS FIRST) AS rank
  FROM listening_log GROUP BY listener_id, artist) t
WHERE rank <= 8
"""


def mood_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per stored label, largest first, with shares."""
    return reports.mood_distribution(_plays(spark, tables_dir))


MOOD_DISTRIBUTION_SQL = """
SELECT mood_label, count(*)::BIGINT AS count,
       (count(*)::DOUBLE / sum(count(*)) OVER ())::DOUBLE AS share
FROM listening_log GROUP BY mood_label
ORDER BY count DESC, mood_label ASC
"""


def mood_distribution_per_listener(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's plays per label, with shares within the listener."""
    return reports.mood_distribution(_plays(spark, tables_dir), by=["listener_id"])


MOOD_DISTRIBUTION_PER_LISTENER_SQL = """
SELECT listener_id, mood_label, count(*)::BIGINT AS count,
       (count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY listener_id))::DOUBLE AS share
FROM listening_log GROUP BY listener_id, mood_label
"""


def mood_pie_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mood distribution with each label's chart colour."""
    return reports.mood_pie_slices(_plays(spark, tables_dir))


MOOD_PIE_SLICES_SQL = """
SELECT mood_label, count(*)::BIGINT AS count,
       (count(*)::DOUBLE / sum(count(*)) OVER ())::DOUBLE AS share,
       CASE mood_label WHEN 'Happy' THEN '#FFD700' WHEN 'Positive' THEN '#1DB954'
         WHEN 'Neutral' THEN '#4A90D9' WHEN 'Melancholic' THEN '#FF8C00' WHEN 'Sad' THEN '#E74C3C' END AS colour
FROM listening_log GROUP BY mood_label
ORDER BY count DESC, mood_label ASC
"""


def peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and mean valence per hour of day in Indian Standard Time."""
    return reports.peak_hours(_plays(spark, tables_dir))


_IST_HOUR = "(((epoch_us(played_at) + 19800000000) % 86400000000 + 86400000000) % 86400000000 // 3600000000)::INTEGER"

PEAK_HOURS_SQL = f"""
SELECT {_IST_HOUR} AS hour, count(*)::BIGINT AS plays, avg(valence)::DOUBLE AS avg_mood
FROM listening_log GROUP BY 1 ORDER BY 1 ASC NULLS LAST
"""


def peak_hours_per_listener(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's plays and mean valence per IST hour."""
    return reports.peak_hours(_plays(spark, tables_dir), by=["listener_id"])


PEAK_HOURS_PER_LISTENER_SQL = f"""
SELECT listener_id, {_IST_HOUR} AS hour, count(*)::BIGINT AS plays, avg(valence)::DOUBLE AS avg_mood
FROM listening_log GROUP BY 1, 2
"""


def summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays logged, distinct artists, mean valence and energy."""
    return reports.summary_stats(_plays(spark, tables_dir))


SUMMARY_STATS_SQL = """
SELECT count(*)::BIGINT AS total_tracks, count(DISTINCT artist)::BIGINT AS unique_artists,
       avg(valence)::DOUBLE AS avg_valence, avg(energy)::DOUBLE AS avg_energy
FROM listening_log
"""


def summary_stats_per_listener(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary figures per listener."""
    return reports.summary_stats(_plays(spark, tables_dir), by=["listener_id"])


SUMMARY_STATS_PER_LISTENER_SQL = """
SELECT listener_id, count(*)::BIGINT AS total_tracks, count(DISTINCT artist)::BIGINT AS unique_artists,
       avg(valence)::DOUBLE AS avg_valence, avg(energy)::DOUBLE AS avg_energy
FROM listening_log GROUP BY listener_id
"""


def summary_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary figures as the dashboard shows them."""
    return reports.summary_tiles(reports.summary_stats(_plays(spark, tables_dir)))


SUMMARY_TILES_SQL = """
SELECT count(*)::BIGINT AS total_tracks, count(DISTINCT artist)::BIGINT AS unique_artists,
       printf('%.2f', avg(valence)) AS avg_mood_text, printf('%.2f', avg(energy)) AS avg_energy_text
FROM listening_log
"""


def latest_play(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest stored play (NULL times rank newest)."""
    return reports.latest_play(_plays(spark, tables_dir))


LATEST_PLAY_SQL = """
SELECT id, track_name, artist, album, mood_label, valence, energy, played_at
FROM listening_log
ORDER BY played_at DESC NULLS FIRST, event_id DESC NULLS FIRST, id DESC LIMIT 1
"""


def latest_play_per_listener(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's newest stored play."""
    return reports.latest_play(_plays(spark, tables_dir), by=["listener_id"])


LATEST_PLAY_PER_LISTENER_SQL = """
SELECT listener_id, id, track_name, artist, album, mood_label, valence, energy, played_at FROM (
  SELECT *, row_number() OVER (PARTITION BY listener_id
    ORDER BY played_at DESC NULLS FIRST, event_id DESC NULLS FIRST, id DESC) AS rn
  FROM listening_log) t WHERE rn = 1
"""


def now_playing_tile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last-played tiles."""
    return reports.now_playing_tile(reports.latest_play(_plays(spark, tables_dir)))


def mood_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every play, oldest first, in India's wall-clock time."""
    return reports.mood_timeline(_plays(spark, tables_dir))


def mood_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each play's mood chart band."""
    return reports.mood_zones(_plays(spark, tables_dir))


MOOD_ZONES_SQL = """
SELECT id, valence,
  CASE WHEN valence BETWEEN 0.7::FLOAT::DOUBLE AND 1.0::FLOAT::DOUBLE THEN 'Happy zone'
       WHEN valence BETWEEN 0.0::FLOAT::DOUBLE AND 0.3::FLOAT::DOUBLE THEN 'Sad zone' END AS zone
FROM listening_log
"""


def recent_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty newest plays formatted for the recent-tracks table."""
    return reports.recent_plays(_plays(spark, tables_dir))
