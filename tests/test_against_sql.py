"""Each job that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest
from compare import diff, duckdb_rows, rows_of_spark
from conftest import table_dirs

from listenflow.plans import dashboard, habits, stored

CASES = [
    (dashboard, "top_artists", "TOP_ARTISTS_SQL", True),
    (dashboard, "top_artists_per_listener", "TOP_ARTISTS_PER_LISTENER_SQL", False),
    (dashboard, "mood_distribution", "MOOD_DISTRIBUTION_SQL", True),
    (dashboard, "mood_distribution_per_listener", "MOOD_DISTRIBUTION_PER_LISTENER_SQL", False),
    (dashboard, "mood_pie_slices", "MOOD_PIE_SLICES_SQL", True),
    (dashboard, "peak_hours", "PEAK_HOURS_SQL", True),
    (dashboard, "peak_hours_per_listener", "PEAK_HOURS_PER_LISTENER_SQL", False),
    (dashboard, "summary_stats", "SUMMARY_STATS_SQL", False),
    (dashboard, "summary_stats_per_listener", "SUMMARY_STATS_PER_LISTENER_SQL", False),
    (dashboard, "summary_tiles", "SUMMARY_TILES_SQL", False),
    (dashboard, "latest_play", "LATEST_PLAY_SQL", False),
    (dashboard, "latest_play_per_listener", "LATEST_PLAY_PER_LISTENER_SQL", False),
    (dashboard, "mood_zones", "MOOD_ZONES_SQL", False),
    (stored, "dedupe_replayed_plays", "DEDUPE_REPLAYED_PLAYS_SQL", False),
    (stored, "audit_mood_labels", "AUDIT_MOOD_LABELS_SQL", False),
    (stored, "mark_artist_sessions", "MARK_ARTIST_SESSIONS_SQL", False),
    (stored, "mark_listener_artist_sessions", "MARK_LISTENER_ARTIST_SESSIONS_SQL", False),
    (stored, "sessionize_plays", "SESSIONIZE_PLAYS_SQL", False),
    (stored, "session_summary", "SESSION_SUMMARY_SQL", False),
    (stored, "repair_listening_log", "REPAIR_LISTENING_LOG_SQL", False),
    (habits, "listening_recap", "LISTENING_RECAP_SQL", False),
    (habits, "similar_artists", "SIMILAR_ARTISTS_SQL", False),
]


@pytest.mark.parametrize("module,job,sql_name,ordered", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, data_root, module, job, sql_name, ordered):
    for tables_dir in table_dirs(data_root):
        got = rows_of_spark(getattr(module, job)(spark, tables_dir))
        want = duckdb_rows(tables_dir, getattr(module, sql_name))
        assert diff(got, want, ordered=ordered) is None, (tables_dir, diff(got, want, ordered=ordered))
