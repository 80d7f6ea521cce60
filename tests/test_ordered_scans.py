"""The bucketed scans give the same answer for any bucket width, hot groups and NULL keys included."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from compare import diff, duckdb_rows, rows_of_spark
from conftest import table_dirs

from listenflow.operators import sessions
from listenflow.plans import stored
from listenflow.sources import read_listening_log

WIDTHS = [7, 600, 86_400 * 40]


@pytest.mark.parametrize("width", WIDTHS)
def test_sessionize_any_bucket_width(spark, data_root, width):
    for d in table_dirs(data_root):
        got = sessions.sessionize(read_listening_log(spark, d), bucket_seconds=width)
        got = got.select("id", "listener_id", "played_at", "session_start")
        assert diff(rows_of_spark(got), duckdb_rows(d, stored.SESSIONIZE_PLAYS_SQL)) is None


@pytest.mark.parametrize("width", WIDTHS)
def test_artist_session_marks_any_bucket_width(spark, data_root, width):
    for d in table_dirs(data_root):
        got = sessions.mark_sessions(read_listening_log(spark, d), keys=["artist"], bucket_seconds=width)
        got = got.select("id", "artist", "played_at", "prev_played_at", "gap_minutes", "new_session", "session_id")
        assert diff(rows_of_spark(got), duckdb_rows(d, stored.MARK_ARTIST_SESSIONS_SQL)) is None


def _events(n_listeners=3, n=400, seed=7):
    # Made-up poll events: a hot listener (0) with most rows, a NULL-free key,
    # repeats, NULL track ids, equal times broken by poll id, and long idle gaps.
    rnd = random.Random(seed)
    base = dt.datetime(2026, 4, 20, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(n):
        listener = 0 if rnd.random() < 0.6 else rnd.randrange(1, n_listeners)
        t = base + dt.timedelta(seconds=rnd.choice([0, 30, 45, 3600, 86_400]) * rnd.randrange(0, 50))
        track = rnd.choice(["A", "A", "B", "b", " A", None])
        rows.append((i, listener, t, track))
    return rows


def _brute_repeats(rows, saved):
    by = {}
    for r in rows:
        by.setdefault(r[1], []).append(r)
    kept = []
    for lid, evs in by.items():
        evs.sort(key=lambda r: (r[2], r[0]))
        before = saved.get(lid)
        for r in evs:
            if r[3] != before:
                kept.append(r[0])
            before = r[3]
    return sorted(kept)


def _brute_sessions(rows, gap_s):
    by = {}
    for r in rows:
        by.setdefault(r[1], []).append(r)
    out = {}
    for evs in by.values():
        evs.sort(key=lambda r: (r[2], r[0]))
        start = prev = None
        for r in evs:
            if prev is None or (r[2] - prev).total_seconds() > gap_s:
                start = r[2]
            out[r[0]] = start
            prev = r[2]
    return out


def test_gap_sessions_random(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    base = dt.datetime(2026, 4, 1)
    row = st.tuples(st.sampled_from([None, 1, 2]), st.integers(min_value=0, max_value=4 * 3600))

    @settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(row, min_size=1, max_size=60), st.sampled_from([1, 60, 900, 7200]), st.sampled_from([60, 1800]))
    def check(raw, width, gap):
        # Made-up plays: listener (NULL allowed) and seconds after a base time.
        rows = [(i, lid, base + dt.timedelta(seconds=s)) for i, (lid, s) in enumerate(raw)]
        df = spark.createDataFrame(rows, "id long, listener_id long, played_at timestamp")
        got = sessions.sessionize(df.withColumn("event_id", df["id"]), order=["played_at", "id"],
                                  gap_minutes=gap // 60, bucket_seconds=width)
        want = _brute_sessions(rows, gap // 60 * 60)
        assert {r.id: r.session_start for r in got.collect()} == want

    check()


def test_hot_group_of_copies(spark):
    # Made-up stored plays: one play replayed 2000 times (same listener, artist and time) among normal plays.
    base = dt.datetime(2026, 4, 20, 10, 0, 0)
    rows = [(i, 1, "X", base, i) for i in range(2000)]
    rows += [(5000 + i, 1, "X", base + dt.timedelta(minutes=20 * i), 5000 + i) for i in range(1, 6)]
    df = spark.createDataFrame(rows, "id long, listener_id long, artist string, played_at timestamp, event_id long")
    marked = {r.id: (r.prev_played_at, r.new_session) for r in sessions.mark_sessions(df).collect()}
    assert marked[0] == (None, 1)
    assert all(marked[i] == (base, 0) for i in range(1, 2000))
    assert marked[5001] == (base, 0) and marked[5002][1] == 0
    starts = {r.id: r.session_start for r in sessions.sessionize(df).collect()}
    assert set(starts.values()) == {base}
