"""Edge cases on small hand-made rows: labels, sessions, polls, change detection, replies, reports."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from listenflow import schemas
from listenflow.functions import format_local_time, format_score, label_mood, label_mood_documented, round_score
from listenflow.operators import  events, polls, reports, sessions

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def nv(s: str) -> dt.datetime:
    """A UTC time as collected from a UTC session (without zone)."""
    return dt.datetime.fromisoformat(s)


def test_mood_labels(spark):
    vals = [0.71, 0.7, 0.5, 0.3, 0.29, 0.1, 0.09, None, float("nan"), 1.5, -1.0]
    df = spark.createDataFrame([(v,) for v in vals], "v float")
    got = [r[0] for r in df.select(label_mood("v")).collect()]
    assert got == ["Happy", "Positive", "Neutral", "Neutral", "Melancholic", "Melancholic", "Sad", "Sad",
                   "Happy", "Happy", "Sad"]
    got = [r[0] for r in df.select(label_mood_documented("v")).collect()]
    assert got == ["Happy", "Positive", "Neutral", "Melancholic", "Melancholic", "Sad", "Sad", "Sad",
                   "Happy", "Happy", "Sad"]


def _plays(spark, rows):
    """Made-up stored plays for session tests."""
    return spark.createDataFrame(rows, "id long, listener_id long, artist string, played_at timestamp, event_id long")


def test_artist_session_marks_and_listener_sessions(spark):
    rows = [(1, 5, "X", ts("2024-01-01 10:00:00"), 1), (2, 5, "X", ts("2024-01-01 10:30:00"), 2),
            (3, 5, "Y", ts("2024-01-01 10:45:00"), 3), (4, 5, "X", ts("2024-01-01 11:00:01"), 4),
            (5, 5, "Y", ts("2024-01-01 11:30:02"), 5)]
    marked = sessions.mark_sessions(_plays(spark, rows), keys=["artist"]).orderBy("id").collect()
    assert [r.new_session for r in marked] == [1, 0, 1, 1, 1]
    assert [r.session_id for r in marked] == ["2024-01-01 10:00:00", None, "2024-01-01 10:45:00",
                                              "2024-01-01 11:00:01", "2024-01-01 11:30:02"]
    assert [None if r.gap_minutes is None else round(r.gap_minutes, 4) for r in marked] == \
        [None, 30.0, None, 30.0167, 45.0333]
    per_listener = sessions.sessionize(_plays(spark, rows)).orderBy("id").collect()
    assert [r.session_start for r in per_listener] == [nv("2024-01-01 10:00:00")] * 4 + [nv("2024-01-01 11:30:02")]


def test_sessions_with_null_times_and_keys(spark):
    rows = [(1, None, None, None, None), (2, None, None, ts("2024-01-01 10:00:00"), None),
            (3, None, None, ts("2024-01-01 10:00:00"), 7), (4, 1, "X", None, 3)]
    marked = sessions.mark_sessions(_plays(spark, rows), keys=["artist"]).orderBy("id").collect()
    assert [r.session_id for r in marked] == [None, "2024-01-01 10:00:00", None, None]
    assert [r.new_session for r in marked] == [1, 1, 0, 1]
    per_listener = sessions.sessionize(_plays(spark, rows)).orderBy("id").collect()
    assert [r.session_start for r in per_listener] == [None, nv("2024-01-01 10:00:00"),
                                                       nv("2024-01-01 10:00:00"), None]


def _track(tid, name="T", artists=("X", "Y"), album="Al"):
    return {"id": tid, "name": name, "artists": None if artists is None else [{"name": a} for a in artists],
            "album": None if album is None else {"name": album}, "duration_ms": 1000}


def _poll(pid, now_playing, items, polled="2024-01-01 12:00:00"):
    return {"poll_id": pid, "listener_id": 1, "device_id": "d", "polled_at": ts(polled),
            "now_playing": now_playing, "recent": None if items is None else {"items": items}}


def test_poll_outcomes(spark):
    # Made-up player snapshots covering each outcome, including malformed time text.
    b_item = {"played_at": "2024-01-01T11:59:00.000Z", "track": _track("B")}
    rows = [
        _poll(1, {"is_playing": True, "item": _track("A")}, [b_item]),
        _poll(2, {"is_playing": False, "item": _track("A")}, [b_item]),
        _poll(3, {"is_playing": True, "item": _track("A", album=None)}, [b_item]),
        _poll(4, {"is_playing": True, "item": _track("A", artists=())}, [b_item]),
        _poll(5, None, [{"played_at": "2024-01-01T11:50:00.000Z", "track": _track("B")}]),
        _poll(6, None, [{"played_at": "2024-01-01T11:49:59.999Z", "track": _track("B")}]),
        _poll(7, None, [{"played_at": "2024-01-01T12:01:00.000Z", "track": _track("B")}]),
        _poll(8, None, [{"played_at": "2024-01-01T11:59:00Z", "track": _track("B")}]),
        _poll(9, None, [{"played_at": "2024-01-01T11:00:00.000Z", "track": _track("B")}, b_item]),
        _poll(10, None, []),
        _poll(11, None, None),
        _poll(12, None, [None]),
        _poll(13, None, [{"played_at": "2024-01-01T11:59:00.000Z", "track": _track("B", album=None)}]),
        _poll(14, None, [{"played_at": "2024-02-30T11:59:00.000Z", "track": _track("B")}]),
    ]
    df = spark.createDataFrame(rows + rows[:2], schemas.POLLS)
    got = {r.poll_id: r.outcome for r in polls.classify_polls(df).collect()}
    assert got == {1: "now_playing", 2: "history", 3: "history", 4: "history", 5: "history", 6: "stale",
                   7: "history", 8: "bad_time", 9: "stale", 10: "nothing", 11: "nothing", 12: "nothing",
                   13: "nothing", 14: "bad_time"}
    resolved = {r.poll_id: (r.track_id, r.artist, r.source) for r in polls.resolve_plays(df).collect()}
    assert resolved[1] == ("A", "X", "currently_playing")
    assert resolved[2] == ("B", "X", "recently_played")
    assert set(resolved) == {1, 2, 3, 4, 5, 7}


def test_messages_decode_and_label(spark):
    # Made-up log payloads, several deliberately corrupted.
    msgs = ["not json", "{}", '{"valence": "0.8", "track_id": "t"}', '{"timestamp": 1704067200.999}',
            '{"timestamp": 1704067200999.0}', "null", "[]", '{"track_name": "\\u96ea", "artist": " a  b "}']
    rows = [(None, m.encode(), "plays", 0, i, ts("2024-01-01 00:00:00"), 0) for i, m in enumerate(msgs)]
    records = spark.createDataFrame(rows, schemas.LOG_RECORD)
    dec = events.with_mood_label(events.with_played_at(events.decode_events(records))).orderBy("offset").collect()
    assert dec[0].track_id is None and dec[0].mood_label == "Sad"
    assert dec[1].mood_label == "Sad"
    assert dec[2].valence is None and dec[2].track_id == "t"
    assert dec[3].played_at == nv("2024-01-01 00:00:00")
    assert dec[4].played_at is None
    assert dec[7].track_name == "雪" and dec[7].artist == " a  b "
    bad = sorted(r.offset for r in events.bad_messages(records).collect())
    assert bad == [0, 5, 6]


def test_encode_decode_round_trip(spark):
    row = ("t1", "Tïtle \"q\"", None, "Al", 1000, 1704067200.5, "recently_played", 0.3, float("nan"), None, 120.0,
           42, None)
    df = spark.createDataFrame([row], schemas.PLAY_EVENT)
    msgs = events.encode_events(df).select(F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), "value")
    back = events.decode_events(msgs).collect()[0]
    assert back.track_name == "Tïtle \"q\"" and back.artist is None and back.event_id == 42
    assert abs(back.valence - 0.3) < 1e-7 and back.energy != back.energy and back.danceability is None
    assert back.timestamp == 1704067200.5


def test_report_edges(spark):
    # Made-up stored plays, one of them a row of NULLs.
    plays = spark.createDataFrame(
        [(1, "a", "X", "Al", ts("2024-01-01 18:29:59"), "Happy", 0.9, 0.5, 10, 1),
         (2, "b", None, "Al", ts("2024-01-01 18:30:00"), "Sad", 0.1, 0.5, 11, 1),
         (3, None, None, None, None, "Sad", None, None, None, None)],
        "id long, track_name string, artist string, album string, played_at timestamp, mood_label string, "
        "valence double, energy double, event_id long, listener_id long")
    hours = {r.hour: r.plays for r in reports.peak_hours(plays).collect()}
    assert hours == {23: 1, 0: 1, None: 1}
    assert reports.latest_play(plays).collect()[0].id == 3
    assert [r.id for r in reports.latest_play(plays, by=["listener_id"]).orderBy("listener_id").collect()] == [3, 2]
    top = reports.top_artists(plays).collect()
    assert (top[0].artist, top[0].plays) == (None, 2)
    assert reports.summary_stats(plays).collect()[0].unique_artists == 1
    local = plays.where("id = 2").select(format_local_time("played_at")).first()[0]
    assert local == "02 Jan 00:00 IST"
    empty = reports.summary_stats(plays.where("false")).collect()[0]
    assert tuple(empty) == (0, 0, None, None)


def test_score_formatting(spark):
    values = [0.125, 0.575, 0.615, 0.5, None, 1234.5, -0.001, float("nan"), float("inf"), float("-inf")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select(round_score("x").alias("r"), format_score("x").alias("f")).collect()
    assert [r.r for r in rows][:5] == [0.12, 0.57, 0.62, 0.5, None]
    assert [r.f for r in rows] == [None if v is None else f"{v:.2f}" for v in values]


def test_tile_text(spark):
    # A made-up latest play with long text and an unknown label.
    latest = spark.createDataFrame(
        [("A" * 40, "Café " + "B" * 30, "Odd", 0.575)],
        "track_name string, artist string, mood_label string, valence double")
    tile = reports.now_playing_tile(latest).collect()[0]
    assert tile.track_text == "A" * 30 and len(tile.artist_text) == 25
    assert tile.mood_text == "⚪ Odd" and tile.valence_text == "0.57"


def test_row_id_is_stable_and_unique(spark):
    from listenflow.operators.storage import with_row_id

    rows = [(0, 5, 11), (0, 6, None), (1, 5, None), (3, 9, 12)]
    df = spark.createDataFrame(rows, "partition int, offset long, event_id long")
    ids = [r.id for r in with_row_id(df).orderBy("partition", "offset").collect()]
    assert len(set(ids)) == 4 and ids == sorted(ids)
    again = [(0, 6, 11), (0, 5, 11)]
    replayed = with_row_id(spark.createDataFrame(again, df.schema)).orderBy("offset").collect()
    assert [r.id for r in replayed] == ids[:2]


def test_plays_view_answers_sql(spark, small_dir):
    from listenflow.sources import register_plays_view

    register_plays_view(spark, small_dir, "tracks")
    n = spark.sql("SELECT count(*) AS n FROM tracks").first().n
    assert n == spark.read.parquet(f"{small_dir}/listening_log.parquet").count()


def test_landed_json_polls_resolve_like_parquet(spark, small_dir, scratch):
    from listenflow.sources import read_landed_polls, read_polls

    polls_pq = read_polls(spark, small_dir)
    polls_pq.write.mode("overwrite").json(f"{scratch}/polls-json")
    from_json = polls.resolve_plays(read_landed_polls(spark, f"{scratch}/polls-json"))
    assert sorted(from_json.collect()) == sorted(polls.resolve_plays(polls_pq).collect())
