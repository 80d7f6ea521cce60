"""Jobs without reference SQL against plain-Python versions, on real and odd tables."""

from __future__ import annotations

import brute as B
from compare import _norm, diff, rows_of_spark
from conftest import table_dirs

from listenflow.plans import log, producer

EVENT_COLS = ["poll_id", "listener_id", "polled_at", "track_id", "track_name", "artist", "album", "duration_ms",
              "source"]


def _norm_rows(rows):
    return [tuple(_norm(x) for x in r) for r in rows]


def _decoded(tables_dir):
    return [(r["partition"], r["offset"], *B.decode(r["value"]).values()) for r in B.table(tables_dir, "play_messages")]


def test_decode_events(spark, data_root):
    for d in table_dirs(data_root):
        assert diff(rows_of_spark(log.decode_events(spark, d)), _norm_rows(_decoded(d))) is None


def test_bad_messages(spark, data_root):
    for d in table_dirs(data_root):
        want = []
        for r in B.table(d, "play_messages"):
            text = r["value"].decode("utf-8", "replace")
            if B.parse_object(text) is None:
                want.append((r["partition"], r["offset"], r["timestamp"], text))
        assert diff(rows_of_spark(log.bad_messages(spark, d)), _norm_rows(want)) is None


def test_derive_played_at_and_labels(spark, data_root):
    for d in table_dirs(data_root):
        dec = _decoded(d)
        want = [(x[0], x[1], x[7], B.played_at(x[7])) for x in dec]
        assert diff(rows_of_spark(log.derive_played_at(spark, d)), _norm_rows(want)) is None
        want = [(x[0], x[1], x[9], B.label(x[9])) for x in dec]
        assert diff(rows_of_spark(log.label_mood(spark, d)), _norm_rows(want)) is None
        want = [(x[0], x[1], x[9], B.label(x[9], documented=True)) for x in dec]
        assert diff(rows_of_spark(log.label_mood_readme(spark, d)), _norm_rows(want)) is None


def test_classify_and_resolve_polls(spark, data_root):
    for d in table_dirs(data_root):
        polls = B.table(d, "polls")
        want = [(p["poll_id"], p["listener_id"], p["polled_at"], B.classify(p)[0]) for p in B.distinct_polls(polls)]
        assert diff(rows_of_spark(producer.classify_polls(spark, d)), _norm_rows(want)) is None
        events = B.resolve(polls)
        want = [tuple(e[c] for c in EVENT_COLS) for e in events]
        assert diff(rows_of_spark(producer.resolve_plays(spark, d)), _norm_rows(want)) is None


def test_drop_repeats(spark, data_root):
    for d in table_dirs(data_root):
        events = B.resolve(B.table(d, "polls"))
        want = [tuple(e[c] for c in EVENT_COLS) for e in B.drop_repeats([dict(e) for e in events])]
        assert diff(rows_of_spark(producer.drop_consecutive_repeats(spark, d)), _norm_rows(want)) is None
        saved = {r["listener_id"]: r["last_track_id"] for r in B.table(d, "last_track_state")}
        want = [tuple(e[c] for c in EVENT_COLS) for e in B.drop_repeats([dict(e) for e in events], saved)]
        assert diff(rows_of_spark(producer.drop_repeats_from_saved_state(spark, d)), _norm_rows(want)) is None


def test_parse_mood_responses(spark, data_root):
    for d in table_dirs(data_root):
        want = [(r["response_id"], r["track_name"], r["artist"], r["requested_at"], *B.parse_reply(r["response"]))
                for r in B.table(d, "mood_responses")]
        assert diff(rows_of_spark(producer.parse_mood_responses(spark, d)), _norm_rows(want)) is None


def test_mood_timeline_local_time_and_order(spark, data_root):
    from zoneinfo import ZoneInfo

    from listenflow.plans import dashboard

    india = ZoneInfo("Asia/Kolkata")
    for d in table_dirs(data_root):
        plays = B.table(d, "listening_log")
        want = [(p["id"], None if p["played_at"] is None else p["played_at"].astimezone(india).replace(tzinfo=None),
                 p["valence"], p["energy"], p["track_name"], p["artist"], p["mood_label"]) for p in plays]
        got = dashboard.mood_timeline(spark, d).collect()
        assert diff([tuple(_norm(x) for x in r) for r in got], _norm_rows(want)) is None
        by_id = {p["id"]: p for p in plays}
        keys = [(by_id[r.id]["played_at"] is None, by_id[r.id]["played_at"] or 0, by_id[r.id]["event_id"] or -1, r.id)
                for r in got]
        timed = [k for k in keys if not k[0]]
        assert timed == sorted(timed) and all(k[0] for k in keys[len(timed):])
