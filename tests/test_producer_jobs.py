"""Producer and enrichment jobs against plain-Python versions on real and odd tables."""

from __future__ import annotations

import datetime as dt

import brute as B
from compare import _norm, diff, rows_of_spark
from conftest import table_dirs

from listenflow.plans import producer

EVENT_COLS = ["poll_id", "listener_id", "polled_at", "track_id", "track_name", "artist", "album", "duration_ms",
              "source"]


def _n(rows):
    return [tuple(_norm(x) for x in r) for r in rows]


def _kept(d):
    saved = {r["listener_id"]: r["last_track_id"] for r in B.table(d, "last_track_state")}
    return B.drop_repeats([dict(e) for e in B.resolve(B.table(d, "polls"))], saved)


def test_extract_and_parse_times(spark, data_root):
    for d in table_dirs(data_root):
        polls = B.distinct_polls(B.table(d, "polls"))
        want = []
        for p in polls:
            if B.classify(p)[0] == "now_playing":
                it = p["now_playing"]["item"]
                want.append((p["poll_id"], p["listener_id"], p["polled_at"], it["id"], it["name"],
                             it["artists"][0]["name"], it["album"]["name"], it["duration_ms"], "currently_playing"))
        assert diff(rows_of_spark(producer.extract_now_playing(spark, d)), _n(want)) is None
        want, times = [], []
        for p in polls:
            items = (p["recent"] or {}).get("items") or []
            for i, it in enumerate(items):
                text = None if it is None else it["played_at"]
                times.append((p["poll_id"], i + 1, text, B.api_time(text)))
            item = items[0] if items else None
            if item is None:
                continue
            t = B.api_time(item["played_at"])
            tr = item["track"]
            if t is not None and p["polled_at"] - t <= dt.timedelta(seconds=600) and B._usable(tr):
                want.append((p["poll_id"], p["listener_id"], p["polled_at"], tr["id"], tr["name"],
                             tr["artists"][0]["name"], tr["album"]["name"], tr["duration_ms"], "recently_played", t))
        assert diff(rows_of_spark(producer.extract_recent_play(spark, d)), _n(want)) is None
        assert diff(rows_of_spark(producer.parse_api_time(spark, d)), _n(times)) is None


def test_outcome_counts(spark, data_root):
    for d in table_dirs(data_root):
        counts: dict = {}
        for p in B.distinct_polls(B.table(d, "polls")):
            o = B.classify(p)[0]
            counts[o] = counts.get(o, 0) + 1
        want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
        assert diff(rows_of_spark(producer.poll_outcome_counts(spark, d)), _n(want), ordered=True) is None


def test_track_features_and_lookup(spark, data_root):
    for d in table_dirs(data_root):
        feats = B.latest_features(B.table(d, "mood_responses"))
        want = [(k[0], k[1], *v) for k, v in feats.items()]
        assert diff(rows_of_spark(producer.latest_track_features(spark, d)), _n(want)) is None
        events = B.scored(B.resolve(B.table(d, "polls")), feats)
        want = [(e["poll_id"], e["listener_id"], e["track_name"], e["artist"], e["valence"], e["energy"],
                 e["danceability"], e["tempo"], e["is_fallback"]) for e in events]
        assert diff(rows_of_spark(producer.attach_features(spark, d)), _n(want)) is None


def test_requests_and_retries(spark, data_root):
    for d in table_dirs(data_root):
        responses = B.table(d, "mood_responses")
        usable = {(r["track_name"], r["artist"]) for r in responses if not B.parse_reply(r["response"])[4]}
        pairs = {(e["track_name"], e["artist"]) for e in _kept(d)} - usable
        got = producer.build_mood_requests(spark, d).collect()
        assert sorted(pairs, key=str) == sorted(((r.track_name, r.artist) for r in got), key=str)
        for r in got:
            assert str(r.track_name) in r.prompt and str(r.artist) in r.prompt and "JSON" in r.prompt
        groups: dict = {}
        for r in responses:
            groups.setdefault((r["track_name"], r["artist"]), []).append(r)
        want = [(k[0], k[1], len(rs), max(r["requested_at"] for r in rs)) for k, rs in groups.items()
                if all(B.parse_reply(r["response"])[4] for r in rs)]
        assert diff(rows_of_spark(producer.fallback_tracks_to_retry(spark, d)), _n(want)) is None


def test_state_after_run(spark, data_root, scratch):
    for i, d in enumerate(table_dirs(data_root)):
        kept = _kept(d)
        last: dict = {}
        for e in sorted(kept, key=lambda e: (e["polled_at"], e["poll_id"])):
            last[e["listener_id"]] = e["track_id"]
        want = [(lid, tid, True) for lid, tid in last.items()]
        want += [(r["listener_id"], r["last_track_id"], False) for r in B.table(d, "last_track_state")
                 if r["listener_id"] not in last]
        got = producer.save_last_track_state(spark, d, state_dir=f"{scratch}/state{i}")
        assert diff(rows_of_spark(got), _n(want)) is None


def test_produced_events_and_stored_plays(spark, data_root, scratch):
    for i, d in enumerate(table_dirs(data_root)):
        feats = B.latest_features(B.table(d, "mood_responses"))
        events = B.scored(_kept(d), feats)
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        want = [(e["poll_id"], e["listener_id"], e["track_id"], e["track_name"], e["artist"], e["album"],
                 e["duration_ms"], (e["polled_at"] - epoch) / dt.timedelta(seconds=1), e["source"], e["valence"],
                 e["energy"], e["danceability"], e["tempo"]) for e in events]
        got = producer.produce_play_events(spark, d, work_dir=f"{scratch}/produce{i}")
        assert diff(rows_of_spark(got), _n(want)) is None
        plays = [{**e, "played_at": e["polled_at"].replace(microsecond=0)} for e in events]
        ids = B.artist_session_ids(plays, lambda r: (r["played_at"], r["poll_id"]))
        want = [(p["poll_id"], p["listener_id"], p["track_id"], p["track_name"], p["artist"], p["album"],
                 p["duration_ms"], p["played_at"], p["source"], p["valence"], p["energy"], p["danceability"],
                 p["tempo"], ids[id(p)], B.label(p["valence"])) for p in plays]
        got = producer.snapshots_to_stored_plays(spark, d, table_dir=f"{scratch}/stored{i}")
        assert diff(rows_of_spark(got), _n(want)) is None
