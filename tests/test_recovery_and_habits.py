"""Missed plays, disagreeing replies, the repair of stored plays, and artists that go together."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import brute as B
from compare import _norm, diff, rows_of_spark
from conftest import table_dirs
from pyspark.sql import functions as F

from listenflow.operators import habits, recovery, storage
from listenflow.plans import producer
from listenflow.sources import read_listening_log, read_polls

KNOWN = ["track_name", "artist", "album", "duration_ms"]


def expected_missed(polls):
    """The rows of plays without an event, found by comparing each with all events of its listener and track."""
    latest, events = {}, defaultdict(list)
    for poll in B.distinct_polls(polls):
        for pos, item in enumerate((poll["recent"] or {}).get("items") or []):
            time = None if item is None else B.api_time(item["played_at"])
            if time is not None and B._usable(item["track"]):
                fields = B._fields(item["track"], None)
                key = poll["listener_id"], fields["track_id"], time.replace(microsecond=0)
                latest[key] = max(latest.get(key, ((),)), ((poll["polled_at"], poll["poll_id"], -pos), fields), key=lambda x: x[0])
    for event in B.resolve(polls):
        events[event["listener_id"], event["track_id"]].append(event["polled_at"])
    for (listener, track, time), (_, fields) in latest.items():
        began = time - dt.timedelta(milliseconds=fields["duration_ms"] or 0)
        if not any(began <= seen <= time + dt.timedelta(minutes=10) for seen in events[listener, track]):
            yield listener, track, time, *[fields[name] for name in KNOWN]


def test_missed_plays(spark, data_root, scratch):
    for i, tables in enumerate(table_dirs(data_root)):
        want = [tuple(map(_norm, row)) for row in expected_missed(B.table(tables, "polls"))]
        got = producer.recover_missed_plays(spark, tables, f"{scratch}/{i}")
        assert want and diff(rows_of_spark(got.select("listener_id", "track_id", "played_at", *KNOWN)), want) is None
        features = B.latest_features(B.table(tables, "mood_responses"))
        scored = B.scored([{"track_name": row["track_name"], "artist": row["artist"]} for row in got.collect()], features)
        scores = ["valence", "energy", "danceability", "tempo"]
        assert diff(rows_of_spark(got.select(scores)), [tuple(_norm(row[x]) for x in scores) for row in scored], ordered=True) is None

        sent = [B.decode(row["value"]) for row in spark.read.parquet(f"{scratch}/{i}/log").collect()]
        assert len({event["event_id"] for event in sent}) == len(want) and all(event["event_id"] < 0 for event in sent)
        times = [(event["listener_id"], event["track_id"], _norm(B.played_at(event["timestamp"]))) for event in sent]
        assert diff(times, [row[:3] for row in want]) is None


def test_an_event_at_either_end_catches_the_play(spark, small_dir):
    """Polls made up for the test: one history item, and one event around it."""
    schema = read_polls(spark, small_dir).schema
    end = dt.datetime(2026, 4, 20, 12, tzinfo=dt.timezone.utc)
    track = {"id": None, "name": "t", "artists": [{"name": "a"}], "album": {"name": None}, "duration_ms": 7_200_000}
    history = {"items": [{"played_at": "2026-04-20T12:00:00.900Z", "track": track}]}

    def missed(seconds):
        playing = {"poll_id": 1, "listener_id": 1, "polled_at": end + dt.timedelta(seconds=seconds),
                   "now_playing": {"is_playing": True, "item": track}, "recent": None}
        later = {"poll_id": 2, "listener_id": 1, "polled_at": end + dt.timedelta(days=1), "now_playing": None, "recent": history}
        rows = [tuple(poll.get(name, 0) for name in schema.names) for poll in (playing, later, later)]
        return recovery.missed_plays(spark.createDataFrame(rows, schema)).count()

    assert [missed(seconds) for seconds in (-7201, -7200, 0, 600, 601)] == [1, 0, 0, 0, 1]


def test_disagreeing_replies(spark, data_root):
    for tables in table_dirs(data_root):
        replies = defaultdict(list)
        for row in B.table(tables, "mood_responses"):
            valence, *_, fallback = B.parse_reply(row["response"])
            if not fallback:
                replies[row["track_name"], row["artist"]].append(valence)
        rank = lambda valence: (valence != valence, valence)
        want = []
        for track, found in replies.items():
            known = sorted((x for x in found if x is not None), key=rank)
            want.append((*track, len(found), *([known[0], known[-1]] if known else [None, None]), len({B.label(B.f32(x)) for x in found})))
        got = rows_of_spark(producer.compare_mood_replies(spark, tables))
        assert diff(got, [tuple(map(_norm, row)) for row in want]) is None and any(row[-1] > 1 for row in got)


def test_repairing_twice_changes_nothing(spark, data_root):
    for tables in table_dirs(data_root):
        once = storage.repair_plays(read_listening_log(spark, tables))
        assert diff(rows_of_spark(storage.repair_plays(once)), rows_of_spark(once)) is None


def test_long_sessions_are_spread(spark, monkeypatch):
    heard = spark.range(12).select(F.lit(1).alias("listener_id"), F.timestamp_seconds(F.col("id") % 4).alias("session_start"),
                                   F.explode(F.transform(F.sequence(F.lit(0), 5 + F.col("id") % 2), lambda x: x.cast("string"))).alias("artist")).distinct()
    want = rows_of_spark(habits.similar_artists(heard))
    assert len(want) == 6 * 5
    monkeypatch.setattr(habits, "ARTISTS_AT_ONCE", 2)
    assert diff(rows_of_spark(habits.similar_artists(heard)), want) is None
