"""Model scoring orchestration with a fake model, and sessions closed by the watermark."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
from pyspark.sql import functions as F

from listenflow import schemas
from listenflow.plans import scoring
from listenflow.sources import read_event_log_files
from listenflow.streaming import consumer
from listenflow.streaming import sessions as live_sessions

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _make_fake_model():
    """A made-up model, built as a closure so Spark ships its code to the executors."""

    def fake_model(requests: pd.DataFrame) -> pd.Series:
        # Titles starting with "bad" get prose, "boom" raises, others get scores.
        if requests["track_name"].astype(str).str.startswith("boom").any():
            raise RuntimeError("model unavailable")
        out = []
        for title in requests["track_name"]:
            if str(title).startswith("bad"):
                out.append("I cannot rate this song.")
            else:
                out.append(json.dumps({"valence": 0.9, "energy": 0.4, "danceability": 0.3, "tempo": 120}))
        return pd.Series(out, index=requests.index, dtype=object)

    return fake_model


fake_model = _make_fake_model()


def _responses(spark, rows):
    return spark.createDataFrame(rows, schemas.MOOD_RESPONSES)


def test_score_unscored_tracks_writes_score_table(spark, scratch):
    # Made-up replies and events.
    responses = _responses(spark, [(1, T0, "known", "A", '{"valence": 0.2, "energy": 0.3}'),
                                   (2, T0, "retry", "A", "```json {}```")])
    events = spark.createDataFrame([("known", "A"), ("retry", "A"), ("new", "B"), ("new", "B"), ("bad one", "C")],
                                   "track_name string, artist string")
    features = scoring.score_unscored_tracks(spark, events, responses, fake_model, scratch, partitions=2)
    got = {(r.track_name, r.artist): (r.valence, r.is_fallback) for r in features.collect()}
    assert got[("known", "A")] == (0.2, False)
    assert got[("retry", "A")] == (0.9, False) and got[("new", "B")] == (0.9, False)
    assert got[("bad one", "C")] == (0.5, True)
    replies = spark.read.parquet(os.path.join(scratch, "replies"))
    assert replies.count() == 3 and replies.select("response_id").distinct().count() == 3
    assert replies.agg(F.min("response_id")).first()[0] > 2


def test_retry_rounds_stop_when_usable_or_at_limit(spark, scratch):
    responses = _responses(spark, [(1, T0, "good", "A", "not json"), (2, T0, "bad song", "B", "")])
    retried = scoring.retry_fallback_scores(spark, responses, fake_model, scratch, rounds=3, partitions=1)
    rounds = {(r.track_name, r["round"]): r.is_fallback for r in retried.collect()}
    assert rounds[("good", 0)] is False and ("good", 1) not in rounds
    assert [rounds[("bad song", n)] for n in range(3)] == [True, True, True]


def test_closed_sessions_emitted_once_closed(spark, scratch):
    # Made-up log: one listener, sessions split by a gap over 30 minutes; exactly 30 continues.
    times = [T0, T0 + dt.timedelta(minutes=30), T0 + dt.timedelta(minutes=61),
             T0 + dt.timedelta(hours=5), T0 + dt.timedelta(hours=9)]
    log = os.path.join(scratch, "log")
    os.makedirs(log)
    rows = [{"key": None, "value": json.dumps({"timestamp": t.timestamp(), "listener_id": 1, "event_id": i}).encode(),
             "topic": "plays", "partition": 0, "offset": i, "timestamp": t, "timestampType": 0}
            for i, t in enumerate(times)]
    spark.createDataFrame(rows, schemas.LOG_RECORD).write.parquet(log, mode="append")
    stream = read_event_log_files(spark, log, stream=True)
    query = live_sessions.keep_sessions(stream, scratch, os.path.join(scratch, "ckpt"), {"availableNow": True})
    consumer.run_until_caught_up(query)
    closed = live_sessions.read_closed_sessions(spark, scratch)
    got = sorted((r.session_start, r.last_played_at, r.plays) for r in closed.collect())
    naive = [t.replace(tzinfo=None) for t in times]
    # The last session is still open: the log hasn't gone on since.
    assert got == [(naive[0], naive[1], 2), (naive[2], naive[2], 1), (naive[3], naive[3], 1)]
