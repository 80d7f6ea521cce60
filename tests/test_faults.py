"""Inputs and settings that once lost or changed rows. All records here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from listenflow.operators import approx, events, reports
from listenflow.plans import producer, streams
from listenflow.session import shared_dir
from listenflow.sources import read_or_empty, stream_play_messages
from listenflow.streaming import consumer

LOG = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def log_rows(messages: list[str], offset: int = 0) -> list[tuple]:
    """Log records of one partition."""
    return [(None, bytearray(m, "utf-8"), "plays", 0, offset + i, dt.datetime(2026, 4, 20), 0) for i, m in enumerate(messages)]


def message(i: int, **fields) -> str:
    """One play event as JSON text."""
    return json.dumps({"track_id": f"t{i}", "track_name": "a", "artist": f"artist {i % 3}", "album": "b", "duration_ms": 1000,
                       "timestamp": 1776675600.0 + 60 * i, "source": "currently_playing", "valence": 0.5, "energy": 0.5,
                       "danceability": 0.5, "tempo": 100.0, "event_id": i, "listener_id": 1} | fields)


def test_equally_played_artists_fill_the_list(spark):
    for count, rows in ((30_000, 8), (3, 3)):
        plays = spark.range(count).select(F.concat(F.lit("artist "), "id").alias("artist"))
        assert approx.approx_top_artists(plays).count() == rows
    hot = spark.range(5000).select(F.when(F.col("id") % 2 == 0, F.lit(None)).otherwise(F.col("id").cast("string")).alias("artist"))
    assert tuple(approx.approx_top_artists(hot).first()) == (None, 2500)


def test_only_a_missing_folder_is_empty(spark, scratch):
    assert read_or_empty(spark, f"{scratch}/missing", "a long").isEmpty()
    os.makedirs(f"{scratch}/broken")
    with open(f"{scratch}/broken/part-0.parquet", "w") as file:
        file.write("not a table")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        read_or_empty(spark, f"{scratch}/broken", "a long").collect()


def test_a_log_without_records_gives_no_rows(spark, scratch):
    spark.createDataFrame([], LOG).write.parquet(f"{scratch}/play_messages.parquet")
    assert streams.consume_play_log(spark, scratch).isEmpty()
    assert streams.batch_counts(spark, scratch).isEmpty()


def test_stopped_consumer_resumes_in_the_middle_and_feeds_the_reports(spark, scratch):
    for part in range(3):
        rows = log_rows([message(i) for i in range(10 * part, 10 * part + 10)] + [message(5)], 100 * part)
        spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(f"{scratch}/play_messages.parquet")
    work = f"{scratch}/work"
    assert streams.resume_consumer_after_stop(spark, scratch, work).count() == 33
    assert len([name for name in os.listdir(f"{work}/plays") if name.startswith("batch_id=")]) > 1
    plays = consumer.read_stored_plays(spark, f"{work}/plays", keep_id=True)
    assert plays.select("id").distinct().count() == 33
    assert plays.where("event_id = 5").count() == 4
    assert reports.latest_play(plays).count() == 1
    assert reports.recent_plays(plays).count() == 20
    assert reports.top_artists(plays).count() == 3
    assert reports.mood_timeline(plays).count() > 0


def test_fields_of_another_type_are_null(spark):
    texts = [message(1, track_id=12, artist={"name": "x"}, album="12", valence="NaN", energy=float("nan")),
             message(2) + " trailing", "{'track_id': 'x'}", message(3, track_name='say "track_id": 7')]
    records = spark.createDataFrame(log_rows(texts), LOG)
    rows = events.decode_events(records).orderBy("offset").collect()
    assert (rows[0]["track_id"], rows[0]["artist"], rows[0]["album"], rows[0]["valence"]) == (None, None, "12", None)
    assert rows[0]["energy"] != rows[0]["energy"]
    assert rows[1]["track_id"] is None and rows[2]["track_id"] is None and rows[3]["track_id"] == "t3"
    assert {r["offset"] for r in events.bad_messages(records).collect()} == {1, 2}
    again = events.encode_events(events.decode_events(records.where("offset = 0"))).select(F.col("value").cast("string")).first()[0]
    assert '"energy":NaN' in again and '"valence":null' in again


def test_writers_replace_the_folders(spark, scratch, small_dir):
    spark.createDataFrame(log_rows([message(i) for i in range(5)]), LOG).write.parquet(f"{scratch}/play_messages.parquet")
    written, published = [], []
    query = consumer.consume_play_log(stream_play_messages(spark, scratch), f"{scratch}/plays", f"{scratch}/ckpt",
                                      trigger={"availableNow": True}, write=lambda rows, batch: written.extend(rows.collect()))
    consumer.run_until_caught_up(query)
    assert sorted(row["event_id"] for row in written) == list(range(5)) and not os.path.exists(f"{scratch}/plays")
    events_made = producer.produce_play_events(spark, small_dir, f"{scratch}/work", publish=lambda m: published.extend(m.collect()))
    assert len(published) == events_made.count() > 0 and not os.path.exists(f"{scratch}/work/log")
    assert json.loads(published[0]["value"])["source"] in ("currently_playing", "recently_played")


def test_published_log_and_saved_state(spark, scratch, small_dir):
    made = producer.produce_play_events(spark, small_dir, f"{scratch}/work")
    log = spark.read.parquet(f"{scratch}/work/log")
    assert {json.loads(r["value"])["event_id"] for r in log.collect()} == {r["poll_id"] for r in made.collect()}
    state = {r["listener_id"]: r["last_track_id"] for r in spark.read.parquet(f"{scratch}/work/last_track_state").collect()}
    polled = spark.read.parquet(f"{scratch}/work/events").orderBy("polled_at", "poll_id").collect()
    last = {r["listener_id"]: r["track_id"] for r in polled}
    assert last and all(state[listener] == track for listener, track in last.items())


def test_clusters_need_a_shared_folder():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session)
