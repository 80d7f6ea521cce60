"""Jobs that write tables round-trip exactly and are idempotent; estimates stay within bounds."""

from __future__ import annotations

import os

import brute as B
from compare import diff, rows_of_spark
from conftest import table_dirs
from pyspark.sql import functions as F

from listenflow import schemas
from listenflow.operators import events, storage
from listenflow.plans import backfill as backfill_job
from listenflow.plans import stored
from listenflow.sources import read_listening_log, read_play_messages


def test_export_by_day_round_trip_and_rewrite(spark, small_dir, scratch):
    out = os.path.join(scratch, "by-day")
    first = rows_of_spark(stored.export_listening_log_by_day(spark, small_dir, out_dir=out))
    again = rows_of_spark(stored.export_listening_log_by_day(spark, small_dir, out_dir=out))
    want = rows_of_spark(storage.with_play_date(read_listening_log(spark, small_dir)))
    assert diff(first, want) is None
    assert diff(again, want) is None
    days = {d for d in os.listdir(out) if d.startswith("play_date=")}
    assert "play_date=__HIVE_DEFAULT_PARTITION__" in days or want.where("played_at is null").count() == 0


def test_backfill_adds_missing_events_once(spark, data_root, scratch):
    for d in table_dirs(data_root):
        work = os.path.join(scratch, os.path.basename(d))
        base = read_listening_log(spark, d)
        records = read_play_messages(spark, d)
        merged = backfill_job.backfill(spark, base, records, work)
        stored_ids = {r["event_id"] for r in B.table(d, "listening_log") if r["event_id"] is not None}
        new_events = {B.decode(r["value"])["event_id"] for r in B.table(d, "play_messages")}
        expected_new = {e for e in new_events if e is not None and e not in stored_ids}
        assert merged.count() == base.count() + len(expected_new)
        assert merged.select("id").distinct().count() == merged.count()
        rerun = backfill_job.backfill(spark, base, records, work)
        assert rerun.count() == merged.count()
        quarantined = spark.read.parquet(os.path.join(work, "quarantine")).count()
        assert quarantined == sum(1 for r in B.table(d, "play_messages") if B.decode(r["value"])["event_id"] is None)


def test_backfill_new_row_fields(spark, small_dir, scratch):
    merged = backfill_job.backfill(spark, read_listening_log(spark, small_dir), read_play_messages(spark, small_dir),
                                   scratch)
    firsts = {}
    for r in sorted(B.table(small_dir, "play_messages"), key=lambda r: (r["partition"], r["offset"])):
        ev = B.decode(r["value"])
        if ev["event_id"] is not None and ev["event_id"] not in firsts:
            firsts[ev["event_id"]] = ev
    new = merged.where(F.col("id") > F.lit(max(r["id"] for r in B.table(small_dir, "listening_log"))))
    for row in new.collect():
        ev = firsts[row.event_id]
        assert row.track_id == ev["track_id"] and row.artist == ev["artist"]
        assert row.mood_label == B.label(ev["valence"])
        assert (row.valence is None and ev["valence"] is None) or row.valence == ev["valence"] or ev["valence"] != ev["valence"]


def test_republished_messages_decode_back(spark, small_dir, scratch):
    msgs = stored.republish_stored_plays(spark, small_dir, log_dir=scratch)
    decoded = events.with_played_at(events.decode_events(
        msgs.select(F.lit(0).alias("partition"), F.col("id").alias("offset"), "value")))
    plays = read_listening_log(spark, small_dir)
    back = decoded.select(F.col("offset").alias("id"), *[c for c in schemas.EVENT_FIELDS if c != "timestamp"],
                          "played_at")
    want = plays.select("id", *[F.col(c).cast("float").alias(c) if c in ("valence", "energy", "danceability", "tempo")
                                else F.col(c) for c in schemas.EVENT_FIELDS if c != "timestamp"], "played_at")
    assert diff(rows_of_spark(back), rows_of_spark(want)) is None
    assert len(os.listdir(os.path.join(scratch, "log"))) > 0


def test_approximate_reports_within_bounds(spark, data_root):
    for d in table_dirs(data_root):
        plays = read_listening_log(spark, d)
        n = plays.count()
        exact = {r.artist: r.plays for r in plays.groupBy("artist").agg(F.count(F.lit(1)).alias("plays")).collect()}
        est = stored.approx_top_artists(spark, d).collect()
        assert len(est) == min(8, len(exact))
        eighth = sorted(exact.values(), reverse=True)[min(8, len(exact)) - 1]
        for r in est:
            assert abs(r.plays_estimate - exact[r.artist]) <= 0.005 * n
            assert exact[r.artist] >= eighth - 0.01 * n
        row = stored.approx_unique_artists(spark, d).collect()[0]
        distinct = len([a for a in exact if a is not None])
        assert row.total_tracks == n
        assert abs(row.unique_artists_estimate - distinct) <= 0.05 * distinct


def test_heavy_hitter_summary_bound_with_few_counters(spark):
    # Made-up plays: one artist with a third of the rows, a long tail of rare ones, and NULLs.
    rows = [("hot",)] * 3000 + [(f"a{i % 700}",) for i in range(5000)] + [(None,)] * 1000
    df = spark.createDataFrame(rows, "artist string").repartition(4)
    from listenflow.operators.approx import approx_top_artists

    n = len(rows)
    tracked = 256
    got = approx_top_artists(df, k=3, tracked=tracked).collect()
    assert got[0].artist == "hot" and abs(got[0].plays_estimate - 3000) <= 3.5 * n / tracked
    assert got[1].artist is None and abs(got[1].plays_estimate - 1000) <= 3.5 * n / tracked
