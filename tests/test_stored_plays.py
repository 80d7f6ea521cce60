"""The stored plays table while it is merged and updated, its check against the log, and the whole chain."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import brute as B
import pytest
from compare import _norm, diff, duckdb_rows, rows_of_spark
from conftest import table_dirs
from pyspark.sql import functions as F
from test_streaming import split_table

from listenflow import schemas
from listenflow.operators import storage
from listenflow.plans import chain, producer, stored, streams
from listenflow.sources import read_listening_log
from listenflow.sources.stored_plays import StoredPlays
from listenflow.streaming import consumer


def test_merging_beside_the_consumer(spark, small_dir, scratch, monkeypatch):
    split_table(os.path.join(small_dir, "play_messages.parquet"), f"{scratch}/t/play_messages.parquet", 4)
    got = streams.compact_stored_plays(spark, f"{scratch}/t", f"{scratch}/w")
    want = streams.consume_play_log(spark, small_dir).drop("session_id")
    assert diff(rows_of_spark(got.drop("play_date")), rows_of_spark(want)) is None
    table = StoredPlays(spark, f"{scratch}/w/plays")
    assert [through for _, through, _ in table._generations()] == [1, 3]
    folders = [path.rsplit("/", 1)[0] for path in table.read().inputFiles()]
    assert len(set(folders)) == got.select("play_date").distinct().count()

    before = rows_of_spark(table.read())
    table.merge_batches()
    assert len(table._generations()) == 2 and diff(rows_of_spark(table.read()), before) is None
    more = spark.read.parquet(f"{scratch}/w/plays/batch_id=0")
    more.write.partitionBy("play_date").parquet(f"{scratch}/w/plays/batch_id=4")
    with_more = rows_of_spark(table.read())
    assert len(with_more) == len(before) + more.count()
    with monkeypatch.context() as stop:  # a merge that is stopped before Spark marks it complete
        stop.setattr(StoredPlays, "_generations", lambda self, found=table._generations(): found)
        table.merge_batches()
        os.remove(f"{scratch}/w/plays/_merged/generation=2/through=4/_SUCCESS")
    assert diff(rows_of_spark(table.read()), with_more) is None
    table.merge_batches()
    assert diff(rows_of_spark(table.read()), with_more) is None


def test_a_log_of_many_files_is_merged_from_few_batches(spark, small_dir, scratch):
    split_table(os.path.join(small_dir, "play_messages.parquet"), f"{scratch}/t/play_messages.parquet", 10)
    got = streams.compact_stored_plays(spark, f"{scratch}/t", f"{scratch}/w")
    assert len([name for name in os.listdir(f"{scratch}/w/plays") if name.startswith("batch_id=")]) == 5
    want = streams.consume_play_log(spark, small_dir).drop("session_id")
    assert diff(rows_of_spark(got.drop("play_date")), rows_of_spark(want)) is None


def test_rescored_plays(spark, data_root, scratch):
    for i, tables in enumerate(table_dirs(data_root)):
        features = {(r["track_name"], r["artist"]): r for r in producer.latest_track_features(spark, tables).collect()}
        want = []
        for row in read_listening_log(spark, tables).collect():
            scores, found = [row[x] for x in B_SCORES], features.get((row["track_name"], row["artist"]))
            again = scores == [0.5, 0.5, 0.5, 100.0] and found is not None and not found["is_fallback"]
            scores = [B.f32(found[x]) for x in B_SCORES] if again else scores
            want.append((row["id"], *scores, B.label(scores[0]) if again else row["mood_label"], again))
        got = stored.rescore_fallback_plays(spark, tables, f"{scratch}/{i}")
        rows = rows_of_spark(got)
        assert diff(rows, [tuple(map(_norm, row)) for row in want]) is None
        assert 0 < sum(row[-1] for row in rows) < len(rows)
        again = stored.rescore_fallback_plays(spark, tables, f"{scratch}/{i}")
        assert diff(rows_of_spark(again.drop("rescored")), [row[:-1] for row in rows]) is None
        whole = StoredPlays(spark, f"{scratch}/{i}/plays", schemas.DATED_LOG).read()
        same = ["id", "track_id", "track_name", "artist", "played_at", "session_id", "event_id", "listener_id"]
        assert diff(rows_of_spark(whole.select(same)), rows_of_spark(read_listening_log(spark, tables).select(same))) is None


B_SCORES = ["valence", "energy", "danceability", "tempo"]


def test_log_against_store(spark, data_root):
    seen = set()
    for tables in table_dirs(data_root):
        values = ["track_id", "track_name", "artist", "album", "duration_ms", "played_at", "source", "listener_id", *B_SCORES]
        records, rows = defaultdict(list), defaultdict(list)
        for record in B.table(tables, "play_messages"):
            event = B.decode(record["value"])
            event["played_at"] = B.played_at(event["timestamp"])
            records[event["event_id"]].append(tuple(_norm(event[x]) for x in values))
        for row in B.table(tables, "listening_log"):
            rows[row["event_id"]].append(tuple(_norm(row[x]) for x in values))
        want = []
        for event, found in records.items():
            here = rows[event]
            status = ("missing" if not here else "changed" if set(here) - set(found) else "repeated" if len(here) > 1 else "stored")
            want += [] if event is None else [(event, len(found), len(here), status)]
        assert diff(rows_of_spark(stored.reconcile_log_with_store(spark, tables)), want) is None
        seen |= {row[-1] for row in want}
    assert {"missing", "changed", "stored"} <= seen


def test_every_status_of_an_event(spark):
    def play(event_id, **fields):
        return {"event_id": event_id, "track_name": "t", "valence": float("nan"), "energy": 0.5, **fields}

    schema = schemas.DATED_LOG
    rows = lambda plays: spark.createDataFrame([tuple(play.get(name) for name in schema.names) for play in plays], schema)
    log = rows([play(1), play(2), play(2), play(3), play(4), play(4, artist="other"), play(5), play(None)])
    store = rows([play(2), play(3), play(3), play(4, artist="other"), play(5), play(5, track_name="T"), play(6), play(None)])
    assert {tuple(row) for row in storage.reconcile(log, store).collect()} == {
        (1, 1, 0, "missing"), (2, 2, 1, "stored"), (3, 1, 2, "repeated"), (4, 2, 1, "stored"), (5, 1, 2, "changed")}


def test_artist_sessions_beside_listening_sessions(spark, data_root):
    for tables in table_dirs(data_root):
        want = duckdb_rows(tables, stored.SESSION_SUMMARY_PER_ARTIST_SQL)
        assert diff(rows_of_spark(stored.session_summary_per_artist(spark, tables)), want) is None


def expected_lines(rows):
    """The report lines of stored plays (artist, mood_label, played_at, valence)."""
    def line(report, position, item, group):
        known = [row["valence"] for row in group if row["valence"] is not None]
        return report, position, item, len(group), _norm(sum(known) / len(known)) if known else None

    yield line("summary_stats", 1, None, rows)
    for report, item, limit in (("top_artists", "artist", 8), ("mood_distribution", "mood_label", None)):
        counts = Counter(row[item] for row in rows)
        order = sorted(counts, key=lambda x: (-counts[x], x is not None, (x or "").encode()))[:limit]
        for position, x in enumerate(order, 1):
            yield line(report, position, x, [row for row in rows if row[item] == x])
    hour = lambda row: None if row["played_at"] is None else (row["played_at"].hour * 60 + row["played_at"].minute + 330) // 60 % 24
    for position, x in enumerate(sorted({hour(row) for row in rows}, key=lambda x: (x is None, x)), 1):
        yield line("peak_hours", position, None if x is None else str(x), [row for row in rows if hour(row) == x])


@pytest.mark.parametrize("stop_in", [None, "publish_state", "store_batch", "report_lines"])
def test_whole_chain_after_a_stop(spark, small_dir, scratch, monkeypatch, stop_in):
    if stop_in:
        def stop(*_, **__):
            raise RuntimeError("stopped for the test")

        where = {"publish_state": (producer, "write_replacing"), "store_batch": (consumer, "append_batch"),
                 "report_lines": (chain, "report_lines")}[stop_in]
        with monkeypatch.context() as patch:
            patch.setattr(*where, stop)
            with pytest.raises(Exception, match="stopped for the test"):
                chain.snapshots_to_dashboard(spark, small_dir, scratch)
    got = rows_of_spark(chain.snapshots_to_dashboard(spark, small_dir, scratch))
    made = [B.decode(row["value"]) for row in spark.read.parquet(f"{scratch}/new_records/batch_id=0").collect()]
    assert len(made) == producer.produce_play_events(spark, small_dir).count()
    rows = [{**event, "played_at": B.played_at(event["timestamp"]), "mood_label": B.label(event["valence"])}
            for event in made + [B.decode(row["value"]) for row in B.table(small_dir, "play_messages")]]
    assert diff(got, list(expected_lines(rows))) is None
    plays = consumer.read_stored_plays(spark, f"{scratch}/plays", keep_id=True)
    assert plays.count() == plays.select("id").distinct().count() == len(rows)
    assert set(os.listdir(f"{scratch}/reports")) == set(chain.REPORTS)
    assert spark.read.parquet(f"{scratch}/producer/last_track_state").where(F.col("updated")).count() > 0
