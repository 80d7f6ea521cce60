"""Streams equal their batch versions however the input is split, and survive restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

import pyarrow.parquet as pq
import pytest
from compare import diff, rows_of_spark
from pyspark.sql import functions as F

from listenflow import schemas
from listenflow.operators import polls, reports, sessions
from listenflow.plans import streams
from listenflow.sources import read_event_log_files, read_listening_log, read_play_messages
from listenflow.sources.running import MergedTable, Versions, complete_folders
from listenflow.streaming import consumer
from listenflow.streaming import reports as live
from listenflow.streaming import sessions as live_sessions

ONCE = {"availableNow": True}


def split_table(src: str, dest: str, parts: int, sort_by: str | None = None) -> None:
    """Write a table as ``parts`` files (in ``sort_by`` order when given), one micro-batch each."""
    t = pq.read_table(src)
    if sort_by:
        t = t.sort_by(sort_by)
    os.makedirs(dest, exist_ok=True)
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(dest, f"part-{i:03d}.parquet"))


def _batch_plays(spark, tables_dir):
    decoded = consumer.decoded_plays(read_play_messages(spark, tables_dir))
    marked = sessions.mark_sessions(decoded, keys=["artist"], order=consumer.BATCH_ORDER)
    return marked.select(*schemas.STORED_PLAY_COLUMNS)


def test_consumer_equals_batch(spark, small_dir, scratch):
    got = streams.consume_play_log(spark, small_dir, work_dir=scratch)
    assert diff(rows_of_spark(got), rows_of_spark(_batch_plays(spark, small_dir))) is None


def test_consumer_restart_after_crash_stores_each_record_once(spark, small_dir, scratch):
    log_dir = os.path.join(scratch, "log")
    split_table(os.path.join(small_dir, "play_messages.parquet"), log_dir, parts=4)
    table, ckpt = os.path.join(scratch, "plays"), os.path.join(scratch, "ckpt")

    def crash_after_second_batch(batch_id: int) -> None:
        if batch_id == 1:
            raise RuntimeError("simulated crash after the batch was written, before it was committed")

    first = consumer.consume_play_log(read_event_log_files(spark, log_dir, stream=True, max_files=1), table, ckpt,
                                      trigger=ONCE, after_write=crash_after_second_batch)
    with pytest.raises(Exception):
        consumer.run_until_caught_up(first)
    second = consumer.consume_play_log(read_event_log_files(spark, log_dir, stream=True, max_files=1), table, ckpt,
                                       trigger=ONCE)
    consumer.run_until_caught_up(second)
    cols = [c for c in schemas.STORED_PLAY_COLUMNS if c != "session_id"]
    got = consumer.read_stored_plays(spark, table).select(*cols)
    want = _batch_plays(spark, small_dir).select(*cols)
    assert diff(rows_of_spark(got), rows_of_spark(want)) is None


def _committed(work: str) -> int:
    """How many micro-batches a job's checkpoint has."""
    return len([name for name in os.listdir(f"{work}/checkpoint/commits") if name.isdigit()])


def test_restarted_change_detection_takes_the_remaining_files_together(spark, small_dir, scratch):
    split_table(f"{small_dir}/polls.parquet", f"{scratch}/polls.parquet", parts=6, sort_by="polled_at")
    shutil.copy(f"{small_dir}/last_track_state.parquet", scratch)
    got = streams.resume_track_changes(spark, scratch, f"{scratch}/work")
    assert 1 < _committed(f"{scratch}/work") < 6
    assert diff(rows_of_spark(got), rows_of_spark(streams.track_changes_stream(spark, small_dir))) is None


def test_restarted_consumer_takes_the_remaining_files_together(spark, small_dir, scratch):
    split_table(f"{small_dir}/play_messages.parquet", f"{scratch}/play_messages.parquet", parts=6)
    got = streams.resume_consumer_after_stop(spark, scratch, f"{scratch}/work")
    assert 1 < _committed(f"{scratch}/work") < 6
    assert diff(rows_of_spark(got), rows_of_spark(_batch_plays(spark, small_dir).drop("session_id"))) is None


def _sessions_of_batch(spark, tables_dir):
    plays = consumer.decoded_plays(read_play_messages(spark, tables_dir))
    return sessions.sessionize(plays, order=["played_at", "event_id", "partition", "offset"])


def _keep_sessions(spark, log_dir, work):
    query = live_sessions.keep_sessions(read_event_log_files(spark, log_dir, stream=True, max_files=1), work, f"{work}/ckpt", ONCE)
    consumer.run_until_caught_up(query)


@pytest.mark.parametrize("folder, parts, sort_by", [("sf0.001", 1, None), ("sf0.001", 5, [("value", "ascending")]),
                                                    ("odd", 4, [("timestamp", "descending")])])
def test_sessions_do_not_depend_on_the_order_of_arrival(spark, data_root, scratch, monkeypatch, folder, parts, sort_by):
    monkeypatch.setattr(MergedTable.__init__, "__defaults__", (2,))  # totals after every second batch
    tables = os.path.join(data_root, folder)
    split_table(os.path.join(tables, "play_messages.parquet"), f"{scratch}/log", parts, sort_by)
    _keep_sessions(spark, f"{scratch}/log", scratch)
    plays = _sessions_of_batch(spark, tables)
    want = plays.select("partition", "offset", "listener_id", "played_at", "session_start")
    assert diff(rows_of_spark(live_sessions.read_play_sessions(spark, scratch)), rows_of_spark(want)) is None
    summary = plays.where("session_start IS NOT NULL").groupBy("listener_id", "session_start").agg(
        F.max("played_at"), F.count("*"), F.avg(F.col("valence").cast("double")))
    assert diff(rows_of_spark(live_sessions.read_sessions(spark, scratch)), rows_of_spark(summary)) is None


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_reports_equal_batch_reports(spark, small_dir, scratch, parts):
    log_dir = os.path.join(scratch, "log")
    split_table(os.path.join(small_dir, "play_messages.parquet"), log_dir, parts=parts)
    decoded = consumer.decoded_plays(read_play_messages(spark, small_dir))
    batch = decoded.withColumn("valence", decoded["valence"].cast("double")).withColumn(
        "energy", decoded["energy"].cast("double"))
    cases = [
        ("top", live.artist_partials, live.top_from_artists, reports.top_artists(batch)),
        ("moods", live.label_partials, live.distribution_from_labels, reports.mood_distribution(batch)),
        ("hours", live.hour_partials, live.peak_hours_from_hours, reports.peak_hours(batch)),
        ("summary", live.artist_partials, live.summary_from_artists, reports.summary_stats(batch)),
    ]
    for name, partial, report, want in cases:
        stream = consumer.decoded_plays(read_event_log_files(spark, log_dir, stream=True, max_files=1))
        out = os.path.join(scratch, name)
        query = live.keep_report(partial(stream), report, out, os.path.join(scratch, f"ckpt-{name}"), trigger=ONCE)
        consumer.run_until_caught_up(query)
        assert diff(rows_of_spark(Versions(out).read(spark)), rows_of_spark(want)) is None, name


def test_refresh_reports_merges_partials(spark, small_dir, scratch):
    log_dir = os.path.join(scratch, "log")
    split_table(os.path.join(small_dir, "play_messages.parquet"), log_dir, parts=3)
    stream = consumer.decoded_plays(read_event_log_files(spark, log_dir, stream=True, max_files=1))
    work = os.path.join(scratch, "work")
    consumer.run_until_caught_up(live.refresh_reports(stream, work, os.path.join(scratch, "ckpt"), trigger=ONCE))
    decoded = consumer.decoded_plays(read_play_messages(spark, small_dir))
    batch = decoded.withColumn("valence", decoded["valence"].cast("double"))
    got = live.read_report(spark, work, "top_artists")
    assert diff(rows_of_spark(got), rows_of_spark(reports.top_artists(batch))) is None
    got = live.read_report(spark, work, "peak_hours")
    assert diff(rows_of_spark(got), rows_of_spark(reports.peak_hours(batch))) is None
    assert live.read_report(spark, work, "mood_timeline").count() == decoded.count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_reports_equal_batch_reports_over_history_and_log(spark, data_root, scratch, folder):
    tables = os.path.join(data_root, folder)
    split_table(os.path.join(tables, "play_messages.parquet"), f"{scratch}/log", parts=3)
    history = read_listening_log(spark, tables)
    for stop_after in (1, None):  # stopped after one batch, then started again
        stream = consumer.decoded_plays(read_event_log_files(spark, f"{scratch}/log", stream=True, max_files=1))
        query = live.refresh_reports(stream, scratch, f"{scratch}/ckpt", ONCE if stop_after is None else None, history)
        consumer.run_until_caught_up(query, stop_after)
    stored = {row["event_id"] for row in history.select("event_id").collect()} - {None}
    log = consumer.decoded_plays(read_play_messages(spark, tables))
    new = log.where(F.col("event_id").isNull() | ~F.col("event_id").isin(*stored))
    assert 0 < new.count() < log.count()
    names = ["event_id", "played_at", "track_name", "artist", "album", "mood_label", "source",
             *[F.col(name).cast("double").alias(name) for name in ("valence", "energy")]]
    none = lambda kind, name: F.lit(None).cast(kind).alias(name)
    plays = (history.select("id", none("int", "partition"), none("long", "offset"), *names)
             .union(new.select(none("long", "id"), "partition", "offset", *names))).persist()
    want = {"top_artists": reports.top_artists(plays), "summary_stats": reports.summary_stats(plays),
            "mood_distribution": reports.mood_distribution(plays), "peak_hours": reports.peak_hours(plays),
            "latest_play": reports.latest_play(plays, columns=live.LATEST_COLUMNS), "recent_plays": reports.recent_plays(plays),
            "mood_timeline": reports.mood_timeline(plays, live.PLAY_IDS)}
    assert list(want) == sorted(want, key=live.REPORT_NAMES.index) and len(want) == len(live.REPORT_NAMES)
    for name, rows in want.items():
        got = live.read_report(spark, scratch, name, history)
        assert got.columns == rows.columns
        assert diff(rows_of_spark(got), rows_of_spark(rows)) is None, name


def test_latest_play_stream(spark, small_dir, scratch):
    got = streams.stream_latest_play(spark, small_dir, work_dir=scratch).collect()
    plays = consumer.decoded_plays(read_play_messages(spark, small_dir))
    newest = plays.orderBy(F.desc_nulls_first("played_at"), F.desc_nulls_first("event_id"), F.desc("partition"),
                           F.desc("offset")).first()
    assert [(r.played_at, r.track_name) for r in got] == [(newest.played_at, newest.track_name)]


def test_consumer_session_ids_match_plain_rules(spark, data_root, scratch):
    import brute as B
    from compare import _norm
    from conftest import table_dirs

    def key(row):
        return tuple((v is None, str(v)) for v in row)

    for i, d in enumerate(table_dirs(data_root)):
        rows = []
        for r in B.table(d, "play_messages"):
            ev = B.decode(r["value"])
            rows.append({**ev, "partition": r["partition"], "offset": r["offset"],
                         "played_at": B.played_at(ev["timestamp"])})

        def order(r):
            return (r["played_at"] is not None, r["played_at"] or 0, r["event_id"] is not None,
                    r["event_id"] or 0, r["partition"], r["offset"])

        ids = B.artist_session_ids(rows, order)
        # Stored rows carry no log position, so they are matched by track, event id and time.
        want = sorted(((r["track_id"], r["event_id"], _norm(r["played_at"]), ids[id(r)]) for r in rows), key=key)
        got = streams.consume_play_log(spark, d, work_dir=f"{scratch}/c{i}").collect()
        got = sorted(((r.track_id, r.event_id, _norm(r.played_at), r.session_id) for r in got), key=key)
        assert got == want


def test_streams_read_table_folders(spark, small_dir, scratch):
    # The same log stored as a folder of files instead of one file.
    tables = os.path.join(scratch, "tables")
    split_table(os.path.join(small_dir, "play_messages.parquet"), os.path.join(tables, "play_messages.parquet"), 3)
    got = streams.consume_play_log(spark, tables, work_dir=os.path.join(scratch, "work"))
    assert got.count() == read_play_messages(spark, small_dir).count()


def test_late_and_future_plays(spark, scratch):
    base = dt.datetime(2024, 1, 1, 10, 0)

    def record(offset, minutes, appended):
        seconds = (base + dt.timedelta(minutes=minutes)).replace(tzinfo=dt.timezone.utc).timestamp()
        value = json.dumps({"timestamp": seconds, "listener_id": 1, "event_id": offset}).encode()
        return (None, value, "plays", 0, offset, base + dt.timedelta(minutes=appended), 0)

    # Made-up log in four files: a play dated 40 days ahead, then one that connects two sessions, then normal plays.
    files = [[record(0, 0, 0), record(1, 57600, 1)], [record(2, 50, 50)], [record(3, 25, 51)], [record(4, 300, 300), record(5, 420, 420)]]
    for name, rows in zip("abcd", files):
        spark.createDataFrame(rows, schemas.LOG_RECORD).coalesce(1).write.parquet(f"{scratch}/log/{name}")
    _keep_sessions(spark, f"{scratch}/log/*", scratch)
    at = lambda minutes: base + dt.timedelta(minutes=minutes)
    spans = {(at(0), at(50), 3), (at(300), at(300), 1), (at(420), at(420), 1), (at(57600), at(57600), 1)}
    table = live_sessions.read_sessions(spark, scratch)
    assert {(r.session_start, r.last_played_at, r.plays) for r in table.collect()} == spans
    closed = live_sessions.read_closed_sessions(spark, scratch)
    assert {(r.session_start, r.last_played_at, r.plays) for r in closed.collect()} == set(sorted(spans)[:2])
    starts = {r.offset: r.session_start for r in live_sessions.read_play_sessions(spark, scratch).collect()}
    assert starts == {0: at(0), 1: at(57600), 2: at(0), 3: at(0), 4: at(300), 5: at(420)}


def test_lost_state_is_an_error(spark, scratch):
    table = MergedTable(scratch, "n long", lambda rows: rows.agg(F.sum("n").alias("n")), batches_per_total=3)
    one = spark.range(1, 2).select(F.col("id").alias("n"))
    for batch_id in range(8):
        table.add(one, batch_id)
        table.add(one, batch_id)  # run again after a crash
        assert table.read(spark).first()["n"] == batch_id + 1
        assert table.read(spark, before=batch_id).agg(F.sum("n")).first()[0] == (batch_id or None)
    assert complete_folders(spark, f"{scratch}/totals") == [2, 5]
    assert min(complete_folders(spark, f"{scratch}/pieces")) == 3
    shutil.rmtree(f"{scratch}/pieces/batch_id=6")
    with pytest.raises(FileNotFoundError):
        table.read(spark)
