"""Streaming jobs run over the landed log and polls until caught up.

Each job starts its Structured Streaming query over the table folder (files
are picked up as they land), processes everything available, stops, and
returns what it wrote. On a live system the same queries run unbounded, fed
by Kafka (``sources.read_event_log``) instead of files.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenflow import schemas
from listenflow.session import prepare, run_dir
from listenflow.sources import read_last_track_state, read_listening_log, read_play_messages, stream_play_messages, stream_polls
from listenflow.sources.running import Versions
from listenflow.sources.stored_plays import StoredPlays
from listenflow.streaming import changes, consumer
from listenflow.streaming import reports as live
from listenflow.streaming import sessions as live_sessions

#: Finite runs process what has landed in as few micro-batches as the source allows.
CATCH_UP = {"availableNow": True}

#: At most so many micro-batches store a landed log whose pieces are merged, however many files it has.
BATCHES_TO_MERGE = 8


def _folders(spark: SparkSession, name: str, work_dir: str | None) -> tuple[str, str]:
    work = work_dir or run_dir(spark, name)
    return work, f"{work}/checkpoint"


def consume_play_log(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream everything landed in the log into the stored plays table and return the stored rows."""
    prepare(spark)
    work, ckpt = _folders(spark, "consumer", work_dir)
    query = consumer.consume_play_log(stream_play_messages(spark, tables_dir), f"{work}/plays", ckpt, trigger=CATCH_UP)
    consumer.run_until_caught_up(query)
    return consumer.read_stored_plays(spark, f"{work}/plays")


def resume_consumer_after_stop(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the consumer, stop it after its first batch, and restart it from the same checkpoint until caught up.

    The second run resumes after the last committed micro-batch; a batch
    that was being written when the first run stopped is written again into
    the same folder, so nothing is lost or stored twice. The first batch is one
    file; the second run takes all that is left at once, since every batch
    costs some seconds of its own.
    """
    prepare(spark)
    work, ckpt = _folders(spark, "consumer-resume", work_dir)
    table = f"{work}/plays"
    first, rest = stream_play_messages(spark, tables_dir, max_files=1), stream_play_messages(spark, tables_dir)
    consumer.run_until_caught_up(consumer.consume_play_log(first, table, ckpt), batches_with_data=1)
    consumer.run_until_caught_up(consumer.consume_play_log(rest, table, ckpt, trigger=CATCH_UP))
    cols = [c for c in schemas.STORED_PLAY_COLUMNS if c != "session_id"]
    return consumer.read_stored_plays(spark, table).select(*cols)


def batch_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each non-empty micro-batch's id and row count, recorded by the consumer."""
    prepare(spark)
    work, ckpt = _folders(spark, "batch-counts", work_dir)
    query = consumer.consume_play_log(stream_play_messages(spark, tables_dir), f"{work}/plays", ckpt,
                                      counts_table=f"{work}/counts", trigger=CATCH_UP)
    consumer.run_until_caught_up(query)
    return consumer.read_batch_counts(spark, f"{work}/counts")


def compact_stored_plays(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Store the log in several micro-batches of whole files, and merge what they leave into one folder for each play date.

    The merge runs beside the consumer, once while it is between two batches and once at the end. Returns the table read back.
    """
    prepare(spark)
    work, ckpt = _folders(spark, "compacted-plays", work_dir)
    table = StoredPlays(spark, f"{work}/plays")

    def merge_once(batch_id: int) -> None:
        if batch_id == 1:
            table.merge_batches()

    files = len(read_play_messages(spark, tables_dir).inputFiles())
    log = stream_play_messages(spark, tables_dir, max_files=max(1, math.ceil(files / BATCHES_TO_MERGE)))
    consumer.run_until_caught_up(consumer.consume_play_log(log, table.path, ckpt, CATCH_UP, after_write=merge_once))
    table.merge_batches()
    return consumer.read_stored_plays(spark, table.path, keep_date=True).drop("session_id")


def _decoded_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consumer.decoded_plays(stream_play_messages(spark, tables_dir))


def _kept_sessions(spark: SparkSession, tables_dir: str, work_dir: str | None) -> str:
    """Run the session stream until caught up; returns its folder."""
    prepare(spark)
    work, ckpt = _folders(spark, "listening-sessions", work_dir)
    consumer.run_until_caught_up(live_sessions.keep_sessions(stream_play_messages(spark, tables_dir), work, ckpt, CATCH_UP))
    return work


def listening_sessions_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Session start of every log record per listener, whatever the order in which plays arrive."""
    return live_sessions.read_play_sessions(spark, _kept_sessions(spark, tables_dir, work_dir))


def live_session_table(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Listeners' sessions so far, kept current from the log: first and last play, plays and mean valence."""
    return live_sessions.read_sessions(spark, _kept_sessions(spark, tables_dir, work_dir))


def closed_sessions_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Listening sessions that are over by the log's clock."""
    return live_sessions.read_closed_sessions(spark, _kept_sessions(spark, tables_dir, work_dir))


def _track_changes(spark: SparkSession, tables_dir: str, work: str, ckpt: str, max_files: int | None = None,
                   stop_after: int | None = None) -> DataFrame:
    """Detect changes until caught up, or until ``stop_after`` batches with data, and read the events kept so far."""
    query = changes.track_changes_stream(stream_polls(spark, tables_dir, max_files), read_last_track_state(spark, tables_dir), work,
                                         ckpt, CATCH_UP if stop_after is None else {"processingTime": consumer.DEFAULT_TRIGGER})
    consumer.run_until_caught_up(query, stop_after)
    return changes.read_track_changes(spark, work)


def track_changes_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Kept play events of the poll stream, starting from each listener's saved last track."""
    prepare(spark)
    return _track_changes(spark, tables_dir, *_folders(spark, "track-changes", work_dir))


def resume_track_changes(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Change detection stopped after its first batch and restarted from its checkpoint; each event kept once.

    The first batch is one file. The second run takes all that is left at once, since every batch costs some seconds of its own.
    """
    prepare(spark)
    folders = _folders(spark, "track-changes-resume", work_dir)
    _track_changes(spark, tables_dir, *folders, max_files=1, stop_after=1)
    return _track_changes(spark, tables_dir, *folders)


def _keep(spark: SparkSession, tables_dir: str, name: str, aggregate, to_report, work_dir: str | None) -> DataFrame:
    prepare(spark)
    work, ckpt = _folders(spark, name, work_dir)
    query = live.keep_report(aggregate(_decoded_stream(spark, tables_dir)), to_report, f"{work}/report", ckpt,
                             trigger=CATCH_UP)
    consumer.run_until_caught_up(query)
    return Versions(f"{work}/report").read(spark)


def stream_top_artists(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The eight most played artists, kept current from per-artist counts in streaming state."""
    return _keep(spark, tables_dir, "stream-top-artists", live.artist_partials, live.top_from_artists, work_dir)


def stream_summary_stats(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Plays, distinct artists and mean valence and energy, from per-artist partials in state."""
    return _keep(spark, tables_dir, "stream-summary", live.artist_partials, live.summary_from_artists, work_dir)


def stream_mood_distribution(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Plays per mood label and shares, from per-label counts in state."""
    return _keep(spark, tables_dir, "stream-moods", live.label_partials, live.distribution_from_labels, work_dir)


def stream_peak_hours(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Plays and mean valence per IST hour, from per-hour counts and sums in state."""
    return _keep(spark, tables_dir, "stream-hours", live.hour_partials, live.peak_hours_from_hours, work_dir)


def stream_latest_play(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The newest play, kept as the greatest candidate in state."""
    return _keep(spark, tables_dir, "stream-latest", live.latest_partial, live.latest_from_partial, work_dir)


def _kept_reports(spark: SparkSession, tables_dir: str, work_dir: str | None) -> str:
    """Run the stream of all reports until caught up; returns its folder."""
    prepare(spark)
    work, ckpt = _folders(spark, "reports", work_dir)
    query = live.refresh_reports(_decoded_stream(spark, tables_dir), work, ckpt, CATCH_UP, read_listening_log(spark, tables_dir))
    consumer.run_until_caught_up(query)
    return work


def refresh_reports_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """All dashboard reports over the stored plays and the log; returns each report's name and row count."""
    work = _kept_reports(spark, tables_dir, work_dir)
    history = read_listening_log(spark, tables_dir)
    counts = [live.read_report(spark, work, name, history).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("report"), "rows") for name in live.REPORT_NAMES]
    return reduce(DataFrame.unionByName, counts)


def live_mood_timeline(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every play of the mood chart, oldest first: the stored ones and those of the log that aren't stored yet."""
    work = _kept_reports(spark, tables_dir, work_dir)
    return live.read_report(spark, work, "mood_timeline", read_listening_log(spark, tables_dir))
