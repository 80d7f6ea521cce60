"""The consumer: stream the event log into the stored plays table.

Every micro-batch is decoded, labelled and session-marked per artist, then
written to its own ``batch_id=<id>`` folder. A batch replayed after a crash
or a restart overwrites its folder, so with the checkpoint every record is
stored exactly once.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from listenflow import schemas
from listenflow.operators import events, sessions, storage
from listenflow.operators.ordered import DEFAULT_BUCKET_SECONDS
from listenflow.sources import append_batch, read_or_empty
from listenflow.sources.stored_plays import StoredPlays

#: The consumer's trigger: one micro-batch every 30 seconds.
DEFAULT_TRIGGER = "30 seconds"

#: Order within an artist in a batch; log position makes ties deterministic.
BATCH_ORDER = ["played_at", "event_id", "partition", "offset"]


def decoded_plays(records: DataFrame) -> DataFrame:
    """Decode log records (batch or stream) and add played_at and mood_label."""
    decoded = events.decode_events(records, keep=["partition", "offset"])
    return events.with_mood_label(events.with_played_at(decoded))


def store_batch(batch: DataFrame, table: str, batch_id: int,
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                write: Callable[[DataFrame, int], None] | None = None) -> int:
    """Mark artist sessions within one batch and write it; returns the row count (0 skips).

    ``write`` takes the rows and the batch id instead of the table folder, for a
    database say; a batch may be written again after a crash, with the same row ids.
    """
    batch = batch.persist()
    try:
        rows = batch.count()
        if rows == 0:
            return 0
        marked = sessions.mark_sessions(batch, keys=["artist"], order=BATCH_ORDER, bucket_seconds=bucket_seconds)
        stored = storage.with_play_date(events.project_tracks(storage.with_row_id(marked)))
        if write is not None:
            write(stored.drop("play_date"), batch_id)
            return rows
        # Rows of one date meet before the write, and large dates are split: few files, none huge.
        append_batch(stored.hint("rebalance", "play_date"), table, batch_id, partition_by=["play_date"])
        return rows
    finally:
        batch.unpersist()


def consume_play_log(records: DataFrame, table: str, checkpoint: str, trigger: str | dict = DEFAULT_TRIGGER,
                     counts_table: str | None = None,
                     after_write: Callable[[int], None] | None = None,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                     write: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start the consumer over a stream of log records.

    ``records`` is a streaming DataFrame with the Kafka record columns (from
    Kafka, or a landed log folder). Empty micro-batches are skipped; with
    ``counts_table`` each non-empty batch's id and row count are recorded.
    ``after_write`` is called with the batch id once the batch is written.
    ``trigger`` is a processing-time interval, or trigger options such as
    ``{"availableNow": True}`` for a run that catches up and ends. ``write``
    replaces the table folder as the place where batches go (see ``store_batch``).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = store_batch(batch, table, batch_id, bucket_seconds, write)
        if rows and counts_table:
            spark = batch.sparkSession
            record = spark.createDataFrame([(int(batch_id), int(rows))], "batch_id long, rows long")
            record.coalesce(1).write.mode("overwrite").parquet(f"{counts_table}/batch={int(batch_id)}")
        if after_write is not None:
            after_write(int(batch_id))

    options = {"processingTime": trigger} if isinstance(trigger, str) else trigger
    return (decoded_plays(records).writeStream
            .foreachBatch(handle)
            .option("checkpointLocation", checkpoint)
            .trigger(**options)
            .start())


def read_stored_plays(spark: SparkSession, table: str, keep_id: bool = False, keep_date: bool = False) -> DataFrame:
    """The stored plays written by the consumer; no rows before its first batch.

    The dashboard reports need the ``id`` (``keep_id``). With ``keep_date`` the
    ``play_date`` partition column is kept, and filters on it skip the other
    dates' folders.
    """
    extra = ["id"] * keep_id, ["play_date"] * keep_date
    return StoredPlays(spark, table).read().select(*extra[0], *schemas.STORED_PLAY_COLUMNS, *extra[1])


def read_batch_counts(spark: SparkSession, counts_table: str) -> DataFrame:
    """The (batch_id, rows) records of non-empty micro-batches."""
    return read_or_empty(spark, counts_table, "batch_id long, rows long").select("batch_id", "rows")


def run_until_caught_up(query: StreamingQuery, batches_with_data: int | None = None,
                        poll_seconds: float = 0.1) -> None:
    """Process everything that has landed, then stop (for backfills and finite runs).

    The query counts as caught up once it is idle and found no new data; one
    with a run-once trigger simply runs to its end. With ``batches_with_data``
    it is stopped early, once so many batches with data are committed.
    """
    try:
        while query.isActive and query.exception() is None:
            status = query.status
            idle = not status["isTriggerActive"]
            done = sum(1 for p in query.recentProgress if p["numInputRows"] > 0)
            if idle and batches_with_data is not None and done >= batches_with_data:
                break
            if idle and query.recentProgress and not status["isDataAvailable"]:
                break
            time.sleep(poll_seconds)
    finally:
        query.stop()
    exc = query.exception()
    if exc is not None:
        raise exc

