"""Change detection on a stream of polls, remembering each listener's last track across micro-batches.

The state is a table with one row for each listener: the newest poll seen, by (poll time, poll id), and its track. It starts
from the saved last tracks and never expires. A poll not newer than the state (a late poll, or one delivered again) is
ignored. Within a batch the polls are scanned in time buckets, so a busy listener is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listenflow import schemas
from listenflow.operators import polls
from listenflow.operators.changes import EVENT_ORDER, drop_repeats_after, trim_saved_track
from listenflow.sources import append_batch, read_or_empty
from listenflow.sources.running import MergedTable

STATE = "listener_id long, newest struct<polled_at timestamp, poll_id long, track_id string>"


def last_tracks(work_dir: str) -> MergedTable:
    """The state that :func:`track_changes_stream` keeps under a folder."""
    return MergedTable(f"{work_dir}/last_tracks", STATE, lambda rows: rows.groupBy("listener_id").agg(F.max("newest").alias("newest")))


def changes_since(resolved: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of resolved polls: those newer than the state whose track differs from the one before, and the polls' own state."""
    known = state.select("listener_id", F.col("newest").alias("_newest"))
    newest = F.col("_newest")
    later = F.coalesce(F.struct(*EVENT_ORDER) > F.struct(newest["polled_at"].alias("polled_at"), newest["poll_id"].alias("poll_id")),
                       F.lit(True))
    new = resolved.join(known, "listener_id", "left").where(newest["polled_at"].isNull() | later).drop("_newest")
    kept = drop_repeats_after(new, state.select("listener_id", F.col("newest.track_id").alias("track_id")))
    return kept, new.groupBy("listener_id").agg(F.max(F.struct(*EVENT_ORDER, "track_id")).alias("newest"))


def track_changes_stream(poll_stream: DataFrame, saved_state: DataFrame, work_dir: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Start change detection; kept events go to ``events`` under the work folder, one folder for each batch."""
    table = last_tracks(work_dir)
    first = F.struct(F.lit(None).cast("timestamp").alias("polled_at"), F.lit(None).cast("long").alias("poll_id"),
                     trim_saved_track(F.col("last_track_id")).alias("track_id"))
    table.start(saved_state.select("listener_id", first.alias("newest")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        resolved = polls.resolve_plays(batch).persist()
        try:
            kept, state = changes_since(resolved, table.read(batch.sparkSession, before=batch_id))
            append_batch(kept.select(*schemas.POLL_EVENT_COLUMNS), f"{work_dir}/events", batch_id)
            table.add(state, batch_id)
        finally:
            resolved.unpersist()

    writer = poll_stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_track_changes(spark: SparkSession, work_dir: str) -> DataFrame:
    """The events kept so far."""
    schema = ("poll_id long, listener_id long, polled_at timestamp, track_id string, track_name string, artist string, "
              "album string, duration_ms long, source string")
    return read_or_empty(spark, f"{work_dir}/events", schema).select(*schemas.POLL_EVENT_COLUMNS)
