"""Listening sessions kept current while plays arrive in any order.

The state is a table of sessions, each with its first and last play. A micro-batch adds the sessions of its own plays;
sessions of one listener that lie at most the gap apart are one, so a late play that connects two leaves one
in their place. The table is therefore the same however the log is cut into batches, and a play dated far ahead
changes no other session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listenflow.operators import events
from listenflow.operators.sessions import SESSION_GAP_MINUTES, sessionize
from listenflow.sources.running import MergedTable, Versions, complete_folders

SESSIONS = ("listener_id long, session_start timestamp, last_played_at timestamp, plays long, sum_valence double, "
            "n_valence long, appended_at timestamp")
PLAYS = "partition int, offset long, listener_id long, played_at timestamp"


def merge_sessions(sessions: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Join a listener's sessions that overlap or lie at most ``gap_minutes`` apart.

    However busy a listener is, a day holds at most 48 sessions of a table, so the rows of one listener are few.
    """
    in_order = Window.partitionBy("listener_id").orderBy("session_start").rowsBetween(Window.unboundedPreceding, -1)
    until = F.max("last_played_at").over(in_order)
    apart = until.isNull() | (F.unix_micros("session_start") - F.unix_micros(until) > gap_minutes * 60_000_000)
    so_far = Window.partitionBy("listener_id").orderBy("session_start").rowsBetween(Window.unboundedPreceding, 0)
    opened = sessions.withColumn("_opens", F.when(apart, F.col("session_start"))).withColumn("_start", F.max("_opens").over(so_far))
    return opened.groupBy("listener_id", F.col("_start").alias("session_start")).agg(
        F.max("last_played_at").alias("last_played_at"),
        *[F.sum(name).alias(name) for name in ("plays", "sum_valence", "n_valence")], F.max("appended_at").alias("appended_at"))


def sessions_of(plays: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """The sessions of a batch of plays, in the layout of the table; plays without a time are in none."""
    return (sessionize(plays.where(F.col("played_at").isNotNull()), gap_minutes=gap_minutes)
            .groupBy("listener_id", "session_start")
            .agg(F.max("played_at").alias("last_played_at"), F.count(F.lit(1)).alias("plays"),
                 F.sum(F.col("valence").cast("double")).alias("sum_valence"), F.count("valence").alias("n_valence"),
                 F.max("appended_at").alias("appended_at")))


def session_table(work_dir: str, gap_minutes: int = SESSION_GAP_MINUTES) -> MergedTable:
    """The table of sessions that :func:`keep_sessions` keeps under a folder."""
    return MergedTable(f"{work_dir}/sessions", SESSIONS, lambda rows: merge_sessions(rows, gap_minutes))


def keep_sessions(records: DataFrame, work_dir: str, checkpoint: str, trigger: dict | None = None,
                  gap_minutes: int = SESSION_GAP_MINUTES) -> StreamingQuery:
    """Keep the session table, and the log positions and times of all plays, current from a stream of log records."""
    table, played = session_table(work_dir, gap_minutes), Versions(f"{work_dir}/plays")
    decoded = events.decode_events(records.withColumnRenamed("timestamp", "appended_at"), keep=["partition", "offset", "appended_at"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            played.write(batch.select("partition", "offset", "listener_id", "played_at"), batch_id, keep=None)
            table.add(sessions_of(batch, gap_minutes), batch_id)
        finally:
            batch.unpersist()

    writer = events.with_played_at(decoded).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_sessions(spark: SparkSession, work_dir: str, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Each listener's sessions so far, the latest ones included: first and last play, plays and mean valence."""
    valence = F.when(F.col("n_valence") > 0, F.col("sum_valence") / F.col("n_valence")).alias("avg_valence")
    return session_table(work_dir, gap_minutes).read(spark).select("listener_id", "session_start", "last_played_at", "plays", valence)


def read_closed_sessions(spark: SparkSession, work_dir: str, gap_minutes: int = SESSION_GAP_MINUTES,
                         lateness_minutes: int = 60) -> DataFrame:
    """The sessions that are over: the log has gone on for the gap and the allowed lateness since the last play.

    The clock is the time at which records were appended to the log, which a wrong play time doesn't move. A play that comes even
    later still counts: its session changes, or opens again.
    """
    sessions = session_table(work_dir, gap_minutes).read(spark)
    clock = sessions.agg(F.max("appended_at").alias("clock"))
    open_for = (gap_minutes + lateness_minutes) * 60_000_000
    closed = sessions.join(clock, F.unix_micros("clock") - F.unix_micros("last_played_at") > open_for)
    return closed.select("listener_id", "session_start", "last_played_at", "plays")


def assign_sessions(plays: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each play (partition, offset, listener_id, played_at) with the start of the session that holds it.

    Both sides meet by listener and hour, so a busy listener's plays are spread over many tasks. A session
    has a play in nearly every hour it lasts, so it isn't repeated more often than it has plays.
    """
    hour = lambda time: F.floor(F.unix_seconds(time) / 3600)
    spans = sessions.select(F.col("listener_id").alias("_listener"), "session_start", "last_played_at",
                            F.explode(F.sequence(hour("session_start"), hour("last_played_at"))).alias("_hour"))
    held = (plays["listener_id"].eqNullSafe(spans["_listener"]) & (hour(plays["played_at"]) == spans["_hour"])
            & plays["played_at"].between(spans["session_start"], spans["last_played_at"]))
    return plays.join(spans, held, "left").select("partition", "offset", "listener_id", "played_at", "session_start")


def read_play_sessions(spark: SparkSession, work_dir: str, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Every log record's play time and session start, by the sessions as they are now."""
    paths = [f"{work_dir}/plays/batch_id={i}" for i in complete_folders(spark, f"{work_dir}/plays")]
    plays = spark.read.schema(PLAYS).parquet(*paths) if paths else spark.createDataFrame([], PLAYS)
    return assign_sessions(plays, session_table(work_dir, gap_minutes).read(spark))
