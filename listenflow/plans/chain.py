"""The whole chain in one run: snapshots to play events, the event log to stored plays, stored plays to dashboard reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listenflow import schemas
from listenflow.functions import local_hour
from listenflow.operators import reports
from listenflow.plans import producer
from listenflow.session import prepare, run_dir
from listenflow.sources import read_event_log_files, read_play_messages, stream_play_messages
from listenflow.sources.running import Versions, complete_folders
from listenflow.streaming import consumer

REPORTS = {
    "top_artists": reports.top_artists,
    "mood_distribution": reports.mood_distribution,
    "peak_hours": reports.peak_hours,
    "summary_stats": reports.summary_stats,
    "latest_play": reports.latest_play,
    "recent_plays": reports.recent_plays,
    "mood_timeline": reports.mood_timeline,
}


def append_new_events(spark: SparkSession, tables_dir: str, work_dir: str) -> str:
    """Publish the new play events behind the log's records, once, and save the last tracks; returns their folder.

    They get a log partition of their own, with each event's id as its position.
    """
    log = f"{work_dir}/new_records"

    def publish(messages: DataFrame) -> None:
        last = read_play_messages(spark, tables_dir).agg(F.max("partition")).first()[0]
        records = messages.select(
            F.lit(None).cast("binary").alias("key"), "value", F.lit("plays").alias("topic"),
            F.lit(0 if last is None else last + 1).alias("partition"), F.col("event_id").alias("offset"),
            F.col("polled_at").alias("timestamp"), F.lit(0).alias("timestampType"))
        records.select(*schemas.LOG_RECORD.names).write.mode("overwrite").parquet(f"{log}/batch_id=0")

    # A stream that has read these files must find them again after a stop, not new ones with the same events.
    published = bool(complete_folders(spark, log))
    producer.produce_play_events(spark, tables_dir, f"{work_dir}/producer", publish=(lambda _: None) if published else publish)
    return f"{log}/batch_id=0"


def report_lines(plays: DataFrame) -> DataFrame:
    """Four reports in one layout: report, position, item, plays and mean valence."""

    def lines(report: str, item: Column, order: list[Column], first: int | None = None) -> DataFrame:
        groups = plays.groupBy(item.alias("item")).agg(F.count(F.lit(1)).alias("plays"), F.avg("valence").alias("avg_valence"))
        groups = groups.orderBy(*order).limit(first) if first else groups
        position = F.row_number().over(Window.partitionBy("report").orderBy(*order))
        return (groups.withColumn("report", F.lit(report)).withColumn("position", position)
                .select("report", "position", F.col("item").cast("string").alias("item"), "plays", "avg_valence"))

    summary = plays.agg(F.count(F.lit(1)).alias("plays"), F.avg("valence").alias("avg_valence")).select(
        F.lit("summary_stats").alias("report"), F.lit(1).alias("position"), F.lit(None).cast("string").alias("item"), "plays", "avg_valence")
    most = F.desc("plays")
    return reduce(DataFrame.union, [
        summary, lines("top_artists", F.col("artist"), [most, F.asc_nulls_first("item")], reports.TOP_ARTISTS),
        lines("mood_distribution", F.col("mood_label"), [most, F.asc("item")]),
        lines("peak_hours", local_hour("played_at"), [F.asc_nulls_last("item")])])


def snapshots_to_dashboard(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Publish the snapshots' new plays, store the whole log and write all seven reports; returns the lines of four.

    A run that was stopped can be repeated with the same work folder: events are published once, and the
    consumer goes on from its checkpoint.
    """
    prepare(spark)
    work = work_dir or run_dir(spark, "chain")
    new = append_new_events(spark, tables_dir, work)
    log = stream_play_messages(spark, tables_dir).union(read_event_log_files(spark, new, stream=True))
    consumer.run_until_caught_up(consumer.consume_play_log(log, f"{work}/plays", f"{work}/checkpoint", {"availableNow": True}))
    plays = consumer.read_stored_plays(spark, f"{work}/plays", keep_id=True)
    for name, report in REPORTS.items():
        Versions(f"{work}/reports/{name}").write(report(plays), 0)
    return report_lines(plays)
