"""Dashboard reports kept current as log records arrive.

The single reports keep their mergeable partial results (counts and sums per
artist, label or hour, the newest candidate) in Spark's state store through
a complete-mode streaming aggregation, and write the report anew after
every micro-batch. ``refresh_reports`` keeps all dashboard reports from one
pass over the log, starting from the plays already stored: each micro-batch adds its
partial results to tables that merge them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from listenflow.functions import local_hour
from listenflow.operators import reports
from listenflow.sources.running import MergedTable, Versions, complete_folders


def _mean(total: str, count: str):
    return F.when(F.col(count) > 0, F.col(total) / F.col(count))


def artist_partials(plays: DataFrame) -> DataFrame:
    """Per artist: plays, and sums and counts of non-NULL valence and energy."""
    return plays.groupBy("artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum(F.col("valence").cast("double")).alias("sum_valence"), F.count("valence").alias("n_valence"),
        F.sum(F.col("energy").cast("double")).alias("sum_energy"), F.count("energy").alias("n_energy"))


def merge_artist_partials(parts: DataFrame) -> DataFrame:
    return parts.groupBy("artist").agg(*[F.sum(c).alias(c) for c in
                                         ["plays", "sum_valence", "n_valence", "sum_energy", "n_energy"]])


def summary_from_artists(parts: DataFrame) -> DataFrame:
    """Plays, distinct non-NULL artists, and the means, from per-artist partials."""
    totals = parts.agg(
        F.coalesce(F.sum("plays"), F.lit(0)).cast("long").alias("total_tracks"),
        F.count("artist").cast("long").alias("unique_artists"),
        F.sum("sum_valence").alias("sv"), F.sum("n_valence").alias("nv"),
        F.sum("sum_energy").alias("se"), F.sum("n_energy").alias("ne"))
    return totals.select("total_tracks", "unique_artists",
                         _mean("sv", "nv").alias("avg_valence"), _mean("se", "ne").alias("avg_energy"))


def top_from_artists(parts: DataFrame, k: int = reports.TOP_ARTISTS) -> DataFrame:
    return (parts.select("artist", F.col("plays").cast("long").alias("plays"))
            .orderBy(F.desc("plays"), F.asc_nulls_first("artist")).limit(k))


def label_partials(plays: DataFrame) -> DataFrame:
    return plays.groupBy("mood_label").agg(F.count(F.lit(1)).alias("count"))


def distribution_from_labels(parts: DataFrame) -> DataFrame:
    total = F.sum("count").over(Window.partitionBy())
    return (parts.select("mood_label", F.col("count").cast("long").alias("count"))
            .withColumn("share", (F.col("count") / total).cast("double"))
            .orderBy(F.desc("count"), F.asc("mood_label")))


def hour_partials(plays: DataFrame) -> DataFrame:
    return plays.groupBy(local_hour("played_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum(F.col("valence").cast("double")).alias("sum_valence"), F.count("valence").alias("n_valence"))


def peak_hours_from_hours(parts: DataFrame) -> DataFrame:
    return (parts.select("hour", F.col("plays").cast("long").alias("plays"),
                         _mean("sum_valence", "n_valence").alias("avg_mood"))
            .orderBy(F.asc_nulls_last("hour")))


LATEST_COLUMNS = ["track_name", "artist", "album", "mood_label", "valence", "energy", "played_at"]


def newest_key(payload: list[str]):
    """A struct whose maximum is the newest play: NULL times and event ids rank newest."""
    return F.struct(
        F.col("played_at").isNull().alias("a"), F.col("played_at").alias("b"),
        F.col("event_id").isNull().alias("c"), F.col("event_id").alias("d"),
        F.col("partition").alias("e"), F.col("offset").alias("f"),
        F.struct(*[F.col(c) for c in payload]).alias("row"))


def latest_partial(plays: DataFrame) -> DataFrame:
    return plays.agg(F.max(newest_key(LATEST_COLUMNS)).alias("newest"))


def latest_from_partial(parts: DataFrame) -> DataFrame:
    row = parts.where(F.col("newest").isNotNull()).select(F.col("newest")["row"].alias("r"))
    cols = []
    for c in LATEST_COLUMNS:
        v = F.col("r")[c]
        cols.append(v.cast("double").alias(c) if c in ("valence", "energy") else v.alias(c))
    return row.select(*cols)


def keep_report(aggregated: DataFrame, to_report: Callable[[DataFrame], DataFrame], report_path: str,
                checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run a streaming aggregation in complete mode and write its report anew after each micro-batch.

    ``Versions(report_path)`` reads the newest one.
    """

    report = Versions(report_path)

    def rewrite(state: DataFrame, batch_id: int) -> None:
        report.write(to_report(state).coalesce(1), batch_id)

    writer = (aggregated.writeStream.outputMode("complete").foreachBatch(rewrite)
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# --- all reports from one pass ---------------------------------------------------------

REPORT_NAMES = ["top_artists", "summary_stats", "mood_distribution", "peak_hours", "latest_play",
                "recent_plays", "mood_timeline"]

#: What tells plays apart: the stored ones by id, those from the log by their position.
PLAY_IDS = ["id", "partition", "offset"]
PLAY = ("id long, partition int, offset long, event_id long, played_at timestamp, track_name string, artist string, "
        "album string, mood_label string, valence double, energy double, source string")
_PLAY_COLUMNS = [field.split()[0] for field in PLAY.split(", ")]


def _report_plays(plays: DataFrame) -> DataFrame:
    """Stored plays or decoded log records in one layout, scores widened to double."""
    missing = {name: F.lit(None) for name in PLAY_IDS if name not in plays.columns}
    return plays.withColumns(missing).select(*_PLAY_COLUMNS).to(StructType.fromDDL(PLAY))


def _newest_rows(plays: DataFrame) -> DataFrame:
    return plays.orderBy(F.desc_nulls_first("played_at"), F.desc_nulls_first("event_id"),
                         *[F.desc(name) for name in PLAY_IDS]).limit(reports.RECENT_PLAYS)


#: The partial results of a set of plays: how to make them, how to merge them, and their layout.
_TOTALS = {
    "artists": (artist_partials, merge_artist_partials,
                "artist string, plays long, sum_valence double, n_valence long, sum_energy double, n_energy long"),
    "labels": (label_partials, lambda parts: parts.groupBy("mood_label").agg(F.sum("count").alias("count")),
               "mood_label string, count long"),
    "hours": (hour_partials, lambda parts: parts.groupBy("hour").agg(
        *[F.sum(name).alias(name) for name in ("plays", "sum_valence", "n_valence")]),
        "hour int, plays long, sum_valence double, n_valence long"),
    "newest": (_newest_rows, _newest_rows, PLAY),
}


def not_stored(plays: DataFrame, history: DataFrame) -> DataFrame:
    """The plays whose event isn't in ``history``; those without an event id all count as new.

    Only the part of the history with event ids in the range of the plays' is read.
    """
    low, high = plays.agg(F.min("event_id"), F.max("event_id")).first()
    if low is None:
        return plays
    known = history.where(F.col("event_id").between(low, high)).select("event_id")
    known = known.join(plays.select("event_id"), "event_id", "left_semi").distinct()
    return plays.join(known, "event_id", "left_anti")


def refresh_reports(plays_stream: DataFrame, work_dir: str, checkpoint: str, trigger: dict | None = None,
                    history: DataFrame | None = None) -> StreamingQuery:
    """Keep the seven dashboard reports current, starting from the stored plays in ``history``.

    Per micro-batch: plays whose event is already stored are left out, the others are
    written to ``plays`` (the mood timeline reads them beside the history), their partial results are added
    to the totals, and the other six reports are written anew from these.
    """
    totals = {name: MergedTable(f"{work_dir}/totals/{name}", schema, merge) for name, (_, merge, schema) in _TOTALS.items()}
    report = {name: Versions(f"{work_dir}/reports/{name}") for name in REPORT_NAMES}
    plays = Versions(f"{work_dir}/plays")
    if history is not None:
        history = _report_plays(history)
        for name, (make, _, schema) in _TOTALS.items():
            totals[name].start(make(history).to(StructType.fromDDL(schema)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = _report_plays(batch).persist()
        try:
            plays.write(batch if history is None else not_stored(batch, history), batch_id, keep=None)
            new = spark.read.schema(PLAY).parquet(f"{plays.path}/batch_id={batch_id}")
            for name, (make, _, schema) in _TOTALS.items():
                totals[name].add(make(new).to(StructType.fromDDL(schema)), batch_id)
            now = {name: table.read(spark) for name, table in totals.items()}
            for name, rows in {
                "top_artists": top_from_artists(now["artists"]), "summary_stats": summary_from_artists(now["artists"]),
                "mood_distribution": distribution_from_labels(now["labels"]), "peak_hours": peak_hours_from_hours(now["hours"]),
                "latest_play": reports.latest_play(now["newest"], columns=LATEST_COLUMNS),
                "recent_plays": reports.recent_plays(now["newest"]),
            }.items():
                report[name].write(rows.coalesce(1), batch_id)
        finally:
            batch.unpersist()

    writer = plays_stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_report(spark: SparkSession, work_dir: str, name: str, history: DataFrame | None = None) -> DataFrame:
    """A report kept by :func:`refresh_reports`; the mood timeline takes the same ``history`` as that."""
    if name != "mood_timeline":
        return Versions(f"{work_dir}/reports/{name}").read(spark)
    paths = [f"{work_dir}/plays/batch_id={i}" for i in complete_folders(spark, f"{work_dir}/plays")]
    plays = spark.read.schema(PLAY).parquet(*paths) if paths else spark.createDataFrame([], PLAY)
    return reports.mood_timeline(plays if history is None else _report_plays(history).union(plays), PLAY_IDS)
