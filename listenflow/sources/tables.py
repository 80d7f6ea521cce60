"""Readers of the landed tables, batch and streaming, always with explicit schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from listenflow import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed player snapshots, one row per poll (copies included)."""
    return _read(spark, tables_dir, "polls", schemas.POLLS)


def read_landed_polls(spark: SparkSession, path: str, fmt: str = "json", stream: bool = False,
                      max_files: int | None = None) -> DataFrame:
    """Player snapshots landed as files (JSON lines by default), batch or stream, with the fixed schema."""
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(schemas.POLLS)
    if stream and max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.format(fmt).load(path)


def read_play_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event log as landed records with the Kafka record columns."""
    return _read(spark, tables_dir, "play_messages", schemas.LOG_RECORD)


def read_mood_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw model replies."""
    return _read(spark, tables_dir, "mood_responses", schemas.MOOD_RESPONSES)


def read_listening_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored plays table."""
    return _read(spark, tables_dir, "listening_log", schemas.LISTENING_LOG)


def register_plays_view(spark: SparkSession, tables_dir: str, name: str = "tracks") -> DataFrame:
    """Expose the stored plays to SQL as a temporary view (``spark.sql("SELECT ... FROM tracks")``)."""
    plays = read_listening_log(spark, tables_dir)
    plays.createOrReplaceTempView(name)
    return plays


def read_last_track_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The producer's saved last-track state."""
    return _read(spark, tables_dir, "last_track_state", schemas.LAST_TRACK_STATE)


def _is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _stream(spark: SparkSession, tables_dir: str, name: str, schema, max_files: int | None) -> DataFrame:
    path = table_path(tables_dir, name)
    # Files removed (by log retention) before they are read are skipped, like lost offsets.
    reader = spark.readStream.schema(schema).option("ignoreMissingFiles", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if _is_dir(spark, path):
        # A table folder: its files are picked up as they land.
        return reader.parquet(path)
    # A single-file table: a file stream needs a folder, so the file is picked by name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def stream_play_messages(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """The landed event log as a stream (files appear as they land)."""
    return _stream(spark, tables_dir, "play_messages", schemas.LOG_RECORD, max_files)


def stream_polls(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Landed player snapshots as a stream."""
    return _stream(spark, tables_dir, "polls", schemas.POLLS, max_files)


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A folder of Parquet files that a job may not have written yet; without it, no rows.

    Only a missing folder counts as empty; any other error is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_event_log(spark: SparkSession, bootstrap: str, topic: str,
                   max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the event-log topic from the earliest offset.

    Lost offsets (expired by retention) are skipped rather than failing the
    query. Needs the Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def read_event_log_files(spark: SparkSession, path: str, stream: bool = False,
                         max_files: int | None = None) -> DataFrame:
    """A log folder of Parquet records with the Kafka record columns."""
    if stream:
        reader = spark.readStream.schema(schemas.LOG_RECORD).option("ignoreMissingFiles", "true")
        if max_files:
            reader = reader.option("maxFilesPerTrigger", str(max_files))
        return reader.parquet(path)
    return spark.read.schema(schemas.LOG_RECORD).parquet(path)
