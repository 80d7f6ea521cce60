"""Backfill of the stored plays table from the event log, idempotent by event_id."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenflow import schemas
from listenflow.operators import events, storage
from listenflow.sources import read_or_empty


def stored_table(spark: SparkSession, base: DataFrame, appended_path: str) -> DataFrame:
    """The stored plays: the base table plus the rows appended by earlier backfills."""
    extra = read_or_empty(spark, appended_path, schemas.LISTENING_LOG)
    return base.unionByName(extra.select(*base.columns))


def backfill(spark: SparkSession, base: DataFrame, records: DataFrame, work_dir: str) -> DataFrame:
    """Append events whose event_id is not stored yet; quarantine records without one.

    New rows carry the decoded fields, played_at, mood_label, scores widened
    to double and ids above every stored id. Returns the whole stored table.
    """
    appended = f"{work_dir}/appended"
    quarantine = f"{work_dir}/quarantine"
    stored = stored_table(spark, base, appended)

    # The payload's epoch field is also called timestamp, so the record's append time is renamed.
    decoded = events.decode_events(records.withColumnRenamed("timestamp", "append_time"),
                                   keep=["partition", "offset", "append_time", "value"])
    decoded = events.with_mood_label(events.with_played_at(decoded))

    (decoded.where(F.col("event_id").isNull())
     .select("partition", "offset", F.col("append_time").alias("timestamp"),
             events.payload_text().alias("value_text"))
     .write.mode("overwrite").parquet(quarantine))

    max_id = stored.agg(F.max("id")).first()[0]
    first_id = (max_id or 0) + 1
    new_rows = storage.new_stored_rows(stored, decoded.drop("append_time", "value"), first_id)
    new_rows.write.mode("append").parquet(f"{appended}/run={uuid.uuid4().hex[:12]}")
    return stored_table(spark, base, appended)
