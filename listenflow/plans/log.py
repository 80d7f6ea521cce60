"""Jobs over the event log: decoding, quarantine, and the consumer's derivations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listenflow.operators import events
from listenflow.session import prepare
from listenflow.sources import read_play_messages


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_play_messages(prepare(spark), tables_dir)


def decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log record decoded against the fixed event schema."""
    return events.decode_events(_records(spark, tables_dir))


def bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log records whose payload is not one JSON object."""
    return events.bad_messages(_records(spark, tables_dir))


def derive_played_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decoded event's whole-second UTC play time."""
    decoded = events.with_played_at(events.decode_events(_records(spark, tables_dir)))
    return decoded.select("partition", "offset", "timestamp", "played_at")


def label_mood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decoded event's mood label by the consumer's rule."""
    decoded = events.with_mood_label(events.decode_events(_records(spark, tables_dir)))
    return decoded.select("partition", "offset", "valence", "mood_label")


def label_mood_readme(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decoded event's mood label by the documented table."""
    decoded = events.with_mood_label(events.decode_events(_records(spark, tables_dir)), documented=True)
    return decoded.select("partition", "offset", "valence", "mood_label")
