"""Event-log operators: decode, quarantine, encode, and the consumer's derivations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listenflow import schemas
from listenflow.functions import derive_played_at, epoch_seconds, label_mood, label_mood_documented
from listenflow.functions.json_fields import json_fields, typed_value
from listenflow.functions.replies import json_object_text


def payload_text(value: str = "value"):
    """A record's payload as UTF-8 text."""
    return F.col(value).cast("string")


def decode_events(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode each record's JSON payload against the fixed play-event schema.

    One row per record. A field that is absent, null or of the wrong type is
    NULL on its own; a payload that is not a JSON object gives a row of
    NULLs, which is kept (it is stored and counted like any other play).
    ``keep`` lists record columns to carry along (default partition, offset).
    """
    keep = ["partition", "offset"] if keep is None else keep
    text = F.when(json_object_text(payload_text()).isNotNull(), payload_text())
    decoded = records.select(*keep, text.alias("_text")).withColumn("_e", json_fields(F.col("_text"), schemas.EVENT_FIELDS))
    return decoded.select(*keep, *[typed_value(F.col("_e")[f.name], f.dataType).alias(f.name) for f in schemas.PLAY_EVENT.fields])


def bad_messages(records: DataFrame) -> DataFrame:
    """Records whose payload is not one JSON object, with position, append time and text."""
    text = payload_text()
    return (records.select("partition", "offset", "timestamp", text.alias("value_text"))
            .where(json_object_text(F.col("value_text")).isNull()))


def with_played_at(events: DataFrame, epoch: str = "timestamp", name: str = "played_at") -> DataFrame:
    """Add the whole-second UTC play time derived from the epoch seconds."""
    return events.withColumn(name, derive_played_at(epoch))


def with_mood_label(events: DataFrame, valence: str = "valence", documented: bool = False) -> DataFrame:
    """Add ``mood_label`` from valence (the consumer's rule, or the documented table)."""
    rule = label_mood_documented if documented else label_mood
    return events.withColumn("mood_label", rule(valence))


def encode_events(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Encode play events as UTF-8 JSON messages; NULL fields are written as null.

    The input needs the eleven wire fields plus ``event_id`` and
    ``listener_id``; the message holds them in that order.
    """
    keep = keep or []
    body = F.to_json(F.struct(*[F.col(f) for f in schemas.EVENT_FIELDS]), {"ignoreNullFields": "false"})
    numbers = "|".join(f.name for f in schemas.PLAY_EVENT.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType)))
    body = F.regexp_replace(body, rf'(?<!\\)"({numbers})":"(NaN|-?Infinity)"', '"$1":$2')
    return events.select(*keep, F.encode(body, "UTF-8").alias("value"))


def project_tracks(batch: DataFrame) -> DataFrame:
    """The stored layout of a consumed batch: the poll-time epoch and scratch columns dropped."""
    return batch.select("id", *schemas.STORED_PLAY_COLUMNS)


def stored_plays_as_events(plays: DataFrame) -> DataFrame:
    """Stored plays in message form: epoch seconds from played_at, scores as single precision."""
    cols = []
    for f in schemas.PLAY_EVENT.fields:
        if f.name == "timestamp":
            cols.append(epoch_seconds("played_at").alias("timestamp"))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    others = [c for c in plays.columns if c not in schemas.EVENT_FIELDS]
    return plays.select(*others, *cols)
