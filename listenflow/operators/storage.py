"""Maintenance of the stored plays table: replay clean-up, label audit, merge of new events."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenflow import schemas
from listenflow.functions import FALLBACK_SCORES, label_mood, session_text
from listenflow.operators.sessions import sessionize


def dedupe_replayed_plays(plays: DataFrame) -> DataFrame:
    """Drop copies stored by a log replay: per event_id keep the row with the smallest id.

    Rows without an event_id are all kept. Only the (event_id, id) pairs are
    aggregated, map-side first, to find the events stored more than once and
    their first id; that set is small (one row per replayed event, however
    often it was replayed), so the table is filtered against it without
    shuffling its other columns when Spark finds it small enough to broadcast.
    """
    copies = (plays.where(F.col("event_id").isNotNull())
              .groupBy("event_id").agg(F.count(F.lit(1)).alias("_n"), F.min("id").alias("_first_id"))
              .where(F.col("_n") > 1).select("event_id", "_first_id"))
    joined = plays.join(copies, on="event_id", how="left")
    kept = joined.where(F.col("_first_id").isNull() | (F.col("id") == F.col("_first_id")))
    return kept.select(*plays.columns)


def with_row_id(plays: DataFrame, name: str = "id") -> DataFrame:
    """Give each stored play an id from its log position: partition in the high bits, then offset.

    It is unique, stays the same when the log is replayed, and differs between the
    copies of an event that was sent twice.
    """
    return plays.withColumn(name, F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset"))


def audit_mood_labels(plays: DataFrame) -> DataFrame:
    """Plays whose stored label differs from the consumer's rule on their stored valence."""
    expected = label_mood("valence")
    return (plays.select("id", "valence", "mood_label", expected.alias("expected_label"))
            .where(~F.col("mood_label").eqNullSafe(F.col("expected_label"))))


def repair_plays(plays: DataFrame) -> DataFrame:
    """The plays without replayed copies, labelled by the consumer's rule, each with its listening session's start as session id.

    Repairing them again changes nothing. Plays without a time have no session.
    """
    kept = dedupe_replayed_plays(plays).withColumn("mood_label", label_mood("valence"))
    placed = sessionize(kept, name="_start").withColumn("session_id", session_text("_start"))
    return placed.select(*plays.columns)


def with_play_date(plays: DataFrame, name: str = "play_date") -> DataFrame:
    """Add the UTC calendar date of the play (NULL when the time is NULL)."""
    days = F.floor(F.unix_micros("played_at") / F.lit(86_400_000_000)).cast("int")
    return plays.withColumn(name, F.date_from_unix_date(days))


def events_to_stored_rows(events: DataFrame) -> DataFrame:
    """Decoded events (with played_at and mood_label) in the stored table's layout, without id.

    Scores are widened exactly to double; the epoch time is not stored.
    """
    cols = []
    for f in schemas.LISTENING_LOG.fields:
        if f.name == "id":
            continue
        if f.name == "session_id" and "session_id" not in events.columns:
            cols.append(F.lit(None).cast("string").alias("session_id"))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return events.select(*cols)


def first_record_per_event(decoded: DataFrame) -> DataFrame:
    """Per non-NULL event_id, the fields of its record with the smallest (partition, offset)."""
    fields = [c for c in decoded.columns if c not in ("partition", "offset", "event_id")]
    first = F.min(F.struct("partition", "offset", *fields)).alias("_r")
    return (decoded.where(F.col("event_id").isNotNull())
            .groupBy("event_id").agg(first)
            .select("event_id", *[F.col("_r")[c].alias(c) for c in fields]))


def new_stored_rows(stored: DataFrame, decoded: DataFrame, first_id: int) -> DataFrame:
    """Events not stored yet, in the stored layout, with fresh ids from ``first_id`` upwards.

    ``decoded`` holds decoded records with played_at and mood_label. Ids are
    unique but not consecutive (partition number in the high bits).
    """
    firsts = first_record_per_event(decoded)
    # Look the (small) set of candidate ids up in the stored table rather than
    # shuffling every stored id: the semi join can broadcast the candidates.
    already = (stored.select("event_id").join(firsts.select("event_id"), on="event_id", how="left_semi")
               .distinct())
    missing = firsts.join(already, on="event_id", how="left_anti")
    rows = events_to_stored_rows(missing)
    return rows.select((F.monotonically_increasing_id() + F.lit(first_id)).alias("id"), *rows.columns)


def rescore_fallback_plays(plays: DataFrame, features: DataFrame) -> DataFrame:
    """The plays stored with the default scores whose track has usable ones by now, with these and their mood label.

    ``features`` has one row for each (title, artist). Scores are rounded to single precision, as the log carries them.
    """
    default = reduce(and_, [F.col(name) == value for name, value in FALLBACK_SCORES.items()])
    usable = features.where(~F.col("is_fallback"))
    found = usable.select(*[F.col(name).alias(f"_{name}") for name in ("track_name", "artist")],
                          F.struct(*[F.col(name).cast("float").cast("double").alias(name) for name in FALLBACK_SCORES]).alias("_scores"))
    same = plays["track_name"].eqNullSafe(found["_track_name"]) & plays["artist"].eqNullSafe(found["_artist"])
    scored = plays.where(default).join(found, same).drop("_track_name", "_artist")
    scored = scored.withColumns({name: F.col("_scores")[name] for name in FALLBACK_SCORES}).drop("_scores")
    return scored.withColumn("mood_label", label_mood("valence")).select(*plays.columns)


#: What a stored play and a log record of the same event have in common.
COMPARED = ["track_id", "track_name", "artist", "album", "duration_ms", "played_at", "source", "listener_id", *FALLBACK_SCORES]


def reconcile(decoded: DataFrame, stored: DataFrame) -> DataFrame:
    """For each event of the log: its records, its stored rows, and whether they agree.

    ``status`` is missing (not stored), changed (a stored row equals no record of the event), repeated (stored more than once) or
    stored. Equal rows are counted before anything is compared, so neither an event that was sent
    very often nor a join of copies with copies costs much; NULL equals NULL and NaN equals NaN.
    """
    side = lambda rows, log: rows.where(F.col("event_id").isNotNull()).select(
        "event_id", *[F.col(name).cast("double").alias(name) if name in FALLBACK_SCORES else name for name in COMPARED],
        F.lit(log).alias("records"), F.lit(1 - log).alias("rows"))
    versions = side(decoded, 1).union(side(stored, 0)).groupBy("event_id", *COMPARED).agg(
        F.sum("records").alias("records"), F.sum("rows").alias("rows"))
    events = versions.groupBy("event_id").agg(
        F.sum("records").alias("log_records"), F.sum("rows").alias("stored_rows"),
        F.max((F.col("rows") > 0) & (F.col("records") == 0)).alias("changed"))
    status = (F.when(F.col("stored_rows") == 0, "missing").when(F.col("changed"), "changed")
              .when(F.col("stored_rows") > 1, "repeated").otherwise("stored"))
    return events.where("log_records > 0").select("event_id", "log_records", "stored_rows", status.alias("status"))
