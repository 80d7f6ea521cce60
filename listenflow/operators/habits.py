"""What listeners make of their months, and which artists go together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenflow.functions import to_local_time
from listenflow.operators.sessions import sessionize

#: So many artists of a long session are paired with the others in one task.
ARTISTS_AT_ONCE = 256


def listening_recap(plays: DataFrame) -> DataFrame:
    """One row per listener and calendar month in local time: totals, new artists, favourites and mean valence.

    A favourite is what most plays have, the first in code point order of several; NULL is none. Plays are counted
    by what they have in common first, so a busy listener's months cost a row per track, not per play.
    """
    month = ["listener_id", "month"]
    counted = (plays.where(F.col("played_at").isNotNull())
               .withColumn("month", F.trunc(to_local_time("played_at").cast("date"), "month"))
               .groupBy(*month, "artist", "track_name", "mood_label")
               .agg(F.count(F.lit(1)).alias("plays"), F.sum("duration_ms").alias("ms"),
                    F.sum("valence").alias("valence"), F.count("valence").alias("valued")))

    def favourite(name: str, *of: str) -> DataFrame:
        groups = counted.dropna(subset=list(of)).groupBy(*month, *of).agg((-F.sum("plays")).alias("rank"))
        return groups.select(*month, F.struct("rank", *of).alias(name))

    artists = counted.groupBy(*month, "artist").agg(*[F.sum(name).alias(name) for name in ("plays", "ms", "valence", "valued")])
    first = F.min("month").over(Window.partitionBy("listener_id", "artist"))
    artists = artists.withColumn("new", F.when(F.col("artist").isNotNull() & (first == F.col("month")), 1).otherwise(0))
    parts = artists.withColumn("top_artist", F.when(F.col("artist").isNotNull(), F.struct(-F.col("plays"), "artist")))
    for part in (favourite("top_track", "track_name", "artist"), favourite("top_mood", "mood_label")):
        parts = parts.unionByName(part, allowMissingColumns=True)
    return parts.groupBy(*month).agg(
        F.sum("plays").alias("plays"), (F.sum("ms") / 60000.0).alias("minutes"), F.count("artist").alias("artists"),
        F.sum("new").alias("new_artists"), F.min("top_artist")["artist"].alias("top_artist"),
        F.min("top_track")["track_name"].alias("top_track"), F.min("top_track")["artist"].alias("top_track_artist"),
        F.min("top_mood")["mood_label"].alias("top_mood"),
        F.try_divide(F.sum("valence"), F.sum("valued")).alias("avg_valence"))


def artists_by_session(plays: DataFrame) -> DataFrame:
    """The artists of each listening session, once each.

    Plays without a listener or time are left out; those without an artist only hold their session together.
    """
    known = plays.select("listener_id", "artist", "played_at").dropna(subset=["listener_id", "played_at"])
    return sessionize(known).select("listener_id", "session_start", "artist").dropna().distinct()


def similar_artists(heard: DataFrame, top: int = 10, least_shared: int = 3) -> DataFrame:
    """For each artist, the ``top`` others with the largest share of common sessions, by :func:`artists_by_session`.

    The share is that of the sessions with both among those with either. Artists with fewer sessions than must be
    shared are left out before any are paired; pairs are counted where they arise, and a long session's
    are spread over several tasks.
    """
    session = ["listener_id", "session_start"]
    often = heard.groupBy("artist").agg(F.count(F.lit(1)).alias("sessions")).where(F.col("sessions") >= least_shared)
    heard = heard.join(often, "artist")
    parts = heard.groupBy(*session).agg(F.ceil(F.count(F.lit(1)) / ARTISTS_AT_ONCE).cast("int").alias("parts"))
    heard = heard.join(parts, session)
    left = heard.select(*session, F.pmod(F.hash("artist"), "parts").alias("part"), F.struct("artist", "sessions").alias("a"))
    right = heard.select(*session, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                         F.struct("artist", "sessions").alias("b"))
    pairs = (left.join(right, [*session, "part"]).where(F.col("a.artist") < F.col("b.artist")).groupBy("a", "b")
             .agg(F.count(F.lit(1)).alias("shared_sessions")).where(F.col("shared_sessions") >= least_shared))
    either = F.col("a.sessions") + F.col("b.sessions") - F.col("shared_sessions")
    names = [F.col("a.artist").alias("artist"), F.col("b.artist").alias("similar_artist")]
    swapped = [F.col("b.artist").alias("artist"), F.col("a.artist").alias("similar_artist")]
    ranked = pairs.select(F.inline(F.array(F.struct(*names), F.struct(*swapped))), "shared_sessions",
                          (F.col("shared_sessions") / either).alias("similarity"))
    best = Window.partitionBy("artist").orderBy(F.desc("similarity"), F.desc("shared_sessions"), "similar_artist")
    return ranked.withColumn("position", F.row_number().over(best)).where(F.col("position") <= top).select(
        "artist", "position", "similar_artist", "shared_sessions", "similarity")
