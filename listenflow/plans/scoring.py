"""Scoring jobs: ask the model for tracks that lack a usable score, and retry failures.

The model is a caller-supplied scorer (see ``operators.enrichment.Scorer``);
every batch of replies is written out before it is parsed or joined, so a
recomputation never calls the model again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenflow import schemas
from listenflow.operators import enrichment

#: How often pairs whose replies all fell back are asked again.
DEFAULT_RETRY_ROUNDS = 3


def _with_response_ids(replies: DataFrame, first_id: int) -> DataFrame:
    return replies.select((F.monotonically_increasing_id() + F.lit(first_id)).alias("response_id"),
                          "requested_at", "track_name", "artist", "response")


def _next_id(responses: DataFrame) -> int:
    top = responses.agg(F.max("response_id")).first()[0]
    return (top or 0) + 1


def ask_model(spark: SparkSession, requests: DataFrame, responses: DataFrame, scorer: enrichment.Scorer,
              out_path: str, partitions: int = 8) -> DataFrame:
    """Send requests to the model, write the replies with fresh response ids, and read them back."""
    replies = enrichment.score_tracks(requests, scorer, partitions)
    _with_response_ids(replies, _next_id(responses)).write.mode("overwrite").parquet(out_path)
    return spark.read.schema(schemas.MOOD_RESPONSES).parquet(out_path)


def score_tracks(spark: SparkSession, requests: DataFrame, responses: DataFrame, scorer: enrichment.Scorer,
                 work_dir: str, partitions: int = 8) -> DataFrame:
    """Raw replies of the model for each request (NULL where the call failed)."""
    return ask_model(spark, requests, responses, scorer, f"{work_dir}/replies", partitions)


def score_unscored_tracks(spark: SparkSession, events: DataFrame, responses: DataFrame,
                          scorer: enrichment.Scorer, work_dir: str, partitions: int = 8) -> DataFrame:
    """Score the events' tracks that lack a usable reply and write the score table.

    The score table (one row per title and artist, as ``latest_track_features``)
    is written to ``work_dir/features`` and returned from there.
    """
    requests = enrichment.build_mood_requests(events, enrichment.parse_mood_responses(responses))
    replies = ask_model(spark, requests, responses, scorer, f"{work_dir}/replies", partitions)
    features = enrichment.latest_track_features(enrichment.parse_mood_responses(responses.unionByName(replies)))
    features.write.mode("overwrite").parquet(f"{work_dir}/features")
    return spark.read.parquet(f"{work_dir}/features")


def retry_fallback_scores(spark: SparkSession, responses: DataFrame, scorer: enrichment.Scorer, work_dir: str,
                          rounds: int = DEFAULT_RETRY_ROUNDS, partitions: int = 8) -> DataFrame:
    """Ask again for pairs whose replies all fell back, until usable or ``rounds`` is reached.

    Each round's replies are written to ``work_dir/replies/round=<n>``.
    Returns the new replies of all rounds, parsed, with the round number.
    """
    all_responses = responses
    written = []
    for n in range(rounds):
        todo = enrichment.fallback_tracks_to_retry(enrichment.parse_mood_responses(all_responses))
        if todo.isEmpty():
            break
        requests = todo.select(*enrichment.PAIR, enrichment.mood_prompt(F.col("track_name"), F.col("artist")).alias("prompt"))
        replies = ask_model(spark, requests, all_responses, scorer, f"{work_dir}/replies/round={n}", partitions)
        written.append(replies.withColumn("round", F.lit(n)))
        all_responses = all_responses.unionByName(replies)
    if not written:
        empty = spark.createDataFrame([], schemas.MOOD_RESPONSES).withColumn("round", F.lit(0))
        written = [empty]
    out = written[0]
    for w in written[1:]:
        out = out.unionByName(w)
    return enrichment.parse_mood_responses(out.drop("round")).join(out.select("response_id", "round"), "response_id")
