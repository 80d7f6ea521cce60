"""Parsing of the model's mood replies into four scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from listenflow.functions.json_fields import json_fields, typed_value

#: Scores used as a whole when a reply is unusable.
FALLBACK_SCORES = {"valence": 0.5, "energy": 0.5, "danceability": 0.5, "tempo": 100.0}
#: Keys a reply must hold to be usable.
REQUIRED_KEYS = ["valence", "energy"]

_STRICT = {"allowSingleQuotes": "false"}


def json_object_text(text) -> Column:
    """The text's JSON object, or NULL unless the text is exactly one JSON object.

    Standard JSON plus the literals NaN and Infinity; JSON white space may
    surround it. The text is wrapped as ``[text,0]`` and read as a JSON
    array: it parses to exactly two elements ending in the sentinel only when
    the text is one complete JSON value with nothing before or after it.
    """
    t = text if isinstance(text, Column) else F.col(text)
    wrapped = F.from_json(F.concat(F.lit("["), t, F.lit(",0]")), "array<string>", _STRICT)
    first = F.get(wrapped, 0)
    single = (F.size(wrapped) == 2) & (F.get(wrapped, 1) == F.lit("0"))
    return F.when(single & F.startswith(first, F.lit("{")), first)


def with_parsed_reply(df: DataFrame, reply: str, name: str = "parsed") -> DataFrame:
    """Add ``name``, a struct of the four scores and ``is_fallback``, parsing each reply once.

    The steps are separate projections, so the JSON text is read once per
    row instead of once per score.
    """
    df = df.withColumn("_reply_text", F.regexp_replace(reply, r"(?U)^\s+|\s+$", ""))
    df = df.withColumn("_reply_obj", json_object_text("_reply_text"))
    keys = F.call_function("json_object_keys", F.col("_reply_obj"))
    df = df.withColumn("_reply_ok", F.col("_reply_obj").isNotNull() & F.coalesce(
        F.array_contains(keys, REQUIRED_KEYS[0]) & F.array_contains(keys, REQUIRED_KEYS[1]), F.lit(False)))
    df = df.withColumn("_reply_json", json_fields(F.col("_reply_text"), list(FALLBACK_SCORES)))
    fields = [F.when(F.col("_reply_ok"), typed_value(F.col("_reply_json")[k], DoubleType())).otherwise(F.lit(v)).alias(k)
              for k, v in FALLBACK_SCORES.items()]
    df = df.withColumn(name, F.struct(*fields, (~F.col("_reply_ok")).alias("is_fallback")))
    return df.drop("_reply_text", "_reply_obj", "_reply_ok", "_reply_json")

