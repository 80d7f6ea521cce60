"""Explicit schemas of every table, message and state the jobs use."""

from pyspark.sql import types as T

#: A track as the player API returns it.
TRACK = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("artists", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    T.StructField("album", T.StructType([T.StructField("name", T.StringType())])),
    T.StructField("duration_ms", T.LongType()),
])

#: One poll of a listener's player: what is playing now and the recent history.
POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("listener_id", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("now_playing", T.StructType([
        T.StructField("is_playing", T.BooleanType()),
        T.StructField("item", TRACK),
    ])),
    T.StructField("recent", T.StructType([
        T.StructField("items", T.ArrayType(T.StructType([
            T.StructField("played_at", T.StringType()),
            T.StructField("track", TRACK),
        ]))),
    ])),
])

#: A log record as a Kafka source delivers it.
LOG_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

#: The eleven wire fields of a play event, in message order.
WIRE_FIELDS = [
    "track_id", "track_name", "artist", "album", "duration_ms", "timestamp",
    "source", "valence", "energy", "danceability", "tempo",
]

#: The play-event message: eleven wire fields plus event and listener ids.
PLAY_EVENT = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("artist", T.StringType()),
    T.StructField("album", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("valence", T.FloatType()),
    T.StructField("energy", T.FloatType()),
    T.StructField("danceability", T.FloatType()),
    T.StructField("tempo", T.FloatType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("listener_id", T.LongType()),
])

EVENT_FIELDS = [f.name for f in PLAY_EVENT.fields]

SCORES = ["valence", "energy", "danceability", "tempo"]

#: Raw model replies, one per call.
MOOD_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("artist", T.StringType()),
    T.StructField("response", T.StringType()),
])

#: The stored plays table.
LISTENING_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("artist", T.StringType()),
    T.StructField("album", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("played_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("valence", T.DoubleType()),
    T.StructField("energy", T.DoubleType()),
    T.StructField("danceability", T.DoubleType()),
    T.StructField("tempo", T.DoubleType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("mood_label", T.StringType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("listener_id", T.LongType()),
])

LOG_COLUMNS = [f.name for f in LISTENING_LOG.fields]

#: The same, kept in a folder for each play date.
DATED_LOG = T.StructType([*LISTENING_LOG.fields, T.StructField("play_date", T.DateType())])

#: The producer's saved change-detection state.
LAST_TRACK_STATE = T.StructType([
    T.StructField("listener_id", T.LongType()),
    T.StructField("last_track_id", T.StringType()),
    T.StructField("saved_at", T.TimestampType()),
])

#: A stored play's fields beside its id.
STORED_PLAY_COLUMNS = [
    "track_id", "track_name", "artist", "album", "duration_ms", "played_at", "source",
    "valence", "energy", "danceability", "tempo", "session_id", "mood_label",
    "event_id", "listener_id",
]

#: The stored plays table as the consumer writes it, partitioned by ``play_date``.
CONSUMED_PLAYS = T.StructType([
    T.StructField("id", T.LongType()),
    *[PLAY_EVENT[c] if c in EVENT_FIELDS else LISTENING_LOG[c] for c in STORED_PLAY_COLUMNS],
    T.StructField("play_date", T.DateType()),
])

#: Fields of a resolved play event taken from a poll.
POLL_EVENT_COLUMNS = [
    "poll_id", "listener_id", "polled_at", "track_id", "track_name", "artist",
    "album", "duration_ms", "source",
]
