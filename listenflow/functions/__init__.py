"""Column expressions shared by the batch and streaming jobs."""

from listenflow.functions.mood import (
    MOOD_BADGES,
    MOOD_COLOURS,
    MOOD_THRESHOLDS,
    label_mood,
    label_mood_documented,
    mood_badge,
    mood_colour,
    mood_zone,
)
from listenflow.functions.replies import FALLBACK_SCORES
from listenflow.functions.text import ARTIST_CHARS, TITLE_CHARS, format_score, round_score, truncate_text
from listenflow.functions.timefmt import (
    derive_played_at,
    epoch_seconds,
    format_local_time,
    local_hour,
    parse_api_time,
    session_text,
    to_local_time,
)

__all__ = [
    "ARTIST_CHARS",
    "FALLBACK_SCORES",
    "MOOD_BADGES",
    "MOOD_COLOURS",
    "MOOD_THRESHOLDS",
    "TITLE_CHARS",
    "derive_played_at",
    "epoch_seconds",
    "format_local_time",
    "format_score",
    "label_mood",
    "label_mood_documented",
    "local_hour",
    "mood_badge",
    "mood_colour",
    "mood_zone",
    "parse_api_time",
    "round_score",
    "session_text",
    "to_local_time",
    "truncate_text",
]
