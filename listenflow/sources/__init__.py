"""Readers and writers: landed tables, the event log, state and report tables."""

from listenflow.sources.tables import (
    read_event_log,
    read_event_log_files,
    read_landed_polls,
    read_last_track_state,
    read_listening_log,
    read_mood_responses,
    read_or_empty,
    read_play_messages,
    read_polls,
    register_plays_view,
    stream_play_messages,
    stream_polls,
    table_path,
)

__all__ = [
    "read_event_log",
    "read_event_log_files",
    "read_landed_polls",
    "read_last_track_state",
    "read_listening_log",
    "read_mood_responses",
    "read_or_empty",
    "read_play_messages",
    "read_polls",
    "register_plays_view",
    "stream_play_messages",
    "stream_polls",
    "table_path",
]
