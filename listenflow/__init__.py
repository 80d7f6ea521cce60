"""Listening-event analytics on Spark.

Turns raw player snapshots and an event log into stored plays, mood scores,
listening sessions and dashboard reports, as DataFrame and Structured
Streaming jobs that partition by listener and scale with the data.

Subpackages:

- ``functions``: column expressions (mood labels, time handling, formatting).
- ``sources``: readers and writers of the tables, logs and state.
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``plans``: end-to-end jobs that read the tables from a folder.
- ``streaming``: Structured Streaming jobs over the event log and polls.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
