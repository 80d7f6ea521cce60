"""End-to-end jobs. Each takes a SparkSession and the folder holding the tables.

- ``log``: decode, quarantine, play time and mood labels of the event log.
- ``producer``: snapshots to play events, change detection, mood scores, publishing.
- ``scoring``: asking a model for missing scores and retrying failures.
- ``dashboard``: the dashboard reports, overall and per listener.
- ``stored``: maintenance and sessions over the stored plays, estimates, exports.
- ``habits``: monthly recaps of listeners, and artists that go together.
- ``backfill``: merging log events into the stored plays by event id.
- ``streams``: the streaming jobs run until they have caught up with the landed data.
"""
