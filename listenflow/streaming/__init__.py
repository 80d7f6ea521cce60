"""Structured Streaming jobs over the event log and the poll stream.

- ``consumer``: the log into the stored plays table, exactly once per micro-batch.
- ``changes``: change detection with per-listener state across micro-batches.
- ``sessions``: session starts with per-listener state; sessions closed by the watermark.
- ``reports``: dashboard reports kept current from mergeable partial results.
"""
