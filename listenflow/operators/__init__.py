"""DataFrame-to-DataFrame operators shared by batch and streaming jobs.

- ``events``: decode, quarantine and encode log messages; the consumer's derivations.
- ``polls``: classify snapshots and resolve each to at most one play event.
- ``recovery``: plays that histories show but no poll caught.
- ``changes``: drop consecutive repeats of a listener's track; the saved state.
- ``enrichment``: parse model replies, pick a score set per track, attach, request.
- ``sessions``: per-artist session marks and per-listener gap sessions.
- ``reports``: dashboard reports, overall or per group.
- ``habits``: monthly recaps and similar artists.
- ``storage``: replay clean-up and repair, label audit, play dates, merging new events.
- ``approx``: HyperLogLog distinct count and a Misra-Gries heavy-hitter summary.
- ``ordered``: exact ordered scans per group, split into time buckets.
"""
