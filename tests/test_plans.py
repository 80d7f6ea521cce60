"""Physical plans: columns pruned at the scan, built-in expressions only, no window over all plays."""

from __future__ import annotations

import inspect

import pytest

from listenflow.plans import dashboard, log, producer, stored

BATCH_JOBS = [(m, name, fn) for m in (dashboard, log, producer, stored)
              for name, fn in inspect.getmembers(m, inspect.isfunction)
              if fn.__module__ == m.__name__ and not name.startswith("_")
              and name not in ("scored_events", "export_listening_log_by_day", "republish_stored_plays",
                               "backfill_listening_log", "save_last_track_state", "produce_play_events",
                               "snapshots_to_stored_plays")]

#: Jobs whose work is a per-task summary in pandas (a mergeable sketch).
PANDAS_JOBS = {"approx_top_artists"}
#: Jobs with a window over all rows of an already aggregated, tiny result (shares of a few labels).
GLOBAL_WINDOW_JOBS = {"mood_distribution", "mood_pie_slices"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name,job", BATCH_JOBS, ids=[j[1] for j in BATCH_JOBS])
def test_plan_shape(spark, mid_dir, module, name, job):
    plan = _plan(job(spark, mid_dir))
    if name not in PANDAS_JOBS:
        assert not any(node in plan for node in PYTHON_NODES), name
    for line in plan.split("\n"):
        if "Window [" in line and "], [" not in line:
            assert name in GLOBAL_WINDOW_JOBS, (name, line)


@pytest.mark.parametrize("job,columns", [
    (dashboard.top_artists, "struct<artist:string>"),
    (dashboard.peak_hours, "struct<played_at:timestamp,valence:double>"),
    (dashboard.summary_stats, "struct<artist:string,valence:double,energy:double>"),
    (dashboard.mood_distribution, "struct<mood_label:string>"),
    (stored.audit_mood_labels, "struct<id:bigint,valence:double,mood_label:string>"),
])
def test_scans_read_only_needed_columns(spark, mid_dir, job, columns):
    assert f"ReadSchema: {columns}" in _plan(job(spark, mid_dir))
