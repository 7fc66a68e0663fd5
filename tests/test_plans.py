"""Physical plans stay on Spark's fast paths."""

from __future__ import annotations

import inspect

import pytest

from barlake.plans import jobs

# Jobs that write tables when called; their models are planned by the other jobs.
WRITING = {
    "quarantine_bad_elements", "quality_report", "quality_violations", "daily_returns", "moving_average",
    "ohlcv_summary", "materialize_gold", "land_snapshot", "bronze_to_silver", "write_silver",
    "register_silver_table", "publish_silver", "publish_snapshot", "merge_snapshot_into_silver",
    "incremental_gold_refresh", "gold_build", "daily_refresh", "silver_audit", "publish_release", "gold_from_changed_date", "reach_for_any_range",
}
READING = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in WRITING
)
SLOW = ("SortAggregate", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", READING)
def test_plan_has_no_slow_operator(spark, data_dir, name):
    df = getattr(jobs, name)(spark, str(data_dir / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [w for w in SLOW if w in plan], plan
