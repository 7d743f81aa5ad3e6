"""Physical plans stay JVM-side and partitioned: no Python UDFs, no Cartesian
products or nested-loop joins, no window over the whole table."""

import inspect
import re

import pytest

from dayloom import jobs
from dayloom.context import Context
from dayloom.operators.activity import activity_day_rows
from dayloom.operators.versions import event_intervals
from dayloom.sources.forecasts import good_pulls

# Jobs that write or train while they are built are covered by their own tests.
SKIP = {"outbox_write", "digest_backfill_resume", "productivity_score_model"}
NAMES = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and n not in SKIP and list(inspect.signature(f).parameters)[:2] == ["spark", "base"]
)
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"]
GLOBAL_WINDOW = re.compile(r"Window \[[^\n]*\], \[\], \[")


@pytest.mark.parametrize("name", NAMES)
def test_plan_is_jvm_side_and_partitioned(spark, small, name):
    plan = getattr(jobs, name)(spark, small)._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"
    assert not GLOBAL_WINDOW.search(plan), f"{name} has a window without partition keys"


def exchanges(rows):
    return re.findall(r"Exchange hashpartitioning\(([^)]*), \d+\)", rows._jdf.queryExecution().executedPlan().toString())


def test_landed_rows_are_shuffled_once(spark, small):
    ctx = Context(spark, small)
    assert len(exchanges(event_intervals(ctx.landed.calendar_items, columns=["status", "summary"]))) == 1
    assert len(exchanges(good_pulls(ctx.landed.forecast_pulls))) == 1
    assert sum("report_date" in keys for keys in exchanges(activity_day_rows(ctx.landed.activity_reports, ctx.runs))) <= 2


def test_rows_brought_together_by_user_are_not_shuffled_again_by_run(spark, small):
    keys = exchanges(Context(spark, small).sections)
    assert keys and not any("user_id" in k and "as_of" in k for k in keys)


def test_rendered_digests_are_not_shuffled_to_their_members(spark, small):
    """Of all rows with sections, only those that are written go through another exchange."""
    plan = Context(spark, small).messages._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.split("\n") if "Join" in line]
    assert "user_id" in joins[0] and "kind" in joins[0] and "as_of" in joins[0]


def test_events_shown_are_the_next_events_until_tomorrow(spark, small):
    ctx = Context(spark, small)
    run = ["user_id", "kind", "as_of"]
    ends = ctx.runs.select(*run, "d2")
    expected = ctx.next_events.join(ends, run).filter("start_ts < d2").select(ctx.next_events.columns)
    found = ctx.shown_events
    assert found.count() == expected.count() > 0
    assert found.exceptAll(expected).count() == 0
