"""Versioned upserts: order-free, replay-safe, and consistent with per-run intervals.

All event and task rows here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from dayloom.operators import versions
from dayloom.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 10, 20, 12, 0)


def item(event, fetched_h, updated_h, status="confirmed", summary="Standup"):
    return (
        1, "cal", event, T0 + dt.timedelta(hours=fetched_h), T0 + dt.timedelta(hours=updated_h), status,
        summary, None, None, (None, "2026-10-21T09:00:00Z", None), (None, "2026-10-21T10:00:00Z", None),
        None, "UTC",
    )


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMAS["calendar_items"])


def test_current_events_trusts_update_time_and_is_order_free(spark):
    data = [
        item("a", 0, 0, summary="v1"),
        item("a", 5, 3, summary="v3"),
        item("a", 9, 1, summary="stale"),  # an old version landing late
        item("a", 9, 1, summary="stale"),  # exact repeat
        item("b", 1, 1),
        item("b", 2, 2, status="cancelled"),
        item("c", 1, 1, status="tentative"),
    ]
    cur = versions.current_events(rows(spark, data))
    got = {r["event_id"]: (r["summary"], r["version_count"]) for r in cur.collect()}
    assert got == {"a": ("v3", 3), "c": ("Standup", 1)}
    shuffled = versions.current_events(rows(spark, list(reversed(data)) + data[:3]))
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, cur.collect()))


def test_cutoff_hides_later_landings(spark):
    data = [item("a", 0, 0, summary="v1"), item("a", 5, 3, summary="v3"), item("b", 6, 6)]
    cur = versions.current_events(rows(spark, data), cutoff=T0 + dt.timedelta(hours=4))
    assert [(r["event_id"], r["summary"]) for r in cur.collect()] == [("a", "v1")]


def test_intervals_match_cutoff_at_every_instant(spark):
    data = [
        item("a", 0, 0, summary="v1"),
        item("a", 5, 3, summary="v3"),
        item("a", 9, 1, summary="stale"),
        item("a", 9, 4, summary="v4"),
        item("b", 1, 1),
        item("b", 2, 2, status="cancelled"),
        item("b", 7, 8, summary="back"),
    ]
    df = rows(spark, data)
    spans = versions.event_intervals(df)
    for h in [-1, 0, 1, 2, 4.5, 5, 6, 7, 8.99, 9, 30]:
        t = T0 + dt.timedelta(hours=h)
        direct = versions.current_events(df, cutoff=t)
        via = spans.filter(versions.in_interval(F.lit(t)) & (F.col("status") != "cancelled")).drop(
            "valid_from", "valid_to"
        )
        assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, via.collect())), h


def task(tid, changed_h, content="x", checked=False, deleted=False):
    return (1, tid, T0 + dt.timedelta(hours=changed_h), content, 7, 1, 1, "2026-10-21", [3, 1], checked, deleted)


def test_tasks_drop_completed_and_deleted(spark):
    data = [
        task(1, 0, "first"), task(1, 2, "edited"), task(1, 1, "older, landed later"),
        task(2, 0), task(2, 3, checked=True),
        task(3, 0), task(3, 1, deleted=True),
        task(4, 0, "kept"), task(4, 0, "kept"),
    ]
    df = spark.createDataFrame(data, SCHEMAS["task_changes"])
    cur = versions.current_tasks(df)
    got = {r["task_id"]: (r["content"], r["label_ids"]) for r in cur.collect()}
    assert got == {1: ("edited", [3, 1]), 4: ("kept", [3, 1])}
    early = versions.current_tasks(df, cutoff=T0 + dt.timedelta(hours=1))
    assert {r["task_id"] for r in early.collect()} == {1, 2, 4}
