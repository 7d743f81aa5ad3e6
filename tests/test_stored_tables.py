"""Stored tables read back after stops, replays and batches of any cut; rows are made up for the tests."""

import datetime as dt
import json
import random

import pytest

from dayloom import jobs
from dayloom.operators import versions
from dayloom.sources.tables import SCHEMAS, read_table
from tests.test_streaming import T0, item, pull, task


def folder_with(spark, scratch, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def plain(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_any_batching_and_replay_gives_the_same_events(spark, scratch):
    rng = random.Random(1)
    rows = [item(rng.choice("abcdef"), h, rng.randrange(20), rng.choice(["confirmed", "cancelled"]), f"v{h % 7}") for h in range(40)]
    rows += rows[::3]
    base = folder_with(spark, scratch, calendar_items=rows)
    expected = plain(versions.current_events(read_table(spark, base, "calendar_items")))
    assert expected
    hour = lambda h: T0 + dt.timedelta(hours=h)
    for name, windows in {
        "days": [(None, hour(9)), (hour(9), hour(25)), (hour(25), None)],
        "disorder and overlap": [(hour(20), None), (None, hour(30)), (hour(20), None)],
    }.items():
        for since, cutoff in windows:
            found = jobs.calendar_items_upsert(spark, base, cutoff=cutoff, since=since, table=f"{scratch}/{name}")
        assert plain(found) == expected


def test_a_stopped_batch_changes_nothing_until_it_is_run_again(spark, scratch, monkeypatch):
    base = folder_with(spark, scratch, task_changes=[task(1, 0, "old"), task(2, 1), task(1, 5, "new"), task(2, 6, checked=True)])
    table, noon = f"{scratch}/tasks", T0 + dt.timedelta(hours=2)
    before = plain(jobs.task_changes_upsert(spark, base, cutoff=noon, table=table))
    with monkeypatch.context() as m, pytest.raises(Exception, match="stopped"):
        m.setattr(versions, "task_states", lambda rows: rows.selectExpr("user_id", "task_id", "raise_error('stopped') as newest"))
        jobs.task_changes_upsert(spark, base, since=noon, table=table)
    assert plain(versions.merged_tasks(spark.read.parquet(table))) == before
    found = jobs.task_changes_upsert(spark, base, since=noon, table=table)
    assert [(r.task_id, r.content) for r in found.collect()] == [(1, "new")]


def test_events_with_unreadable_times_are_set_aside(spark, scratch):
    good = item("a", 0, 0)
    bad = {
        "none": ((None, None, None), good[10], "no_start"),
        "start": ((None, "TBD", None), (None, "", None), "bad_start"),
        "end": (good[9], (None, "2026-13-45T25:61:00", None), "bad_end"),
        "order": (good[9], (None, "2026-10-21T08:59:00Z", None), "end_before_start"),
    }
    rows = [good, good, item("b", 1, 1, status="cancelled")]
    rows += [(*item(name, 0, 0)[:9], start, end, None, "UTC") for name, (start, end, _) in bad.items()] * 2
    base = folder_with(spark, scratch, calendar_items=rows)
    found = jobs.event_time_quarantine(spark, base, path=f"{scratch}/checked")
    assert {r.event_id: r.reason for r in found.collect()} == {name: reason for name, (_, _, reason) in bad.items()}
    stored = spark.read.parquet(f"{scratch}/checked")
    landed = read_table(spark, base, "calendar_items")
    assert stored.count() == 6
    assert plain(stored.where("set_aside = 'false'").select(*landed.columns)) == plain(landed.where("event_id in ('a', 'b')").distinct())


def test_forecast_days_and_bad_pulls_are_written_once(spark, scratch):
    empty = (3, T0, True, json.dumps({"daily": {"data": []}}))
    rows = [pull(1, 1), pull(1, 1), pull(1, 2, payload="truncated"), pull(2, 1, ok=False, payload="none"), pull(2, 1, ok=False), empty]
    base = folder_with(spark, scratch, forecast_pulls=rows * 2)
    found = jobs.forecast_ingest(spark, base, path=f"{scratch}/forecasts")
    assert [(r.location_id, r.day_index, r.summary, r.temperature_low) for r in found.collect()] == [(1, 0, "s1", -2.7)]
    aside = spark.read.parquet(f"{scratch}/forecasts").where("set_aside = 'true'")
    assert sorted((r.location_id, r.ok, r.reason, r.payload is None) for r in aside.collect()) == [
        (1, True, "malformed", False), (2, False, "failed", False), (2, False, "failed", True)
    ]
