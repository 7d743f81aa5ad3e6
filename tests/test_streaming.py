"""Streams over made-up deliveries: restarts, late and stale versions, replays."""

import datetime as dt
import json
import os


from dayloom.operators import versions
from dayloom.sources.batches import write_batch
from dayloom.sources.tables import SCHEMAS
from dayloom.streaming import jobs as streams

T0 = dt.datetime(2026, 10, 20, 12, 0)


def land(spark, folder, name, rows, i):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"delivery-{i:03d}"))


def item(event, fetched_h, updated_h, status="confirmed", summary="Standup"):
    return (
        1, "cal", event, T0 + dt.timedelta(hours=fetched_h), T0 + dt.timedelta(hours=updated_h), status,
        summary, None, None, (None, "2026-10-21T09:00:00Z", None), (None, "2026-10-21T10:00:00Z", None),
        None, "UTC",
    )


def test_calendar_stream_survives_restarts_and_late_versions(spark, scratch):
    landing, table, ck = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ck"
    deliveries = [
        [item("a", 0, 0, summary="v1"), item("b", 0, 0), item("b", 0, 0)],
        [item("a", 2, 5, summary="v5"), item("b", 3, 3, status="cancelled")],
        [item("a", 9, 1, summary="stale, landed late"), item("c", 9, 9, status="tentative")],
        [item("b", 10, 11, summary="back again")],
    ]
    seen = []
    for i, rows in enumerate(deliveries):
        land(spark, landing, "calendar_items", rows, i)
        seen += rows
        # Each call is a restart from the same checkpoint.
        streams.calendar_items_stream(spark, landing + "/*", table, ck)
        got = streams.current_events_view(spark, table)
        want = versions.current_events(spark.createDataFrame(seen, SCHEMAS["calendar_items"]))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())), i
    # A run with nothing new changes nothing.
    before = sorted(map(tuple, streams.current_events_view(spark, table).collect()))
    streams.calendar_items_stream(spark, landing + "/*", table, ck)
    assert sorted(map(tuple, streams.current_events_view(spark, table).collect())) == before
    summaries = {r["event_id"]: (r["summary"], r["version_count"]) for r in streams.current_events_view(spark, table).collect()}
    assert summaries == {"a": ("v5", 3), "b": ("back again", 3), "c": ("Standup", 1)}


def task(tid, changed_h, content="x", checked=False):
    return (1, tid, T0 + dt.timedelta(hours=changed_h), content, 7, 1, 1, None, None, checked, False)


def test_task_stream_keeps_newest_whatever_the_order(spark, scratch):
    landing, table, ck = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ck"
    land(spark, landing, "task_changes", [task(1, 5, "newest"), task(2, 1)], 0)
    streams.task_changes_stream(spark, landing + "/*", table, ck)
    land(spark, landing, "task_changes", [task(1, 2, "older"), task(2, 3, checked=True), task(3, 0)], 1)
    streams.task_changes_stream(spark, landing + "/*", table, ck)
    got = {r["task_id"]: r["content"] for r in streams.current_tasks_view(spark, table).collect()}
    assert got == {1: "newest", 3: "x"}


def pull(loc, fetched_h, ok=True, payload="good"):
    body = {"daily": {"summary": "week", "data": [{"time": 1793516400, "summary": f"s{fetched_h}", "icon": "rain", "temperatureHigh": 50.5, "temperatureLow": -2.7, "moonPhase": 0.5}]}}
    text = {"good": json.dumps(body), "truncated": json.dumps(body)[:40], "none": None}[payload]
    return (loc, T0 + dt.timedelta(hours=fetched_h), ok, text)


def test_forecast_stream_keeps_latest_good_and_quarantines_once(spark, scratch):
    landing, table, ck = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ck"
    quarantine = f"{scratch}/quarantine"
    land(spark, landing, "forecast_pulls", [pull(1, 5), pull(1, 1), pull(2, 1, ok=False, payload="none")], 0)
    streams.forecast_stream(spark, landing + "/*", table, quarantine, ck)
    # Made-up bad deliveries: a later failed pull, a truncated body, a repeat.
    land(spark, landing, "forecast_pulls", [pull(1, 9, ok=False, payload="none"), pull(1, 8, payload="truncated"), pull(2, 1, ok=False, payload="none"), pull(1, 3)], 1)
    streams.forecast_stream(spark, landing + "/*", table, quarantine, ck)
    latest = {r["location_id"]: (r["fetched_at"], r["summary"], r["temperature_low"]) for r in streams.latest_forecast_view(spark, table).collect()}
    assert latest == {1: (T0 + dt.timedelta(hours=5), "s5", -2.7)}
    q = sorted((r["location_id"], r["reason"]) for r in streams.quarantine_view(spark, quarantine).collect())
    assert q == [(1, "failed"), (1, "malformed"), (2, "failed")]


def report(day, fetched_h, rows):
    return (1, day, T0 + dt.timedelta(hours=fetched_h), ["Activity", "Time Spent (seconds)", "Category", "Productivity", "Number of People", "Rank"], rows)


def test_activity_stream_refetch_replaces_the_day(spark, scratch):
    landing, table, ck = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ck"
    d = dt.date(2026, 10, 20)
    land(spark, landing, "activity_reports", [report(d, 1, [["Slack", "60", "c", "1", "1", "1"], ["Mail", "30", "c", "1", "1", "2"]])], 0)
    streams.activity_stream(spark, landing + "/*", table, ck)
    land(spark, landing, "activity_reports", [report(d, 5, [["Slack", "90", "c", "1", "1", "1"], ["slack", "n/a", "c", "1", "1", "2"]]), report(d, 0, [["Old", "999", "c", "1", "1", "1"]])], 1)
    streams.activity_stream(spark, landing + "/*", table, ck)
    got = sorted((r["activity"], r["seconds"], r["entries"]) for r in streams.activity_totals_view(spark, table).collect())
    assert got == [("Slack", 90, 1), ("slack", 0, 1)]


def test_a_retry_with_another_place_replaces_the_message(spark, scratch):
    """The first delivery asks for a place without a forecast, a later retry for one that has it."""
    from tests.test_one_day import LANDED, MORNING, TABLES, ZONE

    away = dict(user_id=1, place_name="Away", latitude=0.0, longitude=0.0, zone=ZONE, location_id=4)
    for name, rows in (TABLES | {"places": [*TABLES["places"], away]}).items():
        rows = [tuple(r.get(f) for f in SCHEMAS[name].fieldNames()) for r in rows]
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    landing, outbox, ck = f"{scratch}/landing", f"{scratch}/outbox", f"{scratch}/ck"
    for i, place in enumerate(["Away", "Home"]):
        land(spark, landing, "digest_requests", [(i, 1, "agenda", MORNING, LANDED + dt.timedelta(hours=i), place)], i)
        streams.digest_requests_stream(spark, landing + "/*", scratch, outbox, ck)
        [message] = streams.outbox_stream_view(spark, outbox).collect()
        assert ("Dry &amp; mild" in message.html_body) == (place == "Home")


def test_the_latest_of_repeated_messages_is_found_without_moving_their_texts(spark, scratch):
    day = dt.date(2026, 10, 20)
    for batch, users in enumerate([[1, 2], [2, None], [2, 3, None]]):
        rows = [("agenda", day, user, T0, "a", "a", "s", "t", f"made up in {batch}") for user in users]
        schema = (
            "kind string, local_date date, user_id bigint, as_of timestamp, sender string, recipient string, "
            "subject string, text_body string, html_body string"
        )
        write_batch(spark.createDataFrame(rows, schema), f"{scratch}/messages", batch)
    found = streams.outbox_stream_view(spark, scratch)
    assert {r.user_id: r.html_body[-1] for r in found.collect()} == {1: "0", 2: "2", 3: "2", None: "2"}
    assert found.count() == 4
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.split("\n") if "Aggregate" in line and "html_body" in line]
