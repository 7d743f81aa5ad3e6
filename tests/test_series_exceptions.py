"""Excluded, moved and cancelled instances of series made up for the test, worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from dayloom.functions.times import local_midnight
from dayloom.operators.recurrence import item_versions, real_instances, single_events
from dayloom.operators.timeline import full_day_events
from dayloom.sources.tables import SCHEMAS

LANDED = dt.datetime(2026, 11, 1)
BERLIN = "Europe/Berlin"


def when(text):
    return (None, None, None) if text is None else (text, None, None) if len(text) == 10 else (None, text, None)


def item(name, start, end, rule=None, status="confirmed", summary=None, of=None, original=None, updated=0, fetched=0):
    hour = lambda h: LANDED + dt.timedelta(hours=h)
    return dict(
        user_id=1, calendar_id="c", event_id=name, fetched_at=hour(fetched), updated=hour(updated), status=status, summary=summary or name,
        start=when(start), end=when(end), recurrence=rule, cal_zone=BERLIN, recurring_event_id=of, original_start=of and when(original),
    )


def table(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def instances(spark, items, series_items, as_landed=False, day="2026-11-09", hour=5):
    """(instance, start, end, summary, changed) of one run on a Monday in Berlin (UTC+1)."""
    runs = spark.createDataFrame([(1, "agenda", dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour), day)], "user_id long, kind string, as_of timestamp, day string")
    d = F.col("day").cast("date")
    runs = runs.select("user_id", "kind", "as_of", local_midnight(d, F.lit(BERLIN)).alias("d0"), local_midnight(F.date_add(d, 2), F.lit(BERLIN)).alias("d2"))
    versions = item_versions(table(spark, "calendar_items", items), table(spark, "series_items", series_items), as_landed)
    text = lambda ts: f"{ts:%d %H:%M}" if ts else None
    found = real_instances(versions, runs).collect()
    return sorted((r.instance_id, text(r.start_ts), text(r.end_ts), r.summary, r.changed) for r in found)


DAILY = item("daily", "2026-11-05T09:00:00Z", "2026-11-05T10:00:00Z", ["RRULE:FREQ=DAILY;COUNT=10"])


def test_excluded_instances(spark):
    free = item("free", "2026-11-07", "2026-11-08", ["EXDATE;VALUE=DATE:20261110,nonsense", "RRULE:FREQ=DAILY", "EXDATE:20261108T000000Z"])
    daily = item("daily", "2026-11-05T09:00:00Z", "2026-11-05T10:00:00Z", ["EXDATE:20261109T090000Z,20270101T000000Z,bad", "RRULE:FREQ=DAILY;COUNT=6"], updated=1)
    assert instances(spark, [DAILY], [free, daily, free]) == [
        ("daily_20261110T090000Z", "10 09:00", "10 10:00", "daily", False),
        ("free_20261108T230000Z", "08 23:00", "09 23:00", "free", False),
    ]


def test_moved_cancelled_and_renamed_instances(spark):
    changes = [
        item("in", "2026-11-10T20:00:00Z", "2026-11-10T21:00:00Z", of="daily", original="2026-11-14T09:00:00Z"),
        item("out", "2026-11-20T20:00:00Z", "2026-11-20T21:00:00Z", of="daily", original="2026-11-09T10:00:00+01:00", updated=3),
        item("older", "2026-11-09T12:00:00Z", "2026-11-09T13:00:00Z", of="daily", original="2026-11-09T09:00:00Z", updated=2),
        item("gone", None, None, status="cancelled", of="daily", original="2026-11-10T09:00:00Z"),
        item("past-count", "2026-11-09T06:00:00Z", "2026-11-09T07:00:00Z", of="daily", original="2026-11-15T09:00:00Z"),
        item("no-instance", "2026-11-09T06:00:00Z", "2026-11-09T07:00:00Z", of="daily", original="2026-11-09T09:30:00Z"),
        item("no-master", "2026-11-09T06:00:00Z", "2026-11-09T07:00:00Z", of="other", original="2026-11-09T09:00:00Z"),
        item("unreadable", "TBD", "TBD", of="weekly", original="2026-11-09T15:00:00Z"),
    ]
    weekly = item("weekly", "2026-11-02T15:00:00Z", "2026-11-02T16:00:00Z", ["RRULE:FREQ=WEEKLY"])
    stopped = item("stopped", "2026-11-02T15:00:00Z", "2026-11-02T16:00:00Z", ["RRULE:FREQ=DAILY"], status="cancelled")
    assert instances(spark, [DAILY, weekly, stopped], changes) == [("daily_20261114T090000Z", "10 20:00", "10 21:00", "in", True)]


def test_as_landed_by_the_run(spark):
    late = item("late", "2026-11-09T12:00:00Z", "2026-11-09T13:00:00Z", of="daily", original="2026-11-09T09:00:00Z", fetched=24 * 8 + 7)
    rest = ("daily_20261110T090000Z", "10 09:00", "10 10:00", "daily", False)
    by_rule = ("daily_20261109T090000Z", "09 09:00", "09 10:00", "daily", False)
    moved = ("daily_20261109T090000Z", "09 12:00", "09 13:00", "late", True)
    assert instances(spark, [DAILY], [late], as_landed=True) == [by_rule, rest]
    assert instances(spark, [DAILY], [late], as_landed=True, hour=8) == [moved, rest]
    assert instances(spark, [DAILY], [late]) == [moved, rest]


def test_every_event_of_the_days(spark):
    """Two calendars hold the same event; one more is past, one at midnight, one over a series' instance."""
    single = lambda name, start, calendar="c", **more: item(name, start, start, **more) | {"calendar_id": calendar}
    items = [
        DAILY, single("past", "2026-11-09T01:00:00Z"), single("midnight", "2026-11-10"), single("next", "2026-11-11"),
        single("z", "2026-11-09T10:00:00Z", summary="Both"), single("a", "2026-11-09T11:00:00+01:00", "d", summary="Both"),
        single("unseen", "2026-11-09T12:00:00Z", fetched=24 * 8 + 9), single("other", "2026-11-09T12:00:00Z", "unwanted"),
    ]
    versions = item_versions(table(spark, "calendar_items", items), table(spark, "series_items", []), as_landed=True)
    day = lambda d: dt.datetime(2026, 11, d, 23)
    runs = [(1, kind, dt.datetime(2026, 11, 9, 5), BERLIN, day(8), day(9), day(10)) for kind in ("agenda", "journal")]
    runs = spark.createDataFrame(runs, "user_id long, kind string, as_of timestamp, zone string, d0 timestamp, d1 timestamp, d2 timestamp")
    resolution = spark.createDataFrame([(1, "c", 1), (1, "d", 0), (1, "d", 2)], "user_id long, calendar_id string, wanted_pos int")
    found = full_day_events(single_events(versions, runs), real_instances(versions, runs), runs, resolution).collect()
    listed = lambda kind: sorted((r.day, r.seq, r.time_label, r.calendar_id, r.item_id) for r in found if r.kind == kind)
    today = [
        ("today", 1, "02:00 AM", "c", "past"), ("today", 2, "10:00 AM", "c", "daily_20261109T090000Z"), ("today", 3, "11:00 AM", "d", "a"),
    ]
    assert listed("journal") == today
    assert listed("agenda") == [
        *today, ("tomorrow", 1, "12:00 AM", "c", "midnight"), ("tomorrow", 2, "10:00 AM", "c", "daily_20261110T090000Z")
    ]
