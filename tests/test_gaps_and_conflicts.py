"""Double bookings, postponed tasks and setup gaps, on made-up rows and against pairwise comparison."""

import datetime as dt

import pytest

from dayloom import jobs
from dayloom.context import Context
from dayloom.operators import reports, tasks
from dayloom.sources.tables import SCHEMAS


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_conflicts_equal_pairwise_comparison(spark, data_dir, folder):
    ctx = Context(spark, f"{data_dir}/{folder}")
    events = reports.timed_events(ctx.current_events, ctx.landed.members).select(
        "user_id", "calendar_id", "event_id", "start_ts", "end_ts", "summary"
    )
    by_user = {}
    for e in events.collect():
        by_user.setdefault(e.user_id, []).append(e)
    expected = []
    for mine in by_user.values():
        for a in mine:
            hits = [
                b for b in mine
                if b.start_ts < a.end_ts and a.start_ts < b.end_ts and (a.start_ts, a.summary) != (b.start_ts, b.summary)
            ]
            if hits:
                expected.append((*a, len(hits), sum(b.calendar_id == a.calendar_id for b in hits)))
    found = [tuple(r) for r in jobs.event_conflicts(spark, f"{data_dir}/{folder}").collect()]
    assert expected and sorted(found, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_narrow_current_events_are_the_same(spark, data_dir, folder):
    ctx = Context(spark, f"{data_dir}/{folder}")
    wide = ctx.current_events.select(*ctx.event_times.columns)
    assert wide.exceptAll(ctx.event_times).isEmpty() and ctx.event_times.exceptAll(wide).isEmpty()


def rows(spark, table, *made):
    """A landed table of made-up rows; columns left out are null."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in made], schema)


def test_postponed_tasks(spark):
    def version(task, day, due, **more):
        given = dict(checked=False, is_deleted=False, content=f"v{day}", item_order=1, priority=1)
        return given | dict(user_id=1, task_id=task, changed_at=dt.datetime(2026, 10, day), due_date=due) | more

    changes = rows(
        spark, "task_changes",
        version(1, 5, "2026-10-09"), version(1, 1, "2026-10-02"), version(1, 2, "2026-10-04"), version(1, 2, "2026-10-04"),
        version(1, 3, "soon"), version(1, 4, "2026-10-03"), version(1, 6, None, checked=True),
        version(2, 1, "2026-10-05"), version(2, 2, "2026-10-04"), version(3, 1, None), version(3, 2, "2026-10-04"),
    )
    assert [tuple(r) for r in tasks.postponed_tasks(changes).collect()] == [
        (1, 1, "v6", "done", 2, 8, dt.date(2026, 10, 2), dt.date(2026, 10, 9))
    ]


def test_member_setup_gaps(spark):
    members = rows(
        spark, "members",
        dict(user_id=1, wanted_calendars=["Home", "home", "home", None], home_place="Hut"),
        dict(user_id=2, wanted_calendars=[], home_place="Hut"),
        dict(user_id=3, wanted_calendars=None, home_place="Den"),
    )
    lists = rows(spark, "calendar_lists", dict(user_id=1, summary="Home"), dict(user_id=2, summary="home"))
    places = rows(
        spark, "places", dict(user_id=1, place_name="Hut", location_id=1), dict(user_id=2, place_name="Hut", location_id=2)
    )
    good = places.filter("user_id = 1").select("location_id")
    at = [dt.datetime(2026, 10, d) for d in (1, 2, 3)]
    work, other = '[{"id": 1, "name": "Work"}]', '[{"id": 1, "name": "work"}]'
    labels = lambda user, when, payload, ok=True: dict(user_id=user, resource="labels", fetched_at=when, ok=ok, payload=payload)
    snapshots = rows(
        spark, "service_snapshots",
        labels(1, at[0], other), labels(1, at[1], work), labels(1, at[1], other), labels(1, at[2], other, ok=False),
        labels(2, at[0], work), labels(2, at[1], other),
    )
    found = reports.member_setup_gaps(members, lists, places, good, snapshots)
    assert sorted(map(tuple, found.collect())) == [
        (1, "calendar", "home"), (2, "forecast", "Hut"), (2, "work_label", "Work"), (3, "place", "Den"), (3, "work_label", "Work"),
    ]
