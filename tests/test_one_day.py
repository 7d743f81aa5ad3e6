"""One made-up member's day, worked out by hand: every section of an agenda and a journal.

The member lives in Los Angeles (UTC-8).  The agenda runs on Monday 2024-01-15 at
05:30 local time and the journal at 20:00.  A second member has 101 events to come.
"""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from dayloom import jobs
from dayloom.context import Context
from dayloom.operators import activity, tasks
from dayloom.plans.sections import TABLE_CLOSE, TABLE_OPEN
from dayloom.sources.tables import SCHEMAS

MORNING, EVENING = dt.datetime(2024, 1, 15, 13, 30), dt.datetime(2024, 1, 16, 4, 0)
LANDED = dt.datetime(2024, 1, 14)
MIDNIGHT = int(dt.datetime(2024, 1, 15, 8, tzinfo=dt.timezone.utc).timestamp())
ZONE = "America/Los_Angeles"


def event(calendar, name, start, end, summary, zone=ZONE, user=1):
    when = lambda t: (t, None, None) if len(t) == 10 else (None, t, None)
    return dict(
        user_id=user, calendar_id=calendar, event_id=name, fetched_at=LANDED, updated=LANDED, status="confirmed",
        summary=summary, start=when(start), end=when(end), cal_zone=zone,
    )


def task(number, content, project, order, due, labels, **more):
    return dict(
        user_id=1, task_id=number, changed_at=LANDED, content=content, project_id=project, item_order=order, priority=1,
        due_date=due, label_ids=labels, checked=False, is_deleted=False,
    ) | more


def fetched(resource, at, ok, payload):
    return dict(user_id=1, resource=resource, fetched_at=at, ok=ok, payload=json.dumps(payload))


def completion(number, content, project, at, page=0):
    return dict(
        user_id=1, fetched_at=dt.datetime(2024, 1, 16, 3), page_no=page, task_id=number, content=content,
        project_id=project, completed_date=f"Mon 15 Jan 2024 {at} +0000",
    )


def report(at, *rows):
    heads = ["Date", "Activity", "Time Spent (seconds)", "Number of People", "Category", "Productivity"]
    cells = [[f"2024-01-15T{hour}:00:00", name, str(seconds), "1", "Any", "0"] for hour, name, seconds in rows]
    return dict(user_id=1, report_date=dt.date(2024, 1, 15), fetched_at=at, row_headers=heads, rows=cells)


FORECAST = {
    "daily": {
        "summary": "Dry & mild.",
        "icon": "rain",
        "data": [
            {
                "time": MIDNIGHT, "summary": "Fog.", "icon": "fog", "moonPhase": 0.5,
                "sunriseTime": MIDNIGHT + 25080, "sunsetTime": MIDNIGHT + 61800,
                "temperatureHigh": 61.9, "temperatureHighTime": MIDNIGHT + 50400,
                "temperatureLow": -2.7, "temperatureLowTime": MIDNIGHT + 108000, "precipProbability": 0.29,
            }
        ],
    }
}
PROJECTS = [
    {"id": 7, "name": "Garden", "order": 2, "indent": 1, "comment_count": 0},
    {"id": 8, "name": "Office", "order": 1, "indent": 1, "comment_count": 0},
]
LABELS = [{"id": 5, "name": "Work", "order": 1}, {"id": 6, "name": "work", "order": 2}]
FAILED, TOO_LATE = dt.datetime(2024, 1, 15, 10), dt.datetime(2024, 1, 17)
TABLES = {
    "members": [
        dict(user_id=1, display_name="Ann", email="ann@example.org", zone=ZONE, home_place="Home", wanted_calendars=["Own", "Team"]),
        dict(user_id=2, display_name="Bo", email="bo@example.org", zone=ZONE, home_place="Home", wanted_calendars=["Own"]),
    ],
    "places": [dict(user_id=1, place_name="Home", latitude=34.0, longitude=-118.0, zone=ZONE, location_id=3)],
    "calendar_lists": [
        dict(user_id=1, list_pos=0, calendar_id="o", summary="Own", zone=ZONE),
        dict(user_id=1, list_pos=1, calendar_id="t", summary="Team", zone=ZONE),
        dict(user_id=1, list_pos=2, calendar_id="u", summary="Unwanted", zone=ZONE),
        dict(user_id=2, list_pos=0, calendar_id="b", summary="Own", zone=ZONE),
    ],
    "calendar_items": [
        event("o", "at-run", "2024-01-15T13:30:00Z", "2024-01-15T14:30:00Z", "Starts with the run"),
        event("o", "last", "2024-01-16T07:59:59Z", "2024-01-16T09:00:00Z", "<b>&"),
        event("o", "midnight", "2024-01-16T08:00:00Z", "2024-01-16T09:00:00Z", "Starts at midnight"),
        event("o", "standup", "2024-01-15T09:00:00-08:00", "2024-01-15T09:30:00-08:00", "Standup"),
        event("t", "standup", "2024-01-15T17:00:00Z", "2024-01-15T17:30:00Z", "Standup"),
        event("o", "holiday", "2024-01-16", "2024-01-17", "All day at home"),
        event("t", "trip", "2024-01-16", "2024-01-17", "Trip", zone="Pacific/Honolulu"),
        event("o", "review", "2024-01-08T20:00:00Z", "2024-01-08T21:00:00Z", "Weekly review") | {"recurrence": ["RRULE:FREQ=WEEKLY"]},
        event("u", "other", "2024-01-15T18:00:00Z", "2024-01-15T19:00:00Z", "On another calendar"),
        *[
            event("b", f"e{i * 37 % 101}", f"2024-01-15T{14 + i // 60}:{i % 60:02d}:00Z", "2024-01-15T23:00:00Z", f"{i}", user=2)
            for i in range(101)
        ],
    ],
    "series_items": [],
    "forecast_pulls": [dict(location_id=3, fetched_at=LANDED, ok=True, payload=json.dumps(FORECAST))],
    "service_snapshots": [
        row
        for resource, payload in (("projects", PROJECTS), ("labels", LABELS))
        for row in (
            fetched(resource, LANDED, True, payload), fetched(resource, FAILED, False, []), fetched(resource, TOO_LATE, True, [])
        )
    ],
    "task_changes": [
        task(1, "Report", 8, 2, "2024-01-15", [6, 5]),
        task(2, "Mail", 8, 1, "2024-01-10", [5]),
        task(3, "Lost", 99, 0, "2024-01-15", None),
        task(4, "Dig", 7, 3, "2024-01-15", [6]),
        task(5, "Plant", 7, 1, "2024-01-16", [5]),
        task(6, "Some day", 7, 2, None, [5]),
        task(7, "Done", 7, 4, "2024-01-15", [5], checked=True),
        task(8, "Next week", 7, 5, "2024-01-17", []),
    ],
    "completed_pages": [
        completion(21, "Sweep", 7, "18:00:00"), completion(21, "Sweep", 7, "18:00:00", page=1),
        completion(22, "Sweep", 7, "19:00:00"), completion(23, "File", 99, "17:00:00"),
        completion(24, "The day before", 7, "07:59:59"),
    ],
    "activity_reports": [
        report(dt.datetime(2024, 1, 15, 20), ("09", "editor", 5000)),
        report(dt.datetime(2024, 1, 16, 3), ("09", "editor", 7), ("10", "editor", 14), ("10", "mail", 9), ("11", "clock", 6)),
    ],
    "digest_requests": [
        dict(request_id=1, user_id=1, kind="agenda", as_of=MORNING, requested_at=MORNING, place_name="Home"),
        dict(request_id=2, user_id=1, kind="journal", as_of=EVENING, requested_at=EVENING, place_name="Home"),
        dict(request_id=3, user_id=2, kind="agenda", as_of=MORNING, requested_at=MORNING, place_name="Home"),
    ],
}


@pytest.fixture(scope="module")
def day(spark):
    folder = tempfile.mkdtemp(prefix="dayloom-test-")
    for name, rows in TABLES.items():
        schema = SCHEMAS[name]
        made = spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)
        made.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    context = Context(spark, folder)
    context.folder = folder
    return context


def listed(rows, order, *columns, user=1):
    return [tuple(r) for r in rows.filter(F.col("user_id") == user).orderBy(order).select(*columns).collect()]


def test_agenda_events(day):
    event_or_weather = F.when(F.col("source") == "calendar", F.col("summary")).alias("event")
    assert listed(day.events_today, "seq", "seq", "time_label", event_or_weather) == [
        (1, "06:58 AM", None), (2, "09:00 AM", "Standup"), (3, "02:00 PM", None), (4, "05:10 PM", None), (5, "11:59 PM", "<b>&")
    ]
    assert listed(day.events_tomorrow, "seq", "seq", "time_label", event_or_weather) == [
        (1, "02:00 AM", "Trip"), (2, "06:00 AM", None)
    ]


def test_options_widen_the_event_sections(spark, day):
    event = F.col("summary")
    past = Context(spark, day.folder, include_past=True)
    assert listed(past.journal_events, "seq", event) == [("Starts with the run",), ("Standup",), ("<b>&",)]

    midnight = Context(spark, day.folder, include_midnight=True)
    calendar = midnight.events_tomorrow.filter("source = 'calendar'")
    assert listed(calendar, "seq", "time_label", event) == [
        ("12:00 AM", "All day at home"), ("12:00 AM", "Starts at midnight"), ("02:00 AM", "Trip")
    ]

    series = Context(spark, day.folder, include_recurring=True)
    calendar = series.events_today.filter("source = 'calendar'")
    assert listed(calendar, "seq", "time_label", event) == [
        ("09:00 AM", "Standup"), ("12:00 PM", "Weekly review"), ("11:59 PM", "<b>&")
    ]
    assert listed(series.journal_events, "seq", event) == listed(day.journal_events, "seq", event)

    every = Context(spark, day.folder, include_past=True, include_recurring=True)
    assert ("Weekly review",) in listed(every.journal_events, "seq", event)


def test_weather_moments(day):
    assert listed(day.weather_moments, "seq", "moment") == [("Sunrise",), ("TempHigh",), ("Sunset",), ("TempLow",)]


def test_only_the_earliest_100_events_of_a_calendar(day):
    kept = listed(day.next_events, "rank", "rank", "summary", user=2)
    assert kept == [(i + 1, str(i)) for i in range(100)]


def test_task_sections(day):
    columns = ("seq", "content", "project_name")
    assert listed(day.tasks_with_projects, "seq", *columns) == [
        (1, "Mail", "Office"), (2, "Report", "Office"), (3, "Plant", "Garden"), (4, "Some day", "Garden"),
        (5, "Dig", "Garden"), (6, "Next week", "Garden"), (7, "Lost", None),
    ]
    assert listed(day.work_tasks, "seq", *columns) == [(1, "Mail", "Office"), (2, "Report", "Office")]
    assert listed(day.other_tasks, "seq", *columns) == [(1, "Dig", "Garden"), (2, "Lost", None)]
    assert listed(day.tomorrow_tasks, "seq", *columns) == [(1, "Plant", "Garden")]
    summary = tasks.overdue_task_summary(day.tasks_with_projects, day.runs)
    assert listed(summary, "as_of", "due_today", "overdue", "undated", "oldest_due", "max_days_overdue") == [
        (3, 1, 1, dt.date(2024, 1, 10), 5)
    ]


def test_completions(day):
    assert listed(day.completed_counts, "as_of", "completed_total") == [(3,)]
    assert listed(day.completed_with_projects, "seq", "content", "project_name") == [
        ("File", None), ("Sweep", "Garden"), ("Sweep", "Garden")
    ]
    assert listed(day.completed_dedup, "seq", "content", "project_name") == [("File", None), ("Sweep", "Garden")]


def test_tracked_time(day):
    minutes = F.col("minutes").cast("string")
    assert listed(day.activity_totals, "activity", "activity", "seconds", "entries") == [
        ("clock", 6, 1), ("editor", 21, 2), ("mail", 9, 1)
    ]
    assert listed(day.activity_ranked, "rank", "rank", "activity", minutes) == [(1, "editor", "0.4"), (2, "mail", "0.2")]
    hours = activity.activity_by_hour(day.activity_day_rows).filter("activity = 'editor'")
    assert listed(hours, "hour_label", "hour_label", "seconds") == [("09:00", 7), ("10:00", 14)]


def table(*rows):
    return TABLE_OPEN + "".join(f"<tr><td>{a}</td><td>{b}</td></tr>" for a, b in rows) + TABLE_CLOSE


def test_complete_journal(day):
    assert listed(day.journal_digests, "as_of", "subject", "html") == [
        (
            "Ann's Daily Journal Items for Mon Jan-15",
            "<html><body><h1>Daily Journal</h1><h2>Events Today</h2>" + table(("11:59 PM", "&lt;b&gt;&amp;"))
            + "<h2>Tasks Completed Today</h2>" + table(("File", ""), ("Sweep", "Garden"))
            + "<h2>Time</h2>" + table(("editor", "0.4"), ("mail", "0.2")) + "</body></html>",
        )
    ]


def test_agenda_sections_in_order(day):
    [(subject, html)] = listed(day.agenda_digests, "as_of", "subject", "html")
    assert subject == "Ann's Daily Agenda for Mon Jan-15"
    parts = [
        "<li>Next 7 days: Dry &amp; mild.\n</li><li>Today(Monday), Fog. ", "<li>No Alerts\n</li></ul>", "Standup", "&lt;b&gt;&amp;",
        "<h3>Work Tasks:</h3>" + table(("Mail", "Office"), ("Report", "Office")) + "<p>\N{FULL MOON SYMBOL}", "Trip",
        "<h3>Tasks:</h3>" + table(("Plant", "Garden")),
        "<h2>Other Tasks Today:</h2>" + table(("Dig", "Garden"), ("Lost", "")) + "</body></html>",
    ]
    found = [html.find(p) for p in parts]
    assert -1 not in found and found == sorted(found)
    assert "midnight" not in html and "All day" not in html and "another" not in html


def test_separate_parts(spark, day):
    parts = jobs.digest_html_parts(spark, day.folder).filter("kind = 'agenda' or part <> 'journal_events'")
    found = [tuple(r) for r in parts.filter("user_id = 1").orderBy("kind", "part_no").select("part_no", "part", "heading", "content").collect()]
    [(html,)] = listed(day.agenda_digests, "as_of", "html")
    assert [f[:3] for f in found[:8]] == [
        (1, "header", "Daily Agenda"), (2, "weather", "Weather \N{FOG}\ufe0f"), (3, "today_events", "Today, 01.15.Mon:"), (4, "work_tasks", "Work Tasks:"),
        (5, "moon", ""), (6, "tomorrow_events", "Tomorrow,01.16.Tue:"), (7, "tomorrow_tasks", "Tasks:"), (8, "other_tasks", "Other Tasks Today:"),
    ]
    places = [html.index(f[3]) for f in found[1:8]]
    assert places == sorted(places) and found[4][3] == "\N{FULL MOON SYMBOL}"
    assert found[8:] == [
        (1, "header", "Daily Completions", ""), (3, "completed", "Tasks Completed Today", table(("File", ""), ("Sweep", "Garden"))),
        (4, "time", "Time", table(("editor", "0.4"), ("mail", "0.2"))),
    ]
    bare = jobs.digest_html_parts(spark, day.folder).filter("user_id = 2 and part in ('weather', 'moon')")
    assert listed(bare, "part_no", "heading", "content", user=2) == [("Weather", ""), ("", "")]


def test_weekly_reviews(spark, day):
    """The task of the 14th, a Sunday, belongs to the week before; the last projects snapshot of the 15th's week is empty."""
    columns = ("week_start", "events", "completed", "tracked_seconds", "completed_html", "time_html")
    assert listed(jobs.weekly_reviews(spark, day.folder), "week_start", *columns) == [
        (dt.date(2024, 1, 8), 1, 1, 0, table(("The day before", "Garden")), table()),
        (
            dt.date(2024, 1, 15), 8, 3, 36, table(("File", ""), ("Sweep", "")),
            table(("editor", "0.4"), ("mail", "0.2"), ("clock", "0.1")),
        ),
    ]
    assert listed(jobs.weekly_reviews(spark, day.folder), "week_start", *columns, user=2) == [
        (dt.date(2024, 1, 15), 101, 0, 0, table(), table())
    ]
