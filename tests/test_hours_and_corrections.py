"""Hours of planned and spent time, and corrections of journals; all rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from dayloom import jobs
from dayloom.operators.corrections import journal_corrections
from dayloom.operators.hours import planned_and_spent_hours


def frame(spark, schema, *rows):
    """Rows whose columns named in ``schema`` are cast from text."""
    names, kinds = zip(*(c.split() for c in schema.split(", ")))
    texts = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    return texts.select(*[F.col(n).cast(k).alias(n) for n, k in zip(names, kinds)])


def test_hours(spark):
    """Berlin repeats the hour from two on 25 October 2026; Kathmandu is 5:45 ahead of UTC."""
    members = frame(spark, "user_id long, zone string", ("1", "Europe/Berlin"), ("2", "Asia/Kathmandu"))
    blocks = frame(
        spark, "user_id long, block_start timestamp, block_end timestamp",
        ("1", "2026-10-24 23:50:00", "2026-10-25 02:00:30"), ("2", "2026-10-01 00:10:00", "2026-10-01 00:20:00"),
    )
    tracked = frame(
        spark, "user_id long, hour_local timestamp_ntz, seconds long, productivity int",
        ("1", "2026-10-25 03:00:00", "50", "1"), ("1", "2026-10-25 03:00:00", "7", "0"), ("1", "2026-10-25 05:00:00", None, "2"),
        ("1", None, "9", "2"), ("3", "2026-10-25 03:00:00", "50", "1"),
    )
    done = frame(spark, "user_id long, completed_at timestamp", ("1", "2026-10-25 09:59:59"), ("1", None), ("3", "2026-10-25 09:59:59"))
    found = planned_and_spent_hours(blocks, tracked, done, members)
    at = lambda day, hour: dt.datetime(2026, 10, day, hour)
    assert sorted(map(tuple, found.collect())) == [
        (1, at(25, 1), 10.0, 0, 0, 0), (1, at(25, 2), 120.0, 0, 0, 0), (1, at(25, 3), 0.5, 57, 50, 0), (1, at(25, 10), 0.0, 0, 0, 1),
        (2, at(1, 5), 5.0, 0, 0, 0), (2, at(1, 6), 5.0, 0, 0, 0),
    ]


def test_busy_minutes_add_up(spark, small):
    total = lambda rows: {r[0]: round(r[1], 3) for r in rows.groupBy("user_id").agg(F.sum("busy_minutes")).collect() if r[1]}
    assert total(jobs.planned_and_spent_hours(spark, small)) == total(jobs.busy_blocks_per_day(spark, small)) != {}


def test_corrections(spark):
    runs = frame(
        spark, "user_id long, kind string, as_of timestamp, zone string, local_date date",
        ("1", "journal", "2026-10-20 18:00:00", "Europe/Berlin", "2026-10-20"), ("1", "agenda", "2026-10-20 04:00:00", "Europe/Berlin", "2026-10-20"),
    )
    shown = frame(spark, "user_id long, as_of timestamp, activity string, seconds long",
                  *[("1", "2026-10-20 18:00:00", *r) for r in [("mail", "60"), ("code", "600"), ("chat", "5"), ("gone", "30")]])
    heads = ["Date", "Activity", "Time Spent (seconds)"]
    row = lambda name, seconds: ["2026-10-20T10:00:00", name, str(seconds)]
    late, early = dt.datetime(2026, 10, 21), dt.datetime(2026, 10, 20, 12)
    reports = spark.createDataFrame(
        [(1, late.date() - dt.timedelta(days=1), t, heads, rows) for t, rows in [
            (late, [row("mail", 60), row("code", 900), row("chat", 6), row("Mail", 12)]), (early, [row("mail", 1)])] * 2],
        "user_id long, report_date date, fetched_at timestamp, row_headers array<string>, rows array<array<string>>",
    )
    seen = frame(spark, "user_id long, as_of timestamp, content string", *[("1", "2026-10-20 18:00:00", c) for c in ("water", "call")])
    done = frame(spark, "user_id long, completed_at timestamp, content string", *[
        ("1", *r) for r in [("2026-10-20 08:00:00", "water"), ("2026-10-20 21:59:00", "water"), ("2026-10-20 09:00:00", "call"),
                            ("2026-10-20 22:00:00", "call"), ("2026-10-19 22:00:00", "night"), (None, "never")]])
    found = journal_corrections(runs, shown, reports, seen, done)
    assert sorted(tuple(r)[2:] for r in found.collect()) == [
        ("completed", "night", 0.0, 1.0), ("completed", "water", 1.0, 2.0),
        ("time", "Mail", 0.0, 0.2), ("time", "code", 10.0, 15.0), ("time", "gone", 0.5, 0.0),
    ]
