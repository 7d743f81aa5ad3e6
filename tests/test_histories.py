"""Project histories, missed digests and punctuality, with rows made up for the tests and results worked out by hand."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from dayloom import jobs
from dayloom.context import Context
from dayloom.sources.tables import SCHEMAS
from tests.test_stored_tables import folder_with, plain
from tests.test_streaming import T0

HOUR = dt.timedelta(hours=1)


def utc(text):
    return F.lit(text).cast("timestamp")


def snapshot(hour, *projects, ok=True, resource="projects", user=1):
    listed = [dict(zip(("id", "name", "order", "indent"), p)) for p in projects]
    return user, resource, T0 + hour * HOUR, ok, json.dumps(listed)


def test_project_history(spark, scratch):
    home, garden = (1, "Home", 1, 1), (2, "Garden", 2, None)
    rows = [
        snapshot(0, home, garden, (1, "repeated id", 9, 9), (None, "no id", 1, 1)),
        snapshot(1, home, garden),
        snapshot(2, ok=False),
        snapshot(3, home, garden, resource="labels"),
        snapshot(4, (1, "House", 1, 1), garden),
        snapshot(5, home),
        snapshot(6),
        snapshot(7, home, garden),
        snapshot(5, garden, user=2),
    ]
    base = folder_with(spark, scratch, service_snapshots=rows + rows[::2])
    found = jobs.project_history(spark, base)
    hours = lambda t: t and (t - T0.replace(tzinfo=t.tzinfo)) // HOUR
    names = {(r.user_id, r.project_id, hours(r.valid_from)): (r.project_name, r.project_indent, hours(r.valid_to)) for r in found.collect()}
    assert names == {
        (1, 1, 0): ("Home", 1, 4), (1, 1, 4): ("House", 1, 5), (1, 1, 5): ("Home", 1, 6), (1, 1, 7): ("Home", 1, None),
        (1, 2, 0): ("Garden", None, 5), (1, 2, 7): ("Garden", None, None), (2, 2, 5): ("Garden", None, None),
    }
    assert found.count() == len(names)


def test_any_batching_gives_the_same_project_history(spark, scratch):
    rng = random.Random(3)
    listed = lambda: [(i, rng.choice("ab"), 1, 1) for i in range(4) if rng.random() < 0.7]
    base = folder_with(spark, scratch, service_snapshots=[snapshot(h, *listed()) for h in [*range(30), 7, 19]])
    expected = plain(jobs.project_history(spark, base))
    for since, cutoff in [(T0 + 18 * HOUR, None), (None, T0 + 7 * HOUR), (T0 + 5 * HOUR, T0 + 20 * HOUR), (None, T0 + 7 * HOUR)]:
        found = jobs.project_history(spark, base, since=since, cutoff=cutoff, table=f"{scratch}/history")
    assert plain(found) == expected


def test_history_tells_each_runs_projects(spark, medium):
    history = jobs.project_history(spark, medium).withColumnRenamed("user_id", "of")
    shown = jobs.project_dimension(spark, medium).select("user_id", "kind", "as_of", "project_id", "project_name")
    holds = (F.col("of") == F.col("user_id")) & (F.col("valid_from") <= F.col("as_of"))
    holds = holds & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("as_of")))
    found = Context(spark, medium).runs.join(history, holds).select(*shown.columns)
    assert shown.count() and not found.exceptAll(shown).count() and not shown.exceptAll(found).count()


def members(spark, *rows):
    """Members of (id, zone, created_at)."""
    table = spark.createDataFrame([r[:2] for r in rows], "user_id long, zone string")
    created = F.create_map(*[c for r in rows for c in (F.lit(r[0]).cast("long"), utc(r[2]))])
    filled = table.withColumn("created_at", created[F.col("user_id")]).withColumns({"email": F.lit("a@example.org"), "home_place": F.lit("home")})
    missing = {f.name: F.lit(None).cast(f.dataType) for f in SCHEMAS["members"] if f.name not in filled.columns}
    return filled.withColumns(missing).select(*SCHEMAS["members"].names)


def test_missed_digests(spark, scratch):
    """Berlin leaves summer time on 25 October 2026; the digest stays due at half past five."""
    members(spark, (1, "Europe/Berlin", "2026-01-01"), (2, "UTC", "2026-10-25 12:00:00")).write.parquet(f"{scratch}/members.parquet")
    requests = [(5, 1, "agenda", "2026-10-24 03:30:00"), (9, 1, "journal", "2026-10-24 21:30:00"), (7, 1, "agenda", "2026-10-26 04:30:00")]
    table = spark.createDataFrame([(*r, r[3], None) for r in requests], "request_id long, user_id long, kind string, as_of string, requested_at string, place_name string")
    table = table.withColumns({c: F.col(c).cast("timestamp") for c in ("as_of", "requested_at")})
    table.write.parquet(f"{scratch}/digest_requests.parquet")
    found = jobs.missed_digests(spark, scratch, path=f"{scratch}/made-up", requested_at="2026-10-27")
    listed = found.select("user_id", "kind", F.col("local_date").cast("string"), F.col("as_of").cast("string"))
    # The journal of half past nine in the evening, UTC, is one of the 24th in Berlin (23:30).
    assert sorted(map(tuple, listed.collect())) == [
        (1, "agenda", "2026-10-25", "2026-10-25 04:30:00"),
        (1, "journal", "2026-10-25", "2026-10-25 19:00:00"),
        (2, "journal", "2026-10-25", "2026-10-25 20:00:00"),
    ]
    made = spark.read.parquet(f"{scratch}/made-up")
    assert made.columns == table.columns and made.where("request_id > 9 and place_name is null").select("request_id").distinct().count() == 3
    made.write.mode("append").parquet(f"{scratch}/digest_requests.parquet")
    assert jobs.missed_digests(spark, scratch).count() == 0


def test_completion_punctuality(spark, scratch):
    members(spark, (1, "America/New_York", "2026-01-01")).write.parquet(f"{scratch}/members.parquet")
    at = dt.datetime(2026, 10, 1)
    due = lambda task, days, date: (1, task, at + dt.timedelta(days=days), "x", 7, 1, 1, date, None, False, False)
    done = lambda task, text, user=1: (user, T0, 1, task, "x", 7, text)
    changes = [due(1, 0, "2026-10-18"), due(1, 15, "2026-10-20"), due(1, 30, "2026-10-01"), due(2, 0, "soon"), due(2, 0, "2026-10-16"), due(3, 0, "2026-10-16"), due(3, 1, None), due(4, 29, "2026-10-01")]
    pages = [
        done(1, "Mon 19 Oct 2026 03:30:00 +0000"),  # Sunday evening in New York
        done(1, "Tue 20 Oct 2026 12:00:00 +0000"),
        done(2, "Mon 19 Oct 2026 12:00:00 +0000"),  # three days late
        done(3, "Mon 19 Oct 2026 12:00:00 +0000"), done(4, "Mon 19 Oct 2026 12:00:00 +0000"),
        done(5, "some day"), done(1, "Mon 19 Oct 2026 12:00:00 +0000", user=2),
    ]
    found = jobs.completion_punctuality(spark, folder_with(spark, scratch, completed_pages=pages * 2, task_changes=changes * 2))
    assert sorted(map(tuple, found.collect())) == [
        (1, dt.date(2026, 10, 12), 1, 1, 0, 0, 0), (1, dt.date(2026, 10, 19), 4, 1, 1, 2, 3)
    ]
