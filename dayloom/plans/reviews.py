"""Weekly reviews: what a member's calendars, completed tasks and tracked time say about a week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.functions.text import one_decimal_text
from dayloom.functions.times import local_date, local_midnight
from dayloom.operators.asof import latest_at_or_before
from dayloom.operators.timeline import keep_first
from dayloom.plans.sections import TABLE_CLOSE, TABLE_OPEN, html_rows
from dayloom.sources.snapshots import project_elements

WEEK = ["user_id", "week_start"]
CELL = "struct<n1:long,n2:long,c1:string,c2:string>"


def monday(day) -> F.Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", day).cast("date")


def weekly_completions(completions: DataFrame, members: DataFrame, good: DataFrame) -> DataFrame:
    """Each week's completed tasks, one row per text and project name, the earliest.

    Projects are named as in the last good snapshot (``good``) from before the week's
    end, the local midnight after its Sunday.
    """
    rows = completions.filter("completed_at is not null").join(members.select("user_id", "zone"), "user_id")
    rows = rows.withColumn("week_start", monday(local_date("completed_at", "zone")))
    end = local_midnight(F.date_add("week_start", 7), "zone") - F.expr("interval 1 microsecond")
    weeks = rows.select(*WEEK, end.alias("week_end")).distinct()
    projects = good.filter("resource = 'projects'").select("user_id", "fetched_at")
    weeks = latest_at_or_before(weeks, projects, ["user_id"], "week_end", "fetched_at", carry=["fetched_at"])
    names = weeks.join(project_elements(good), ["user_id", "fetched_at"])
    names = names.select(*WEEK, F.col("e.id").alias("project_id"), F.col("e.name").alias("project_name"))
    named = rows.join(names, [*WEEK, "project_id"], "left").select(*WEEK, "task_id", "completed_at", "content", "project_name")
    return keep_first(named, group=[*WEEK, "content", "project_name"], order=["completed_at", "task_id"])


def weekly_reviews(events: DataFrame, trend: DataFrame, tracked: DataFrame, completed: DataFrame, members: DataFrame) -> DataFrame:
    """One row per member and week that has events, completed tasks or tracked time.

    ``events`` and ``trend`` hold counts per local day, ``tracked`` a week's activities,
    and ``completed`` the rows of :func:`weekly_completions`.  All are brought to one
    form and put together in a single aggregate.
    """

    def part(rows: DataFrame, name: str, **columns: F.Column) -> DataFrame:
        return rows.select(*WEEK, F.lit(name).alias("part"), *[c.alias(n) for n, c in columns.items()])

    def cell(n1, n2, c1, c2) -> F.Column:
        return F.struct(n1, n2, c1, c2).cast(CELL)

    by_day = lambda rows: rows.withColumn("week_start", monday("local_date"))
    minutes = cell(F.col("rank"), F.lit(None), F.col("activity"), one_decimal_text("minutes"))
    task = cell(F.unix_micros("completed_at"), F.col("task_id"), F.col("content"), F.col("project_name"))
    rows = part(by_day(events), "events", n=F.col("events"))
    for more in (
        part(by_day(trend), "completions", n=F.col("completions")),
        part(tracked, "time", n=F.col("seconds"), cell=minutes),
        part(completed, "completed", cell=task),
    ):
        rows = rows.unionByName(more, allowMissingColumns=True)

    def total(name: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("part") == name, F.col("n"))), F.lit(0))

    def table(name: str) -> F.Column:
        cells = F.array_sort(F.collect_list(F.when(F.col("part") == name, F.col("cell"))))
        return F.concat(F.lit(TABLE_OPEN), html_rows(cells), F.lit(TABLE_CLOSE))

    return rows.join(members.select("user_id"), "user_id", "left_semi").groupBy(*WEEK).agg(
        total("events").alias("events"),
        total("completions").alias("completed"),
        total("time").alias("tracked_seconds"),
        table("completed").alias("completed_html"),
        table("time").alias("time_html"),
    )
