"""Completed tasks: per-run completions since local midnight, counts, projects, dedup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayloom.functions.times import local_date, parse_iso_date
from dayloom.operators.asof import latest_at_or_before
from dayloom.operators.timeline import keep_first
from dayloom.sources.snapshots import projects_by_run, with_own_project

RUN = ["user_id", "as_of"]
COMPLETION_KEY = ["user_id", "task_id", "completed_date"]


def with_completed_at(pages: DataFrame) -> DataFrame:
    """Page rows with ``completed_at`` parsed from 'EEE dd MMM yyyy HH:mm:ss +hhmm'."""
    from dayloom.sources.completed import parse_completed_date

    return pages.withColumn("completed_at", parse_completed_date("completed_date"))


def completed_since_midnight(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Per journal run, distinct completions with ``d0 <= completed_at <= as_of``,
    counting only page rows landed by ``as_of``.

    The join key adds the UTC day: each run is expanded to the (at most two)
    UTC dates its local day touches, so each run meets only the page rows of
    those days rather than all rows of its user.  Both are brought together by user, so
    nothing that follows for each run needs another shuffle.
    """
    first, last = runs.select(F.min("d0")).scalar(), runs.select(F.max("as_of")).scalar()
    rows = with_completed_at(pages).filter(F.col("completed_at").between(first, last))
    rows = rows.withColumn("_day", F.to_date("completed_at")).repartition("user_id")
    j = runs.filter(F.col("kind") == "journal").repartition("user_id").select(
        *RUN, "d0", F.explode(F.sequence(F.to_date("d0"), F.to_date("as_of"))).alias("_day")
    )
    m = j.join(rows, ["user_id", "_day"], "inner").filter(
        (F.col("fetched_at") <= F.col("as_of"))
        & (F.col("completed_at") >= F.col("d0"))
        & (F.col("completed_at") <= F.col("as_of"))
    )
    return m.groupBy(*RUN, "_day", "task_id", "completed_date").agg(
        F.first("completed_at").alias("completed_at"),
        F.max_by(
            F.struct("content", "project_id"), F.struct("fetched_at", "content", "project_id")
        ).alias("_v"),
    ).select(*RUN, "task_id", "completed_date", "completed_at", "_v.content", "_v.project_id")


def completed_counts(since: DataFrame, runs: DataFrame) -> DataFrame:
    """Per journal run, completions since midnight (0 when none)."""
    n = since.groupBy(*RUN).agg(F.count(F.lit(1)).alias("completed_total"))
    j = runs.filter(F.col("kind") == "journal").select(*RUN)
    return j.join(n, RUN, "left").select(
        *RUN, F.coalesce("completed_total", F.lit(0)).cast("long").alias("completed_total")
    )


def completed_with_projects(since: DataFrame, projects: DataFrame) -> DataFrame:
    """Completions left-joined to the run's projects, numbered by completion time."""
    c = with_own_project(since.join(projects_by_run(projects, "journal"), RUN, "left"))
    w = Window.partitionBy(*RUN).orderBy("completed_at", "task_id")
    return c.select(
        *RUN,
        F.row_number().over(w).cast("int").alias("seq"),
        "task_id",
        "completed_at",
        "content",
        "project_name",
    )


def earliest_completions(with_projects: DataFrame) -> DataFrame:
    """One row per run, task text and project name (nulls equal): the earliest."""
    return keep_first(
        with_projects.drop("seq"), group=[*RUN, "content", "project_name"], order=["completed_at", "task_id"]
    )


def completed_dedup(with_projects: DataFrame) -> DataFrame:
    """The :func:`earliest_completions`, numbered by completion time."""
    w = Window.partitionBy(*RUN).orderBy("completed_at", "task_id")
    return earliest_completions(with_projects).select(
        *RUN,
        F.row_number().over(w).cast("int").alias("seq"),
        "task_id",
        "completed_at",
        "content",
        "project_name",
    )


def daily_completion_trend(completions: DataFrame, members: DataFrame) -> DataFrame:
    """Per user and local date: completions, distinct tasks and distinct texts."""
    c = completions.filter(F.col("completed_at").isNotNull()).join(
        members.select("user_id", "zone"), "user_id", "inner"
    )
    c = c.withColumn("local_date", local_date("completed_at", "zone"))
    return c.groupBy("user_id", "local_date").agg(
        F.count(F.lit(1)).alias("completions"),
        F.countDistinct("task_id").alias("distinct_tasks"),
        F.countDistinct("content").alias("distinct_texts"),
    )


def completion_punctuality(completions: DataFrame, changes: DataFrame, members: DataFrame) -> DataFrame:
    """Per user and Monday-starting week: completions on time, late and undated, and the days late.

    Each completion is judged by the due date its task had at that instant, and by its
    date in the member's zone.
    """
    done = completions.filter("completed_at is not null").join(members.select("user_id", "zone"), "user_id")
    done = done.select("user_id", "task_id", "completed_at", local_date("completed_at", "zone").alias("day"))
    due = changes.groupBy("user_id", "task_id", "changed_at").agg(F.max(parse_iso_date("due_date")).alias("due"))
    done = latest_at_or_before(done, due, ["user_id", "task_id"], "completed_at", "changed_at", carry=["due"])
    late = F.datediff("day", "due")
    return done.groupBy("user_id", F.date_trunc("week", "day").cast("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("completions"),
        F.count(F.when(late <= 0, 1)).alias("on_time"),
        F.count(F.when(late > 0, 1)).alias("late"),
        F.count(F.when(F.col("due").isNull(), 1)).alias("undated"),
        F.coalesce(F.sum(F.when(late > 0, late)), F.lit(0)).cast("long").alias("days_late"),
    )
