"""Open tasks per agenda run: projects joined, due-date sections, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayloom.functions.times import parse_iso_date
from dayloom.operators.spans import spread_over_weeks, with_week
from dayloom.sources.snapshots import projects_by_run, with_own_project
from dayloom.operators.versions import TASK_ALL, TASK_KEY, in_interval, newest_task, task_intervals

RUN = ["user_id", "as_of"]


def task_order() -> list[F.Column]:
    """Project order (unmatched projects last), then task order, then id."""
    return [F.col("project_order").asc_nulls_last(), F.col("item_order"), F.col("task_id")]

SECTION_COLUMNS = ["user_id", "as_of", "seq", "task_id", "content", "project_name", "due_date"]


def tasks_with_projects(
    changes: DataFrame, runs: DataFrame, projects: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Each agenda run's open tasks as landed by its instant, left-joined to its projects.

    Task versions become validity intervals once; each run picks the version
    current at its ``as_of`` and drops tasks then checked or deleted.  With ``labels``,
    ``is_work`` tells whether a task carries one of the run's work labels.

    A run brings its projects and work labels with it, and everything is brought together
    by user once, so a run's many tasks are not shuffled again.
    """
    agenda = runs.filter(F.col("kind") == "agenda").select(*RUN, "local_date").repartition("user_id")
    agenda = agenda.join(projects_by_run(projects, "agenda"), RUN, "left")
    is_work = []
    if labels is not None:
        work = labels.filter("kind = 'agenda' and is_work").groupBy(*RUN).agg(F.collect_set("label_id").alias("work_labels"))
        agenda = agenda.join(work, RUN, "left")
        is_work = [F.coalesce(F.arrays_overlap("label_ids", "work_labels"), F.lit(False)).alias("is_work")]
    changes = changes.filter(F.col("changed_at") <= runs.select(F.max("as_of")).scalar())  # no run sees later ones
    spans = task_intervals(changes).filter("is_open")
    spans = spread_over_weeks(spans, runs, F.col("valid_from"), F.col("valid_to"))
    open_tasks = with_week(agenda).join(spans, ["user_id", "_week"], "inner").filter(in_interval("as_of"))
    t = with_own_project(open_tasks)
    w = Window.partitionBy(*RUN).orderBy(*task_order())
    return t.select(
        *RUN,
        F.row_number().over(w).cast("int").alias("seq"),
        "task_id",
        "content",
        "project_id",
        "project_name",
        "project_order",
        "item_order",
        parse_iso_date("due_date").alias("due_date"),
        "label_ids",
        "local_date",
        *is_work,
    )


def _renumbered(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy(*RUN).orderBy(*task_order())
    return rows.withColumn("seq", F.row_number().over(w).cast("int")).select(*SECTION_COLUMNS)


def _work_tagged(due: DataFrame, labels: DataFrame) -> DataFrame:
    """(run, task) pairs whose labels include one of the run's work labels."""
    work = labels.filter((F.col("kind") == "agenda") & F.col("is_work")).select(*RUN, "label_id")
    tagged = due.select(*RUN, "task_id", F.explode("label_ids").alias("label_id"))
    return tagged.join(work, [*RUN, "label_id"], "left_semi").select(*RUN, "task_id").distinct()


def due_tasks(tasks: DataFrame) -> DataFrame:
    """Tasks due on or before the run's local date (null due dates never qualify)."""
    return tasks.filter(F.col("due_date") <= F.col("local_date"))


def work_tasks_due(tasks: DataFrame, labels: DataFrame) -> DataFrame:
    """Due today or overdue, carrying a work label."""
    due = due_tasks(tasks)
    return _renumbered(due.join(_work_tagged(due, labels), [*RUN, "task_id"], "left_semi"))


def other_tasks_due(tasks: DataFrame, labels: DataFrame) -> DataFrame:
    """Due today or overdue, without a work label (unlabelled tasks included)."""
    due = due_tasks(tasks)
    return _renumbered(due.join(_work_tagged(due, labels), [*RUN, "task_id"], "left_anti"))


def tasks_due_tomorrow(tasks: DataFrame) -> DataFrame:
    """Due exactly the day after the run's local date, labels ignored."""
    return _renumbered(tasks.filter(F.col("due_date") == F.date_add("local_date", 1)))


def overdue_task_summary(tasks: DataFrame, runs: DataFrame) -> DataFrame:
    """Per agenda run: due today, overdue, undated, oldest overdue date and its age."""
    overdue = F.col("due_date") < F.col("local_date")
    per_run = tasks.groupBy(*RUN).agg(
        F.count(F.when(F.col("due_date") == F.col("local_date"), 1)).alias("due_today"),
        F.count(F.when(overdue, 1)).alias("overdue"),
        F.count(F.when(F.col("due_date").isNull(), 1)).alias("undated"),
        F.min(F.when(overdue, F.col("due_date"))).alias("oldest_due"),
    )
    agenda = runs.filter(F.col("kind") == "agenda").select(*RUN, "local_date")
    s = agenda.join(per_run, RUN, "left")
    return s.select(
        *RUN,
        F.coalesce("due_today", F.lit(0)).alias("due_today"),
        F.coalesce("overdue", F.lit(0)).alias("overdue"),
        F.coalesce("undated", F.lit(0)).alias("undated"),
        "oldest_due",
        F.datediff("local_date", "oldest_due").alias("max_days_overdue"),
    )


def postponed_tasks(changes: DataFrame) -> DataFrame:
    """Tasks whose due date was moved later: how often, by how many days, from when to when.

    Each version is compared with the dated one before it; undated versions are
    passed over and earlier dates take nothing back.  ``content`` and ``state``
    are the newest version's.  Window and aggregate share one shuffle.
    """
    due = F.col("_due")
    dated = changes.select(*TASK_ALL, parse_iso_date("due_date").alias("_due"))
    before = Window.partitionBy(*TASK_KEY).orderBy("changed_at", "_due").rowsBetween(Window.unboundedPreceding, -1)
    moved = F.datediff(due, F.last("_due", ignorenulls=True).over(before))
    at = F.when(due.isNotNull(), F.struct("changed_at", "_due"))
    tasks = dated.withColumn("_later", F.when(moved > 0, moved)).groupBy(*TASK_KEY).agg(
        F.count("_later").alias("postponements"),
        F.sum("_later").alias("days_added"),
        F.min(at)["_due"].alias("first_due"),
        F.max(at)["_due"].alias("last_due"),
        newest_task().alias("w"),
    )
    state = F.when(F.col("w.is_deleted"), "deleted").when(F.col("w.checked"), "done").otherwise("open")
    return tasks.filter("postponements > 0").select(
        *TASK_KEY, "w.content", state.alias("state"), "postponements", "days_added", "first_due", "last_due"
    )
