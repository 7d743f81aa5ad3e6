"""Pages of completed tasks: overlapping pages combined into distinct completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English weekday abbreviations accepted at the head of a completion date.
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
COMPLETED_FORMAT = "dd MMM yyyy HH:mm:ss xx"


def parse_completed_date(text) -> Column:
    """'Mon 09 Nov 2026 15:57:21 +0000' to a UTC instant; anything else gives null.

    Spark cannot parse a weekday name, so the leading weekday is checked
    against the English abbreviations and removed before parsing the rest.
    """
    t = F.col(text) if isinstance(text, str) else text
    pattern = "^(" + "|".join(WEEKDAYS) + ") (.+)$"
    rest = F.regexp_extract(t, pattern, 2)
    return F.when(t.rlike(pattern), F.try_to_timestamp(rest, F.lit(COMPLETED_FORMAT)))


def completed_ingest(pages: DataFrame) -> DataFrame:
    """One row per distinct (user, task, completed_date), content from the latest fetch."""
    rows = pages.dropDuplicates()
    return rows.groupBy("user_id", "task_id", "completed_date").agg(
        F.max_by(F.struct("content", "project_id"), F.struct("fetched_at", "content", "project_id")).alias("_v"),
        F.min("fetched_at").alias("first_fetched_at"),
    ).select(
        "user_id",
        "task_id",
        "completed_date",
        parse_completed_date("completed_date").alias("completed_at"),
        "_v.content",
        "_v.project_id",
        "first_fetched_at",
    )
