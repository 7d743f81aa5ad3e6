"""Tracked time: per-run day rows, totals, ranking, hourly view and weekly reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayloom.functions.text import minutes_from_seconds
from dayloom.sources.activity import unpack

RUN = ["user_id", "as_of"]
# Totals at or below this many seconds are left out of the time section.
MIN_SECONDS = 6


def activity_day_rows(reports: DataFrame, runs: DataFrame) -> DataFrame:
    """Per journal run, the rows of the latest report of its local date landed by ``as_of``."""
    j = runs.filter(F.col("kind") == "journal").select(*RUN, F.col("local_date").alias("report_date"))
    r = reports.select("user_id", "report_date", "fetched_at", "row_headers", "rows")  # repeats cannot change the latest
    first, last = (j.select(f("report_date")).scalar() for f in (F.min, F.max))
    r = r.filter(F.col("report_date").between(first, last))  # no run shows another day's
    j, r = j.repartition("user_id"), r.repartition("user_id")  # one shuffle for all that follows
    m = j.join(r, ["user_id", "report_date"], "inner").filter(F.col("fetched_at") <= F.col("as_of"))
    best = m.groupBy(*RUN, "report_date").agg(F.max(F.struct("fetched_at", "row_headers", "rows")).alias("r"))
    best = best.select(*RUN, "r.row_headers", "r.rows")
    return unpack(best, RUN)


def activity_totals(day_rows: DataFrame) -> DataFrame:
    """Per run and exact activity text: summed seconds and row count."""
    return day_rows.groupBy(*RUN, "activity").agg(
        F.coalesce(F.sum("seconds"), F.lit(0)).cast("long").alias("seconds"),
        F.count(F.lit(1)).alias("entries"),
    )


def worth_showing(totals: DataFrame) -> DataFrame:
    """The named activities above six seconds."""
    return totals.filter((F.col("seconds") > MIN_SECONDS) & F.col("activity").isNotNull())


def activity_ranked(totals: DataFrame) -> DataFrame:
    """Activities above six seconds, most time first (ties by name), with minutes."""
    kept = worth_showing(totals)
    w = Window.partitionBy(*RUN).orderBy(F.col("seconds").desc(), F.col("activity"))
    return kept.select(
        *RUN,
        F.row_number().over(w).cast("int").alias("rank"),
        "activity",
        "seconds",
        minutes_from_seconds("seconds").alias("minutes"),
    )


def activity_by_hour(day_rows: DataFrame) -> DataFrame:
    """Per run, local hour and activity: summed seconds with an 'HH:mm' label."""
    h = day_rows.filter(F.col("hour_local").isNotNull())
    return h.groupBy(*RUN, "hour_local", "activity").agg(
        F.coalesce(F.sum("seconds"), F.lit(0)).cast("long").alias("seconds")
    ).select(
        *RUN,
        "hour_local",
        F.date_format("hour_local", "HH:mm").alias("hour_label"),
        "activity",
        "seconds",
    )


def minutes_spent(rows: DataFrame) -> DataFrame:
    """Minutes at one decimal for every unpacked row."""
    return rows.select(
        "user_id", "report_date", "row_pos", "seconds", minutes_from_seconds("seconds").alias("minutes")
    )


def user_day_totals(rows: DataFrame) -> DataFrame:
    """Per user, report date and activity (non-null): summed non-null seconds."""
    return (
        rows.filter(F.col("activity").isNotNull())
        .groupBy("user_id", "report_date", "activity")
        .agg(F.coalesce(F.sum("seconds"), F.lit(0)).cast("long").alias("seconds"))
    )


def weekly_activity_report(rows: DataFrame) -> DataFrame:
    """Per user, Monday-starting week and activity: seconds, days, minutes, rank."""
    d = user_day_totals(rows).withColumn("week_start", F.date_trunc("week", "report_date").cast("date"))
    wk = d.groupBy("user_id", "week_start", "activity").agg(
        F.sum("seconds").cast("long").alias("seconds"),
        F.countDistinct("report_date").cast("int").alias("days"),
    )
    w = Window.partitionBy("user_id", "week_start").orderBy(F.col("seconds").desc(), F.col("activity"))
    return wk.select(
        "user_id",
        "week_start",
        "activity",
        "seconds",
        "days",
        minutes_from_seconds("seconds").alias("minutes"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def approx_activity_quantiles(rows: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Per activity: exact sample size and approximate median and 95th percentile
    of daily seconds per user-day (a mergeable quantile sketch per activity)."""
    d = user_day_totals(rows)
    q = F.percentile_approx("seconds", [0.5, 0.95], accuracy)
    return d.groupBy("activity").agg(F.count(F.lit(1)).alias("user_days"), q.alias("_q")).select(
        "activity",
        "user_days",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p95"),
    )
