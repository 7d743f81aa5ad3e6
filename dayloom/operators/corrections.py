"""What evening journals missed or got wrong about their day, because data landed only after them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.functions.text import minutes_from_seconds
from dayloom.functions.times import local_date
from dayloom.operators.activity import activity_totals, worth_showing
from dayloom.sources.activity import latest_reports, unpack

RUN = ["user_id", "as_of"]


def journal_corrections(
    runs: DataFrame, shown_totals: DataFrame, reports: DataFrame, shown_completions: DataFrame, completions: DataFrame
) -> DataFrame:
    """One row per journal run, section and item whose ``shown`` and ``actual`` values differ.

    Section ``time`` compares the minutes of each activity with the latest report of the
    day, ``completed`` the number of completions of each task text with all of the
    day's.  What one side lacks counts as 0.
    """
    journals = runs.filter("kind = 'journal'").select(*RUN, "zone", "local_date")
    latest = journals.join(latest_reports(reports).withColumnRenamed("report_date", "local_date"), ["user_id", "local_date"])
    zones = journals.select("user_id", "zone").distinct()
    dated = completions.filter("completed_at is not null").join(zones, "user_id")
    dated = dated.withColumn("local_date", local_date("completed_at", "zone")).select("user_id", "local_date", "content")

    def side(rows: DataFrame, section: str, item: str, value: F.Column, name: str) -> DataFrame:
        return rows.select(*RUN, F.lit(section).alias("section"), F.col(item).alias("item"), value.cast("double").alias(name))

    minutes, one = minutes_from_seconds("seconds"), F.lit(1)
    rows = side(worth_showing(shown_totals), "time", "activity", minutes, "shown")
    for more in (
        side(worth_showing(activity_totals(unpack(latest, RUN))), "time", "activity", minutes, "actual"),
        side(shown_completions, "completed", "content", one, "shown"),
        side(journals.join(dated, ["user_id", "local_date"]), "completed", "content", one, "actual"),
    ):
        rows = rows.unionByName(more, allowMissingColumns=True)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0.0)).alias(name)
    return rows.groupBy(*RUN, "section", "item").agg(total("shown"), total("actual")).filter("shown != actual")
