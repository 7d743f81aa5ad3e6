"""Time-tracker reports: header and row arrays unpacked into typed rows by header name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Report headers the unpacking reads, as they appear in the exports.
ACTIVITY = "Activity"
CATEGORY = "Category"
SECONDS = "Time Spent (seconds)"
PRODUCTIVITY = "Productivity"
HOUR = "Date"
HOUR_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
INTEGER = r"^-?[0-9]+$"

REPORT_KEY = ["user_id", "report_date"]


def latest_reports(reports: DataFrame) -> DataFrame:
    """Per (user, report_date) the distinct report with the greatest ``fetched_at``."""
    rows = reports.select("user_id", "report_date", "fetched_at", "row_headers", "rows").dropDuplicates()
    best = rows.groupBy(*REPORT_KEY).agg(
        F.max(F.struct("fetched_at", "row_headers", "rows")).alias("r")
    )
    return best.select(*REPORT_KEY, "r.fetched_at", "r.row_headers", "r.rows")


def _field(row: Column, headers: Column, name: str) -> Column:
    pos = F.array_position(headers, F.lit(name))
    return F.when(pos > 0, F.try_element_at(row, pos.cast("int")))


def _integer(text: Column, cast: str) -> Column:
    return F.when(text.rlike(INTEGER), text.try_cast(cast))


def unpack(reports: DataFrame, keep: list[str]) -> DataFrame:
    """One typed row per element of ``rows``; ``keep`` columns are carried along."""
    r = reports.select(*keep, "row_headers", F.posexplode("rows").alias("row_pos", "_row"))
    h, row = F.col("row_headers"), F.col("_row")
    hour = _field(row, h, HOUR)
    return r.select(
        *keep,
        F.col("row_pos").cast("int").alias("row_pos"),
        F.try_to_timestamp(hour, F.lit(HOUR_FORMAT)).cast("timestamp_ntz").alias("hour_local"),
        _field(row, h, ACTIVITY).alias("activity"),
        _field(row, h, CATEGORY).alias("category"),
        _integer(_field(row, h, SECONDS), "bigint").alias("seconds"),
        _integer(_field(row, h, PRODUCTIVITY), "int").alias("productivity"),
    )


def activity_ingest(reports: DataFrame) -> DataFrame:
    """Typed rows of each user-day's latest report."""
    return unpack(latest_reports(reports), [*REPORT_KEY, "fetched_at"])
