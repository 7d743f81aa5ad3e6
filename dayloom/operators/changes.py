"""What changed in a member's calendars from one digest run to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayloom.functions.times import when_instant
from dayloom.operators.runs import RUN_KEY
from dayloom.operators.spans import spread_over_weeks, with_week
from dayloom.operators.versions import EVENT_KEY, event_intervals


def run_periods(runs: DataFrame) -> DataFrame:
    """Runs with ``previous_as_of``, the run before of the same user and kind; first runs are left out."""
    before = F.lag("as_of").over(Window.partitionBy("user_id", "kind").orderBy("as_of"))
    return runs.select(*RUN_KEY, before.alias("previous_as_of")).filter("previous_as_of is not null")


def calendar_event_changes(runs: DataFrame, resolution: DataFrame, items: DataFrame) -> DataFrame:
    """Events added, moved or cancelled on a member's calendars since the run before.

    An event can only have changed if one of its versions became current between the
    two runs.  Each such version is joined to the run that first sees it; the state
    before the first of them is compared with the state after the last.
    """
    spans = event_intervals(items, columns=["status", "summary", "start", "end", "cal_zone"])
    spans = spans.join(resolution.select("user_id", "calendar_id").distinct(), ["user_id", "calendar_id"], "left_semi")
    times = [when_instant("start", "cal_zone").alias("start_ts"), when_instant("end", "cal_zone").alias("end_ts")]
    state = F.when(F.col("status") != "cancelled", F.struct(*times, "summary"))
    spans = spans.select(*EVENT_KEY, "valid_from", state.alias("state"))
    earlier = F.lag("state").over(Window.partitionBy(*EVENT_KEY).orderBy("valid_from"))
    spans = with_week(spans.withColumn("earlier", earlier), "valid_from")

    periods = spread_over_weeks(run_periods(runs), runs, F.col("previous_as_of"), F.col("as_of"))
    met = periods.join(spans, ["user_id", "_week"]).filter("previous_as_of < valid_from and valid_from <= as_of")
    both = met.groupBy(*RUN_KEY, "calendar_id", "event_id", "previous_as_of").agg(
        F.min(F.struct("valid_from", "earlier"))["earlier"].alias("old"), F.max(F.struct("valid_from", "state"))["state"].alias("new")
    )
    moved = ~(F.col("old.start_ts").eqNullSafe(F.col("new.start_ts")) & F.col("old.end_ts").eqNullSafe(F.col("new.end_ts")))
    change = (
        F.when(F.col("old").isNull() & F.col("new").isNull(), None)
        .when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "cancelled")
        .when(moved, "moved")
    )
    return both.withColumn("change", change).filter("change is not null").select(
        *RUN_KEY,
        "calendar_id",
        "event_id",
        "previous_as_of",
        "change",
        F.col("old.start_ts").alias("old_start_ts"),
        F.col("old.end_ts").alias("old_end_ts"),
        "new.start_ts",
        "new.end_ts",
        F.when(F.col("new").isNull(), F.col("old.summary")).otherwise(F.col("new.summary")).alias("summary"),
    )
