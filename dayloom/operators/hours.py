"""Planned against spent time: meetings, tracked time and completed tasks in each local hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.functions.times import local_wall

DAY, SLOT = 86_400_000_000, 900_000_000  # microseconds; local hours start on a quarter of an hour in every zone


def _hour(wall: Column) -> Column:
    return F.date_trunc("hour", wall).cast("timestamp_ntz")


def busy_hours(blocks: DataFrame, members: DataFrame) -> DataFrame:
    """``busy`` microseconds of each block in each local hour that it reaches into.

    Blocks are cut at UTC days and these at quarters of an hour, so that no row ever
    holds more than the days of one block.
    """
    start, end = F.unix_micros("block_start"), F.unix_micros("block_end")
    number = lambda at, size: F.floor(at / F.lit(size)).cast("long")
    days = F.explode(F.sequence(number(start, DAY), number(end - 1, DAY))).alias("day")
    days = blocks.select("user_id", start.alias("start"), end.alias("end"), days).withColumn("midnight", F.col("day") * F.lit(DAY))
    first = F.greatest("start", "midnight")
    last = F.least(F.col("end"), F.col("midnight") + F.lit(DAY)) - 1
    slots = days.select("*", F.explode(F.sequence(number(first, SLOT), number(last, SLOT))).alias("slot"))
    slots = slots.withColumn("at", F.col("slot") * F.lit(SLOT))
    inside = F.least("end", F.col("at") + F.lit(SLOT)) - F.greatest("start", "at")
    slots = slots.withColumn("busy", inside).filter("busy > 0").join(members.select("user_id", "zone"), "user_id")
    return slots.select("user_id", _hour(local_wall(F.timestamp_micros("at"), "zone")).alias("hour_local"), "busy")


def planned_and_spent_hours(blocks: DataFrame, tracked: DataFrame, completions: DataFrame, members: DataFrame) -> DataFrame:
    """One row per member and local hour with meetings, tracked time or completed tasks.

    An hour that a clock change repeats is one row, which may hold 120 busy minutes.
    """
    key = ["user_id", "hour_local"]
    known = members.select("user_id", "zone")
    spent = tracked.filter("hour_local is not null").join(known, "user_id", "left_semi").select(
        "user_id", _hour(F.col("hour_local")).alias("hour_local"), "seconds",
        F.when(F.col("productivity") > 0, F.col("seconds")).alias("productive"),
    )
    done = completions.filter("completed_at is not null").join(known, "user_id").select(
        "user_id", _hour(local_wall("completed_at", "zone")).alias("hour_local"), F.lit(1).alias("done")
    )
    rows = busy_hours(blocks, members).unionByName(spent, allowMissingColumns=True).unionByName(done, allowMissingColumns=True)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long")
    hours = rows.groupBy(*key).agg(
        (total("busy") / F.lit(60_000_000.0)).alias("busy_minutes"),
        total("seconds").alias("tracked_seconds"),
        total("productive").alias("productive_seconds"),
        total("done").alias("completed"),
    )
    return hours.filter("busy_minutes != 0 or tracked_seconds != 0 or productive_seconds != 0 or completed != 0")
