"""Joins of runs with rows that hold for a span of time.

Pairing every run of a user with everything that user ever had grows with the
square of the history.  Here each row is spread over the weeks of its span, and
runs meet only the rows of their own week; exact bounds are tested after the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEK_SECONDS = 7 * 86400


def _week(ts) -> Column:
    return F.floor(F.unix_seconds(ts) / WEEK_SECONDS)


def spread_over_weeks(rows: DataFrame, runs: DataFrame, begin: Column, end: Column) -> DataFrame:
    """``rows`` once for each week (``_week``) from ``begin`` to ``end`` in which there can be runs.

    A null bound is open: the span then reaches to the first or last run.
    """
    first, last = (runs.select(f("as_of")).scalar() for f in (F.min, F.max))
    begin, end = F.greatest(begin, first), F.least(end, last)  # nulls are passed over
    return rows.filter((begin <= end) & first.isNotNull()).withColumn("_week", F.explode(F.sequence(_week(begin), _week(end))))


def with_week(rows: DataFrame, at: str = "as_of") -> DataFrame:
    """``rows`` with the week (``_week``) of an instant, to join with spread rows."""
    return rows.withColumn("_week", _week(at))
