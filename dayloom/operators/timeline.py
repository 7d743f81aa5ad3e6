"""The agenda timeline (events plus weather moments), deduplication and day sections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayloom.functions.times import clock_12h
from dayloom.operators.runs import RUN_KEY

RUN = ["user_id", "as_of"]
# Source order: calendars by wanted position, weather moments last.


def source_order() -> list[F.Column]:
    return [F.col("source_pos").asc_nulls_last(), F.col("calendar_id"), F.col("item_id")]


def agenda_timeline(next_events: DataFrame, moments: DataFrame, runs: DataFrame) -> DataFrame:
    """Bag union of an agenda run's kept calendar events and its weather moments."""
    cal = next_events.filter(F.col("kind") == "agenda").select(
        *RUN,
        F.lit("calendar").alias("source"),
        "calendar_id",
        "source_pos",
        F.col("event_id").alias("item_id"),
        "start_ts",
        "summary",
    )
    wx = moments.select(
        *RUN,
        F.lit("weather").alias("source"),
        F.lit(None).cast("string").alias("calendar_id"),
        F.lit(None).cast("int").alias("source_pos"),
        F.col("moment").alias("item_id"),
        "start_ts",
        F.col("text").alias("summary"),
    )
    zones = runs.filter(F.col("kind") == "agenda").select(*RUN, "zone", "d0", "d1", "d2")
    return (
        cal.unionByName(wx)
        .join(zones, RUN, "inner")
        .withColumn("time_label", clock_12h("start_ts", "zone"))
    )


def keep_first(rows: DataFrame, group: list[str], order: list[str], count_as: str | None = None) -> DataFrame:
    """One row per ``group`` (nulls equal), the least by the ``order`` columns.

    An aggregate on the group key with ``min(struct(order..., row))``: partial
    aggregation shrinks each group before the shuffle.
    """
    rest = [c for c in rows.columns if c not in group]
    key = F.struct(*[F.col(c) for c in order], F.struct(*[F.col(c) for c in rest]).alias("r"))
    aggs = [F.min(key).alias("_k")]
    if count_as:
        aggs.append(F.count(F.lit(1)).cast("int").alias(count_as))
    out = rows.groupBy(*group).agg(*aggs)
    cols = [*group, *[F.col(f"_k.r.{c}").alias(c) for c in rest]]
    if count_as:
        cols.append(count_as)
    return out.select(*cols)


def event_dedup(timeline: DataFrame) -> DataFrame:
    """One item per run, start instant and summary: the first in source order."""
    t = timeline.filter(F.col("start_ts").isNotNull()).withColumn(
        "_weather", F.col("source_pos").isNull()
    )
    kept = keep_first(
        t,
        group=[*RUN, "start_ts", "summary"],
        order=["_weather", "source_pos", "calendar_id", "item_id"],
        count_as="dup_count",
    )
    return kept.drop("_weather")


def _numbered(rows: DataFrame, order) -> DataFrame:
    w = Window.partitionBy(*RUN).orderBy(*order)
    return rows.withColumn("seq", F.row_number().over(w).cast("int"))


def agenda_events_between(dedup: DataFrame, lo: str, hi: str, midnight: str | None = None) -> DataFrame:
    """Items with ``lo < start_ts < hi`` (both strict), numbered in start order.

    Items that start exactly at the column ``midnight``, if named, are kept too.
    """
    lo_col = F.col("as_of") if lo == "as_of" else F.col(lo)
    inside = (F.col("start_ts") > lo_col) & (F.col("start_ts") < F.col(hi))
    if midnight:
        inside = inside | (F.col("start_ts") == F.col(midnight))
    kept = dedup.filter(inside)
    out = _numbered(kept, [F.col("start_ts"), *source_order()])
    return out.select(*RUN, "seq", "start_ts", "time_label", "summary", "source")


def agenda_events_today(dedup: DataFrame, include_midnight: bool = False) -> DataFrame:
    """The rest of today: ``as_of < start_ts < d1``, and starts at ``d0`` if asked for."""
    return agenda_events_between(dedup, "as_of", "d1", "d0" if include_midnight else None)


def agenda_events_tomorrow(dedup: DataFrame, include_midnight: bool = False) -> DataFrame:
    """Tomorrow: ``d1 < start_ts < d2``, and starts at ``d1`` if asked for."""
    return agenda_events_between(dedup, "d1", "d2", "d1" if include_midnight else None)


def journal_events_day(next_events: DataFrame, runs: DataFrame, include_midnight: bool = False) -> DataFrame:
    """The journal run's whole local day (``d0 < start_ts < d1``), deduplicated, numbered.

    With ``include_midnight``, starts at ``d0`` belong to it as well.
    """
    j = next_events.filter(F.col("kind") == "journal").join(
        runs.filter(F.col("kind") == "journal").select(*RUN, "zone", "d0", "d1"), RUN, "inner"
    )
    begun = F.col("start_ts") >= F.col("d0") if include_midnight else F.col("start_ts") > F.col("d0")
    j = j.filter(begun & (F.col("start_ts") < F.col("d1")))
    j = j.select(*RUN, "calendar_id", "source_pos", F.col("event_id").alias("item_id"), "start_ts", "summary", "zone")
    kept = keep_first(j, group=[*RUN, "start_ts", "summary"], order=["source_pos", "calendar_id", "item_id"])
    out = _numbered(kept, [F.col("start_ts"), *source_order()])
    return out.select(
        *RUN, "seq", "start_ts", clock_12h("start_ts", "zone").alias("time_label"), "summary"
    )


def full_day_events(single: DataFrame, instances: DataFrame, runs: DataFrame, resolution: DataFrame) -> DataFrame:
    """Every event of each run's local day, and of the next one for agendas, past and midnight ones included.

    ``single`` events and the ``instances`` of series are merged under one rule: of
    equal start and summary the first in source order stays.
    """
    columns = [*RUN_KEY, "calendar_id", "item_id", "start_ts", "summary"]
    items = single.withColumnRenamed("event_id", "item_id").select(*columns)
    items = items.unionByName(instances.withColumnRenamed("instance_id", "item_id").select(*columns))
    wanted = resolution.groupBy("user_id", "calendar_id").agg(F.min("wanted_pos").alias("source_pos"))
    items = items.join(wanted, ["user_id", "calendar_id"]).join(runs.select(*RUN_KEY, "zone", "d1"), RUN_KEY)
    today = F.col("start_ts") < F.col("d1")
    items = items.filter(today | (F.col("kind") == "agenda")).withColumn("day", F.when(today, "today").otherwise("tomorrow"))
    kept = keep_first(items, group=[*RUN_KEY, "start_ts", "summary"], order=["source_pos", "calendar_id", "item_id"])
    numbered = F.row_number().over(Window.partitionBy(*RUN_KEY, "day").orderBy("start_ts", *source_order()))
    return kept.select(
        *RUN_KEY, "day", numbered.alias("seq"), "calendar_id", "item_id", "start_ts",
        clock_12h("start_ts", "zone").alias("time_label"), "summary",
    )
