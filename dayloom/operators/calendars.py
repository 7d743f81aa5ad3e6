"""Calendars and events: resolution, instants, labels, validation, upcoming."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayloom.functions.times import (
    clock_12h,
    local_wall,
    parse_iso_date,
    parse_iso_instant,
    when_instant,
    when_instant_fixed,
)
from dayloom.operators.skew import DEFAULT_ROWS_PER_TASK, hot_keys, salt_facts, salt_probes
from dayloom.operators.spans import spread_over_weeks, with_week
from dayloom.operators.versions import EVENT_KEY, event_intervals, in_interval

RUN_KEY = ["user_id", "kind", "as_of"]
TOP_K_PER_CALENDAR = 100


def calendar_resolution(members: DataFrame, calendar_lists: DataFrame) -> DataFrame:
    """Each wanted calendar name resolved to the first calendar of that exact name.

    Names compare exactly; a name without a match gives no row and a name
    wanted twice gives a row per position.
    """
    wanted = members.select(
        "user_id", F.posexplode("wanted_calendars").alias("wanted_pos", "wanted_name")
    )
    first = (
        calendar_lists.select("user_id", "summary", "list_pos", "calendar_id", "zone")
        .dropDuplicates()
        .groupBy("user_id", F.col("summary").alias("wanted_name"))
        .agg(F.min(F.struct("list_pos", "calendar_id", "zone")).alias("c"))
    )
    return wanted.join(first, ["user_id", "wanted_name"], "inner").select(
        "user_id",
        F.col("wanted_pos").cast("int").alias("wanted_pos"),
        "wanted_name",
        F.col("c.calendar_id").alias("calendar_id"),
        F.col("c.list_pos").alias("list_pos"),
        F.col("c.zone").alias("zone"),
    )


def with_instants(events: DataFrame) -> DataFrame:
    """Add ``all_day``, ``start_ts`` (agenda reading), ``journal_start_ts`` and ``end_ts``."""
    return events.withColumns(
        {
            "all_day": F.col("start.date").isNotNull(),
            "start_ts": when_instant("start", "cal_zone"),
            "journal_start_ts": when_instant_fixed("start"),
            "end_ts": when_instant("end", "cal_zone"),
        }
    )


def event_start_instants(current: DataFrame) -> DataFrame:
    """UTC start and end of each current event; all-day dates at calendar-zone midnight."""
    return with_instants(current).select(*EVENT_KEY, "all_day", "start_ts", "end_ts")


def journal_event_starts(current: DataFrame) -> DataFrame:
    """The journal's reading: all-day dates at 08:00 UTC whatever the zone."""
    return with_instants(current).select(
        *EVENT_KEY, "all_day", F.col("journal_start_ts").alias("start_ts")
    )


def event_clock_labels(current: DataFrame, members: DataFrame) -> DataFrame:
    """Local wall-clock start and 12-hour label in the owner's zone."""
    ev = with_instants(current).filter(F.col("start_ts").isNotNull())
    ev = ev.join(members.select("user_id", "zone"), "user_id", "inner")
    return ev.select(
        *EVENT_KEY,
        local_wall("start_ts", "zone").alias("local_start"),
        clock_12h("start_ts", "zone").alias("time_label"),
    )


def _when_readable(when: str) -> F.Column:
    w = F.col(when)
    date_ok = parse_iso_date(w["date"]).isNotNull()
    dt_ok = parse_iso_instant(w["dateTime"]).isNotNull()
    return F.when(w["date"].isNotNull(), date_ok).otherwise(dt_ok)


QUARANTINE_REASONS = ["no_start", "bad_start", "bad_end", "end_before_start"]


def event_time_checks(items: DataFrame) -> DataFrame:
    """Distinct landed event rows with ``reason``: the first failed check or null."""
    rows = items.dropDuplicates()
    no_start = F.col("start.date").isNull() & F.col("start.dateTime").isNull()
    no_end = F.col("end.date").isNull() & F.col("end.dateTime").isNull()
    start_ts = when_instant("start", "cal_zone")
    end_ts = when_instant("end", "cal_zone")
    reason = (
        F.when(no_start, "no_start")
        .when(~_when_readable("start"), "bad_start")
        .when(no_end | ~_when_readable("end"), "bad_end")
        .when(end_ts < start_ts, "end_before_start")
    )
    return rows.withColumn("reason", reason)


def event_time_quarantine(aside: DataFrame) -> DataFrame:
    """The keys of the event rows set aside, with the first reason where rows share a key."""
    rank = F.array_position(F.array(*[F.lit(r) for r in QUARANTINE_REASONS]), F.col("reason"))
    return aside.groupBy(*EVENT_KEY, "updated", "fetched_at").agg(F.min_by("reason", rank).alias("reason"))


def run_calendars(runs: DataFrame, resolution: DataFrame) -> DataFrame:
    """Each run's resolved calendars; a calendar wanted twice keeps its first position."""
    cals = resolution.groupBy("user_id", "calendar_id").agg(
        F.min("wanted_pos").alias("source_pos")
    )
    return runs.select(*RUN_KEY, "zone", "d0", "d2").join(cals, "user_id", "inner")


def event_order() -> list[F.Column]:
    """By start, as the calendar service returns events (null starts last), then by id."""
    return [F.col("start_ts").asc_nulls_last(), F.col("event_id")]


def upcoming_events(
    runs: DataFrame,
    resolution: DataFrame,
    items: DataFrame,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    include_past: bool = False,
    until_tomorrow: bool = False,
    nearest: int | None = None,
) -> DataFrame:
    """Per run, events on its resolved calendars not yet over at the run's instant.

    With ``include_past``, journal runs also keep what started earlier on their local day.
    With ``until_tomorrow``, only events that start before the end of the run's next local
    day are kept; later ones come after them in start order, so their ranks are the same.
    With ``nearest``, events that cannot be among that many first ones of their run and
    calendar may be left out, so that a shared account's rows are few when they meet.

    Each run sees the event table as landed by its own ``as_of``: the version
    intervals of :func:`event_intervals` are joined on (user, calendar, week) with
    ``valid_from <= as_of < valid_to``, up to the week in which the event is over.  Agenda runs read all-day starts at
    calendar-zone midnight, journal runs at 08:00 UTC.  An event is upcoming
    when it ends after ``as_of``, or has no end and starts after it.

    Calendars holding more than ``rows_per_task`` landed rows (a shared
    account) are salted so that no single task takes them whole.  Versions are shuffled
    once, by calendar and salt, for their intervals and for the join alike.
    """
    calendar, place = ["user_id", "calendar_id"], ["user_id", "calendar_id", "_salt"]
    items = items.filter(F.col("fetched_at") <= runs.select(F.max("as_of")).scalar())  # no run sees later ones
    probes = run_calendars(runs, resolution)
    hot = hot_keys(items.select(*calendar), calendar, rows_per_task)
    # Instants are parsed once per landed version, as they are shorter than the texts.
    # A run inside an interval whose winner is cancelled sees no event, which
    # is the same as that interval not being there, so those are dropped first.
    versions = event_intervals(
        salt_facts(with_instants(items), hot, calendar, F.col("event_id")),
        columns=["status", "summary", "start_ts", "journal_start_ts", "end_ts"],
        together=place,
    ).filter(F.col("status") != "cancelled")
    last = F.greatest("start_ts", "journal_start_ts", "end_ts") + F.expr(f"interval {2 if include_past else 0} days")
    begin = F.col("valid_from")
    if until_tomorrow:  # no run is further than two local days from the end of its next day
        begin = F.greatest(begin, F.least("start_ts", "journal_start_ts") - F.expr("interval 3 days"))
    versions = spread_over_weeks(versions.filter(last.isNotNull()), runs, begin, F.least("valid_to", last))
    facts = versions.drop("status", "updated", "fetched_at")
    probes = salt_probes(with_week(probes), hot, calendar).repartition(*place)
    start = F.when(F.col("kind") == "journal", F.col("journal_start_ts")).otherwise(F.col("start_ts"))
    seen = (
        probes.join(facts, [*place, "_week"], "inner")
        .filter(in_interval("as_of"))
        .withColumn("start_ts", start)
    )
    upcoming = (F.col("end_ts") > F.col("as_of")) | (
        F.col("end_ts").isNull() & (F.col("start_ts") > F.col("as_of"))
    )
    if include_past:
        upcoming = upcoming | ((F.col("kind") == "journal") & (F.col("start_ts") >= F.col("d0")))
    if until_tomorrow:
        upcoming = upcoming & (F.col("start_ts") < F.col("d2"))
    seen = seen.filter(upcoming)
    if nearest is not None:
        first = Window.partitionBy(*RUN_KEY, "calendar_id", "_salt").orderBy(*event_order())
        seen = seen.withColumn("_rank", F.row_number().over(first)).filter(F.col("_rank") <= nearest)
    return seen.select(
        *RUN_KEY,
        "calendar_id",
        "event_id",
        F.col("source_pos").cast("int").alias("source_pos"),
        "start_ts",
        "end_ts",
        "summary",
    )


def next_events_per_calendar(upcoming: DataFrame, k: int = TOP_K_PER_CALENDAR) -> DataFrame:
    """The earliest ``k`` upcoming events per run and calendar (null starts last).

    ``row_number() <= k`` over the (run, calendar) window is planned as a
    window group limit, so each map task keeps at most ``k`` rows per group
    before the shuffle.
    """
    w = Window.partitionBy(*RUN_KEY, "calendar_id").orderBy(*event_order())
    return (
        upcoming.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(
            *RUN_KEY,
            "calendar_id",
            "event_id",
            "source_pos",
            "start_ts",
            "summary",
            F.col("rank").cast("int").alias("rank"),
        )
    )
