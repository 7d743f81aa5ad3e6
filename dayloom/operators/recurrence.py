"""Recurring series: daily and weekly rules expanded into instances per run window.

Only the instances that can fall inside a run's two local days are generated:
the instance index range is computed from the run bounds, so a long series
never materialises more than a handful of rows per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.functions.times import local_midnight, parse_iso_date, parse_iso_instant, when_instant
from dayloom.operators.calendars import run_calendars
from dayloom.operators.runs import RUN_KEY
from dayloom.operators.spans import spread_over_weeks, with_week
from dayloom.operators.versions import event_intervals, in_interval

RULE = r"^RRULE:FREQ=(DAILY|WEEKLY)(;INTERVAL=[1-9][0-9]*)?(;(COUNT=[0-9]+|UNTIL=[0-9]{8}T[0-9]{6}Z))?$"
DAY_SECONDS = 86400


def series_masters(current: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Current events carrying a supported rule, with step (days), count, until and the columns ``keep``."""
    line = F.get(F.filter("recurrence", lambda r: r.rlike(RULE)), 0)
    m = current.withColumn("_rule", line).filter(F.col("_rule").isNotNull())
    parts = F.str_to_map(F.substring_index(F.col("_rule"), ":", -1), F.lit(";"), F.lit("="))
    m = m.withColumn("_p", parts)
    # A number too large or an impossible date makes the rule one of the others, which give nothing.
    given = lambda part: F.col("_p")[part]
    read = {
        "INTERVAL": given("INTERVAL").try_cast("int"),
        "COUNT": given("COUNT").try_cast("long"),
        "UNTIL": F.try_to_timestamp(given("UNTIL"), F.lit("yyyyMMdd'T'HHmmss'Z'")),
    }
    for part, value in read.items():
        m = m.filter(given(part).isNull() | value.isNotNull())
    interval = F.coalesce(read["INTERVAL"], F.lit(1)).cast("long")
    weekly = F.col("_p")["FREQ"] == "WEEKLY"
    zone = F.coalesce(F.col("start.timeZone"), F.col("cal_zone"))
    start_date = parse_iso_date(F.col("start.date"))
    start_ts = F.when(F.col("start.date").isNotNull(), local_midnight(start_date, zone)).otherwise(
        parse_iso_instant(F.col("start.dateTime"))
    )
    end_ts = F.when(F.col("end.date").isNotNull(), local_midnight(parse_iso_date(F.col("end.date")), zone)).otherwise(
        parse_iso_instant(F.col("end.dateTime"))
    )
    return m.select(
        "user_id",
        "calendar_id",
        "event_id",
        "summary",
        zone.alias("series_zone"),
        F.col("start.date").isNotNull().alias("all_day"),
        start_date.alias("start_date"),
        start_ts.alias("master_start"),
        (F.unix_seconds(end_ts) - F.unix_seconds(start_ts)).alias("duration_s"),
        (interval * F.when(weekly, 7).otherwise(1)).alias("step_days"),
        read["COUNT"].alias("count"),
        read["UNTIL"].alias("until"),
        *keep,
    ).filter(F.col("master_start").isNotNull())


def instance_start(days) -> F.Column:
    """Start of the instance ``days`` local days after its master's."""
    timed_local = F.from_utc_timestamp("master_start", F.col("series_zone"))
    timed = F.to_utc_timestamp(F.timestamp_add("DAY", days, timed_local), F.col("series_zone"))
    all_day = local_midnight(F.date_add("start_date", days), F.col("series_zone"))
    return F.when(F.col("all_day"), all_day).otherwise(timed)


def instance_name(start) -> F.Column:
    """The master's id and the instance's start by the rule."""
    return F.concat(F.col("event_id"), F.lit("_"), F.date_format(start, "yyyyMMdd'T'HHmmss'Z'"))


def recurring_instances(masters: DataFrame, runs: DataFrame) -> DataFrame:
    """Instances with ``d0 <= start_ts < d2`` for every run of the series owner.

    Masters with ``valid_from`` and ``valid_to`` count for the runs between these only,
    and those with ``excluded`` have no instances at these instants.
    """
    r = with_week(runs.select("user_id", "kind", "as_of", "d0", "d2"))
    # A run shows two local days, so it can lie up to that long before an instance, and a day after it.
    begin = F.col("master_start") - F.expr("interval 3 days")
    days = F.least(F.col("count") * F.col("step_days"), F.lit(1_000_000)).cast("int")
    end = F.least("until", F.timestamp_add("DAY", days, F.col("master_start"))) + F.expr("interval 2 days")
    versioned = "valid_from" in masters.columns
    if versioned:
        begin, end = F.greatest(begin, "valid_from"), F.least(end, "valid_to")
    j = r.join(spread_over_weeks(masters, runs, begin, end), ["user_id", "_week"], "inner")
    j = j.filter(F.col("master_start") < F.col("d2"))
    if versioned:
        j = j.filter(in_interval("as_of"))
    # Instance k starts about k * step days after the master; a day of slack on
    # each side covers clock changes, and the exact filter follows.
    offset_lo = (F.unix_seconds("d0") - F.unix_seconds("master_start")) / F.lit(DAY_SECONDS) - 1
    offset_hi = (F.unix_seconds("d2") - F.unix_seconds("master_start")) / F.lit(DAY_SECONDS) + 1
    k_lo = F.greatest(F.lit(0), F.floor(offset_lo / F.col("step_days")))
    k_hi = F.floor(offset_hi / F.col("step_days"))
    k_hi = F.when(F.col("count").isNotNull(), F.least(k_hi, F.col("count") - 1)).otherwise(k_hi)
    j = j.filter(k_hi >= k_lo).withColumn("k", F.explode(F.sequence(k_lo.cast("long"), k_hi.cast("long"))))
    days = (F.col("k") * F.col("step_days")).cast("int")
    j = j.withColumn("start_ts", instance_start(days))
    j = j.filter(
        (F.col("start_ts") >= F.col("d0"))
        & (F.col("start_ts") < F.col("d2"))
        & (F.col("until").isNull() | (F.col("start_ts") <= F.col("until")))
    )
    if "excluded" in masters.columns:
        j = j.filter(~F.array_contains("excluded", F.col("start_ts")))
    return j.select(
        "user_id",
        "kind",
        "as_of",
        "calendar_id",
        "event_id",
        instance_name("start_ts").alias("instance_id"),
        "start_ts",
        F.timestamp_seconds(F.unix_seconds("start_ts") + F.col("duration_s")).alias("end_ts"),
        "summary",
    )


def with_instances(
    upcoming: DataFrame, versions: DataFrame, runs: DataFrame, resolution: DataFrame, include_past: bool = False
) -> DataFrame:
    """``upcoming`` events with the instances of each series in place of its master.

    ``versions`` are those of :func:`item_versions`, as landed by the runs; instances
    that are over by a run are left out, except for journal runs with ``include_past``.
    """
    found = real_instances(versions, runs).join(run_calendars(runs, resolution), [*RUN_KEY, "calendar_id"])
    single = upcoming.join(found, [*RUN_KEY, "calendar_id", "event_id"], "left_anti")
    shown = F.coalesce("end_ts", "start_ts") > F.col("as_of")
    if include_past:
        shown = shown | (F.col("kind") == "journal")
    found = found.filter(shown).drop("event_id").withColumnRenamed("instance_id", "event_id")
    return single.unionByName(found.select(*upcoming.columns))


def item_versions(items: DataFrame, series_items: DataFrame, as_landed: bool) -> DataFrame:
    """Versions of single events, series and changed instances, from both tables of items, as intervals.

    With ``as_landed`` each counts for the runs between ``valid_from`` and ``valid_to``
    (see :func:`event_intervals`); otherwise the newest version counts for all runs.
    """
    columns = ["status", "summary", "start", "end", "cal_zone", "recurrence", "recurring_event_id", "original_start"]
    both = items.unionByName(series_items, allowMissingColumns=True)
    spans = event_intervals(both, columns=columns)
    if not as_landed:
        always = F.lit("0001-01-01").cast("timestamp")
        spans = spans.filter("valid_to is null").withColumn("valid_from", always)
    return spans


def excluded_instants() -> F.Column:
    """The starts that a series' EXDATE lines take out; text that names no instant takes out nothing."""

    def values(mark: str) -> F.Column:
        lines = F.filter("recurrence", lambda line: line.startswith(mark))
        return F.flatten(F.transform(lines, lambda line: F.split(F.substring(line, len(mark) + 1, 1 << 30), ",")))

    instants = F.transform(values("EXDATE:"), lambda v: F.try_to_timestamp(v, F.lit("yyyyMMdd'T'HHmmss'Z'")))
    days = F.transform(values("EXDATE;VALUE=DATE:"), lambda v: local_midnight(F.try_to_date(v, "yyyyMMdd"), "series_zone"))
    return F.array_compact(F.concat(instants, F.when(F.col("all_day"), days).otherwise(F.array())))


def real_instances(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """The instances of series that take place within each run's two local days.

    ``versions`` are those of :func:`item_versions`.  Excluded instances are gone.  A
    version with a ``recurring_event_id`` changes the instance that starts at its
    ``original_start`` by the rule: a cancelled one removes it, any other gives it a new
    start, end and summary (``changed``), and may so move it into or out of the two days.
    Of several for one instance the last updated counts.  What names no instance of
    its series changes nothing.
    """
    masters = series_masters(
        versions.filter("status <> 'cancelled' and recurring_event_id is null"), keep=("recurrence", "valid_from", "valid_to")
    )
    masters = masters.withColumn("excluded", excluded_instants()).drop("recurrence")
    by_rule = recurring_instances(masters, runs)

    key = ["user_id", "calendar_id", "event_id"]
    change = versions.filter("recurring_event_id is not null").select(
        "user_id",
        "calendar_id",
        F.col("recurring_event_id").alias("event_id"),
        when_instant("original_start", "cal_zone").alias("original"),
        F.col("valid_from").alias("change_from"),
        F.col("valid_to").alias("change_to"),
        F.struct(
            "updated",
            F.col("event_id").alias("change_id"),
            (F.col("status") == "cancelled").alias("cancelled"),
            when_instant("start", "cal_zone").alias("start_ts"),
            when_instant("end", "cal_zone").alias("end_ts"),
            F.col("summary").alias("summary"),
        ).alias("change"),
    )
    found = change.join(masters.drop("summary"), key)
    wall = lambda ts: F.from_utc_timestamp(ts, F.col("series_zone"))
    days = F.datediff(wall("original"), wall("master_start"))
    found = found.filter(
        (days >= 0)
        & (days % F.col("step_days") == 0)
        & (instance_start(days) == F.col("original"))
        & (F.col("count").isNull() | (days < F.col("count") * F.col("step_days")))
        & (F.col("until").isNull() | (F.col("original") <= F.col("until")))
        & ~F.array_contains("excluded", F.col("original"))
    )
    found = found.select(
        *key, "original", "change", F.greatest("valid_from", "change_from").alias("valid_from"), F.least("valid_to", "change_to").alias("valid_to")
    )
    first, last = F.least("original", "change.start_ts"), F.greatest("original", "change.start_ts")
    begin = F.greatest("valid_from", first - F.expr("interval 3 days"))
    found = spread_over_weeks(found, runs, begin, F.least("valid_to", last + F.expr("interval 2 days")))
    changed = with_week(runs.select(*RUN_KEY, "d0", "d2")).join(found, ["user_id", "_week"]).filter(in_interval("as_of"))
    changed = changed.groupBy(*RUN_KEY, "calendar_id", "event_id", "original", "d0", "d2").agg(F.max("change").alias("c"))
    changed = changed.withColumn("instance_id", instance_name("original"))

    instance = [*RUN_KEY, "calendar_id", "event_id", "instance_id"]
    kept = by_rule.join(changed.select(*instance), instance, "left_anti").withColumn("changed", F.lit(False))
    here = (F.col("c.start_ts") >= F.col("d0")) & (F.col("c.start_ts") < F.col("d2"))
    placed = changed.filter(~F.col("c.cancelled") & here)
    return kept.unionByName(placed.select(*instance, "c.start_ts", "c.end_ts", "c.summary", F.lit(True).alias("changed")))


def single_events(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """The other events, neither series nor changed instances, that start within each run's two local days."""
    own = versions.filter("status <> 'cancelled' and recurring_event_id is null and coalesce(size(recurrence), 0) <= 0")
    own = own.select(
        "user_id", "calendar_id", "event_id", when_instant("start", "cal_zone").alias("start_ts"), "summary", "valid_from", "valid_to"
    ).filter("start_ts is not null")
    begin = F.greatest("valid_from", F.col("start_ts") - F.expr("interval 3 days"))
    own = spread_over_weeks(own, runs, begin, F.least("valid_to", F.col("start_ts") + F.expr("interval 2 days")))
    met = with_week(runs.select(*RUN_KEY, "d0", "d2")).join(own, ["user_id", "_week"])
    met = met.filter(in_interval("as_of") & (F.col("start_ts") >= F.col("d0")) & (F.col("start_ts") < F.col("d2")))
    return met.select(*RUN_KEY, "calendar_id", "event_id", "start_ts", "summary")
