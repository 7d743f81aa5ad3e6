"""Digest runs: one row per (user, kind, run instant), with local day bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.functions.times import clock_24h, local_date, local_midnight

RUN_KEY = ["user_id", "kind", "as_of"]
# The local times at which digests are due.
DUE_TIMES = {"agenda": "05:30", "journal": "20:00"}


def digest_runs(requests: DataFrame, members: DataFrame) -> DataFrame:
    """Collapse requests (retries included) into distinct runs of known members.

    ``local_date`` is the date of ``as_of`` in the member's zone; ``d0``, ``d1``
    and ``d2`` are the UTC instants of the local midnights starting that date
    and the next two, counted in calendar days.  ``place_name`` is the latest
    non-null requested place (ties: greatest request id), else the member's
    home place.
    """
    runs = requests.groupBy(*RUN_KEY).agg(
        F.max_by(
            "place_name",
            F.when(F.col("place_name").isNotNull(), F.struct("requested_at", "request_id")),
        ).alias("requested_place"),
        F.min("request_id").alias("first_request_id"),
    )
    m = members.select("user_id", "zone", "home_place")
    joined = runs.join(m, "user_id", "inner")
    day = local_date("as_of", "zone")
    return joined.select(
        "user_id",
        "kind",
        "as_of",
        "zone",
        day.alias("local_date"),
        local_midnight(day, "zone").alias("d0"),
        local_midnight(F.date_add(day, 1), "zone").alias("d1"),
        local_midnight(F.date_add(day, 2), "zone").alias("d2"),
        F.coalesce("requested_place", "home_place").alias("place_name"),
        "first_request_id",
    )


def label_columns() -> dict[str, F.Column]:
    """The labels the digests print, from a run's ``local_date``, ``as_of`` and ``zone``."""
    d = F.col("local_date")
    return {
        "weekday": F.date_format(d, "EEEE"),
        "subject_date": F.date_format(d, "EEE MMM-dd"),
        "today_header": F.concat(F.lit("Today, "), F.date_format(d, "MM.dd.EEE:")),
        "tomorrow_header": F.concat(F.lit("\nTomorrow,"), F.date_format(F.date_add(d, 1), "MM.dd.EEE:")),
        "iso_date": F.date_format(d, "yyyy-MM-dd"),
        "clock_24": clock_24h("as_of", "zone"),
    }


def date_labels(runs: DataFrame) -> DataFrame:
    """Each run's labels."""
    return runs.select(*RUN_KEY, *[c.alias(n) for n, c in label_columns().items()])


def request_lateness_report(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Per kind and local date: runs, retried runs, runs first requested late."""
    per_run = requests.groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("n_requests"), F.min("requested_at").alias("first_requested")
    )
    r = runs.select(*RUN_KEY, "local_date").join(per_run, RUN_KEY, "inner")
    late = F.col("first_requested") > F.col("as_of")
    lateness = F.unix_seconds("first_requested") - F.unix_seconds("as_of")
    return r.groupBy("kind", "local_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("n_requests") > 1, 1)).alias("retried"),
        F.count(F.when(late, 1)).alias("late"),
        F.max(F.when(late, lateness)).alias("max_lateness_seconds"),
        F.countDistinct("user_id").alias("users"),
    )


def missed_digests(runs: DataFrame, members: DataFrame, due_times: dict[str, str] = DUE_TIMES) -> DataFrame:
    """Digests that were due between the first and the last run of all, but have no run on that local date.

    ``due_times`` gives each kind's local time, which holds across clock changes.
    Nothing is due before a member's ``created_at``.
    """
    first, last = runs.agg(F.min(F.unix_micros("as_of")), F.max(F.unix_micros("as_of"))).first()
    first, last = (F.timestamp_micros(F.lit(at).cast("long")) for at in (first, last))
    dates = F.sequence(local_date(first, "zone"), local_date(last, "zone"))
    times = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(at).alias("at")) for kind, at in due_times.items()])
    due = members.select("user_id", "zone", "created_at", F.explode(dates).alias("local_date"))
    due = due.select("*", F.inline(times))
    wall = F.concat_ws(" ", F.col("local_date").cast("string"), "at").cast("timestamp")
    due = due.withColumn("as_of", F.to_utc_timestamp(wall, F.col("zone")))
    due = due.filter(F.col("as_of").between(first, last) & (F.col("as_of") >= F.col("created_at")))
    day = ["user_id", "kind", "local_date"]
    return due.join(runs.select(*day), day, "left_anti").select(*day, "as_of")


def as_requests(missed: DataFrame, requests: DataFrame, requested_at: F.Column) -> DataFrame:
    """Digests as new requests for the member's home place, with ids above all those of ``requests``."""
    last = requests.agg(F.max("request_id")).first()[0] or 0
    return missed.select(
        (F.lit(last + 1) + F.monotonically_increasing_id()).alias("request_id"),
        *RUN_KEY,
        requested_at.alias("requested_at"),
        F.lit(None).cast("string").alias("place_name"),
    )
