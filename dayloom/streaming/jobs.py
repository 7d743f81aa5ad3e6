"""Streaming jobs over landing folders of Parquet files.

Each job reads a landing folder as a file stream (files are taken in landing
order, ``max_files`` per micro-batch), condenses each micro-batch to one row
per key, and writes that to the batch's own folder of the result table.  The
table's view merges the folders, whatever their order (see
:mod:`dayloom.sources.batches`).  Progress is checkpointed under ``checkpoint``:
a job stopped at any point and started again with the same ``checkpoint`` and
``table`` folders resumes without losing or double-counting rows.  ``run``
drives a job to the end of the currently landed files (``availableNow``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.session import prepare
from dayloom.sources import forecasts
from dayloom.sources.activity import unpack
from dayloom.sources.tables import SCHEMAS
from dayloom.sources.batches import read_batches, write_batch
from dayloom.operators.versions import event_states, merged_events, merged_tasks, task_states


def landed_stream(spark: SparkSession, name: str, landing: str, max_files: int = 1) -> DataFrame:
    """A landed table's folder as a stream, with its declared schema."""
    return (
        prepare(spark)
        .readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files)
        .parquet(landing)
    )


def _run(stream_writer, checkpoint: str, available_now: bool = True):
    w = stream_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


# --- current events and open tasks ------------------------------------------


def calendar_items_stream(spark: SparkSession, landing: str, table: str, checkpoint: str, max_files: int = 1):
    """Add event versions to the stored table of events as they land.

    Late and stale deliveries find their place when the table is read; no row is
    dropped for lateness, and a later winning version brings a cancelled event back.
    """
    s = landed_stream(spark, "calendar_items", landing, max_files)
    return _run(s.writeStream.foreachBatch(lambda rows, batch: write_batch(event_states(rows), table, batch)), checkpoint)


def current_events_view(spark: SparkSession, table: str) -> DataFrame:
    """The events of the stored table that are not cancelled."""
    return merged_events(read_batches(spark, table))


def task_changes_stream(spark: SparkSession, landing: str, table: str, checkpoint: str, max_files: int = 1):
    """Add task versions to the stored table of tasks as they land, out of order."""
    s = landed_stream(spark, "task_changes", landing, max_files)
    return _run(s.writeStream.foreachBatch(lambda rows, batch: write_batch(task_states(rows), table, batch)), checkpoint)


def current_tasks_view(spark: SparkSession, table: str) -> DataFrame:
    """The tasks of the stored table that are neither checked nor deleted."""
    return merged_tasks(read_batches(spark, table))


# --- latest forecast per location -----------------------------------------

FORECAST_FIELDS = [
    "day_time",
    "summary",
    "icon",
    "temperature_high",
    "temperature_low",
    "moon_phase",
    "precip_probability",
    "precip_type",
]


def forecast_stream(spark: SparkSession, landing: str, table: str, quarantine: str, checkpoint: str, max_files: int = 1):
    """Keep each location's latest good forecast (and its first day) as pulls land.

    A pull arriving late or a later failed pull never displaces a newer good one.
    Bad pulls go to ``quarantine``.
    """
    s = landed_stream(spark, "forecast_pulls", landing, max_files)

    def process(batch: DataFrame, batch_id: int) -> None:
        pulls = forecasts.classify_pulls(batch)
        day = F.get("p.daily.data", 0)
        first = pulls.filter("status = 'good'").select(
            "location_id",
            "fetched_at",
            "payload",
            F.timestamp_seconds(day["time"]).alias("day_time"),
            day["summary"].alias("summary"),
            day["icon"].alias("icon"),
            day["temperatureHigh"].alias("temperature_high"),
            day["temperatureLow"].alias("temperature_low"),
            day["moonPhase"].alias("moon_phase"),
            day["precipProbability"].alias("precip_probability"),
            day["precipType"].alias("precip_type"),
        )
        newest = F.max(F.struct("fetched_at", "payload", *FORECAST_FIELDS)).alias("newest")
        write_batch(first.groupBy("location_id").agg(newest), table, batch_id)
        bad = pulls.filter("status <> 'good'").withColumnRenamed("status", "reason")
        write_batch(bad.select("location_id", "fetched_at", "ok", "payload", "reason"), quarantine, batch_id)

    return _run(s.writeStream.foreachBatch(process), checkpoint)


def latest_forecast_view(spark: SparkSession, table: str) -> DataFrame:
    """The latest good forecast of each location."""
    merged = read_batches(spark, table).groupBy("location_id").agg(F.max("newest").alias("w"))
    return merged.select("location_id", "w.fetched_at", *[f"w.{c}" for c in FORECAST_FIELDS])


def quarantine_view(spark: SparkSession, quarantine: str) -> DataFrame:
    """The bad pulls, each distinct row once."""
    return read_batches(spark, quarantine).drop("batch").distinct()


# --- activity totals per user-day ------------------------------------------


def activity_stream(spark: SparkSession, landing: str, table: str, checkpoint: str, max_files: int = 1):
    """Keep the latest time-tracker report of each user and day as reports land."""
    s = landed_stream(spark, "activity_reports", landing, max_files)
    newest = F.max(F.struct("fetched_at", "row_headers", "rows")).alias("newest")

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("user_id", "report_date").agg(newest), table, batch_id)

    return _run(s.writeStream.foreachBatch(process), checkpoint)


def activity_totals_view(spark: SparkSession, table: str) -> DataFrame:
    """Each day's totals per activity, from its latest report alone, whenever that arrived."""
    days = read_batches(spark, table).groupBy("user_id", "report_date").agg(F.max("newest").alias("w"))
    rows = unpack(days.select("user_id", "report_date", "w.*"), ["user_id", "report_date"])
    return rows.groupBy("user_id", "report_date", "activity").agg(
        F.coalesce(F.sum("seconds"), F.lit(0)).cast("long").alias("seconds"), F.count(F.lit(1)).alias("entries")
    )


# --- digests as requests arrive -------------------------------------------

# Up to this many runs (some tens of MB) are broadcast.
BROADCAST_RUNS = 500_000


def digest_requests_stream(
    spark: SparkSession,
    landing: str,
    base: str,
    outbox: str,
    checkpoint: str,
    max_files: int = 1,
):
    """Produce each digest as its request lands: one message per run, however often it is requested.

    Each micro-batch builds the runs of its requests from the landed tables under
    ``base`` as of each run's instant.  A retry can name another place, so a run
    requested again is built anew from all its requests so far, which are kept under
    ``requests`` in ``outbox``; the view takes its latest message.
    """
    from dayloom.context import Context
    from dayloom.operators.runs import RUN_KEY, digest_runs
    from dayloom.plans.outbox import OUTBOX_COLUMNS

    s = landed_stream(spark, "digest_requests", landing, max_files)
    requests, messages = os.path.join(outbox, "requests"), os.path.join(outbox, "messages")

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, requests, batch_id)
        so_far = read_batches(spark, requests).filter(F.col("batch") <= batch_id)
        wanted = so_far.join(batch.select(*RUN_KEY).distinct(), RUN_KEY, "left_semi")
        runs = digest_runs(wanted, Context(spark, base).landed.members)
        write_batch(Context(spark, base, runs=runs).messages.select(*OUTBOX_COLUMNS), messages, batch_id)

    return _run(s.writeStream.foreachBatch(process), checkpoint)


def outbox_stream_view(spark: SparkSession, outbox: str) -> DataFrame:
    """The latest message of each run."""
    from dayloom.operators.runs import RUN_KEY
    from dayloom.plans.outbox import OUTBOX_COLUMNS

    rows = read_batches(spark, os.path.join(outbox, "messages"))
    again = rows.groupBy(*RUN_KEY).agg(F.max("batch").alias("latest"), F.min("batch").alias("first"))
    again = again.filter("first < latest").select("latest", *[F.col(c).alias(f"_{c}") for c in RUN_KEY])
    if again.count() <= BROADCAST_RUNS:  # few runs are built again, so the messages themselves are not shuffled
        again = F.broadcast(again)
    same_run = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in RUN_KEY]
    return rows.join(again, same_run, "left").filter("latest is null or batch = latest").select(*OUTBOX_COLUMNS)
