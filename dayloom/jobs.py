"""Runnable jobs: each takes a session and the folder of landed tables.

Every function here reads the landed tables under ``base`` (Parquet, one
``<name>.parquet`` per table) and returns a lazy DataFrame.  Those that keep
tables of their own write them first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.context import Context
from dayloom.operators import activity, calendars, changes, completions, corrections, hours, projects, recurrence
from dayloom.operators import reports, runs, tasks, timeline, versions, weather
from dayloom.plans import digests, outbox, reviews, sections
from dayloom.session import materialize, scratch_path
from dayloom.operators.weather import FIRST_DAY_FIELDS
from dayloom.sources import batches, forecasts


def digest_runs(spark: SparkSession, base: str) -> DataFrame:
    """Distinct runs with the member's zone, place and local day bounds."""
    return Context(spark, base).runs


def date_labels(spark: SparkSession, base: str) -> DataFrame:
    """Per run: weekday, subject date, section headers, ISO date, 24-hour time."""
    return runs.date_labels(Context(spark, base).runs)


def request_lateness_report(spark: SparkSession, base: str) -> DataFrame:
    """Per kind and local date: runs, retries and late first requests."""
    ctx = Context(spark, base)
    return runs.request_lateness_report(ctx.landed.digest_requests, ctx.runs)


def calendar_resolution(spark: SparkSession, base: str) -> DataFrame:
    """Wanted calendar names resolved to the first calendar of that name."""
    return Context(spark, base).calendar_resolution


def calendar_items_upsert(spark: SparkSession, base: str, cutoff=None, since=None, table: str | None = None) -> DataFrame:
    """Merge what landed after ``since`` up to ``cutoff`` into a stored table of events; return the current ones.

    A daily run passes the same ``table`` (by default a new one) and the instants
    between which it takes rows in.  Windows may overlap, repeat or come in any order.
    """
    items = _landed_between(Context(spark, base).landed.calendar_items, "fetched_at", since, cutoff)
    table = table or scratch_path(spark, "events")
    batches.write_batch(versions.event_states(items), table, batches.window_name(since, cutoff))
    return versions.merged_events(batches.read_batches(spark, table))


def task_changes_upsert(spark: SparkSession, base: str, cutoff=None, since=None, table: str | None = None) -> DataFrame:
    """Merge task versions from after ``since`` up to ``cutoff`` into a stored table; return the open tasks.

    ``table`` and the window are those of :func:`calendar_items_upsert`.
    """
    changes = _landed_between(Context(spark, base).landed.task_changes, "changed_at", since, cutoff)
    table = table or scratch_path(spark, "tasks")
    batches.write_batch(versions.task_states(changes), table, batches.window_name(since, cutoff))
    return versions.merged_tasks(batches.read_batches(spark, table))


def _landed_between(rows: DataFrame, at: str, since, cutoff) -> DataFrame:
    if since is not None:
        rows = rows.filter(F.col(at) > F.lit(since).cast("timestamp"))
    if cutoff is not None:
        rows = rows.filter(F.col(at) <= F.lit(cutoff).cast("timestamp"))
    return rows


def event_start_instants(spark: SparkSession, base: str) -> DataFrame:
    """UTC start/end instants of current events."""
    return calendars.event_start_instants(Context(spark, base).event_times)


def journal_event_starts(spark: SparkSession, base: str) -> DataFrame:
    """Journal start instants of current events (all-day at 08:00 UTC)."""
    return calendars.journal_event_starts(Context(spark, base).event_times)


def event_clock_labels(spark: SparkSession, base: str) -> DataFrame:
    """Local wall-clock start and 12-hour label of current events."""
    ctx = Context(spark, base)
    return calendars.event_clock_labels(ctx.event_times, ctx.landed.members)


def event_time_quarantine(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Check landed event rows, set aside those whose times cannot be read, and return these with the reason.

    One pass writes both tables below ``path`` (by default a new folder): the rows
    set aside under ``set_aside=true``, all others, unchanged, under ``set_aside=false``.
    """
    checked = calendars.event_time_checks(Context(spark, base).landed.calendar_items)
    _, aside = batches.write_checked(checked, path or scratch_path(spark, "checked-events"))
    return calendars.event_time_quarantine(aside)


def upcoming_events(spark: SparkSession, base: str) -> DataFrame:
    """Per run, events on resolved calendars not yet over at the run's instant."""
    return Context(spark, base).upcoming_events


def next_events_per_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Per run and calendar, the earliest 100 upcoming events."""
    return Context(spark, base).next_events


def forecast_ingest(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the typed forecast days of every good pull, set the other pulls aside, and return the days.

    One pass writes both tables below ``path`` (by default a new folder): the days
    under ``set_aside=false``, failed and malformed pulls under ``set_aside=true``.
    """
    checked = forecasts.checked_days(Context(spark, base).landed.forecast_pulls)
    days, _ = batches.write_checked(checked, path or scratch_path(spark, "forecasts"))
    return days.drop("ok", "payload")


def forecast_fetch_health(spark: SparkSession, base: str) -> DataFrame:
    """Per cell and UTC date: pulls landed, good, failed, malformed and repeated."""
    ctx = Context(spark, base)
    pulls = ctx.landed.forecast_pulls
    return weather.forecast_fetch_health(pulls, forecasts.classify_pulls(pulls))


def run_locations(spark: SparkSession, base: str) -> DataFrame:
    """Each run's place, coordinates, zone and latest good forecast pull."""
    return Context(spark, base).run_locations


def forecast_first_day(spark: SparkSession, base: str) -> DataFrame:
    """First daily record of each run's chosen forecast pull."""
    fd = Context(spark, base).first_day
    return fd.select(*runs.RUN_KEY, "location_id", "forecast_fetched_at", *FIRST_DAY_FIELDS)


def weather_moments(spark: SparkSession, base: str) -> DataFrame:
    """Timed weather moments of each agenda run's forecast day."""
    return Context(spark, base).weather_moments


def weather_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Each run's forecast alerts as list items and plain lines."""
    return weather.weather_alerts(Context(spark, base).first_day)


def weather_report_html(spark: SparkSession, base: str) -> DataFrame:
    """The agenda's weather section as HTML list items."""
    ctx = Context(spark, base)
    return weather.weather_report_html(ctx.first_day, ctx.runs)


def weather_report_text(spark: SparkSession, base: str) -> DataFrame:
    """Plain-text weather report of each run with a forecast."""
    ctx = Context(spark, base)
    return weather.weather_report_text(ctx.first_day, ctx.runs)


def weather_icon_glyphs(spark: SparkSession, base: str) -> DataFrame:
    """Display glyph of each forecast day's condition code."""
    return weather.weather_icon_glyphs(Context(spark, base).forecast_days)


def moon_glyphs(spark: SparkSession, base: str) -> DataFrame:
    """Nearest eighth and glyph of each forecast day's moon phase."""
    return weather.moon_glyphs(Context(spark, base).forecast_days)


def precip_texts(spark: SparkSession, base: str) -> DataFrame:
    """Precipitation sentence of each forecast day."""
    return weather.precip_texts(Context(spark, base).forecast_days)


def temperature_texts(spark: SparkSession, base: str) -> DataFrame:
    """High and low texts of each forecast day."""
    return weather.temperature_texts(Context(spark, base).forecast_days)


def epoch_iso_texts(spark: SparkSession, base: str) -> DataFrame:
    """UTC ISO-8601 texts of each forecast day's instants."""
    return weather.epoch_iso_texts(Context(spark, base).forecast_days)


def latest_good_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Per run and resource, the last good task-service fetch at or before the run."""
    return Context(spark, base).latest_snapshots


def project_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Each run's projects, fields by key name, prefixed project_."""
    return Context(spark, base).project_dimension


def label_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Each run's labels with the work-label flag."""
    return Context(spark, base).label_dimension


def recurring_instances(spark: SparkSession, base: str) -> DataFrame:
    """Daily and weekly series expanded into instances within each run's two local days."""
    ctx = Context(spark, base)
    return recurrence.recurring_instances(recurrence.series_masters(ctx.series), ctx.runs)


def recurring_exceptions(spark: SparkSession, base: str) -> DataFrame:
    """The instances of series that really take place in each run's two local days."""
    ctx = Context(spark, base)
    versions = recurrence.item_versions(ctx.landed.calendar_items, ctx.landed.series_items, as_landed=False)
    return recurrence.real_instances(versions, ctx.runs)


def full_day_events(spark: SparkSession, base: str) -> DataFrame:
    """Every event of each run's local days: past, midnight, all-day and recurring ones included."""
    ctx = Context(spark, base)
    single = recurrence.single_events(ctx.landed_versions, ctx.runs)
    instances = recurrence.real_instances(ctx.landed_versions, ctx.runs)
    return timeline.full_day_events(single, instances, ctx.runs, ctx.calendar_resolution)


def calendar_event_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per run, the events added, moved or cancelled since the run before of the same user and kind."""
    ctx = Context(spark, base)
    return changes.calendar_event_changes(ctx.runs, ctx.calendar_resolution, ctx.landed.calendar_items)


def agenda_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Agenda runs' kept calendar events united with their weather moments."""
    return Context(spark, base).timeline.select(
        "user_id", "as_of", "source", "calendar_id", "source_pos", "item_id", "start_ts", "summary", "time_label"
    )


def event_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One timeline item per run, start and summary: the first in source order."""
    return Context(spark, base).event_dedup.select(
        "user_id", "as_of", "source", "calendar_id", "source_pos", "item_id", "start_ts", "summary", "dup_count"
    )


def agenda_events_today(spark: SparkSession, base: str) -> DataFrame:
    """The rest of today's items of each agenda run."""
    return Context(spark, base).events_today


def agenda_events_tomorrow(spark: SparkSession, base: str) -> DataFrame:
    """Tomorrow's items of each agenda run."""
    return Context(spark, base).events_tomorrow


def journal_events_day(spark: SparkSession, base: str) -> DataFrame:
    """The journal run's whole-day events, deduplicated."""
    return Context(spark, base).journal_events


def tasks_with_projects(spark: SparkSession, base: str) -> DataFrame:
    """Each agenda run's open tasks joined to its projects."""
    return Context(spark, base).tasks_with_projects.drop("local_date")


def work_tasks_due(spark: SparkSession, base: str) -> DataFrame:
    """Due or overdue tasks carrying the work label."""
    return Context(spark, base).work_tasks


def other_tasks_due(spark: SparkSession, base: str) -> DataFrame:
    """Due or overdue tasks without the work label."""
    return Context(spark, base).other_tasks


def tasks_due_tomorrow(spark: SparkSession, base: str) -> DataFrame:
    """Tasks due tomorrow."""
    return Context(spark, base).tomorrow_tasks


def overdue_task_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per agenda run: due-today, overdue and undated counts, oldest overdue date."""
    ctx = Context(spark, base)
    return tasks.overdue_task_summary(ctx.tasks_with_projects, ctx.runs)


def completed_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Distinct completions from overlapping pages, with parsed instants."""
    return Context(spark, base).completed


def completed_since_midnight(spark: SparkSession, base: str) -> DataFrame:
    """Per journal run, distinct completions since local midnight."""
    return Context(spark, base).completed_since


def completed_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per journal run, the number of completions since local midnight."""
    return Context(spark, base).completed_counts


def completed_with_projects(spark: SparkSession, base: str) -> DataFrame:
    """Today's completions joined to the run's projects."""
    return Context(spark, base).completed_with_projects


def completed_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Today's completions, one per task text and project name."""
    return Context(spark, base).completed_dedup


def daily_completion_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per user and local date: completions, distinct tasks and texts."""
    ctx = Context(spark, base)
    return completions.daily_completion_trend(ctx.completed, ctx.landed.members)


def activity_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows of each user-day's latest time-tracker report."""
    return Context(spark, base).activity_rows


def activity_day_rows(spark: SparkSession, base: str) -> DataFrame:
    """Per journal run, the tracked-time rows of its local date."""
    return Context(spark, base).activity_day_rows


def activity_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per journal run and activity, total seconds and entries."""
    return Context(spark, base).activity_totals


def activity_ranked(spark: SparkSession, base: str) -> DataFrame:
    """The journal's time section: ranked activities with minutes."""
    return Context(spark, base).activity_ranked


def activity_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Per journal run, seconds per local hour and activity."""
    return activity.activity_by_hour(Context(spark, base).activity_day_rows)


def minutes_spent(spark: SparkSession, base: str) -> DataFrame:
    """Minutes at one decimal for every unpacked time-tracker row."""
    return activity.minutes_spent(Context(spark, base).activity_rows)


def weekly_activity_report(spark: SparkSession, base: str) -> DataFrame:
    """Per user and week, ranked time per activity."""
    return activity.weekly_activity_report(Context(spark, base).activity_rows)


def weekly_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Per member and week: events, completed tasks by project, and time per activity."""
    ctx = Context(spark, base)
    members = ctx.landed.members
    return reviews.weekly_reviews(
        reports.daily_event_counts(ctx.event_times, members),
        completions.daily_completion_trend(ctx.completed, members),
        activity.weekly_activity_report(ctx.activity_rows),
        reviews.weekly_completions(ctx.completed, members, ctx.good_snapshots),
        members,
    )


def approx_activity_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per activity, approximate median and 95th percentile of daily seconds."""
    return activity.approx_activity_quantiles(Context(spark, base).activity_rows)


def section_html_tables(spark: SparkSession, base: str) -> DataFrame:
    """Each run's non-empty sections as escaped HTML tables."""
    return sections.section_html_tables(Context(spark, base).sections)


def empty_section_placeholders(spark: SparkSession, base: str) -> DataFrame:
    """Every section of every run, with placeholders for empty ones."""
    return sections.empty_section_placeholders(Context(spark, base).sections).drop("row_count")


def digest_html_parts(spark: SparkSession, base: str) -> DataFrame:
    """The agendas' and journals' parts in order, each with its heading and content."""
    return digests.digest_html_parts(Context(spark, base).contents)


def agenda_digests(spark: SparkSession, base: str, **options: bool) -> DataFrame:
    """The morning agenda of every agenda run; ``options`` are those of :class:`Context`."""
    return Context(spark, base, **options).agenda_digests


def journal_digests(spark: SparkSession, base: str, **options: bool) -> DataFrame:
    """The evening journal of every journal run; ``options`` are those of :class:`Context`."""
    return Context(spark, base, **options).journal_digests


def outbox_write(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write every digest as a message into a partitioned outbox and return what it holds.

    ``path`` defaults to a new folder under the session's checkpoint root.
    """
    path = path or scratch_path(spark, "outbox")
    outbox.write_outbox(Context(spark, base).messages, path)
    return outbox.read_outbox(spark, path)


def digest_backfill_resume(
    spark: SparkSession,
    base: str,
    window: tuple[str, str] = ("1970-01-01 00:00:00", "9999-12-31 00:00:00"),
    outbox_path: str | None = None,
    state_path: str | None = None,
    batch_size: int = 4,
) -> DataFrame:
    """Backfill the outbox for requests in ``window`` in restartable partition batches.

    Rerunning with the same ``outbox_path`` and ``state_path`` resumes: finished
    partitions are skipped, an interrupted one is redone whole.
    """
    root = scratch_path(spark, "backfill")
    outbox_path = outbox_path or f"{root}/outbox"
    state_path = state_path or f"{root}/state"
    ctx = Context(spark, base)

    def build(batch_runs):
        return Context(spark, base, runs=batch_runs).messages

    parts = outbox.backfill(
        spark, build, ctx.runs, ctx.landed.digest_requests, window, outbox_path, state_path,
        batch_size=batch_size,
    )
    if not parts:
        return spark.createDataFrame([], outbox.OUTBOX_SCHEMA).select(*outbox.OUTBOX_COLUMNS)
    keys = outbox.partition_keys(spark, parts)
    return outbox.read_outbox(spark, outbox_path).join(F.broadcast(keys), ["kind", "local_date"], "left_semi")


def busy_blocks_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Each user's overlapping timed events merged into busy blocks."""
    ctx = Context(spark, base)
    return reports.busy_blocks_per_day(ctx.event_times, ctx.landed.members)


def daily_event_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per user and local date: events, all-day events, calendars, tentative."""
    ctx = Context(spark, base)
    return reports.daily_event_counts(ctx.event_times, ctx.landed.members)


def event_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Each member's timed events that overlap other events of theirs."""
    ctx = Context(spark, base)
    return reports.event_conflicts(ctx.event_times, ctx.landed.members)


def member_setup_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Calendars, places, forecasts and labels that members' digests miss."""
    ctx = Context(spark, base)
    landed = ctx.landed
    return reports.member_setup_gaps(
        landed.members, landed.calendar_lists, landed.places, ctx.good_pulls, landed.service_snapshots
    )


def postponed_tasks(spark: SparkSession, base: str) -> DataFrame:
    """Tasks whose due dates were pushed back, how often and by how many days."""
    return tasks.postponed_tasks(Context(spark, base).landed.task_changes)


def completion_punctuality(spark: SparkSession, base: str) -> DataFrame:
    """Per member and week: tasks completed on time, late or without a due date."""
    ctx = Context(spark, base)
    return completions.completion_punctuality(ctx.completed, ctx.landed.task_changes, ctx.landed.members)


def planned_and_spent_hours(spark: SparkSession, base: str) -> DataFrame:
    """Per member and local hour: busy minutes, tracked and productive seconds, completed tasks."""
    ctx = Context(spark, base)
    members = ctx.landed.members
    blocks = reports.busy_blocks_per_day(ctx.event_times, members)
    return hours.planned_and_spent_hours(blocks, ctx.activity_rows, ctx.completed, members)


def journal_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Per journal run: activities and completed tasks that it showed otherwise than all landed data do."""
    ctx = Context(spark, base)
    return corrections.journal_corrections(
        ctx.runs, ctx.activity_totals, ctx.landed.activity_reports, ctx.completed_since, ctx.completed
    )


def missed_digests(spark: SparkSession, base: str, path: str | None = None, requested_at=None) -> DataFrame:
    """Find digests that were due but never requested, and write the requests that make them up.

    The requests go to the new folder ``path`` with the columns of ``digest_requests``;
    ``requested_at`` is the present by default.
    """
    ctx = Context(spark, base)
    missed = materialize(runs.missed_digests(ctx.runs, ctx.landed.members), "missed")
    at = F.current_timestamp() if requested_at is None else F.lit(requested_at).cast("timestamp")
    runs.as_requests(missed, ctx.landed.digest_requests, at).write.parquet(path or scratch_path(spark, "requests"))
    return missed


def project_history(spark: SparkSession, base: str, cutoff=None, since=None, table: str | None = None) -> DataFrame:
    """Add the project lists fetched after ``since`` up to ``cutoff`` to a stored table; return the projects' history.

    ``table`` and the window are those of :func:`calendar_items_upsert`.
    """
    snapshots = _landed_between(Context(spark, base).landed.service_snapshots, "fetched_at", since, cutoff)
    table = table or scratch_path(spark, "projects")
    batches.write_batch(projects.project_states(snapshots), table, batches.window_name(since, cutoff))
    return projects.project_history(batches.read_batches(spark, table))


def snapshot_fetch_health(spark: SparkSession, base: str) -> DataFrame:
    """Per resource and UTC date: fetches, failures and users without a good fetch."""
    return reports.snapshot_fetch_health(Context(spark, base).landed.service_snapshots)


def stale_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Per user and calendar: repeats and stale versions landed after newer ones."""
    return reports.stale_delivery_report(Context(spark, base).landed.calendar_items)


def project_paths(spark: SparkSession, base: str) -> DataFrame:
    """Each user's project outline: parents, depth and full paths."""
    return reports.project_paths(Context(spark, base).good_snapshots)


def approx_active_users_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC date, the estimated number of users with an event starting."""
    return reports.approx_active_users_per_day(Context(spark, base).event_times)


def approx_top_event_titles(spark: SparkSession, base: str) -> DataFrame:
    """Event titles making up at least one percent of current events."""
    return reports.approx_top_event_titles(Context(spark, base).event_times)


def productivity_score_model(spark: SparkSession, base: str) -> DataFrame:
    """Held-out predictions of a productivity-score model trained on report rows."""
    from dayloom.operators.productivity import productivity_score_model as fit_and_predict

    return fit_and_predict(Context(spark, base).activity_rows)
