"""Shared, lazily built intermediate results for one set of landed tables.

Jobs that feed each other (runs, resolved calendars, current tables, ingested
sources) are defined once here so a digest plan reuses the same sub-plans
and Spark can reuse their exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.operators import activity, calendars, completions, recurrence, runs, tasks, timeline, versions, weather
from dayloom.plans import digests, outbox, sections
from dayloom.sources import forecasts, snapshots
from dayloom.sources.activity import activity_ingest
from dayloom.sources.completed import completed_ingest
from dayloom.session import materialize
from dayloom.sources.tables import Landed


class Context:
    """Landed tables plus the derived tables most jobs start from."""

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        runs: DataFrame | None = None,
        materialized: frozenset[str] | bool = frozenset({"runs"}),
        include_past: bool = False,
        include_midnight: bool = False,
        include_recurring: bool = False,
    ):
        """``runs`` restricts every per-run result to the given digest runs
        (as :func:`dayloom.operators.runs.digest_runs` returns them).

        ``materialized`` names the shared intermediates written once as
        tables under the checkpoint root (see :func:`dayloom.session.materialize`);
        ``True`` writes all of them; ``False`` none, so every result is one
        lazy plan.  By default only the runs are written: every per-run step
        starts from them, each with its own column pruning, so without the
        written table each branch would re-aggregate the requests in its own
        shuffle.  Other intermediates stay lazy and Catalyst optimises the
        rest of a digest as one plan.

        Three options widen the digests' event sections: ``include_past`` keeps
        the journal day's events that are over, ``include_midnight`` those that
        start exactly at midnight (as all-day events do), and
        ``include_recurring`` shows the instances of recurring series.
        """
        self.include_past = include_past
        self.include_midnight = include_midnight
        self.include_recurring = include_recurring
        self.landed = Landed(spark, base)
        self.spark = self.landed.spark
        self._runs = runs
        self.materialized = materialized

    def _shared(self, df: DataFrame, name: str) -> DataFrame:
        m = self.materialized
        if m is True or (m and name in m):
            return materialize(df, name)
        return df

    @cached_property
    def runs(self) -> DataFrame:
        r = self._runs
        if r is None:
            r = runs.digest_runs(self.landed.digest_requests, self.landed.members)
        return self._shared(r, "runs")

    @cached_property
    def current_events(self) -> DataFrame:
        return versions.current_events(self.landed.calendar_items)

    @cached_property
    def event_times(self) -> DataFrame:
        """Current events without their long texts, for reports on when they are."""
        columns = ["summary", "start", "end", "cal_zone"]
        return versions.current_events(self.landed.calendar_items, columns=columns)

    @cached_property
    def series(self) -> DataFrame:
        """Current events with their recurrence lines."""
        columns = ["summary", "start", "end", "cal_zone", "recurrence"]
        return versions.current_events(self.landed.calendar_items, columns=columns)

    @cached_property
    def landed_versions(self) -> DataFrame:
        """Single events, series and changed instances as landed by each run."""
        return recurrence.item_versions(self.landed.calendar_items, self.landed.series_items, as_landed=True)

    @cached_property
    def current_tasks(self) -> DataFrame:
        return versions.current_tasks(self.landed.task_changes)

    @cached_property
    def calendar_resolution(self) -> DataFrame:
        return calendars.calendar_resolution(self.landed.members, self.landed.calendar_lists)

    @cached_property
    def upcoming_events(self) -> DataFrame:
        return self._upcoming()

    def _upcoming(self, until_tomorrow: bool = False) -> DataFrame:
        items, past = self.landed.calendar_items, self.include_past
        nearest = calendars.TOP_K_PER_CALENDAR if until_tomorrow else None
        events = calendars.upcoming_events(
            self.runs, self.calendar_resolution, items, include_past=past, until_tomorrow=until_tomorrow, nearest=nearest
        )
        if self.include_recurring:
            events = recurrence.with_instances(
                events, self.landed_versions, self.runs, self.calendar_resolution, include_past=past
            )
        return events

    @cached_property
    def next_events(self) -> DataFrame:
        return self._shared(
            calendars.next_events_per_calendar(self.upcoming_events),
            "next-events",
        )

    @cached_property
    def shown_events(self) -> DataFrame:
        """The :attr:`next_events` that start early enough for a digest to show them.

        They are brought together by user at once, for everything that follows: a run shows
        few events of each calendar, so even a shared account's are not many.
        """
        upcoming = self._upcoming(until_tomorrow=True).repartition("user_id")
        return self._shared(calendars.next_events_per_calendar(upcoming), "next-events")

    @cached_property
    def good_pulls(self) -> DataFrame:
        return forecasts.good_pulls(self.landed.forecast_pulls)

    @cached_property
    def forecast_days(self) -> DataFrame:
        return forecasts.forecast_days(self.good_pulls)

    @cached_property
    def run_locations(self) -> DataFrame:
        return weather.run_locations(self.runs, self.landed.places, self.good_pulls)

    @cached_property
    def first_day(self) -> DataFrame:
        return self._shared(
            weather.forecast_first_day(self.run_locations, self.forecast_days).repartition("user_id"),
            "first-day",
        )

    @cached_property
    def weather_moments(self) -> DataFrame:
        return weather.weather_moments(self.first_day)

    @cached_property
    def good_snapshots(self) -> DataFrame:
        return snapshots.good_snapshots(self.landed.service_snapshots)

    @cached_property
    def seen_snapshots(self) -> DataFrame:
        """The good snapshots that landed before the last run."""
        last = self.runs.select(F.max("as_of")).scalar()
        return snapshots.good_snapshots(self.landed.service_snapshots.filter(F.col("fetched_at") <= last))

    @cached_property
    def latest_snapshots(self) -> DataFrame:
        return snapshots.latest_good_snapshot(self.runs, self.seen_snapshots)

    @cached_property
    def project_dimension(self) -> DataFrame:
        return self._shared(
            snapshots.project_dimension(self.latest_snapshots, self.seen_snapshots),
            "projects",
        )

    @cached_property
    def label_dimension(self) -> DataFrame:
        return self._shared(
            snapshots.label_dimension(self.latest_snapshots, self.seen_snapshots),
            "labels",
        )

    # Timeline and event sections.
    @cached_property
    def timeline(self) -> DataFrame:
        return timeline.agenda_timeline(self.next_events, self.weather_moments, self.runs)

    @cached_property
    def event_dedup(self) -> DataFrame:
        return timeline.event_dedup(self.timeline)

    @cached_property
    def events_today(self) -> DataFrame:
        return timeline.agenda_events_today(self.event_dedup, self.include_midnight)

    @cached_property
    def events_tomorrow(self) -> DataFrame:
        return timeline.agenda_events_tomorrow(self.event_dedup, self.include_midnight)

    @cached_property
    def journal_events(self) -> DataFrame:
        return timeline.journal_events_day(self.next_events, self.runs, self.include_midnight)

    # Tasks.
    @cached_property
    def tasks_with_projects(self) -> DataFrame:
        return self._shared(
            tasks.tasks_with_projects(self.landed.task_changes, self.runs, self.project_dimension),
            "tasks",
        )

    @cached_property
    def work_tasks(self) -> DataFrame:
        return tasks.work_tasks_due(self.tasks_with_projects, self.label_dimension)

    @cached_property
    def other_tasks(self) -> DataFrame:
        return tasks.other_tasks_due(self.tasks_with_projects, self.label_dimension)

    @cached_property
    def tomorrow_tasks(self) -> DataFrame:
        return tasks.tasks_due_tomorrow(self.tasks_with_projects)

    # Completions.
    @cached_property
    def completed(self) -> DataFrame:
        return completed_ingest(self.landed.completed_pages)

    @cached_property
    def completed_since(self) -> DataFrame:
        return self._shared(
            completions.completed_since_midnight(self.landed.completed_pages, self.runs),
            "completed-since",
        )

    @cached_property
    def completed_counts(self) -> DataFrame:
        return completions.completed_counts(self.completed_since, self.runs)

    @cached_property
    def completed_with_projects(self) -> DataFrame:
        return completions.completed_with_projects(self.completed_since, self.project_dimension)

    @cached_property
    def completed_dedup(self) -> DataFrame:
        return completions.completed_dedup(self.completed_with_projects)

    # Tracked time.
    @cached_property
    def activity_rows(self) -> DataFrame:
        return activity_ingest(self.landed.activity_reports)

    @cached_property
    def activity_day_rows(self) -> DataFrame:
        return self._shared(
            activity.activity_day_rows(self.landed.activity_reports, self.runs),
            "activity-day-rows",
        )

    @cached_property
    def activity_totals(self) -> DataFrame:
        return activity.activity_totals(self.activity_day_rows)

    @cached_property
    def activity_ranked(self) -> DataFrame:
        return activity.activity_ranked(self.activity_totals)

    # Rendering.  Agendas and journals are built together, or one kind without what only the other shows.
    def _sections(self, agendas: bool = True, journals: bool = True) -> DataFrame:
        runs = self._runs_of(agendas, journals)
        moments = self.weather_moments if agendas else None
        cells = [sections.event_cells(self.shown_events, moments, runs, self.include_midnight)]
        if agendas:
            open_tasks = tasks.tasks_with_projects(
                self.landed.task_changes, self.runs, self.project_dimension, self.label_dimension
            )
            cells.append(sections.task_cells(self._shared(open_tasks, "tasks")))
        if journals:
            completed = completions.earliest_completions(self.completed_with_projects)
            cells += sections.journal_cells(completed, self.activity_totals)
        return self._shared(sections.run_sections(runs, cells), "sections")

    def _runs_of(self, agendas: bool, journals: bool) -> DataFrame:
        return self.runs if agendas and journals else self.runs.filter(F.col("kind") == ("agenda" if agendas else "journal"))

    def _digests(self, **kinds: bool) -> DataFrame:
        first_day = self.first_day if kinds["agendas"] else None
        contents = digests.run_contents(self._runs_of(**kinds), self.landed.members, self._sections(**kinds), first_day)
        return digests.digests(contents)

    @cached_property
    def sections(self) -> DataFrame:
        """Each run's rendered sections, from all rows of all sections at once."""
        return self._sections()

    @cached_property
    def contents(self) -> DataFrame:
        return digests.run_contents(self.runs, self.landed.members, self.sections, self.first_day)

    @cached_property
    def agenda_digests(self) -> DataFrame:
        return digests.agenda_digests(self._digests(agendas=True, journals=False))

    @cached_property
    def journal_digests(self) -> DataFrame:
        return digests.journal_digests(self._digests(agendas=False, journals=True), self.completed_counts)

    @cached_property
    def messages(self) -> DataFrame:
        return outbox.messages(digests.digests(self.contents))
