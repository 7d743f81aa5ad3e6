"""The morning agenda and evening journal: one row per run with its rendered HTML.

Everything a digest shows is first brought to one row per run, for both kinds at
once; the HTML and its separate parts are then plain expressions on that row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.functions.glyphs import moon_glyph
from dayloom.functions.text import html_escape, trimmed
from dayloom.operators.runs import RUN_KEY, label_columns
from dayloom.operators.weather import report_columns
from dayloom.plans.sections import AGENDA_SECTIONS, JOURNAL_SECTIONS

TITLES = {"agenda": "Daily Agenda", "journal": "Daily Journal Items"}


def run_contents(runs: DataFrame, members: DataFrame, sections: DataFrame, first_day: DataFrame | None) -> DataFrame:
    """One row per run with its member's name and address, rendered ``sections``, date headers, and weather texts.

    The texts are empty without a forecast, and for all runs without ``first_day``.
    Members are joined while the rows are still short.
    """
    address = F.lower(trimmed("email")).alias("address")
    rows = runs.select(*RUN_KEY, "zone", "local_date").repartition("user_id").join(members.select("user_id", "display_name", address), "user_id", "left")
    rows = rows.join(sections, RUN_KEY, "left")
    weather = dict.fromkeys(("icon_glyph", "weather", "moon_glyph"), F.lit(""))
    if first_day is not None:
        forecast = first_day.drop("location_id", "forecast_fetched_at").withColumn("known", F.lit(True))
        rows, report = rows.join(forecast, RUN_KEY, "left"), report_columns()
        texts = {"icon_glyph": report["icon_glyph"], "weather": report["html"], "moon_glyph": moon_glyph("moon_phase")}
        weather = {name: F.coalesce(F.when(F.col("known"), text), F.lit("")) for name, text in texts.items()}
    labels = label_columns()
    return rows.select(
        *RUN_KEY,
        "local_date",
        "display_name",
        "address",
        "sections",
        *[labels[name].alias(name) for name in ("subject_date", "today_header", "tomorrow_header")],
        *[text.alias(name) for name, text in weather.items()],
    )


def _section(name: str) -> F.Column:
    """A section of the digest's kind: its ``row_count`` and ``content``."""
    names = AGENDA_SECTIONS if name in AGENDA_SECTIONS else JOURNAL_SECTIONS
    return F.get("sections", list(names).index(name))


def _joined(*parts: str | F.Column) -> F.Column:
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])


def digests(contents: DataFrame) -> DataFrame:
    """``contents`` with the ``subject`` and ``html`` of each run's digest.

    An agenda shows, in this order, weather, today, work tasks, moon, tomorrow,
    tomorrow's tasks and other tasks; a journal today's events, tasks completed today
    and time.  A run with no data at all still gets every placeholder.
    """
    content = {name: _section(name)["content"] for name in [*AGENDA_SECTIONS, *JOURNAL_SECTIONS]}
    agenda = _joined(
        "<html><body><h1>Daily Agenda</h1><h2>Weather ", F.col("icon_glyph"), "</h2><ul>", F.col("weather"), "</ul><h2>",
        html_escape("today_header"), "</h2>", content["today_events"], "<h3>Work Tasks:</h3>", content["work_tasks"],
        "<p>", F.col("moon_glyph"), "</p><h2>", html_escape("tomorrow_header"), "</h2>", content["tomorrow_events"],
        "<h3>Tasks:</h3>", content["tomorrow_tasks"], "<h2>Other Tasks Today:</h2>", content["other_tasks"], "</body></html>",
    )
    journal = _joined(
        "<html><body><h1>Daily Journal</h1><h2>Events Today</h2>", content["journal_events"],
        "<h2>Tasks Completed Today</h2>", content["completed"], "<h2>Time</h2>", content["time"], "</body></html>",
    )
    is_agenda = F.col("kind") == "agenda"
    name = F.coalesce(trimmed("display_name"), F.lit(""))
    title = F.when(is_agenda, TITLES["agenda"]).otherwise(TITLES["journal"])
    return contents.withColumns(
        {"subject": _joined(name, "'s ", title, " for ", F.col("subject_date")), "html": F.when(is_agenda, agenda).otherwise(journal)}
    )


def _counts(names: dict[str, str]) -> list[F.Column]:
    return [_section(section)["row_count"].alias(name) for name, section in names.items()]


def agenda_digests(digests: DataFrame) -> DataFrame:
    """``digests`` of agenda runs, with the number of rows in each section."""
    return digests.select(
        "user_id", "as_of", "local_date", "subject", *_counts({name: name for name in (
            "today_events", "work_tasks", "tomorrow_events", "tomorrow_tasks", "other_tasks"
        )}), "html",
    )


def journal_digests(digests: DataFrame, counts: DataFrame) -> DataFrame:
    """``digests`` of journal runs, with the number of rows in each section and of all completions."""
    rows = digests.join(counts, ["user_id", "as_of"], "left")
    events, completed, activities = _counts({"events": "journal_events", "completed": "completed", "activities": "time"})
    total = F.coalesce("completed_total", F.lit(0)).cast("long").alias("completed_total")
    return rows.select("user_id", "as_of", "local_date", "subject", events, completed, total, activities, "html")


def digest_html_parts(contents: DataFrame) -> DataFrame:
    """Each digest's parts in order, with plain headings, so that a new layout leaves the contents comparable."""

    def parts(*some: tuple[str, str | F.Column, F.Column | None]) -> F.Column:
        return F.array(*[
            F.struct(
                F.lit(part).alias("part"),
                trimmed(F.lit(heading) if isinstance(heading, str) else heading).alias("heading"),
                (F.lit("") if content is None else content).alias("content"),
            )
            for part, heading, content in some
        ])

    own = lambda name, heading: (name, heading, _section(name)["content"])
    agenda = parts(
        ("header", "Daily Agenda", None),
        ("weather", _joined("Weather ", F.col("icon_glyph")), F.col("weather")),
        own("today_events", F.col("today_header")),
        own("work_tasks", "Work Tasks:"),
        ("moon", "", F.col("moon_glyph")),
        own("tomorrow_events", F.col("tomorrow_header")),
        own("tomorrow_tasks", "Tasks:"),
        own("other_tasks", "Other Tasks Today:"),
    )
    journal = parts(
        ("header", "Daily Completions", None),
        own("journal_events", "Events Today"),
        own("completed", "Tasks Completed Today"),
        own("time", "Time"),
    )
    both = F.when(F.col("kind") == "agenda", agenda).otherwise(journal)
    rows = contents.select(*RUN_KEY, F.posexplode(both).alias("at", "p"))
    return rows.select(*RUN_KEY, (F.col("at") + 1).alias("part_no"), "p.*")
