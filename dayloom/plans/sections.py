"""Digest sections as HTML tables, with placeholders for empty ones.

Every row is tagged with its section and carries its place in it, so one aggregate
per run gathers, sorts and renders all sections at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayloom.functions.text import html_escape, minutes_from_seconds, one_decimal_text
from dayloom.functions.times import clock_12h
from dayloom.operators.activity import worth_showing
from dayloom.operators.timeline import keep_first

RUN = ["user_id", "kind", "as_of"]
TABLE_OPEN = '<table class="table table-striped"><tbody>'
TABLE_CLOSE = "</tbody></table>"
EMPTY_TABLE = TABLE_OPEN + TABLE_CLOSE

# Sections of each digest kind, in the order the digest shows them, with the
# message that stands in for an empty section (None: an empty table instead).
AGENDA_SECTIONS = {
    "today_events": "No Events",
    "work_tasks": "No Tasks for Work Today",
    "tomorrow_events": "No Events",
    "tomorrow_tasks": "No Tasks Tomorrow",
    "other_tasks": "No Tasks elsewhere Today",
}
JOURNAL_SECTIONS = {
    "journal_events": "No Events",
    "completed": "No Tasks Completed Today",
    "time": None,
}


def _cells(rows: DataFrame, section: F.Column, order: list[F.Column], c1, c2) -> DataFrame:
    """Rows as (run, cell): section and two texts, which sort by up to three numbers, ``order``, and then by c1."""
    place = [number.cast("long").alias(f"n{i}") for i, number in enumerate([*order, F.lit(None), F.lit(None)][:3])]
    cell = F.struct(*place, section.alias("section"), F.col(c1).alias("c1"), F.col(c2).alias("c2"))
    return rows.select(*RUN, cell.alias("cell"))


def _nulls_last(number: str) -> F.Column:
    return F.coalesce(number, F.lit((1 << 63) - 1))


def event_cells(next_events: DataFrame, moments: DataFrame | None, runs: DataFrame, include_midnight: bool = False) -> DataFrame:
    """Clock and title of the events and weather moments that the digests show.

    Agendas show the rest of today and tomorrow, journals their day, between strict
    bounds; with ``include_midnight`` each day also has what starts at its midnight.
    """
    def gathered(rows: DataFrame, run: list[str], source_pos, calendar_id, item_id: str, summary: str, name: str) -> DataFrame:
        item = {"source_pos": source_pos.cast("int"), "calendar_id": calendar_id.cast("string"), "item_id": F.col(item_id)}
        item |= {"start_ts": F.col("start_ts"), "summary": F.col(summary)}
        return rows.groupBy(*run).agg(F.collect_list(F.struct(*[c.alias(n) for n, c in item.items()])).alias(name))

    events = gathered(next_events, RUN, F.col("source_pos"), F.col("calendar_id"), "event_id", "summary", "events")
    runs = runs.repartition("user_id")  # as everything that is joined to them
    rows, items = runs.select(*RUN, "zone", "d0", "d1", "d2").join(events, RUN, "left"), [F.coalesce("events", F.array())]
    if moments is not None:
        found = gathered(moments, ["user_id", "as_of"], F.lit(None), F.lit(None), "moment", "text", "moments")
        found = runs.filter("kind = 'agenda'").select(*RUN).join(found, ["user_id", "as_of"])
        rows = rows.join(found, RUN, "left")
        items.append(F.coalesce("moments", F.array()))
    rows = rows.select(*RUN, "zone", "d0", "d1", "d2", F.inline(F.concat(*items)))
    start, agenda = F.col("start_ts"), F.col("kind") == "agenda"

    def within(first: str, midnight: str, end: str) -> F.Column:
        inside = (start > F.col(first)) & (start < F.col(end))
        return inside | (start == F.col(midnight)) if include_midnight else inside

    section = (
        F.when(agenda & within("as_of", "d0", "d1"), "today_events")
        .when(agenda & within("d1", "d1", "d2"), "tomorrow_events")
        .when(~agenda & within("d0", "d0", "d1"), "journal_events")
    )
    rows = rows.withColumn("section", section).filter("section is not null").drop("d0", "d1", "d2")
    rows = rows.withColumns({"source_pos": _nulls_last("source_pos"), "time_label": clock_12h("start_ts", "zone")})
    kept = keep_first(rows, group=[*RUN, "start_ts", "summary"], order=["source_pos", "calendar_id", "item_id"])
    # The rows of a run are together here, so a number takes the place of the long ids by which they are ordered.
    in_order = Window.partitionBy(*RUN).orderBy("start_ts", "source_pos", "calendar_id", "item_id")
    kept = kept.withColumn("seq", F.row_number().over(in_order))
    return _cells(kept, F.col("section"), [F.col("seq")], "time_label", "summary")


def task_cells(tasks: DataFrame) -> DataFrame:
    """Text and project of open tasks due today or before, with and without a work label, and of those due tomorrow."""
    due = tasks.filter(F.col("due_date") <= F.date_add("local_date", 1))
    tomorrow = F.col("due_date") > F.col("local_date")
    section = F.when(tomorrow, "tomorrow_tasks").when(F.col("is_work"), "work_tasks").otherwise("other_tasks")
    order = [_nulls_last("project_order"), F.col("item_order"), F.col("task_id")]
    return _cells(due.withColumn("kind", F.lit("agenda")), section, order, "content", "project_name")


def journal_cells(completed: DataFrame, totals: DataFrame) -> list[DataFrame]:
    """Text and project of completed tasks, and minutes of each activity."""
    order = [F.unix_micros("completed_at"), F.col("task_id")]
    tasks = _cells(completed.withColumn("kind", F.lit("journal")), F.lit("completed"), order, "content", "project_name")
    minutes = one_decimal_text(minutes_from_seconds("seconds"))
    kept = worth_showing(totals).withColumns({"kind": F.lit("journal"), "minutes": minutes})
    return [tasks, _cells(kept, F.lit("time"), [-F.col("seconds")], "activity", "minutes")]


def html_rows(cells) -> F.Column:
    """'<tr><td>c1</td><td>c2</td></tr>' per element, escaped, null cells empty."""
    return F.array_join(
        F.transform(
            cells,
            lambda r: F.concat(
                F.lit("<tr><td>"),
                F.coalesce(html_escape(r["c1"]), F.lit("")),
                F.lit("</td><td>"),
                F.coalesce(html_escape(r["c2"]), F.lit("")),
                F.lit("</td></tr>"),
            ),
        ),
        "",
    )


def run_sections(runs: DataFrame, cells: list[DataFrame]) -> DataFrame:
    """Per run the array ``sections``, in the digest's order: ``section``, ``row_count`` and ``content``.

    ``cells`` are tables of cells, each with all rows of its sections.  They are already
    together by user and need no further shuffle, which a union of them would.

    An empty section has its fixed message as content, the time section an empty table.
    """
    gathered = runs.select(*RUN).repartition("user_id")
    for i, some in enumerate(cells):
        rows = F.array_sort(F.collect_list("cell")).alias(f"cells{i}")
        gathered = gathered.join(some.groupBy(*RUN).agg(rows), RUN, "left")
    found = F.concat(*[F.coalesce(f"cells{i}", F.array()) for i in range(len(cells))])

    def rendered(section: str, message: str | None) -> F.Column:
        own = F.filter("found", lambda r: r["section"] == section)
        table = F.concat(F.lit(TABLE_OPEN), html_rows(own), F.lit(TABLE_CLOSE))
        content = table if message is None else F.when(F.size(own) == 0, message).otherwise(table)
        return F.struct(F.lit(section).alias("section"), F.size(own).alias("row_count"), content.alias("content"))

    agenda, journal = (F.array(*[rendered(*s) for s in some.items()]) for some in (AGENDA_SECTIONS, JOURNAL_SECTIONS))
    return gathered.select(*RUN, found.alias("found")).select(*RUN, F.when(F.col("kind") == "agenda", agenda).otherwise(journal).alias("sections"))


def section_html_tables(sections: DataFrame) -> DataFrame:
    """One HTML table per run and non-empty section; every journal run has a time table."""
    rows = sections.select(*RUN, F.inline("sections")).filter("row_count > 0 or section = 'time'")
    return rows.select(*RUN, "section", "row_count", F.col("content").alias("html"))


def empty_section_placeholders(sections: DataFrame) -> DataFrame:
    """Every section of every run: its table, or the fixed message when empty, with its ``row_count``."""
    rows = sections.select(*RUN, F.inline("sections"))
    return rows.select(*RUN, "section", (F.col("row_count") == 0).alias("is_empty"), "content", "row_count")
