"""Event changes between runs against a plain comparison of both states, over versions made up for the test."""

import datetime as dt
import random

from dayloom.operators.calendars import event_start_instants
from dayloom.operators.changes import calendar_event_changes
from dayloom.operators.versions import current_events
from dayloom.sources.tables import SCHEMAS

START = dt.datetime(2026, 11, 2)


def made_up_versions():
    rng = random.Random(6)
    hour = lambda h: START + dt.timedelta(hours=h)
    starts = [(None, "2026-11-20T09:00:00Z", None), (None, "2026-11-20T10:00:00+01:00", None), (None, "TBD", None), ("2026-11-20", None, None)]
    rows = []
    for _ in range(150):
        seen = rng.randrange(24 * 12)
        rows.append((
            1, rng.choice(["c", "d", "unwanted"]), f"e{rng.randrange(14)}", hour(seen), hour(seen - rng.choice([0, 0, 30])), rng.choice(["confirmed", "tentative", "cancelled"]),
            rng.choice(["a", "b", None]), None, None, rng.choice(starts), (None, "2026-11-20T11:00:00Z", None), None, "UTC",
        ))
    return rows + rows[:20]


def test_equal_to_comparing_both_states(spark):
    items = spark.createDataFrame(made_up_versions(), SCHEMAS["calendar_items"])
    runs = {"agenda": [0, 24, 48, 49, 200, 300], "journal": [14, 38, 150]}
    runs = {kind: [START + dt.timedelta(hours=h) for h in hours] for kind, hours in runs.items()}

    def state(at):
        now = current_events(items, at).where("calendar_id <> 'unwanted'")
        times = event_start_instants(now).join(now.select("calendar_id", "event_id", "summary"), ["calendar_id", "event_id"])
        return {(r.calendar_id, r.event_id): (r.start_ts, r.end_ts, r.summary) for r in times.collect()}

    expected = []
    for kind, instants in runs.items():
        states = [state(at) for at in instants]
        for before, at, old, new in zip(instants, instants[1:], states, states[1:]):
            for event in old.keys() | new.keys():
                a, b = old.get(event), new.get(event)
                change = "added" if a is None else "cancelled" if b is None else "moved" if a[:2] != b[:2] else None
                if change:
                    expected.append((1, kind, at, *event, before, change, *(a or (None, None))[:2], *(b or (None, None))[:2], (b or a)[2]))
    table = spark.createDataFrame([(1, kind, at) for kind, some in runs.items() for at in some], "user_id long, kind string, as_of timestamp")
    resolution = spark.createDataFrame([(1, "c"), (1, "d"), (1, "c")], "user_id long, calendar_id string")
    found = calendar_event_changes(table, resolution, items).collect()
    assert {e[6] for e in expected} == {"added", "moved", "cancelled"}
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
