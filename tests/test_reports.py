"""Interval merging and project outlines against brute-force versions on made-up rows."""

import datetime as dt
import json
import random

from dayloom.operators import reports
from dayloom.sources.snapshots import good_snapshots
from dayloom.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 10, 20, 8, 0)


def event(user, eid, start_min, end_min, status="confirmed", all_day=False):
    def iso(m):
        return (T0 + dt.timedelta(minutes=m)).strftime("%Y-%m-%dT%H:%M:%SZ")

    start = ("2026-10-20", None, None) if all_day else (None, iso(start_min), None)
    end = ("2026-10-21", None, None) if all_day else (None, iso(end_min), None)
    return (user, "c", eid, status, start, end, "UTC")


def merge_brute_force(intervals):
    out = []
    for s, e in sorted(intervals):
        if out and s <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], e), out[-1][2] + 1)
        else:
            out.append((s, e, 1))
    return out


def test_busy_blocks_match_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for user in (1, 2):
        for i in range(60):
            s = rnd.randrange(0, 3000)
            rows.append(event(user, f"e{i}", s, s + rnd.choice([5, 30, 60, 240, 900])))
    rows += [
        event(1, "touch-a", 4000, 4030), event(1, "touch-b", 4030, 4060),  # touching intervals merge
        event(1, "same-a", 5000, 5010), event(1, "same-b", 5000, 5010),  # identical intervals
        event(1, "long", 6000, 9000), event(1, "inside", 7000, 7010),  # nested, across hour buckets
        event(1, "zero", 9500, 9500), event(1, "back", 9600, 9590),  # empty and reversed: not timed events
        event(1, "tent", 9700, 9800, status="tentative"), event(1, "day", 0, 0, all_day=True),
        event(3, "not-member", 0, 60),
    ]
    cur = spark.createDataFrame(
        rows,
        "user_id long, calendar_id string, event_id string, status string, "
        "start struct<date:string,dateTime:string,timeZone:string>, "
        "end struct<date:string,dateTime:string,timeZone:string>, cal_zone string",
    )
    members = spark.createDataFrame([(1, "America/New_York"), (2, "UTC")], "user_id long, zone string")
    got = sorted((r["user_id"], r["block_start"], r["block_end"], r["events"]) for r in reports.busy_blocks_per_day(cur, members).collect())
    want = []
    for user in (1, 2):
        iv = []
        for (u, _, _, status, s, e, _) in rows:
            if u != user or status != "confirmed" or s[0] is not None:
                continue
            a = dt.datetime.strptime(s[1], "%Y-%m-%dT%H:%M:%SZ")
            b = dt.datetime.strptime(e[1], "%Y-%m-%dT%H:%M:%SZ")
            if b > a:
                iv.append((a, b))
        want += [(user, s, e, n) for s, e, n in merge_brute_force(iv)]
    assert got == sorted(want)


def outline_brute_force(projects):
    order = sorted(projects, key=lambda p: (p["order"], p["id"]))
    out = {}
    for i, p in enumerate(order):
        chain, indent = [], p["indent"]
        for q in reversed(order[:i]):
            if q["indent"] < indent:
                chain.append(q)
                indent = q["indent"]
        chain.reverse()
        names = [c["name"] or "" for c in chain] + [p["name"] or ""]
        out[p["id"]] = (chain[-1]["id"] if chain else None, chain[0]["id"] if chain else p["id"], len(chain), " / ".join(names))
    return out


def test_project_paths_match_brute_force(spark):
    projects = [
        {"id": 1, "name": "Work", "order": 1, "indent": 1},
        {"id": 2, "name": "Team <Ops>", "order": 2, "indent": 2},
        {"id": 3, "name": "Hiring", "order": 3, "indent": 3},
        {"id": 4, "name": None, "order": 4, "indent": 2},
        {"id": 5, "name": "Home", "order": 5, "indent": 1},
        {"id": 6, "name": "Garden", "order": 5, "indent": 3},
        {"id": 7, "name": "Deep", "order": 9, "indent": 2},
    ]
    older = [{"id": 1, "name": "Old", "order": 1, "indent": 1}]
    snaps = spark.createDataFrame(
        [
            (1, "projects", dt.datetime(2026, 10, 1), True, json.dumps(older)),
            (1, "projects", dt.datetime(2026, 10, 2), True, json.dumps(projects)),
            (1, "projects", dt.datetime(2026, 10, 3), False, None),
            (1, "projects", dt.datetime(2026, 10, 4), True, json.dumps(projects)[:-5]),  # truncated body
        ],
        SCHEMAS["service_snapshots"],
    )
    got = {r["project_id"]: (r["parent_id"], r["root_id"], r["depth"], r["path"]) for r in reports.project_paths(good_snapshots(snaps)).collect()}
    assert got == outline_brute_force(projects)
