"""Approximate aggregates against exact answers on made-up rows."""

import datetime as dt
import math
import random

from dayloom.operators import activity, reports


def test_quantiles_are_nearest_rank(spark):
    rnd = random.Random(11)
    rows = []
    for user in range(40):
        for day in range(10):
            for act in ("Slack", "slack", None):
                if rnd.random() < 0.7:
                    rows.append((user, dt.date(2026, 10, 1) + dt.timedelta(days=day), act, rnd.choice([None, rnd.randrange(0, 5000)])))
    df = spark.createDataFrame(rows, "user_id long, report_date date, activity string, seconds long")
    got = {r["activity"]: (r["user_days"], r["p50"], r["p95"]) for r in activity.approx_activity_quantiles(df).collect()}
    for act in ("Slack", "slack"):
        per_day = {}
        for u, d, a, s in rows:
            if a == act:
                per_day[(u, d)] = per_day.get((u, d), 0) + (s or 0)
        vals = sorted(per_day.values())
        n = len(vals)
        exact = (vals[math.ceil(0.5 * n) - 1], vals[math.ceil(0.95 * n) - 1])
        assert got[act][0] == n
        for g, e in zip(got[act][1:], exact):
            assert abs(g - e) <= 0.05 * max(abs(e), 1)
    assert None not in got


def test_top_titles_and_active_users(spark):
    titles = ["Standup"] * 50 + ["standup "] * 30 + ["Lunch"] * 15 + ["Rare"] * 1 + [None] * 5 + ["  "] * 3 + [f"t{i}" for i in range(4)]
    rows = [
        (i % 7, "c", f"e{i}", s, (None, f"2026-10-{20 + i % 3}T10:00:00Z", None), (None, None, None), "UTC")
        for i, s in enumerate(titles)
    ]
    cur = spark.createDataFrame(
        rows,
        "user_id long, calendar_id string, event_id string, summary string, "
        "start struct<date:string,dateTime:string,timeZone:string>, end struct<date:string,dateTime:string,timeZone:string>, cal_zone string",
    )
    top = {r["title"]: (r["approx_count"], r["share"]) for r in reports.approx_top_event_titles(cur).collect()}
    titled = 50 + 30 + 15 + 1 + 4
    assert set(top) == {"standup", "lunch", "rare", "t0", "t1", "t2", "t3"}
    assert top["standup"] == (80.0, 80 / titled)
    users = {r["event_date"]: r["approx_users"] for r in reports.approx_active_users_per_day(cur).collect()}
    exact = {}
    for i, _ in enumerate(titles):
        exact.setdefault(dt.date(2026, 10, 20 + i % 3), set()).add(i % 7)
    assert {d: len(u) for d, u in exact.items()} == {d: int(v) for d, v in users.items()}
