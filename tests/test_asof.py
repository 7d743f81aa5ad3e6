"""As-of lookup against a brute-force scan (on made-up rows), and salted joins against unsalted ones."""

import datetime as dt
import random

from dayloom.context import Context
from dayloom.operators import calendars
from dayloom.operators.asof import latest_at_or_before


def test_latest_at_or_before_matches_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2026, 10, 1)
    facts = sorted({(k, base + dt.timedelta(minutes=rnd.randrange(0, 500))) for k in range(4) for _ in range(15)})
    facts = [(k, t, f"p{i}") for i, (k, t) in enumerate(facts)]
    probes = [(k, base + dt.timedelta(minutes=rnd.randrange(-20, 520)), i) for i, k in enumerate([0, 1, 2, 3, 4] * 8)]
    probes += [(f[0], f[1], 1000 + i) for i, f in enumerate(facts[:5])]  # probes exactly at a fact time
    fdf = spark.createDataFrame(facts, "k int, fetched_at timestamp, payload string")
    pdf = spark.createDataFrame(probes, "k int, as_of timestamp, probe_id int")
    got = {
        r["probe_id"]: (r["fetched_at"], r["payload"])
        for r in latest_at_or_before(pdf, fdf, ["k"], "as_of", "fetched_at", ["fetched_at", "payload"]).collect()
    }
    for k, t, pid in probes:
        earlier = [f for f in facts if f[0] == k and f[1] <= t]
        want = (max(earlier)[1], max(earlier)[2]) if earlier else (None, None)
        assert got[pid] == want


def test_salting_hot_calendars_changes_nothing(spark, small):
    ctx = Context(spark, small)
    plain = calendars.upcoming_events(ctx.runs, ctx.calendar_resolution, ctx.landed.calendar_items)
    # Every calendar with more than 5 landed rows is treated as hot and spread.
    salted = calendars.upcoming_events(ctx.runs, ctx.calendar_resolution, ctx.landed.calendar_items, rows_per_task=5)
    assert plain.count() > 0
    assert plain.exceptAll(salted).count() == 0 and salted.exceptAll(plain).count() == 0
