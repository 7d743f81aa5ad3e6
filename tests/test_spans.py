"""Rows spread over weeks meet the same runs as a plain comparison of instants."""

import datetime as dt
import random

from pyspark.sql import functions as F

from dayloom.operators.spans import spread_over_weeks, with_week


def test_equal_to_comparing_all_pairs(spark):
    rng, start = random.Random(2), dt.datetime(2026, 1, 1)
    day = lambda: start + dt.timedelta(hours=rng.randrange(24 * 90))
    runs = [(1, start + dt.timedelta(hours=h)) for h in rng.sample(range(24 * 90), 60)]
    spans = [(i, rng.choice([None, day()]), rng.choice([None, day(), day()])) for i in range(80)]
    expected = {(i, t) for i, a, b in spans for _, t in runs if (a is None or a <= t) and (b is None or t <= b)}
    runs = spark.createDataFrame(runs, "user_id long, as_of timestamp")
    rows = spark.createDataFrame(spans, "id long, a timestamp, b timestamp")
    met = with_week(runs).join(spread_over_weeks(rows, runs, F.col("a"), F.col("b")), "_week")
    met = met.filter("coalesce(a <= as_of, true) and coalesce(as_of <= b, true)").select("id", "as_of").collect()
    assert sorted(map(tuple, set(met))) == sorted(expected) and len(met) == len({tuple(r) for r in met})
    assert spread_over_weeks(rows, runs.limit(0), F.col("a"), F.col("b")).count() == 0
