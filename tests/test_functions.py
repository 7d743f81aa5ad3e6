"""Column expressions on hand-built rows, including odd ones (all made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from dayloom.functions import glyphs, text, times
from dayloom.sources.completed import parse_completed_date


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_iso_instants(spark):
    cases = {
        "2026-11-04T21:30:00-08:00": dt.datetime(2026, 11, 5, 5, 30),
        "2026-11-04T21:30:00Z": dt.datetime(2026, 11, 4, 21, 30),
        "2026-11-20T16:45:00.000Z": dt.datetime(2026, 11, 20, 16, 45),
        "2026-11-04T21:30:00": dt.datetime(2026, 11, 4, 21, 30),
        "2026-11-04T21:30:00+05:30": dt.datetime(2026, 11, 4, 16, 0),
        "TBD": None,
        "": None,
        "2026-13-45T25:61:00": None,
        "tomorrow 9am": None,
        "2026-11-04": None,
    }
    for text_value, want in cases.items():
        assert one(spark, times.parse_iso_instant("v"), text_value) == want, text_value


def test_all_day_start_uses_calendar_zone(spark):
    df = spark.createDataFrame(
        [(("2026-10-20", None, None), "America/Los_Angeles"), (("2026-10-20", None, None), "Pacific/Honolulu")],
        "w struct<date:string,dateTime:string,timeZone:string>, z string",
    )
    got = [r["s"] for r in df.select(times.when_instant("w", "z").alias("s")).collect()]
    assert got == [dt.datetime(2026, 10, 20, 7, 0), dt.datetime(2026, 10, 20, 10, 0)]


def test_journal_all_day_is_eight_utc(spark):
    df = spark.createDataFrame(
        [(("2026-01-15", None, None),), (("2026-07-15", None, None),), ((None, "2026-07-15T10:00:00Z", None),)],
        "w struct<date:string,dateTime:string,timeZone:string>",
    )
    got = [r["s"] for r in df.select(times.when_instant_fixed("w").alias("s")).collect()]
    assert got == [dt.datetime(2026, 1, 15, 8), dt.datetime(2026, 7, 15, 8), dt.datetime(2026, 7, 15, 10)]


def test_clock_labels_follow_clock_changes(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 11, 1, 9, 30),), (dt.datetime(2026, 10, 31, 9, 30),), (dt.datetime(2026, 11, 1, 8, 0),), (None,)],
        "t timestamp",
    )
    got = [r["l"] for r in df.select(times.clock_12h("t", F.lit("America/Los_Angeles")).alias("l")).collect()]
    assert got == ["01:30 AM", "02:30 AM", "01:00 AM", None]


def test_local_midnights_make_short_and_long_days(spark):
    df = spark.createDataFrame([(dt.date(2026, 11, 1), "America/New_York"), (dt.date(2026, 10, 25), "Europe/Berlin"), (dt.date(2026, 11, 1), "US/Pacific")], "d date, z string")
    rows = df.select(
        times.local_midnight("d", "z").alias("a"), times.local_midnight(F.date_add("d", 1), "z").alias("b")
    ).collect()
    hours = [(r["b"] - r["a"]).total_seconds() / 3600 for r in rows]
    assert hours == [25.0, 25.0, 25.0]


def test_moon_eighths_round_half_to_even(spark):
    df = spark.createDataFrame([(0.0625,), (0.1875,), (0.9375,), (0.5,), (None,), (1.3,)], "p double")
    rows = df.select(glyphs.moon_eighth("p").alias("e"), glyphs.moon_glyph("p").alias("g")).collect()
    assert [r["e"] for r in rows] == [0, 2, 8, 4, None, None]
    assert [r["g"] for r in rows] == ["🌑", "🌓", "🌑", "🌕", None, None]


def test_minutes_round_half_to_even(spark):
    df = spark.createDataFrame([(6,), (7,), (9,), (15,), (21,), (90,), (3600,), (None,)], "s long")
    got = [r["m"] for r in df.select(text.minutes_from_seconds("s").alias("m")).collect()]
    assert got == [0.1, 0.1, 0.2, 0.2, 0.4, 1.5, 60.0, None]


def test_truncating_texts(spark):
    df = spark.createDataFrame([(0.29, "rain", 84.9, -2.7), (0.0, "snow", -0.4, None), (0.57, None, None, 1.0)], "p double, k string, h double, l double")
    rows = df.select(
        text.precip_text("p", "k").alias("p"), text.high_text("h").alias("h"), text.low_text("l").alias("l")
    ).collect()
    assert [r["p"] for r in rows] == ["28% chance of rain.", "0% chance of snow.", None]
    assert [r["h"] for r in rows] == ["🌡️⬆️ of 84°F.", "🌡️⬆️ of 0°F.", None]
    assert [r["l"] for r in rows] == ["🌡️⬇️ of -2°F.", None, "🌡️⬇️ of 1°F."]


def test_html_escape_and_icons(spark):
    assert one(spark, text.html_escape("v"), "<b>&") == "&lt;b&gt;&amp;"
    assert one(spark, text.html_escape("v"), None) is None
    assert one(spark, glyphs.icon_glyph("v"), "partly-cloudy-night") == "⛅"
    assert one(spark, glyphs.icon_glyph("v"), "Rain") is None
    assert one(spark, glyphs.icon_glyph("v"), "hail") is None


def test_completed_dates(spark):
    assert one(spark, parse_completed_date("v"), "Mon 09 Nov 2026 15:57:21 +0000") == dt.datetime(2026, 11, 9, 15, 57, 21)
    assert one(spark, parse_completed_date("v"), "Mon 09 Nov 2026 15:57:21 +0130") == dt.datetime(2026, 11, 9, 14, 27, 21)
    assert one(spark, parse_completed_date("v"), "09 Nov 2026 15:57:21 +0000") is None
    assert one(spark, parse_completed_date("v"), "garbage") is None
