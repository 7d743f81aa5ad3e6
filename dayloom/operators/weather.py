"""Weather: each run's place and forecast, moments, alerts and report texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayloom.functions import glyphs, text
from dayloom.functions.times import clock_24h, iso_utc_text
from dayloom.operators.asof import latest_at_or_before

RUN_KEY = ["user_id", "kind", "as_of"]
DAY_KEY = ["location_id", "fetched_at", "day_index"]
FIRST_DAY_FIELDS = [
    "day_time",
    "summary",
    "icon",
    "week_summary",
    "sunrise",
    "sunset",
    "temperature_high",
    "high_time",
    "temperature_low",
    "low_time",
    "moon_phase",
    "precip_probability",
    "precip_type",
    "precip_max_time",
]
NO_ALERTS = "No Alerts"


def run_locations(runs: DataFrame, places: DataFrame, good_pulls: DataFrame) -> DataFrame:
    """Each run's place (exact name match) and its latest good forecast pull.

    The as-of lookup runs on distinct (location, instant) pairs: many users
    share one forecast cell and most runs share a few instants, so the lookup
    stays small however many users a cell serves.
    """
    p = places.select(
        "user_id",
        "place_name",
        "location_id",
        "latitude",
        "longitude",
        F.col("zone").alias("place_zone"),
    ).dropDuplicates(["user_id", "place_name"])
    located = runs.select(*RUN_KEY, "place_name").join(p, ["user_id", "place_name"], "left")
    probes = located.filter(F.col("location_id").isNotNull()).select("location_id", "as_of").distinct()
    found = latest_at_or_before(
        probes,
        good_pulls.select("location_id", "fetched_at"),
        by=["location_id"],
        probe_time="as_of",
        fact_time="fetched_at",
        carry=["fetched_at"],
    ).withColumnRenamed("fetched_at", "forecast_fetched_at")
    return located.join(found, ["location_id", "as_of"], "left").select(
        *RUN_KEY,
        "place_name",
        "location_id",
        "latitude",
        "longitude",
        "place_zone",
        "forecast_fetched_at",
    )


def first_days(days: DataFrame) -> DataFrame:
    """The first element of each good pull's ``daily.data``."""
    return days.filter(F.col("day_index") == 0).withColumnRenamed("time", "day_time")


def forecast_first_day(locations: DataFrame, days: DataFrame) -> DataFrame:
    """Per run with a forecast, the first daily record of its chosen pull (with alerts)."""
    chosen = locations.filter(F.col("forecast_fetched_at").isNotNull()).select(
        *RUN_KEY, "location_id", F.col("forecast_fetched_at").alias("fetched_at")
    )
    d = first_days(days).drop("day_index")
    return chosen.join(d, ["location_id", "fetched_at"], "inner").select(
        *RUN_KEY,
        "location_id",
        F.col("fetched_at").alias("forecast_fetched_at"),
        *FIRST_DAY_FIELDS,
        "alerts",
    )


# Weather moments in tie order, each with the column holding its time.
MOMENTS = [
    ("Sunset", "sunset"),
    ("Sunrise", "sunrise"),
    ("TempLow", "low_time"),
    ("TempHigh", "high_time"),
    ("Precip", "precip_max_time"),
]


def weather_moments(first_day: DataFrame) -> DataFrame:
    """Unpivot each agenda run's forecast day into timed moments, numbered by time."""
    precip = F.when(
        F.col("precip_probability").isNotNull()
        & F.col("precip_type").isNotNull()
        & F.col("precip_max_time").isNotNull(),
        text.precip_text("precip_probability", "precip_type"),
    )
    texts = {
        "Sunset": F.lit(glyphs.SUNSET_GLYPH),
        "Sunrise": F.lit(glyphs.SUNRISE_GLYPH),
        "TempLow": text.low_text("temperature_low"),
        "TempHigh": text.high_text("temperature_high"),
        "Precip": precip,
    }
    items = F.array(
        *[
            F.struct(
                F.lit(name).alias("moment"),
                F.lit(pos).alias("pos"),
                F.col(col).alias("start_ts"),
                texts[name].alias("text"),
            )
            for pos, (name, col) in enumerate(MOMENTS)
        ]
    )
    m = first_day.filter(F.col("kind") == "agenda").select(
        "user_id", "as_of", F.explode(items).alias("m")
    )
    m = m.select("user_id", "as_of", "m.*").filter(
        F.col("start_ts").isNotNull() & F.col("text").isNotNull()
    )
    w = Window.partitionBy("user_id", "as_of").orderBy("start_ts", "pos")
    return m.select(
        "user_id",
        "as_of",
        "moment",
        F.row_number().over(w).cast("int").alias("seq"),
        "start_ts",
        "text",
    )


def alerts_columns(alerts) -> dict[str, F.Column]:
    """List-item HTML, plain lines and count for an alerts array (null = key absent)."""
    a = F.col(alerts) if isinstance(alerts, str) else alerts
    html = F.array_join(
        F.transform(a, lambda d: F.concat(F.lit("<li>"), text.html_escape(d), F.lit("\n</li>"))), ""
    )
    plain = F.array_join(F.transform(a, lambda d: F.concat(d, F.lit("\n"))), "")
    return {
        "alert_count": F.coalesce(F.size(a), F.lit(0)).cast("int"),
        "alerts_html": F.when(a.isNull(), F.lit(f"<li>{NO_ALERTS}\n</li>")).otherwise(html),
        "alerts_text": F.when(a.isNull(), F.lit(f"{NO_ALERTS}\n")).otherwise(plain),
    }


def weather_alerts(first_day: DataFrame) -> DataFrame:
    """Each run's alerts as list items and plain lines, or the no-alerts message."""
    cols = alerts_columns("alerts")
    return first_day.select(*RUN_KEY, *[c.alias(n) for n, c in cols.items()])


def report_columns() -> dict[str, F.Column]:
    """Glyph and list items of a forecast day in the zone ``zone``: week summary, today's summary, alerts."""
    g = F.coalesce(glyphs.icon_glyph("icon"), F.lit(""))
    weekday = F.date_format(F.from_utc_timestamp("day_time", F.col("zone")), "EEEE")
    html = F.concat(
        F.lit("<li>Next 7 days: "),
        F.coalesce(text.html_escape("week_summary"), F.lit("")),
        F.lit("\n</li><li>Today("),
        F.coalesce(weekday, F.lit("")),
        F.lit("), "),
        F.coalesce(text.html_escape("summary"), F.lit("")),
        F.lit(" "),
        g,
        F.lit("\n</li>"),
        alerts_columns("alerts")["alerts_html"],
    )
    return {"icon_glyph": g, "html": html}


def weather_report_html(first_day: DataFrame, runs: DataFrame) -> DataFrame:
    """The agenda's weather list items, with the day's glyph."""
    fd = first_day.filter(F.col("kind") == "agenda").join(runs.select(*RUN_KEY, "zone"), RUN_KEY, "inner")
    return fd.select("user_id", "as_of", *[c.alias(n) for n, c in report_columns().items()])


def weather_report_text(first_day: DataFrame, runs: DataFrame) -> DataFrame:
    """Plain-text report: week summary, today's high and low with local times, alerts."""
    fd = first_day.join(runs.select(*RUN_KEY, "zone"), RUN_KEY, "inner")
    day = F.date_format(F.from_utc_timestamp("day_time", F.col("zone")), "EEE")
    t = F.concat(
        F.col("week_summary"),
        F.lit("\nToday("),
        day,
        F.lit("), "),
        F.col("summary"),
        F.lit(" High of "),
        text.truncated_int_text("temperature_high"),
        F.lit(" at "),
        clock_24h("high_time", "zone"),
        F.lit(", low of "),
        text.truncated_int_text("temperature_low"),
        F.lit(" at "),
        clock_24h("low_time", "zone"),
        F.lit(".\n"),
        alerts_columns("alerts")["alerts_text"],
    )
    return fd.select(*RUN_KEY, t.alias("text"))


def weather_icon_glyphs(days: DataFrame) -> DataFrame:
    return days.select(*DAY_KEY, "icon", glyphs.icon_glyph("icon").alias("glyph"))


def moon_glyphs(days: DataFrame) -> DataFrame:
    return days.select(
        *DAY_KEY,
        "moon_phase",
        glyphs.moon_eighth("moon_phase").alias("eighth"),
        glyphs.moon_glyph("moon_phase").alias("glyph"),
    )


def precip_texts(days: DataFrame) -> DataFrame:
    return days.select(
        *DAY_KEY, text.precip_text("precip_probability", "precip_type").alias("text")
    )


def temperature_texts(days: DataFrame) -> DataFrame:
    return days.select(
        *DAY_KEY,
        text.high_text("temperature_high").alias("high_text"),
        text.low_text("temperature_low").alias("low_text"),
    )


def epoch_iso_texts(days: DataFrame) -> DataFrame:
    cols = {
        "time": "time_iso",
        "sunrise": "sunrise_iso",
        "sunset": "sunset_iso",
        "high_time": "high_time_iso",
        "low_time": "low_time_iso",
        "precip_max_time": "precip_max_iso",
    }
    return days.select(*DAY_KEY, *[iso_utc_text(c).alias(n) for c, n in cols.items()])


def forecast_fetch_health(pulls: DataFrame, classified: DataFrame) -> DataFrame:
    """Per cell and UTC fetch date: pulls landed, good, failed, malformed, repeated."""
    raw = pulls.groupBy("location_id", F.to_date("fetched_at").alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("raw_rows")
    )
    c = classified.groupBy("location_id", F.to_date("fetched_at").alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("pulls"),
        F.count(F.when(F.col("status") == "good", 1)).alias("good"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
        F.count(F.when(F.col("status") == "malformed", 1)).alias("malformed"),
    )
    return c.join(raw, ["location_id", "fetch_date"], "inner").select(
        "location_id",
        "fetch_date",
        "pulls",
        "good",
        "failed",
        "malformed",
        (F.col("raw_rows") - F.col("pulls")).alias("repeated"),
    )
