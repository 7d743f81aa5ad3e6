"""Forecast pulls: raw JSON responses parsed into typed daily rows.

A pull is good when ``ok`` is true and its payload is a JSON object whose
``daily.data`` is an array.  The payload schema is declared; parsing is
``from_json`` on the executors, so a malformed body becomes nulls rather than
a failed task.  Pulls that are not good go to a quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.functions.times import epoch_to_instant

DAY = T.StructType(
    [
        T.StructField("time", T.LongType()),
        T.StructField("summary", T.StringType()),
        T.StructField("icon", T.StringType()),
        T.StructField("sunriseTime", T.LongType()),
        T.StructField("sunsetTime", T.LongType()),
        T.StructField("moonPhase", T.DoubleType()),
        T.StructField("temperatureHigh", T.DoubleType()),
        T.StructField("temperatureHighTime", T.LongType()),
        T.StructField("temperatureLow", T.DoubleType()),
        T.StructField("temperatureLowTime", T.LongType()),
        T.StructField("precipProbability", T.DoubleType()),
        T.StructField("precipType", T.StringType()),
        T.StructField("precipIntensityMaxTime", T.LongType()),
    ]
)
ALERT = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("expires", T.LongType()),
    ]
)
PAYLOAD = T.StructType(
    [
        T.StructField("timezone", T.StringType()),
        T.StructField("offset", T.DoubleType()),
        T.StructField(
            "daily",
            T.StructType(
                [
                    T.StructField("summary", T.StringType()),
                    T.StructField("icon", T.StringType()),
                    T.StructField("data", T.ArrayType(DAY)),
                ]
            ),
        ),
        T.StructField("alerts", T.ArrayType(ALERT)),
    ]
)

PULL_KEY = ["location_id", "fetched_at"]


def classify_pulls(pulls: DataFrame) -> DataFrame:
    """Distinct pulls with the parsed payload ``p`` and ``status`` good/failed/malformed."""
    rows = pulls.select("location_id", "fetched_at", "ok", "payload").repartition(*PULL_KEY).dropDuplicates()
    parsed = F.from_json("payload", PAYLOAD)
    is_object = F.ltrim(F.col("payload")).startswith("{")
    rows = rows.withColumn("p", F.when(F.col("ok") & is_object, parsed))
    status = (
        F.when(~F.col("ok"), "failed")
        .when(F.col("p.daily.data").isNull(), "malformed")
        .otherwise("good")
    )
    return rows.withColumn("status", status)


def good_pulls(pulls: DataFrame) -> DataFrame:
    """Good pulls, one per (location_id, fetched_at), with the parsed payload ``p``."""
    good = classify_pulls(pulls).filter(F.col("status") == "good")
    # Distinct good bodies landed at the same instant: keep one deterministically.
    return good.groupBy(*PULL_KEY).agg(F.min_by("p", "payload").alias("p"))


def checked_days(pulls: DataFrame) -> DataFrame:
    """Typed days of the good pulls together with the pulls that are not good.

    The latter have a ``reason`` ('failed' or 'malformed'), their ``ok`` and
    ``payload``, and no day; the days have none of these.
    """
    bad = F.col("status") != "good"
    own = {c: F.when(bad, F.col(c)).alias(c) for c in ("status", "ok", "payload")}
    rows = classify_pulls(pulls).groupBy(*PULL_KEY, own["status"].alias("reason"), own["ok"], own["payload"])
    rows = rows.agg(F.min_by("p", "payload").alias("p"))  # as in good_pulls
    return forecast_days(rows, carry=("reason", "ok", "payload")).filter("reason is not null or day_index is not null")


def forecast_days(good: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per good pull and element of ``daily.data``.

    With ``carry``, these columns are kept, and pulls without a day as well.
    """
    each_day = F.posexplode_outer if carry else F.posexplode
    alerts = F.when(
        F.col("p.alerts").isNotNull(),
        F.transform(
            F.filter("p.alerts", lambda a: a["description"].isNotNull()), lambda a: a["description"]
        ),
    )
    days = good.select(
        *PULL_KEY,
        *carry,
        F.col("p.daily.summary").alias("week_summary"),
        alerts.alias("alerts"),
        each_day("p.daily.data").alias("day_index", "d"),
    )
    return days.select(
        *PULL_KEY,
        F.col("day_index").cast("int").alias("day_index"),
        epoch_to_instant("d.time").alias("time"),
        F.col("d.summary").alias("summary"),
        F.col("d.icon").alias("icon"),
        "week_summary",
        epoch_to_instant("d.sunriseTime").alias("sunrise"),
        epoch_to_instant("d.sunsetTime").alias("sunset"),
        F.col("d.temperatureHigh").alias("temperature_high"),
        epoch_to_instant("d.temperatureHighTime").alias("high_time"),
        F.col("d.temperatureLow").alias("temperature_low"),
        epoch_to_instant("d.temperatureLowTime").alias("low_time"),
        F.col("d.moonPhase").alias("moon_phase"),
        F.col("d.precipProbability").alias("precip_probability"),
        F.col("d.precipType").alias("precip_type"),
        epoch_to_instant("d.precipIntensityMaxTime").alias("precip_max_time"),
        "alerts",
        *carry,
    )
