"""Recurring series against a brute-force expansion with Python's zoneinfo.

The series and runs are made up for the test.
"""

import datetime as dt
from zoneinfo import ZoneInfo

from dayloom.operators import recurrence

UTC = dt.timezone.utc


def master(eid, start, end, rule, zone="America/New_York", tz_field=None):
    return (1, "cal", eid, "Series", rule, start, end, tz_field, zone)


MASTERS = [
    master("daily", (None, "2026-10-28T09:30:00-04:00"), (None, "2026-10-28T10:00:00-04:00"), ["RRULE:FREQ=DAILY"]),
    master("weekly2", (None, "2026-10-05T18:00:00Z"), (None, "2026-10-05T19:30:00Z"), ["RRULE:FREQ=WEEKLY;INTERVAL=2;COUNT=6"]),
    master("until", (None, "2026-10-30T08:00:00-04:00"), (None, "2026-10-30T09:00:00-04:00"), ["RRULE:FREQ=DAILY;INTERVAL=3;UNTIL=20261102T130000Z"]),
    master("allday", ("2026-10-31", None), ("2026-11-01", None), ["RRULE:FREQ=DAILY;COUNT=10"], zone="Europe/Berlin"),
    master("tzfield", (None, "2026-10-20T23:30:00Z"), (None, "2026-10-21T00:30:00Z"), ["EXDATE:20261101", "RRULE:FREQ=WEEKLY"], tz_field="Europe/Berlin"),
    master("monthly", (None, "2026-10-01T10:00:00Z"), (None, "2026-10-01T11:00:00Z"), ["RRULE:FREQ=MONTHLY"]),
    master("bad", (None, "TBD"), (None, "TBD"), ["RRULE:FREQ=DAILY"]),
]

RUNS = [
    (1, "agenda", dt.datetime(2026, 11, 1, 9, 30), "America/New_York", dt.date(2026, 11, 1)),
    (1, "journal", dt.datetime(2026, 10, 26, 0, 0), "America/New_York", dt.date(2026, 10, 25)),
    (1, "agenda", dt.datetime(2026, 11, 14, 10, 30), "America/New_York", dt.date(2026, 11, 14)),
]


def brute_force():
    out = set()
    for (_, cal, eid, summary, rule, start, end, tz_field, cal_zone) in MASTERS:
        line = [r for r in rule if r.startswith("RRULE:")][0]
        parts = dict(p.split("=") for p in line[len("RRULE:"):].split(";"))
        if parts["FREQ"] not in ("DAILY", "WEEKLY") or start[1] == "TBD":
            continue
        step = int(parts.get("INTERVAL", 1)) * (7 if parts["FREQ"] == "WEEKLY" else 1)
        count = int(parts["COUNT"]) if "COUNT" in parts else None
        until = dt.datetime.strptime(parts["UNTIL"], "%Y%m%dT%H%M%SZ").replace(tzinfo=UTC) if "UNTIL" in parts else None
        zone = ZoneInfo(tz_field or cal_zone)
        if start[0]:
            d0 = dt.date.fromisoformat(start[0])
            first = dt.datetime.combine(d0, dt.time(), zone)
            dur = dt.datetime.combine(dt.date.fromisoformat(end[0]), dt.time(), zone) - first
        else:
            first = dt.datetime.fromisoformat(start[1].replace("Z", "+00:00"))
            dur = dt.datetime.fromisoformat(end[1].replace("Z", "+00:00")) - first
        local = first.astimezone(zone).replace(tzinfo=None)
        for k in range(0, 400):
            if count is not None and k >= count:
                break
            s = (local + dt.timedelta(days=k * step)).replace(tzinfo=zone).astimezone(UTC)
            if until is not None and s > until:
                break
            for (user, kind, as_of, rz, day) in RUNS:
                lo = dt.datetime.combine(day, dt.time(), ZoneInfo(rz)).astimezone(UTC)
                hi = dt.datetime.combine(day + dt.timedelta(days=2), dt.time(), ZoneInfo(rz)).astimezone(UTC)
                if lo <= s < hi:
                    iid = eid + "_" + s.strftime("%Y%m%dT%H%M%SZ")
                    out.add((kind, as_of, iid, s.replace(tzinfo=None), (s + dur).replace(tzinfo=None)))
    return out


def test_instances_match_brute_force(spark):
    current = spark.createDataFrame(
        [(u, c, e, s, r, (st[0], st[1], tzf), (en[0], en[1], tzf), z) for (u, c, e, s, r, st, en, tzf, z) in MASTERS],
        "user_id long, calendar_id string, event_id string, summary string, recurrence array<string>, "
        "start struct<date:string,dateTime:string,timeZone:string>, end struct<date:string,dateTime:string,timeZone:string>, cal_zone string",
    )
    runs = spark.createDataFrame(RUNS, "user_id long, kind string, as_of timestamp, zone string, local_date date")
    from dayloom.functions.times import local_midnight
    from pyspark.sql import functions as F

    runs = runs.select(
        "user_id", "kind", "as_of",
        local_midnight("local_date", "zone").alias("d0"),
        local_midnight(F.date_add("local_date", 2), "zone").alias("d2"),
    )
    got = {
        (r["kind"], r["as_of"], r["instance_id"], r["start_ts"], r["end_ts"])
        for r in recurrence.recurring_instances(recurrence.series_masters(current), runs).collect()
    }
    want = brute_force()
    assert want, "the made-up series should produce instances"
    assert got == want
