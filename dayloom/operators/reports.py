"""Operational and usage reports over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayloom.functions.text import trimmed
from dayloom.functions.times import local_date
from dayloom.operators.calendars import with_instants
from dayloom.operators.versions import EVENT_KEY

# Busy-block merging works in time buckets of this many seconds, so that no
# single user (however many events they own) needs one sorted partition.
BUSY_BUCKET_SECONDS = 3600


def stale_delivery_report(items: DataFrame) -> DataFrame:
    """Per user and calendar: distinct rows, repeats, events, stale late landings."""
    raw = items.groupBy("user_id", "calendar_id").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.max("fetched_at").alias("last_fetched_at")
    )
    rows = items.select(*EVENT_KEY, "fetched_at", "updated", *[c for c in items.columns if c not in (*EVENT_KEY, "fetched_at", "updated")])
    rows = rows.repartition(*EVENT_KEY).dropDuplicates()
    # Greatest 'updated' among rows of the event landed strictly earlier.
    w = (
        Window.partitionBy(*EVENT_KEY)
        .orderBy(F.unix_micros("fetched_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    flagged = rows.withColumn("_newer_before", F.max("updated").over(w))
    per = flagged.groupBy("user_id", "calendar_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("event_id").alias("events"),
        F.count(F.when(F.col("_newer_before") > F.col("updated"), 1)).alias("stale"),
    )
    return per.join(raw, ["user_id", "calendar_id"], "inner").select(
        "user_id",
        "calendar_id",
        "rows",
        (F.col("raw_rows") - F.col("rows")).alias("repeated"),
        "events",
        "stale",
        "last_fetched_at",
    )


def snapshot_fetch_health(snapshots: DataFrame) -> DataFrame:
    """Per resource and UTC date: distinct fetches, failures, users, users left without a good one."""
    from dayloom.sources.snapshots import is_json_array

    rows = snapshots.select("user_id", "resource", "fetched_at", "ok", "payload").dropDuplicates()
    r = rows.withColumn("_good", F.coalesce(F.col("ok") & is_json_array("payload"), F.lit(False)))
    r = r.withColumn("fetch_date", F.to_date("fetched_at"))
    per_user = r.groupBy("resource", "fetch_date", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(~F.col("_good"), 1)).alias("bad"),
        F.max(F.col("_good").cast("int")).alias("any_good"),
    )
    return per_user.groupBy("resource", "fetch_date").agg(
        F.sum("n").cast("long").alias("fetches"),
        F.sum("bad").cast("long").alias("failed"),
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("any_good") == 0, 1)).alias("users_without_good"),
    )


def daily_event_counts(current: DataFrame, members: DataFrame) -> DataFrame:
    """Per user and local date: events starting, all-day ones, calendars, tentative ones."""
    e = with_instants(current).filter(F.col("start_ts").isNotNull())
    e = e.join(members.select("user_id", "zone"), "user_id", "inner")
    e = e.withColumn("local_date", local_date("start_ts", "zone")).repartition("user_id", "local_date")
    return e.groupBy("user_id", "local_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("all_day"), 1)).alias("all_day_events"),
        F.countDistinct("calendar_id").alias("calendars"),
        F.count(F.when(F.col("status") == "tentative", 1)).alias("tentative"),
    )


def timed_events(current: DataFrame, members: DataFrame) -> DataFrame:
    """Members' confirmed events with a readable start and a later end, all-day ones left out."""
    e = with_instants(current).filter(
        (F.col("status") == "confirmed") & ~F.col("all_day") & (F.col("end_ts") > F.col("start_ts"))
    )
    return e.join(members.select("user_id"), "user_id", "left_semi")


def _overlaps(points: DataFrame, by: list[str], name: str) -> DataFrame:
    """Add to each point its share in the number of events that overlap its own.

    An event overlaps those that start before its end, less those that end by its
    start; so its end counts the starts so far and its start takes off the ends so
    far.  Running counts are made within days and carried over from earlier days,
    so that one busy account spreads over many tasks.
    """
    within = Window.partitionBy(*by, "_day").orderBy("_t", "_opens").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    earlier = Window.partitionBy(*by).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = points.groupBy(*by, "_day").agg(F.sum("_opens").alias("_starts"), F.count("*").alias("_n"))
    carried = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    days = days.select(*by, "_day", carried("_starts").alias("_s"), (carried("_n") - carried("_starts")).alias("_e"))
    points = points.join(days, [*by, "_day"])
    starts = F.col("_s") + F.sum("_opens").over(within)
    ends = F.col("_e") + F.sum(1 - F.col("_opens")).over(within)
    return points.withColumn(name, F.when(F.col("_opens") == 1, -ends).otherwise(starts)).drop("_s", "_e")


def event_conflicts(current: DataFrame, members: DataFrame) -> DataFrame:
    """Double bookings: members' timed events that overlap others of theirs, with how many.

    Events that only touch do not conflict, nor do copies of one meeting (equal
    start and summary) on several calendars.  Overlaps are counted from sorted
    starts and ends, never by pairing events.
    """
    meeting = ["user_id", "start_ts", "summary"]
    row = [*EVENT_KEY, "start_ts", "end_ts", "summary"]
    e = timed_events(current, members).select(*row).repartition(*meeting)
    copies = lambda *more: F.count("*").over(Window.partitionBy(*meeting, *more))
    e = e.withColumns({"_copies": copies(), "_here": copies("calendar_id")})
    point = lambda t, opens: F.struct(F.col(t).alias("_t"), F.lit(opens).alias("_opens"))
    points = e.select("*", F.inline(F.array(point("start_ts", 1), point("end_ts", 0))))
    points = points.withColumn("_day", F.to_date("_t")).repartition("user_id", "_day")
    points = _overlaps(_overlaps(points, ["user_id"], "_all"), ["user_id", "calendar_id"], "_same")
    found = points.groupBy(*row, "_copies", "_here").agg(F.sum("_all").alias("_all"), F.sum("_same").alias("_same"))
    return found.select(
        *row, (F.col("_all") - F.col("_copies")).alias("conflicts"), (F.col("_same") - F.col("_here")).alias("same_calendar")
    ).filter("conflicts > 0")


def member_setup_gaps(
    members: DataFrame, calendar_lists: DataFrame, places: DataFrame, good: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """What members' digests silently lack: one row per member, ``gap`` and ``item``.

    A wanted calendar that no list has, a home place without coordinates
    (``place``) or without a ``good`` forecast pull, or no 'Work' label in the
    newest good labels snapshot.  Texts compare exactly.
    """
    from dayloom.sources.snapshots import LABEL, WORK_LABEL, is_json_array

    wanted = members.select("user_id", F.explode("wanted_calendars").alias("item")).filter("item is not null").distinct()
    calendars = wanted.join(calendar_lists.select("user_id", F.col("summary").alias("item")), ["user_id", "item"], "left_anti")

    homes = members.select("user_id", F.col("home_place").alias("item"))
    known = places.select("user_id", F.col("place_name").alias("item"), "location_id").distinct()
    nowhere = homes.join(known, ["user_id", "item"], "left_anti")
    unseen = homes.join(known, ["user_id", "item"]).join(good.select("location_id"), "location_id", "left_anti")

    labels = snapshots.filter((F.col("resource") == "labels") & F.col("ok") & is_json_array("payload"))
    tagged = F.exists(F.from_json("payload", LABEL), lambda x: x["name"].eqNullSafe(F.lit(WORK_LABEL)))
    newest = labels.groupBy("user_id").agg(F.max(F.struct("fetched_at", F.coalesce(tagged, F.lit(False)).alias("work"))).alias("s"))
    unlabelled = members.select("user_id", F.lit(WORK_LABEL).alias("item")).join(newest.filter("s.work"), "user_id", "left_anti")

    gaps = {"calendar": calendars, "place": nowhere, "forecast": unseen.select("user_id", "item").distinct(), "work_label": unlabelled}
    parts = [rows.select("user_id", F.lit(gap).alias("gap"), "item") for gap, rows in gaps.items()]
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3])


def busy_blocks_per_day(current: DataFrame, members: DataFrame, bucket_seconds: int = BUSY_BUCKET_SECONDS) -> DataFrame:
    """Merge each user's overlapping or touching timed events into busy blocks.

    A sweep over events sorted by start: an event opens a new block when it
    starts after every earlier event has ended.  "Every earlier event" is
    split in two levels so no user needs one sorted partition: the latest end
    within the same (user, hour bucket), from a window over that bucket, and
    the latest end of all earlier buckets, from a running max over the small
    per-bucket summary.  Block numbers are built the same way from counts.
    """
    e = timed_events(current, members).select("user_id", "calendar_id", "event_id", "start_ts", "end_ts")
    e = e.withColumn("_b", F.floor(F.unix_seconds("start_ts") / F.lit(bucket_seconds)))
    e = e.repartition("user_id", "_b")  # else the join's partitions keep each user in one task
    order = ["start_ts", "end_ts", "calendar_id", "event_id"]
    in_bucket = Window.partitionBy("user_id", "_b").orderBy(*order)
    e = e.withColumn(
        "_prev_end_in_bucket",
        F.max("end_ts").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)),
    )
    buckets = e.groupBy("user_id", "_b").agg(F.max("end_ts").alias("_bucket_end"))
    across = Window.partitionBy("user_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_prev_end_before", F.max("_bucket_end").over(across))
    e = e.join(buckets.select("user_id", "_b", "_prev_end_before"), ["user_id", "_b"], "inner")
    prev_end = F.greatest("_prev_end_in_bucket", "_prev_end_before")
    e = e.withColumn("_opens", (prev_end.isNull() | (F.col("start_ts") > prev_end)).cast("long"))
    # Block number = number of block openings up to and including this event.
    e = e.withColumn("_opens_in_bucket", F.sum("_opens").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    counts = e.groupBy("user_id", "_b").agg(F.sum("_opens").alias("_n"))
    counts = counts.withColumn("_opens_before", F.coalesce(F.sum("_n").over(across), F.lit(0)))
    e = e.join(counts.select("user_id", "_b", "_opens_before"), ["user_id", "_b"], "inner")
    e = e.withColumn("_block", F.col("_opens_before") + F.col("_opens_in_bucket"))
    blocks = e.groupBy("user_id", "_block").agg(
        F.min("start_ts").alias("block_start"),
        F.max("end_ts").alias("block_end"),
        F.count(F.lit(1)).cast("int").alias("events"),
    )
    blocks = blocks.join(members.select("user_id", "zone"), "user_id", "inner")
    return blocks.select(
        "user_id",
        "block_start",
        "block_end",
        local_date("block_start", "zone").alias("local_date"),
        "events",
        ((F.unix_micros("block_end") - F.unix_micros("block_start")) / F.lit(60_000_000.0)).alias(
            "busy_minutes"
        ),
    )


def project_paths(good: DataFrame) -> DataFrame:
    """Each user's project outline from the newest good projects snapshot.

    The snapshot payload is one row; its parsed array is sorted by (order, id)
    and folded with an ancestor stack: for each project the stack keeps the
    chain of earlier projects with strictly smaller indents, so its top is the
    nearest earlier project with a smaller indent (the parent).
    """
    from dayloom.sources.snapshots import PROJECT

    latest = (
        good.filter(F.col("resource") == "projects")
        .groupBy("user_id")
        .agg(F.max_by("payload", "fetched_at").alias("payload"))
    )
    items = F.transform(
        F.from_json("payload", PROJECT),
        lambda p: F.struct(
            p["order"].alias("order"),
            p["id"].alias("id"),
            p["indent"].alias("indent"),
            F.coalesce(p["name"], F.lit("")).alias("name"),
        ),
    )
    node = "struct<id:bigint,indent:bigint,name:string,root:bigint>"
    out = "struct<project_id:bigint,parent_id:bigint,root_id:bigint,depth:int,path:string>"
    init = F.struct(
        F.array().cast(f"array<{node}>").alias("stack"),
        F.array().cast(f"array<{out}>").alias("out"),
    )

    def step(acc, p):
        anc = F.filter(acc["stack"], lambda s: s["indent"] < p["indent"])
        has_parent = F.size(anc) > 0
        parent = F.element_at(anc, -1)
        root = F.when(has_parent, F.element_at(anc, 1)["id"]).otherwise(p["id"])
        path = F.array_join(F.concat(F.transform(anc, lambda s: s["name"]), F.array(p["name"])), " / ")
        me = F.struct(p["id"].alias("id"), p["indent"].alias("indent"), p["name"].alias("name"), root.alias("root"))
        row = F.struct(
            p["id"].alias("project_id"),
            F.when(has_parent, parent["id"]).alias("parent_id"),
            root.alias("root_id"),
            F.size(anc).cast("int").alias("depth"),
            path.alias("path"),
        )
        return F.struct(
            F.concat(anc, F.array(me)).alias("stack"),
            F.concat(acc["out"], F.array(row)).alias("out"),
        )

    folded = latest.select("user_id", F.aggregate(F.array_sort(items), init, step)["out"].alias("o"))
    return folded.select("user_id", F.inline("o"))


def approx_active_users_per_day(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC date of event start: estimated distinct users (HyperLogLog++)."""
    e = with_instants(current).filter(F.col("start_ts").isNotNull())
    return e.groupBy(F.to_date("start_ts").alias("event_date")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users")
    )


def approx_top_event_titles(current: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Normalised titles holding at least ``min_share`` of all titled current events.

    Counts come from a partial-then-final aggregate per title; the total is a
    scalar subquery (one global count, computed once), so no join is needed.
    """
    t = current.select(F.lower(trimmed("summary")).alias("title")).filter(
        F.col("title").isNotNull() & (F.col("title") != "")
    )
    counts = t.groupBy("title").agg(F.count(F.lit(1)).alias("n"))
    total = t.select(F.count(F.lit(1))).scalar()
    kept = counts.filter(F.col("n") >= total * F.lit(min_share))
    return kept.select(
        "title",
        F.col("n").cast("double").alias("approx_count"),
        (F.col("n") / total).alias("share"),
    )
