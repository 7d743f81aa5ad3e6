"""History of members' projects, told by successive snapshots of their project lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayloom.sources.snapshots import PROJECT, SNAP_KEY, is_json_array

FIELDS = ("name", "order", "indent")


def project_states(snapshots: DataFrame) -> DataFrame:
    """The project list of each good snapshot: what a stored table keeps of a batch of fetches.

    Empty lists stay, as they end all projects; failed fetches tell nothing.
    """
    good = snapshots.filter(F.col("ok") & (F.col("resource") == "projects") & is_json_array("payload"))
    element = lambda e: F.struct(e["id"].alias("id"), *[e[f].alias(f) for f in FIELDS])
    listed = F.transform(F.coalesce(F.from_json("payload", PROJECT), F.array()), element)
    return good.groupBy(*SNAP_KEY).agg(F.min(listed).alias("projects"))


def project_history(states: DataFrame) -> DataFrame:
    """One row per user, project and unbroken series of snapshots that show it alike.

    ``states`` are rows of :func:`project_states` from any number of batches.  A row
    holds from its first snapshot until the next one that shows the project changed
    or not at all; a project that returns starts a new row.  The first element of an
    id in a snapshot counts, and elements without an id are left out.
    """
    after = F.lead("fetched_at").over(Window.partitionBy("user_id").orderBy("fetched_at"))
    merged = states.groupBy(*SNAP_KEY).agg(F.min("projects").alias("projects")).withColumn("until", after)
    shown = merged.select(*SNAP_KEY, "until", F.posexplode("projects").alias("pos", "e")).filter("e.id is not null")
    shown = shown.groupBy(*SNAP_KEY, "until", F.col("e.id").alias("project_id")).agg(F.min_by("e", "pos").alias("e"))

    in_order = Window.partitionBy("user_id", "project_id").orderBy("fetched_at")
    link = lambda at: F.struct(F.col(at).alias("at"), "e")
    starts = ~F.lag(link("until")).over(in_order).eqNullSafe(link("fetched_at"))
    series = shown.withColumn("starts", starts.cast("int")).withColumn("series", F.sum("starts").over(in_order))
    return series.groupBy("user_id", "project_id", "series").agg(
        F.min_by("e", "fetched_at").alias("e"),
        F.min("fetched_at").alias("valid_from"),
        F.max_by("until", "fetched_at").alias("valid_to"),
    ).select("user_id", "project_id", *[F.col(f"e.{f}").alias(f"project_{f}") for f in FIELDS], "valid_from", "valid_to")
