"""Task-service dimension fetches: last good snapshot per run, parsed by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.operators.asof import latest_at_or_before

PROJECT = T.ArrayType(
    T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("order", T.LongType()),
            T.StructField("indent", T.LongType()),
            T.StructField("comment_count", T.LongType()),
        ]
    )
)
LABEL = T.ArrayType(
    T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("order", T.LongType()),
        ]
    )
)
RESOURCES = ("projects", "labels")
# The label that marks work tasks; compared exactly.
WORK_LABEL = "Work"

RUN_KEY = ["user_id", "kind", "as_of"]


def is_json_array(payload) -> F.Column:
    """True when the text is a complete JSON array."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return p.isNotNull() & F.ltrim(p).startswith("[") & F.from_json(p, "array<string>").isNotNull()


def good_snapshots(snapshots: DataFrame) -> DataFrame:
    """Distinct successful fetches whose payload is a JSON array, brought together by user."""
    rows = snapshots.select("user_id", "resource", "fetched_at", "ok", "payload")  # repeats cannot change a minimum
    good = rows.filter(F.col("ok") & F.col("resource").isin(*RESOURCES) & is_json_array("payload")).repartition("user_id")
    # Two distinct good bodies at one instant: keep one deterministically.
    return good.groupBy("user_id", "resource", "fetched_at").agg(F.min("payload").alias("payload"))


def latest_good_snapshot(runs: DataFrame, good: DataFrame) -> DataFrame:
    """Per run and resource, the last good fetch at or before the run's instant.

    ``good`` is :func:`good_snapshots`; failed fetches never count, so an older
    good fetch is used instead, and fetches after the run are unseen.
    """
    probes = runs.select(
        *RUN_KEY, F.explode(F.array(*[F.lit(r) for r in RESOURCES])).alias("resource")
    )
    found = latest_at_or_before(
        probes,
        good,
        by=["user_id", "resource"],
        probe_time="as_of",
        fact_time="fetched_at",
        carry=["fetched_at", "payload"],
        together=["user_id"],
    )
    return found.filter(F.col("fetched_at").isNotNull()).select(
        *RUN_KEY,
        "resource",
        F.col("fetched_at").alias("snapshot_fetched_at"),
        "payload",
    )


SNAP_KEY = ["user_id", "fetched_at"]


def _elements(good: DataFrame, resource: str, schema: T.ArrayType) -> DataFrame:
    """Elements of each distinct good snapshot, parsed once; the first of an id wins."""
    s = good.filter(F.col("resource") == resource)
    el = s.select(*SNAP_KEY, F.posexplode(F.from_json("payload", schema)).alias("pos", "e"))
    return el.groupBy(*SNAP_KEY, F.col("e.id").alias("_id")).agg(F.min_by("e", "pos").alias("e"))


def _per_run(chosen: DataFrame, elements: DataFrame, resource: str) -> DataFrame:
    """Each run's elements: the run's chosen snapshot joined to its parsed elements."""
    c = chosen.filter(F.col("resource") == resource).select(
        *RUN_KEY, F.col("snapshot_fetched_at").alias("fetched_at")
    )
    return c.join(elements, SNAP_KEY, "inner")


def project_elements(good: DataFrame) -> DataFrame:
    """Parsed project elements of every good projects snapshot."""
    return _elements(good, "projects", PROJECT)


def label_elements(good: DataFrame) -> DataFrame:
    """Parsed label elements of every good labels snapshot."""
    return _elements(good, "labels", LABEL)


def project_dimension(chosen: DataFrame, good: DataFrame) -> DataFrame:
    """Project rows of each run's latest good projects snapshot, prefixed ``project_``.

    Fields are taken by key name, so key order in the payload does not matter.
    """
    el = _per_run(chosen, project_elements(good), "projects")
    return el.select(
        *RUN_KEY,
        F.col("e.id").alias("project_id"),
        F.col("e.name").alias("project_name"),
        F.col("e.order").alias("project_order"),
        F.col("e.indent").alias("project_indent"),
        F.col("e.comment_count").alias("project_comment_count"),
    )


def projects_by_run(projects: DataFrame, kind: str) -> DataFrame:
    """The projects of each run of ``kind`` as one array ``projects``."""
    fields = F.struct("project_id", "project_name", "project_order")
    return projects.filter(F.col("kind") == kind).groupBy("user_id", "as_of").agg(F.collect_list(fields).alias("projects"))


def with_own_project(rows: DataFrame) -> DataFrame:
    """``rows`` with the name and order of their project among the array ``projects``, nulls if it is not there."""
    own = F.filter("projects", lambda p: p["project_id"] == F.col("project_id"))
    found = rows.withColumn("own", F.explode_outer(own)).drop("projects")
    return found.withColumns({c: F.col("own")[c] for c in ("project_name", "project_order")}).drop("own")


def label_dimension(chosen: DataFrame, good: DataFrame) -> DataFrame:
    """Label rows of each run's latest good labels snapshot, with ``is_work``."""
    el = _per_run(chosen, label_elements(good), "labels")
    return el.select(
        *RUN_KEY,
        F.col("e.id").alias("label_id"),
        F.col("e.name").alias("label_name"),
        F.col("e.order").alias("label_order"),
        F.coalesce(F.col("e.name") == F.lit(WORK_LABEL), F.lit(False)).alias("is_work"),
    )
