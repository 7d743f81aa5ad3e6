"""Declared schemas of the landed tables and a reader that applies them.

Every landed table is read with its schema stated here, never inferred, so a
drifting export fails loudly at the scan instead of silently changing types.
Instants are UTC ``timestamp`` columns.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dayloom.session import prepare

WHEN = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("dateTime", T.StringType()),
        T.StructField("timeZone", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "members": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("display_name", T.StringType()),
            T.StructField("email", T.StringType()),
            T.StructField("zone", T.StringType()),
            T.StructField("home_place", T.StringType()),
            T.StructField("wanted_calendars", T.ArrayType(T.StringType())),
            T.StructField("created_at", T.TimestampType()),
        ]
    ),
    "places": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("place_name", T.StringType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("zone", T.StringType()),
            T.StructField("location_id", T.LongType()),
        ]
    ),
    "calendar_lists": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("list_pos", T.IntegerType()),
            T.StructField("calendar_id", T.StringType()),
            T.StructField("summary", T.StringType()),
            T.StructField("zone", T.StringType()),
            T.StructField("access_role", T.StringType()),
            T.StructField("is_primary", T.BooleanType()),
        ]
    ),
    "calendar_items": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("calendar_id", T.StringType()),
            T.StructField("event_id", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("updated", T.TimestampType()),
            T.StructField("status", T.StringType()),
            T.StructField("summary", T.StringType()),
            T.StructField("description", T.StringType()),
            T.StructField("location", T.StringType()),
            T.StructField("start", WHEN),
            T.StructField("end", WHEN),
            T.StructField("recurrence", T.ArrayType(T.StringType())),
            T.StructField("cal_zone", T.StringType()),
        ]
    ),
    "series_items": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("calendar_id", T.StringType()),
            T.StructField("event_id", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("updated", T.TimestampType()),
            T.StructField("status", T.StringType()),
            T.StructField("summary", T.StringType()),
            T.StructField("start", WHEN),
            T.StructField("end", WHEN),
            T.StructField("recurrence", T.ArrayType(T.StringType())),
            T.StructField("cal_zone", T.StringType()),
            T.StructField("recurring_event_id", T.StringType()),
            T.StructField("original_start", WHEN),
        ]
    ),
    "forecast_pulls": T.StructType(
        [
            T.StructField("location_id", T.LongType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("ok", T.BooleanType()),
            T.StructField("payload", T.StringType()),
        ]
    ),
    "service_snapshots": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("resource", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("ok", T.BooleanType()),
            T.StructField("payload", T.StringType()),
        ]
    ),
    "task_changes": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("task_id", T.LongType()),
            T.StructField("changed_at", T.TimestampType()),
            T.StructField("content", T.StringType()),
            T.StructField("project_id", T.LongType()),
            T.StructField("item_order", T.LongType()),
            T.StructField("priority", T.IntegerType()),
            T.StructField("due_date", T.StringType()),
            T.StructField("label_ids", T.ArrayType(T.LongType())),
            T.StructField("checked", T.BooleanType()),
            T.StructField("is_deleted", T.BooleanType()),
        ]
    ),
    "completed_pages": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("page_no", T.IntegerType()),
            T.StructField("task_id", T.LongType()),
            T.StructField("content", T.StringType()),
            T.StructField("project_id", T.LongType()),
            T.StructField("completed_date", T.StringType()),
        ]
    ),
    "activity_reports": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("report_date", T.DateType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("row_headers", T.ArrayType(T.StringType())),
            T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
        ]
    ),
    "digest_requests": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("kind", T.StringType()),
            T.StructField("as_of", T.TimestampType()),
            T.StructField("requested_at", T.TimestampType()),
            T.StructField("place_name", T.StringType()),
        ]
    ),
}


def table_path(base: str, name: str) -> str:
    """Location of a landed table: ``<base>/<name>.parquet`` (file or folder)."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Landed:
    """The landed tables under one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = prepare(spark)
        self.base = base

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def members(self) -> DataFrame:
        return self.table("members")

    @cached_property
    def places(self) -> DataFrame:
        return self.table("places")

    @cached_property
    def calendar_lists(self) -> DataFrame:
        return self.table("calendar_lists")

    @cached_property
    def calendar_items(self) -> DataFrame:
        return self.table("calendar_items")

    @cached_property
    def series_items(self) -> DataFrame:
        return self.table("series_items")

    @cached_property
    def forecast_pulls(self) -> DataFrame:
        return self.table("forecast_pulls")

    @cached_property
    def service_snapshots(self) -> DataFrame:
        return self.table("service_snapshots")

    @cached_property
    def task_changes(self) -> DataFrame:
        return self.table("task_changes")

    @cached_property
    def completed_pages(self) -> DataFrame:
        return self.table("completed_pages")

    @cached_property
    def activity_reports(self) -> DataFrame:
        return self.table("activity_reports")

    @cached_property
    def digest_requests(self) -> DataFrame:
        return self.table("digest_requests")
