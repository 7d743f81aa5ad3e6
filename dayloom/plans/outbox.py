"""The outbox: one e-mail message per digest, written as partitioned Parquet.

The folder is partitioned by ``kind`` and ``local_date``.  Writes use dynamic
partition overwrite, so a rerun replaces exactly the partitions it writes,
each whole, and leaves the others untouched; writing the same runs twice
gives the same folder.
"""

from __future__ import annotations

import hashlib
import json
import os

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from dayloom.session import scratch_path

# Plain-text bodies sent alongside the HTML of each digest kind.
TEXT_BODIES = {"agenda": "Daily Agenda", "journal": "htmlFailed"}
OUTBOX_COLUMNS = [
    "kind",
    "local_date",
    "user_id",
    "as_of",
    "sender",
    "recipient",
    "subject",
    "text_body",
    "html_body",
]

OUTBOX_SCHEMA = (
    "user_id bigint, as_of timestamp, sender string, recipient string, subject string, text_body string, "
    "html_body string, kind string, local_date date"
)


def messages(digests: DataFrame) -> DataFrame:
    """Digests of both kinds as messages to the member's own ``address``."""
    body = F.create_map(*[x for k, v in TEXT_BODIES.items() for x in (F.lit(k), F.lit(v))])
    return digests.select(
        "kind",
        "local_date",
        "user_id",
        "as_of",
        F.col("address").alias("sender"),
        F.col("address").alias("recipient"),
        "subject",
        body[F.col("kind")].alias("text_body"),
        F.col("html").alias("html_body"),
    )


def write_outbox(msgs: DataFrame, path: str) -> None:
    """Write messages into ``path`` partitioned by kind and local date,
    replacing only the partitions present in ``msgs``.

    Rows are dealt by partition, and large partitions are split over several tasks.
    """
    _by_partition(msgs).option("partitionOverwriteMode", "dynamic").parquet(path)


def _by_partition(msgs: DataFrame) -> DataFrameWriter:
    rows = msgs.select(*OUTBOX_COLUMNS).hint("rebalance", "kind", "local_date")
    return rows.write.mode("overwrite").partitionBy("kind", "local_date")


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    """The outbox folder as a DataFrame with the message columns."""
    return spark.read.schema(OUTBOX_SCHEMA).parquet(path).select(*OUTBOX_COLUMNS)


def _manifest_path(state: str) -> str:
    return os.path.join(state, "finished")


def finished_partitions(spark: SparkSession, state: str) -> set[tuple[str, str]]:
    """Partitions recorded as finished (one small marker file per partition)."""
    from py4j.java_gateway import java_import

    jvm = spark.sparkContext._jvm
    java_import(jvm, "org.apache.hadoop.fs.Path")
    p = jvm.Path(_manifest_path(state))
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return set()
    done = set()
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.endswith(".json"):
            kind, day = name[: -len(".json")].split("__")
            done.add((kind, day))
    return done


def record_finished(spark: SparkSession, state: str, kind: str, day: str) -> None:
    """Durably mark one partition finished, after its data is fully written."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(os.path.join(_manifest_path(state), f"{kind}__{day}.json"))
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(p, True)
    out.write(bytearray(json.dumps({"kind": kind, "local_date": day}).encode()))
    out.close()


def backfill(
    spark: SparkSession,
    build_messages,
    runs: DataFrame,
    requests: DataFrame,
    window: tuple[str, str],
    outbox: str,
    state: str,
    batch_size: int = 8,
) -> list[tuple[str, str]]:
    """Write digests for every (kind, local_date) partition touched by requests in
    ``window`` = [from, to) on ``requested_at``, in restartable batches.

    ``build_messages(runs)`` builds the messages of all partitions still to do in one
    pass, as every pass reads the whole history of the landed tables.  Each batch then
    writes its partitions whole into ``outbox`` and records them as finished.  A restart
    skips finished partitions and builds the others again.  What is finished is kept for each window
    apart under ``state``, so a later window rewrites the partitions to which it
    brings requests.  Returns the partitions covered by the window.
    """
    lo, hi = window
    touched = (
        requests.filter(
            (F.col("requested_at") >= F.lit(lo).cast("timestamp"))
            & (F.col("requested_at") < F.lit(hi).cast("timestamp"))
        )
        .select("user_id", "kind", "as_of")
        .join(runs.select("user_id", "kind", "as_of", "local_date"), ["user_id", "kind", "as_of"])
        .select("kind", "local_date")
        .distinct()
    )
    # One row per (kind, date): small, and only used to schedule the batches.
    parts = sorted((r["kind"], str(r["local_date"])) for r in touched.collect())
    state = os.path.join(state, hashlib.sha256(json.dumps([lo, hi]).encode()).hexdigest()[:16])
    done = finished_partitions(spark, state)
    todo = [p for p in parts if p not in done]
    if todo:
        wanted = runs.join(F.broadcast(partition_keys(spark, todo)), ["kind", "local_date"], "left_semi")
        built = scratch_path(spark, "backfill-messages")
        _by_partition(build_messages(wanted)).parquet(built)
    partition = F.concat_ws("__", "kind", F.col("local_date").cast("string"))
    for i in range(0, len(todo), batch_size):
        batch = todo[i : i + batch_size]
        write_outbox(read_outbox(spark, built).filter(partition.isin(["__".join(p) for p in batch])), outbox)
        for kind, day in batch:
            record_finished(spark, state, kind, day)
    return parts


def partition_keys(spark: SparkSession, parts: list[tuple[str, str]]) -> DataFrame:
    """Partitions (kind, local date) as a table."""
    keys = spark.createDataFrame(parts, "kind string, local_date string")
    return keys.select("kind", F.col("local_date").cast("date").alias("local_date"))
