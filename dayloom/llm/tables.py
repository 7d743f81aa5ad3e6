"""Joins and intermediate tables shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from dayloom.session import materialize

# A table of facts about documents is broadcast up to this many rows and array
# elements together (some tens of MB); beyond it both sides are shuffled.
BROADCAST_ITEMS = 1_000_000

BATCH_BYTES = 4 << 20


def map_batches(
    rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: object
) -> DataFrame:
    """``rows.mapInArrow`` in batches of about 4 MB, so that memory does not follow the texts' length.

    The session keeps the setting, because the plan reads it when it runs.
    """
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()  # the worker goes on to other tasks

    return rows.mapInArrow(bounded, schema)


def attach(documents: DataFrame, facts: DataFrame, key: str, how: str, items: str | None = None) -> DataFrame:
    """Join ``facts``, a written table, to ``documents`` without shuffling the texts if it is small.

    ``items`` names an array column of ``facts`` whose elements count as well.
    """
    size = F.sum(F.lit(1) + (F.size(items) if items else F.lit(0)))
    if (facts.agg(size).first()[0] or 0) <= BROADCAST_ITEMS:
        facts = F.broadcast(facts)
    return documents.join(facts, key, how)


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): one row (node, component) per linked node.

    The component is the smallest node in it.  Every node is hung below its
    smallest neighbour and its neighbours below that one, in turns, until each
    component is a star (large-star and small-star steps).  Each round is written
    as a table, which cuts the lineage; hot nodes are pre-aggregated and joined,
    never gathered.
    """
    edges = materialize(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "edges"
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = materialize(large.distinct(), "stars")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(small.union(least.select("u", F.col("m").alias("v"))).where("u > v").distinct(), "edges")
