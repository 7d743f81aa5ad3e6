"""As-of lookup: for each probe, the latest fact at or before the probe's time.

Spark has no as-of join, and a range join on ``fact_time <= probe_time`` pairs
every probe with every earlier fact of its key.  Instead, probes and facts are
united, sorted once per key by time (facts before probes at equal times), and
each probe takes the last fact seen so far: one shuffle on the key and a
running window, linear in the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_at_or_before(
    probes: DataFrame,
    facts: DataFrame,
    by: list[str],
    probe_time: str,
    fact_time: str,
    carry: list[str],
    together: list[str] | None = None,
) -> DataFrame:
    """Probe rows with ``carry`` columns of the latest fact at or before ``probe_time``.

    Facts must be unique per (``by``, ``fact_time``).  Probes without an earlier
    fact get nulls.  ``carry`` names must not clash with probe columns.  With ``together``,
    some of the ``by`` columns, rows are shuffled by these, as later joins may need them.
    """
    probe_cols = [c for c in probes.columns if c not in by]
    fact_struct = F.struct(*[F.col(c) for c in carry])
    probe_struct = F.struct(*[F.col(c) for c in probe_cols])
    p = probes.select(
        *by,
        F.col(probe_time).alias("_t"),
        F.lit(1).alias("_is_probe"),
        probe_struct.alias("_probe"),
        F.lit(None).cast(fact_struct_type(facts, carry)).alias("_fact"),
    )
    f = facts.select(
        *by,
        F.col(fact_time).alias("_t"),
        F.lit(0).alias("_is_probe"),
        F.lit(None).cast(probe_struct_type(probes, probe_cols)).alias("_probe"),
        fact_struct.alias("_fact"),
    )
    w = (
        Window.partitionBy(*by)
        .orderBy("_t", "_is_probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = p.unionByName(f)
    rows = rows.repartition(*together) if together else rows
    u = rows.withColumn("_last", F.last("_fact", ignorenulls=True).over(w))
    return u.filter(F.col("_is_probe") == 1).select(
        *by,
        *[F.col(f"_probe.{c}").alias(c) for c in probe_cols],
        *[F.col(f"_last.{c}").alias(c) for c in carry],
    )


def fact_struct_type(facts: DataFrame, carry: list[str]) -> str:
    return facts.select(F.struct(*[F.col(c) for c in carry]).alias("s")).schema["s"].dataType.simpleString()


def probe_struct_type(probes: DataFrame, cols: list[str]) -> str:
    return probes.select(F.struct(*[F.col(c) for c in cols]).alias("s")).schema["s"].dataType.simpleString()
