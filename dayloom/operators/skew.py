"""Hot-key salting for joins whose keys can be heavily skewed.

A shared account can own a large share of all calendar rows.  Joining on its
key would put all those rows into one task.  Here the few keys holding more
than ``rows_per_task`` rows are found with a cheap aggregate, the fact side
spreads each hot key over ``n`` salt values, and the probe side is replicated
``n`` times for that key only.  The number of hot keys is at most
``total_rows / rows_per_task``, which bounds the broadcast table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_TASK = 500_000


def hot_keys(rows: DataFrame, keys: list[str], rows_per_task: int) -> DataFrame:
    """Keys with more than ``rows_per_task`` rows, with their salt count.

    Size bound: at most ``count(rows) / rows_per_task`` keys can qualify, so the
    result is safe to broadcast.
    """
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") > rows_per_task).select(
        *keys, F.ceil(F.col("_n") / F.lit(rows_per_task)).cast("int").alias("_salts")
    )


def salt_facts(facts: DataFrame, hot: DataFrame, keys: list[str], spread_by: Column) -> DataFrame:
    """Add ``_salt``: 0 for ordinary keys, a hash of ``spread_by`` for hot ones."""
    f = facts.join(F.broadcast(hot), keys, "left")
    n = F.coalesce(F.col("_salts"), F.lit(1))
    return f.withColumn("_salt", F.pmod(F.xxhash64(spread_by), n).cast("int")).drop("_salts")


def salt_probes(probes: DataFrame, hot: DataFrame, keys: list[str]) -> DataFrame:
    """Replicate probe rows of hot keys once per salt value (``_salt``)."""
    p = probes.join(F.broadcast(hot), keys, "left")
    n = F.coalesce(F.col("_salts"), F.lit(1))
    return p.withColumn("_salt", F.explode(F.sequence(F.lit(0), n - 1))).drop("_salts")
