"""Tables on disk that batches add to, and checked writes.

Every batch has a plain folder ``batch=<name>`` of its own.  Running it again replaces
that folder, so neither a stop nor a replay changes what the table says.  Views merge
the folders when they are read (see :mod:`dayloom.operators.versions`), in any order.
"""

from __future__ import annotations

import os
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def window_name(since, cutoff) -> str:
    """A batch name for what landed after ``since`` up to ``cutoff`` (None: no bound)."""
    return re.sub(r"\W+", "-", f"{since or 'first'}_{cutoff or 'last'}")


def write_batch(rows: DataFrame, table: str, batch: str | int) -> None:
    """Write the rows of one batch, replacing those of an earlier attempt."""
    rows.write.mode("overwrite").parquet(os.path.join(table, f"batch={batch}"))


def read_batches(spark: SparkSession, table: str) -> DataFrame | None:
    """All batches' rows with the column ``batch``, or None while nothing has been written."""
    try:
        return spark.read.parquet(table)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def write_checked(rows: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``rows`` in one pass into two tables under ``path`` and read them back.

    Rows with a ``reason`` are set aside under ``set_aside=true``; the rest passes on
    under ``set_aside=false``.  Returns (passed, set aside).
    """
    split = rows.withColumn("set_aside", F.col("reason").isNotNull())
    split.write.mode("overwrite").partitionBy("set_aside").parquet(path)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in split.schema])
    both = rows.sparkSession.read.schema(schema).parquet(path)
    return both.where("not set_aside").drop("set_aside", "reason"), both.where("set_aside").drop("set_aside")
