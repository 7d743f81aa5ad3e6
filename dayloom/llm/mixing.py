"""Mixing the documents of many sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from dayloom.llm.expressions import word_list
from dayloom.session import materialize


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, limit: float) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size, n): the words each should give.

    Sources take the ``weights`` in turn, in code-point order with null last, and
    together give ``share`` times all words.  None gives more than ``limit`` times
    its size; what is over goes to the others by weight.  Sorted by the level at
    which they are full, the full ones come first, so running sums find the level
    for the rest.  There is one row per source, few enough for one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(by_name) - 1
    choices = F.array(*[F.lit(float(w)) for w in weights])
    full = F.lit(float(limit)) * F.col("source_size")
    sources = sources.withColumn("weight", F.get(choices, turn % len(weights))).withColumn("most", full)

    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    to_share = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    sources = sources.withColumn("level", left / to_share)
    is_full = F.col("most") <= F.col("level") * F.col("weight")
    level = F.first(F.when(~is_full, F.col("level")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return sources.withColumn("target", F.when(is_full, F.col("most")).otherwise(level * F.col("weight"))).drop(
        "weight", "most", "level"
    )


def _fraction(*values: Column) -> Column:
    """A number from 0 up to 1 that depends on the values alone."""
    return F.pmod(F.xxhash64(*values), F.lit(1 << 20)) / F.lit(float(1 << 20))


def mixed_copies(
    documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, limit: float = 2, seed: int = 0
) -> DataFrame:
    """How many copies of each document a mix takes.

    Within a source every document expects the same number of copies, target over
    size.  Running sums of it, shifted by one random offset, cross as many whole
    numbers as there are copies.  Documents are summed in order of size, so that
    the words taken come close to the target.  The sums are made in parts, counted
    first, whose number and size both follow the square root of the source.

    Returns ``doc_id``, ``source``, ``size`` (words; 0 for null), ``source_size``,
    ``target``, ``copies`` and ``taken`` (words); the same for the same input and
    seed.  Documents without words count as any other of their source; a source
    without words gives no copies.
    """
    sizes = documents.select("doc_id", "source", F.size(word_list(F.col("text"))).cast("long").alias("size"))
    sizes = materialize(sizes, "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sources = materialize(source_targets(sources, weights, share, limit), "sources")

    sized = sizes.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    parts = F.ceil(F.sqrt("n") / 16)
    band = F.floor(8 * F.log2(F.col("size") + 1))
    sized = sized.withColumns({"band": band, "part": F.pmod(F.xxhash64("doc_id"), parts)})
    key = ["source", "band", "part"]
    counts = sized.groupBy(*key).agg(F.count("*").alias("held"))
    ahead = Window.partitionBy("source").orderBy("band", "part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        *[F.col(c).alias(f"its_{c}") for c in key], F.coalesce(F.sum("held").over(ahead), F.lit(0)).alias("ahead")
    )
    same = F.col("source").eqNullSafe(F.col("its_source")) & F.expr("band = its_band and part = its_part")
    place = F.col("ahead") + F.row_number().over(Window.partitionBy(*key).orderBy("size", "doc_id"))

    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = _fraction(F.lit(seed), F.col("source"))
    crossed = F.floor(offset + each * F.col("place")) - F.floor(offset + each * (F.col("place") - 1))
    return (
        sized.join(counts, same)
        .withColumn("place", place)
        .select("doc_id", "source", "size", "source_size", "target", crossed.alias("copies"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )
