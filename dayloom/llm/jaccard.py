"""Exact Jaccard join of texts on word n-grams.

Prefix filtering orders the n-grams of every text rare-first by a sketch of
their frequencies; two similar texts must share one of their first few.  Texts
that share such an n-gram are first compared with the most central of them
only.  The links found make components; then just pairs from different
components are left to compare, so a large group of near copies costs about as
many comparisons as it has members.  Any common order gives the same result, so
the sketch affects speed alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from dayloom.llm.tables import attach, components, map_batches
from dayloom.llm.words import long_lists, mix, words_of
from dayloom.session import materialize

SKETCH_BITS = 18
RANGE_BITS = 7


def ngram_sets(column: pa.Array, length: int) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """Sorted distinct n-gram hashes of each text, A to Z lower-cased, for some texts at a time.

    A text of fewer words is one n-gram of all of them; an empty or null text has none.
    """
    for words in words_of(column, fold=True):
        grams, offsets = words.ngrams(length)
        short = words.spans(words.offsets[:-1], words.offsets[1:])
        sets = []
        for i in range(len(words)):
            found = np.sort(grams[offsets[i] : offsets[i + 1]])
            if len(found):
                sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
            else:
                sets.append(short[i : i + 1] if words.offsets[i + 1] > words.offsets[i] else found)
        yield slice(words.first, words.first + len(words)), sets


def frequency_sketch(documents: DataFrame, length: int) -> np.ndarray:
    """Over all texts, how many hold an n-gram of each hash bucket (2**18 buckets, 2 MB)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
        for batch in batches:
            for _, sets in ngram_sets(batch.column(0), length):
                buckets = np.concatenate(sets) >> np.uint64(64 - SKETCH_BITS)
                total += np.bincount(buckets.astype(np.int64), minlength=len(total))
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
        for batch in batches:
            for row in batch.column(0):
                total += np.frombuffer(row.as_py(), dtype=np.int64)
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["counts"])

    counts = map_batches(documents.select("text"), count, "counts binary")
    parts = counts.rdd.getNumPartitions()
    while parts > 8:
        parts = -(-parts // 8)
        counts = map_batches(counts.repartition(parts), add, "counts binary")
    return sum((np.frombuffer(r[0], dtype=np.int64) for r in counts.collect()), np.zeros(1 << SKETCH_BITS, np.int64))


def signatures(documents: DataFrame, length: int, percent: int) -> DataFrame:
    """Per document: size and hash of its n-gram set, sizes by hash range, and its prefix, rarest first."""
    sketch = frequency_sketch(documents, length)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sets in ngram_sets(batch.column(1), length):
                sizes = [len(grams) for grams in sets]
                hashes = [np.bitwise_xor.reduce(mix(grams + np.uint64(len(grams)))) for grams in sets]
                ranges = [np.bincount((grams >> np.uint64(64 - RANGE_BITS)).astype(np.int64), minlength=1 << RANGE_BITS) for grams in sets]
                prefixes = []
                for grams, n in zip(sets, sizes):
                    order = np.lexsort((grams, sketch[(grams >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]))
                    prefixes.append(grams[order[: n - -(-percent * n // 100) + 1]])
                yield pa.record_batch(
                    [
                        batch.column(0)[rows],
                        pa.array(sizes, pa.int64()),
                        pa.array(np.array(hashes, dtype=np.uint64).view(np.int64)),
                        long_lists(ranges),
                        long_lists(prefixes),
                    ],
                    ["doc_id", "n_shingles", "set_hash", "ranges", "prefix"],
                )

    return map_batches(
        documents.select(F.col("doc_id").cast("long"), "text"), sign,
        "doc_id long, n_shingles long, set_hash long, ranges array<long>, prefix array<long>"
    )


def overlap(a: str, b: str, percent: int) -> F.Column:
    """How many n-grams two sets of the given sizes must share to be similar enough."""
    return F.ceil(F.lit(percent) * (F.col(a) + F.col(b)) / F.lit(100 + percent))


def possible(n_a: str, at_a: str, n_b: str, at_b: str, percent: int) -> F.Column:
    """Length and positional filters for two sets whose first shared n-gram is at the given places.

    At a later shared n-gram they may fail for similar sets, but never at the first.
    """
    most = F.least(F.col(n_a) - F.col(at_a), F.col(n_b) - F.col(at_b))
    near = F.lit(100) * F.least(n_a, n_b) >= F.lit(percent) * F.greatest(n_a, n_b)
    return near & (most >= overlap(n_a, n_b, percent))


def verified(pairs: DataFrame, documents: DataFrame, heads: DataFrame, length: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose sets are similar enough.

    The suffix filter comes first: the sets' sizes in equal ranges of the hashes
    bound their difference from below.  What is left is compared exactly.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, grams in ngram_sets(batch.column(1), length):
                yield pa.record_batch([batch.column(0)[rows], long_lists(grams)], ["doc_id", "grams"])

    side = lambda c: heads.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("ranges").alias(f"r_{c}"))
    apart = F.aggregate(F.zip_with("r_a", "r_b", lambda x, y: F.abs(x - y)), F.lit(0).cast("long"), lambda s, x: s + x)
    pairs = pairs.join(side("a"), "a").join(side("b"), "b")
    pairs = pairs.where(apart <= F.col("n_a") + F.col("n_b") - 2 * overlap("n_a", "n_b", percent))
    pairs = materialize(pairs.select("a", "b", "n_a", "n_b"), "pairs")
    wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared")
    texts = attach(documents.select(F.col("doc_id").cast("long"), "text"), wanted, "doc_id", "left_semi")
    grams = materialize(map_batches(texts, sets, "doc_id long, grams array<long>"), "sets")
    side = lambda c: grams.select(F.col("doc_id").alias(c), F.col("grams").alias(f"g_{c}"))
    shared = F.size(F.array_intersect("g_a", "g_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(shared >= overlap("n_a", "n_b", percent)).select("a", "b")


def similar_groups(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` per cent.

    ``documents`` has ``doc_id`` and ``text``; ids are not null and appear once.
    Returns ``doc_id``, ``n_shingles`` (distinct word n-grams) and
    ``component_id``, the smallest id reachable over links.  Empty and null texts
    have no n-grams and no links; equal sets are always linked.
    """
    signed = materialize(signatures(documents, length, percent), "signatures")
    classes = materialize(
        signed.where("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("head")), "classes"
    )
    heads = signed.join(classes.select(F.col("head").alias("doc_id")), "doc_id", "left_semi")
    heads = materialize(heads.drop("set_hash"), "heads")

    entries = heads.select("doc_id", "n_shingles", F.posexplode("prefix").alias("at", "gram"))
    hubs = entries.groupBy("gram").agg(
        F.count("*").alias("n"),
        F.min("at").alias("at_hub"),
        *[F.min_by(c, "at").alias(name) for c, name in (("doc_id", "hub"), ("n_shingles", "n_hub"))],
    )
    hubs = materialize(hubs.where("n > 1").drop("n"), "hubs")
    shared = materialize(entries.join(hubs, "gram"), "shared")

    pair = (F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b"))
    central = shared.where("doc_id <> hub").where(possible("n_shingles", "at", "n_hub", "at_hub", percent))
    central = materialize(central.select(*pair).distinct(), "central")
    links = materialize(verified(central, documents, heads, length, percent), "links")

    groups = components(links)
    placed = shared.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "doc_id"))
    # Two documents of different components cannot both be in the largest one that holds the
    # n-gram, so one side leaves that out, and a large group never meets itself.
    held = placed.groupBy("gram", "component").agg(F.count("*").alias("n"))
    held = held.groupBy("gram").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("held"))
    placed = materialize(placed.join(held.where("held > 1").drop("held"), "gram"), "placed")
    side = lambda c: placed.select(
        "gram", F.col("doc_id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("at").alias(f"at_{c}"),
        F.col("component").alias(f"c_{c}"), (F.col("component") == F.col("main")).alias(f"main_{c}"),
    )
    rest = side("a").where("not main_a").join(side("b"), "gram").where("c_a <> c_b and (main_b or a < b)")
    rest = rest.where(possible("n_a", "at_a", "n_b", "at_b", percent))
    rest = rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    rest = materialize(rest.join(central, ["a", "b"], "left_anti"), "rest")
    more = materialize(verified(rest, documents, heads, length, percent), "links")
    if more.take(1):
        groups = components(links.union(more))

    classes = classes.join(groups.withColumnRenamed("node", "head"), "head", "left")
    classes = classes.select("set_hash", "n_shingles", F.coalesce("component", "head").alias("component_id"))
    found = signed.select("doc_id", "n_shingles", "set_hash").join(classes, ["set_hash", "n_shingles"], "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
