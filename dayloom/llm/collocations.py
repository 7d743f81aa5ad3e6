"""Phrases whose words occur together more often than by chance, from exact counts.

Frequent words are numbered by falling frequency.  A pair of numbers addresses a cell
of a square tile directly: well-filled tiles are counted with a dense histogram, all
other pairs as a sorted list.  Frequent pairs are then numbered in the same way and
extended by one more word, again and again; a phrase can only be frequent if the
phrases in it are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from dayloom.llm.tables import BROADCAST_ITEMS, map_batches
from dayloom.session import materialize

BREAKS = "[.,;:!?\\x0A-\\x0D]"
TILE_BITS = 10
# A tile is dense from this many pairs on; numbers from HEAD on are never in a dense tile.
DENSE_PAIRS = 1 << 16
HEAD = 1 << 20
# Pairs that a task gathers before it counts them, at about 80 bytes each.
GATHERED = 1 << 20
# Sequences are stored in rows of about this many words: Parquet readers hold thousands of rows at once.
ROW_WORDS = 1000
PAIRS = "left int, right int, n long"
SEQUENCES = "words array<int>, starts array<int>"


def tile_counts(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct pair and how often it occurs."""
    side = HEAD >> TILE_BITS
    tile = np.where((left < HEAD) & (right < HEAD), (left >> TILE_BITS) * side + (right >> TILE_BITS), side * side)
    sizes = np.bincount(tile, minlength=side * side + 1)
    sizes[-1] = 0
    keys, counts = [], []
    for dense in np.flatnonzero(sizes >= DENSE_PAIRS):
        here, low = tile == dense, (1 << TILE_BITS) - 1
        cells = np.bincount((left[here] & low) << TILE_BITS | (right[here] & low))
        cell = np.flatnonzero(cells)
        first, second = divmod(int(dense), side)
        keys.append(((first << TILE_BITS) + (cell >> TILE_BITS)) << 32 | (second << TILE_BITS) + (cell & low))
        counts.append(cells[cell])
    sparse = sizes[tile] < DENSE_PAIRS
    rest = np.unique(left[sparse] << 32 | right[sparse], return_counts=True)
    keys, counts = np.concatenate([*keys, rest[0]]), np.concatenate([*counts, rest[1]])
    return keys >> 32, keys & 0xFFFFFFFF, counts


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """Add ``id``: 0, 1, ... by falling ``n``, without passing all rows through one task."""
    ordered = rows.orderBy(F.desc("n"), *[c for c in rows.columns if c != "n"])
    ordered = materialize(ordered.withColumn("at", F.monotonically_increasing_id()), name)
    part, before, total = F.shiftright("at", 33).cast("int"), [], 0
    for number, size in sorted(ordered.groupBy(part).count().collect()):  # one row per task
        before.append((number, total))
        total += size
    before = F.broadcast(rows.sparkSession.createDataFrame(before, "part int, before long"))
    ordered = ordered.withColumn("part", part).join(before, "part")
    return ordered.select(*rows.columns, (F.col("before") + F.col("at") % (1 << 33)).cast("int").alias("id"))


def _in_rows(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """Both arrays in rows of about ``ROW_WORDS`` elements, cut only at some of ``ends``, the last of which ends the arrays."""
    cuts = np.searchsorted(ends, np.arange(ROW_WORDS, len(words), ROW_WORDS))
    offsets = pa.array(np.unique(np.concatenate([[0], ends[cuts], ends[-1:]])).astype(np.int32))
    columns = [pa.ListArray.from_arrays(offsets, pa.array(a.astype(np.int32))) for a in (words, starts)]
    return pa.record_batch(columns, ["words", "starts"])


def word_sequences(texts: DataFrame, words: DataFrame, limit: int) -> DataFrame:
    """The numbers of all texts' words, with -1 for rare words, breaks and the end of each text.

    ``words`` reaches the tasks whole if it has no more than ``limit`` rows; beyond that it is joined.
    """
    if words.count() > limit:
        split = F.split(F.regexp_replace("text", BREAKS, " . "), "[\\x20\\x09]+")
        places = texts.withColumn("text_id", F.monotonically_increasing_id())
        places = places.select("lang", "text_id", F.posexplode(split).alias("at", "word"))
        found = places.where("word <> ''").join(words.select("lang", "word", "id"), ["lang", "word"], "left")
        found = found.groupBy("text_id").agg(F.sort_array(F.collect_list(F.struct("at", F.coalesce("id", F.lit(-1)).alias("id")))).alias("w"))
        row = F.concat("w.id", F.array(F.lit(-1)))
        return found.select(row.alias("words"), row.alias("starts"))
    known = words.orderBy("id").select("lang", "word", "id").toArrow()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique():
                of_lang = known.filter(pc.equal(known["lang"], lang))
                ids = np.append(of_lang["id"].to_numpy(), -1).astype(np.int32)
                text = batch.filter(pc.equal(batch.column(0), lang)).column(1)
                text = pc.binary_join_element_wise(pc.replace_substring_regex(text, BREAKS, " . "), "", " . ")  # texts end with a break
                coded = pc.ascii_split_whitespace(text).flatten().dictionary_encode()
                place = pc.index_in(coded.dictionary, of_lang["word"].combine_chunks()).fill_null(len(of_lang))
                row = ids[place.to_numpy()][coded.indices.to_numpy()]
                row = row[np.append(row[1:] >= 0, True) | (row >= 0)]  # one -1 in place of several
                yield _in_rows(row, row, np.flatnonzero(row < 0) + 1)

    return map_batches(texts.select("lang", "text"), encode, SEQUENCES)


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and phrase numbers of all rows of a batch, and the places where a known phrase starts."""
    words, starts = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (0, 1))
    return words, starts, np.flatnonzero(starts >= 0)


def pair_counts(sequences: DataFrame, length: int) -> DataFrame:
    """How often each known phrase of ``length`` words is followed by each word, if the last words are a known phrase too."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0

        def counted() -> pa.RecordBatch:
            left, right, n = tile_counts(*map(np.concatenate, zip(*parts)))
            return pa.record_batch([pa.array(left.astype(np.int32)), pa.array(right.astype(np.int32)), pa.array(n)], ["left", "right", "n"])

        for batch in batches:
            words, starts, at = _flat(batch)
            at = at[(words[at + length] >= 0) & (starts[at + 1] >= 0)]
            parts.append((starts[at], words[at + length]))
            size += len(at)
            if size >= GATHERED:
                yield counted()
                parts, size = [], 0
        if size:
            yield counted()

    return map_batches(sequences, count, PAIRS).groupBy("left", "right").agg(F.sum("n").alias("n"))


def longer_phrases(sequences: DataFrame, pairs: DataFrame, length: int, limit: int) -> DataFrame:
    """Sequences in which each start names a phrase of ``length + 1`` words by its number in ``pairs``.

    ``pairs`` reaches the tasks whole if it has no more than ``limit`` rows; beyond that it is joined.
    """
    if pairs.count() > limit:
        places = sequences.withColumn("text_id", F.monotonically_increasing_id())
        places = places.select("text_id", "words", F.posexplode("starts").alias("at", "left"))
        places = places.select("text_id", "at", "left", F.get("words", F.col("at") + length).alias("right"), F.get("words", "at").alias("word"))
        found = places.join(pairs.select("left", "right", "id"), ["left", "right"], "left")
        fields = F.struct("at", "word", F.coalesce("id", F.lit(-1)).alias("id"))
        found = found.groupBy("text_id").agg(F.sort_array(F.collect_list(fields)).alias("w"))
        return found.select(F.col("w.word").alias("words"), F.col("w.id").alias("starts"))
    known = pairs.select((F.col("left").cast("long") * (1 << 32) + F.col("right")).alias("key"), "id").orderBy("key").toArrow()
    keys, ids = np.append(known["key"].to_numpy(), -1), np.append(known["id"].to_numpy(), -1)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, starts, at = _flat(batch)
            wanted = starts[at] << 32 | words[at + length]
            place = np.searchsorted(keys[:-1], wanted)
            found = np.full(len(words), -1)
            found[at] = np.where(keys[place] == wanted, ids[place], -1)
            at = at[found[at] >= 0]
            # Only the phrases themselves and the word after each are needed from now on.
            edges = np.bincount(at, minlength=len(words) + 1)
            edges[: len(words) + 1] -= np.bincount(at + length + 2, minlength=len(words) + 1)[: len(words) + 1]
            kept = np.cumsum(edges)[:-1] > 0
            last = (words < 0) | ~np.append(kept[1:], False)  # no phrase goes on after these
            yield _in_rows(words[kept], found[kept], np.flatnonzero(last[kept]) + 1)

    return map_batches(sequences, extend, SEQUENCES)


def _joined(words: Column, first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice(words, first, count), " ")


def phrase_counts(documents: DataFrame, longest: int, least: int, limit: int = BROADCAST_ITEMS) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``longest`` words that occur ``least`` times or more, and each language's number of words.

    The first table has ``lang``, ``phrase``, ``size`` and ``n``, the second ``lang`` and ``total``.
    """
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.translate(F.coalesce("text", F.lit("")), letters, letters.lower())
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), text.alias("text"))
    word = F.explode(F.split("text", "[\\x20\\x09-\\x0D.,;:!?]+")).alias("word")
    counts = materialize(texts.select("lang", word).where("word <> ''").groupBy("lang", "word").agg(F.count("*").alias("n")), "word-counts")
    words = materialize(numbered(counts.where(F.col("n") >= least), "word-order"), "words")
    known = words.select("id", "lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "n")
    phrases, sequences = [known], materialize(word_sequences(texts, words, limit), "sequences")
    for length in range(1, longest):
        pairs = materialize(pair_counts(sequences, length).where(F.col("n") >= least), "pairs")
        pairs = materialize(numbered(pairs, "pair-order"), "numbered-pairs")
        if length + 1 < longest:
            sequences = materialize(longer_phrases(sequences, pairs, length, limit), "sequences")
        first = known.select(F.col("id").alias("left"), "lang", "phrase")
        longer = pairs.join(first, "left").join(words.select(F.col("id").alias("right"), "word"), "right")
        known = longer.select("id", "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), F.lit(length + 1).alias("size"), "n")
        known = materialize(known, "phrases")
        phrases.append(known)
    every = phrases[0]
    for more in phrases[1:]:
        every = every.union(more)
    return every.drop("id"), counts.groupBy("lang").agg(F.sum("n").alias("total"))


def collocations(
    documents: DataFrame, top: int, longest: int = 5, least: int = 100, covered: int = 100, limit: int = BROADCAST_ITEMS
) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how much more often they occur than by chance.

    Letters A to Z are lower-cased; a phrase does not cross a line break or one of
    ``.,;:!?``.  A phrase that occurs ``a`` times is cut in two; with ``l`` and ``r``
    occurrences of the parts among ``n`` words, its score is floor(1000 * a * n / (l * r)),
    the least of all cuts.  Phrases under ``least`` occurrences are left out, and those
    inside a longer one that has at least ``covered`` per cent of their occurrences.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.  Null
    texts count as empty, a null language as ``und``; every row counts, also those of
    repeated ids.  An empty table gives an empty result.
    """
    phrases, totals = phrase_counts(documents, longest, least, limit)
    words, size = F.split("phrase", " "), F.col("size")
    found = phrases.where("size > 1").withColumnRenamed("n", "a")

    inner = F.explode(F.sequence(F.lit(2), size - 1)).alias("part_size")
    parts = found.where("size > 2").select("lang", "phrase", "size", "a", inner)
    parts = parts.select("lang", "phrase", "a", "part_size", F.explode(F.sequence(F.lit(1), size - F.col("part_size") + 1)).alias("first"))
    longer = parts.groupBy("lang", _joined(words, F.col("first"), F.col("part_size")).alias("phrase")).agg(F.max("a").alias("longer"))
    found = found.join(longer, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * covered, F.lit(True)))

    cuts = found.select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"first": _joined(words, 1, F.col("k")), "rest": _joined(words, F.col("k") + 1, size)})
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    cuts = cuts.join(F.broadcast(totals), "lang")
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "l", "r", "total")}
    cuts = cuts.withColumns({"above": exact["a"] * exact["total"] * 1000, "below": exact["l"] * exact["r"]})
    cuts = cuts.withColumn("score", F.expr("above div below"))
    worst = cuts.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = worst.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"
    )
