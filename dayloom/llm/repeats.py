"""Removal of long word passages that an earlier document already holds.

The windows of ``length`` consecutive words are the edges of a De Bruijn graph.
Neighbouring windows that hold the same anchor (the n-gram of smallest hash in
them) form a path, and each path is kept as one row: its anchor, the hash of all
its words and its source coordinates.  An anchor that is always followed and
preceded by the same words is a path without branches, judged as a whole through
one join.  Where contents branch, the words are read again at the coordinates of
one path for each distinct content, and windows are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from dayloom.llm.tables import attach, map_batches
from dayloom.llm.words import Words, long_lists, words_of
from dayloom.session import materialize

PATHS = "doc_id long, start array<long>, windows array<long>, anchor array<long>, content array<long>"


def window_anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``length`` words its smallest n-gram hash, and the first window of each text."""
    size = max(1, 2 * length // 5)
    span = length - size + 1  # n-grams in a window
    counts = np.maximum(np.diff(words.offsets) - length + 1, 0)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    if not firsts[-1]:
        return np.zeros(0, np.uint64), firsts
    grams, offsets = words.ngrams(size)
    least, reach = grams, 1
    while 2 * reach <= span:
        least = np.minimum(least[: len(least) - reach], least[reach:])
        reach *= 2
    rest = span - reach
    if rest:
        least = np.minimum(least[: len(least) - rest], least[rest:])
    at = np.arange(firsts[-1]) + np.repeat(offsets[:-1] - firsts[:-1], counts)
    return least[at], firsts


def paths(documents: DataFrame, length: int) -> DataFrame:
    """Every text's windows as paths: first window, number of windows, anchor and hash of all words."""

    def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[], [], [], []]
            for words in words_of(batch.column(1)):
                anchors, firsts = window_anchors(words, length)
                new = np.ones(len(anchors), dtype=bool)
                new[1:] = anchors[1:] != anchors[:-1]
                new[firsts[:-1][np.diff(firsts) > 0]] = True
                begin = np.flatnonzero(new)
                windows = np.diff(np.append(begin, len(anchors)))
                text = np.searchsorted(firsts, begin, "right") - 1
                start = begin - firsts[text]
                word = start + words.offsets[text]
                content = words.spans(word, word + windows + length - 1)
                cuts = np.searchsorted(text, np.arange(1, len(words)))
                for column, values in zip(columns, (start, windows, anchors[begin], content)):
                    column += np.split(values, cuts)
            yield pa.record_batch(
                [batch.column(0), *map(long_lists, columns)], ["doc_id", "start", "windows", "anchor", "content"]
            )

    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), compact, PATHS)


def branching_windows(documents: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The single windows at ``places`` (doc_id, places array of start, windows, anchor), read from the texts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(2)
            limits = wanted.offsets.to_numpy() - wanted.offsets[0].as_py()
            start, windows, anchor = (x.to_numpy(zero_copy_only=False) for x in wanted.flatten().flatten())
            for words in words_of(batch.column(1)):
                docs = np.arange(words.first, words.first + len(words))
                counts = limits[docs + 1] - limits[docs]
                rows = slice(limits[words.first], limits[words.first + len(words)])
                each = windows[rows]
                step = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
                at = np.repeat(start[rows], each) + step
                first = np.repeat(np.repeat(words.offsets[:-1], counts), each) + at
                doc = batch.column(0).take(pa.array(np.repeat(np.repeat(docs, counts), each)))
                hashes = words.spans(first, first + length).view(np.int64)
                yield pa.record_batch(
                    [doc, pa.array(at), pa.array(np.repeat(anchor[rows], each)), pa.array(hashes)],
                    ["doc_id", "start", "anchor", "content"],
                )

    texts = attach(documents.select(F.col("doc_id").cast("long"), "text"), places, "doc_id", "inner", "places")
    return map_batches(texts, read, "doc_id long, start long, anchor long, content long")


def repeated_spans(documents: DataFrame, length: int = 50) -> DataFrame:
    """Word spans whose every window of ``length`` words also starts in a document of smaller id.

    Returns ``doc_id``, ``start`` (first word, from 0), ``words`` and ``source_id``,
    the smallest id that holds the same words.  Spans of one document may overlap.
    Texts that are null or shorter than a window have none.
    """
    found = materialize(paths(documents, length), "paths")
    each = found.select("doc_id", F.explode(F.arrays_zip("start", "windows", "anchor", "content")).alias("p")).select(
        "doc_id", "p.*"
    )
    anchors = each.groupBy("anchor").agg(
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        (F.min("content") != F.max("content")).alias("branches"),
    )
    anchors = materialize(anchors.where("first < last").select("anchor", "first", "branches"), "anchors")
    shared = materialize(each.join(anchors, "anchor"), "shared")

    contents = shared.where("branches").groupBy("anchor", "content").agg(F.min("doc_id").alias("holder"))
    contents = materialize(contents, "contents")
    branched = materialize(shared.where("branches").join(contents, ["anchor", "content"]), "branched")
    places = branched.where("doc_id = holder").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows", "anchor")).alias("places")
    )
    single = materialize(branching_windows(documents, materialize(places, "places"), length), "windows")
    known = single.groupBy("anchor", "content").agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last"))
    known = materialize(known.where("source_id < last").drop("last"), "known")

    span = (F.col("windows") + F.lit(length - 1)).alias("words")
    whole = shared.where("not branches and first < doc_id").select("doc_id", "start", span, F.col("first").alias("source_id"))
    copied = branched.where("holder < doc_id").select("doc_id", "start", span, F.col("holder").alias("source_id"))
    parts = single.join(known, ["anchor", "content"]).where("source_id < doc_id")
    return whole.union(copied).union(parts.select("doc_id", "start", F.lit(length).cast("long"), "source_id"))


def without_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """Each text without the words of its ``repeated_spans``.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the kept words
    joined by one space) and ``kept_sha256`` of it.  ``documents`` has ``doc_id``
    (not null, once each) and ``text``; null counts as empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).fill_null("").cast(pa.large_binary())
            counts, removed, kept = [], [], []
            for text, spans in zip(texts, batch.column(2)):
                words = text.as_py().split()
                counts.append(len(words))
                if spans.is_valid:
                    start, size = (x.to_numpy() for x in spans.values.flatten())
                    edges = np.bincount(start, minlength=len(words) + 1) - np.bincount(start + size, minlength=len(words) + 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            digests = pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string())
            yield pa.record_batch(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()), digests],
                ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"],
            )

    spans = repeated_spans(documents, length).groupBy("doc_id")
    spans = materialize(spans.agg(F.collect_set(F.struct("start", "words")).alias("spans")), "spans")
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(spans, "doc_id", "left")
    return map_batches(
        texts, cut, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"
    )
