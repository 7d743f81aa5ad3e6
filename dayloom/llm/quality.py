"""Document quality by gradient-boosted trees over statistics of the text.

Trees are grown on histograms of a bounded sample of labelled documents.  All of
them are kept in flat arrays, level by level, so that numpy moves every document
down every tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from dayloom.llm.labelled import is_held_out, training_texts
from dayloom.llm.tables import map_batches
from dayloom.llm.words import words_of

TRAINING_ROWS = 20_000
BINS = 64
_CLASSES = (
    lambda c: "A" <= c <= "Z",
    lambda c: "a" <= c <= "z",
    lambda c: "0" <= c <= "9",
    lambda c: c in ".,;:!?'\"()-",
    lambda c: c in "#$%&*+/<=>@[\\]^_`{|}~",
    lambda c: c > "\x7f",
    lambda c: c == "\n",
)
_CLASS = np.array([[test(chr(b)) for b in range(256)] for test in _CLASSES])


def statistics(column: pa.Array) -> np.ndarray:
    """Statistics of each text, one row per text; all zero for texts without words.

    Sizes in bytes and words, bytes per word, shares of kinds of characters, words
    per line, how evenly long words are, and how many words and word triples differ.
    """
    blocks = [np.zeros((0, len(_CLASSES) + 7))]
    for words in words_of(column):
        size, count = np.diff(words.texts), np.diff(words.offsets)
        spread = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[words.offsets])
        length = (words.ends - words.starts).astype(float)
        shares = [np.diff(np.concatenate([[0], np.cumsum(c[words.data])])[words.texts]) for c in _CLASS]
        per_byte, per_word = np.maximum(size, 1), np.maximum(count, 1)
        mean = spread(length) / per_word
        triples, at = words.ngrams(3)
        differ = np.array([len(np.unique(words.hashes[a:b])) for a, b in zip(words.offsets, words.offsets[1:])])
        apart = np.array([len(np.unique(triples[a:b])) for a, b in zip(at, at[1:])])
        rows = [np.log1p(size), np.log1p(count), mean, np.sqrt(np.maximum(spread(length**2) / per_word - mean**2, 0))]
        rows += [s / per_byte for s in shares] + [count / (shares[-1] + 1), differ / per_word, apart / np.maximum(np.diff(at), 1)]
        blocks.append(np.where(count > 0, np.array(rows), 0).T)
    return np.concatenate(blocks)


@dataclass
class Trees:
    """Boosted trees of one depth: feature and cut of each inner node by level, and leaf values."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    start: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        if not len(rows):
            return np.zeros(0)
        trees, inner = np.arange(len(self.cuts)), self.cuts.shape[1]
        node = np.zeros((len(rows), len(trees)), dtype=int)
        for _ in range(int(np.log2(inner + 1))):
            at = rows[np.arange(len(rows))[:, None], self.features[trees, node]]
            node = 2 * node + 1 + (at > self.cuts[trees, node])
        return 1 / (1 + np.exp(-self.start - self.leaves[trees, node - inner].sum(axis=1)))


def grown(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15) -> Trees:
    """Boost trees for log loss; without rows or with one label alone, the score is constant."""
    rate_of_ones = (labels.sum() + 0.5) / (len(labels) + 1)
    start, inner = float(np.log(rate_of_ones / (1 - rate_of_ones))), 2**depth - 1
    model = Trees(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
    if len(np.unique(labels)) < 2:
        return model
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    bins = np.array([np.searchsorted(e, r) for e, r in zip(edges.T, rows.T)])
    held, raw = bins + BINS * np.arange(len(bins))[:, None], np.full(len(rows), start)
    width = BINS * len(bins)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-raw))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), dtype=int)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            at = (held + width * (node - first)).ravel()
            sums = [np.bincount(at, np.tile(v, len(bins)), nodes * width).reshape(nodes, -1, BINS).cumsum(2) for v in (slope, curve)]
            (left, weight), (total, heavy) = sums, [s[:, :, -1:] for s in sums]
            gain = left**2 / (weight + 1) + (total - left) ** 2 / (heavy - weight + 1) - total**2 / (heavy + 1)
            gain[(weight < 1) | (heavy - weight < 1)] = 0
            best = gain[:, :, :-1].reshape(nodes, -1).argmax(axis=1)
            feature, cut = np.divmod(best, BINS - 1)
            useful = gain[np.arange(nodes), feature, cut] > 0
            model.features[tree, first : first + nodes] = feature
            model.cuts[tree, first : first + nodes] = np.where(useful, edges[cut, feature], np.inf)
            which = node - first
            node = 2 * node + 1 + ((bins[feature[which], np.arange(len(rows))] > cut[which]) & useful[which])
        leaf = node - inner
        values = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        model.leaves[tree] = values
        raw += values[leaf]
    return model


def trained(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Learn ``labels.quality`` from up to ``rows`` labelled documents that are not held out."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(list(statistics(batch.column(0))), pa.list_(pa.float64()))
            yield pa.record_batch([values, batch.column(1)], ["statistics", "label"])

    known = map_batches(
        training_texts(documents, labels, "quality", rows), describe, "statistics array<double>, label double"
    )
    known = known.toArrow().combine_chunks()
    width = len(_CLASSES) + 7
    values = np.concatenate([np.zeros(0), *(c.flatten().to_numpy() for c in known["statistics"].chunks)])
    return grown(values.reshape(-1, width), known["label"].to_numpy())


def quality_scores(documents: DataFrame, model: Trees) -> DataFrame:
    """Score each text from 0 to 1: ``doc_id``, ``held_out`` and ``score``.

    Null, empty and blank texts all have the statistics zero and get the same score.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.scores(statistics(batch.column(1))))
            yield pa.record_batch([batch.column(0), scores], ["doc_id", "score"])

    found = map_batches(documents.select(F.col("doc_id").cast("long"), "text"), score, "doc_id long, score double")
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score")
