"""Toxicity by a factorization machine over hashed terms.

Each term has a weight and a short vector; the product of two terms' vectors
adds what they mean together, such as an insult next to the mention of a group,
which a sum of single weights cannot tell.  Terms are the distinct words of a
text and their first letters, so that inflected forms share what is learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from dayloom.llm.labelled import is_held_out, training_texts
from dayloom.llm.tables import map_batches
from dayloom.llm.words import long_lists, mix, words_of

TRAINING_ROWS = 20_000
BITS = 18
STEMS = (6, 8)  # bytes
PAIRED = 2048  # so many of the most frequent terms are also examined in pairs


def terms(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct hashed terms of each text, from 0 below 2**18; none for null or empty texts."""
    for words in words_of(column, fold=True, signs=False):
        hashes = [words.hashes]
        for size in STEMS:
            hashes.append(mix(words.prefixes(size) + np.uint64(size)))
        buckets = np.array(hashes) >> np.uint64(64 - BITS)
        for a, b in zip(words.offsets, words.offsets[1:]):
            yield np.unique(buckets[:, a:b]).astype(np.int64)


@dataclass
class Machine:
    """Weights and vectors by term."""

    start: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, found: np.ndarray) -> float:
        """Probability of label 1 for one text's terms."""
        found = found[self.weights[found] != 0]
        vectors = self.vectors[found]
        pairs = (vectors.sum(axis=0) ** 2 - (vectors**2).sum(axis=0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.start + self.weights[found].sum() + pairs, -50, 50))))


def _telling_pairs(flat: np.ndarray, rows: np.ndarray, labels: np.ndarray, share: np.ndarray, often: np.ndarray) -> np.ndarray:
    """Terms among ``often`` of which two together tell more about the label than both by themselves.

    ``share`` is each term's share of label 1.  A pair's share tells nothing new between
    those of its terms, which say the same then, and the sum of what sets them apart from
    all texts.
    """
    place = np.full(1 << BITS, -1)
    place[often] = np.arange(len(often))
    use = place[flat] >= 0
    term, row = place[flat][use], rows[use]
    both, ones = np.zeros((2, len(often), len(often)), np.float32)
    for first in range(0, len(labels), 2000):
        start, end = np.searchsorted(row, (first, first + 2000))
        texts = np.zeros((min(2000, len(labels) - first), len(often)), np.float32)
        texts[row[start:end] - first, term[start:end]] = 1
        both += texts.T @ texts
        toxic = texts[labels[first : first + 2000] == 1]
        ones += toxic.T @ toxic
    one, other = share[often][:, None], share[often]
    sides = np.broadcast_arrays(one, other, one + other - labels.mean())
    found = ones / np.maximum(both, 1)
    expected = np.clip(found, np.clip(np.min(sides, axis=0), 0.01, 0.99), np.clip(np.max(sides, axis=0), 0.01, 0.99))
    surprise = np.abs(ones - both * expected) / np.sqrt(both * expected * (1 - expected) + 1)
    np.fill_diagonal(surprise, 0)
    return often[surprise.max(axis=1, initial=0) > 7]


def learned(texts: list[np.ndarray], labels: np.ndarray, size: int = 4, keep: int = 4096, rounds: int = 60) -> Machine:
    """Fit a machine to the terms of some texts; without both labels, the score is constant.

    Only the ``keep`` terms whose share differs most surely between the labels get
    weights, and terms that tell in pairs, so that long texts do not gather chance
    weights of rare words.
    """
    width = 1 << BITS
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    machine = Machine(float(np.log(share / (1 - share))), np.zeros(width, np.float32), np.zeros((width, size), np.float32))
    if len(np.unique(labels)) < 2:
        return machine
    lengths = np.array([len(t) for t in texts])
    flat, rows = np.concatenate(texts), np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    held = np.bincount(flat, minlength=width)
    ones = np.bincount(flat, labels[rows], width)
    surprise = np.abs(ones - held * labels.mean()) / np.sqrt(held * labels.mean() * (1 - labels.mean()) + 1)
    chosen = np.flatnonzero((held >= 3) & (surprise > 4.5))
    chosen = chosen[np.argsort(-surprise[chosen], kind="stable")[:keep]]
    often = np.argsort(-held, kind="stable")[:PAIRED]
    often = often[held[often] >= 3]
    chosen = np.union1d(chosen, _telling_pairs(flat, rows, labels, ones / np.maximum(held, 1), often))
    place = np.full(width, -1)
    place[chosen] = np.arange(len(chosen))
    use = place[flat] >= 0
    term, row = place[flat][use], rows[use]

    rng = np.random.default_rng(0)
    start, weights = machine.start, np.zeros(len(chosen))
    vectors = rng.normal(0, 0.01, (len(chosen), size))
    squares = [np.full_like(weights, 1e-3), np.full_like(vectors, 1e-3)]
    total = lambda values, where, n: np.stack([np.bincount(where, v, n) for v in values.T], axis=1)
    for _ in range(rounds):  # whole passes with a step for each parameter that shrinks as it is used
        sums = total(vectors[term], row, len(texts))
        pairs = (sums**2 - total(vectors[term] ** 2, row, len(texts))).sum(axis=1) / 2
        raw = start + np.bincount(row, weights[term], len(texts)) + pairs
        wrong = 1 / (1 + np.exp(-np.clip(raw, -50, 50))) - labels
        slopes = [
            np.bincount(term, wrong[row], len(chosen)) + 0.5 * weights,
            total(wrong[row, None] * (sums[row] - vectors[term]), term, len(chosen)) + 0.5 * vectors,
        ]
        start -= 0.5 * wrong.mean()
        for values, slope, square in zip((weights, vectors), slopes, squares):
            square += slope**2
            values -= 0.3 * slope / np.sqrt(square)
    machine.start = float(start)
    machine.weights[chosen], machine.vectors[chosen] = weights, vectors
    return machine


def trained(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Machine:
    """Learn ``labels.toxic`` from up to ``rows`` labelled documents that are not held out."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = long_lists(list(terms(batch.column(0)))).cast(pa.list_(pa.int32()))
            yield pa.record_batch([found, batch.column(1)], ["terms", "label"])

    known = map_batches(
        training_texts(documents, labels, "toxic", rows), describe, "terms array<int>, label double"
    ).toArrow()
    texts = [t.values.to_numpy() for t in known["terms"]]
    return learned(texts, known["label"].to_numpy())


def toxicity_scores(documents: DataFrame, machine: Machine) -> DataFrame:
    """Score each text from 0 to 1: ``doc_id``, ``held_out`` and ``score``; a text without known terms gets the base rate."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([machine.score(t) for t in terms(batch.column(1))], pa.float64())
            yield pa.record_batch([batch.column(0), scores], ["doc_id", "score"])

    found = map_batches(documents.select(F.col("doc_id").cast("long"), "text"), score, "doc_id long, score double")
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score")
