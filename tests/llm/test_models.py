"""Held-out accuracy of the quality and toxicity models, and their odd inputs."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from dayloom.llm import quality, toxicity

ODD = [(-1, None), (-2, ""), (-3, " \n"), (-4, "x " * 200_000), (-5, "x" * 500_000), (-6, "é")]


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    return docs, spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")


def accuracy(found, labels, cut):
    truth = {r[0]: r[1] for r in labels.collect()}
    pairs = [(r.score >= cut, truth[r.doc_id]) for r in found if r.held_out and truth.get(r.doc_id) is not None]
    rate = lambda want: np.mean([bool(p) == bool(y) for p, y in pairs if y == want])
    return rate(1), rate(0)


def check_rows(rows, found):
    assert sorted(r.doc_id for r in found) == sorted(rows)
    assert all(0 <= r.score <= 1 and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)


@pytest.mark.parametrize(
    ("train", "scores", "label", "cut", "least"),
    [
        (quality.trained, quality.quality_scores, "quality", 0.3, (0.98, 0.95)),
        (toxicity.trained, toxicity.toxicity_scores, "toxic", 0.5, (0.8, 0.99)),
    ],
)
def test_held_out_accuracy(spark, tables, train, scores, label, cut, least):
    docs, labels = tables
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(ODD, "doc_id long, text string"))
    found = scores(rows, train(docs, labels)).collect()
    check_rows([r.doc_id for r in rows.select("doc_id").collect()], found)
    ones, zeros = accuracy(found, labels.select("doc_id", label), cut)
    assert ones >= least[0] and zeros >= least[1]


@pytest.mark.parametrize("module", [quality, toxicity])
def test_no_labels(spark, module):
    """Without labels, or with none that differ, every text gets the same score."""
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    labels = spark.createDataFrame([(-4, None, None), (-5, 1, 1)], "doc_id long, quality int, toxic int")
    scores = module.quality_scores if module is quality else module.toxicity_scores
    for known in (labels, labels.limit(0)):
        assert len({r.score for r in scores(docs, module.trained(docs, known)).collect()}) == 1
    assert scores(docs.limit(0), module.trained(docs, labels)).count() == 0


def test_pairs_of_terms():
    """Made-up texts that are toxic only when an insult and a group meet; single weights cannot tell."""
    rng = np.random.default_rng(0)
    rows, labels = [], []
    for i in range(4000):
        insult, group = i % 2, i // 2 % 2
        words = [f"w{rng.integers(50)}" for _ in range(12)] + ["fools"] * insult + ["Northerners"] * group
        rows.append(" ".join(rng.permutation(words)))
        labels.append(float(insult and group))
    found = list(toxicity.terms(pa.array(rows)))
    machine = toxicity.learned(found[:3000], np.array(labels[:3000]))
    scores = np.array([machine.score(t) for t in found[3000:]])
    assert ((scores >= 0.5) == labels[3000:]).mean() > 0.99


def test_exactly_one_of_two_words():
    """Made-up texts that are toxic with one of two words but not with both: neither word tells anything by itself."""
    rng = np.random.default_rng(0)
    rows, labels = [], []
    for i in range(4000):
        one, other = i % 2, i // 2 % 2
        rows.append(" ".join([f"w{rng.integers(50)}" for _ in range(12)] + ["fools"] * one + ["Northerners"] * other))
        labels.append(float(one != other))
    found = list(toxicity.terms(pa.array(rows)))
    machine = toxicity.learned(found[:3000], np.array(labels[:3000]))
    scores = np.array([machine.score(t) for t in found[3000:]])
    assert ((scores >= 0.5) == labels[3000:]).mean() > 0.99


def test_score_is_the_sum_over_pairs():
    rng = np.random.default_rng(1)
    width = 1 << toxicity.BITS
    machine = toxicity.Machine(-0.3, rng.normal(0, 0.2, width), rng.normal(0, 0.2, (width, 4)))
    for size in (0, 1, 2, 30):
        found = rng.choice(width, size, replace=False)
        raw = machine.start + sum(machine.weights[t] for t in found)
        raw += sum(machine.vectors[a] @ machine.vectors[b] for i, a in enumerate(found) for b in found[:i])
        assert abs(machine.score(found) - 1 / (1 + np.exp(-raw))) < 1e-9
