"""Vantage-point search against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dayloom.llm import neighbours
from dayloom.llm.neighbours import nearest_vectors


def exact(rows, wanted, k):
    rows = [(i, np.array(v, dtype=float)) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    out = {}
    for q, a in rows:
        if q in wanted:
            near = sorted((-float((a * b).sum()), i) for i, b in rows if i != q and len(a) == len(b))
            out[q] = [(i, -s) for s, i in near[:k]]
    return out


def gather(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_exact_at_factor_one(spark, monkeypatch):
    """Made-up vectors: whole numbers with many ties, repeated ones, and unusable ones."""
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 700)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 60)
    rng = np.random.default_rng(1)
    rows = [rng.integers(-4, 5, 6).astype(float).tolist() for _ in range(2000)] + [[1.0] * 6] * 90
    rows += [None, [], [0.0] * 6, [None, *[1.0] * 5], [float("nan")] * 6, [float("inf")] * 6, [2.0, 1.0], [3.0, 1.0]]
    rows = [(i, v) for i, v in enumerate(rows)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, block string").repartition(4)
    queries = table.where("vec_id % 20 = 0 or vec_id > 2080")
    wanted = {i for i, _ in rows if i % 20 == 0 or i > 2080}
    expected = {q: near for q, near in exact(rows, wanted, 20).items() if near}
    assert gather(nearest_vectors(table, queries, 20, factor=1)) == expected


def test_recall_of_landed_vectors(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    rows = [tuple(r) for r in table.select("vec_id", "embedding").collect()]
    wanted = exact(rows, {i for i, _ in rows if i % 20 == 0}, 20)
    found = gather(nearest_vectors(table, table.where(F.col("vec_id") % 20 == 0)))
    hits = sum(len({i for i, _ in wanted[q]} & {i for i, _ in found[q]}) for q in wanted)
    assert hits >= 0.95 * sum(map(len, wanted.values()))


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_too_few_vectors(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert nearest_vectors(table, table).count() == 0


def test_many_ties(spark):
    """Made-up vectors, all different, whose first number alone meets the query's: the smallest ids win."""
    rows = [(i, [1.0, float(i), float(-i * i)]) for i in range(1, 400)] + [(0, [0.5, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    found = gather(nearest_vectors(table, table.where("vec_id = 0"), 20, factor=1))
    assert found == {0: [(i, 0.5) for i in range(1, 21)]}
