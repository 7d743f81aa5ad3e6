import math

import pytest

from dayloom.llm.mixing import mixed_copies


def targets(sizes, weights=(5, 2, 1), share=1.5, limit=2):
    """Share by weight, stop full sources, and share the rest again until none is over."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = share * sum(sizes.values()), set()
    while True:
        left = total - sum(limit * sizes[s] for s in full)
        parts = sum(weight[s] for s in names if s not in full)
        out = {s: limit * sizes[s] if s in full else left * weight[s] / parts for s in names}
        over = {s for s in names if s not in full and out[s] > limit * sizes[s]}
        if not over:
            return out
        full |= over


def check(rows, found):
    words = {d: len((t or "").encode().split()) for d, t, _ in rows}
    sizes = {}
    for d, _, s in rows:
        sizes[s] = sizes.get(s, 0) + words[d]
    wanted = targets(sizes)
    assert {r.doc_id: r.size for r in found} == words
    taken = dict.fromkeys(sizes, 0)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(wanted[r.source])
        each = r.target / r.source_size if r.source_size else 0
        assert r.taken == r.copies * r.size and math.floor(each) <= r.copies <= math.ceil(each)
        taken[r.source] += r.taken
    largest = max(words.values(), default=0)
    for s in sizes:
        assert abs(taken[s] - wanted[s]) <= 2 * largest + 0.02 * wanted[s]


def test_made_up_sources(spark):
    """Made-up texts: a source with most words, an empty one, a null one, copies and odd texts."""
    rows = [(i, "w " * (i % 37), "big") for i in range(900)] + [(1000 + i, "a\tb\x0bc\n" * i, f"s{i % 5}") for i in range(60)]
    rows += [(2000, None, "none"), (2001, "", "none"), (2002, "one", None), (2003, "two words", None), (2004, "ü é", "é")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, size int").repartition(3)
    found = mixed_copies(docs).collect()
    check(rows, found)
    assert sorted(found) == sorted(mixed_copies(docs.repartition(7)).collect())


def test_landed_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    check([tuple(r) for r in docs.select("doc_id", "text", "source").collect()], mixed_copies(docs).collect())


def test_empty_table(spark):
    assert mixed_copies(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
