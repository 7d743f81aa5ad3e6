"""The Jaccard join against all pairs compared one by one."""

import random

import pytest

from dayloom.llm.jaccard import similar_groups


def brute_force(rows, length, percent):
    """(doc_id, n_shingles, component_id) from sets of word tuples."""
    sets = {}
    for doc, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]
        grams = {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}
        sets[doc] = grams or ({tuple(words)} if words else set())
    group = {d: d for d in sets}
    ids = sorted(sets)
    holders = {}
    for d in ids:
        for g in sets[d]:
            holders.setdefault(g, []).append(d)
    for a in ids:
        near = {b for g in sets[a] for b in holders[g] if b > a}
        for b in near:
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return sorted((d, len(sets[d]), group[d]) for d in ids)


def edited(words, changes, rng):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def made_up_rows():
    """Made-up texts: groups of near copies with few or many edits, shared passages, odd texts."""
    rng = random.Random(7)
    rows = []
    passage = [f"p{i}" for i in range(30)]
    for _ in range(12):
        base = [f"v{rng.randrange(400)}" for _ in range(rng.randrange(30, 160))]
        rows += [edited(base, rng.randrange(5), rng) for _ in range(25)]
        rows.append(" ".join([*passage, *base[:40]]))
    rows += [None, "", " \t\n", "one", "ONE", "One two", "one  two\n", "x " * 3000, "x " * 2000, "É é", "é é", "a\x0bb\x0cc d", "A b c\td"]
    rows += rows[:40]
    rng.shuffle(rows)
    return [(i * 3 + 1, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize(("length", "percent"), [(4, 85), (5, 80)])
def test_groups_equal_brute_force(spark, made_up_rows, length, percent):
    docs = spark.createDataFrame([(d, t, "x") for d, t in made_up_rows], "doc_id long, text string, component string")
    found = similar_groups(docs.repartition(5), length, percent)
    assert sorted(map(tuple, found.collect())) == brute_force(made_up_rows, length, percent)


def test_landed_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, similar_groups(docs, 4, 85).collect())) == brute_force(rows, 4, 85)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_groups(docs).count() == 0
