"""Removal of repeated passages against a plain loop over all windows."""

import hashlib
import random

import pytest

from dayloom.llm.repeats import without_repeats


def brute_force(rows, length):
    texts = {d: (t or "").encode().split() for d, t in rows}
    first = {}
    for d in sorted(texts):
        for i in range(len(texts[d]) - length + 1):
            first.setdefault(tuple(texts[d][i : i + length]), d)
    out = []
    for d, words in texts.items():
        gone = set()
        for i in range(len(words) - length + 1):
            if first[tuple(words[i : i + length])] < d:
                gone.update(range(i, i + length))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((d, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def run(docs, length):
    columns = ("doc_id", "n_words", "n_removed", "kept_sha256")
    return sorted(map(tuple, without_repeats(docs, length).select(*columns).collect()))


@pytest.mark.parametrize("length", [2, 7, 50])
def test_equals_brute_force(spark, length):
    """Made-up texts that share passages, some with edits, some repeating themselves."""
    rng = random.Random(length)
    passages = [[f"w{rng.randrange(60)}" for _ in range(rng.randrange(1, 140))] for _ in range(25)]
    rows = [None, "", " ", "a", "x " * 400, "x " * 300, "a b " * 200, "B a " * 100, "é è " * 80, "é è " * 90]
    for _ in range(120):
        words = [w for _ in range(rng.randrange(6)) for w in rng.choice(passages)]
        for _ in range(rng.randrange(3)):
            if words:
                words[rng.randrange(len(words))] = "new"
        rows.append(rng.choice([" ", "\n", "  "]).join(words))
    rows = [(i * 2, t) for i, t in enumerate(rows + rows[:20])]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, start int").repartition(4)
    assert run(docs, length) == brute_force(rows, length)


def test_landed_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert run(docs, 50) == brute_force(rows, 50)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("words", [25, 31, 32, 33, 49, 50])
def test_one_short_text_in_its_partition(spark, words):
    rows = [(1, " ".join(f"w{i}" for i in range(words)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert run(docs, 50) == brute_force(rows, 50)
