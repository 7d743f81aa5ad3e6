"""Collocations against plain counting."""

import random
import re
from collections import Counter

import numpy as np

from dayloom.llm.collocations import ROW_WORDS, collocations, longer_phrases, tile_counts, word_sequences

SCHEMA = "doc_id long, text string, lang string, word string, n int"


def plain(rows, top, longest, least, covered):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang or "und", *words[i : i + size]) for i in range(len(words) - size + 1))
    found = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    inside = {}
    for phrase, a in found.items():
        lang, *words = phrase
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = (lang, *words[i : i + size])
                inside[part] = max(a, inside.get(part, 0))
    out = {}
    for (lang, *words), a in found.items():
        if 100 * inside.get((lang, *words), 0) >= covered * a:
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
            cuts.append((1000 * a * totals[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, some in out.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(some)[:top], 1)
    )


def made_up_rows():
    """Random words of a few letters with signs, breaks and white space between them."""
    rng = random.Random(4)
    words = ["the", "The", "of", "a", "é", "É", "don't", "x\x85y", "new", "york", "city", "hall", "b", "c\x1cd", "日本"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\r\n", " ! ", "\x0b", " - "]
    rows = []
    for i in range(300):
        chosen = rng.choices(words, weights=range(len(words), 0, -1), k=rng.randrange(60))
        text = "".join(w + rng.choice(gaps) for w in chosen) + rng.choice(["", "new york city hall", "New York city", ". "])
        rows.append((i, text, rng.choice(["en", "en", "de", None, "und"])))
    return rows + [(1, None, "en"), (2, "", None), (3, " \n", "fr"), (4, "the end " * 3000, "en"), (4, "alone", "it")]


def test_equal_to_plain_counting(spark):
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4)
    for top, longest, least, covered, limit in ((10_000, 5, 3, 100, 1000), (7, 4, 5, 60, 0)):
        found = collocations(table, top, longest, least, covered, limit)
        expected = plain(rows, top, longest, least, covered)
        assert len(expected) > 15 and sorted(map(tuple, found.collect())) == expected


def test_no_rows_and_nothing_frequent(spark):
    assert collocations(spark.createDataFrame([], SCHEMA), 10).count() == 0
    assert collocations(spark.createDataFrame([(1, "a b", "en", "x", 1)], SCHEMA), 10).count() == 0


def test_dense_and_sparse_tiles():
    rng = np.random.default_rng(0)
    left = np.concatenate([rng.integers(0, 300, 200_000), rng.integers(0, 1 << 31, 5000), [5, 5]])
    right = np.concatenate([rng.integers(1024, 1400, 200_000), rng.integers(0, 1 << 31, 5000), [(1 << 31) - 1] * 2])
    found = {(a, b): n for a, b, n in zip(*(c.tolist() for c in tile_counts(left, right)))}
    assert found == Counter(zip(left.tolist(), right.tolist()))


def test_sequences_are_stored_in_short_rows(spark):
    texts = spark.createDataFrame([("en", "a b. " * 5000)], "lang string, text string")
    words = spark.createDataFrame([("en", "a", 0), ("en", "b", 1)], "lang string, word string, id int")
    pairs = spark.createDataFrame([(0, 1, 0)], "left int, right int, id int")
    sequences = word_sequences(texts, words, limit=10)
    for rows in (sequences, longer_phrases(sequences, pairs, 1, limit=10)):
        sizes = [len(r.words) for r in rows.collect()]
        assert sum(sizes) == 15_000 and max(sizes) < 2 * ROW_WORDS
