import hashlib

from pyspark.sql import functions as F

from dayloom.llm import fingerprints
from dayloom.llm.fingerprints import containment, fingerprinted_edits, merged, with_sketch


def shingles(text):
    words = text.lower().encode().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def check(rows, found):
    rows = sorted((d, t or "") for d, t in rows)
    following = dict(zip([d for d, _ in rows], [t for _, t in rows[1:] + rows[:1]]))
    texts, prints, errors = dict(rows), {}, []
    assert sorted(r.doc_id for r in found) == [d for d, _ in rows]
    for r in found:
        text, after = texts[r.doc_id], following[r.doc_id]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint
        assert prints.setdefault(edited, r.edited_fingerprint) == r.edited_fingerprint
        for other, near in ((edited, r.near_edited), (after, r.near_next)):
            a, b = shingles(text), shingles(other)
            assert 0 <= near <= 1 and (near == 1 or text != other)
            if len(a | b) >= 400:
                errors.append(abs(near - len(a & b) / len(a | b)))
    assert not errors or (max(errors) < 0.2 and sum(errors) / len(errors) < 0.03)


def test_made_up_texts(spark):
    """Made-up texts, odd ones and copies among them, with uneven ids."""
    texts = ["", None, "one", "é ü ß", "a b c d e", " ", "x " * 500, "🙂🙂🙂 🙂", *[" ".join(map(str, range(i, i + 700))) for i in range(0, 900, 90)]]
    rows = [(i**5 - 40, t) for i, t in enumerate(texts + texts[:9])]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, step int").repartition(4)
    check(rows, fingerprinted_edits(docs).collect())


def test_landed_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    check([tuple(r) for r in docs.select("doc_id", "text").collect()], fingerprinted_edits(docs).collect())


def test_one_document_and_none(spark):
    schema = "doc_id long, text string"
    assert fingerprinted_edits(spark.createDataFrame([], schema)).count() == 0
    check([(5, "only one text here now")], fingerprinted_edits(spark.createDataFrame([(5, "only one text here now")], schema)).collect())


def test_merge_and_containment(spark):
    words = [str(i) for i in range(4000)]
    rows = spark.createDataFrame([(" ".join(words), " ".join(words[:400]), " ".join(words[3900:] + ["x"] * 9))], "a string, b string, c string")
    for c in "abc":
        rows = with_sketch(rows, c, f"{c}_sketch")
    a, b, c = (F.col(f"{x}_sketch") for x in "abc")
    inside, back, both = rows.select(containment(b, a), containment(a, b), containment(merged(b, c), a)).first()
    assert inside == 1 and abs(back - 0.1) < 0.03 and both > 0.95


def test_short_texts_are_compared_exactly(spark):
    words = "one two three four five six seven eight nine ten".split()
    rows = [(i, " ".join(words[: 5 + i % 6] + ["end"] * (i // 6))) for i in range(24)]
    found = fingerprinted_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for r in found:
        a, b = shingles(rows[r.doc_id][1]), shingles(rows[(r.doc_id + 1) % 24][1])
        assert abs(r.near_next - len(a & b) / len(a | b)) < 1e-9


def test_ids_over_64_bits(spark, monkeypatch):
    """Ids at both ends of the range and close together in between, in more groups than one a slice."""
    monkeypatch.setattr(fingerprints, "SLICES", 2)
    ids = [-(2**63), 2**63 - 1, *range(-1500, 1500), *range(2**62, 2**62 + 1500), *range(-(2**63) + 1, -(2**63) + 700)]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.next_text for r in fingerprints.with_next(docs, ["text"]).collect()}
    ids.sort()
    assert found == {i: f"text {after}" for i, after in zip(ids, ids[1:] + ids[:1])}
