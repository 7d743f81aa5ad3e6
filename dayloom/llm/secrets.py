"""Secrets in texts, with false positives removed by a random forest.

Keys of known form, values of credentials and long strings with a digit are
candidates.  The forest judges each by its length, how its characters change, how
much of it is words that are common in the texts, the path it stands in, and the
words around it.  It learns from labelled findings; where a team has none of its
own, ``seed_labels`` labels the clear cases by rules for it to learn from.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, functions as F

from dayloom.llm.tables import attach, map_batches
from dayloom.session import materialize

TRAINING_ROWS = 20_000
AROUND = 48  # characters of context on each side
# A word is common if at least one in so many texts holds it, and three texts at least.  As a text has only so many
# words, that leaves some fifty thousand words however many texts there are.
COMMON_ONE_IN = 2000
# An equals sign ends a candidate unless it pads it, so the name in NAME=value is context.
CANDIDATE = re.compile(r"[A-Za-z0-9_+/~.\-]{12,}(?:==?(?![\w+/=~.\-]))?")
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----\s*"
    r"([^-]*(?:-(?!----)[^-]*)*(?=-----END)|[A-Za-z0-9+/=]{40,}(?:(?:\s|\\[nr])+[A-Za-z0-9+/=]{40,})*)"
)
KEY_FORM = (
    r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,}|glpat-[\w\-]{20,}"
    r"|xox[abeoprs]-[\w\-]{10,}|AIza[\w\-]{35}|[rs]k_(?:live|test)_[A-Za-z0-9]{16,}|sk-(?:[a-z]+-)?[A-Za-z0-9_]{20,}"
    r"|npm_[A-Za-z0-9]{36}|eyJ[\w\-]{10,}\.eyJ[\w\-]+\.[\w\-]*)(?![A-Za-z0-9])"
)
KNOWN = re.compile(f"{PRIVATE_KEY}|{KEY_FORM}")
WORD = re.compile(r"[A-Z]?[a-z]{3,}|[A-Z]{4,}")  # as in camelCase, too
# Words that make up names and placeholders rather than keys.
PLACEHOLDER = re.compile(
    "example|sample|dummy|placeholder|changeme|password|secret|token|test|your|user|name|value|data|file|path|"
    "image|index|version|release|config|default|public|static|the|and|for|with|from|this|that|http|www|com|org",
    re.IGNORECASE,
)
CREDENTIAL = re.compile(
    r"token(?!i[sz])|secret(?!ar)|passw|passphrase|passcode|pwd|api.?key|access.?key|private.?key|auth(?!or(?!i[sz]))|credential|bearer",
    re.IGNORECASE,
)
PASSWORD = re.compile(r"(?:passw|passphrase|passcode|pwd)[\w\-]*[\"'`\]]*\s*[:=]+>?\s*[\"'`]?$", re.IGNORECASE)
# What is assigned to a credential's name: a quoted string, four groups of four letters, or all up to white space, a
# closing quote or tag, or the next name=value.
VALUE_END = r"[\"'`](?:[\s,;:)}\]>&]|$)|</|[&;,][\w.\- ]{1,40}="
NAMED = (
    rf"(?i:(?:{CREDENTIAL.pattern})[\w\-]{{0,40}}[\"'`\]]*[ \t]*(?:=>|:=|={{1,3}}|:)[ \t]*(?:(?:bearer|basic)[ \t]+)?)"
    r"(?![\"'`]?-----BEGIN)"
    r"(?:\"((?:[^\"\\\n]|\\.)+)\"|'((?:[^'\\\n]|\\.)+)'|`([^`\n]+)`|([a-z]{4}(?: [a-z]{4}){3})\b"
    rf"|[\"'`]?((?:(?!{VALUE_END})\S)+))"
)
MARKED = re.compile(f"{PRIVATE_KEY}|{NAMED}|{KEY_FORM}")
# Values that stand for a secret kept elsewhere: calls, attributes, variables and blanks to fill in.
REFERENCE = re.compile(
    r"[A-Za-z_][\w.]*\(\D*|[A-Za-z_]+(?:\.[A-Za-z_]+)+(?:\[\D*)?|\$?\{.*|\$\(.*|\$[A-Z_]+|<.*|[*.x]+|%\w|none|null|true|false",
    re.IGNORECASE,
)
ASSIGNED = re.compile(r"[\w\-]*\s*(?:=|:|=>)\s*[\"'`]?$")
DIGEST = re.compile(r"commit|revision|sha-?\d|md5|digest|checksum|hash|uuid|guid|integrity", re.IGNORECASE)
TEST_PATH = re.compile(r"test|example|sample|fixture|mock|docs?/", re.IGNORECASE)
VOWELS = set("aeiouyAEIOUY")
FEATURES = (
    "length", "digits", "capitals", "signs", "kind_changes", "vowel_changes", "entropy", "dictionary", "placeholder", "slashes",
    "path_of_tests", "credential_before", "assigned", "quoted", "digits_around", "placeholder_around",
    "known_form", "digest_before", "password_before", "reference", "prose_after",
)


def _changes(kinds: list) -> float:
    return sum(a != b for a, b in zip(kinds, kinds[1:])) / max(len(kinds) - 1, 1)


def common_words(documents: DataFrame) -> frozenset[str]:
    """Words of 4 to 24 letters from a to z, in lower case, that are common in the texts."""
    words = F.array_distinct(F.split(F.lower("text"), "[^a-z]+"))
    counts = documents.select(F.explode(words).alias("word")).where(F.length("word").between(4, 24)).groupBy("word").count()
    least = max(3, documents.count() / COMMON_ONE_IN)
    return frozenset(r.word for r in counts.where(F.col("count") >= least).select("word").collect())


def features(found: str, before: str, after: str, path: str, common: frozenset[str] = frozenset()) -> list[float]:
    """The values of ``FEATURES`` for one candidate; shares are from 0 to 1."""
    n = len(found)
    kinds = ["9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else "." for c in found]
    counts = Counter(found).values()
    around = before + after
    return [
        float(n),
        kinds.count("9") / n,
        kinds.count("A") / n,
        kinds.count(".") / n,
        _changes(kinds),
        _changes([c in VOWELS for c in found]),
        -sum(c / n * math.log2(c / n) for c in counts),
        sum(len(w) for w in WORD.findall(found) if w.lower() in common) / n,
        sum(len(w) for w in PLACEHOLDER.findall(found)) / n,
        found.count("/") / n,
        float(bool(TEST_PATH.search(path))),
        float(bool(CREDENTIAL.search(before))),
        float(bool(ASSIGNED.search(before))),
        float(before[-1:] in tuple("\"'`") and after[:1] == before[-1:]),
        sum(c.isdigit() for c in around) / max(len(around), 1),
        float(bool(PLACEHOLDER.search(after)) or "example" in before.lower()),
        float(bool(KNOWN.fullmatch(found)) or before.rstrip().endswith(("PRIVATE KEY-----", "PRIVATE KEY BLOCK-----"))),
        float(bool(DIGEST.search(before))),
        float(bool(PASSWORD.search(before))),
        float(bool(REFERENCE.fullmatch(found))),
        float(after[:1] == " " and after[1:2].isalpha()),
    ]


def spans(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each candidate, in order and apart.

    These are keys of known form, what is assigned to a credential's name, and long
    strings with a digit between them.
    """
    at = 0
    for m in MARKED.finditer(text):
        start, end = m.span(m.lastindex or 0)
        found = text[start:end].rstrip()
        if m.lastindex == MARKED.groups:  # without quotes, signs at the end belong to the sentence or code
            found = found.rstrip(",;.)]}>\"'`")
        if found:
            yield from _long_strings(text, at, start)
            at = start + len(found)
            yield start, at
    yield from _long_strings(text, at, len(text))


def _long_strings(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    return (m.span() for m in CANDIDATE.finditer(text, start, end) if any(map(str.isdigit, m.group())))


def candidates(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Every candidate: ``doc_id``, ``start`` and ``length`` in characters, and its ``features``.

    ``path`` names a column that says where a text is from; null counts as empty.
    Rows that repeat an id each have their own candidates.
    """
    common = common_words(documents)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts, lengths, values = [], [], [], []
            for i, (text, place) in enumerate(zip(batch.column(1), batch.column(2))):
                text, place = text.as_py() or "", place.as_py() or ""
                for start, end in spans(text):
                    ids.append(i)
                    starts.append(start)
                    lengths.append(end - start)
                    around = text[max(start - AROUND, 0) : start], text[end : end + AROUND]
                    values.append(features(text[start:end], *around, place, common))
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array(ids, pa.int64())),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(values, pa.list_(pa.float64())),
                ],
                ["doc_id", "start", "length", "features"],
            )

    place = F.col(path).cast("string") if path else F.lit("")
    rows = documents.select(F.col("doc_id").cast("long"), "text", place.alias("place"))
    return map_batches(rows, find, "doc_id long, start long, length long, features array<double>")


def _value(name: str) -> F.Column:
    return F.get("features", F.lit(FEATURES.index(name)))


def seed_label() -> F.Column:
    """The label of a clear case among candidates, and null for the others.

    A varied string assigned to a credential's name is a secret (1), and so is a key of
    known form.  Without a digit that holds for passwords only.  References, numbers,
    placeholders, digests named as such, and strings neither assigned nor near such a
    name are not (0), unless they look random.
    """
    varied = _value("entropy") >= 3
    secret = (_value("credential_before") == 1) & (_value("assigned") == 1) & varied
    secret = secret & ((_value("digits") > 0) | (_value("password_before") == 1))
    secret = secret | ((_value("password_before") == 1) & (_value("digits") > 0) & (_value("entropy") >= 2))
    prose = (_value("digits") + _value("signs") == 0) & (_value("quoted") == 0) & (_value("prose_after") == 1)
    plain = (_value("digits") + _value("signs") >= 0.95) | (_value("placeholder") > 0.5) | (_value("reference") == 1) | prose
    random = varied & (_value("digits") >= 0.1) & (_value("kind_changes") >= 0.15)
    random = random & (_value("signs") <= 0.05) & (_value("placeholder") == 0) & (_value("digest_before") == 0)
    plain = plain | ((_value("credential_before") == 0) & (_value("assigned") == 0) & ~random)
    return F.when((_value("known_form") == 1) & varied, 1.0).when(plain, 0.0).when(secret, 1.0)


def seed_labels(found: DataFrame) -> DataFrame:
    """The clear cases among candidates with their ``label``, without the others."""
    return found.withColumn("label", seed_label()).where("label is not null")


def _with_verdict(found: DataFrame, score: F.Column) -> DataFrame:
    return found.withColumn("score", score).withColumn("is_secret", F.col("score") >= 0.5)


def judged(found: DataFrame, labelled: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Add ``score`` (0 to 1, higher for secrets) and ``is_secret`` to candidates.

    ``labelled`` has ``features`` and ``label`` (0 or 1); up to ``rows`` of each label,
    the same in every run, train the forest, so rare secrets are all among them.
    Without labels of both kinds a forest has nothing to tell apart: ``seed_label``
    decides then, and unclear candidates are no secrets.
    """
    known = labelled.select("features", "label")
    sample = lambda label: known.where(F.col("label") == label).orderBy(F.xxhash64("features")).limit(rows)
    known = sample(0).union(sample(1)).withColumn("vector", array_to_vector("features"))
    known = materialize(known, "labelled")
    if known.select("label").distinct().count() < 2:
        return _with_verdict(found, F.coalesce(seed_label(), F.lit(0.0)))
    # Every tree sees all labelled rows, so that rare kinds of secrets count in each; they differ by the features they try.
    forest = RandomForestClassifier(
        featuresCol="vector", numTrees=40, maxDepth=12, maxBins=128, bootstrap=False, seed=1, probabilityCol="chances"
    )
    scored = forest.fit(known).transform(found.withColumn("vector", array_to_vector("features")))
    return _with_verdict(scored, F.get(vector_to_array("chances"), F.lit(1))).select(*found.columns, "score", "is_secret")


def secret_findings(documents: DataFrame, labelled: DataFrame | None = None, path: str | None = None) -> DataFrame:
    """Judge every candidate in the texts: ``doc_id``, ``start``, ``length``, ``score``, ``is_secret``.

    Without ``labelled`` the forest learns from the clear cases (``seed_labels``).
    Null and empty texts have no candidates.
    """
    found = materialize(candidates(documents, path), "candidates")
    return judged(found, seed_labels(found) if labelled is None else labelled).drop("features")


def redacted(documents: DataFrame, findings: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with each secret in ``text`` replaced by ``mark``; all other columns stay."""
    spans = findings.where("is_secret").groupBy(F.col("doc_id").alias("__of"))
    spans = materialize(spans.agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("__spans")), "secrets")
    texts = attach(documents.withColumn("__of", F.col("doc_id").cast("long")), spans, "__of", "left", "__spans")
    start = lambda s: s["start"].cast("int")
    # Pieces between secrets: each runs from the end of the one before to the next one's start.
    ends = F.concat(F.array(F.lit(0)), F.transform("__spans", lambda s: start(s) + s["length"].cast("int")))
    starts = F.concat(F.transform("__spans", start), F.array(F.length("text")))
    pieces = F.zip_with(ends, starts, lambda a, b: F.substring(F.col("text"), a + 1, b - a))
    text = F.when(F.col("__spans").isNull(), F.col("text")).otherwise(F.array_join(pieces, mark))
    return texts.withColumn("text", text).select(*documents.columns)
