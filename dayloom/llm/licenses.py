"""Known licences in texts, found by the digest of their canonical form.

Case, punctuation, titles, list numbers, copyright lines and spellings that mean the same are levelled
out; after that equal texts have equal digests, and one hash join finds them.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, functions as F

# Full texts, each in a file named by its SPDX identifier; after "_" stands the name of a variant.
TEXTS = Path(__file__).parent / "license_texts"
TERMS_END = "END OF TERMS AND CONDITIONS"
# Short licences and notices, each with its SPDX identifier.
KNOWN = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
        ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
        DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
        PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
        CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:

        The above copyright notice and this permission notice shall be included in all copies or substantial portions
        of the Software.

        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
        THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
        AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
        CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.""",
    ),
)
# Spellings of the same word, as licence texts use them.
SPELLINGS = (
    ("sub[- ]licen[cs]e", "sublicense"),
    ("licence", "license"),
    ("non[- ]commercial", "noncommercial"),
    ("non[- ]infringement", "noninfringement"),
    ("merchantibility", "merchantability"),
    ("https?://", ""),
    ("&", " and "),
    (r"copyright\s+owner", "copyright holder"),
    (
        r"neither\s+the\s+names?\s+of\s[^.]{1,120}?\snor\s+the\s+names\s+of\s+its\s+contributors",
        "neither the name of the copyright holder nor the names of its contributors",
    ),
    (r"(?m)^[ \t]*\(?\d{1,2}[.)][ \t]+", ""),
)
TITLE_LINES = (
    r"(?m)^[^\w\n]*(?:the )?(?:mit|isc|expat|(?:new |simplified |modified |revised )?bsd)(?: \d[- ]clause)?"
    r"(?: \"[^\"\n]*\")? licen[cs]e(?: \((?:mit|isc|expat|x11|mit/x11|bsd[^)\n]*)\))?[^\w\n]*$"
)
COPYRIGHT_LINES = r"(?m)^[^\w\n]*(?:copyright\b|\(c\)|©|all rights reserved)(?=.*(?:\d{4}|yyyy|©|\(c\)|reserved)).*$"


def known_licenses() -> list[tuple[str, str]]:
    """``KNOWN`` and the full texts, these also without the advice on their use that follows the terms."""
    texts = [(file.stem.split("_")[0], file.read_text(encoding="utf-8")) for file in sorted(TEXTS.glob("*.txt"))]
    terms = [(name, text.split(TERMS_END)[0] + end) for name, text in texts if TERMS_END in text for end in ("", TERMS_END)]
    return [*KNOWN, *texts, *terms]


def canonical(text: Column) -> Column:
    """A text in lower case without title and copyright lines, with one spelling for each word; signs are spaces, lines stay."""
    text = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT_LINES, ""), TITLE_LINES, "")
    for spelling, word in SPELLINGS:
        text = F.regexp_replace(text, spelling, word)
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def _digest(text: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(text, r"\s+", " ")), 256)


def license_findings(documents: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Known licences that are a whole text, a whole paragraph or a whole line of one.

    ``known`` has ``license`` and ``text``; the default is ``known_licenses``.  Returns
    ``doc_id``, ``license`` and ``part`` (``text``, ``paragraph`` or ``line``), the
    largest part for each licence.  Null, empty and blank texts match nothing.
    """
    spark = documents.sparkSession
    known = spark.createDataFrame(known_licenses(), "license string, text string") if known is None else known
    digests = known.select(_digest(canonical(F.col("text"))).alias("digest"), F.col("license").alias("license"))
    digests = digests.where(F.col("digest") != F.sha2(F.lit(""), 256)).distinct()

    texts = documents.select("doc_id", canonical(F.col("text")).alias("text"))
    named = lambda part, pieces: F.transform(pieces, lambda p: F.struct(F.lit(part).alias("part"), _digest(p).alias("digest")))
    parts = F.concat(
        named("3 text", F.array("text")),
        named("2 paragraph", F.split("text", r"\n\s*\n")),
        named("1 line", F.split("text", "\n")),
    )
    found = texts.select("doc_id", F.explode(parts).alias("p")).select("doc_id", "p.*").join(digests, "digest")
    found = found.groupBy("doc_id", "license").agg(F.max("part").alias("part"))
    return found.withColumn("part", F.substring("part", 3, 20))
