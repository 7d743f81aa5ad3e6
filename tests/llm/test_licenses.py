from dayloom.llm.licenses import KNOWN, TEXTS, license_findings


def test_canonical_forms(spark):
    mit = next(t for n, t in KNOWN if n == "MIT" and len(t) > 500)
    isc = next(t for n, t in KNOWN if n == "ISC")
    rows = [
        (1, mit),
        (2, "MIT Licence\n\nCopyright (c) 2020 Some One\nCopyright © 2021 Another\n" + " ".join(mit.upper().split())),
        (3, "Copyright 2019 Some One. All rights reserved.\n" + " ".join(mit.replace("sublicense", "sub-licence").split(" "))),
        (4, "Prose first.\nlicenced under the APACHE licence -- version 2.0\nmore prose"),
        (5, "Licensed under the Apache Licence, Version 2.0"),
        (6, "He is Licensed under the Apache License, Version 2.0. only in part"),
        (7, None), (8, ""), (9, " \n\n "), (10, "copyright 2020"), (11, isc.replace("SPECIAL", "OTHER")), (12, isc),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows + [(13, mit)]], "doc_id long, text string, license string")
    found = {(r.doc_id, r.license, r.part) for r in license_findings(docs).collect()}
    whole = {(1, "MIT"), (2, "MIT"), (3, "MIT"), (5, "Apache-2.0"), (12, "ISC"), (13, "MIT")}
    assert found == {(*f, "text") for f in whole} | {(4, "Apache-2.0", "line")}


def test_landed_notices(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    notices = {t: n for n, t in KNOWN if len(t) < 100}
    expected = {(d, notices[line]) for d, t in docs.select("doc_id", "text").collect() for line in (t or "").split("\n") if line in notices}
    assert expected and {(r.doc_id, r.license) for r in license_findings(docs).collect()} == expected
    assert license_findings(docs.limit(0)).count() == 0


def test_license_files(spark):
    """Standard files with their title, a copyright line and their paragraphs as they are."""
    mit, isc = (next(t for n, t in KNOWN if n == name and len(t) > 500) for name in ("MIT", "ISC"))
    read = lambda name: (TEXTS / f"{name}.txt").read_text(encoding="utf-8")
    bsd, apache = read("BSD-3-Clause"), read("Apache-2.0")
    numbered = bsd.replace("* Redistributions of", "1. Redistributions of").replace("* Redistributions in", "2. Redistributions in")
    files = [
        ("MIT", f"MIT License\n\nCopyright (c) 2020 Some One\n\n{mit}"), ("MIT", f"The MIT License (MIT)\n\nCopyright © 2021 Another\n\n{mit}\n"),
        ("ISC", f"ISC License\n\nCopyright (c) 2020, Some One\n\n{isc}"),
        ("BSD-3-Clause", numbered.replace("* Neither", "3. Neither").replace("<year>, <owner>", "2019, Some One")),
        ("BSD-3-Clause", bsd.replace("name of the copyright holder nor", "name of Some Project nor")),
        ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2020 Some One")),
        ("Apache-2.0", apache[: apache.index("   APPENDIX")]),
        *((name, read(name)) for name in ("GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "CC0-1.0", "BSD-2-Clause")),
    ]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(files)], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in license_findings(docs).collect() if r.part == "text"}
    assert found == {(i, name) for i, (name, _) in enumerate(files)}


def test_blank_lines(spark):
    """Hundreds of thousands of blank lines before a notice, which a pattern running across lines would not get through."""
    docs = spark.createDataFrame([(1, "\n" * 400_000 + "Released under the MIT License.")], "doc_id long, text string")
    assert [tuple(r) for r in license_findings(docs).collect()] == [(1, "MIT", "text")]
