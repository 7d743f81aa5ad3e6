"""Token files against the tokenizers library."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from dayloom.llm.token_files import TokenFile, open_token_file, packed, read_token_files, write_token_files

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, ids int, start int"


def test_any_token_of_a_file():
    rng = np.random.default_rng(2)
    ids = (rng.integers(0, 1 << 32, 5000) >> rng.integers(0, 33, 5000)).astype("<u4")
    file = TokenFile(packed(np.array([7, 8, 9]), np.array([4000, 0, 1000]), ids))
    assert [file.token(i) for i in range(len(file))] == ids.tolist() == file.ids().tolist()
    assert file.documents.tolist() == [7, 8, 9] and file.starts.tolist() == [0, 4000, 4000, 5000]
    with pytest.raises(IndexError):
        file.token(5000)
    assert len(TokenFile(packed(*np.zeros((3, 0), "<i8")))) == 0
    with pytest.raises(ValueError):
        TokenFile(b"another file")


def test_round_trip_of_tables(spark, medium):
    """All documents and some odd texts made up for the test."""
    library = Tokenizer.from_file(PATH)
    library.no_truncation()
    library.no_padding()
    odd = [None, "", " \n\t", "x<|endoftext|>y z é é ́", "ΟΔΟΣ İ ẞ\x1cß", "a" * 50_000, "né\x85e 日本語 🙂", "a\x01 b \x01"]
    rows = [tuple(r) for r in spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text").collect()]
    low, high = -(1 << 63) + 1, (1 << 63) - 1
    rows += [(i, t) for i, t in zip([low, -5, 10**7, 10**7 + 1, 10**7 + 2, high - 2, high - 1, high], odd, strict=True)]
    table = spark.createDataFrame([(*r, 1, 1) for r in rows], SCHEMA).repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    files = write_token_files(table, PATH, end=2, file_tokens=5000)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert files.count() > 4
    found = sorted(map(tuple, read_token_files(files).collect()))
    start, expected = 0, []
    for name, text in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((name, start, ids.tobytes()))
        start += len(ids)
    assert [(n, s, bytes(i)) for n, s, i in found] == expected
    last = files.orderBy("start").collect()[-1]
    assert last.start + last.tokens == start
    assert open_token_file(last.path).token(last.tokens - 1) == 2


def test_repeated_ids_and_no_rows(spark):
    rows = [(1, "b"), (1, "a"), (None, "c"), (1, "a")]
    files = write_token_files(spark.createDataFrame([(*r, 1, 1) for r in rows], SCHEMA), PATH, end=2)
    found = read_token_files(files).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, 1, 1, 1] and [r.start for r in found] == [0, 2, 4, 6]
    assert found[1].ids == found[2].ids != found[3].ids
    assert read_token_files(write_token_files(spark.createDataFrame([], SCHEMA), PATH, end=2)).count() == 0
