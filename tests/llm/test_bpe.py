"""Encoding and decoding against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from dayloom.llm.bpe import decoded, encoded, round_trip_digests, vocabulary

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
ODD = [
    None, "", " \n\t", "Hello, World's end!!", "it's IT'S 'll'd we'Re", "x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|>'s", "<|endoftext", "ΟΔΟΣ Σ ΣΑΣ", "İstanbul ǅ ẞ ß ﬁ",
    "é ́a ñ ȫ", "a b c\u0085d\x1ce​f g", "12345 ½ ٣٤ Ⅷ ²", "日本語テキスト 한국어 हिन्दी ภาษาไทย", "🙂👩‍👩‍👧‍👦🇩🇪", "a" * 5000, "ab" * 4000 + "!" * 900, "\x00\x01\x7f", "{}[]<>|", "don’t",
]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def expected(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    packed = np.array(ids, dtype="<u4").tobytes()
    text = library.decode(ids, skip_special_tokens=False)
    return len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(text.encode()).hexdigest()


def test_odd_and_random_texts(library):
    """Made-up texts of letters, marks, digits, signs and spaces of many scripts."""
    rng = random.Random(3)
    signs = "aAbBeEstTl'’ .,-<|>0159éÉñß́̈ΣσςİіЖжأ中あ \n🙂"
    bpe = vocabulary(PATH)
    for text in [t or "" for t in ODD] + ["".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(4000)]:
        ids = bpe.encode(text.encode())
        wanted = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == wanted, text[:80]
        assert bpe.decode(ids) == library.decode(wanted, skip_special_tokens=False)


def test_tables(spark, medium, library):
    rows = [tuple(r) for r in spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text").collect()]
    rows += [(10**6 + i, t) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, ids int")
    found = {r[0]: tuple(r[1:]) for r in round_trip_digests(docs, PATH).collect()}
    assert found == {d: expected(library, t) for d, t in rows}
    back = {r.doc_id: r.text for r in decoded(encoded(docs, PATH), PATH).collect()}
    assert {d: hashlib.sha256(t.encode()).hexdigest() for d, t in back.items()} == {d: f[2] for d, f in found.items()}
