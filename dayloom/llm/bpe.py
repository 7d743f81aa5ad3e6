"""Byte-pair encoding and decoding with a public word-level vocabulary file.

A word's adjacent symbol pairs are the leaves of a segment tree of their merge
ranks.  Its root is the leftmost pair of lowest rank; merging it changes at most
three leaves, each in logarithmic time, so very long words take no quadratic time.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from dayloom.llm.tables import map_batches
from dayloom.llm.words import word_tokens

# Words whose ids a worker remembers, at about 200 bytes each; all are forgotten when it is full.
REMEMBERED = 400_000
_NONE = 1 << 62


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Bpe:
    """The encoder and decoder of one vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        model = found["model"]
        ids = model["vocab"]
        self.special = {t["content"].encode(): t["id"] for t in found["added_tokens"]}
        self.tokens = {i: t for t, i in ids.items()} | {i: t.decode() for t, i in self.special.items()}
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[a], ids[b]] = (rank, ids[a + b])
        symbols, end = byte_symbols(), model["end_of_word_suffix"] or ""
        self.inner = [ids.get(s) for s in symbols]
        self.final = [ids.get(s + end) for s in symbols]
        split = found["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern = regex.compile(split)
        self.marks = regex.compile(b"(" + b"|".join(map(regex.escape, self.special)) + b")")
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, list[int]] = {}

    def merged(self, symbols: list[int]) -> list[int]:
        """Merge adjacent pairs, always the leftmost of lowest rank, until none is left."""
        n, merges = len(symbols), self.merges
        if n < 2:
            return symbols
        size = 1 << (n - 2).bit_length() if n > 2 else 1
        tree = [_NONE] * (2 * size)
        for i in range(n - 1):
            if found := merges.get((symbols[i], symbols[i + 1])):
                tree[size + i] = found[0] * n + i
        for i in range(size - 1, 0, -1):
            tree[i] = min(tree[2 * i], tree[2 * i + 1])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        while tree[1] != _NONE:
            i = tree[1] % n
            gone = after[i]
            symbols[i] = merges[symbols[i], symbols[gone]][1]
            symbols[gone] = -1
            after[i] = after[gone]
            if after[i] < n:
                before[after[i]] = i
            if gone < n - 1:
                tree[size + gone] = _NONE
            found = merges.get((symbols[i], symbols[after[i]])) if after[i] < n else None
            tree[size + i] = found[0] * n + i if found else _NONE
            first, last = size + i, size + min(gone, n - 2)
            if (j := before[i]) >= 0:
                found = merges.get((symbols[j], symbols[i]))
                first = size + j
                tree[first] = found[0] * n + j if found else _NONE
            while first > 1:  # the changed leaves lie within one token's length of each other and climb together
                first >>= 1
                last >>= 1
                for at in range(first, last + 1):
                    left, right = tree[2 * at], tree[2 * at + 1]
                    tree[at] = left if left < right else right
        return [s for s in symbols if s >= 0]

    def piece_ids(self, piece: str) -> list[int]:
        """Ids of one match of the vocabulary's split pattern."""
        found = self.pieces.get(piece)
        if found is None:
            data = piece.encode()
            symbols = [self.inner[b] for b in data[:-1]] + [self.final[data[-1]]]
            found = self.merged([s for s in symbols if s is not None])
            if len(self.pieces) >= REMEMBERED:
                self.pieces.clear()
            self.pieces[piece] = found
        return found

    def word_ids(self, word: bytes) -> bytes:
        """Ids of text without ASCII white space, as little-endian 32-bit integers."""
        ids: list[int] = []
        for part in self.marks.split(word) if b"<|" in word else (word,):
            if part in self.special:
                ids.append(self.special[part])
                continue
            text = unicodedata.normalize("NFC", part.decode("utf-8", "replace"))
            text = text.replace("Σ", "σ").lower()  # each character by itself, so no final sigma
            for piece in self.pattern.findall(text):
                ids += self.piece_ids(piece)
        found = np.array(ids, dtype="<u4").tobytes()
        if len(self.words) >= REMEMBERED:
            self.words.clear()
        self.words[word] = found
        return found

    def encode(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text; no piece of the split pattern crosses white space."""
        get, make = self.words.get, self.word_ids
        return b"".join([found if (found := get(w)) is not None else make(w) for w in text.split()])

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each of some distinct words."""
        get, make = self.words.get, self.word_ids
        return [found if (found := get(w)) is not None else make(w) for w in words]

    @cached_property
    def spelled(self) -> pa.Array:
        """Every token's text followed by a space, in the order of the ids."""
        texts = [f"{self.tokens.get(i, '')} ".encode() for i in range(max(self.tokens) + 1)]
        return pa.array(texts, pa.large_binary())

    def decode(self, ids: bytes) -> str:
        """The tokens' texts, joined by one space."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=1)
def vocabulary(path: str) -> Bpe:
    """The vocabulary file, read once in each worker."""
    return Bpe(path)


def encoded(documents: DataFrame, path: str) -> DataFrame:
    """Replace ``text`` by ``ids``, its token ids; a null or empty text has none. Other columns stay."""
    schema = documents.drop("text", "ids").withColumn("ids", F.array().cast("array<int>")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(path)
        for batch in batches:
            texts = batch.column("text").fill_null("").cast(pa.large_binary())
            ids = [np.frombuffer(bpe.encode(t.as_py()), dtype="<i4") for t in texts]
            offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.int32), *ids]).astype(np.int32)
            columns = [batch.column(f.name) for f in schema[:-1]]
            yield pa.record_batch([*columns, pa.ListArray.from_arrays(offsets, flat)], schema.names)

    return map_batches(documents.drop("ids"), encode, schema)


def decoded(tokens: DataFrame, path: str) -> DataFrame:
    """Replace ``ids`` by ``text``, the decoded text; null ids count as none. Other columns stay."""
    schema = tokens.drop("ids", "text").withColumn("text", F.lit("")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(path)
        for batch in batches:
            texts = [bpe.decode(np.array(i.as_py() or [], dtype="<u4").tobytes()) for i in batch.column("ids")]
            yield pa.record_batch([*[batch.column(f.name) for f in schema[:-1]], pa.array(texts, pa.string())], schema.names)

    return map_batches(tokens.drop("text"), decode, schema)


def round_trip_digests(documents: DataFrame, path: str) -> DataFrame:
    """Encode every text, decode its ids, and digest both without moving either.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of little-endian 32-bit ids)
    and ``decoded_sha256`` (of the decoded text); null counts as empty.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(path)
        for batch in batches:
            ids, starts = word_tokens(batch.column(1), bpe.encode_words)
            texts = bpe.spelled.take(pa.array(ids))
            _, places, data = texts.buffers()  # all decoded texts in a row, each with a space too many
            places = np.frombuffer(places, np.int64)[starts].tolist()
            texts, ids, starts = memoryview(data or b""), memoryview(ids), starts.tolist()
            counts = [b - a for a, b in zip(starts, starts[1:])]
            ids_digests = [hashlib.sha256(ids[a:b]).hexdigest() for a, b in zip(starts, starts[1:])]
            text_digests = [hashlib.sha256(texts[a : max(a, b - 1)]).hexdigest() for a, b in zip(places, places[1:])]
            yield pa.record_batch(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return map_batches(
        documents.select(F.col("doc_id").cast("long"), "text"), digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
