"""Token ids in binary files that give any token without decoding its neighbours.

An id is split into bytes, the lowest first.  Level 0 of a file holds the lowest byte
of every id, level 1 the next byte of the ids that have one, and so on.  A bitmap
marks where an id goes on in the next level, and a directory counts its marks up to
every 512th, so a token's place in the next level takes constant time.

A file consists of little-endian sections: the header (``MAGIC``, then the numbers of
documents, levels and tokens as 64-bit integers), the document ids, the first token of
each document and the number of tokens (64-bit), and for each level its length
(64-bit), the bytes, the bitmap and the directory (64-bit).
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from dayloom.llm.tables import map_batches
from dayloom.llm.words import word_tokens
from dayloom.session import materialize, scratch_path

MAGIC = b"tokens01"
BLOCK = 512
# A file is closed once it holds this many tokens, about 18 MB; only its last 4 MB of text may go beyond.
FILE_TOKENS = 8 << 20
# Words whose ids a worker remembers; all are forgotten when it is full.
REMEMBERED = 400_000
NO_ID = -(1 << 63)


class WordEncoder:
    """The tokenizers library, asked once for each distinct word: no token crosses white space."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses all cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words: dict[bytes, bytes] = {}

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Ids of each UTF-8 word, as little-endian 32-bit integers."""
        if len(self.words) >= REMEMBERED:
            self.words.clear()
        new = [word for word in words if word not in self.words]
        texts = [word.decode("utf-8", "replace") for word in new]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        self.words.update((word, np.array(one.ids, "<u4").tobytes()) for word, one in zip(new, found))
        return [self.words[word] for word in words]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The vocabulary file, read once in each worker."""
    return WordEncoder(path)


def packed(documents: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """A file of documents, with the number of tokens of each, and all their ids in a row."""
    starts = np.concatenate([[0], np.cumsum(counts)])
    levels = []
    while not levels or len(ids):
        more = ids > 255
        bits = np.packbits(more, bitorder="little").tobytes()
        marks = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.int64) if len(more) else []
        directory = np.cumsum([0, *marks]).astype("<i8")
        levels += [np.array([len(ids)], "<i8").tobytes(), (ids & 255).astype("u1").tobytes(), bits, directory.tobytes()]
        ids = ids[more] >> 8
    header = np.array([len(documents), len(levels) // 4], "<i8")
    return b"".join([MAGIC, header.tobytes(), documents.astype("<i8").tobytes(), starts.astype("<i8").tobytes(), *levels])


class TokenFile:
    """Read access to one file's bytes, which may be memory-mapped."""

    def __init__(self, data: pa.Buffer | bytes) -> None:
        self._data, self._at = data, len(MAGIC)
        if bytes(memoryview(data)[: len(MAGIC)]) != MAGIC:
            raise ValueError("not a token file")
        documents, levels = self._take("<i8", 2).tolist()
        self.documents = self._take("<i8", documents)
        self.starts = self._take("<i8", documents + 1)
        self.levels = []
        for _ in range(levels):
            size = int(self._take("<i8", 1)[0])
            self.levels.append((self._take("u1", size), self._take("u1", -(-size // 8)), self._take("<i8", -(-size // BLOCK) + 1)))

    def _take(self, kind: str, count: int) -> np.ndarray:
        found = np.frombuffer(self._data, kind, count, self._at)
        self._at += found.nbytes
        return found

    def __len__(self) -> int:
        return int(self.starts[-1])

    def token(self, at: int) -> int:
        """The id at one place, from one byte and one block of marks per level."""
        if not 0 <= at < len(self):
            raise IndexError(at)
        value = 0
        for level, (low, bits, directory) in enumerate(self.levels):
            value |= int(low[at]) << 8 * level
            block = at // BLOCK
            marks = int.from_bytes(bits[block * BLOCK // 8 : at // 8 + 1].tobytes(), "little")
            if not marks >> at % BLOCK & 1:
                break
            at = int(directory[block]) + (marks & (1 << at % BLOCK) - 1).bit_count()
        return value

    def ids(self) -> np.ndarray:
        """All ids."""
        values = np.zeros(0, "<u4")
        for low, bits, _ in reversed(self.levels):
            upper, values = values, low.astype("<u4")
            values[np.unpackbits(bits, count=len(low), bitorder="little").view(bool)] |= upper << 8
        return values


def write_token_files(
    documents: DataFrame, vocabulary: str, end: int, folder: str | None = None, file_tokens: int = FILE_TOKENS
) -> DataFrame:
    """Encode every text, append the id ``end`` to each, and write all in ascending order of ``doc_id``.

    Returns the table of files: ``path``, ``documents``, ``tokens`` and ``start``, the
    number of tokens in all files before.  ``folder`` (by default a new one under the
    checkpoint root) must be shared by all machines.  A task that is run again writes
    files of new names; the table names those that count.

    A null text counts as empty.  Documents of equal ids stand in the order of their
    texts, those without an id first.  An empty table gives no files.
    """
    folder = folder or scratch_path(documents.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root)
        encoder, part = word_encoder(vocabulary), TaskContext.get().partitionId()
        number, size, parts = 0, 0, []

        def close() -> pa.RecordBatch:
            name = f"{part:06d}-{number:06d}-{uuid.uuid4().hex[:12]}.tokens"
            documents, counts, ids = map(np.concatenate, zip(*parts))
            with system.open_output_stream(f"{root}/{name}") as file:
                file.write(packed(documents, counts, ids))
            row = [[part], [number], [f"{folder}/{name}"], [len(documents)], [len(ids)]]
            return pa.record_batch([pa.array(c, t) for c, t in zip(row, types)], ["part", "number", "path", "documents", "tokens"])

        for batch in batches:
            ids, starts = word_tokens(batch.column(1), encoder.encode)
            parts.append((batch.column(0).fill_null(NO_ID).to_numpy(), np.diff(starts) + 1, np.insert(ids, starts[1:], end)))
            size += len(parts[-1][2])
            if size >= file_tokens:
                yield close()
                number, size, parts = number + 1, 0, []
        if size:
            yield close()

    types = [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = map_batches(ordered, write, "part int, number int, path string, documents long, tokens long")
    files = materialize(files, "token-file-list")
    before, total = [], 0
    for part, tokens in sorted(files.groupBy("part").agg(F.sum("tokens")).collect()):  # one row per task
        before.append((part, total))
        total += tokens
    before = F.broadcast(documents.sparkSession.createDataFrame(before, "part int, before long"))
    earlier = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("tokens").over(earlier), F.lit(0))
    return files.join(before, "part").select("path", "documents", "tokens", start.alias("start"))


def open_token_file(path: str) -> TokenFile:
    """A file by its path or URI; local ones are mapped, so only what is used is read."""
    system, path = fs.FileSystem.from_uri(path)
    if isinstance(system, fs.LocalFileSystem):
        system = fs.LocalFileSystem(use_mmap=True)
    return TokenFile(system.open_input_file(path).read_buffer())


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents in the files: ``doc_id``, ``start`` (tokens before it in all files) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = open_token_file(path)
                ids, starts = file.ids(), file.starts
                step = max(1, len(file.documents) * (1 << 20) // max(1, len(ids)))  # batches of about a million tokens
                for first in range(0, len(file.documents), step):
                    places = starts[first : first + step + 1]
                    found = [ids[a:b].tobytes() for a, b in zip(places, places[1:])]
                    columns = [pa.array(file.documents[first : first + step]), pa.array(places[:-1] + start), pa.array(found, pa.binary())]
                    yield pa.record_batch(columns, ["doc_id", "start", "ids"])

    tasks = min(max(files.count(), 1), 10_000)
    found = map_batches(files.select("path", "start").repartition(tasks), read, "doc_id long, start long, ids binary")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
