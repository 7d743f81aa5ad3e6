"""Word and n-gram hashes of whole Arrow text columns, computed with numpy.

Words are runs of bytes other than the six ASCII white-space characters, so
they are the same in UTF-8 as in code points.  A hash is a polynomial over
random-looking byte values modulo 2**64; running sums give the hash of any span
in constant time, so an n-gram of any length costs the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are hashed in blocks of about this many bytes (one text at least), which
# bounds the memory of the intermediate arrays whatever the batch size.
BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    out = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        out ^= out >> np.uint64(shift)
        out *= np.uint64(factor)
    return out ^ (out >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _scales(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``length`` of each."""
    if len(_powers[0]) < length:
        size = max(length, BLOCK_BYTES + 1)
        for i, base in enumerate((_BASE, _INVERSE)):
            run = np.full(size, base, dtype=np.uint64)
            run[0] = 1
            _powers[i] = np.cumprod(run, dtype=np.uint64)
    return _powers[0], _powers[1]


def _sums(values: np.ndarray) -> np.ndarray:
    up, _ = _scales(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], dtype=np.uint64, out=sums[1:])
    return sums


@dataclass
class Words:
    """The words of several consecutive texts of one column.

    ``data`` holds the texts' bytes, ``texts`` the offset of each text in it,
    ``starts`` and ``ends`` the byte span of each word, ``hashes`` the words'
    hashes, ``offsets`` the first word of each text (one more than texts), and
    ``sums`` the running sums of the bytes' values.
    """

    first: int
    data: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def prefixes(self, size: int) -> np.ndarray:
        """Hash of the first ``size`` bytes of each word, or of the whole word if it has fewer."""
        ends = np.minimum(self.starts + size, self.ends)
        return (self.sums[ends] - self.sums[self.starts]) * _scales(len(self.sums))[1][self.starts]

    def spans(self, starts: np.ndarray, ends: np.ndarray, sums: np.ndarray | None = None) -> np.ndarray:
        """Hash of each span of words, from ``starts`` up to but not including ``ends``."""
        sums = _sums(self.hashes) if sums is None else sums
        return mix((sums[ends] - sums[starts]) * _scales(len(sums))[1][starts])

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all n-grams inside single texts, and the first n-gram of each text."""
        counts = np.maximum(np.diff(self.offsets) - length + 1, 0)
        offsets = np.concatenate([[0], np.cumsum(counts)])
        shift = np.repeat(self.offsets[:-1] - offsets[:-1], counts)
        starts = np.arange(offsets[-1]) + shift
        return self.spans(starts, starts + length), offsets


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of a text column: position of the first text, bytes, offsets; null counts as empty."""
    column = column.fill_null("").cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words_of(column: pa.Array, fold: bool = False, signs: bool = True) -> Iterator[Words]:
    """The words of a text column, block by block.

    ``fold`` lower-cases A to Z first; without ``signs`` words also end at ASCII signs.
    """
    for first, data, texts in text_blocks(column):
        inside = ~(_SPACE if signs else _SIGNS)[data]
        edge = np.zeros(len(data) + 1, dtype=bool)  # a word also ends where its text does
        edge[texts] = True
        starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
        ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
        sums = _sums((_FOLDED if fold else _BYTES)[data])
        hashes = mix((sums[ends] - sums[starts]) * _scales(len(sums))[1][starts])
        yield Words(first, data, texts, starts, ends, hashes, np.searchsorted(starts, texts), sums)


def long_lists(arrays: list[np.ndarray]) -> pa.Array:
    """A column of arrays of longs."""
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0, dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.astype(np.uint64).view(np.int64)))


def word_tokens(texts: pa.Array, encode: Callable[[list[bytes]], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts of a string column in a row, and where each text's ids start (one more than texts).

    ``encode`` gets the distinct words and returns the ids of each as little-endian
    32-bit integers.  Null counts as empty.
    """
    words = pc.ascii_split_whitespace(texts.fill_null(""))
    coded = words.flatten().dictionary_encode()
    found = encode(coded.dictionary.cast(pa.binary()).to_pylist())
    ends = np.cumsum([0, *map(len, found)], dtype=np.int64) // 4
    flat = np.frombuffer(b"".join(found), dtype="<u4")
    codes = coded.indices.to_numpy()
    ids = pa.LargeListArray.from_arrays(ends, flat).take(coded.indices).flatten().to_numpy()
    places = np.concatenate([[0], np.cumsum(np.diff(ends)[codes])])
    return ids, places[words.offsets.to_numpy() - words.offsets[0].as_py()]
