"""Words of many texts at once, as arrays.

The operators that run in Python workers read a string column as one block of
UTF-8 bytes and handle all its words with array operations, so that a text is
never taken apart word by word.  A word is known by a 64-bit hash of its bytes;
the hash is the same in every process.

Null and empty texts have no words.  Texts are always used whole: a block
holds as many rows as fit ``BLOCK_BYTES``, and at least one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
SPACES = b" \t\n\v\f\r"
_STEP = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the hash's odd step, and their inverses."""
    both = []
    for factor in (_STEP, pow(_STEP, -1, 1 << 64)):
        out = np.full(size, factor, np.uint64)
        out[0] = 1
        both.append(np.multiply.accumulate(out))
    return both[0], both[1]


class Alphabet:
    """Which bytes make up words; ``fold`` lower-cases A-Z."""

    def __init__(self, separators: bytes = SPACES, fold: bool = False):
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        codes = np.arange(256, dtype=np.uint64)
        if fold:
            codes[65:91] += np.uint64(32)
        self.values = np.where(self.inside, mix((codes + np.uint64(1)) * np.uint64(_STEP)) | np.uint64(1), np.uint64(0))


@dataclass
class Texts:
    """Consecutive rows of a string column: their bytes, and where each row begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def sums(self, per_byte: np.ndarray) -> np.ndarray:
        """The sum of a flag or number of each byte, by row."""
        total = np.zeros(len(per_byte) + 1, np.int64)
        np.cumsum(per_byte, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def text_blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Texts]:
    """The column in blocks of up to ``limit`` bytes, or one longer row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        part = offsets[row : last + 1]
        yield Texts(row, data[part[0] : part[-1]], part - part[0])
        row = last


@dataclass
class Words:
    """``starts``: first byte of each word; ``bounds``: row i has words bounds[i] to bounds[i+1]."""

    starts: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def hashed_runs(texts: Texts, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to the next; bytes whose value is 0 don't count."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    n = len(texts.data)
    up, down = _powers(1 << max(16, (n - 1).bit_length()))
    return mix(np.add.reduceat(values[texts.data] * up[:n], starts) * down[starts])


def find_words(texts: Texts, alphabet: Alphabet) -> Words:
    """All words of all rows."""
    inside = alphabet.inside[texts.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    filled = texts.offsets[:-1][texts.offsets[:-1] < texts.offsets[1:]]
    begins[filled] = inside[filled]
    starts = np.flatnonzero(begins)
    return Words(starts, hashed_runs(texts, starts, alphabet.values), np.searchsorted(starts, texts.offsets))


def word_ends(texts: Texts, alphabet: Alphabet) -> np.ndarray:
    """The byte after each word, in the order of ``find_words``."""
    inside = alphabet.inside[texts.data]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    filled = texts.offsets[1:][texts.offsets[:-1] < texts.offsets[1:]] - 1
    closes[filled] = inside[filled]
    return np.flatnonzero(closes) + 1


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words of each row, and their bounds by row.

    A row with fewer words, but at least one, has one run of all its words.
    """
    h, n = words.hashes, words.counts
    many = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    bounds = np.concatenate(([0], np.cumsum(many)))
    first = np.repeat(words.bounds[:-1] - bounds[:-1], many) + np.arange(bounds[-1])
    out = np.zeros(len(first), np.uint64)
    padded = np.concatenate((h, np.zeros(size, np.uint64)))
    for j in range(size):
        out += padded[first + j] * np.uint64(pow(_STEP, 2 * j + 1, 1 << 64))
    for row in np.flatnonzero((n > 0) & (n < size)):
        own = h[words.bounds[row] : words.bounds[row + 1]]
        out[bounds[row]] = sum(int(x) * pow(_STEP, 2 * j + 1, 1 << 64) for j, x in enumerate(own)) & _MASK
    return mix(out), bounds


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.searchsorted(twice, keys).clip(max=len(twice) - 1)] == keys


def row_salt(rows: np.ndarray) -> np.ndarray:
    """A value of each row that keeps equal words of different rows apart."""
    return mix((rows.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
