"""Numpy views of Arrow text columns.

Vectorised text work needs flat arrays: all texts of a piece as one byte
array with document offsets. Pieces are small enough that the temporary
arrays of one piece stay within a few hundred MB; a single longer text is a
piece of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2 << 20

#: The bytes that separate words: blank, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one UTF-8 byte array and the ``len + 1`` offsets between them; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def pieces(texts: pa.Array, max_bytes: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts``, each at most ``max_bytes`` long or a single text."""
    ends = text_bytes(texts)[1]
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(ends, ends[start] + max_bytes, side="right")) - 1
        stop = max(stop, start + 1)
        yield texts.slice(start, stop - start)
        start = stop


def by_piece(work: Callable[[pa.Array], pa.Array], texts: pa.Array, empty: pa.DataType) -> pa.Array:
    """``work`` applied to every piece of ``texts``, its results joined."""
    done = [work(piece) for piece in pieces(texts)]
    return pa.concat_arrays(done) if done else pa.array([], empty)


def sum_by_document(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``offsets``; 0 where a document has none."""
    out = np.zeros(len(offsets) - 1, np.int64 if values.dtype.kind in "bui" else np.float64)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(values, offsets[full], dtype=out.dtype)
    return out


def _odd_powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(n - 1, 0), base, np.uint64)]), dtype=np.uint64)


@lru_cache(2)
def _hash_tables(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of the 256 bytes; powers of an odd base and of its inverse modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    values = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
    return values, _odd_powers(base, length), _odd_powers(pow(base, -1, 2**64), length)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each output bit depends on every input bit."""
    with np.errstate(over="ignore"):
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        return h ^ (h >> np.uint64(32))


class Words:
    """The words of a piece of text: maximal runs of bytes outside ``separators``.

    ``start`` and ``end`` are byte positions, ``offsets`` gives each document's
    range of words. Words never cross documents.
    """

    def __init__(self, buffer: np.ndarray, bounds: np.ndarray, separators: bytes = WHITE_SPACE):
        table = np.ones(256, bool)
        table[list(separators)] = False
        inside = table[buffer]
        before, after = np.zeros(len(buffer), bool), np.zeros(len(buffer), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = bounds[:-1][np.diff(bounds) > 0]
        before[edges] = False
        after[edges[1:] - 1] = False
        self.buffer = buffer
        self.inside = inside
        self.start = np.flatnonzero(inside & ~before)
        self.end = np.flatnonzero(inside & ~after) + 1
        self.offsets = np.searchsorted(self.start, bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        size = PIECE_BYTES if len(self.buffer) <= PIECE_BYTES else 1 << len(self.buffer).bit_length()
        values, powers, inverse = _hash_tables(size)
        total = np.zeros(len(self.buffer) + 1, np.uint64)
        with np.errstate(over="ignore"):
            np.cumsum(values[self.buffer] * powers[: len(self.buffer)], out=total[1:])
            return mix((total[self.end] - total[self.start]) * inverse[self.start])


def windows(values: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``n`` consecutive values within a document, and where each begins."""
    start = np.arange(max(len(values) - n + 1, 0))
    with np.errstate(over="ignore"):
        key = np.zeros(len(start), np.uint64)
        for k in range(n):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + values[k : k + len(start)])
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = document[: len(start)] == document[n - 1 :] if len(start) else np.zeros(0, bool)
    return key[whole], start[whole]


def in_document(keys: np.ndarray, start: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``keys`` changed so that equal ones of different documents differ."""
    document = np.searchsorted(offsets, start, side="right").astype(np.uint64)
    with np.errstate(over="ignore"):
        return keys ^ mix(document * np.uint64(0xD6E8FEB86659FD93))


@cache
def lower_ascii() -> np.ndarray:
    """Byte table that maps A-Z to a-z and keeps every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table
