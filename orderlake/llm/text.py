"""Words and shingles of whole Arrow text columns, hashed in bulk.

A word is a run of characters other than the space and the control characters 9 to 13.
Hashes are equal on every executor and in every run. Letters A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_NOT_LETTERS = np.arange(256) < 128
_NOT_LETTERS[[c for c in range(128) if chr(c).isalnum()]] = False


class Words(NamedTuple):
    """The words of a text column: row number, byte span in ``data`` and hash of each."""

    rows: int
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _letters() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    return values


_LETTERS = _letters()
_powers = {}


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if n <= 1 << 23:
            _powers[base] = known
    return known[:n]


def pieces(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about ``max_bytes`` of a text column; no row is cut."""
    if not batch.num_rows:
        return
    size = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64) + 16)
    part = size // max_bytes
    cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), batch.num_rows]
    for begin, end in zip(cuts, cuts[1:]):
        for at in range(begin, end, 1 << 15):
            yield batch.slice(at, min(end - at, 1 << 15))


def words(texts: pa.Array, bare: bool = False) -> Words:
    """Find and hash every word of a text column; null counts as empty.

    ``bare`` words are runs of letters and digits, with every character beyond ASCII.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if not len(raw):
        none = np.zeros(0, np.int64)
        return Words(len(texts), none, none, none, np.zeros(0, np.uint64), raw)
    gap = np.ones(len(raw) + 1, bool)
    gap[:-1] = (_NOT_LETTERS if bare else _SPACE)[raw]
    first = ~gap[:-1]
    first[1:] &= gap[:-2]
    cut = bounds[:-1][bounds[:-1] < len(raw)]
    first[cut] = ~gap[cut]
    last = ~gap[:-1]
    last[:-1] &= gap[1:-1]
    cut = cut[cut > 0] - 1
    last[cut] = ~gap[cut]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_LETTERS[raw] * _power(_BASE, len(raw)), out=total[1:])
    found = (total[end] - total[start]) * _power(_BASE_INVERSE, len(raw))[start]
    row = np.searchsorted(bounds, start, "right") - 1
    return Words(len(texts), row, start, end, mix(found + (end - start).astype(np.uint64)), raw)


def shingles(found: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``size`` words, in order.

    A text with fewer words has one shingle, made of all of them; a text without words
    has none.
    """
    if not len(found.row):
        return found.row, found.hash
    n = np.bincount(found.row, minlength=found.rows)
    begin = np.cumsum(n) - n
    left = (begin + n)[found.row] - np.arange(len(found.row))
    short = n < size
    at = np.flatnonzero((left >= size) | (short[found.row] & (left == n[found.row])))
    value = np.zeros(len(at), np.uint64)
    padded = np.concatenate([found.hash, np.zeros(size, np.uint64)])
    inside = np.minimum(left[at], size)
    for k in range(size):
        word = padded[at + k] * (inside > k) if short.any() else padded[at + k]
        value = (value + word) * np.uint64(_BASE)
    return found.row[at], mix(value)


def bags(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, shingle) keys in order, row above 48 bits of the shingle, with counts."""
    key = np.sort((row.astype(np.uint64) << np.uint64(48)) | (value >> np.uint64(16)))
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    at = np.flatnonzero(new)
    return key[at], np.diff(np.append(at, len(key)))


def similarity(left: pa.Array, right: pa.Array, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle bags of two text columns, row by row."""
    a, b = words(left), words(right)
    x, nx = bags(*shingles(a, size))
    y, ny = bags(*shingles(b, size))
    row = lambda key: (key >> np.uint64(48)).astype(np.int64)
    both = np.zeros(a.rows)
    if len(x) and len(y):
        at = np.minimum(np.searchsorted(x, y), len(x) - 1)
        same = x[at] == y
        both = np.bincount(row(y[same]), np.minimum(nx[at[same]], ny[same]), a.rows)
    every = np.bincount(row(x), nx, a.rows) + np.bincount(row(y), ny, a.rows) - both
    return np.where(every > 0, both / np.maximum(every, 1), 0.0)
