"""Texts as flat byte arrays: words, word hashes and hashes of word runs, for whole Arrow batches at once.

A word is a run of bytes between separators. Its 64-bit hash is a polynomial
over random byte values, taken from prefix sums, so hashing a batch is a few
numpy passes and no Python loop over words. The arithmetic wraps at 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space: the space and the bytes 9 to 13.
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
#: Everything in ASCII but letters and digits.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
#: Maps A-Z to a-z.
LOWER = np.array([i + 32 if 65 <= i <= 90 else i for i in range(256)], np.uint8)

_RNG = np.random.default_rng(20240315)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15 | 1
_SLICE = 1 << 20
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of at most ``limit`` bytes of text, or one row where a text is longer."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(sizes):
            done = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, done + limit, "right")))
            yield batch.slice(at, end - at)
            at = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end as bytes, and where each begins, with the total length last; a null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def find_words(data: np.ndarray, at: np.ndarray, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte of each word, the byte after its last, and per text the number of its first word (with the total last)."""
    inside = np.concatenate(([False], ~separators[data], [False]))
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends, np.searchsorted(starts, at)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _SLICE, "right")))
        part = _BYTE[data[starts[i] : ends[j - 1]]]
        out[i:j] = hash_runs(part, starts[i:j] - starts[i], ends[i:j] - starts[i])
        i = j
    return out


def hash_runs(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``values[first:end]`` of 64-bit values."""
    up, down = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[end] - total[first]) * down[first])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, _SLICE + 1)
        tables = []
        for base in (_STEP, pow(_STEP, -1, 2**64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table))
        _powers = (tables[0], tables[1])
    return _powers


def owner(first: np.ndarray) -> np.ndarray:
    """For items numbered through all texts: which text each belongs to; ``first`` as from :func:`find_words`."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Of nodes 0 to n-1 linked by pairs (a, b): the smallest node that each can reach."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root = root[root]
        if (root == before).all():
            break
        keep = root[a] != root[b]
        a, b = a[keep], b[keep]
    return root
