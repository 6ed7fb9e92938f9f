"""Ascending whole numbers in few bits, with access by number and successor search for whole numpy arrays of queries.

Each number is cut in two: its low bits are stored as they are, its high part as
steps in a bit vector, where the i-th set bit stands at place i + high part. All
parts are plain arrays of 64-bit words, so they can be used from a mapped file.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64


class EliasFano:
    """A stored ascending sequence; ``parts`` as :meth:`encode` returns them."""

    def __init__(self, parts: dict[str, np.ndarray]):
        self.n, self._shift = int(parts["meta"][0]), int(parts["meta"][1])
        self._low, self._high = parts["low"], parts["high"]
        self._ones = np.concatenate(([0], np.cumsum(np.bitwise_count(self._high), dtype=np.int64)))
        self._zeros = 64 * np.arange(len(self._ones)) - self._ones

    @staticmethod
    def encode(values: np.ndarray) -> dict[str, np.ndarray]:
        """The parts of an ascending array of unsigned 64-bit integers."""
        values = values.astype(_U)
        n = len(values)
        top = int(values[-1]) if n else 0
        shift = max(0, (top // max(n, 1)).bit_length() - 1)
        place = (values >> _U(shift)).astype(np.int64) + np.arange(n)
        bits = np.zeros(((top >> shift) + n + 1) // 64 * 64 + 64, np.uint8)
        bits[place] = 1
        low = np.zeros(n * shift // 64 + 2, _U)
        if shift and n:
            each = np.unpackbits((values & _U(2**shift - 1)).astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
            packed = np.packbits(each[:, :shift], bitorder="little")
            low.view(np.uint8)[: len(packed)] = packed
        return {"meta": np.array([n, shift], _U), "low": low, "high": np.packbits(bits, bitorder="little").view(_U)}

    def get(self, i: np.ndarray) -> np.ndarray:
        """The values numbered ``i``."""
        return ((self._select(i, self._ones, False) - i).astype(_U) << _U(self._shift)) | self._low_bits(i)

    def successor(self, x: np.ndarray) -> np.ndarray:
        """For each ``x`` the number of the first value that is not below it (``n`` if there is none)."""
        last = int(self._zeros[-1])
        high = np.minimum(x >> _U(self._shift), _U(last)).astype(np.int64)
        beyond = high >= last
        high = np.minimum(high, last - 1)
        start = np.where(high > 0, self._select(np.maximum(high - 1, 0), self._zeros, True) - high + 1, 0)
        end = self._select(high, self._zeros, True) - high
        target = x & _U(2**self._shift - 1)
        while (open_ := start < end).any():
            at = np.flatnonzero(open_)
            middle = (start[at] + end[at]) // 2
            below = self._low_bits(middle) < target[at]
            start[at] = np.where(below, middle + 1, start[at])
            end[at] = np.where(below, end[at], middle)
        return np.where(beyond, self.n, start)

    def _low_bits(self, i: np.ndarray) -> np.ndarray:
        if not self._shift:
            return np.zeros(len(i), _U)
        bit = i * self._shift
        word, offset = bit >> 6, (bit & 63).astype(_U)
        rest = (self._low[word + 1] << _U(1)) << (_U(63) - offset)
        return ((self._low[word] >> offset) | rest) & _U(2**self._shift - 1)

    def _select(self, k: np.ndarray, before: np.ndarray, zeros: bool) -> np.ndarray:
        """Place of the set (or clear) bit number ``k`` of the bit vector; ``before`` counts them ahead of each word."""
        word = np.searchsorted(before, k, "right") - 1
        left = (k - before[word]).astype(np.int64)
        bits = ~self._high[word] if zeros else self._high[word]
        place = word * 64
        for step in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(bits & _U(2**step - 1)).astype(np.int64)
            skip = left >= count
            left -= np.where(skip, count, 0)
            place += np.where(skip, step, 0)
            bits = np.where(skip, bits >> _U(step), bits)
        return place
