"""Wavelet matrix: a sequence of small integers as bit-planes that can be searched.

Plane 0 holds the highest bit of every value in order. Each next plane holds the
next bit after the values with a 0 in the plane above were moved, in order, before
those with a 1. With counts of ones at regular steps (rank), one pass down the
planes reads a value, counts a value's occurrences, or finds the n-th of them.
"""

from __future__ import annotations

import struct

import numpy as np

_STEP = 64  # bytes between stored counts of ones


class WaveletMatrix:
    def __init__(self, size: int, planes: np.ndarray, zeros: list[int]):
        self.size, self.planes, self.zeros = size, planes, zeros
        whole = np.zeros((len(planes), -(-planes.shape[1] // _STEP) * _STEP), np.uint8)
        whole[:, :planes.shape[1]] = planes
        ones = np.bitwise_count(whole.reshape(len(planes), -1, _STEP)).sum(axis=2, dtype=np.int64)
        self._ones = np.concatenate((np.zeros((len(planes), 1), np.int64), np.cumsum(ones, axis=1)), axis=1)

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(values.max()).bit_length()) if len(values) else 1
        row = values.astype(np.uint16 if bits <= 16 else np.uint32)
        planes = np.empty((bits, -(-len(row) // 8)), np.uint8)
        zeros = []
        for k in range(bits):
            one = (row & row.dtype.type(1 << (bits - 1 - k))).astype(bool)
            planes[k] = np.packbits(one)
            low = np.flatnonzero(~one)
            zeros.append(len(low))
            row = np.concatenate((row.take(low), row.take(np.flatnonzero(one))))
        return cls(len(values), planes, zeros)

    def to_bytes(self) -> bytes:
        """Number of values and planes, zeros of each plane, then the planes (little-endian)."""
        return struct.pack(f"<QQ{len(self.zeros)}Q", self.size, len(self.zeros), *self.zeros) + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        size, bits = struct.unpack_from("<QQ", data)
        zeros = list(struct.unpack_from(f"<{bits}Q", data, 16))
        planes = np.frombuffer(data, np.uint8, offset=16 + 8 * bits).reshape(bits, -(-size // 8))
        return cls(size, planes, zeros)

    def values(self) -> np.ndarray:
        """The whole sequence, undoing the planes from the last to the first."""
        row = np.zeros(self.size, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for k in reversed(range(len(self.zeros))):
            one = np.unpackbits(self.planes[k], count=self.size).view(bool)
            above = np.empty_like(row)
            above[np.flatnonzero(~one)] = row[:self.zeros[k]]
            above[np.flatnonzero(one)] = row[self.zeros[k]:] | row.dtype.type(1 << (len(self.zeros) - 1 - k))
            row = above
        return row

    def _rank(self, plane: int, upto: int) -> int:
        """Ones among the first ``upto`` bits of a plane."""
        byte = upto >> 3
        begin = byte // _STEP
        count = self._ones[plane, begin] + int(np.bitwise_count(self.planes[plane, begin * _STEP:byte]).sum())
        return int(count) + (int(self.planes[plane, byte]) >> (8 - (upto & 7))).bit_count() if upto & 7 else int(count)

    def _select(self, plane: int, bit: int, nth: int) -> int:
        """Position of the ``nth`` (from 0) ``bit`` of a plane."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            ones = self._rank(plane, middle + 1)
            if (ones if bit else middle + 1 - ones) > nth:
                high = middle
            else:
                low = middle + 1
        return low

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.size:
            raise IndexError(i)
        value = 0
        for k, zeros in enumerate(self.zeros):
            bit = int(self.planes[k, i >> 3]) >> (7 - (i & 7)) & 1
            ones = self._rank(k, i)
            i = zeros + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def _descend(self, value: int, upto: int) -> tuple[int, int]:
        begin, end = 0, upto
        for k, zeros in enumerate(self.zeros):
            ones = self._rank(k, begin), self._rank(k, end)
            if value >> (len(self.zeros) - 1 - k) & 1:
                begin, end = zeros + ones[0], zeros + ones[1]
            else:
                begin, end = begin - ones[0], end - ones[1]
        return begin, end

    def count(self, value: int, upto: int | None = None) -> int:
        """Occurrences of ``value`` among the first ``upto`` values."""
        if value < 0 or value >> len(self.zeros):
            return 0
        begin, end = self._descend(value, self.size if upto is None else upto)
        return end - begin

    def find(self, value: int, nth: int) -> int:
        """Position of the ``nth`` (from 0) occurrence of ``value``; -1 if there is none."""
        if not 0 <= nth < self.count(value):
            return -1
        at = self._descend(value, 0)[0] + nth
        for k in reversed(range(len(self.zeros))):
            bit = value >> (len(self.zeros) - 1 - k) & 1
            at = self._select(k, bit, at - self.zeros[k] if bit else at)
        return at
