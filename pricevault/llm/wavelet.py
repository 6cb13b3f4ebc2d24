"""A sequence of token ids as a wavelet matrix.

Bit-plane k holds bit k (from the highest) of every id, in the order that
stable partitions by the bits before it have left. With the number of ones
before each block of bits, an id can be read at any place, an id's
occurrences counted, and the n-th of them found, without unpacking the rest.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 512
HEAD = struct.Struct("<QB")


class WaveletMatrix:
    def __init__(self, size: int, planes: list[np.ndarray]):
        self.size = size
        self.planes = planes
        ones = [np.bitwise_count(p).astype(np.int64) for p in planes]
        self.zeros = [size - int(o.sum()) for o in ones]
        step = BLOCK // 8
        self.before = [np.concatenate([[0], np.cumsum(np.add.reduceat(o, np.arange(0, len(o), step)))]) if len(o) else np.zeros(1, np.int64) for o in ones]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        most, planes = int(ids.max(initial=0)), []
        left = ids.astype(np.min_scalar_type(most))
        for k in range(most.bit_length() - 1, -1, -1):
            one = left & left.dtype.type(1 << k) != 0
            planes.append(np.packbits(one))
            # For bits without a pattern, compress takes a third of the time of left[one].
            left = np.concatenate([np.compress(~one, left), np.compress(one, left)])
        return cls(len(ids), planes)

    def _ones(self, plane: int, at: int) -> int:
        """Ones before place ``at``."""
        block, bits = at // BLOCK, self.planes[plane]
        count = int(self.before[plane][block]) + int(np.bitwise_count(bits[block * (BLOCK // 8) : at // 8]).sum())
        return count + (int(bits[at // 8]) >> (8 - at % 8)).bit_count() if at % 8 else count

    def access(self, at: int) -> int:
        """The id at a place."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        value = 0
        for k, bits in enumerate(self.planes):
            one = int(bits[at // 8]) >> (7 - at % 8) & 1
            ones = self._ones(k, at)
            at = self.zeros[k] + ones if one else at - ones
            value = value * 2 + one
        return value

    def rank(self, token: int, at: int | None = None) -> int:
        """How often an id occurs before a place; in all without one."""
        begin, end = self._range(token, self.size if at is None else at)
        return end - begin

    def _range(self, token: int, at: int) -> tuple[int, int]:
        if token >> len(self.planes):
            return 0, 0
        begin, end = 0, at
        for k in range(len(self.planes)):
            b, e = self._ones(k, begin), self._ones(k, end)
            one = token >> (len(self.planes) - 1 - k) & 1
            begin, end = (self.zeros[k] + b, self.zeros[k] + e) if one else (begin - b, end - e)
        return begin, end

    def select(self, token: int, nth: int) -> int:
        """The place of an id's n-th occurrence, counted from 0."""
        begin, end = self._range(token, self.size)
        if not 0 <= nth < end - begin:
            raise IndexError(nth)
        low, high = 0, self.size - 1
        while low < high:
            middle = (low + high) // 2
            if self.rank(token, middle + 1) > nth:
                high = middle
            else:
                low = middle + 1
        return low

    def to_ids(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        for k in range(len(self.planes) - 1, -1, -1):
            one = np.unpackbits(self.planes[k], count=self.size).view(bool)
            up = np.empty_like(ids)
            up[np.flatnonzero(~one)] = ids[: self.zeros[k]]
            up[np.flatnonzero(one)] = ids[self.zeros[k] :] | ids.dtype.type(1 << (len(self.planes) - 1 - k))
            ids = up
        return ids.astype(np.uint32)

    def to_bytes(self) -> bytes:
        return HEAD.pack(self.size, len(self.planes)) + b"".join(p.tobytes() for p in self.planes)

    @classmethod
    def from_bytes(cls, packed: bytes) -> WaveletMatrix:
        size, n = HEAD.unpack_from(packed)
        width = (size + 7) // 8
        body = np.frombuffer(packed, np.uint8, offset=HEAD.size)
        return cls(size, [body[k * width : (k + 1) * width] for k in range(n)])
