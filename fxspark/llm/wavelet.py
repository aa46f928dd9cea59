"""Token ids stored as wavelet matrices: bit planes that answer queries without unpacking the ids.

Plane 0 holds the highest bit of every id.  Each further plane holds the next bit, after a stable sort that moved ids with
a 0 in the plane before to the front.  With the number of ones before every 512th position, one can read the id at a
position, count an id before a position and find its k-th occurrence in time that depends on the number of planes only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_STEP = 512


@dataclass
class WaveletMatrix:
    """``size`` ids; for each plane its packed bits, ones before every 512th position, and number of zeros."""

    size: int
    planes: list[np.ndarray]
    ranks: list[np.ndarray]
    zeros: list[int]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        depth = max(1, int(ids.max(initial=0)).bit_length())
        row = ids.astype(np.uint16 if depth <= 16 else np.uint32)
        planes, ranks, zeros = [], [], []
        for shift in range(depth - 1, -1, -1):
            bits = (row >> row.dtype.type(shift)) & row.dtype.type(1) != 0
            planes.append(np.packbits(bits))
            ranks.append(_rank_steps(planes[-1]))
            low = np.compress(~bits, row)
            zeros.append(len(low))
            row = np.concatenate([low, np.compress(bits, row)])
        return cls(len(ids), planes, ranks, zeros)

    def to_bytes(self) -> bytes:
        """All planes, one after the other."""
        return b"".join(p.tobytes() for p in self.planes)

    @classmethod
    def from_bytes(cls, size: int, zeros: list[int], data: bytes) -> WaveletMatrix:
        planes = list(np.frombuffer(data, dtype=np.uint8).reshape(len(zeros), -1)) if size else [np.empty(0, np.uint8)] * len(zeros)
        return cls(size, planes, [_rank_steps(p) for p in planes], list(zeros))

    def _ones(self, plane: int, end: int) -> int:
        """Ones before position ``end``."""
        step, data = end // _STEP, self.planes[plane]
        whole = end // 8
        total = int(self.ranks[plane][step]) + int(np.bitwise_count(data[step * (_STEP // 8) : whole]).sum())
        return total + (int(data[whole]) >> (8 - end % 8)).bit_count() if end % 8 else total

    def _select(self, plane: int, bit: bool, k: int) -> int:
        """Position of the ``k``-th (from 0) one or zero of a plane."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            ones = self._ones(plane, middle + 1)
            if (ones if bit else middle + 1 - ones) > k:
                high = middle
            else:
                low = middle + 1
        return low

    def access(self, position: int) -> int:
        """The id at a position."""
        found = 0
        for plane, zeros in enumerate(self.zeros):
            ones = self._ones(plane, position)
            bit = self._ones(plane, position + 1) > ones
            found = 2 * found + bit
            position = zeros + ones if bit else position - ones
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the ids equal to ``token`` before ``end`` lie after the last sort."""
        if token >> len(self.zeros):
            return 0, 0
        start = 0
        for plane, zeros in enumerate(self.zeros):
            a, b = self._ones(plane, start), self._ones(plane, end)
            if token >> (len(self.zeros) - 1 - plane) & 1:
                start, end = zeros + a, zeros + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often an id occurs before position ``end`` (default: anywhere)."""
        start, end = self._range(token, self.size if end is None else end)
        return end - start

    def find(self, token: int, k: int) -> int:
        """Position of the ``k``-th occurrence of an id, from 0; -1 if there are no more than ``k``."""
        start, end = self._range(token, self.size)
        if k >= end - start:
            return -1
        position = start + k
        for plane in range(len(self.zeros) - 1, -1, -1):
            bit = bool(token >> (len(self.zeros) - 1 - plane) & 1)
            position = self._select(plane, bit, position - self.zeros[plane] if bit else position)
        return position

    def ids(self) -> np.ndarray:
        """All ids in order, by undoing the sorts."""
        kind = np.uint16 if len(self.zeros) <= 16 else np.uint32
        row = np.zeros(self.size, dtype=kind)
        for shift, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            bits = np.unpackbits(plane, count=self.size).view(bool)
            before = np.empty_like(row)
            before[np.flatnonzero(~bits)] = row[:zeros]
            before[np.flatnonzero(bits)] = row[zeros:] | kind(1 << shift)
            row = before
        return row


def _rank_steps(plane: np.ndarray) -> np.ndarray:
    """Ones before every 512th position."""
    padded = np.zeros(-(-max(1, len(plane)) // (_STEP // 8)) * (_STEP // 8), dtype=np.uint8)
    padded[: len(plane)] = plane
    counts = np.bitwise_count(padded).reshape(-1, _STEP // 8).sum(axis=1, dtype=np.int64)
    return np.concatenate([[0], np.cumsum(counts)])
