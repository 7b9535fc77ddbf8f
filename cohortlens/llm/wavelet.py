"""Wavelet matrix: a sequence of ids as bit planes that answer access, count and search.

Plane 0 holds the highest bit of every id in sequence order; each next plane
holds the next bit after a stable partition of the ids by the bits above.
A directory of running one-counts makes rank constant-time.
"""

from __future__ import annotations

import numpy as np

STEP = 512  # bits between two entries of a rank directory


def build(ids: np.ndarray) -> tuple[list[int], list[bytes], list[bytes]]:
    """``(zeros, planes, ranks)`` of the ids, highest bit first."""
    zeros, planes, ranks = [], [], []
    width = int(ids.max()).bit_length() if len(ids) else 0
    for b in reversed(range(width)):
        ones = (ids & ids.dtype.type(1 << b)).astype(bool)
        plane = np.packbits(ones)
        counts = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), STEP // 8), dtype=np.uint32)
        ids = np.concatenate([np.compress(~ones, ids), np.compress(ones, ids)])
        zeros.append(int(len(ones) - counts.sum()))
        planes.append(plane.tobytes())
        ranks.append((np.cumsum(counts) - counts).astype("<u4").tobytes())
    return zeros, planes, ranks


class WaveletMatrix:
    def __init__(self, n: int, zeros, planes, ranks):
        self.n, self.zeros, self.planes = n, list(zeros), list(planes)
        self.ranks = [np.frombuffer(r, dtype="<u4") for r in ranks]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        return cls(len(ids), *build(ids))

    def decode(self) -> np.ndarray:
        """All ids in sequence order."""
        ids = np.zeros(self.n, dtype=np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for b, (z, plane) in enumerate(zip(reversed(self.zeros), reversed(self.planes))):
            ones = np.unpackbits(np.frombuffer(plane, dtype=np.uint8), count=self.n).astype(bool)
            up = np.empty_like(ids)
            up[np.flatnonzero(~ones)] = ids[:z]
            up[np.flatnonzero(ones)] = ids[z:] | ids.dtype.type(1 << b)
            ids = up
        return ids

    def _ones(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        if i == 0:
            return 0
        block = (i - 1) // STEP
        bits = i - block * STEP
        piece = self.planes[level][block * STEP // 8:block * STEP // 8 + (bits + 7) // 8]
        return int(self.ranks[level][block]) + (int.from_bytes(piece, "big") >> (-bits % 8)).bit_count()

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        value = 0
        for level, z in enumerate(self.zeros):
            bit = self.planes[level][i // 8] >> (7 - i % 8) & 1
            ones = self._ones(level, i)
            i = z + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``end`` lie below the last plane."""
        if value < 0 or value >> len(self.zeros):
            return 0, 0
        lo, hi = 0, end
        for level, z in enumerate(self.zeros):
            a, b = self._ones(level, lo), self._ones(level, hi)
            lo, hi = (z + a, z + b) if value >> (len(self.zeros) - 1 - level) & 1 else (lo - a, hi - b)
        return lo, hi

    def rank(self, value: int, end: int | None = None) -> int:
        """Occurrences of ``value`` before position ``end`` (default: all)."""
        lo, hi = self._range(value, self.n if end is None else end)
        return hi - lo

    def select(self, value: int, k: int) -> int:
        """Position of occurrence ``k`` (from 0) of ``value``."""
        lo, hi = self._range(value, self.n)
        if not 0 <= k < hi - lo:
            raise IndexError(k)
        i = lo + k
        for level in reversed(range(len(self.zeros))):
            z = self.zeros[level]
            i = self._find(level, i - z, True) if i >= z else self._find(level, i, False)
        return i

    def _find(self, level: int, k: int, one: bool) -> int:
        """Position of one-bit (or zero-bit) ``k`` of a plane, by bisection on rank."""
        lo, hi = 0, self.n - 1
        while lo < hi:
            mid = (lo + hi) // 2
            ones = self._ones(level, mid + 1)
            if (ones if one else mid + 1 - ones) > k:
                hi = mid
            else:
                lo = mid + 1
        return lo
