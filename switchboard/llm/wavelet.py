"""Wavelet matrix: a sequence of ids as bit-planes that can be searched as they are.

Level by level, from the highest bit down, a plane holds that bit of every id,
and the ids are then dealt stably to those with a 0 and those with a 1.
Following an id through the planes takes one count of ones (rank) a level, and
counts at fixed steps make that count cheap.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Bits between two stored counts.
STEP = 512


@dataclass
class WaveletMatrix:
    """``planes``: packed bits by level; ``ones``: for each level, ones before every STEPth bit; ``zeros`` by level."""

    size: int
    planes: np.ndarray  # uint8, (levels, bytes)
    ones: np.ndarray  # uint32, (levels, steps + 1)
    zeros: np.ndarray  # int64, (levels,)

    @classmethod
    def build(cls, ids: np.ndarray, levels: int) -> WaveletMatrix:
        ids = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        width = -(-len(ids) // STEP) * STEP // 8
        planes = np.zeros((levels, width), dtype=np.uint8)
        zeros = np.zeros(levels, dtype=np.int64)
        for level in range(levels):
            bit = (ids >> (levels - 1 - level)) & 1 == 1
            packed = np.packbits(bit)
            planes[level, : len(packed)] = packed
            ids = np.concatenate([np.compress(~bit, ids), np.compress(bit, ids)])
            zeros[level] = len(ids) - np.count_nonzero(bit)
        counts = np.bitwise_count(planes).reshape(levels, -1, STEP // 8).sum(axis=2, dtype=np.uint32)
        ones = np.concatenate([np.zeros((levels, 1), np.uint32), counts.cumsum(axis=1, dtype=np.uint32)], axis=1)
        return cls(len(ids), planes, ones, zeros)

    @classmethod
    def from_bytes(cls, size: int, planes: bytes, ones: bytes, zeros: np.ndarray) -> WaveletMatrix:
        levels = len(zeros)
        return cls(size, np.frombuffer(planes, np.uint8).reshape(levels, -1),
                   np.frombuffer(ones, "<u4").reshape(levels, -1), np.asarray(zeros, dtype=np.int64))

    def _rank(self, level: int, at: np.ndarray) -> np.ndarray:
        """Ones among the first ``at`` bits of a level."""
        step, rest = np.divmod(at, STEP)
        first = step * (STEP // 8)
        total = self.ones[level][step].astype(np.int64)
        row = np.append(self.planes[level], np.uint8(0))
        for i in range(STEP // 8):
            bits = np.clip(rest - 8 * i, 0, 8)
            if not bits.any():
                break
            mask = (0xFF00 >> bits & 0xFF).astype(np.uint8)
            total += np.bitwise_count(row[np.minimum(first + i, len(row) - 1)] & mask)
        return total

    def access(self, at: np.ndarray) -> np.ndarray:
        """The ids at positions ``at``."""
        at = np.asarray(at, dtype=np.int64)
        ids = np.zeros(len(at), dtype=np.int64)
        for level, zeros in enumerate(self.zeros):
            bit = self.planes[level][at >> 3] >> (7 - (at & 7)) & 1
            before = self._rank(level, at)
            at = np.where(bit, zeros + before, at - before)
            ids = ids << 1 | bit
        return ids

    def _run(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` in [start, end) lie below the last level."""
        span = np.array([start, end], dtype=np.int64)
        for level, zeros in enumerate(self.zeros):
            before = self._rank(level, span)
            span = zeros + before if token >> (len(self.zeros) - 1 - level) & 1 else span - before
        return int(span[0]), int(span[1])

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` stands in [start, end)."""
        if token >> len(self.zeros):
            return 0
        first, last = self._run(token, start, self.size if end is None else end)
        return last - first

    def find(self, token: int) -> np.ndarray:
        """All positions of ``token``, ascending: its run below the last level, followed back up."""
        if token >> len(self.zeros):
            return np.zeros(0, dtype=np.int64)
        at = np.arange(*self._run(token, 0, self.size), dtype=np.int64)
        for level in reversed(range(len(self.zeros))):
            bit = np.unpackbits(self.planes[level], count=self.size)
            one = token >> (len(self.zeros) - 1 - level) & 1
            at = np.flatnonzero(bit == one)[at - one * self.zeros[level]]
        return at

    def decode(self) -> np.ndarray:
        """All ids in order: each level's deal undone, from the last up."""
        levels = len(self.zeros)
        ids = np.zeros(self.size, dtype=np.uint16 if levels <= 16 else np.uint32)
        for level in reversed(range(levels)):
            bit = np.unpackbits(self.planes[level], count=self.size).view(bool)
            dealt = np.empty_like(ids)
            dealt[~bit] = ids[: self.zeros[level]]
            dealt[bit] = ids[self.zeros[level] :] | ids.dtype.type(1 << (levels - 1 - level))
            ids = dealt
        return ids
