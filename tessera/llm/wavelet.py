"""Wavelet matrix over unsigned integers: one bit-plane per bit, most significant first.

Each plane holds one bit per symbol, in the order left by stably moving the zeros of the plane
above in front of its ones. Access, counting and occurrence lookup take one rank or select per
plane, and all of them work on whole arrays of positions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class BitPlane:
    """Bits with constant-time rank, from a running count kept for every 64-bit word."""

    def __init__(self, packed: np.ndarray, n: int):
        padded = np.zeros((n // 64 + 1) * 8, np.uint8)
        padded[: len(packed)] = packed
        self.words = padded.view("<u8")
        self.before = np.zeros(len(self.words) + 1, np.int64)
        np.cumsum(np.bitwise_count(self.words), out=self.before[1:])

    def rank(self, i: np.ndarray) -> np.ndarray:
        """Number of ones before each position."""
        i = np.asarray(i, np.int64)
        word = i >> 6
        mask = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)

    def bit(self, i: np.ndarray) -> np.ndarray:
        i = np.asarray(i, np.int64)
        return (self.words[i >> 6] >> (i & 63).astype(np.uint64)) & np.uint64(1) == 1

    def select(self, k: np.ndarray, one: bool) -> np.ndarray:
        """Position of the k-th (from 0) one or zero."""
        counts = self.before if one else np.arange(len(self.before)) * 64 - self.before
        word = np.searchsorted(counts, k, side="right") - 1
        bits = np.unpackbits(self.words[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        seen = np.cumsum(bits == one, axis=1)
        return word * 64 + (seen <= (k - counts[word])[:, None]).sum(axis=1)


class WaveletMatrix:
    def __init__(self, n: int, planes: list[bytes | np.ndarray]):
        self.n = n
        self.packed = [np.frombuffer(p, np.uint8) for p in planes]
        self._planes: list[BitPlane] | None = None

    @classmethod
    def build(cls, symbols: np.ndarray, levels: int | None = None) -> WaveletMatrix:
        levels = levels or max(1, int(symbols.max(initial=0)).bit_length())
        planes = []
        for level in range(levels - 1, -1, -1):
            ones = (symbols & symbols.dtype.type(1 << level)) != 0
            planes.append(np.packbits(ones, bitorder="little"))
            mask = pa.Array.from_buffers(pa.bool_(), len(ones), [None, pa.py_buffer(planes[-1])])
            held = pa.array(symbols)  # Arrow filters by packed bits faster than NumPy by bytes
            symbols = np.concatenate([held.filter(m).to_numpy() for m in (pc.invert(mask), mask)])
        return cls(len(symbols), planes)

    def decode(self) -> np.ndarray:
        """All symbols in order, by undoing the moves from the last plane to the first."""
        kind = np.uint16 if len(self.packed) <= 16 else np.uint32
        out = np.zeros(self.n, kind)
        for level, packed in enumerate(reversed(self.packed)):
            ones = np.unpackbits(packed, count=self.n, bitorder="little").view(bool)
            zeros = self.n - np.count_nonzero(ones)
            above = np.empty_like(out)
            above[~ones] = out[:zeros]
            above[ones] = out[zeros:] | kind(1 << level)
            out = above
        return out

    @property
    def planes(self) -> list[BitPlane]:
        if self._planes is None:
            self._planes = [BitPlane(p, self.n) for p in self.packed]
            self.zeros = [self.n - int(p.before[-1]) for p in self._planes]
        return self._planes

    def access(self, i: np.ndarray) -> np.ndarray:
        """Symbols at the given positions."""
        i = np.asarray(i, np.int64)
        out = np.zeros(len(i), np.int64)
        for plane, zeros in zip(self.planes, self.zeros_at()):
            one, rank = plane.bit(i), plane.rank(i)
            out = out * 2 + one
            i = np.where(one, zeros + rank, i - rank)
        return out

    def zeros_at(self) -> list[int]:
        _ = self.planes
        return self.zeros

    def _end(self, symbols: np.ndarray, i: np.ndarray) -> np.ndarray:
        """Where positions ``i`` of the sequence land below the last plane, per symbol."""
        for level, (plane, zeros) in enumerate(zip(self.planes, self.zeros_at())):
            one = (symbols >> (len(self.packed) - 1 - level)) & 1 == 1
            rank = plane.rank(i)
            i = np.where(one, zeros + rank, i - rank)
        return i

    def rank(self, symbols: np.ndarray, i: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        symbols, i = np.broadcast_arrays(np.asarray(symbols, np.int64), np.asarray(i, np.int64))
        return self._end(symbols, i) - self._end(symbols, np.zeros_like(i))

    def count(self, symbol: int) -> int:
        known = 0 <= symbol < 1 << len(self.packed)
        return int(self.rank(np.array([symbol]), np.array([self.n]))[0]) if known and self.n else 0

    def locate(self, symbol: int) -> np.ndarray:
        """All positions of a symbol in ascending order."""
        k = np.arange(self.count(symbol), dtype=np.int64)
        if not len(k):
            return k
        i = k + self._end(np.array([symbol]), np.array([0]))[0]
        for level in range(len(self.packed) - 1, -1, -1):
            one = bool((symbol >> (len(self.packed) - 1 - level)) & 1)
            i = self.planes[level].select(i - self.zeros_at()[level] if one else i, one)
        return i
