"""Elias-Fano coding of ascending 64-bit numbers, searched in place.

A number is split in low bits, packed side by side, and a high part, which a
bit string holds in unary.  A sequence takes about two bits a number more than
the low bits alone.  The coded form is one byte string that can be stored and
mapped into memory; reading needs no decoding.
"""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray) -> bytes:
    """Code strictly ascending unsigned numbers."""
    n = len(values)
    if not n:
        return np.zeros(3, np.uint64).tobytes()
    width = min(56, max(0, int(values[-1]) // n).bit_length())
    low = (values[:, None] >> np.arange(width, dtype=np.uint64)).astype(np.uint8) & 1 if width else np.zeros((n, 0), np.uint8)
    packed = np.packbits(low.ravel(), bitorder="little")
    high = (values >> np.uint64(width)).astype(np.int64)
    unary = np.zeros(int(high[-1]) + n + 1, dtype=bool)
    unary[high + np.arange(n)] = True
    head = np.array([n, width, len(packed)], dtype=np.uint64)
    return head.tobytes() + packed.tobytes() + bytes(8) + np.packbits(unary, bitorder="little").tobytes()


class Sequence:
    """A coded sequence with search by value."""

    def __init__(self, data: bytes):
        self.n, width, size = (int(x) for x in np.frombuffer(data, np.uint64, 3))
        if not self.n:
            return
        self.width, self.mask = np.uint64(width), np.uint64((1 << width) - 1)
        self.low = np.ndarray(size + 1, dtype="<u8", buffer=data, offset=24, strides=(1,))
        unary = np.unpackbits(np.frombuffer(data, np.uint8, offset=24 + size + 8), bitorder="little")
        # The k-th zero ends the numbers with high part k.
        self.ends = np.flatnonzero(unary == 0)
        self.ends -= np.arange(len(self.ends))
        self.ends = np.minimum(self.ends, self.n)

    def low_bits(self, at: np.ndarray) -> np.ndarray:
        bit = at.astype(np.uint64) * self.width
        return (self.low[bit >> np.uint64(3)] >> (bit & np.uint64(7))) & self.mask

    def find(self, values: np.ndarray) -> np.ndarray:
        """The position of each value, or -1 where the sequence doesn't hold it."""
        out = np.full(len(values), -1, dtype=np.int64)
        if not self.n:
            return out
        high = (values >> self.width).astype(np.int64)
        live = np.flatnonzero(high < len(self.ends))
        high = high[live]
        wanted = values[live] & self.mask
        first = np.where(high > 0, self.ends[np.maximum(high - 1, 0)], 0)
        last = self.ends[high]
        stop = last.copy()
        while (open_ := np.flatnonzero(first < last)).size:
            middle = (first[open_] + last[open_]) >> 1
            less = self.low_bits(middle) < wanted[open_]
            first[open_[less]] = middle[less] + 1
            last[open_[~less]] = middle[~less]
        inside = np.flatnonzero(first < stop)
        inside = inside[self.low_bits(first[inside]) == wanted[inside]]
        out[live[inside]] = first[inside]
        return out
