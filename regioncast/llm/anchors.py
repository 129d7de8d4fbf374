"""Content-defined anchors of 100-byte strings.

Of the 69 strings of 32 bytes inside any string of 100 bytes, the one with the
least hash, the leftmost if several are equal, is its anchor.  Equal strings have
equal anchors at equal places, so only about one position in 35 has to be
indexed to find all repeats of 100 bytes or more.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from regioncast.llm.wordhash import mix

LENGTH = 100
GRAM = 32
WIDTH = LENGTH - GRAM + 1
_ROOT = 0x9E3779B97F4A7C15
_INVERSE = pow(_ROOT, -1, 1 << 64)
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


class Rolling:
    """Hashes of any substring of a byte string, from running sums."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(20, int(len(data) + 1).bit_length())
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[data] * _powers(_ROOT, size)[: len(data)], out=self.sums[1:])
        self.back = _powers(_INVERSE, size)

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.back[start])

    def all(self, length: int) -> np.ndarray:
        """The hashes of all substrings of one length."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.back[:n])


def anchor_of(hashes: np.ndarray) -> np.ndarray:
    """The anchor of each window of ``WIDTH`` neighbouring hashes."""
    n = len(hashes) - WIDTH + 1
    at = np.arange(len(hashes), dtype=np.int32)
    low, reach = hashes, 1
    while reach * 2 <= WIDTH:
        right = low[reach:] < low[:-reach]
        at = np.where(right, at[reach:], at[:-reach])
        low = np.where(right, low[reach:], low[:-reach])
        reach *= 2
    shift = WIDTH - reach
    right = low[shift : shift + n] < low[:n]
    return np.where(right, at[shift : shift + n], at[:n])
