"""Static three-wise binary fuse filters over 64-bit keys.

A filter answers "certainly absent" or "perhaps present" for a fixed set of
keys in about 18 bits a key with 16-bit fingerprints (false positives: one in
65,536).  It is built once for an immutable snapshot and stored as bytes.
"""

from __future__ import annotations

import math

import numpy as np

from regioncast.llm.wordhash import mix

_HEADER = 3  # seed, segment length, segment count: three 64-bit numbers


def _slots(keys: np.ndarray, seed: int, length: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Three slots, in neighbouring segments, and the 16-bit fingerprint of each key."""
    h = mix(keys + np.uint64(seed))
    first = ((h >> np.uint64(32)) * np.uint64(segments * length)) >> np.uint64(32)
    g = mix(h)
    mask = np.uint64(length - 1)
    second = (first + np.uint64(length)) ^ (g & mask)
    third = (first + np.uint64(2 * length)) ^ ((g >> np.uint64(20)) & mask)
    return np.stack([first, second, third]).astype(np.int64), (g >> np.uint64(48)).astype(np.uint16)


def build(keys: np.ndarray) -> bytes:
    """The filter of a set of 64-bit keys; repeated keys count once, no keys give a filter that holds nothing."""
    keys = np.unique(keys.astype(np.uint64))
    n = len(keys)
    if not n:
        return b""
    length = 1 << max(2, int(math.log(max(n, 2)) / math.log(3.33) + 2.25))
    factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
    segments = max(1, math.ceil(n * factor / length) - 2)
    seed = 1
    while True:
        slots, prints = _slots(keys, seed, length, segments)
        order = _peel(slots, (segments + 2) * length)
        if order is not None:
            break
        seed += 1
        segments += seed % 4 == 0  # a little more room after repeated failures
    table = np.zeros((segments + 2) * length, dtype=np.uint16)
    for which, slot in reversed(order):
        a, b, c = slots[:, which]
        table[slot] = prints[which] ^ table[a] ^ table[b] ^ table[c]
    return np.array([seed, length, segments], dtype=np.uint64).tobytes() + table.tobytes()


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of keys that are alone in some slot once earlier rounds are taken out; None if some never are."""
    n = slots.shape[1]
    count = np.bincount(slots.ravel(), minlength=size)
    total = np.zeros(size, dtype=np.int64)
    for row in slots:
        np.add.at(total, row, np.arange(n))
    order, left, alone = [], n, np.flatnonzero(count == 1)
    while len(alone):
        which, at = np.unique(total[alone], return_index=True)
        order.append((which, alone[at]))
        left -= len(which)
        touched = slots[:, which]
        for row in touched:
            np.subtract.at(count, row, 1)
            np.subtract.at(total, row, which)
        touched = np.unique(touched)
        alone = touched[count[touched] == 1]
    return order if left == 0 else None


def contains(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key, whether it may be in the filter's set (never false for one that is)."""
    if not filter_bytes:
        return np.zeros(len(keys), dtype=bool)
    seed, length, segments = (int(x) for x in np.frombuffer(filter_bytes, np.uint64, _HEADER))
    table = np.frombuffer(filter_bytes, np.uint16, offset=8 * _HEADER)
    (a, b, c), prints = _slots(keys.astype(np.uint64), seed, length, segments)
    return table[a] ^ table[b] ^ table[c] == prints
