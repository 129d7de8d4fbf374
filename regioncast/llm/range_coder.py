"""Static range asymmetric numeral system (rANS) for sequences of token ids.

All sequences share one table of symbol frequencies.  A sequence is cut into
segments of 8,192 ids, each dealt over 32 interleaved states.  The states that a
segment ends with are its checkpoint: decoding can start at any of them, and all
segments of a sequence are coded side by side as numpy vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANES = 32
STEPS = 256
SEGMENT = LANES * STEPS
# A state lies between 2**31 and 2**63 and gives off 32 bits at a time.
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)


@dataclass
class Coded:
    """A coded sequence: its length, the checkpoint of each segment, where each segment's words end, and the words."""

    length: int
    states: bytes
    ends: np.ndarray
    words: bytes


class RangeCoder:
    """Encodes and decodes ids below ``len(counts)``; an id with count 0 can't be encoded."""

    def __init__(self, counts: np.ndarray):
        counts = np.asarray(counts, dtype=np.float64)
        # At least 16 slots for each id, so that rounding costs little.
        self.bits = np.uint64(max(16, int(len(counts)).bit_length() + 4))
        slots = 1 << int(self.bits)
        used = counts > 0
        share = np.floor(counts / max(counts.sum(), 1) * (slots - used.sum())).astype(np.int64) + used
        if len(share):
            share[share.argmax()] += slots - share.sum()
        # The last symbol fills the slots alone.  It leaves a state as it is and stands after a sequence's end.
        self.idle = len(counts)
        self.share = np.append(share, slots).astype(np.uint64)
        self.first = np.append(np.cumsum(share) - share, 0).astype(np.uint64)
        self.symbols = np.repeat(np.arange(len(share), dtype=np.uint32), share)

    def encode(self, ids: np.ndarray) -> Coded:
        segments = -(-len(ids) // SEGMENT)
        grid = np.full(segments * SEGMENT, self.idle, dtype=np.uint32)
        grid[: len(ids)] = ids
        if not self.share[grid].all():
            raise ValueError("an id is missing from the shared frequency table")
        grid = grid.reshape(segments, STEPS, LANES)
        words = np.zeros(grid.shape, dtype="<u4")
        sent = np.zeros(grid.shape, dtype=bool)
        state = np.full((segments, LANES), LOW)
        for step in reversed(range(STEPS)):
            share = self.share[grid[:, step]]
            full = state >= share << (np.uint64(63) - self.bits)
            sent[:, step] = full
            words[:, step] = state & np.uint64(0xFFFFFFFF)
            times, rest = np.divmod(np.where(full, state >> WORD, state), share)
            state = (times << self.bits) + rest + self.first[grid[:, step]]
        ends = np.cumsum(sent.sum(axis=(1, 2)))
        return Coded(len(ids), state.astype("<u8").tobytes(), ends, words[sent].tobytes())

    def decode(self, coded: Coded, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` to ``stop`` (all by default), read from the last checkpoint before them on."""
        stop = coded.length if stop is None else min(stop, coded.length)
        if start >= stop:
            return np.zeros(0, dtype=np.uint32)
        a, b = start // SEGMENT, -(-stop // SEGMENT)
        state = np.frombuffer(coded.states, "<u8").reshape(-1, LANES)[a:b]
        words = np.append(np.frombuffer(coded.words, "<u4"), 0).astype(np.uint64)
        at = np.concatenate([[0], coded.ends])[a:b].astype(np.int64)
        out = np.empty((b - a, STEPS, LANES), dtype=np.uint32)
        # Where each segment ends, counted from its own first id.
        left = coded.length - SEGMENT * np.arange(a, b)[:, None]
        mask = (np.uint64(1) << self.bits) - np.uint64(1)
        for step in range(STEPS):
            slot = state & mask
            symbol = self.symbols[slot]
            if left[-1] < SEGMENT:
                symbol = np.where(step * LANES + np.arange(LANES) < left, symbol, np.uint32(self.idle))
            out[:, step] = symbol
            state = self.share[symbol] * (state >> self.bits) + slot - self.first[symbol]
            low = state < LOW
            rank = np.cumsum(low, axis=1)
            state = np.where(low, state << WORD | words[at[:, None] + rank - 1], state)
            at = at + rank[:, -1]
        if (state != LOW).any():
            raise ValueError("coded ids are damaged")
        return out.reshape(-1)[start - a * SEGMENT : stop - a * SEGMENT]
