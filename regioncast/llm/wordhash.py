"""Vectorised word and shingle hashing of Arrow text batches.

Words are runs of bytes other than the ASCII white space 0x20 and 0x09-0x0D.
A whole batch is hashed with a few numpy passes over its text buffer, so the
cost per word is tens of nanoseconds and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; a null is an empty text."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]] if len(offsets) else data, offsets - offsets[0]


def sliced(batches: Iterable[pa.RecordBatch], text: int, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices of about ``limit`` bytes of text, so that a worker's arrays stay small.

    ``text`` is the position of the text column.  A longer text has a slice of its own, and no slice has more than
    65,536 rows.
    """
    for batch in batches:
        offsets, at = text_bytes(batch.column(text))[1], 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            to = min(to, at + (1 << 16))
            yield batch.slice(at, to - at)
            at = to


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each row (one entry more than rows)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~SPACE[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    # A row's end also ends a word, even when the next row starts with one.
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[1:-1][cuts]
    last[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(padded) - 7, dtype="<u8", buffer=padded, strides=(1,))
    left = ends - starts
    out = mix(left.astype(np.uint64) * _STEP)
    live, at = np.arange(len(starts)), starts
    while len(live):
        rest = left[live]
        drop = (np.uint64(8) * (8 - np.minimum(rest, 8)).astype(np.uint64))
        piece = (eight[at] << drop) >> drop
        out[live] = mix(out[live] * _STEP + piece)
        keep = rest > 8
        left[live] -= 8
        live, at = live[keep], at[keep] + 8
    return out


def hashed_words(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a text column in order, and the word offsets of its rows."""
    data, offsets = text_bytes(column)
    if lower:
        data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets)
    return span_hashes(data, starts, ends), rows


def shingles(words: np.ndarray, rows: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of ``size`` words within a row, repeats included, and their row offsets.

    A row with fewer words, but at least one, has a single shingle of all its words.
    """
    count = np.diff(rows)
    n = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    out_rows = np.concatenate([[0], np.cumsum(n)])
    first = np.repeat(rows[:-1], n) + (np.arange(out_rows[-1]) - np.repeat(out_rows[:-1], n))
    length = np.repeat(np.minimum(count, size), n)
    out = mix(length.astype(np.uint64))
    short = np.flatnonzero(length < size)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        part = padded[first + k]
        if len(short):
            part[short[length[short] <= k]] = 0
        out = out * _STEP + mix(part + np.uint64(k))
    return mix(out), out_rows
