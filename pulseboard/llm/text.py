"""Vectorised hashing of words and substrings over Arrow text columns.

A column's texts lie one after another in a single byte buffer.  With
``S[i]`` the running sum of ``byte[j] * B**j`` (mod 2**64), the substring
``[a, b)`` hashes to ``(S[b] - S[a]) * B**-a``, so every substring of a batch
costs a few array operations and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SLICE_BYTES = 4 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**i`` mod 2**64 for i in [0, n); kept per process and grown on demand."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xA24BAED4963EE407)
    h ^= h >> np.uint64(32)
    return h


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes in one buffer and each text's bounds in it.
    A null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most`` bytes of text
    (or one longer text), which bounds the memory of what follows."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[start] + most, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


class Hashes:
    """Substring hashes of one byte buffer."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=self.sums[1:])
        self.back = powers(INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.back[start]

    def every(self, width: int) -> np.ndarray:
        """Hashes of all substrings of ``width`` bytes, by start."""
        n = len(self.sums) - width
        return (self.sums[width:] - self.sums[:n]) * self.back[:n] if n > 0 else np.empty(0, np.uint64)


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The column's words, lower-cased in A-Z and parted by ASCII white space:
    their 64-bit hashes, first and last byte bounds, and for each text the
    position of its first word (with one closing entry)."""
    data, bounds = text_bytes(column)
    data = LOWER[data]
    solid = ~SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]  # a text's edge also parts words
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return mixed(Hashes(data).of(starts, ends)), starts, ends, np.searchsorted(starts, bounds)


def shingles(word: np.ndarray, firsts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of runs of ``n`` words that stay within a text, with each run's
    text and first word.  A text of fewer words gives its whole sequence as one run."""
    texts = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    out = np.zeros(max(len(word) - n + 1, 0), np.uint64)
    for k in range(n):
        out = out * np.uint64(BASE) + word[k:k + len(out)]
    inside = texts[:len(out)] == texts[n - 1:] if len(out) else np.empty(0, bool)
    runs, owner, first = out[inside], texts[:len(out)][inside], np.flatnonzero(inside)
    counts = np.diff(firsts)
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(n - 1):
            more = counts[short] > k
            whole[more] = whole[more] * np.uint64(BASE) + word[firsts[short[more]] + k]
        runs = np.concatenate([runs, whole + counts[short].astype(np.uint64)])
        owner = np.concatenate([owner, short])
        first = np.concatenate([first, firsts[short]])
    return mixed(runs), owner, first
