"""Vectorised 64-bit hashes of the words of many texts at once.

All texts of a block lie in one byte array.  A word's hash is a polynomial
over its bytes, taken from one running sum, so no Python code runs per word.
Products and sums wrap at 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
BLOCK_BYTES = 1_000_000

# Bytes that part words: space and the control characters from tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# Every byte but ASCII letters, digits and those of non-ASCII characters.
NOT_WORDS = np.ones(256, bool)
NOT_WORDS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


class Powers:
    """Powers of the base and of its inverse, grown to the longest block seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            def powers(base: int) -> np.ndarray:
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                return np.cumprod(steps, dtype=np.uint64)
            self.up, self.down = powers(BASE), powers(pow(BASE, -1, 2**64))
        return self.up[:n], self.down[:n]


POWERS = Powers()


def running_hash(data: np.ndarray) -> np.ndarray:
    """``r`` with ``span_hash(r, i, j)`` the hash of ``data[i:j]``."""
    up, _ = POWERS.upto(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:-1], out=out[1:])
    return out


def span_hash(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    _, down = POWERS.upto(len(running))
    return mix((running[end] - running[start]) * down[start] + (end - start).astype(np.uint64))


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, next row, bytes, offsets)`` of runs of texts, about
    BLOCK_BYTES each; a longer text is a block of its own.  Nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased (A-Z) words, and where each text's words begin."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    starts = inside[1:] & ~inside[:-1]
    # A text's first byte starts a word of its own even if the text before it ends in one.
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[first] = inside[first + 1]
    start = np.flatnonzero(starts)
    ends = inside[1:-1] & (~inside[2:] | np.append(starts[1:-1], False)) if len(data) else starts[:0]
    end = np.flatnonzero(ends) + 1
    hashes = span_hash(running_hash(LOWER[data]), start, end)
    return hashes, np.searchsorted(start, offsets)
