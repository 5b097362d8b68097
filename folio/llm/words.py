"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a longest run of characters other than space and the control
characters tab to carriage return. Texts are never cut: a slice holds whole
texts, and a text longer than a slice forms its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_RANDOM = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def slices(batch: pa.RecordBatch, column: str = "text", most_bytes: int = 4 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Whole rows of a batch, about ``most_bytes`` at a time.

    Yields the first row, the row after the last, the rows' bytes and the
    bounds of each text in them.
    """
    values = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
    _, bounds, data = values.buffers()
    at = np.frombuffer(bounds, np.int64)[values.offset : values.offset + len(values) + 1] if len(values) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(values):
        last = max(first + 1, int(np.searchsorted(at, at[first] + most_bytes, "right")) - 1)
        yield first, last, data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def word_bounds(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and each text's first word (one more for the end)."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_IS_SPACE[data], out=inside[1:-1])
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    starts[cuts] |= inside[cuts + 1]
    ends[cuts - 1] |= inside[cuts]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, at)


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, _U)
    out[:1] = 1
    return np.cumprod(out, dtype=_U)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal spans have equal hashes wherever they lie."""
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_RANDOM[data] * _powers(len(data), _BASE), dtype=_U, out=sums[1:])
    back = _powers(len(data) + 1, pow(_BASE, -1, 2**64))
    return mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(_U))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive word hashes, also across texts."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, _U)
    out = words[:n].copy()
    for k in range(1, size):
        out *= _U(_BASE)
        out += words[k : n + k]
    return mixed(out)


def in_one_text(first: np.ndarray, size: int) -> np.ndarray:
    """Which windows of ``size`` words lie within one text; ``first`` is each text's first word."""
    n = int(first[-1]) - size + 1
    if n <= 0:
        return np.zeros(0, bool)
    counts = np.diff(first)
    left = np.repeat(first[1:], counts)[:n] - np.arange(n)
    return left >= size
