"""Whole Arrow columns of text as flat byte arrays, so that numpy can split and hash them at once.

A column is one ``uint8`` array of UTF-8 bytes plus ``n + 1`` offsets.
Spans are half-open byte ranges that never cross from one text to the next.
Hashes are polynomial over the bytes, modulo 2**64, with a mixing step.
Working memory is about 60 bytes for each byte of the longest text, or of
``RUN_BYTES`` when all texts are shorter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 1 << 21
SPACE = np.zeros(256, bool)
SPACE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 12


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``.

    They are products of two short tables, which is quick enough to keep none
    between calls: tasks would carry a kept table along, and workers collect copies of it.
    """
    within, blocks = (np.full(k, b, np.uint64) for k, b in ((_BLOCK, base), (n // _BLOCK + 1, pow(base, _BLOCK, 1 << 64))))
    within[0] = blocks[0] = 1
    return np.multiply.outer(np.multiply.accumulate(blocks), np.multiply.accumulate(within)).ravel()[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def flat_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and their offsets; a null is an empty text."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_runs(column: pa.Array, limit: int = RUN_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole texts of at most ``limit`` bytes, or one longer text.

    Yields the first and the end row, the run's bytes and its offsets.
    """
    data, offsets = flat_texts(column)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest runs of true bytes: starts, ends, and for each text the index of its first span (n + 1)."""
    n = len(inside)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    edges = offsets[offsets < n]
    start[edges] = inside[edges]
    end = inside.copy()
    end[:-1] &= ~inside[1:]
    edges = offsets[offsets > 0] - 1
    end[edges] = inside[edges]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """What ``span_hashes`` needs to hash any byte range of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    terms = _powers(_BASE, len(data))
    terms *= data + np.uint64(1)
    np.cumsum(terms, out=sums[1:])
    return sums


def start_factors(sums: np.ndarray) -> np.ndarray:
    """For each place the factor that makes a byte range's difference of ``sums`` the same wherever it stands."""
    return _powers(_BASE_INVERSE, len(sums))


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges; equal bytes have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * start_factors(sums)[starts])


def window_hashes(values: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` neighbouring values of a text, and the index of each window's first value.

    ``first`` holds the index of each text's first value, and the total.
    """
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + values[k : k + n]
    whole = np.ones(n, bool)
    for k in range(1, width):  # windows that would reach into the next text
        edge = first[1:-1] - k
        whole[edge[(edge >= 0) & (edge < n)]] = False
    at = np.flatnonzero(whole)
    return mix(total[at]), at


def text_of(first: np.ndarray) -> np.ndarray:
    """For each value the number of the text that it belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def sum_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the values of each text."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]
