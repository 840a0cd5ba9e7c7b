"""Vectorised words and hashes over whole Arrow text columns.

A word is a maximal run of bytes other than space, tab, line feed,
vertical tab, form feed and carriage return. All functions work on the
UTF-8 bytes of a batch of texts at once; a NULL text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Bytes that separate terms: ASCII other than letters and digits.
NOT_IN_TERMS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_rng = np.random.default_rng(20_240_601)
_BYTE = _rng.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_MULTIPLIER, _BLOCK + 1), _powers(_INVERSE, _BLOCK + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser, so that every bit depends on all bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes as one array, and the offsets of each text in it."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the offsets of each text's words;
    ``gaps`` marks the bytes between words."""
    ink = ~gaps[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate([[True], ~ink[:-1]]) if len(data) else ink
    after = np.concatenate([~ink[1:], [True]]) if len(data) else ink
    starts = np.flatnonzero(ink & (before | cut[:-1]))
    ends = np.flatnonzero(ink & (after | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of every span; spans are sorted and disjoint.

    Works through blocks of about a megabyte, so a very long text needs
    no more memory than a short one. ``fold`` lower-cases A-Z first.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + _BLOCK, "right")))
        block = data[base : ends[j - 1]]
        up = _UP if len(block) <= _BLOCK else _powers(_MULTIPLIER, len(block) + 1)
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE[_FOLD[block] if fold else block] * up[: len(block)], out=total[1:])
        a, b = starts[i:j] - base, ends[i:j] - base
        down = _DOWN if len(block) <= _BLOCK else _powers(_INVERSE, len(block) + 1)
        out[i:j] = (total[b] - total[a]) * down[a] + (b - a).astype(np.uint64)
        i = j
    return mix(out)


def hash_runs(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of each ``k`` consecutive values (one per possible start), put
    together from runs of 1, 2, 4, ... values."""
    n = max(0, len(hashes) - k + 1)
    out, done, run, width = np.zeros(n, np.uint64), 0, hashes, 1
    while done < k:
        if k & width:
            out = out * np.uint64(pow(_MULTIPLIER, width, 2**64)) + run[done : done + n]
            done += width
        run = run[: max(0, len(run) - width)] * np.uint64(pow(_MULTIPLIER, width, 2**64)) + run[width:]
        width *= 2
    return mix(out)


def text_words(column: pa.Array, fold: bool = False) -> Iterator[np.ndarray]:
    """The word hashes of each text, text by text."""
    data, offsets = column_bytes(column)
    starts, ends, bounds = word_bounds(data, offsets)
    hashes = hash_spans(data, starts, ends, fold)
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield hashes[a:b]


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Sorted distinct ``k``-word shingles; fewer words make one shingle."""
    if not len(words):
        return words
    return np.unique(hash_runs(words, min(k, len(words))))


def pieces(column: pa.Array, rows: int = 500) -> Iterator[tuple[int, pa.Array]]:
    """A column in slices of few rows, so that hashing stays in cache."""
    for i in range(0, len(column), rows):
        yield i, column.slice(i, rows)


def pieces_of_bytes(column: pa.Array, size: int) -> Iterator[tuple[int, pa.Array]]:
    """A column in slices of up to ``size`` bytes, or of one longer text."""
    ends, at = column_bytes(column)[1][1:], 0
    while at < len(column):
        start = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, start + size, "right")))
        yield at, column.slice(at, stop - at)
        at = stop


def rightmost_minima(values: np.ndarray, window: int) -> np.ndarray:
    """For each window of consecutive values, the position of its minimum,
    the rightmost one of equals. One doubling pass per power of two."""
    n = len(values)
    if n == 0:
        return np.zeros(0, np.int64)
    window = min(window, n)
    best, at, width = values, np.arange(n), 1
    while width < window:
        step = min(width, window - width)
        m = len(best) - step
        take = best[step : step + m] <= best[:m]
        best = np.where(take, best[step : step + m], best[:m])
        at = np.where(take, at[step : step + m], at[:m])
        width += step
    return at
