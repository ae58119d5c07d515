"""Whole text columns of Arrow batches as numpy arrays: bytes, words and hashes without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text bytes that are handled at a time; a longer text is handled alone, whole.
SLICE_BYTES = 1 << 22

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\v\f\r"

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


class Texts(NamedTuple):
    """Texts laid end to end: ``data[bounds[i]:bounds[i + 1]]`` is the UTF-8 text of row ``first + i``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words in text order: byte positions, and for each text the position of its first word (one entry more)."""

    start: np.ndarray
    end: np.ndarray
    offset: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offset) - 1), np.diff(self.offset))


def slices(column: pa.Array) -> Iterator[Texts]:
    """Split a text column into runs of rows of at most SLICE_BYTES (or one longer row). Nulls count as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        after = int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1
        after = min(max(after, first + 1), len(column))
        yield Texts(first, data[bounds[first] : bounds[after]], bounds[first : after + 1] - bounds[first])
        first = after


def byte_set(members: bytes) -> np.ndarray:
    """A table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def split_words(texts: Texts, separators: np.ndarray | None = None) -> Words:
    """Maximal runs of bytes outside ``separators`` (white space by default), never across two texts."""
    inside = ~(byte_set(WHITE_SPACE) if separators is None else separators)[texts.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = texts.bounds[texts.bounds < len(inside)]
    begins[edges] = inside[edges]
    edges = texts.bounds[texts.bounds > 0] - 1
    ends[edges] = inside[edges]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, texts.bounds))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that all bits of the result depend on all of the input."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for all i below ``size``."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:size]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, equal wherever the bytes are equal."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _power_table(_INVERSE, len(data) + 1)[start])


def window_hashes(words: np.ndarray, offset: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside one text, and for each text where its runs begin.

    A text with fewer words, but at least one, has one run: all of its words.
    """
    counts = np.diff(offset)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    run_offset = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(run_offset[-1]) + np.repeat(offset[:-1] - run_offset[:-1], runs)
    left = np.repeat(offset[1:], runs) - at
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    for k in range(width):
        out = mix(out * np.uint64(3) + np.where(left > k, padded[at + k], np.uint64(k + 1)))
    return out, run_offset


def row_sums(values: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """Sum of the values of each text."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return sums[offset[1:]] - sums[offset[:-1]]


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, offset: np.ndarray, empty: float = 0) -> np.ndarray:
    """Reduce the values of each text along the first axis; texts without values give ``empty``."""
    out = np.full((len(offset) - 1, *values.shape[1:]), empty, values.dtype)
    full = offset[1:] > offset[:-1]
    if full.any():
        out[full] = ufunc.reduceat(values, offset[:-1][full], axis=0)
    return out
