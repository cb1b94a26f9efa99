"""Vectorised word splitting and hashing of text columns.

The corpus operators look at every word of every text.  This module finds and
hashes the words of many texts at once with numpy, straight on the bytes of an
Arrow column, so that no Python object is made per word.

Texts are handled in slices of about :data:`SLICE_BYTES`; a longer text is a
slice of its own.  Memory therefore follows the longest single text, never the
size of a batch or a table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

# Odd multipliers of the polynomial hashes; arithmetic wraps at 64 bits.
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
_BYTE_CODES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Table of 256 flags that is true for the bytes in the inclusive ``ranges``."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Runs of digits, letters and non-ASCII characters, after A-Z became a-z.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
# Runs of anything but white space.
NON_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all of their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def _inverse(odd: np.uint64) -> np.uint64:
    return np.uint64(pow(int(odd), -1, 1 << 64))


class _Powers:
    """Powers of a base and of its inverse, grown on demand."""

    def __init__(self, base: np.uint64):
        self.base, self.up, self.down = base, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            for name, base in (("up", self.base), ("down", _inverse(self.base))):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors, dtype=np.uint64))
        return self.up, self.down


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


@dataclass
class Words:
    """The words of the texts ``first_row`` .. of a column slice.

    ``offsets[i]:offsets[i + 1]`` are the words of text ``first_row + i``;
    ``starts`` and ``ends`` are byte positions in ``data``; ``text_starts`` is
    where each text begins in ``data``.
    """

    first_row: int
    data: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """Index of each word's text within the slice."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into (first row, bytes, offsets of its texts); null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        yield 0, np.zeros(0, np.uint8), np.zeros(1, np.int64)
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def split_words(column: pa.Array, inside: np.ndarray, lower: bool = False) -> Iterator[Words]:
    """Find and hash the words of each slice of a string column.

    ``inside`` says which bytes belong to words; ``lower`` folds A-Z first.
    Two words have the same hash if and, but for chance, only if they are equal.
    """
    for first_row, data, text_offsets in text_slices(column):
        if lower:
            data = _LOWER[data]
        n = len(data)
        flags = np.zeros(n + 2, bool)
        flags[1:-1] = inside[data]
        # A word also starts at the start and ends at the end of a text.
        begins = flags[1:-1] & ~flags[:-2]
        finishes = flags[1:-1] & ~flags[2:]
        edges = text_offsets[:-1][np.diff(text_offsets) > 0]
        begins[edges] = flags[1:-1][edges]
        lasts = text_offsets[1:][np.diff(text_offsets) > 0] - 1
        finishes[lasts] = flags[1:-1][lasts]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        up, down = _BYTE_POWERS.upto(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[:n], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * down[starts])
        yield Words(first_row, data, text_offsets, np.searchsorted(starts, text_offsets), starts, ends, hashes)


def gram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive word hashes; runs may span texts."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    if length <= 8:
        total = hashes[:count].copy()
        for step in range(1, length):
            total *= _WORD_BASE
            total += hashes[step:step + count]
        return mix(total)
    starts = np.arange(count)
    return span_hashes(hashes, starts, starts + length)


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the word hashes from each of ``starts`` to before each of ``ends``."""
    up, down = _WORD_POWERS.upto(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:len(hashes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``starts[i]`` .. ``starts[i] + sizes[i] - 1`` of all ranges, one after another."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def run_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Positions at which ``length`` consecutive words lie in one text."""
    return ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))


def list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """A list column whose i-th list holds the next ``counts[i]`` values."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values if isinstance(values, pa.Array) else pa.array(values))
