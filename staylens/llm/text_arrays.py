"""Words of whole Arrow text columns as NumPy arrays.

A column of texts is one run of UTF-8 bytes with offsets.  The functions here
find and hash the words of many texts at once on those bytes, so no Python
string is made per word.  A text of any length is handled; memory follows the
slices that ``text_slices`` cuts, or a single text where one is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once, unless one text is longer.
SLICE_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER = 0xD6E8FEB86659FD93
_rng = np.random.default_rng(20240229)
#: One random 64-bit value for each byte value.
_BYTE_VALUES = _rng.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for the byte values in the given closed ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Bytes that belong to words split at ASCII white space only.
NON_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


class TextSlice(NamedTuple):
    """Some consecutive texts: their bytes, and where each starts and ends."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Words(NamedTuple):
    """For each word: the index of its text, its first byte, the byte after it, its hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``size`` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    values = column.buffers()[2]
    data = np.frombuffer(values, dtype=np.uint8) if values is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        low, high = int(offsets[at]), int(offsets[end])
        yield TextSlice(at, data[low:high], offsets[at:end] - low, offsets[at + 1 : end + 1] - low)
        at = end


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(_MULTIPLIER)
    values ^= values >> np.uint64(29)
    values *= _ODD
    values ^= values >> np.uint64(32)
    return values


def _grown_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2^64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        base, inverse = np.uint64(_MULTIPLIER), np.uint64(pow(_MULTIPLIER, -1, 1 << 64))
        grown = []
        for factor in (base, inverse):
            table = np.full(size, factor, dtype=np.uint64)
            table[0] = 1
            grown.append(np.multiply.accumulate(table))
        _powers, _inverses = grown
    return _powers[:n], _inverses[:n]


def _bounds(piece: TextSlice, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte of each run of flagged bytes; a text's end ends a run."""
    begin, finish = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    finish[:-1] &= ~inside[1:]
    full = piece.ends > piece.starts
    heads, tails = piece.starts[full], piece.ends[full] - 1
    begin[heads] |= inside[heads]
    finish[tails] |= inside[tails]
    return np.flatnonzero(begin), np.flatnonzero(finish)


def span_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte runs ``first`` to ``last`` (both included)."""
    powers, inverses = _grown_powers(len(data))
    sums = np.cumsum(_BYTE_VALUES[data] * powers, dtype=np.uint64)
    before = np.where(first > 0, sums[np.maximum(first, 1) - 1], np.uint64(0))
    return mix((sums[last] - before) * inverses[first] + (last - first).astype(np.uint64))


def words_of(piece: TextSlice, word_bytes: np.ndarray = NON_SPACE) -> Words:
    """All words of a slice, in order: longest runs of the flagged bytes within a text."""
    if not len(piece.data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none, np.zeros(0, dtype=np.uint64))
    first, last = _bounds(piece, word_bytes[piece.data])
    text = np.searchsorted(piece.starts, first, side="right") - 1
    return Words(text, first, last + 1, span_hashes(piece.data, first, last))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` neighbouring words; run i starts at word i."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(_MULTIPLIER) + hashes[i : i + count]
    return mix(total)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start+1, ... of every run, one run after another."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd number modulo 2^64, for sums that tell order."""
    return _grown_powers(n)[0]


def inverse_powers(n: int) -> np.ndarray:
    return _grown_powers(n)[1]


def byte_values(data: np.ndarray) -> np.ndarray:
    """The random 64-bit value of each byte, as ``span_hashes`` sums them."""
    return _BYTE_VALUES[data]
