"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

A word is a run of bytes of one class; a 64-bit hash stands for its spelling with
A-Z in lower case. No Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    out = np.zeros(256, bool)
    for first, last in ranges:
        out[first : last + 1] = True
    return out


SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))
NOT_SPACE = ~SPACE
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_ODD = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2^64
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_CODES[0x41:0x5B] = _CODES[0x61:0x7B]
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1 modulo 2^64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit number's bits over all of it."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Texts(NamedTuple):
    """Some texts of a column: their bytes, and where each starts, with the end of the last."""

    data: np.ndarray
    offsets: np.ndarray
    first: int  # row of the first text

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Hashes of the words in order, where each starts and ends, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.StringArray, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts in runs of about ``most`` bytes, so that work on them stays small.

    Null texts are empty. A text is never cut, however long.
    """
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        end = min(end, len(column))
        yield Texts(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at], at)
        at = end


def words_of(texts: Texts, kind: np.ndarray = NOT_SPACE) -> Words:
    """Runs of bytes of class ``kind`` in each text."""
    inside = np.zeros(len(texts.data) + 1, bool)
    inside[1:] = kind[texts.data]
    starts = inside[1:] & ~inside[:-1]
    first = texts.offsets[:-1][texts.offsets[:-1] < len(texts.data)]
    starts[first] = inside[1:][first]
    ends = inside[1:].copy()
    ends[:-1] &= ~inside[2:] | starts[1:]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    n = len(texts.data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[texts.data] * _powers_of(_ODD, n), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers_of(pow(_ODD, -1, 2**64), n + 1)[starts]
    return Words(mixed(hashes), starts, ends, np.searchsorted(starts, texts.offsets))
