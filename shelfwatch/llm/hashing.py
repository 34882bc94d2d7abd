"""Polynomial hashes of byte strings, computed for whole buffers at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        for k, base in enumerate((BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Prefixes:
    """Prefix hashes of a byte buffer; the hash of any substring then costs two look-ups."""

    def __init__(self, data: np.ndarray):
        power, self._inverse = _power(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * power[:-1], out=self._sums[1:])

    def of(self, start, end) -> np.ndarray:
        """Hashes of the substrings from ``start`` to before ``end`` (arrays or slices of equal length)."""
        return (self._sums[end] - self._sums[start]) * self._inverse[start]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, one after the other, and where each text starts and the last one ends."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def portions(starts: np.ndarray, size: int = 1 << 18):
    """Ranges of texts with about ``size`` bytes each, so that work arrays stay small; one text is never cut."""
    first = 0
    while first < len(starts) - 1:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + size, "right")) - 1)
        yield first, last
        first = last


class Words(NamedTuple):
    """The words of some texts, one after the other."""

    hashes: np.ndarray
    own: np.ndarray  # where each text's words start, and where the last one's end
    data: np.ndarray  # the texts' bytes, A-Z in lower case
    begin: np.ndarray
    end: np.ndarray


def words_of(data: np.ndarray, starts: np.ndarray) -> Iterator[Words]:
    """The words (runs without white space) of the texts in a buffer, for some texts at a time."""
    for first, last in portions(starts):
        at = starts[first:last + 1] - starts[first]
        part = _LOWER[data[starts[first]:starts[last]]]
        word = ~_SPACE[part]
        edge = np.zeros(len(part) + 1, bool)
        edge[at] = True  # a word never runs on into the next text
        begin = np.nonzero(word & (edge[:-1] | ~np.concatenate(([False], word[:-1]))))[0]
        end = np.nonzero(word & (edge[1:] | ~np.concatenate((word[1:], [False]))))[0] + 1
        hashes = mix(Prefixes(part).of(begin, end) + (end - begin).astype(np.uint64))
        yield Words(hashes, np.searchsorted(begin, at), part, begin, end)
