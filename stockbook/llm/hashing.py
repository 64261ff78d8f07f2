"""Vectorised hashes of words, word windows and byte windows.

A batch of texts stays one flat byte array.  Prefix sums of a polynomial
modulo 2^64 give the hash of any stretch of it by one subtraction, so no
Python object is made per word.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F
CHECK_BASE = 0x165667B19E3779F9
SLAB_BYTES = 1 << 18

_BYTES = np.arange(256)
SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@cache
def _powers(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2^bits powers of an odd base and of its inverse."""
    made = []
    for b in (base, pow(base, -1, 1 << 64)):
        steps = np.full(1 << bits, b, dtype=np.uint64)
        steps[0] = 1
        made.append(np.cumprod(steps, dtype=np.uint64))
    return made[0], made[1]


class Stretches:
    """Hashes of any stretches of one sequence of numbers."""

    def __init__(self, values: np.ndarray, base: int) -> None:
        power, self.inverse = _powers(base, max(18, int(len(values)).bit_length()))
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * power[: len(values)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def rolling(self, width: int) -> np.ndarray:
        """The hash of every window of the given width, by its start."""
        n = len(self.sums) - width
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix((self.sums[width:] - self.sums[:n]) * self.inverse[:n])


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of texts (nulls are empty), and where each text starts, with the end."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(values.buffers()[1], dtype=np.int64)[values.offset : values.offset + len(values) + 1]
    held = values.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def slabs(offsets: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of neighbouring texts of about SLAB_BYTES together, one text at least."""
    cuts, first = [], 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + SLAB_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        cuts.append((first, last))
        first = last
    return cuts


class Words(NamedTuple):
    """The words of a column of texts: stretches between ASCII white space."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    #: Position of each text's first word, with the end.
    offsets: np.ndarray


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash every word; `lower` folds A to Z in the hashes."""
    data, offsets = flat(texts)
    starts, ends, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for first, last in slabs(offsets):
        at = offsets[first]
        part, cuts = data[at : offsets[last]], offsets[first : last + 1] - at
        if not len(part):
            continue
        inside = ~SPACE[part]
        borders = cuts[(cuts > 0) & (cuts < len(part))]
        opens, closes = inside.copy(), inside.copy()
        before, after = ~inside[:-1], ~inside[1:]
        before[borders - 1] = True
        after[borders - 1] = True
        opens[1:] &= before
        closes[:-1] &= after
        begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        codes = (LOWER[part] if lower else part).astype(np.uint64) + np.uint64(1)
        hashes.append(Stretches(codes, BYTE_BASE)(begin, end))
        starts.append(begin + at)
        ends.append(end + at)
    begin = np.concatenate(starts)
    return Words(data, begin, np.concatenate(ends), np.concatenate(hashes), np.searchsorted(begin, offsets))


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and the position of each text's first word, with the end."""
    found = words_of(texts, lower)
    return found.hashes, found.offsets


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The rising distinct hashes, a place of each, which of them each place holds, and their counts.

    Equal hashes stand for equal content, so any place will do; that allows a
    much faster sort than one that keeps the order of equal values.
    """
    order = np.argsort(hashes)
    held = hashes[order]
    new = np.ones(len(held), dtype=bool)
    new[1:] = held[1:] != held[:-1]
    begins = np.flatnonzero(new)
    of = np.empty(len(held), dtype=np.int64)
    of[order] = np.cumsum(new) - 1
    return held[begins], order[begins], of, np.diff(np.append(begins, len(held)))


def gathered(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The values of many stretches, one after the other."""
    sizes = ends - begins
    places = np.repeat(begins - np.append(0, np.cumsum(sizes))[:-1], sizes)
    places += np.arange(len(places))
    return data[places]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every window of the given width."""
    if len(values) < width:
        return values[:0]
    least, span = values, 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[: len(least) - step], least[step:])
        span += step
    return least


def whole_windows(offsets: np.ndarray, width: int) -> np.ndarray:
    """For every position of the sequence that allows a window: does it end inside its own text?"""
    n = int(offsets[-1]) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=bool)
    room = np.zeros(int(offsets[-1]) + 1, dtype=np.int32)
    lasts = offsets[1:] - width + 1
    fits = lasts > offsets[:-1]
    np.add.at(room, offsets[:-1][fits], 1)
    np.add.at(room, lasts[fits], -1)
    return np.cumsum(room, dtype=np.int32)[:n] > 0


def covered(hits: np.ndarray, width: int, length: int) -> np.ndarray:
    """Which positions lie in a window that starts at a hit."""
    edges = np.zeros(length + 1, dtype=np.int32)
    edges[: len(hits)] += hits
    edges[width : width + len(hits)] -= hits[: length + 1 - width]
    return np.cumsum(edges, dtype=np.int32)[:length] > 0
