"""Many texts as one numpy array: words, hashes of any range, and paths of windows.

Hashes are functions of the content alone, so equal passages get equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
BASE = 0x9E3779B97F4A7C15
SPACE = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])
#: Texts are worked on together up to this many bytes; a longer text is worked on alone.
PART_BYTES = 1 << 20


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts (null: none) and the bounds of each text among them."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def parts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first document, bytes, bounds) for consecutive documents of bounded total size."""
    data, bounds = flat(column)
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + PART_BYTES, "right")) - 1)
        last = min(last, len(bounds) - 1)
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences of hashes over all 64 bits."""
    x = x ^ (x >> U(32))
    x = x * U(0xD6E8FEB86659FD93)
    x ^= x >> U(32)
    x *= U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << bits
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        p = np.full(n, base, U)
        p[0] = 1
        both.append(np.cumprod(p))
    return both[0], both[1]


class RangeHash:
    """Hash of any range of a sequence of numbers, from one running sum."""

    def __init__(self, items: np.ndarray):
        n = len(items)
        power, self.inverse = _powers(max(20, int(n).bit_length()))
        self.sums = np.zeros(n + 1, U)
        np.cumsum(items * power[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def grams(self, size: int) -> np.ndarray:
        """Hashes of all ranges of one size, by start."""
        n = len(self.sums) - size
        return mix((self.sums[size:] - self.sums[:n]) * self.inverse[:n])


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end) of each word in bytes, and the bounds of each document among the words."""
    inner = ~SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    begins, ends = inner.copy(), inner.copy()
    begins[1:] &= ~inner[:-1] | first[1:-1]
    ends[:-1] &= ~inner[1:] | first[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return RangeHash(data.astype(U) + U(1)).of(starts, ends)


def least_in_windows(keys: np.ndarray, length: int) -> np.ndarray:
    size = 1
    while 2 * size <= length:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    rest = length - size
    return np.minimum(keys[:-rest], keys[rest:]) if rest else keys


def paths(items: np.ndarray, bounds: np.ndarray, width: int, gram: int) -> dict[str, np.ndarray]:
    """Join every document's windows of ``width`` items into paths.

    The anchor of a window is its least gram (the leftmost of equal ones); a path is a run of
    consecutive windows with the same anchor.  Equal windows have equal anchors at equal
    offsets, so a window can only repeat where the anchor's hash repeats.  Returned per path:
    document, start (item within the document), windows, anchor (its offset from the start),
    anchor_hash, and path_hash over all items that the path covers.
    """
    names = ("document", "start", "windows", "anchor", "anchor_hash", "path_hash")
    n = len(items) - width + 1
    if n < 1:
        return {k: np.zeros(0, np.int64) for k in names}
    hashes = RangeHash(items)
    grams = hashes.grams(gram)
    keys = (grams & U(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=U)
    anchor = (least_in_windows(keys, width - gram + 1) & U(0xFFFFFFFF)).astype(np.int64)
    steps = np.zeros(n + 1, np.int32)
    whole = np.diff(bounds) >= width
    np.add.at(steps, bounds[:-1][whole], 1)
    np.add.at(steps, bounds[1:][whole] - width + 1, -1)
    inside = np.cumsum(steps)[:n] > 0
    change = np.ones(n + 1, bool)
    change[1:n] = (anchor[1:] != anchor[:-1]) | ~inside[:-1] | ~inside[1:]
    start = np.flatnonzero(inside & change[:n])
    end = np.flatnonzero(inside & change[1:]) + 1
    document = np.searchsorted(bounds, start, "right") - 1
    at = anchor[start]
    return {"document": document, "start": start - bounds[document], "windows": end - start,
            "anchor": at - start, "anchor_hash": grams[at].view(np.int64),
            "path_hash": hashes.of(start, end + width - 1).view(np.int64)}


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` items lie in one of the ranges."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps)[:size] > 0
