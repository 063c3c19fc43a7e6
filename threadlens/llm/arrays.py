"""Words of many texts as arrays.

The texts of an Arrow batch lie one after another in memory. Words are found and
hashed for all of them at once, in blocks of bounded size.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import wraps

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

#: ASCII letters in lower case; bytes of other characters count as letters.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[128:] = IN_WORD[ord("a") : ord("z") + 1] = IN_WORD[ord("A") : ord("Z") + 1] = IN_WORD[ord("0") : ord("9") + 1] = True


def tidied(rows: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A function over the Arrow batches of a task that gives freed memory back to the system
    at the end. Spark keeps its Python workers for later tasks of any kind, and what one kind
    needed would stay with each of them."""

    @wraps(rows)
    def run(batches: Iterator) -> Iterator:
        yield from rows(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return run


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(max(0, n - 1), base)]))


def byte_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Index of the first text, bytes, and where each text begins and the last ends,
    for runs of texts of about ``limit`` bytes. Null texts are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1)
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


@dataclass
class Words:
    """The words of a run of texts."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray  # index of the word's text in the run
    hash: np.ndarray

    def written(self, k: int) -> str:
        return self.data[self.start[k] : self.end[k]].tobytes().decode(errors="replace")

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``width`` words of one text."""
        n = len(self.hash) - width + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = self.hash[:n].copy()
        for k in range(1, width):
            total = total * MULTIPLIER + self.hash[k : k + n]
        first = np.flatnonzero(self.text[:n] == self.text[width - 1 :])
        return first, mixed(total[first])


def words(data: np.ndarray, begins: np.ndarray, numbers: bool = False, in_word: np.ndarray = IN_WORD) -> Words:
    """Words of texts as ``byte_blocks`` gives them, hashed in lower case: runs of the
    bytes that ``in_word`` marks. With ``numbers``, a point or comma between digits
    belongs to a number."""
    inside = in_word[data]
    if numbers and len(data) > 2:
        digit = (data >= 48) & (data < 58)
        inside[1:-1] |= ((data[1:-1] == 44) | (data[1:-1] == 46)) & digit[:-2] & digit[2:]
    edge = np.diff(inside.astype(np.int8), prepend=0, append=0)
    starts, ends = edge == 1, edge == -1
    # a word ends where its text does
    cuts = begins[1:-1][(begins[1:-1] > 0) & (begins[1:-1] < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    starts[cuts] = ends[cuts] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none, np.zeros(0, np.uint64))
    length = end - start
    place = np.cumsum(inside) - 1  # of each byte among those in words
    at = np.flatnonzero(inside)
    relative = at - np.repeat(start, length)
    scaled = (LOWER[data[at]].astype(np.uint64) + np.uint64(1)) * powers(np.uint64(0x100000001B3), int(length.max()))[relative]
    sums = np.add.reduceat(scaled, place[start])
    return Words(data, start, end, np.searchsorted(begins, start, side="right") - 1, mixed(sums))
