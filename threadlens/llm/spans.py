"""Words of many texts by a table-driven transducer, and which of them are equal.

One pass over the UTF-8 bytes of a run of texts looks every byte up in a table, by the
state that the byte before it left: between words or inside one. The table says what
the step adds to each count. Words end at ASCII white space and keep their case.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from threadlens.llm.arrays import MULTIPLIER, mixed

SPACES = b" \t\n\x0b\x0c\r"
#: Symbols that mark code and tables rather than prose.
SYMBOLS = b"#$%&*|"
COUNTS = ("words", "code_points", "capitals", "symbols")
#: Longer words are told apart by a dictionary of their bytes.
LONGEST = 64
#: Which of eight bytes belong to a word that has so many left.
MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

#: The state after each byte: inside a word or not.
INSIDE = np.ones(256, bool)
INSIDE[list(SPACES)] = False


def transitions(symbols: bytes, spaces: bool = True) -> np.ndarray:
    """What a byte adds to ``COUNTS``, by the state before it and the byte. Two counts
    share a number, as its lower and upper half. Without ``spaces``, code points are
    those in words."""
    adds = np.zeros((4, 2, 256), np.uint64)
    adds[0, 0, INSIDE] = 1  # a word begins where none was
    adds[1] = 1
    adds[1, :, 0x80:0xC0] = 0  # these bytes continue a character
    adds[1, :, ~INSIDE] = spaces
    adds[2, :, ord("A") : ord("Z") + 1] = 1
    adds[3][:, list(symbols)] = 1
    return (adds[::2] + (adds[1::2] << np.uint64(32))).reshape(2, 512)


@dataclass
class Spans:
    """The words of a run of texts, and the ``counts`` of each text in the order of
    ``COUNTS``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    counts: np.ndarray


def scan(data: np.ndarray, begins: np.ndarray, table: np.ndarray) -> Spans:
    """Run the transducer over texts as ``arrays.byte_blocks`` gives them."""
    counts = np.zeros((len(begins) - 1, 4), np.int64)
    full = np.flatnonzero(np.diff(begins))
    if not len(full):
        none = np.zeros(0, np.int64)
        return Spans(data, none, none, none, counts)
    after = INSIDE[data]
    before = np.concatenate([[False], after[:-1]])
    before[begins[full]] = False
    step = data + before * np.uint16(256)
    for k, half in enumerate(table):
        total = np.add.reduceat(half[step], begins[full])
        counts[full, 2 * k] = total & np.uint64(0xFFFFFFFF)
        counts[full, 2 * k + 1] = total >> np.uint64(32)
    start = np.flatnonzero(after & ~before)
    last = after.copy()
    last[:-1] &= ~before[1:] | ~after[1:]
    return Spans(data, start, np.flatnonzero(last) + 1, np.repeat(np.arange(len(counts)), counts[:, 0]), counts)


def equal_words(spans: Spans) -> np.ndarray:
    """For every word the index of one that stands for all equal words of its text.

    All words enter a hash table side by side. A word that meets another in its place
    is compared with it byte by byte, and moves on to the next place if they differ.
    """
    n = len(spans.start)
    length = spans.end - spans.start
    view = np.ndarray((len(spans.data) + 1,), "<u8", np.concatenate([spans.data, np.zeros(8, np.uint8)]), strides=(1,))
    seen: dict[bytes, int] = {}
    number = np.zeros(n, np.uint64)
    for k in np.flatnonzero(length > LONGEST):
        number[k] = seen.setdefault(spans.data[spans.start[k] : spans.end[k]].tobytes(), len(seen))
    left = np.where(length > LONGEST, 0, length)
    content = [number ^ (view[spans.start] & MASKS[np.minimum(left, 8)])]
    longer = np.flatnonzero(left > 8)
    rest = []  # eight bytes at a time of the words that have so many
    for at in range(8, int(left.max(initial=0)), 8):
        longer = longer[left[longer] > at]
        part = np.zeros(n, np.uint64)
        part[longer] = view[spans.start[longer] + at] & MASKS[np.minimum(left[longer] - at, 8)]
        rest.append(part)
    content += rest
    key = mixed(spans.text.astype(np.uint64) * MULTIPLIER + length.astype(np.uint64))
    for part in content:
        key = (key ^ part) * MULTIPLIER
        key ^= key >> np.uint64(29)

    size = 1 << (2 * n).bit_length()
    table = np.full(size, -1, np.int64)
    place = (key & np.uint64(size - 1)).astype(np.int64)
    stands, open_ = np.empty(n, np.int64), np.arange(n)
    while len(open_):
        at = place[open_]
        free = table[at] < 0
        table[at[free]] = open_[free]
        holder = table[at]
        same = (spans.text[open_] == spans.text[holder]) & (length[open_] == length[holder])
        for part in content:
            same &= part[open_] == part[holder]
        stands[open_[same]] = holder[same]
        open_ = open_[~same]
        place[open_] = (place[open_] + 1) & (size - 1)
    return stands
