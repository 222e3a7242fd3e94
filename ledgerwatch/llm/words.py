"""Words, word hashes and word windows of whole Arrow text columns at once.

Texts are handled as UTF-8 bytes in one numpy buffer, so cutting and hashing
cost a few vector operations per byte and no Python object per word. Hashes
have 64 bits, depend on nothing but the word, and are equal in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Every ASCII character but digits and letters.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())
#: Texts are taken together up to this many bytes; a longer text comes alone.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass
class Words:
    """The words of consecutive rows; ``offsets[i]:offsets[i + 1]`` are those of row ``i``.

    ``starts`` and ``ends`` are byte positions in ``data``, where row ``i`` has the
    bytes ``row_bytes[i]:row_bytes[i + 1]``.
    """

    first_row: int
    row_bytes: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    def text(self, first: int, n: int) -> str:
        """``n`` words from ``first`` on, joined by one space."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.starts[first : first + n], self.ends[first : first + n])).decode("utf-8", "replace")


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit integers over all their bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, byte offsets, bytes) of runs of rows; null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def words_of(column: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True) -> Iterator[Words]:
    """Cut a text column into maximal runs of bytes outside ``separators``.

    ``lower`` lower-cases A to Z only. Empty and null texts have no words.
    """
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    fold = np.arange(256, dtype=np.uint8)
    if lower:
        fold[65:91] += 32
    up = down = np.zeros(0, np.uint64)
    for first, offsets, data in text_slices(column):
        data = fold[data]
        word = inside[data]
        begins, finishes = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        finishes[:-1] &= ~word[1:]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        begins[edges] = word[edges]
        edges = edges[edges > 0]
        finishes[edges - 1] = word[edges - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        if len(up) <= len(data):
            up, down = (_powers(base, max(len(data), SLICE_BYTES) + 1) for base in (_BASE, _INVERSE))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
        yield Words(first, offsets, data, starts, ends, np.searchsorted(starts, offsets), mixed((sums[ends] - sums[starts]) * down[starts]))


def windows_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, starts) of every run of ``size`` words inside one row, in order.

    ``starts`` are positions in ``words``. Runs never cross rows.
    """
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = total * _BASE + words.hashes[i : i + n]
    last = np.repeat(words.offsets[1:], np.diff(words.offsets))[:n]
    starts = np.flatnonzero(np.arange(size, n + size) <= last)
    return mixed(total[starts]), starts


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Per row its sorted distinct shingle hashes.

    A row with fewer than ``size`` words has its whole sequence as one shingle;
    a row without words has none.
    """
    hashes, starts = windows_of(words, size)
    bounds = np.searchsorted(starts, words.offsets)
    counts = np.diff(words.offsets)
    for row, n in enumerate(counts):
        if n >= size:
            yield np.unique(hashes[bounds[row] : bounds[row + 1]])
        elif n:
            whole = Words(0, words.row_bytes, words.data, words.starts, words.ends, np.array([0, n]), words.hashes[words.offsets[row] : words.offsets[row + 1]])
            yield windows_of(whole, int(n))[0]
        else:
            yield np.zeros(0, np.uint64)
