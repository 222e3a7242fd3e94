"""A bidirectional FM-index over a list of words, and searches that allow one edit.

The words stand in one text with a delimiter around each. A pattern's state is its range
among the sorted suffixes of that text, its range among those of the mirrored text, and
the common size of both. A pattern can so grow to the left and to the right. All
functions work on the states of many patterns at once.
"""

from __future__ import annotations

import numpy as np

#: Words that are searched at once.
TOGETHER = 4096
LEFT, RIGHT = 0, 1

States = tuple[np.ndarray, np.ndarray, np.ndarray]


def _sorted_rotations(text: np.ndarray) -> np.ndarray:
    """Start places of all rotations of ``text`` in sorted order, by doubling the compared length."""
    rank, length = text.astype(np.int64), 1
    while True:
        key = rank * (len(text) + 1) + np.roll(rank, -length)
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.diff(key, prepend=key[0]) > 0)
        if rank[order[-1]] == len(text) - 1 or length > len(text):
            return order
        length *= 2


class WordIndex:
    """The index of a sorted list of distinct words, none of them empty."""

    def __init__(self, words: list[str]):
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.alphabet = np.unique(points)
        text = np.zeros(len(points) + len(words) + 1, np.int64)
        sizes = np.array([len(w) for w in words])
        text[np.arange(len(points)) + np.repeat(np.arange(len(words)), sizes) + 1] = np.searchsorted(self.alphabet, points) + 1
        self.n_symbols = len(self.alphabet) + 1
        self.below = [self._below(text), self._below(text[::-1])]

    def _below(self, text: np.ndarray) -> np.ndarray:
        """At (i, c), how many of the first i sorted suffixes follow a symbol less than c."""
        before = text[_sorted_rotations(text) - 1]
        table = np.zeros((len(text) + 1, self.n_symbols + 1), np.int32)
        table[np.arange(1, len(text) + 1), before + 1] = 1
        np.cumsum(table, axis=0, out=table)
        return np.cumsum(table, axis=1, out=table)

    def codes(self, words: list[str]) -> np.ndarray:
        """Symbols of words as rows, filled up with 0, the delimiter; -1 is a letter that no word has."""
        longest = max(map(len, words))
        points = np.frombuffer("".join(w.ljust(longest, "\0") for w in words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
        place = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        return np.where(points == 0, 0, np.where(self.alphabet[place] == points, place + 1, -1))

    def start(self, n: int) -> States:
        """The states of ``n`` empty patterns."""
        return np.zeros(n, np.int64), np.zeros(n, np.int64), np.full(n, len(self.below[LEFT]) - 1)

    def extended(self, states: States, symbols: np.ndarray, side: int) -> States:
        """The patterns with one more symbol on a side; their size is 0 if no word has them."""
        table, own, other, size = self.below[side], states[side], states[1 - side], states[2]
        low, low_next = table[own, symbols], table[own, symbols + 1]
        high, high_next = table[own + size, symbols], table[own + size, symbols + 1]
        own = table[-1, symbols] + low_next - low
        other = other + high - low
        size = np.where(symbols < 0, 0, high_next - high - low_next + low)
        return (own, other, size) if side == LEFT else (other, own, size)

    def letters(self, states: States, side: int) -> tuple[np.ndarray, np.ndarray]:
        """(pattern, symbol) of every letter that occurs next to a pattern on a side."""
        table, own, size = self.below[side], states[side], states[2]
        beside = np.diff(table[own + size] - table[own], axis=1)
        row, symbol = np.nonzero(beside[:, 1:])
        return row, symbol + 1


def _at(states: States, chosen: np.ndarray) -> States:
    return states[0][chosen], states[1][chosen], states[2][chosen]


def _joined(*pools: tuple[np.ndarray, States]) -> tuple[np.ndarray, States]:
    """Pools of (owner, states) put together, without patterns that no word has."""
    owner = np.concatenate([p[0] for p in pools])
    states = tuple(np.concatenate([p[1][k] for p in pools]) for k in range(3))
    found = states[2] > 0
    return owner[found], _at(states, found)


def one_edit_apart(index: WordIndex, words: list[str], side: int) -> tuple[np.ndarray, np.ndarray]:
    """(word, place in the index) of indexed words that one edit turns a word into.

    The edit inserts, deletes or replaces a letter. With ``side`` RIGHT it lies in the
    second half of the word, and the first half is matched exactly; with LEFT it is the
    other way round. Both together find every such pair, some of them twice.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for first in range(0, len(words), TOGETHER):
        chunk = words[first : first + TOGETHER]
        sizes, codes = np.array([len(w) for w in chunk]), index.codes(chunk)
        halves = sizes // 2
        exact = halves if side == RIGHT else sizes - halves
        rest = sizes - exact

        # The exact half grows from the word's middle to its outer end.
        states = index.start(len(chunk))
        for k in range(exact.max() + 1):
            on = np.flatnonzero(k <= exact)
            place = np.where(side == RIGHT, exact[on] - 1 - k, halves[on] + k)
            symbol = np.where(k == exact[on], 0, codes[on, np.clip(place, 0, codes.shape[1] - 1)])
            grown = index.extended(_at(states, on), symbol, 1 - side)
            for old, new in zip(states, grown):
                old[on] = new

        # The other half follows letter by letter; all words reach their end together.
        owner, plain = np.zeros(0, np.int64), _at(states, np.zeros(0, np.int64))
        edited = (owner, plain)
        for left in range(rest.max(), -1, -1):
            new = np.flatnonzero(rest == left)
            owner, plain = _joined((owner, plain), (new, _at(states, new)))

            def following(owners: np.ndarray) -> np.ndarray:
                """The words' next letter, or the delimiter at their end."""
                return codes[owners, sizes[owners] - left if side == RIGHT else left - 1] if left else np.zeros(len(owners), np.int64)

            row, symbol = index.letters(plain, side)
            other = symbol != following(owner[row])
            row, symbol = row[other], symbol[other]
            changed = (owner[row], index.extended(_at(plain, row), symbol, side))
            # As an insertion, the changed patterns still await the next letter; as a replacement, they are past it.
            waiting = _joined(edited, changed)
            past = (waiting[0], index.extended(waiting[1], following(waiting[0]), side))
            edited = _joined(past, changed, (owner, plain)) if left else _joined(past)
            plain = index.extended(plain, following(owner), side)
        # A whole word's range is its rank among the suffixes that begin with a delimiter, after the text's end.
        found.append((edited[0] + first, edited[1][LEFT] - 1))
    return tuple(np.concatenate(c) for c in zip(*found))
