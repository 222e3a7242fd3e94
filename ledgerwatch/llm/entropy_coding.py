"""Static range asymmetric numeral systems over numpy arrays.

Symbol ``i`` goes to lane ``i % lanes``. All lanes share one frequency table and one
stream of 32-bit words, and each step codes one symbol per lane with a few array
operations. States are saved now and then, so a block can be decoded from any
checkpoint on, by several readers at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Frequencies add up to two to this power.
SCALE = 20
LANES = 512
#: Steps between two checkpoints.
CHECKPOINT_STEPS = 256

_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE)
_MASK = np.uint64((1 << SCALE) - 1)


@dataclass
class FrequencyTable:
    """``frequencies[s]`` of the slots ``starts[s]`` and after belong to symbol ``s``."""

    frequencies: np.ndarray
    starts: np.ndarray
    symbols: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Scale counts to the table's total; every symbol with a count keeps one slot at least."""
        present = np.flatnonzero(counts)
        total = 1 << SCALE
        if len(present) > total // 2:
            raise ValueError(f"at most {total // 2} different symbols fit the table")
        frequencies = np.zeros(len(counts), np.int64)
        if len(present):
            share = counts[present] * ((total - len(present)) / counts[present].sum())
            frequencies[present] = 1 + np.floor(share).astype(np.int64)
            frequencies[present[np.argmax(counts[present])]] += total - frequencies.sum()
        starts = np.cumsum(frequencies) - frequencies
        return cls(frequencies.astype(np.uint64), starts.astype(np.uint64), np.repeat(np.arange(len(counts), dtype=np.uint32), frequencies))


@dataclass
class Coded:
    """``states[k]`` are the lanes' states before step ``k * CHECKPOINT_STEPS``; reading goes on at word ``places[k]``."""

    size: int
    words: np.ndarray
    places: np.ndarray
    states: np.ndarray


def encode(symbols: np.ndarray, table: FrequencyTable) -> Coded:
    """Code symbols that all have a frequency."""
    lanes = max(1, min(LANES, len(symbols)))
    states, chunks, saved = np.full(lanes, _LOW), [], []
    frequencies, starts = table.frequencies[symbols], table.starts[symbols]
    limit = frequencies << np.uint64(63 - SCALE)
    written = 0
    for step in range(-(-len(symbols) // lanes) - 1, -1, -1):
        a, b = step * lanes, min((step + 1) * lanes, len(symbols))
        x, f = states[: b - a], frequencies[a:b]
        full = x >= limit[a:b]
        chunks.append(x[full].astype(np.uint32))
        written += len(chunks[-1])
        x = np.where(full, x >> _WORD, x)
        quotient = x // f
        states[: b - a] = (quotient << _SCALE) + (x - quotient * f) + starts[a:b]
        if step % CHECKPOINT_STEPS == 0:
            saved.append((written, states.copy()))
    saved = saved[::-1] or [(0, states)]
    words = np.concatenate([*chunks[::-1], np.zeros(0, np.uint32)])
    return Coded(len(symbols), words, np.array([written - w for w, _ in saved], np.uint32), np.stack([s for _, s in saved]))


def decode(coded: Coded, table: FrequencyTable, first: int = 0, last: int | None = None) -> np.ndarray:
    """The symbols from checkpoint ``first`` up to checkpoint ``last``, by default to the end."""
    lanes = coded.states.shape[1]
    steps = -(-coded.size // lanes)
    until = steps if last is None else min(steps, last * CHECKPOINT_STEPS)
    begin = first * CHECKPOINT_STEPS
    states, at = coded.states[first].copy(), int(coded.places[first])
    out = np.zeros(max(0, min(coded.size, until * lanes) - begin * lanes), np.uint32)
    for step in range(begin, until):
        a, b = (step - begin) * lanes, min((step - begin + 1) * lanes, len(out))
        x = states[: b - a]
        slot = x & _MASK
        symbol = table.symbols[slot]
        x = table.frequencies[symbol] * (x >> _SCALE) + slot - table.starts[symbol]
        empty = np.flatnonzero(x < _LOW)
        x[empty] = (x[empty] << _WORD) | coded.words[at : at + len(empty)]
        at += len(empty)
        states[: b - a] = x
        out[a:b] = symbol
    return out
