"""A directed graph over vectors that greedy searches walk to the nearest ones.

Every vector keeps edges to a few others. A candidate for an edge is dropped if a nearer
neighbour is clearly closer to it than the vector itself, so edges lead into different
directions. All functions work on many vectors at once.
"""

from __future__ import annotations

import numpy as np

#: Edges that a vector keeps. While the graph grows, it may have twice as many.
DEGREE = 24
#: Places in the list of nearest vectors that a search keeps while it builds the graph.
BUILD_BEAM = 48
#: An edge is dropped if a kept neighbour is this many times closer to its end.
RELAXED = 1.2
#: Vectors that are searched or joined to the graph at once.
TOGETHER = 1024
#: Open vectors of a search whose neighbours are looked at in one step.
STEP = 4


def _first_free(rows: np.ndarray) -> np.ndarray:
    """Number equal values of a sorted array from 0 on."""
    starts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]])) if len(rows) else np.zeros(0, int)
    return np.arange(len(rows)) - np.repeat(starts, np.diff(np.append(starts, len(rows))))


def search(vectors: np.ndarray, edges: np.ndarray, entry: int, targets: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` nearest vectors that are found for each target, nearest first; -1 where there are fewer.

    All searches take a step at a time: each looks at the neighbours of its nearest
    vectors not yet looked at, until none of the ``beam`` nearest is left.
    """
    n, norms = len(vectors), np.einsum("ij,ij->i", vectors, vectors)
    found = np.full((len(targets), beam), -1, np.int32)
    far = np.full((len(targets), beam), np.inf, np.float32)
    fresh = np.zeros((len(targets), beam), bool)
    seen = np.zeros((len(targets), n), bool)
    found[:, 0], fresh[:, 0], seen[:, entry] = entry, True, True
    far[:, 0] = norms[entry] - 2 * targets @ vectors[entry]
    live = np.arange(len(targets))
    while len(live):
        own, own_far, own_fresh = found[live], far[live], fresh[live]
        row, place = np.nonzero(own_fresh & (np.cumsum(own_fresh, 1) <= STEP))
        own_fresh[row, place] = False
        near = edges[own[row, place]]
        row = np.repeat(row, near.shape[1])
        near = near.ravel()
        new = near >= 0
        new[new] = ~seen[live[row[new]], near[new]]
        pairs = np.sort(row[new] * np.int64(n) + near[new])
        row, near = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], n)
        seen[live[row], near] = True
        distance = norms[near] - 2 * np.einsum("ij,ij->i", targets[live[row]], vectors[near])
        better = distance < own_far[row, -1]
        row, near, distance = row[better], near[better], distance[better]
        if len(row):
            place = _first_free(row)
            size = (len(live), place.max() + 1)
            more, more_far, more_fresh = np.full(size, -1, np.int32), np.full(size, np.inf, np.float32), np.zeros(size, bool)
            more[row, place], more_far[row, place], more_fresh[row, place] = near, distance, True
            own_far = np.hstack([own_far, more_far])
            order = np.argsort(own_far, 1, kind="stable")[:, :beam]
            own_far = np.take_along_axis(own_far, order, 1)
            own = np.take_along_axis(np.hstack([own, more]), order, 1)
            own_fresh = np.take_along_axis(np.hstack([own_fresh, more_fresh]), order, 1)
        found[live], far[live], fresh[live] = own, own_far, own_fresh
        live = live[own_fresh.any(1)]
    return found


def pruned(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """At most ``degree`` neighbours of each node among its candidates (-1: none), nearest first."""
    kept = np.full((len(nodes), degree), -1, np.int32)
    for first in range(0, len(nodes), TOGETHER):
        own, ends = nodes[first : first + TOGETHER], candidates[first : first + TOGETHER]
        rows = np.arange(len(own))
        at = vectors[np.maximum(ends, 0)] - vectors[own][:, None]
        between = at @ at.transpose(0, 2, 1)
        far = np.einsum("bii->bi", between).copy()
        left = np.where((ends >= 0) & (ends != own[:, None]), far, np.inf)
        for k in range(degree):
            nearest = left.argmin(1)
            some = np.isfinite(left[rows, nearest])
            if not some.any():
                break
            kept[first + rows[some], k] = ends[rows, nearest][some]
            apart = far[rows, nearest][:, None] + far - 2 * between[rows, nearest]
            left[RELAXED**2 * apart <= far] = np.inf
            left[rows, nearest] = np.inf
    return kept


def _with_reverse(vectors: np.ndarray, edges: np.ndarray, nodes: np.ndarray) -> None:
    """Give the neighbours of ``nodes`` an edge back; prune those that then have too many."""
    ends, starts = edges[nodes].ravel(), np.repeat(nodes, edges.shape[1])
    starts, ends = starts[ends >= 0], ends[ends >= 0]
    order = np.argsort(ends, kind="stable")
    starts, ends = starts[order], ends[order]
    place = _first_free(ends)
    # A node with very many new edges takes them in several turns.
    for turn in range(0, place.max(initial=-1) + 1, DEGREE):
        now = (place >= turn) & (place < turn + DEGREE)
        targets, row = np.unique(ends[now], return_inverse=True)
        more = np.full((len(targets), DEGREE), -1, np.int32)
        more[row, place[now] - turn] = starts[now]
        together = np.sort(np.hstack([edges[targets], more]), 1)[:, ::-1].copy()
        together[:, 1:][together[:, 1:] == together[:, :-1]] = -1
        together = np.sort(together, 1)[:, ::-1]
        full = together[:, edges.shape[1]] >= 0
        edges[targets[~full]] = together[~full][:, : edges.shape[1]]
        edges[targets[full]] = -1
        edges[targets[full], :DEGREE] = pruned(vectors, targets[full], together[full])


def build(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """(edges, entry) of the graph over distinct vectors: ``DEGREE`` neighbours each, -1 where there are fewer.

    Vectors join in the given order, in growing batches. Searches in the graph so far,
    and the distances inside a batch, propose their neighbours.
    """
    n = len(vectors)
    edges = np.full((n, 2 * DEGREE), -1, np.int32)
    entry = int(((vectors - vectors.mean(0)) ** 2).sum(1).argmin())
    order = np.delete(np.arange(n, dtype=np.int32), entry)
    done = 0
    while done < len(order):
        nodes = order[done : done + min(TOGETHER, max(8, done))]
        done += len(nodes)
        own = vectors[nodes]
        apart = (own**2).sum(1) - 2 * own @ own.T
        inside = nodes[np.argsort(apart, 1)[:, : DEGREE // 2]]
        candidates = np.hstack([search(vectors, edges, entry, own, BUILD_BEAM), inside])
        edges[nodes, :DEGREE] = pruned(vectors, nodes, candidates)
        _with_reverse(vectors, edges, nodes)
    full = np.flatnonzero(edges[:, DEGREE] >= 0)
    edges[full, :DEGREE] = pruned(vectors, full.astype(np.int32), edges[full])
    return edges[:, :DEGREE].copy(), entry
