"""Numpy kernels of the Isolation Forest: grow one tree, walk many rows.

Trees use heap numbering: the root is node 1 and node ``k`` has children
``2k`` (``x <= threshold``) and ``2k + 1``. A leaf has feature ``-1``. These
functions run inside Spark tasks on bounded inputs: one tree's sample, or one
Arrow batch of rows.
"""

from __future__ import annotations

import math

import numpy as np

EULER_GAMMA = 0.5772156649


def average_path_length(m):
    """c(m): expected path length of an unsuccessful search in m points."""
    m = np.asarray(m, dtype=np.float64)
    out = np.zeros_like(m)
    two = m == 2
    big = m > 2
    out[two] = 1.0
    mb = m[big]
    out[big] = 2.0 * (np.log(mb - 1.0) + EULER_GAMMA) - 2.0 * (mb - 1.0) / mb
    return out


def max_depth_for(psi: int) -> int:
    return int(math.ceil(math.log2(max(psi, 2))))


def node_count(max_depth: int) -> int:
    return 2 ** (max_depth + 1)


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int):
    """Grow one isolation tree on the sample ``x`` (rows x features).

    A node splits on a random feature that is not constant within it, at a
    threshold drawn uniformly between that feature's minimum and maximum. It is
    a leaf at the depth limit, with one row, or with identical rows. The tree
    grows one depth at a time: minima and maxima of every open node come from
    one sorted pass, and only the choice of feature and threshold is per node.
    """
    size = node_count(max_depth)
    feature = np.full(size, -1, dtype=np.int32)
    threshold = np.zeros(size, dtype=np.float64)
    samples = np.zeros(size, dtype=np.int64)
    node_of = np.ones(x.shape[0], dtype=np.int64)
    samples[1] = x.shape[0]
    rows = np.arange(x.shape[0]) if x.shape[0] > 1 else np.arange(0)
    for _ in range(max_depth):
        if rows.size == 0:
            break
        order = np.argsort(node_of[rows], kind="stable")
        rows = rows[order]
        nodes = node_of[rows]
        starts = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]])
        counts = np.diff(np.r_[starts, rows.size])
        ids = nodes[starts]
        xs = x[rows]
        lo = np.minimum.reduceat(xs, starts, axis=0)
        hi = np.maximum.reduceat(xs, starts, axis=0)
        splittable = hi > lo
        chosen = np.full(ids.size, -1, dtype=np.int64)
        cut = np.zeros(ids.size, dtype=np.float64)
        for j in range(ids.size):
            if counts[j] <= 1:
                continue
            candidates = np.flatnonzero(splittable[j])
            if candidates.size == 0:
                continue
            f = int(candidates[rng.integers(candidates.size)])
            t = float(rng.uniform(lo[j, f], hi[j, f]))
            if t >= hi[j, f]:
                t = float(lo[j, f])
            chosen[j], cut[j] = f, t
        feature[ids] = np.where(chosen >= 0, chosen, -1)
        threshold[ids] = cut
        segment = np.repeat(np.arange(ids.size), counts)
        f_row = chosen[segment]
        moving = f_row >= 0
        rows, f_row, t_row = rows[moving], f_row[moving], cut[segment][moving]
        child = 2 * node_of[rows] + (x[rows, f_row] > t_row)
        node_of[rows] = child
        np.add.at(samples, child, 1)
        # Children with a single row are leaves; drop them from the next level.
        rows = rows[samples[child] > 1]
    return feature, threshold, samples


def tree_rng(seed: int, tree_id: int) -> np.random.Generator:
    return np.random.default_rng([int(seed), int(tree_id)])


def forest_arrays(nodes, trees: int, max_depth: int):
    """Dense (trees x nodes) arrays from node rows ``(tree_id, node, feature, threshold, samples)``."""
    size = node_count(max_depth)
    feature = np.full((trees, size), -1, dtype=np.int32)
    threshold = np.zeros((trees, size), dtype=np.float64)
    samples = np.zeros((trees, size), dtype=np.int64)
    t = np.asarray(nodes["tree_id"], dtype=np.int64)
    k = np.asarray(nodes["node"], dtype=np.int64)
    feature[t, k] = np.asarray(nodes["feature"], dtype=np.int32)
    threshold[t, k] = np.asarray(nodes["threshold"], dtype=np.float64)
    samples[t, k] = np.asarray(nodes["samples"], dtype=np.int64)
    return feature, threshold, samples


def mean_path_length(x: np.ndarray, feature, threshold, samples, max_depth: int) -> np.ndarray:
    """Mean over trees of each row's leaf depth plus c(leaf size)."""
    n = x.shape[0]
    rows = np.arange(n)
    total = np.zeros(n, dtype=np.float64)
    leaf_extra = average_path_length(samples)
    for t in range(feature.shape[0]):
        node = np.ones(n, dtype=np.int64)
        depth = np.zeros(n, dtype=np.float64)
        f_t, thr_t = feature[t], threshold[t]
        for _ in range(max_depth):
            f = f_t[node]
            inner = f >= 0
            if not inner.any():
                break
            fx = x[rows, np.where(inner, f, 0)]
            right = fx > thr_t[node]
            node = np.where(inner, 2 * node + right, node)
            depth += inner
        total += depth + leaf_extra[t][node]
    return total / feature.shape[0]


def raw_scores(x: np.ndarray, feature, threshold, samples, max_depth: int, psi: int) -> np.ndarray:
    """-2^(-E(h) / c(psi)); lower is more anomalous."""
    e_h = mean_path_length(x, feature, threshold, samples, max_depth)
    c_psi = float(average_path_length(np.array([psi]))[0])
    if c_psi == 0.0:
        return np.full(x.shape[0], -1.0)
    return -np.power(2.0, -e_h / c_psi)
