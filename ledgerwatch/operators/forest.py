"""Distributed Isolation Forest (Liu, Ting and Zhou, ICDM 2008).

Fit:
    1. Every row gets a hash-derived uniform number, so the draw does not
       depend on partitioning or row order. One pass keeps a pool of the
       ``trees * psi`` rows with the smallest numbers (a Bernoulli pre-filter
       makes this a small top-k instead of a sort of the table).
    2. The pool (bounded by ``trees * psi`` rows, whatever the table size) is
       broadcast to one task per tree; each draws ``psi = min(256, n)`` pool
       rows without replacement from its own seeded stream and grows.
    3. The node table (at most ``trees * 512`` rows) is the fitted model.
Score:
    The node arrays are broadcast and a vectorised pandas UDF walks every Arrow
    batch through all trees, giving ``raw_score = -2^(-E(h) / c(psi))`` on the
    row itself: no shuffle and no join back.

Independent data sets (one per uploaded file) are fitted and scored together
with ``scope`` columns; each scope gets its own forest.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators import forest_kernels
from ledgerwatch.operators.forest_kernels import forest_arrays, grow_tree, max_depth_for, raw_scores, tree_rng
from ledgerwatch.schema import DEFAULT_MAX_SAMPLES, DEFAULT_SEED, DEFAULT_TREES

# Workers need the kernels even when this package is not installed on them.
cloudpickle.register_pickle_by_value(forest_kernels)

_MASK53 = (1 << 53) - 1
NODE_SCHEMA = "tree_id long, node long, feature int, threshold double, samples long"


def uniform_hash(*parts) -> "F.Column":
    """A number in [0, 1) derived from the hash of the given columns."""
    h = F.xxhash64(*parts).bitwiseAND(F.lit(_MASK53))
    return h.cast("double") / F.lit(float(1 << 53))


@dataclass
class ForestModel:
    """A fitted forest: its settings and the node table."""

    trees: int
    seed: int
    psi: int
    max_depth: int
    features: list[str]
    nodes: pd.DataFrame


def tree_rows(pool_size: int, trees: int, psi: int, tree_id: int, rng: np.random.Generator) -> np.ndarray:
    """The rows of a pool in random order that one tree grows from."""
    if pool_size == trees * psi:
        return np.arange(tree_id * psi, (tree_id + 1) * psi)
    return np.sort(rng.choice(pool_size, size=psi, replace=False))


def fit_forest(
    features: DataFrame,
    inputs: dict[str, "F.Column"],
    key_col: str,
    n_rows: int,
    trees: int = DEFAULT_TREES,
    seed: int = DEFAULT_SEED,
    max_samples: int = DEFAULT_MAX_SAMPLES,
) -> ForestModel:
    """Fit a forest on the ``inputs`` expressions (model feature order).

    ``key_col`` identifies a row; ``n_rows`` is the row count of ``features``.
    The pool holds at most ``trees * psi`` rows whatever the table size, so that
    each tree has rows of its own. A smaller table is the pool, and each tree
    draws its ``psi`` rows from all of it.
    """
    columns = list(inputs)
    if n_rows < 1:
        raise ValueError("an isolation forest needs at least one row")
    psi = min(max_samples, n_rows)
    pool_size = min(n_rows, trees * psi)
    keyed = features.select(F.col(key_col).alias("__key"), *[inputs[c].cast("double").alias(c) for c in columns])
    u = uniform_hash(F.lit(seed), F.lit("pool"), F.col("__key"))
    scored = keyed.withColumn("__u", u)
    if pool_size < n_rows:
        margin = pool_size + 6.0 * math.sqrt(pool_size) + 100.0
        p = min(1.0, margin / n_rows)
        pool = scored.where(F.col("__u") < F.lit(p)).orderBy("__u", "__key").limit(pool_size).toPandas()
        if len(pool) < pool_size:
            pool = scored.orderBy("__u", "__key").limit(pool_size).toPandas()
    else:
        pool = scored.toPandas()
    pool = pool.sort_values(["__u", "__key"], kind="mergesort")
    x_pool = pool[columns].to_numpy(dtype=np.float64)
    shared = features.sparkSession.sparkContext.broadcast(x_pool)
    depth = max_depth_for(psi)

    def grow(batches):
        x_all = shared.value
        for batch in batches:
            frames = []
            for tree_id in batch["id"].tolist():
                rng = tree_rng(seed, tree_id)
                pick = tree_rows(x_all.shape[0], trees, psi, tree_id, rng)
                feature, threshold, samples = grow_tree(x_all[pick], rng, depth)
                used = np.flatnonzero(samples > 0)
                frames.append(
                    pd.DataFrame(
                        {
                            "tree_id": np.full(used.size, tree_id, dtype=np.int64),
                            "node": used.astype(np.int64),
                            "feature": feature[used].astype(np.int32),
                            "threshold": threshold[used],
                            "samples": samples[used],
                            "psi": np.full(used.size, psi, dtype=np.int64),
                        }
                    )
                )
            if frames:
                yield pd.concat(frames, ignore_index=True)

    spark = features.sparkSession
    tree_ids = spark.range(0, trees, 1, numPartitions=min(trees, spark.sparkContext.defaultParallelism))
    nodes = tree_ids.mapInPandas(grow, schema=NODE_SCHEMA + ", psi long").toPandas()
    return ForestModel(trees, seed, psi, depth, columns, nodes)


def score(df: DataFrame, model: ForestModel, inputs: dict[str, "F.Column"], out_col: str = "raw_score") -> DataFrame:
    """Attach each row's raw forest score, computed from ``inputs`` (model feature order)."""
    feature, threshold, samples = forest_arrays(model.nodes, model.trees, model.max_depth)
    arrays = df.sparkSession.sparkContext.broadcast((feature, threshold, samples))
    depth, psi, names = model.max_depth, model.psi, list(model.features)

    def _score(x: pd.DataFrame) -> pd.Series:
        f, t, s = arrays.value
        return pd.Series(raw_scores(x[names].to_numpy(dtype=np.float64), f, t, s, depth, psi))

    udf = F.pandas_udf(_score, returnType="double")
    packed = F.struct(*[inputs[c].cast("double").alias(c) for c in names])
    return df.withColumn(out_col, udf(packed))


def _ddl(df: DataFrame, cols: list[str]) -> str:
    types = dict(df.dtypes)
    return ", ".join(f"{c} {types[c]}" for c in cols)


def fit_score_scoped(
    rows: DataFrame,
    scope: list[str],
    inputs: dict[str, "F.Column"],
    key_col: str,
    contamination: "F.Column",
    trees: int = DEFAULT_TREES,
    seed: int = DEFAULT_SEED,
    max_samples: int = DEFAULT_MAX_SAMPLES,
) -> DataFrame:
    """Fit one forest per scope value and score that scope's rows with it.

    For many small independent data sets (each uploaded file is one). A
    scope's rows meet in one task, bounded by the size of that data set; the
    pool and per-tree draws follow the same rules as ``fit_forest``. Returns
    ``scope, key, raw_score, offset`` where ``offset`` is the scope's
    interpolated ``contamination`` quantile of raw scores. The only row of a
    scope has nothing to differ from: it scores like the quantile and is not flagged.
    """
    names = list(inputs)
    u = uniform_hash(F.lit(seed), F.lit("pool"), F.col(key_col))
    packed = rows.select(
        *scope,
        F.col(key_col),
        u.alias("__u"),
        contamination.cast("double").alias("__c"),
        *[inputs[c].cast("double").alias(c) for c in names],
    )

    def _fit_score(pdf: pd.DataFrame) -> pd.DataFrame:
        n = len(pdf)
        pdf = pdf.sort_values(["__u", key_col], kind="mergesort")
        x = pdf[names].to_numpy(dtype=np.float64)
        psi = min(max_samples, n)
        pool = x[: min(n, trees * psi)]
        depth = max_depth_for(psi)
        feature = np.full((trees, 2 ** (depth + 1)), -1, dtype=np.int32)
        threshold = np.zeros(feature.shape)
        samples = np.zeros(feature.shape, dtype=np.int64)
        for t in range(trees):
            rng = tree_rng(seed, t)
            pick = tree_rows(pool.shape[0], trees, psi, t, rng)
            feature[t], threshold[t], samples[t] = grow_tree(pool[pick], rng, depth)
        raw = raw_scores(x, feature, threshold, samples, depth, psi)
        c = float(pdf["__c"].iloc[0])
        out = pdf[[*scope, key_col]].copy()
        out["raw_score"] = raw
        out["offset"] = float(np.percentile(raw, 100.0 * c))
        return out

    schema = _ddl(rows, [*scope, key_col]) + ", raw_score double, offset double"
    # An explicit partition count keeps adaptive execution from folding the
    # many small data sets into a few Python tasks; the grouping reuses it.
    parts = 2 * rows.sparkSession.sparkContext.defaultParallelism
    return packed.repartition(parts, *scope).groupBy(*scope).applyInPandas(_fit_score, schema=schema)
