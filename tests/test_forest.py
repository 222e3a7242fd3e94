"""Isolation Forest properties: planted outliers, order independence, flag counts."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from ledgerwatch.operators.forest import fit_forest, score
from ledgerwatch.operators.forest_kernels import average_path_length
from ledgerwatch.operators.quantiles import exact_quantiles


def _planted(spark, partitions: int, seed: int = 7):
    rng = np.random.default_rng(seed)
    inner = rng.normal(0.0, 1.0, size=(990, 3))
    outer = rng.normal(0.0, 1.0, size=(10, 3)) + 12.0
    x = np.vstack([inner, outer])
    keys = np.arange(1000)
    order = rng.permutation(1000)
    rows = [(int(keys[i]), *map(float, x[i])) for i in order]
    return spark.createDataFrame(rows, "k long, a double, b double, c double").repartition(partitions)


def _scores(spark, partitions):
    df = _planted(spark, partitions)
    inputs = {c: F.col(c) for c in ("a", "b", "c")}
    model = fit_forest(df, inputs, "k", 1000, trees=50)
    return {r["k"]: r["raw_score"] for r in score(df, model, inputs).collect()}


def test_planted_outliers_score_lowest(spark):
    s = _scores(spark, 3)
    lowest = sorted(s, key=s.get)[:10]
    assert set(lowest) == set(range(990, 1000))


def test_scores_do_not_depend_on_partitioning(spark):
    assert _scores(spark, 1) == _scores(spark, 7)


def test_flag_count_at_contamination(spark):
    df = _planted(spark, 4)
    inputs = {c: F.col(c) for c in ("a", "b", "c")}
    model = fit_forest(df, inputs, "k", 1000, trees=50)
    scored = score(df, model, inputs)
    offset = exact_quantiles(scored, ["raw_score"], [0.05])["raw_score"][0]
    flagged = scored.where(F.col("raw_score") - F.lit(offset) < 0).count()
    assert flagged == math.ceil(0.05 * 999)


def test_average_path_length():
    c = average_path_length(np.array([1, 2, 256]))
    assert c[0] == 0.0 and c[1] == 1.0 and math.isclose(c[2], 2 * (math.log(255) + 0.5772156649) - 2 * 255 / 256)


def test_pool_path_is_deterministic(spark):
    # 5 trees of 50 rows each draw from a pool of 250 of the 1,000 rows.
    inputs = {c: F.col(c) for c in ("a", "b", "c")}
    runs = []
    for parts in (2, 5):
        df = _planted(spark, parts)
        model = fit_forest(df, inputs, "k", 1000, trees=5, max_samples=50)
        assert model.psi == 50 and model.max_depth == 6
        runs.append({r["k"]: r["raw_score"] for r in score(df, model, inputs).collect()})
    assert runs[0] == runs[1] and len(runs[0]) == 1000
