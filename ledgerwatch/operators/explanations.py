"""Why the forest finds a transaction anomalous, feature by feature."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.features import ScalerStats, scaled_columns
from ledgerwatch.operators.forest import ForestModel
from ledgerwatch.operators.forest_kernels import forest_arrays, raw_scores


def contributions(rows: DataFrame, keep: list[str], forest: ForestModel, scaler: ScalerStats, typical: dict[str, float]) -> DataFrame:
    """One row per transaction and feature: how much the feature adds to the forest score.

    Every transaction is scored again once for each feature, with that feature set to its
    ``typical`` value and the others unchanged. ``contribution`` is that score minus the
    transaction's own; above 0 the feature makes it look more anomalous. ``rank``
    orders a transaction's features by it, equal ones in model order. The columns in
    ``keep`` come along. The work is done on the rows where they are, without a shuffle.
    """
    names = forest.features
    shared = rows.sparkSession.sparkContext.broadcast(forest_arrays(forest.nodes, forest.trees, forest.max_depth))
    depth, psi = forest.max_depth, forest.psi

    def differences(own: pd.DataFrame, usual: pd.DataFrame) -> pd.Series:
        x, t = own[names].to_numpy(np.float64), usual[names].to_numpy(np.float64)
        actual = raw_scores(x, *shared.value, depth, psi)
        out = np.empty_like(x)
        for j in range(len(names)):
            changed = x.copy()
            changed[:, j] = t[:, j]
            out[:, j] = raw_scores(changed, *shared.value, depth, psi) - actual
        return pd.Series(list(out))

    inputs = scaled_columns(scaler)
    usual = rows.sparkSession.range(1).select(*(F.lit(float(typical[c])).alias(c) for c in names)).select(*(inputs[c].alias(c) for c in names)).first()
    changes = F.pandas_udf(differences, "array<double>")
    scored = rows.withColumn("changes", changes(F.struct(*(inputs[c].cast("double").alias(c) for c in names)), F.struct(*(F.lit(float(usual[c])).alias(c) for c in names))))
    # Sorted by the first fields: falling contribution, then model order.
    each = [
        F.struct(
            (-F.col("changes")[i]).alias("less"),
            F.lit(i).alias("place"),
            F.lit(c).alias("feature"),
            F.col(c).cast("double").alias("value"),
            F.lit(float(typical[c])).alias("typical"),
            F.col("changes")[i].alias("contribution"),
        )
        for i, c in enumerate(names)
    ]
    ranked = scored.select(*keep, F.posexplode(F.sort_array(F.array(*each))).alias("before", "f"))
    return ranked.select(*keep, "f.feature", "f.value", "f.typical", "f.contribution", (F.col("before") + 1).cast("int").alias("rank"))
