"""Named jobs over the detection stage: forest, flags, risk levels and setting sweeps."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.risk import if_flag, risk_level, zscore_flag
from ledgerwatch.plans.pipeline import Scored, score_features
from ledgerwatch.schema import DEFAULT_CONTAMINATION, DEFAULT_ZSCORE_THRESHOLD
from ledgerwatch.plans import stage_cache
from ledgerwatch.plans.feature_jobs import features_of
from ledgerwatch.sources.feed import read_settings, table_path


def scored_of(spark: SparkSession, tables_dir: str) -> Scored:
    """Feature rows of the stored feed with their raw forest scores (built once per session)."""
    return stage_cache.cached(
        spark, "scored", [table_path(tables_dir, "txn_feed")], (), lambda: score_features(features_of(spark, tables_dir))
    )


def results_of(
    spark: SparkSession,
    tables_dir: str,
    contamination: float = DEFAULT_CONTAMINATION,
    threshold: float = DEFAULT_ZSCORE_THRESHOLD,
) -> DataFrame:
    """The scored result table of the stored feed."""
    return scored_of(spark, tables_dir).results(contamination, threshold)


def iforest_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted forest as a node table: one row per tree node."""
    model = scored_of(spark, tables_dir).forest
    nodes = model.nodes.copy()
    names = pd.Series(model.features)
    nodes["feature_name"] = [names[f] if f >= 0 else None for f in nodes["feature"]]
    nodes["is_leaf"] = nodes["feature"] < 0
    nodes = nodes[["tree_id", "node", "feature", "feature_name", "threshold", "samples", "is_leaf", "psi"]]
    return spark.createDataFrame(
        nodes,
        "tree_id long, node long, feature int, feature_name string, threshold double, samples long, "
        "is_leaf boolean, psi long",
    )


def iforest_score_job(spark: SparkSession, tables_dir: str, contamination: float = DEFAULT_CONTAMINATION) -> DataFrame:
    """Raw forest score and the score relative to the contamination quantile."""
    scored = scored_of(spark, tables_dir)
    offset = scored.offsets([contamination])[float(contamination)]
    return scored.rows.select(
        "transactionid", "raw_score", (F.col("raw_score") - F.lit(offset)).alias("if_score")
    )


def iforest_flag_job(spark: SparkSession, tables_dir: str, contamination: float = DEFAULT_CONTAMINATION) -> DataFrame:
    """The forest flag per feature row."""
    scored = scored_of(spark, tables_dir)
    offset = scored.offsets([contamination])[float(contamination)]
    return scored.rows.select("transactionid", if_flag(F.col("raw_score") - F.lit(offset)).alias("if_flag"))


def risk_level_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both flags, their union and the risk level per feature row."""
    return results_of(spark, tables_dir).select("transactionid", "if_flag", "zscore_flag", "combined_flag", "risk_level")


def detect_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full result table under default settings."""
    return results_of(spark, tables_dir)


def _settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_settings(spark, tables_dir).select(
        "setting_id",
        F.coalesce("contamination", F.lit(DEFAULT_CONTAMINATION)).alias("contamination"),
        F.coalesce("zscore_threshold", F.lit(DEFAULT_ZSCORE_THRESHOLD)).alias("zscore_threshold"),
        "review_levels",
        "top_n",
    )


def _with_offsets(spark: SparkSession, settings: DataFrame, scored: Scored) -> DataFrame:
    """Attach each setting's score offset. Settings are a small fixed table."""
    values = [r["contamination"] for r in settings.select("contamination").distinct().collect()]
    offsets = scored.offsets(values)
    table = spark.createDataFrame([(float(c), o) for c, o in offsets.items()], "contamination double, offset double")
    return settings.join(F.broadcast(table), "contamination")


def contamination_sweep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest-flagged rows under each stored contamination, from one fit and one scoring."""
    scored = scored_of(spark, tables_dir)
    settings = _settings(spark, tables_dir).select("setting_id", "contamination").collect()
    offsets = scored.offsets([s.contamination for s in settings])
    # One pass counts under every setting of the small table.
    flags = [F.count_if(F.col("raw_score") - offset < 0).alias(f"flagged_{i}") for i, offset in enumerate(offsets.values())]
    flagged = dict(zip(offsets, scored.rows.agg(F.count("*"), *flags).first()[1:]))
    rows = [(s.setting_id, s.contamination, flagged[s.contamination]) for s in settings]
    return spark.createDataFrame(rows, "setting_id long, contamination double, flagged long")


def review_by_setting_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored setting's review list, cut to its top_n, from one forest fit.

    A per-setting row limit lets Spark keep only the best rows of each setting
    in every partition before the shuffle.
    """
    scored = scored_of(spark, tables_dir)
    settings = _with_offsets(spark, _settings(spark, tables_dir), scored)
    longest = settings.agg(F.max("top_n")).first()[0] or 0
    rows = scored.rows.select("transactionid", "raw_score", "amount_zscore")
    crossed = rows.crossJoin(F.broadcast(settings))
    if_score = F.col("raw_score") - F.col("offset")
    level = risk_level(if_flag(if_score), zscore_flag(F.col("zscore_threshold")))
    candidates = crossed.select(
        "setting_id", "top_n", "review_levels", "transactionid", "amount_zscore",
        if_score.alias("if_score"), level.alias("risk_level"),
    ).where(F.array_contains("review_levels", F.col("risk_level")))
    w = Window.partitionBy("setting_id").orderBy(F.asc("if_score"), F.asc_nulls_last("transactionid"))
    ranked = candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(longest))
    return ranked.where(F.col("rank") <= F.col("top_n")).select(
        "setting_id", F.col("rank").cast("int").alias("rank"), "transactionid", "risk_level", "if_score", "amount_zscore"
    )
