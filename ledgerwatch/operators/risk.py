"""Detector flags and the combined risk level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.schema import DEFAULT_ZSCORE_THRESHOLD


def zscore_flag(threshold: float | Column = DEFAULT_ZSCORE_THRESHOLD) -> Column:
    """1 when |amount_zscore| is strictly above the threshold."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return (F.abs(F.col("amount_zscore")) > t).cast("int")


def if_flag(if_score: Column) -> Column:
    """1 when the forest score is below 0."""
    return (if_score < F.lit(0.0)).cast("int")


def risk_level(if_f: Column, z_f: Column) -> Column:
    """High when both flags are set, Medium when one is, else Normal."""
    return (
        F.when((if_f == 1) & (z_f == 1), F.lit("High"))
        .when((if_f == 1) | (z_f == 1), F.lit("Medium"))
        .otherwise(F.lit("Normal"))
    )


def add_risk(df: DataFrame, offset: float | Column, threshold: float | Column) -> DataFrame:
    """Attach if_score, the three flags and risk_level from a raw forest score."""
    off = offset if isinstance(offset, Column) else F.lit(float(offset))
    return (
        df.withColumn("if_score", F.col("raw_score") - off)
        .withColumn("if_flag", if_flag(F.col("if_score")))
        .withColumn("zscore_flag", zscore_flag(threshold))
        .withColumn("combined_flag", F.greatest(F.col("if_flag"), F.col("zscore_flag")))
        .withColumn("risk_level", risk_level(F.col("if_flag"), F.col("zscore_flag")))
    )
