"""Model features: amount ratio, debit flag, location frequency, feature matrix, scaler."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.calendar import calendar_columns
from ledgerwatch.operators.joins import skew_safe_lookup
from ledgerwatch.operators.velocity import add_velocity
from ledgerwatch.schema import FEATURE_COLUMNS


class AllNullFeatureError(ValueError):
    """A model feature is null in every row, so no row could be scored."""

    def __init__(self, columns: list[str]):
        self.columns = columns
        super().__init__("feature columns with no values: " + ", ".join(columns))


def amount_to_mean_ratio():
    """amount / account mean when the mean is above 0, else 1."""
    return F.when(F.col("acct_mean") > 0, F.col("transactionamount") / F.col("acct_mean")).otherwise(F.lit(1.0))


def is_debit():
    """1 only when the normalised type is exactly ``Debit``; null gives 0."""
    return F.col("transactiontype").eqNullSafe(F.lit("Debit")).cast("int")


def _location_share(cleaned: DataFrame, scope: list[str] = ()) -> tuple[DataFrame, int | None]:
    counts = cleaned.where(F.col("location").isNotNull()).groupBy(*scope, "location").agg(
        F.count(F.lit(1)).alias("n")
    )
    if scope:
        totals = counts.groupBy(*scope).agg(F.sum("n").alias("__total"))
        shares = counts.join(totals, list(scope)).select(
            *scope, "location", "n", (F.col("n") / F.col("__total")).alias("share")
        )
        return shares, None
    total = counts.agg(F.sum("n")).first()[0] or 0
    share = F.col("n") / F.lit(total) if total else F.lit(None).cast("double")
    return counts.withColumn("share", share), total


def location_share(cleaned: DataFrame, scope: list[str] = ()) -> DataFrame:
    """Rows per exact location text and their share among rows with a location."""
    return _location_share(cleaned, scope)[0]


def add_location_freq(cleaned: DataFrame, scope: list[str] = ()) -> DataFrame:
    """Attach ``location_freq``: the location's share, 0 for a null location."""
    shares, total = _location_share(cleaned, scope)
    shares = shares.select(*scope, "location", "n", F.col("share").alias("location_freq"))
    joined = skew_safe_lookup(cleaned, shares, [*scope, "location"], "n", total=total).drop("n")
    return joined.withColumn("location_freq", F.coalesce(F.col("location_freq"), F.lit(0.0)))


def add_features(cleaned: DataFrame, scope: list[str] = ()) -> DataFrame:
    """Add the five derived features to the cleaned rows (all rows kept)."""
    # The location lookup reads the stored cleaned rows; the velocity shuffle
    # then carries the rows once, without what each row tells by itself.
    own = {"amount_to_mean_ratio": amount_to_mean_ratio(), "is_debit": is_debit()}
    calendar = calendar_columns(F.col("transactiondate"))
    rows = add_velocity(add_location_freq(cleaned.drop(*calendar), scope), scope).withColumns(calendar | own)
    return rows.select(*cleaned.columns, *own, "location_freq", "rolling_tx_count_7d", "rolling_spend_7d")



def complete_features():
    cond = F.lit(True)
    for c in FEATURE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond



@dataclass
class ScalerStats:
    """Fitted standardisation statistics, in feature order."""

    features: list[str]
    mean: list[float]
    std: list[float]
    constant: list[bool]
    rows: int

    def to_rows(self) -> list[tuple]:
        return [
            (f, i + 1, m, 0.0 if c else s, c)
            for i, (f, m, s, c) in enumerate(zip(self.features, self.mean, self.std, self.constant))
        ]


def scaler_aggregates(columns: list[str] = FEATURE_COLUMNS, where=None) -> list:
    """Aggregates of the scaler fit, optionally over the rows matching ``where`` only."""
    aggs = [(F.count_if(where) if where is not None else F.count(F.lit(1))).alias("__rows")]
    for c in columns:
        x = F.col(c).cast("double")
        if where is not None:
            x = F.when(where, x)
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}"), F.min(x).alias(f"lo_{c}"), F.max(x).alias(f"hi_{c}")]
    return aggs


def scaler_from_row(row, columns: list[str] = FEATURE_COLUMNS) -> ScalerStats:
    """Scaler statistics from the row of ``scaler_aggregates``."""
    constant = [row[f"lo_{c}"] == row[f"hi_{c}"] for c in columns]
    return ScalerStats(
        features=list(columns),
        mean=[row[f"m_{c}"] for c in columns],
        std=[0.0 if k else row[f"s_{c}"] for c, k in zip(columns, constant)],
        constant=constant,
        rows=row["__rows"],
    )


def fit_scaler(features: DataFrame, columns: list[str] = FEATURE_COLUMNS) -> ScalerStats:
    """Mean and population deviation per feature; constant when min equals max."""
    return scaler_from_row(features.agg(*scaler_aggregates(columns)).first(), columns)


def scaled_columns(stats: ScalerStats) -> dict[str, object]:
    """Column expressions ``(x - mean) / std``; a constant feature is 0."""
    out = {}
    for c, m, s, k in zip(stats.features, stats.mean, stats.std, stats.constant):
        x = F.col(c).cast("double")
        out[c] = F.lit(0.0) if (k or not s) else (x - F.lit(m)) / F.lit(s)
    return out


def fit_scaler_scoped(features: DataFrame, scope: list[str], columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Per-scope scaler statistics: ``m_{c}``, ``s_{c}`` and ``k_{c}`` (constant) columns."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}"), (F.min(x) == F.max(x)).alias(f"k_{c}")]
    return features.groupBy(*scope).agg(*aggs)


def scale_scoped(features: DataFrame, stats: DataFrame, scope: list[str], columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Standardise each scope's features with that scope's statistics, as ``z_{c}`` columns."""
    joined = features.join(stats, list(scope))
    scaled = {
        f"z_{c}": F.when(F.col(f"k_{c}") | (F.col(f"s_{c}") == 0), F.lit(0.0)).otherwise(
            (F.col(c).cast("double") - F.col(f"m_{c}")) / F.col(f"s_{c}")
        )
        for c in columns
    }
    drop = ["__rows"] + [f"{p}_{c}" for c in columns for p in ("m", "s", "k")]
    return joined.withColumns(scaled).drop(*drop)
