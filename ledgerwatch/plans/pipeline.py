"""The detection pipeline: prepare, build features, detect.

Each stage is a function of DataFrames. Heavy stages are materialised (see
``ledgerwatch.session.materialize``) because many later aggregates read them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.accounts import attach_account_stats
from ledgerwatch.operators.cleaning import check_required_columns, clean
from ledgerwatch.operators.features import (
    AllNullFeatureError,
    ScalerStats,
    add_features,
    complete_features,
    fit_scaler,
    scaled_columns,
    scaler_aggregates,
    scaler_from_row,
)
from ledgerwatch.operators.forest import ForestModel, fit_forest, score
from ledgerwatch.operators.quantiles import exact_quantiles
from ledgerwatch.operators.risk import add_risk
from ledgerwatch.schema import (
    CLEANED_COLUMNS,
    DEFAULT_CONTAMINATION,
    DEFAULT_MAX_SAMPLES,
    DEFAULT_SEED,
    DEFAULT_TREES,
    DEFAULT_ZSCORE_THRESHOLD,
    DERIVED_FEATURE_COLUMNS,
    FEATURE_COLUMNS,
    RESULT_COLUMNS,
)
from ledgerwatch.session import materialize

ROW_KEY = "ingest_seq"


@dataclass
class Prepared:
    """Cleaned rows and the fill medians used."""

    cleaned: DataFrame
    medians: dict[str, float | None]


@dataclass
class Features:
    """Feature rows (cleaned columns plus the five derived features) and their scaler."""

    rows: DataFrame
    dropped: int
    n: int
    scaler: ScalerStats | None = None


@dataclass
class Scored:
    """Feature rows with their raw forest score, and the fitted models."""

    rows: DataFrame
    scaler: ScalerStats
    forest: ForestModel
    n: int
    _offsets: dict[float, float] = field(default_factory=dict)

    def offsets(self, contaminations: list[float]) -> dict[float, float]:
        """The interpolated contamination quantile of the raw scores, per value."""
        wanted = sorted({float(c) for c in contaminations} - set(self._offsets))
        if wanted:
            # Every feature row has a raw score, so the count is known.
            q = exact_quantiles(self.rows, ["raw_score"], wanted, known_counts={"raw_score": self.n})["raw_score"]
            self._offsets.update(dict(zip(wanted, q)))
        return {float(c): self._offsets[float(c)] for c in contaminations}

    def results(
        self, contamination: float = DEFAULT_CONTAMINATION, threshold: float = DEFAULT_ZSCORE_THRESHOLD
    ) -> DataFrame:
        """Result rows under one contamination and z-score threshold."""
        offset = self.offsets([contamination])[float(contamination)]
        return add_risk(self.rows, offset, threshold).select(*RESULT_COLUMNS)


def prepare_transactions(raw: DataFrame) -> Prepared:
    """Raw feed to cleaned rows with calendar columns and account statistics."""
    check_required_columns(raw)
    cleaned, medians = clean(raw)
    enriched = attach_account_stats(cleaned).select(*CLEANED_COLUMNS)
    return Prepared(materialize(enriched, "cleaned"), medians)


def build_features(prepared: Prepared) -> Features:
    """Cleaned rows plus the five derived features, keeping rows with all 14.

    A feature that is null in every row is an error naming it.
    """
    with_features = materialize(
        add_features(prepared.cleaned).select(*CLEANED_COLUMNS, *DERIVED_FEATURE_COLUMNS), "features"
    )
    # One pass: row counts, per-feature presence, and the scaler over complete rows.
    counts = with_features.agg(
        F.count(F.lit(1)).alias("__all"),
        *[F.count(F.col(c)).alias(f"n_{c}") for c in FEATURE_COLUMNS],
        *scaler_aggregates(FEATURE_COLUMNS, complete_features()),
    ).first()
    missing = [c for c in FEATURE_COLUMNS if counts[f"n_{c}"] == 0] if counts["__all"] else []
    if missing:
        raise AllNullFeatureError(missing)
    rows = with_features.where(complete_features())
    complete = counts["__rows"]
    return Features(rows, counts["__all"] - complete, complete, scaler_from_row(counts))


def score_features(
    features: Features,
    trees: int = DEFAULT_TREES,
    seed: int = DEFAULT_SEED,
    max_samples: int = DEFAULT_MAX_SAMPLES,
) -> Scored:
    """Standardise, fit the forest once, and score every row once."""
    scaler = features.scaler or fit_scaler(features.rows)
    inputs = scaled_columns(scaler)
    model = fit_forest(features.rows, inputs, ROW_KEY, features.n, trees, seed, max_samples)
    scored = materialize(score(features.rows, model, inputs), "scored")
    return Scored(scored, scaler, model, features.n)


def detect(raw: DataFrame, **forest_args) -> Scored:
    """Prepare, build features and score a raw feed."""
    return score_features(build_features(prepare_transactions(raw)), **forest_args)


def detect_anomalies(
    raw: DataFrame,
    contamination: float = DEFAULT_CONTAMINATION,
    threshold: float = DEFAULT_ZSCORE_THRESHOLD,
) -> DataFrame:
    """The scored result table of a raw feed under the given settings."""
    return detect(raw).results(contamination, threshold)


