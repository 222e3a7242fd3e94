"""Named jobs over the feature stage: derived features, the feature matrix and the scaler."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators.features import (
    add_location_freq,
    amount_to_mean_ratio,
    fit_scaler,
    is_debit,
    location_share,
    scaled_columns,
)
from ledgerwatch.operators.reports import describe_columns
from ledgerwatch.operators.risk import zscore_flag
from ledgerwatch.operators.velocity import add_velocity
from ledgerwatch.plans.cleaning_jobs import CLEANED_CTE, describe_sql
from ledgerwatch.plans.pipeline import Features, build_features
from ledgerwatch.schema import DEFAULT_ZSCORE_THRESHOLD, FEATURE_COLUMNS
from ledgerwatch.plans import stage_cache
from ledgerwatch.plans.cleaning_jobs import prepared_of
from ledgerwatch.sources.feed import read_settings, table_path

# ---------------------------------------------------------------------------
# DuckDB statements: features over the cleaned CTE chain. The velocity window is a
# self-join that states the rule directly: same account, dated in
# (t - 7 days, t], ties only up to this row in file order.

FEATURES_CTE = CLEANED_CTE + """,
velocity AS (
  SELECT a.ingest_seq, count(*) AS rolling_tx_count_7d, sum(b.transactionamount) AS rolling_spend_7d
  FROM cleaned a JOIN cleaned b
    ON a.accountid = b.accountid
   AND b.transactiondate > a.transactiondate - INTERVAL 7 DAY
   AND (b.transactiondate < a.transactiondate
        OR (b.transactiondate = a.transactiondate AND b.ingest_seq <= a.ingest_seq))
  GROUP BY a.ingest_seq
),
located AS (SELECT count(*) AS with_location FROM cleaned WHERE location IS NOT NULL),
shares AS (
  SELECT location, count(*) AS n, count(*) / (SELECT with_location FROM located) AS share
  FROM cleaned WHERE location IS NOT NULL GROUP BY location
),
features AS (
  SELECT c.*,
         CASE WHEN c.acct_mean > 0 THEN c.transactionamount / c.acct_mean ELSE 1.0 END AS amount_to_mean_ratio,
         v.rolling_tx_count_7d,
         v.rolling_spend_7d,
         CASE WHEN c.transactiontype = 'Debit' THEN 1 ELSE 0 END AS is_debit,
         coalesce(s.share, 0.0) AS location_freq
  FROM cleaned c JOIN velocity v USING (ingest_seq) LEFT JOIN shares s USING (location)
),
scaler AS (
  SELECT """ + ",\n         ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}, min({c}) = max({c}) AS k_{c}" for c in FEATURE_COLUMNS
) + """
  FROM features
)
"""

BUILD_FEATURES_COLUMNS = [
    "transactionid",
    "accountid",
    "transactiondate",
    *FEATURE_COLUMNS,
]

BUILD_FEATURES_SQL = FEATURES_CTE + "SELECT " + ", ".join(BUILD_FEATURES_COLUMNS) + " FROM features"
FEATURE_MATRIX_SQL = FEATURES_CTE + "SELECT transactionid, " + ", ".join(FEATURE_COLUMNS) + " FROM features"
AMOUNT_TO_MEAN_RATIO_SQL = FEATURES_CTE + "SELECT transactionid, amount_to_mean_ratio FROM features"
IS_DEBIT_SQL = FEATURES_CTE + "SELECT transactionid, transactiontype, is_debit FROM features"
LOCATION_FREQ_SQL = FEATURES_CTE + "SELECT transactionid, location, location_freq FROM features"
LOCATION_SHARE_SQL = FEATURES_CTE + "SELECT location, n, share FROM shares"
ROLLING_TX_COUNT_7D_SQL = FEATURES_CTE + "SELECT transactionid, rolling_tx_count_7d FROM features"
ROLLING_SPEND_7D_SQL = FEATURES_CTE + "SELECT transactionid, rolling_spend_7d FROM features"
FEATURE_DESCRIBE_SQL = FEATURES_CTE + describe_sql(FEATURE_COLUMNS, "features")

SCALER_FIT_SQL = FEATURES_CTE + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {i + 1} AS position, m_{c} AS mean, "
    f"CASE WHEN k_{c} THEN 0.0 ELSE s_{c} END AS std, k_{c} AS constant FROM scaler"
    for i, c in enumerate(FEATURE_COLUMNS)
)

STANDARD_SCALE_SQL = FEATURES_CTE + "SELECT transactionid, " + ", ".join(
    f"CASE WHEN k_{c} OR s_{c} = 0 THEN 0.0 ELSE (CAST({c} AS DOUBLE) - m_{c}) / s_{c} END AS {c}"
    for c in FEATURE_COLUMNS
) + " FROM features CROSS JOIN scaler"

ZSCORE_FLAG_SQL = FEATURES_CTE + """
SELECT transactionid, amount_zscore, CASE WHEN abs(amount_zscore) > 3.0 THEN 1 ELSE 0 END AS zscore_flag
FROM features
"""

ZSCORE_THRESHOLD_SWEEP_SQL = FEATURES_CTE + """
SELECT s.setting_id, coalesce(s.zscore_threshold, 3.0) AS zscore_threshold,
       count(f.transactionid) FILTER (WHERE abs(f.amount_zscore) > coalesce(s.zscore_threshold, 3.0)) AS flagged
FROM run_settings s CROSS JOIN features f
GROUP BY s.setting_id, s.zscore_threshold
"""


# ---------------------------------------------------------------------------
# Jobs


def features_of(spark: SparkSession, tables_dir: str) -> Features:
    """Feature rows of the stored feed (built once per session)."""
    return stage_cache.cached(
        spark, "features", [table_path(tables_dir, "txn_feed")], (), lambda: build_features(prepared_of(spark, tables_dir))
    )


def amount_to_mean_ratio_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount over the account's mean amount (1 when that mean is not above 0)."""
    cleaned = prepared_of(spark, tables_dir).cleaned
    return cleaned.select("transactionid", amount_to_mean_ratio().alias("amount_to_mean_ratio"))


def is_debit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debit flag per cleaned transaction."""
    cleaned = prepared_of(spark, tables_dir).cleaned
    return cleaned.select("transactionid", "transactiontype", is_debit().alias("is_debit"))


def location_freq_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction's location share among rows that have a location."""
    cleaned = prepared_of(spark, tables_dir).cleaned
    return add_location_freq(cleaned.select("transactionid", "location")).select(
        "transactionid", "location", "location_freq"
    )


def location_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share per exact location text."""
    return location_share(prepared_of(spark, tables_dir).cleaned)


def rolling_tx_count_7d_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day transaction count per cleaned transaction."""
    return _velocity(spark, tables_dir).select("transactionid", "rolling_tx_count_7d")


def rolling_spend_7d_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day summed amount per cleaned transaction."""
    return _velocity(spark, tables_dir).select("transactionid", "rolling_spend_7d")


def _velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = prepared_of(spark, tables_dir).cleaned
    return add_velocity(
        cleaned.select("transactionid", "accountid", "transactiondate", "transactionamount", "ingest_seq")
    )


def account_velocity_peaks(rows: DataFrame) -> DataFrame:
    """Per account its largest seven-day count and spend, each with the date it was reached.

    Of several rows at the peak the earliest date counts; spends equal to the cent are equal.
    """
    earliest = -F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', transactiondate)")
    return rows.groupBy("accountid").agg(
        F.max("rolling_tx_count_7d").alias("peak_count"),
        F.max_by("transactiondate", F.struct("rolling_tx_count_7d", earliest)).alias("peak_count_at"),
        F.max("rolling_spend_7d").alias("peak_spend"),
        F.max_by("transactiondate", F.struct(F.round("rolling_spend_7d", 2), earliest)).alias("peak_spend_at"),
    )


def account_velocity_peaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each account was busiest and spent most, to explain velocity-driven scores."""
    return account_velocity_peaks(_velocity(spark, tables_dir))


def build_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fourteen unscaled features per cleaned transaction with all present."""
    return features_of(spark, tables_dir).rows.select(*BUILD_FEATURES_COLUMNS)


def feature_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature matrix keyed by transaction id."""
    return features_of(spark, tables_dir).rows.select("transactionid", *FEATURE_COLUMNS)


def scaler_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population deviation of each feature; constant features have deviation 0."""
    features = features_of(spark, tables_dir)
    stats = features.scaler or fit_scaler(features.rows)
    return spark.createDataFrame(
        stats.to_rows(), "feature string, position int, mean double, std double, constant boolean"
    )


def standard_scale_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standardised feature matrix."""
    features = features_of(spark, tables_dir)
    rows = features.rows
    cols = scaled_columns(features.scaler or fit_scaler(rows))
    return rows.select("transactionid", *[cols[c].alias(c) for c in FEATURE_COLUMNS])


def feature_describe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of the fourteen features."""
    return describe_columns(features_of(spark, tables_dir).rows, FEATURE_COLUMNS)


def zscore_flag_job(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_ZSCORE_THRESHOLD) -> DataFrame:
    """The z-score flag per feature row."""
    rows = features_of(spark, tables_dir).rows
    return rows.select("transactionid", "amount_zscore", zscore_flag(threshold).alias("zscore_flag"))


def zscore_threshold_sweep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows flagged by the z-score rule under each stored threshold."""
    rows = features_of(spark, tables_dir).rows.select("amount_zscore")
    settings = read_settings(spark, tables_dir).select(
        "setting_id", F.coalesce("zscore_threshold", F.lit(DEFAULT_ZSCORE_THRESHOLD)).alias("zscore_threshold")
    )
    thresholds = {r.zscore_threshold for r in settings.select("zscore_threshold").collect()}
    # One pass counts under every setting of the small table.
    flags = [F.count_if(F.abs("amount_zscore") > t).alias(f"flagged_{i}") for i, t in enumerate(thresholds)]
    flagged = dict(zip(thresholds, rows.agg(F.count("*"), *flags).first()[1:]))
    counts = [(r.setting_id, r.zscore_threshold, flagged[r.zscore_threshold]) for r in settings.collect()]
    return spark.createDataFrame(counts, "setting_id long, zscore_threshold double, flagged long")
