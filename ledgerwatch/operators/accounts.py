"""Per-account amount statistics and the amount z-score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.joins import skew_safe_lookup


def account_stats(cleaned: DataFrame, scope: list[str] = ()) -> DataFrame:
    """One row per account: row count, mean amount, sample deviation (0 for one row).

    Accounts are compared as exact text. The aggregation is partial on the map
    side, so a very busy account costs no more than any other.
    """
    return cleaned.groupBy(*scope, "accountid").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("transactionamount").alias("acct_mean"),
        F.coalesce(F.stddev_samp("transactionamount"), F.lit(0.0)).alias("acct_std"),
    )


def zscore(amount, mean, std):
    """(amount - mean) / std when std > 0, else 0."""
    return F.when(std > 0, (amount - mean) / std).otherwise(F.lit(0.0))


def attach_account_stats(cleaned: DataFrame, scope: list[str] = ()) -> DataFrame:
    """Attach the account's mean, deviation and the row's amount z-score."""
    stats = account_stats(cleaned, scope)
    joined = skew_safe_lookup(cleaned, stats, [*scope, "accountid"], "n").drop("n")
    return joined.withColumn(
        "amount_zscore", zscore(F.col("transactionamount"), F.col("acct_mean"), F.col("acct_std"))
    )
