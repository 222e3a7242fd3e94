"""Detection on raw CSV files, as a user with a bank export starts it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.plans.pipeline import detect_anomalies
from ledgerwatch.schema import BUSINESS_COLUMNS
from ledgerwatch.sources.csv_files import read_csv_files

RESULT_COLUMNS = [*BUSINESS_COLUMNS, "amount_zscore", "rolling_tx_count_7d", "rolling_spend_7d", "if_score", "if_flag", "zscore_flag", "combined_flag", "risk_level"]
KEY_COLUMNS = ["transactionid", "accountid", "transactionamount", "transactiondate"]


def detect_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Clean and score all transactions in the CSV files under ``path`` with default settings."""
    return detect_anomalies(read_csv_files(spark, path)).select(*KEY_COLUMNS, *(c for c in RESULT_COLUMNS if c not in KEY_COLUMNS))
