"""Readers for stored tables: the transaction feed and the settings table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table ``name`` under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw transaction feed: one row per delivered line, all text."""
    return read_table(spark, tables_dir, "txn_feed")


def read_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded statement files, one row per file with its settings."""
    return read_table(spark, tables_dir, "uploads")


def read_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored scoring settings to compare."""
    return read_table(spark, tables_dir, "run_settings")
