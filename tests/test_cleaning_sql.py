"""Cleaning jobs against their DuckDB statements of what they return at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from ledgerwatch.plans import cleaning_jobs as cj
from tests.helpers import assert_frames_match, duckdb_frame

CASES = [
    ("parse_timestamp", cj.parse_timestamp_job, cj.PARSE_TIMESTAMP_SQL, None),
    ("coerce_numeric", cj.coerce_numeric_job, cj.COERCE_NUMERIC_SQL, None),
    ("drop_missing_core", cj.drop_missing_core_job, cj.DROP_MISSING_CORE_SQL, None),
    ("impute_median", cj.impute_median_job, cj.IMPUTE_MEDIAN_SQL, None),
    ("normalize_type", cj.normalize_type_job, cj.NORMALIZE_TYPE_SQL, None),
    ("dedup_first", cj.dedup_first_job, cj.DEDUP_FIRST_SQL, None),
    ("duplicate_transactions", cj.duplicate_transactions_job, cj.DUPLICATE_TRANSACTIONS_SQL, None),
    ("quarantine_rejects", cj.quarantine_rejects_job, cj.QUARANTINE_REJECTS_SQL, None),
    ("prepare_transactions", cj.prepare_transactions_job, cj.PREPARE_TRANSACTIONS_SQL, ["ingest_seq"]),
    ("account_stats", cj.account_stats_job, cj.ACCOUNT_STATS_SQL, ["accountid"]),
    ("zscore_alerts", cj.zscore_alerts_job, cj.ZSCORE_ALERTS_SQL, None),
    ("describe", cj.describe_job, cj.DESCRIBE_SQL, ["column_name"]),
    ("cleaning_audit", cj.cleaning_audit_job, cj.CLEANING_AUDIT_SQL, None),
    ("preview", cj.preview_job, cj.PREVIEW_SQL, None),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, name, job, sql, keys):
    tables_dir = request.getfixturevalue(which)
    actual = job(spark, tables_dir).toPandas()
    expected = duckdb_frame(sql, tables_dir)
    assert_frames_match(actual, expected, keys, rtol=1e-9, atol=1e-7)
