"""Upload parsing jobs against their DuckDB statements of what they return."""

from __future__ import annotations

import pytest

from ledgerwatch.plans import upload_jobs as uj
from tests.helpers import assert_frames_match, duckdb_frame

CASES = [
    ("csv_scan", uj.csv_scan_job, uj.CSV_SCAN_SQL),
    ("normalize_columns", uj.normalize_columns_job, uj.NORMALIZE_COLUMNS_SQL),
    ("upload_validation", uj.upload_validation_job, uj.UPLOAD_VALIDATION_SQL),
    ("upload_preview", uj.upload_preview_job, uj.UPLOAD_PREVIEW_SQL),
    ("upload_profile", uj.upload_profile_job, uj.UPLOAD_PROFILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, name, job, sql):
    tables_dir = request.getfixturevalue(which)
    actual = job(spark, tables_dir).toPandas()
    expected = duckdb_frame(sql, tables_dir)
    assert_frames_match(actual, expected)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_spend_matches_sql(spark, request, which):
    from ledgerwatch.plans import report_jobs as rj

    tables_dir = request.getfixturevalue(which)
    actual = rj.daily_spend_job(spark, tables_dir).toPandas()
    expected = duckdb_frame(rj.DAILY_SPEND_SQL, tables_dir)
    assert_frames_match(actual, expected, ["day"], rtol=1e-9, atol=1e-6)
