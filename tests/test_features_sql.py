"""Feature jobs against their DuckDB statements of what they return."""

from __future__ import annotations

import pytest

from ledgerwatch.plans import feature_jobs as fj
from tests.helpers import assert_frames_match, duckdb_frame

CASES = [
    ("amount_to_mean_ratio", fj.amount_to_mean_ratio_job, fj.AMOUNT_TO_MEAN_RATIO_SQL, None),
    ("is_debit", fj.is_debit_job, fj.IS_DEBIT_SQL, None),
    ("location_freq", fj.location_freq_job, fj.LOCATION_FREQ_SQL, None),
    ("location_share", fj.location_share_job, fj.LOCATION_SHARE_SQL, None),
    ("rolling_tx_count_7d", fj.rolling_tx_count_7d_job, fj.ROLLING_TX_COUNT_7D_SQL, None),
    ("rolling_spend_7d", fj.rolling_spend_7d_job, fj.ROLLING_SPEND_7D_SQL, None),
    ("build_features", fj.build_features_job, fj.BUILD_FEATURES_SQL, ["transactionid", "transactiondate"]),
    ("scaler_fit", fj.scaler_fit_job, fj.SCALER_FIT_SQL, None),
    ("standard_scale", fj.standard_scale_job, fj.STANDARD_SCALE_SQL, ["transactionid", "transactionamount"]),
    ("feature_describe", fj.feature_describe_job, fj.FEATURE_DESCRIBE_SQL, ["column_name"]),
    ("zscore_flag", fj.zscore_flag_job, fj.ZSCORE_FLAG_SQL, None),
    ("zscore_threshold_sweep", fj.zscore_threshold_sweep_job, fj.ZSCORE_THRESHOLD_SWEEP_SQL, None),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, name, job, sql, keys):
    tables_dir = request.getfixturevalue(which)
    actual = job(spark, tables_dir).toPandas()
    expected = duckdb_frame(sql, tables_dir)
    assert_frames_match(actual, expected, keys, rtol=1e-8, atol=1e-6)
