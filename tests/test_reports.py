"""Report tables over a few result rows, against values worked out by hand or by pandas."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import reports as R
from ledgerwatch.plans import report_jobs
from ledgerwatch.plans.report_jobs import dashboard_bundle, report_bundle

# Made-up results: (id, account, amount, date, type, location, logins, z, score, forest flag, rule flag).
ROWS = [
    ("T1", "A", 10.0, "2024-01-01 03:10:00", "Debit", "Oslo", 1.0, -0.5, 0.30, 0, 0),
    ("T2", "A", 900.0, "2024-01-01 23:00:00", "Debit", "Oslo", 4.0, 3.5, -0.40, 1, 1),
    ("T3", "B", 20.0, "2024-01-02 12:00:00", "Credit", "Bergen", 1.0, 0.1, -0.10, 1, 0),
    (None, "B", 25.0, "2024-01-06 12:30:00", None, None, 1.0, -3.2, 0.05, 0, 1),
    ("T5", "B", 30.0, "2024-01-07 00:00:00", "Debit", "Bergen", 2.0, 0.3, 0.20, 0, 0),
    ("T4", "C", -5.0, "2024-01-07 05:59:00", "Debit", "Oslo", 1.0, 0.0, -0.10, 1, 0),
]


@pytest.fixture(scope="module")
def results(spark):
    out = []
    for tid, account, amount, date, kind, place, logins, z, score, forest, rule in ROWS:
        at = datetime.datetime.fromisoformat(date)
        level = ["Normal", "Medium", "High"][forest + rule]
        out.append((tid, account, amount, at, kind, place, logins, z, score, forest, rule, max(forest, rule), level, at.hour, at.weekday()))
    return spark.createDataFrame(
        out,
        "transactionid string, accountid string, transactionamount double, transactiondate timestamp_ntz, transactiontype string, location string, "
        "loginattempts double, amount_zscore double, if_score double, if_flag int, zscore_flag int, combined_flag int, risk_level string, hour int, day_of_week int",
    ).repartition(3)


def test_flags_and_levels(results):
    assert tuple(R.detector_summary(results).first()) == (6, 3, 50.0, 2)
    assert {tuple(r) for r in R.risk_by_location(results).select("location", "high", "medium", "normal", "n").collect()} == {("Oslo", 1, 1, 1, 3), ("Bergen", 0, 1, 1, 2)}
    assert [r.location for r in R.top_risk_locations(results, 1).collect()] == ["Oslo"]
    by_account = {r.accountid: (r.n, r.high, r.medium, r.total_amount, r.max_abs_z) for r in R.account_risk_summary(results).collect()}
    assert by_account == {"A": (2, 1, 0, 910.0, 3.5), "B": (3, 0, 2, 75.0, 3.2), "C": (1, 0, 1, -5.0, 0.0)}


def test_review_lists_and_points(results):
    # Of equal scores, the smaller id comes first.
    assert [r.transactionid for r in R.top_anomalies(results, 2).collect()] == ["T2", "T3"]
    assert [r.transactionid for r in R.flagged_transactions(results).collect()] == ["T2", "T3", "T4", None]
    assert [r.transactionid for r in R.flagged_transactions(results, ["High"]).collect()] == ["T2"]
    points = {(r.transactionamount, r.risk_level) for r in R.anomaly_points(results).collect()}
    assert points == {(900.0, "High"), (20.0, "Medium"), (25.0, "Medium"), (-5.0, "Medium")}


def test_heatmap_counts_flagged_rows(results):
    found = {r.hour_bin: [r[d] for d in R.WEEKDAY_COLUMNS] for r in R.anomaly_heatmap(results).collect()}
    assert found == {"21:00": [1, 0, 0, 0, 0, 0, 0], "12:00": [0, 1, 0, 0, 0, 1, 0], "03:00": [0, 0, 0, 0, 0, 0, 1]}


def test_density_is_the_mean_of_the_kernels(results):
    found = R.zscore_density(results, 7).toPandas()
    for flag, own in found.groupby("combined_flag"):
        z = np.array([r[7] for r in ROWS if max(r[9], r[10]) == flag])
        h = z.std(ddof=1) * len(z) ** -0.2
        own = own.sort_values("point")
        assert np.allclose(own.x, np.linspace(z.min() - 3 * h, z.max() + 3 * h, 7))
        assert np.allclose(own.density, [np.exp(-0.5 * ((x - z) / h) ** 2).mean() / (h * math.sqrt(2 * math.pi)) for x in own.x])
    assert set(found.combined_flag) == {0, 1} and R.zscore_density(results.limit(0)).count() == 0


def test_correlation_uses_the_rows_that_have_both_values(spark):
    rng = np.random.default_rng(1)
    frame = pd.DataFrame({"a": rng.normal(1e6, 1, 500), "b": rng.normal(size=500), "c": 7.1})
    frame["d"] = frame.a - 1e6 + frame.b
    frame.loc[::3, "b"] = np.nan
    frame["e"] = np.where(frame.b.isna(), frame.a, 0.3)
    rows = [tuple(None if np.isnan(v) else float(v) for v in r) for r in frame.itertuples(index=False)]
    found = R.feature_correlation(spark.createDataFrame(rows, "a double, b double, c double, d double, e double"), list("abcde")).collect()
    expected = frame.drop(columns="c").corr()
    for r in found:
        # A column that is constant over a pair's rows has no correlation there.
        if "c" in (r.col_a, r.col_b) or {r.col_a, r.col_b} == {"b", "e"}:
            assert r["corr"] is None
        else:
            assert math.isclose(r["corr"], expected.loc[r.col_a, r.col_b], abs_tol=1e-9)
    assert len(found) == 10


def test_bundles_count_the_rows_of_each_report(spark, results):
    whole = {r.report: r["rows"] for r in report_bundle(results).counts(spark).collect()}
    assert whole["daily_spend"] == 4 and whole["anomaly_points"] == 4 and whole["risk_by_location"] == 2 and whole["risk_breakdown"] == 3
    assert whole["amount_histogram"] == 98 and whole["anomaly_heatmap"] == 3 and len(whole) == 9
    page = {r.report: r["rows"] for r in dashboard_bundle(results).counts(spark).collect()}
    assert page == {"daily_spend": 4, "anomaly_points": 4, "amount_histogram": 78, "zscore_density": 400, "risk_breakdown": 3}


def test_bundles_store_only_what_their_reports_read(spark, results, monkeypatch):
    stored = []
    monkeypatch.setattr(report_jobs, "materialize", lambda df, name: stored.append(df.columns) or df)
    wide = results.withColumns({"deviceid": F.lit("d"), "ip_address": F.lit("192.0.2.1")})
    for bundle in (report_bundle, dashboard_bundle):
        bundle(wide)
    assert len(stored) == 2 and not {"deviceid", "ip_address"} & {*stored[0], *stored[1]}
