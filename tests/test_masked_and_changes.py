"""Outliers that larger ones hide, and changes of the review list between two runs."""

from __future__ import annotations

import statistics

import pytest

from ledgerwatch.operators.accounts import attach_account_stats
from ledgerwatch.operators.masked_outliers import masked_outliers
from ledgerwatch.plans import cleaning_jobs as cj


def rounds_by_hand(rows, threshold):
    """{ingest_seq: (round, mean, deviation)}, one account after the other."""
    found = {}
    for account in {a for _, a, _ in rows}:
        left, number = [(k, x) for k, a, x in rows if a == account], 1
        while len(left) > 1 and (std := statistics.stdev(x for _, x in left)) > 0:
            mean = statistics.fmean(x for _, x in left)
            out = {k for k, x in left if abs(x - mean) / std > threshold}
            if not out:
                break
            found |= {k: (number, mean, std) for k in out}
            left, number = [(k, x) for k, x in left if k not in out], number + 1
    return found


def test_masked_outliers_equal_rounds_by_hand(spark):
    amounts = {"a": [10.0 + i % 7 for i in range(60)] + [10.0**k for k in range(2, 9)] * 2, "b": [5.0] * 40 + [6.0], "c": [1.0], "d": [3.0] * 5, "e": [float(i) for i in range(30)]}
    rows = [(100 * n + i, a, x) for n, (a, xs) in enumerate(amounts.items()) for i, x in enumerate(xs)]
    lines = spark.createDataFrame(rows, "ingest_seq long, accountid string, transactionamount double")
    cleaned = attach_account_stats(lines.selectExpr("*", "string(ingest_seq) transactionid", "timestamp_ntz'2024-01-01' transactiondate"))
    for threshold in (3.0, 2.0):
        expected = rounds_by_hand(rows, threshold)
        found = {r.ingest_seq: (r["round"], r.acct_mean, r.acct_std) for r in masked_outliers(cleaned, threshold).collect()}
        assert max(r for r, _, _ in expected.values()) > 3
        assert found.keys() == expected.keys()
        assert all(found[k] == pytest.approx(expected[k]) for k in expected)
    assert masked_outliers(cleaned.limit(0)).count() == 0


def test_first_round_is_the_alert_list(spark, sf0001):
    first = cj.masked_outliers_job(spark, sf0001).where("round = 1")
    alerts = cj.zscore_alerts_job(spark, sf0001)
    assert sorted(map(repr, first.select(*alerts.columns).collect())) == sorted(map(repr, alerts.collect()))
