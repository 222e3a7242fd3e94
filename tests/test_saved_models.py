"""Saved detectors and results: what they keep, what new lines change, and what they explain."""

from __future__ import annotations

import csv
import datetime
import glob
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from ledgerwatch.plans import report_jobs as rj
from ledgerwatch.plans.detection_jobs import results_of, scored_of
from ledgerwatch.plans.upload_jobs import score_uploads, upload_review_list, write_review_lists
from ledgerwatch.schema import FEED_COLUMNS
from ledgerwatch.sources.feed import  read_uploads
from ledgerwatch.sources.saved_tables import load_tables, save_tables

CUTOFF = datetime.datetime(2024, 12, 1)


def line(spark, *changes):
    """Feed lines made up for the test: plain debits that differ in the given fields."""
    usual = {c: "1" for c in FEED_COLUMNS} | {"transactiondate": "2024-12-05 10:00:00", "transactiontype": "debit", "transactionamount": "20"}
    rows = []
    for i, change in enumerate(changes):
        row = usual | {"transactionid": f"new{i}", "ingest_seq": 10**9 + i, "arrived_at": CUTOFF} | change
        rows.append(tuple(row[c] for c in FEED_COLUMNS))
    kinds = {"ingest_seq": "long", "arrived_at": "timestamp_ntz"}
    return spark.createDataFrame(rows, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in FEED_COLUMNS))


def test_a_saved_name_is_replaced_as_a_whole(spark):
    save_tables(spark, "test/set", {"a": spark.range(3), "b": spark.range(2)})
    save_tables(spark, "test/set", {"a": spark.range(7)})
    assert load_tables(spark, "test/set", ["a"])["a"].count() == 7


def test_reports_come_from_the_saved_results(spark, sf0001):
    results = results_of(spark, sf0001)
    save_tables(spark, "test/results", {"results": results})
    found = {r.report: (r["rows"], r.transactions) for r in rj.report_saved(spark, "test/results").collect()}
    n, flagged = results.count(), results.where("combined_flag = 1").count()
    assert found["daily_spend"] == (results.select(F.to_date("transactiondate")).distinct().count(), n)
    assert found["risk_breakdown"][1] == n and found["feature_correlation"] == (45, None)
    assert found["anomaly_points"] == (flagged, flagged) and found["anomaly_heatmap"][1] == flagged
    assert found["amount_histogram"][0] == 98 and found["risk_by_location"][1] == results.where("location is not null").count()
    assert len(found) == 9 and load_tables(spark, "test/results/reports", ["daily_spend"])["daily_spend"].count() == found["daily_spend"][0]


def test_review_lists_are_complete_ranked_and_written_in_order(spark, sf0001, scratch_dir):
    uploads = read_uploads(spark, sf0001)
    lists = upload_review_list(uploads).cache()
    rows = lists.orderBy("upload_id", "rank").collect()
    flagged = score_uploads(uploads).where("combined_flag = 1").select("upload_id", "transactionid")
    assert sorted((r.upload_id, r.transactionid or "") for r in rows) == sorted((r[0], r[1] or "") for r in flagged.collect())
    own = {}
    for r in rows:
        own.setdefault(r.upload_id, []).append(r)
    path = os.path.join(scratch_dir, "lists")
    write_review_lists(lists, path)
    for upload, ranked in own.items():
        assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
        assert [r.if_score for r in ranked] == sorted(r.if_score for r in ranked)
        (file,) = glob.glob(f"{path}/upload_id={upload}/*.csv")
        with open(file, newline="") as f:
            assert [r["transactionid"] for r in csv.DictReader(f)] == [r.transactionid or "" for r in ranked]
    one = next(iter(own))
    alone = upload_review_list(uploads.where(F.col("upload_id") == one)).orderBy("rank").collect()
    assert [(r.transactionid, r.risk_level) for r in alone] == [(r.transactionid, r.risk_level) for r in own[one]]
