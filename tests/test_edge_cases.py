"""Values at the edges of what a feed or an upload can hold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerwatch.functions.parsing import parse_number, parse_timestamp
from ledgerwatch.operators.forest import fit_forest, fit_score_scoped, score
from ledgerwatch.operators.velocity import add_velocity
from ledgerwatch.plans.feature_jobs import account_velocity_peaks
from ledgerwatch.session import build_session, checkpoint_root
from ledgerwatch.sources.csv_text import file_lines


def _payments(spark, rows):
    day = dt.datetime(2024, 1, 1)
    schema = "accountid string, transactiondate timestamp_ntz, transactionamount double, ingest_seq long"
    return spark.createDataFrame([(a, day + dt.timedelta(days=d), x, i) for i, (a, d, x) in enumerate(rows)], schema)


def test_very_large_amounts_enter_and_leave_the_window(spark):
    rows = add_velocity(_payments(spark, [("a", 0, 1e29), ("a", 1, 5.0), ("a", 8, 7.25), ("b", 0, -3e40), ("b", 9, 0.01)])).orderBy("ingest_seq").collect()
    assert [r.rolling_spend_7d for r in rows] == [1e29, 1e29, 7.25, -3e40, 0.01]
    assert [r.rolling_tx_count_7d for r in rows] == [1, 2, 1, 1, 1]


def test_velocity_peaks_take_the_earliest_of_equal_ones(spark):
    rows = add_velocity(_payments(spark, [("a", 0, 5.0), ("a", 20, 5.0), ("a", 40, 1.0), ("a", 41, 1.0), ("b", 3, -2.0)]))
    found = {r.accountid: (r.peak_count, r.peak_count_at.day, r.peak_count_at.month, r.peak_spend, r.peak_spend_at.day) for r in account_velocity_peaks(rows).collect()}
    assert found == {"a": (2, 11, 2, 5.0, 1), "b": (1, 4, 1, -2.0, 4)}


def test_a_trailing_line_end_is_not_part_of_a_value(spark):
    rows = spark.createDataFrame([("2024-01-02 03:04:05\n", "5\n"), ("2024-01-02 03:04:05", "5")], "d string, n string")
    assert [tuple(r) for r in rows.select(parse_timestamp("d").isNull(), parse_number("n")).collect()] == [(True, None), (False, 5.0)]


def test_a_blank_last_line_is_kept(spark):
    texts = spark.createDataFrame([("h\na\n\n",), ("h\r\na\r\n",)], "t string")
    assert [r[0] for r in texts.select(file_lines(F.col("t"))).collect()] == [["h", "a", ""], ["h", "a"]]


def test_one_row_gets_a_score(spark):
    one = spark.createDataFrame([(1, 7, 2.5, 0.05)], "upload long, seq long, x double, c double")
    model = fit_forest(one, {"x": F.col("x")}, "seq", 1, trees=3)
    assert score(one, model, {"x": F.col("x")}).count() == 1
    row = fit_score_scoped(one, ["upload"], {"x": F.col("x")}, "seq", F.col("c"), trees=3).first()
    assert row.raw_score == row.offset


def test_the_shared_folder_is_the_one_that_the_settings_name(spark):
    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert checkpoint_root(build_session(checkpoint_dir="/another")) == checkpoint_root(spark)
