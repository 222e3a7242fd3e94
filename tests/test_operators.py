"""Operators on small hand-built inputs, including odd rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import cleaning
from ledgerwatch.operators.accounts import attach_account_stats
from ledgerwatch.operators.cleaning import MissingColumnsError, check_required_columns, clean
from ledgerwatch.operators.features import add_location_freq, fit_scaler, scaled_columns
from ledgerwatch.operators.quantiles import exact_quantiles
from ledgerwatch.operators.reports import anomaly_heatmap, feature_correlation, histogram, kpi_summary, risk_breakdown
from ledgerwatch.operators.risk import risk_level, zscore_flag
from ledgerwatch.operators.velocity import add_velocity
from ledgerwatch.plans import pipeline
from ledgerwatch.schema import FEED_COLUMNS
from ledgerwatch.session import materialize

RAW_HEADER = [
    "transactionid", "accountid", "transactionamount", "transactiondate", "transactiontype", "location",
    "transactionduration", "loginattempts", "accountbalance", "ip_address",
]
# Rows invented for the test: two duplicates, three lines lacking a core field,
# a null id twice, an unparsable amount and date, and odd type spellings.
RAW_ROWS = [
    ("T1", "A", "10", "2024-01-01 23:30:00", " debit ", "Oslo", "10", "1", "100", "192.0.2.1"),
    ("T2", "A", "20", "2024-01-06 05:59:00", "CREDIT", "Oslo", "", "1", "200", "192.0.2.1"),
    ("T2", "A", "99", "2024-01-06 06:00:00", "Debit", "Lima", "100", "1", "900", "192.0.2.2"),
    ("T3", "B", "abc", "2024-01-02 10:00:00", "Debit", "Lima", "500", "1", "300", "192.0.2.3"),
    ("T4", "B", "40", "not-a-date", "Debit", "Lima", "500", "1", "300", "192.0.2.3"),
    ("T5", "", "50", "2024-01-03 10:00:00", "Debit", "Lima", "500", "1", "300", "192.0.2.4"),
    ("T6", "B", "60", "2024-01-07 06:00:00", "direct-debit", None, "20", "NA", "x", "192.0.2.3"),
    (None, "C", "70", "2024-01-08 22:00:00", None, "Lima", "30", "3", "400", "192.0.2.5"),
    (None, "C", "80", "2024-01-09 12:00:00", "Debit", "Lima", "40", "1", "500", "192.0.2.5"),
]


def raw_frame(spark):
    rows = [(*r, i + 1) for i, r in enumerate(RAW_ROWS)]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_HEADER) + ", ingest_seq bigint")


def test_missing_columns_are_all_named(spark):
    df = spark.createDataFrame([("x",)], "transactionid string")
    with pytest.raises(MissingColumnsError) as err:
        check_required_columns(df)
    assert "accountid" in str(err.value) and "accountbalance" in str(err.value)


def test_clean_hand_case(spark):
    cleaned, medians = clean(raw_frame(spark))
    assert medians == {"transactionduration": 30.0, "loginattempts": 1.0, "accountbalance": 400.0}
    rows = {r["ingest_seq"]: r for r in attach_account_stats(cleaned).collect()}
    assert sorted(rows) == [1, 2, 7, 8]
    assert rows[1]["transactiontype"] == "Debit" and rows[2]["transactiontype"] == "Credit"
    assert rows[7]["transactiontype"] == "Direct-Debit" and rows[8]["transactiontype"] is None
    assert rows[2]["transactionduration"] == 30.0 and rows[7]["accountbalance"] == 400.0
    assert [rows[k]["day_of_week"] for k in (1, 2, 7, 8)] == [0, 5, 6, 0]
    assert [rows[k]["is_night"] for k in (1, 2, 7, 8)] == [1, 1, 0, 1]
    assert math.isclose(rows[1]["amount_zscore"], -0.7071067811865475)
    assert rows[7]["amount_zscore"] == 0.0 and rows[8]["amount_zscore"] == 0.0
    freq = {r["ingest_seq"]: r["location_freq"] for r in add_location_freq(attach_account_stats(cleaned)).collect()}
    assert math.isclose(freq[1], 2 / 3) and freq[7] == 0.0 and math.isclose(freq[8], 1 / 3)


def test_velocity_window_edges(spark):
    rows = [
        (1, "2024-01-01 00:00:00", 10.0),
        (2, "2024-01-04 00:00:00", 20.0),
        (3, "2024-01-04 00:00:00", 30.0),
        (4, "2024-01-07 23:59:59.999999", 40.0),
        (5, "2024-01-08 00:00:00", 50.0),
        (6, "2024-01-20 00:00:00", 60.0),
    ]
    df = spark.createDataFrame(
        [(f"T{s}", "A", s, t, a) for s, t, a in rows],
        "transactionid string, accountid string, ingest_seq bigint, ts string, transactionamount double",
    ).withColumn("transactiondate", F.col("ts").cast("timestamp_ntz"))
    out = {r["ingest_seq"]: (r["rolling_tx_count_7d"], r["rolling_spend_7d"]) for r in add_velocity(df).collect()}
    assert out == {1: (1, 10.0), 2: (2, 30.0), 3: (3, 60.0), 4: (4, 100.0), 5: (4, 140.0), 6: (1, 60.0)}


def test_velocity_does_not_depend_on_bucket_width(spark):
    rows = [(f"T{i}", "A", i, f"2024-01-{1 + i % 28:02d} {i % 24:02d}:00:00", float(i)) for i in range(200)]
    df = spark.createDataFrame(
        rows, "transactionid string, accountid string, ingest_seq bigint, ts string, transactionamount double"
    ).withColumn("transactiondate", F.col("ts").cast("timestamp_ntz"))
    day = {r["ingest_seq"]: (r[-2], r[-1]) for r in add_velocity(df).collect()}
    hour = {r["ingest_seq"]: (r[-2], r[-1]) for r in add_velocity(df, bucket_micros=3_600_000_000).collect()}
    five = {r["ingest_seq"]: (r[-2], r[-1]) for r in add_velocity(df, bucket_micros=5 * 3_600_000_000).collect()}
    assert day == hour == five


def test_preparing_stores_each_row_as_a_line_and_as_a_cleaned_row_only(spark, monkeypatch):
    stored = {}

    def store(df, name="stage"):
        table = materialize(df, name)
        stored[name] = table.count()
        return table

    for module in (cleaning, pipeline):
        monkeypatch.setattr(module, "materialize", store)
    columns = "transactionid accountid transactiondate transactionamount transactiontype location transactionduration loginattempts accountbalance".split()
    rest = [c for c in FEED_COLUMNS if c not in columns and c not in ("ingest_seq", "arrived_at")]
    rows = [(f"T{i % 300}", "A", "2024-01-01 10:00:00", "5", "Debit", "Rome", "1", "1", "9", i) for i in range(302)]
    raw = spark.createDataFrame(rows, [*columns, "ingest_seq"])
    raw = raw.select("*", *[F.lit("x").alias(c) for c in rest], F.expr("TIMESTAMP_NTZ'2024-01-02 00:00:00' AS arrived_at"))
    assert pipeline.prepare_transactions(raw).cleaned.count() == 300
    assert stored.pop("lines") == 302 and stored.pop("cleaned") == 300
    assert 2 <= sum(stored.values()) < 20


@pytest.mark.parametrize(
    "amounts,z,flag",
    [([10.0] * 10 + [1000.0], 3.0151134457776365, 1), ([10.0] * 9 + [1000.0], 2.846049894151541, 0)],
)
def test_zscore_cases(spark, amounts, z, flag):
    df = spark.createDataFrame([(f"T{i}", "A", a) for i, a in enumerate(amounts)], "transactionid string, accountid string, transactionamount double")
    out = attach_account_stats(df).withColumn("f", zscore_flag(3.0)).orderBy(F.desc("transactionamount")).first()
    assert math.isclose(out["amount_zscore"], z, rel_tol=1e-9) and out["f"] == flag


def test_risk_levels(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 1), (0, 0)], "a int, b int")
    assert [r[0] for r in df.select(risk_level(F.col("a"), F.col("b"))).collect()] == ["High", "Medium", "Medium", "Normal"]


def test_scaler_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, k double")
    stats = fit_scaler(df, ["x", "k"])
    assert stats.constant == [False, True] and stats.std[1] == 0.0
    cols = scaled_columns(stats)
    got = [tuple(r) for r in df.select(cols["x"], cols["k"]).collect()]
    assert [round(a, 4) for a, _ in got] == [-1.2247, 0.0, 1.2247] and all(b == 0.0 for _, b in got)


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    q = exact_quantiles(df, ["v"], [0.5, 0.25, 0.99])["v"]
    assert q[0] == 2.5 and q[1] == 1.75 and math.isclose(q[2], 3.0 + 0.97 * 7.0)
    empty = spark.createDataFrame([(None,)], "v double")
    assert exact_quantiles(empty, ["v"], [0.5])["v"] == [None]


def test_exact_quantiles_narrowing(spark, monkeypatch):
    from ledgerwatch.operators import quantiles

    monkeypatch.setattr(quantiles, "MAX_EXACT_VALUES", 500)
    df = spark.range(0, 20_000).select(((F.col("id") * 7919) % 20_000).cast("double").alias("v"))
    got = quantiles.exact_quantiles(df, ["v"], [0.5, 0.01, 0.99], accuracy=100)["v"]
    assert got == [9999.5, 199.99, 19799.01]


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0, 0.0), (0, 5.0), (0, 10.0), (0, 11.0)], "c int, v double")
    full = histogram(df, "v", "c", [0], 2, None, "int").orderBy("bin").collect()
    assert [(r["bin_lo"], r["bin_hi"], r["n"]) for r in full] == [(0.0, 5.5, 2), (5.5, 11.0, 2)]
    # The 2/3 quantile of 0, 5, 10, 11 is 10: bins [0, 5) and [5, 10]; 11 is left out.
    capped = histogram(df, "v", "c", [0], 2, 2 / 3, "int").orderBy("bin").collect()
    assert [(r["bin_lo"], r["bin_hi"], r["n"]) for r in capped] == [(0.0, 5.0, 1), (5.0, 10.0, 2)]


def test_histogram_equal_bounds(spark):
    df = spark.createDataFrame([(1, 4.0), (1, 4.0)], "c int, v double")
    out = histogram(df, "v", "c", [0, 1], 49, 0.99, "int").collect()
    assert sorted((r["c"], r["bin"], r["n"]) for r in out) == [(0, 1, 0), (1, 1, 2)]


def test_correlation_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 2.0, 5.0), (3.0, 2.0, 8.0)], "a double, b double, c double")
    out = {(r["col_a"], r["col_b"]): r["corr"] for r in feature_correlation(df, ["a", "b", "c"]).collect()}
    assert out[("b", "a")] is None and out[("c", "b")] is None and out[("c", "a")] > 0.99


def test_nothing_flagged(spark):
    df = spark.createDataFrame(
        [("T1", "Normal", 0, 3, 2, 1.0), ("T2", "Normal", 0, 4, 2, 2.0)],
        "transactionid string, risk_level string, combined_flag int, hour int, day_of_week int, transactionamount double",
    )
    assert anomaly_heatmap(df).count() == 0
    k = kpi_summary(df).first()
    assert (k["total"], k["high"], k["medium"], k["normal"]) == (2, 0, 0, 2)
    assert [tuple(r) for r in risk_breakdown(df).collect()] == [("Normal", 2, 100.0)]


def test_feed_columns_are_complete():
    assert FEED_COLUMNS[0] == "transactionid" and FEED_COLUMNS[-1] == "arrived_at" and len(FEED_COLUMNS) == 19
