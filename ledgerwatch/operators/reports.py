"""Report tables over the cleaned stage or the scored results.

Every report is an aggregate whose output is small (per level, per day, per
bin, per location); the input is only ever scanned and partially aggregated.
Where a report needs a few global numbers first (a minimum, a quantile, a
class's deviation), those are computed as one small aggregate and passed on
as literals.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.partial_sums import vector_sum
from ledgerwatch.operators.quantiles import approx_quantiles, exact_quantiles
from ledgerwatch.schema import RISK_LEVELS, REVIEW_LEVELS

DESCRIBE_SCHEMA = (
    "column_name string, count bigint, mean double, std double, min double, "
    "p25 double, p50 double, p75 double, max double"
)
WEEKDAY_COLUMNS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]
CORRELATION_COLUMNS = [
    "transactionamount",
    "transactionduration",
    "loginattempts",
    "accountbalance",
    "hour",
    "day_of_week",
    "amount_zscore",
    "rolling_tx_count_7d",
    "rolling_spend_7d",
    "combined_flag",
]
FLAGGED_COLUMNS = [
    "transactionid",
    "accountid",
    "transactiondate",
    "transactionamount",
    "transactiontype",
    "location",
    "risk_level",
    "amount_zscore",
    "loginattempts",
    "if_score",
]
TOP_ANOMALY_COLUMNS = [
    "transactionid",
    "accountid",
    "transactionamount",
    "transactiondate",
    "location",
    "risk_level",
    "amount_zscore",
    "if_score",
]


# -- profiles and summaries -------------------------------------------------


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: position, type as read, row count and null count (empty text too)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for name, dtype in df.dtypes:
        c = F.col(name)
        missing = c.isNull() | (c == F.lit("")) if dtype == "string" else c.isNull()
        aggs.append(F.count_if(missing).alias(name))
    row = df.agg(*aggs).first()
    rows = [(name, i + 1, dtype, row["__rows"], row[name]) for i, (name, dtype) in enumerate(df.dtypes)]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, position int, data_type string, rows bigint, nulls bigint"
    )


def describe_columns(df: DataFrame, columns: list[str], exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column.

    Quartiles are exact interpolated ones, or with ``exact=False`` sketch values
    within ``1 / accuracy`` of the right rank.
    """
    typed = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    aggs = []
    for c in columns:
        aggs += [
            F.count(c).alias(f"n_{c}"),
            F.avg(c).alias(f"m_{c}"),
            F.stddev_samp(c).alias(f"s_{c}"),
            F.min(c).alias(f"lo_{c}"),
            F.max(c).alias(f"hi_{c}"),
        ]
    row = typed.agg(*aggs).first()
    qs = [0.25, 0.5, 0.75]
    quart = exact_quantiles(typed, columns, qs) if exact else approx_quantiles(typed, columns, qs, accuracy)
    rows = [
        (c, row[f"n_{c}"], row[f"m_{c}"], row[f"s_{c}"], row[f"lo_{c}"], *quart[c], row[f"hi_{c}"])
        for c in columns
    ]
    return df.sparkSession.createDataFrame(rows, DESCRIBE_SCHEMA)


def detector_summary(results: DataFrame) -> DataFrame:
    """Rows flagged by each detector, and the forest's percentage."""
    return results.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("if_flag"), F.lit(0)).cast("bigint").alias("if_flagged"),
        (F.lit(100.0) * F.avg("if_flag")).alias("if_pct"),
        F.coalesce(F.sum("zscore_flag"), F.lit(0)).cast("bigint").alias("zscore_flagged"),
    )


def risk_breakdown(results: DataFrame) -> DataFrame:
    """Rows and share per risk level present, largest first."""
    counts = results.groupBy("risk_level").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("__total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .select("risk_level", "n", (F.lit(100.0) * F.col("n") / F.col("__total")).alias("pct"))
        .orderBy(F.desc("n"), "risk_level")
    )


def kpi_summary(results: DataFrame) -> DataFrame:
    """Total, count and percentage per level, and mean amount: one row."""
    total = F.count(F.lit(1))
    out = [total.alias("total")]
    for level in RISK_LEVELS:
        n = F.count_if(F.col("risk_level") == level)
        out += [n.alias(level.lower()), F.try_divide(F.lit(100.0) * n, total).alias(f"{level.lower()}_pct")]
    out.append(F.avg("transactionamount").alias("mean_amount"))
    return results.agg(*out)


def daily_spend(results: DataFrame) -> DataFrame:
    """Rows and summed amount per calendar day present."""
    return results.groupBy(F.to_date("transactiondate").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("transactionamount").alias("total_amount")
    )


def anomaly_points(results: DataFrame) -> DataFrame:
    """Date, amount and level of every Medium or High transaction."""
    return results.where(F.col("risk_level").isin(*REVIEW_LEVELS)).select(
        "transactionid", "transactiondate", "transactionamount", "risk_level"
    )


def account_risk_summary(results: DataFrame) -> DataFrame:
    """Per account: rows, High and Medium counts, total amount, largest |z|."""
    return results.groupBy("accountid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("risk_level") == "High").alias("high"),
        F.count_if(F.col("risk_level") == "Medium").alias("medium"),
        F.sum("transactionamount").alias("total_amount"),
        F.max(F.abs("amount_zscore")).alias("max_abs_z"),
    )


# -- histograms -------------------------------------------------------------


def _edge(i: Column, lo: float, step: float, hi: float, bins: int) -> Column:
    return F.when(i == F.lit(bins), F.lit(hi)).otherwise(F.lit(lo) + i.cast("double") * F.lit(step))


def histogram(
    df: DataFrame,
    value_col: str,
    class_col: str,
    classes: list,
    bins: int,
    upper_quantile: float | None,
    class_type: str,
) -> DataFrame:
    """Equal-width histogram per class, empty bins included.

    Edges run from the minimum to the ``upper_quantile`` of all values (the
    maximum when None). ``v`` is in bin ``b`` when ``lo_b <= v < hi_b``; the last
    bin also takes its upper edge, and values above it are left out. Equal
    bounds give a single bin holding the values equal to them.
    """
    spark = df.sparkSession
    stats = df.agg(F.min(value_col).alias("lo"), F.max(value_col).alias("hi")).first()
    lo = stats["lo"]
    schema = f"{class_col} {class_type}, bin int, bin_lo double, bin_hi double, n bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    hi = stats["hi"] if upper_quantile is None else exact_quantiles(df, [value_col], [upper_quantile])[value_col][0]
    nbins = bins if hi > lo else 1
    step = (hi - lo) / nbins
    v = F.col(value_col)
    if nbins == 1 and hi == lo:
        b = F.when(v == F.lit(lo), F.lit(1))
    else:
        i0 = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(step)), F.lit(0)), F.lit(nbins - 1)).cast("int")
        down = v < _edge(i0, lo, step, hi, nbins)
        up = (v >= _edge(i0 + 1, lo, step, hi, nbins)) & (i0 < nbins - 1)
        idx = F.when(down, i0 - 1).when(up, i0 + 1).otherwise(i0)
        b = F.when((v >= F.lit(lo)) & (v <= F.lit(hi)), idx + 1)
    counts = (
        df.select(F.col(class_col), b.alias("bin"))
        .where(F.col("bin").isNotNull())
        .groupBy(class_col, "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = spark.createDataFrame([(c,) for c in classes], f"{class_col} {class_type}").crossJoin(
        spark.range(1, nbins + 1).select(F.col("id").cast("int").alias("bin"))
    )
    grid = grid.select(
        class_col,
        "bin",
        _edge(F.col("bin") - 1, lo, step, hi, nbins).alias("bin_lo"),
        _edge(F.col("bin"), lo, step, hi, nbins).alias("bin_hi"),
    )
    return grid.join(F.broadcast(counts), [class_col, "bin"], "left").select(
        class_col, "bin", "bin_lo", "bin_hi", F.coalesce(F.col("n"), F.lit(0)).alias("n")
    )


def amount_histogram(results: DataFrame, bins: int = 49) -> DataFrame:
    """Amounts per combined flag, equal bins from the minimum to the 99th percentile."""
    return histogram(results, "transactionamount", "combined_flag", [0, 1], bins, 0.99, "int")


def amount_histogram_by_risk(results: DataFrame, bins: int = 40) -> DataFrame:
    """Amounts per risk level, equal bins over the full range."""
    return histogram(results, "transactionamount", "risk_level", RISK_LEVELS, bins, None, "string")


# -- location and time breakdowns -------------------------------------------


def risk_by_location(results: DataFrame) -> DataFrame:
    """Rows per exact location and risk level, zero-filled; null locations left out."""
    counts = results.where(F.col("location").isNotNull()).groupBy("location").agg(
        *[F.count_if(F.col("risk_level") == lvl).alias(lvl.lower()) for lvl in RISK_LEVELS]
    )
    return counts.withColumn("n", F.col("high") + F.col("medium") + F.col("normal"))


def top_risk_locations(results: DataFrame, top_n: int = 15) -> DataFrame:
    """Locations with the most High and Medium rows; ties by location text."""
    return risk_by_location(results).orderBy(F.desc(F.col("high") + F.col("medium")), "location").limit(top_n)


def anomaly_heatmap(results: DataFrame) -> DataFrame:
    """Flagged rows per three-hour slot (rows) and weekday (columns)."""
    slot = (F.floor(F.col("hour") / 3) * 3).cast("int")
    flagged = results.where(F.col("combined_flag") == 1)
    return (
        flagged.groupBy(F.format_string("%02d:00", slot).alias("hour_bin"))
        .agg(*[F.count_if(F.col("day_of_week") == i).alias(d) for i, d in enumerate(WEEKDAY_COLUMNS)])
    )


# -- density and correlation ------------------------------------------------

GRID_POINTS = 200
CUT = 3.0


def zscore_density(results: DataFrame, points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density of amount_zscore per combined_flag class.

    Bandwidth ``h = stddev_samp * n^(-1/5)``; ``points`` evenly spaced x from
    ``min - 3h`` to ``max + 3h``. A class needs two rows and non-zero deviation.
    Each task adds up the kernels of its rows at all points, so no row is
    multiplied and the shuffle carries ``classes * points`` numbers a task.
    """
    spark = results.sparkSession
    stats = (
        results.groupBy("combined_flag")
        .agg(
            F.count("amount_zscore").alias("n"),
            F.stddev_samp("amount_zscore").alias("s"),
            F.min("amount_zscore").alias("lo"),
            F.max("amount_zscore").alias("hi"),
        )
        .collect()
    )
    schema = "combined_flag int, point int, x double, density double"
    out = []
    for r in stats:
        if r["n"] is None or r["n"] < 2 or not r["s"] or r["s"] <= 0:
            continue
        h = r["s"] * r["n"] ** (-0.2)
        xs = np.linspace(r["lo"] - CUT * h, r["hi"] + CUT * h, points)

        def kernels(z: np.ndarray, xs: np.ndarray = xs, h: float = h) -> np.ndarray:
            return np.exp(-0.5 * ((xs - z) / h) ** 2).sum(0)

        own = results.where((F.col("combined_flag") == r["combined_flag"]) & F.col("amount_zscore").isNotNull())
        density = vector_sum(own, ["amount_zscore"], points, kernels) / (r["n"] * h * math.sqrt(2.0 * math.pi))
        out += [(int(r["combined_flag"]), i + 1, float(x), float(d)) for i, (x, d) in enumerate(zip(xs, density))]
    return spark.createDataFrame(out, schema)


#: Below this share of the squared values, what is left as deviation is rounding.
ROUNDING = 1e-12


def feature_correlation(results: DataFrame, columns: list[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every pair (strict lower triangle), pairwise-complete.

    Null when either column is constant over the pair's rows.
    """
    present = [c for c in columns if c in results.columns]
    if len(present) < 2:
        return results.sparkSession.createDataFrame([], "col_a string, col_b string, corr double")
    k = len(present)
    # Values are taken from about their mean, so that sums of squares lose nothing.
    middle = results.agg(*(F.avg(F.col(c).cast("double")).alias(c) for c in present)).first()
    centre = np.array([middle[c] or 0.0 for c in present])

    def products(x: np.ndarray) -> np.ndarray:
        there = ~np.isnan(x)
        d, there = np.where(there, x - centre, 0.0), there.astype(float)
        return np.stack([there.T @ there, d.T @ there, (d * d).T @ there, d.T @ d]).ravel()

    n, total, squares, mixed = vector_sum(results, present, 4 * k * k, products).reshape(4, k, k)
    out = []
    for i in range(k):
        for j in range(i):
            corr = None
            if n[i, j] > 0:
                xx, yy = squares[i, j] - total[i, j] ** 2 / n[i, j], squares[j, i] - total[j, i] ** 2 / n[i, j]
                if xx > ROUNDING * squares[i, j] and yy > ROUNDING * squares[j, i]:
                    corr = float((mixed[i, j] - total[i, j] * total[j, i] / n[i, j]) / (math.sqrt(xx) * math.sqrt(yy)))
            out.append((present[i], present[j], corr))
    return results.sparkSession.createDataFrame(out, "col_a string, col_b string, corr double")


# -- review lists -----------------------------------------------------------


def review_order() -> list[Column]:
    """Most anomalous first; ties by transaction id."""
    return [F.asc("if_score"), F.asc_nulls_last("transactionid")]


def top_anomalies(results: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` High or Medium rows with the lowest forest score."""
    return (
        results.where(F.col("risk_level").isin(*REVIEW_LEVELS))
        .orderBy(*review_order())
        .limit(n)
        .select(*TOP_ANOMALY_COLUMNS)
    )


def flagged_transactions(results: DataFrame, levels: list[str] = REVIEW_LEVELS) -> DataFrame:
    """Every row in the chosen levels, most anomalous first."""
    return results.where(F.col("risk_level").isin(*levels)).orderBy(*review_order()).select(*FLAGGED_COLUMNS)
