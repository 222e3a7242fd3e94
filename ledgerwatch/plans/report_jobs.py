"""Named report jobs over the default result set, and the report bundles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators import reports as R
from ledgerwatch.plans.detection_jobs import results_of
from ledgerwatch.plans.feature_jobs import FEATURES_CTE
from ledgerwatch.session import materialize
from ledgerwatch.sources.saved_tables import load_tables, name_for, save_tables

# Daily spend does not depend on the forest: every feature row is a result row.
DAILY_SPEND_SQL = FEATURES_CTE + """
SELECT CAST(transactiondate AS DATE) AS day, count(*) AS n, sum(transactionamount) AS total_amount
FROM features
WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in [
    "transactionamount", "transactionduration", "loginattempts", "accountbalance", "amount_zscore"]) + """
GROUP BY 1
"""


def detector_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows flagged by each detector, and the forest's percentage."""
    return R.detector_summary(results_of(spark, tables_dir))


def risk_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share per risk level."""
    return R.risk_breakdown(results_of(spark, tables_dir))


def kpi_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of the result set."""
    return R.kpi_summary(results_of(spark, tables_dir))


def daily_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and summed amount per calendar day."""
    return R.daily_spend(results_of(spark, tables_dir))


def anomaly_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medium and High transactions for the spending chart."""
    return R.anomaly_points(results_of(spark, tables_dir))


def amount_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """49-bin amount histogram per combined flag, up to the 99th percentile."""
    return R.amount_histogram(results_of(spark, tables_dir))


def amount_histogram_by_risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """40-bin amount histogram per risk level over the full range."""
    return R.amount_histogram_by_risk(results_of(spark, tables_dir))


def risk_by_location_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per location and risk level."""
    return R.risk_by_location(results_of(spark, tables_dir))


def top_risk_locations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen locations with the most High and Medium rows."""
    return R.top_risk_locations(results_of(spark, tables_dir))


def anomaly_heatmap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged rows per three-hour slot and weekday."""
    return R.anomaly_heatmap(results_of(spark, tables_dir))


def zscore_density_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kernel density of amount z-scores per combined flag."""
    return R.zscore_density(results_of(spark, tables_dir))


def feature_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations of ten features and the combined flag."""
    return R.feature_correlation(results_of(spark, tables_dir))


def top_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most anomalous High or Medium rows."""
    return R.top_anomalies(results_of(spark, tables_dir))


def flagged_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review list of High and Medium rows, most anomalous first."""
    return R.flagged_transactions(results_of(spark, tables_dir))


def account_risk_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: rows, High and Medium counts, total amount and largest |z|."""
    return R.account_risk_summary(results_of(spark, tables_dir))


@dataclass
class ReportBundle:
    """Named report tables computed from one shared result set."""

    tables: dict[str, DataFrame]

    def counts(self, spark: SparkSession) -> DataFrame:
        rows = [(name, df.count()) for name, df in self.tables.items()]
        return spark.createDataFrame(rows, "report string, rows bigint")


#: What the bundled reports read of a result row.
REPORTED_COLUMNS = {
    "transactionid",
    "transactiondate",
    "transactionamount",
    "location",
    "hour",
    "day_of_week",
    "amount_zscore",
    "combined_flag",
    "risk_level",
    *R.CORRELATION_COLUMNS,
}


def _shared_results(results: DataFrame) -> DataFrame:
    """Results stored once for several reports, without the columns that none of them reads."""
    return materialize(results.select(*[c for c in results.columns if c in REPORTED_COLUMNS]), "results")


def report_bundle(results: DataFrame) -> ReportBundle:
    """Every chart table of the reporting script, over one result set."""
    if results is None:
        raise ValueError("a results table is required")
    return stored_report_bundle(_shared_results(results))


def stored_report_bundle(shared: DataFrame) -> ReportBundle:
    """``report_bundle`` over results that are stored already."""
    return ReportBundle(
        {
            "daily_spend": R.daily_spend(shared),
            "anomaly_points": R.anomaly_points(shared),
            "amount_histogram": R.amount_histogram(shared),
            "risk_by_location": R.risk_by_location(shared),
            "top_risk_locations": R.top_risk_locations(shared),
            "anomaly_heatmap": R.anomaly_heatmap(shared),
            "zscore_density": R.zscore_density(shared),
            "feature_correlation": R.feature_correlation(shared),
            "risk_breakdown": R.risk_breakdown(shared),
        }
    )


def dashboard_bundle(results: DataFrame) -> ReportBundle:
    """The five tables of the one-page dashboard, over one result set."""
    shared = _shared_results(results)
    return ReportBundle(
        {
            "daily_spend": R.daily_spend(shared),
            "anomaly_points": R.anomaly_points(shared),
            "amount_histogram": R.amount_histogram(shared, bins=39),
            "zscore_density": R.zscore_density(shared),
            "risk_breakdown": R.risk_breakdown(shared),
        }
    )


def _transactions(report: DataFrame) -> Column | None:
    """How many result rows a report counts, where it counts any."""
    if "n" in report.columns:
        return F.sum("n")
    if "hour_bin" in report.columns:
        return F.sum(sum((F.col(day) for day in R.WEEKDAY_COLUMNS), F.lit(0)))
    return F.count("*") if "risk_level" in report.columns else None


def report_saved(spark: SparkSession, name: str) -> DataFrame:
    """Build and save every report from the results saved under ``name``, without detecting again.

    Returns each report's row count and the number of result rows that it counts. The
    reports are saved together under the same name with ``/reports`` behind it. Fails
    with ``NothingSavedError`` if there are no results.
    """
    bundle = stored_report_bundle(load_tables(spark, name, ["results"])["results"])
    save_tables(spark, f"{name}/reports", bundle.tables)
    reports = load_tables(spark, f"{name}/reports", list(bundle.tables))
    rows = []
    for report, table in reports.items():
        counted = _transactions(table)
        total = table.agg(F.count("*"), F.lit(None) if counted is None else F.coalesce(counted, F.lit(0))).first()
        rows.append((report, *total))
    return spark.createDataFrame(rows, "report string, rows long, transactions long")


def report_saved_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the default results under a known name, then report from that name alone."""
    name = name_for(tables_dir, "results")
    save_tables(spark, name, {"results": results_of(spark, tables_dir)})
    return report_saved(spark, name)


def report_bundle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every report table built from one result set."""
    return report_bundle(results_of(spark, tables_dir)).counts(spark)


def dashboard_bundle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each dashboard table built from one result set."""
    return dashboard_bundle(results_of(spark, tables_dir)).counts(spark)
