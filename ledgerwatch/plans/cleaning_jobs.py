"""Named jobs over the raw feed and the cleaned stage.

Each job takes a session and the folder holding the stored tables and returns
a DataFrame. Where a job's result can be stated in SQL, the DuckDB query that
states it sits beside it (``*_SQL``), over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.parsing import empty_to_null, normalize_type, parse_number, parse_timestamp
from ledgerwatch.operators.accounts import account_stats
from ledgerwatch.operators.cleaning import drop_missing_core, fill_medians, typed_lines
from ledgerwatch.operators.masked_outliers import masked_outliers
from ledgerwatch.operators.quantiles import approx_quantiles
from ledgerwatch.operators.reports import describe_columns, profile_columns
from ledgerwatch.plans.pipeline import prepare_transactions
from ledgerwatch.schema import BUSINESS_COLUMNS, CLEANED_COLUMNS, FEED_COLUMNS, FILLED_COLUMNS
from ledgerwatch.plans import stage_cache
from ledgerwatch.sources.feed import read_feed, table_path

# ---------------------------------------------------------------------------
# DuckDB statements: the cleaned stage, as a chain of CTEs over txn_feed.

TYPED_FEED_CTE = r"""
typed AS (
  SELECT
    nullif(transactionid, '') AS transactionid,
    nullif(accountid, '') AS accountid,
    CASE WHEN regexp_full_match(transactionamount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(transactionamount AS DOUBLE) END AS transactionamount,
    CASE WHEN regexp_full_match(transactiondate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN TRY_CAST(transactiondate AS TIMESTAMP) END AS transactiondate,
    nullif(array_to_string(list_transform(
        regexp_extract_all(regexp_replace(transactiontype, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'),
        lambda p: upper(p[1]) || lower(p[2:])), ''), '') AS transactiontype,
    nullif(location, '') AS location,
    nullif(deviceid, '') AS deviceid,
    nullif(ip_address, '') AS ip_address,
    nullif(merchantid, '') AS merchantid,
    nullif(channel, '') AS channel,
    nullif(customerage, '') AS customerage,
    nullif(customeroccupation, '') AS customeroccupation,
    CASE WHEN regexp_full_match(transactionduration, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(transactionduration AS DOUBLE) END AS transactionduration,
    CASE WHEN regexp_full_match(loginattempts, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(loginattempts AS DOUBLE) END AS loginattempts,
    CASE WHEN regexp_full_match(accountbalance, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(accountbalance AS DOUBLE) END AS accountbalance,
    nullif(previoustransactiondate, '') AS previoustransactiondate,
    nullif(src_file, '') AS src_file,
    ingest_seq,
    arrived_at
  FROM txn_feed
),
complete AS (
  SELECT * FROM typed
  WHERE transactiondate IS NOT NULL AND transactionamount IS NOT NULL AND accountid IS NOT NULL
)"""

CLEANED_CTE = (
    "WITH "
    + TYPED_FEED_CTE
    + r""",
medians AS (
  SELECT median(transactionduration) AS m_duration,
         median(loginattempts) AS m_logins,
         median(accountbalance) AS m_balance
  FROM complete
),
kept AS (
  SELECT * FROM complete
  QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY ingest_seq) = 1
),
filled AS (
  SELECT k.* REPLACE (
           coalesce(k.transactionduration, m.m_duration) AS transactionduration,
           coalesce(k.loginattempts, m.m_logins) AS loginattempts,
           coalesce(k.accountbalance, m.m_balance) AS accountbalance)
  FROM kept k CROSS JOIN medians m
),
acct AS (
  SELECT accountid, count(*) AS n, avg(transactionamount) AS acct_mean,
         coalesce(stddev_samp(transactionamount), 0) AS acct_std
  FROM filled GROUP BY accountid
),
cleaned AS (
  SELECT f.*,
         CAST(hour(f.transactiondate) AS INTEGER) AS hour,
         CAST(isodow(f.transactiondate) - 1 AS INTEGER) AS day_of_week,
         dayname(f.transactiondate) AS day_name,
         CAST(month(f.transactiondate) AS INTEGER) AS month,
         CASE WHEN isodow(f.transactiondate) >= 6 THEN 1 ELSE 0 END AS is_weekend,
         CASE WHEN hour(f.transactiondate) >= 22 OR hour(f.transactiondate) < 6 THEN 1 ELSE 0 END AS is_night,
         a.acct_mean, a.acct_std,
         CASE WHEN a.acct_std > 0 THEN (f.transactionamount - a.acct_mean) / a.acct_std ELSE 0.0 END
           AS amount_zscore
  FROM filled f JOIN acct a USING (accountid)
)
"""
)

PREPARE_TRANSACTIONS_SQL = CLEANED_CTE + "SELECT " + ", ".join(CLEANED_COLUMNS) + " FROM cleaned"

PARSE_TIMESTAMP_SQL = r"""
SELECT ingest_seq, transactiondate,
       CASE WHEN regexp_full_match(transactiondate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN TRY_CAST(transactiondate AS TIMESTAMP) END AS parsed
FROM txn_feed
"""

COERCE_NUMERIC_SQL = "WITH " + TYPED_FEED_CTE + """
SELECT ingest_seq, transactionamount, transactionduration, loginattempts, accountbalance FROM typed
"""

DROP_MISSING_CORE_SQL = "WITH " + TYPED_FEED_CTE + """
SELECT ingest_seq, transactionid, accountid, transactiondate, transactionamount FROM complete
"""

IMPUTE_MEDIAN_SQL = "WITH " + TYPED_FEED_CTE + """
SELECT median(transactionduration) AS median_duration,
       median(loginattempts) AS median_logins,
       median(accountbalance) AS median_balance
FROM complete
"""

NORMALIZE_TYPE_SQL = r"""
SELECT DISTINCT transactiontype AS raw_type,
       nullif(array_to_string(list_transform(
           regexp_extract_all(regexp_replace(transactiontype, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'),
           lambda p: upper(p[1]) || lower(p[2:])), ''), '') AS normalized
FROM txn_feed
"""

DEDUP_FIRST_SQL = "WITH " + TYPED_FEED_CTE + """
SELECT transactionid, min(ingest_seq) AS ingest_seq FROM complete GROUP BY transactionid
"""

DUPLICATE_TRANSACTIONS_SQL = r"""
WITH lines AS (
  SELECT *,
    CASE WHEN regexp_full_match(transactiondate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN TRY_CAST(transactiondate AS TIMESTAMP) END AS p_date,
    CASE WHEN regexp_full_match(transactionamount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(transactionamount AS DOUBLE) END AS p_amount
  FROM txn_feed
), complete AS (
  SELECT * FROM lines WHERE p_date IS NOT NULL AND p_amount IS NOT NULL AND nullif(accountid, '') IS NOT NULL
)
SELECT transactionid, count(*) AS copies, min(ingest_seq) AS kept_seq,
       count(DISTINCT row(""" + ", ".join(BUSINESS_COLUMNS) + r""")) > 1 AS differing
FROM complete GROUP BY transactionid HAVING count(*) >= 2
"""

ZSCORE_ALERTS_SQL = CLEANED_CTE + """
SELECT transactionid, accountid, transactiondate, transactionamount, acct_mean, acct_std, amount_zscore
FROM cleaned WHERE abs(amount_zscore) > 3
"""

ACCOUNT_STATS_SQL = CLEANED_CTE + "SELECT accountid, n, acct_mean, acct_std FROM acct"

ATTACH_ACCOUNT_STATS_SQL = CLEANED_CTE + "SELECT transactionid, accountid, acct_mean, acct_std FROM cleaned"

AMOUNT_ZSCORE_SQL = CLEANED_CTE + "SELECT transactionid, accountid, amount_zscore FROM cleaned"

CALENDAR_PARTS_SQL = CLEANED_CTE + "SELECT transactionid, hour, day_of_week, day_name, month FROM cleaned"

IS_WEEKEND_SQL = CLEANED_CTE + "SELECT transactionid, is_weekend FROM cleaned"

IS_NIGHT_SQL = CLEANED_CTE + "SELECT transactionid, hour, is_night FROM cleaned"

PREVIEW_SQL = "SELECT * FROM txn_feed ORDER BY ingest_seq LIMIT 3"

DESCRIBED_CLEANED_COLUMNS = ["transactionamount", "acct_mean", "acct_std", "amount_zscore", "hour", "is_weekend"]


def describe_sql(columns: list[str], source: str) -> str:
    """DuckDB statement for the describe report of ``columns`` of ``source``."""
    parts = []
    for c in columns:
        x = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS column_name, count({x}) AS count, avg({x}) AS mean, stddev_samp({x}) AS std, "
            f"min({x}) AS min, quantile_cont({x}, 0.25) AS p25, quantile_cont({x}, 0.5) AS p50, "
            f"quantile_cont({x}, 0.75) AS p75, max({x}) AS max FROM {source}"
        )
    return "\nUNION ALL\n".join(parts)


DESCRIBE_SQL = CLEANED_CTE + describe_sql(DESCRIBED_CLEANED_COLUMNS, "cleaned")

CLEANING_AUDIT_SQL = CLEANED_CTE + """
SELECT (SELECT count(*) FROM txn_feed) AS raw_rows,
       (SELECT count(*) FROM txn_feed) - (SELECT count(*) FROM complete) AS dropped_core,
       m.m_duration AS median_duration, m.m_logins AS median_logins, m.m_balance AS median_balance,
       (SELECT count(*) FROM complete) - (SELECT count(*) FROM kept) AS duplicates_removed,
       (SELECT count(*) FROM cleaned) AS rows_left,
       CAST(0 AS BIGINT) AS dropped_features
FROM medians m
"""

QUARANTINE_REJECTS_SQL = r"""
WITH lines AS (
  SELECT *,
    CASE WHEN regexp_full_match(transactiondate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN TRY_CAST(transactiondate AS TIMESTAMP) END AS p_date,
    CASE WHEN regexp_full_match(transactionamount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(transactionamount AS DOUBLE) END AS p_amount
  FROM txn_feed
), flagged AS (
  SELECT *, (p_date IS NULL OR p_amount IS NULL OR nullif(accountid, '') IS NULL) AS missing
  FROM lines
), ranked AS (
  SELECT *, CASE WHEN missing THEN NULL
                 ELSE row_number() OVER (PARTITION BY missing, nullif(transactionid, '') ORDER BY ingest_seq) END AS rn
  FROM flagged
)
SELECT ingest_seq, transactionid, accountid, transactiondate, transactionamount,
       CASE WHEN missing THEN 'missing_core' ELSE 'duplicate_id' END AS reason
FROM ranked WHERE missing OR rn > 1
"""


# ---------------------------------------------------------------------------
# Jobs


def parse_timestamp_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed line's date text and its parsed timestamp (null when invalid)."""
    feed = read_feed(spark, tables_dir)
    return feed.select("ingest_seq", "transactiondate", parse_timestamp(empty_to_null("transactiondate")).alias("parsed"))


def coerce_numeric_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed line's four numeric fields parsed to doubles (null when not a number)."""
    feed = read_feed(spark, tables_dir)
    cols = ["transactionamount", "transactionduration", "loginattempts", "accountbalance"]
    return feed.select("ingest_seq", *[parse_number(c).alias(c) for c in cols])


def drop_missing_core_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines with a parsed date, a parsed amount and an account."""
    lines = drop_missing_core(typed_lines(read_feed(spark, tables_dir)))
    return lines.select("ingest_seq", "transactionid", "accountid", "transactiondate", "transactionamount")


def impute_median_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact fill medians over complete lines, before duplicate removal."""
    medians = fill_medians(drop_missing_core(typed_lines(read_feed(spark, tables_dir))))
    return _median_row(spark, medians)


def impute_median_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill medians from a mergeable sketch, within 1% rank error."""
    complete = drop_missing_core(typed_lines(read_feed(spark, tables_dir)))
    q = approx_quantiles(complete, FILLED_COLUMNS, [0.5], accuracy=1000)
    return _median_row(spark, {c: q[c][0] for c in FILLED_COLUMNS})


def _median_row(spark: SparkSession, medians: dict) -> DataFrame:
    return spark.createDataFrame(
        [(medians["transactionduration"], medians["loginattempts"], medians["accountbalance"])],
        "median_duration double, median_logins double, median_balance double",
    )


def normalize_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw transaction type and its normalised spelling."""
    feed = read_feed(spark, tables_dir)
    raw = feed.select(F.col("transactiontype").alias("raw_type")).distinct()
    return raw.select("raw_type", normalize_type(empty_to_null("raw_type")).alias("normalized"))


def dedup_first_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction id, the file position of the line that is kept."""
    complete = drop_missing_core(typed_lines(read_feed(spark, tables_dir)))
    return complete.groupBy("transactionid").agg(F.min("ingest_seq").alias("ingest_seq"))


def duplicate_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids delivered more than once, how often, which line was kept, and whether copies differ."""
    feed = read_feed(spark, tables_dir)
    complete = feed.where(_raw_core_present()).withColumn("transactionid", empty_to_null("transactionid"))
    business = F.struct(*BUSINESS_COLUMNS)
    grouped = complete.groupBy("transactionid").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("ingest_seq").alias("kept_seq"),
        F.min(business).alias("__lo"),
        F.max(business).alias("__hi"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        "transactionid", "copies", "kept_seq", (~F.col("__lo").eqNullSafe(F.col("__hi"))).alias("differing")
    )


def _raw_core_present():
    return (
        parse_timestamp(empty_to_null("transactiondate")).isNotNull()
        & parse_number("transactionamount").isNotNull()
        & empty_to_null("accountid").isNotNull()
    )


def quarantine_lines(feed: DataFrame) -> DataFrame:
    """Every feed line that cleaning drops, with the reason, as raw text.

    Missing core fields give ``missing_core``. Complete lines that are not the
    first copy of their id give ``duplicate_id``: the multiset difference of
    complete lines and kept lines, so a line delivered twice leaves one copy
    here.
    """
    raw_cols = ["ingest_seq", "transactionid", "accountid", "transactiondate", "transactionamount"]
    present = _raw_core_present()
    missing = feed.where(~present).select(*raw_cols, F.lit("missing_core").alias("reason"))
    complete = feed.where(present).select(*FEED_COLUMNS, empty_to_null("transactionid").alias("__tid"))
    others = [c for c in FEED_COLUMNS if c != "ingest_seq"]
    kept = (
        complete.groupBy("__tid")
        .agg(F.min(F.struct("ingest_seq", *others)).alias("k"))
        .select("__tid", "k.*")
        .select(*complete.columns)
    )
    dupes = complete.exceptAll(kept).select(*raw_cols, F.lit("duplicate_id").alias("reason"))
    return missing.unionByName(dupes)


def quarantine_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected feed lines with their reason; feed lines = cleaned rows + rejects."""
    return quarantine_lines(read_feed(spark, tables_dir))


def profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed column: position, type as read, line count and null (or empty) count."""
    return profile_columns(read_feed(spark, tables_dir))


def preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three feed lines in file order."""
    return read_feed(spark, tables_dir).orderBy("ingest_seq").limit(3)


def _features_of(spark: SparkSession, tables_dir: str):
    # Feature jobs build on this module, so the import is deferred.
    from ledgerwatch.plans.feature_jobs import features_of

    return features_of(spark, tables_dir)


def prepared_of(spark: SparkSession, tables_dir: str):
    """The cleaned stage of the stored feed and its medians (built once per session)."""
    return stage_cache.cached(
        spark, "prepared", [table_path(tables_dir, "txn_feed")], (), lambda: prepare_transactions(read_feed(spark, tables_dir))
    )


def prepare_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned stage: typed, filled, de-duplicated rows with calendar and account columns."""
    return prepared_of(spark, tables_dir).cleaned


def cleaning_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row accounting for every dropped row and the medians used."""
    feed = read_feed(spark, tables_dir)
    prepared = prepared_of(spark, tables_dir)
    features = _features_of(spark, tables_dir)
    complete = drop_missing_core(typed_lines(feed))
    counts = feed.agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(_raw_core_present()).alias("complete")).first()
    kept = complete.select("transactionid").distinct().count()
    m = prepared.medians
    row = (
        counts["raw_rows"],
        counts["raw_rows"] - counts["complete"],
        m["transactionduration"],
        m["loginattempts"],
        m["accountbalance"],
        counts["complete"] - kept,
        features.n + features.dropped,
        features.dropped,
    )
    return spark.createDataFrame(
        [row],
        "raw_rows bigint, dropped_core bigint, median_duration double, median_logins double, "
        "median_balance double, duplicates_removed bigint, rows_left bigint, dropped_features bigint",
    )


def calendar_parts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour, Monday-based weekday, day name and month per cleaned transaction."""
    return prepare_transactions_job(spark, tables_dir).select("transactionid", "hour", "day_of_week", "day_name", "month")


def is_weekend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend flag per cleaned transaction."""
    return prepare_transactions_job(spark, tables_dir).select("transactionid", "is_weekend")


def is_night_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Night flag (22:00 to 05:59) per cleaned transaction."""
    return prepare_transactions_job(spark, tables_dir).select("transactionid", "hour", "is_night")


def account_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: rows, mean amount and sample deviation."""
    return account_stats(prepare_transactions_job(spark, tables_dir))


def attach_account_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned transaction with its account's mean and deviation."""
    return prepare_transactions_job(spark, tables_dir).select("transactionid", "accountid", "acct_mean", "acct_std")


def amount_zscore_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned transaction's amount z-score within its account."""
    return prepare_transactions_job(spark, tables_dir).select("transactionid", "accountid", "amount_zscore")


def zscore_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions more than three sample deviations from their account's mean."""
    cleaned = prepare_transactions_job(spark, tables_dir)
    return cleaned.where(F.abs(F.col("amount_zscore")) > 3.0).select(
        "transactionid", "accountid", "transactiondate", "transactionamount", "acct_mean", "acct_std", "amount_zscore"
    )


def masked_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusual amounts, also those that larger ones in their account hide from ``zscore_alerts_job``."""
    return masked_outliers(prepare_transactions_job(spark, tables_dir))


def describe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of six cleaned columns."""
    return describe_columns(prepare_transactions_job(spark, tables_dir), DESCRIBED_CLEANED_COLUMNS)


def describe_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``describe_job`` with sketch quartiles (1% rank error) for very large feeds."""
    return describe_columns(prepare_transactions_job(spark, tables_dir), DESCRIBED_CLEANED_COLUMNS, exact=False)
