"""Uploaded statement files: scanning, header checks, profiles, and per-file detection.

Every upload is its own data set. Cleaning, medians, account statistics,
location shares, scaling and the forest are all scoped to ``upload_id``, so
adding or removing one upload never changes another's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerwatch.functions.parsing import MISSING_TOKENS
from ledgerwatch.operators.accounts import attach_account_stats
from ledgerwatch.operators.cleaning import add_calendar, apply_grouped_fill, dedup_first, drop_missing_core, grouped_fill, typed_lines
from ledgerwatch.operators.features import add_features, complete_features, fit_scaler_scoped, scale_scoped
from ledgerwatch.operators.forest import fit_score_scoped
from ledgerwatch.operators.risk import add_risk
from ledgerwatch.schema import (
    DEFAULT_CONTAMINATION,
    DEFAULT_ZSCORE_THRESHOLD,
    FEATURE_COLUMNS,
    FEED_COLUMNS,
    REQUIRED_COLUMNS,
    REVIEW_LEVELS,
    RISK_LEVELS,
)
from ledgerwatch.session import materialize, stage_path
from ledgerwatch.sources.csv_text import field_by_name, scan_long, scan_wide, split_fields, with_parsed_text
from ledgerwatch.sources.feed import read_uploads
from ledgerwatch.sources.stage_csv import CSV_OPTIONS

SCOPE = ["upload_id"]

# ---------------------------------------------------------------------------
# DuckDB statements over the uploads view: lines, header fields and data fields.

UPLOAD_TEXT_CTE = r"""
WITH files AS (
  SELECT upload_id,
         string_split_regex(regexp_replace(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n$', ''), '\r?\n')
           AS lines
  FROM uploads
),
parsed AS (
  SELECT upload_id, lines,
         list_transform(regexp_extract_all(',' || lines[1], ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                          THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS header
  FROM files
),
named AS (
  SELECT *, list_transform(header, lambda h: replace(lower(regexp_replace(h, '^\s+|\s+$', '', 'g')), ' ', '_'))
              AS names
  FROM parsed
),
data AS (
  SELECT upload_id, header, names, unnest(lines[2:]) AS line, unnest(range(1, len(lines))) AS line_no FROM named
),
fields AS (
  SELECT *, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
              lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                             THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS vals
  FROM data
)
"""

CSV_SCAN_SQL = UPLOAD_TEXT_CTE + """
SELECT upload_id, CAST(line_no AS INTEGER) AS line_no, header[i] AS column_name, nullif(vals[i], '') AS value
FROM (SELECT *, unnest(range(1, len(header) + 1)) AS i FROM fields)
"""

NORMALIZE_COLUMNS_SQL = UPLOAD_TEXT_CTE + """
SELECT upload_id, CAST(position AS INTEGER) AS position, raw_name, name,
       count(*) OVER (PARTITION BY upload_id, name) > 1 AS collides
FROM (SELECT upload_id, unnest(header) AS raw_name, unnest(names) AS name,
             unnest(range(1, len(header) + 1)) AS position FROM named)
"""

UPLOAD_VALIDATION_SQL = UPLOAD_TEXT_CTE + """
SELECT upload_id, len(missing) = 0 AND len(list_distinct(names)) = len(names) AS valid,
       missing AS missing_columns, CAST(len(lines) - 1 AS BIGINT) AS data_lines
FROM (SELECT *, list_sort(list_filter(""" + "[" + ", ".join(f"'{c}'" for c in REQUIRED_COLUMNS) + "]" + """,
                                      lambda r: NOT list_contains(names, r))) AS missing
      FROM named)
"""

UPLOAD_PREVIEW_SQL = UPLOAD_TEXT_CTE + """
SELECT upload_id, CAST(line_no AS INTEGER) AS line_no,
       nullif(vals[list_position(names, 'transactionid')], '') AS transactionid,
       nullif(vals[list_position(names, 'accountid')], '') AS accountid,
       nullif(vals[list_position(names, 'transactionamount')], '') AS transactionamount,
       nullif(vals[list_position(names, 'transactiondate')], '') AS transactiondate
FROM fields WHERE line_no <= 3
"""

UPLOAD_PROFILE_SQL = UPLOAD_TEXT_CTE + """,
cells AS (
  SELECT upload_id, names, CAST(len(lines) - 1 AS BIGINT) AS n,
         unnest(CASE WHEN len(lines) > 1 THEN lines[2:] ELSE [NULL] END) AS line
  FROM named
),
values_ AS (
  SELECT *, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
              lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                             THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS vals
  FROM cells
)
SELECT upload_id, names[i] AS column_name, max(n) AS rows,
       count(*) FILTER (WHERE line IS NOT NULL AND (vals[i] IS NULL OR vals[i] IN ('', 'NA', 'N/A', 'null', 'NaN', 'None')))
         AS nulls
FROM (SELECT *, unnest(range(1, len(names) + 1)) AS i FROM values_)
GROUP BY upload_id, names[i]
"""
UPLOAD_FIELDS = [c for c in FEED_COLUMNS if c not in ("src_file", "ingest_seq", "arrived_at")]


def csv_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upload as rows of (line, header field, text value)."""
    return scan_long(read_uploads(spark, tables_dir), SCOPE)


def header_names(uploads: DataFrame) -> DataFrame:
    """Per upload and header position: the raw and normalised name, and whether it collides."""
    parsed = with_parsed_text(uploads.select("upload_id", "csv_text"))
    zipped = parsed.select("upload_id", "__names", F.posexplode(F.arrays_zip("__header", "__names")).alias("pos", "hn"))
    return zipped.select(
        "upload_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("hn.__header").alias("raw_name"),
        F.col("hn.__names").alias("name"),
        (F.size(F.filter("__names", lambda x: x == F.col("hn.__names"))) > 1).alias("collides"),
    )


def normalize_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each upload's header names as the cleaner normalises them."""
    return header_names(read_uploads(spark, tables_dir))


def validation(uploads: DataFrame) -> DataFrame:
    """Per upload: valid, the sorted missing required names, and the data line count."""
    parsed = with_parsed_text(uploads.select("upload_id", "csv_text"))
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    missing = F.array_sort(F.array_except(required, F.col("__names")))
    distinct = F.size(F.array_distinct("__names")) == F.size("__names")
    return parsed.select(
        "upload_id",
        ((F.size(missing) == 0) & distinct).alias("valid"),
        missing.alias("missing_columns"),
        F.size("__lines").cast("bigint").alias("data_lines"),
    )


def upload_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required-column check of every upload, naming all missing columns at once."""
    return validation(read_uploads(spark, tables_dir))


def upload_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload and normalised column: data lines and empty or missing-token fields."""
    uploads = read_uploads(spark, tables_dir)
    parsed = with_parsed_text(uploads.select("upload_id", "csv_text"))
    lines = parsed.select(
        "upload_id", "__names", F.size("__lines").alias("__n"), F.explode_outer("__lines").alias("__line")
    )
    cells = lines.select(
        "upload_id",
        "__n",
        "__line",
        F.posexplode("__names").alias("__i", "name"),
        split_fields(F.col("__line")).alias("__values"),
    )
    value = F.try_element_at(F.col("__values"), (F.col("__i") + 1).cast("int"))
    is_null = value.isNull() | (value == F.lit("")) | value.isin(*MISSING_TOKENS)
    return cells.groupBy("upload_id", F.col("name").alias("column_name")).agg(
        F.max("__n").cast("bigint").alias("rows"),
        F.count_if(is_null & F.col("__line").isNotNull()).alias("nulls"),
    )


def upload_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three data lines of each upload, four key fields as text."""
    uploads = read_uploads(spark, tables_dir)
    parsed = with_parsed_text(uploads.select("upload_id", "csv_text"))
    first = parsed.select("upload_id", "__names", F.posexplode(F.slice("__lines", 1, 3)).alias("pos", "line"))
    values = split_fields(F.col("line"))
    cols = ["transactionid", "accountid", "transactionamount", "transactiondate"]
    return first.select(
        "upload_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        *[
            F.when(field_by_name(F.col("__names"), values, c) != F.lit(""), field_by_name(F.col("__names"), values, c)).alias(c)
            for c in cols
        ],
    )


def upload_lines(uploads: DataFrame) -> DataFrame:
    """Data lines of the valid uploads in feed shape; file order is line order."""
    valid = validation(uploads).where("valid").select("upload_id")
    chosen = uploads.join(valid, "upload_id", "left_semi").select(
        "upload_id",
        F.coalesce("contamination", F.lit(DEFAULT_CONTAMINATION)).alias("contamination"),
        F.coalesce("zscore_threshold", F.lit(DEFAULT_ZSCORE_THRESHOLD)).alias("zscore_threshold"),
        "csv_text",
    )
    wide = scan_wide(chosen, SCOPE, UPLOAD_FIELDS)
    return wide.withColumnRenamed("line_no", "ingest_seq")


def clean_uploads(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-upload cleaning: returns (complete lines, cleaned rows with account statistics)."""
    complete = drop_missing_core(typed_lines(lines))
    medians = grouped_fill(complete, SCOPE)
    deduped = materialize(add_calendar(apply_grouped_fill(dedup_first(complete, SCOPE), medians, SCOPE)), "upload-deduped")
    return complete, materialize(attach_account_stats(deduped, SCOPE), "upload-cleaned")


def upload_cleaning_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid upload: data lines, core drops, duplicates removed and rows left."""
    uploads = read_uploads(spark, tables_dir)
    lines = materialize(upload_lines(uploads), "upload-lines")
    complete, cleaned = clean_uploads(lines)
    valid = validation(uploads).where("valid").select("upload_id")
    raw = lines.groupBy("upload_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    comp = complete.groupBy("upload_id").agg(F.count(F.lit(1)).alias("__complete"))
    left = cleaned.groupBy("upload_id").agg(F.count(F.lit(1)).alias("rows_left"))
    # A valid file can hold a header and no line.
    counts = valid.join(raw, "upload_id", "left").join(comp, "upload_id", "left").join(left, "upload_id", "left")
    out = counts.fillna(0, ["raw_rows", "__complete", "rows_left"])
    return out.select(
        "upload_id",
        "raw_rows",
        (F.col("raw_rows") - F.col("__complete")).alias("dropped_core"),
        (F.col("__complete") - F.col("rows_left")).alias("duplicates_removed"),
        F.col("rows_left").cast("bigint").alias("rows_left"),
    )


def scored_rows(uploads: DataFrame) -> DataFrame:
    """Whole detection on each valid upload alone, with its own settings; all columns."""
    lines = materialize(upload_lines(uploads), "upload-lines")
    _, cleaned = clean_uploads(lines)
    with_features = materialize(add_features(cleaned, SCOPE), "upload-features")
    rows = with_features.where(complete_features())
    stats = fit_scaler_scoped(rows, SCOPE)
    scaled = scale_scoped(rows, stats, SCOPE)
    inputs = {c: F.col(f"z_{c}") for c in FEATURE_COLUMNS}
    scores = fit_score_scoped(scaled, SCOPE, inputs, "ingest_seq", F.col("contamination"))
    scored = rows.join(scores, [*SCOPE, "ingest_seq"])
    return add_risk(scored, F.col("offset"), F.col("zscore_threshold"))


def score_uploads(uploads: DataFrame) -> DataFrame:
    """The scores, flags and settings of every transaction in valid uploads."""
    return scored_rows(uploads).select(
        "upload_id",
        "transactionid",
        "accountid",
        "transactiondate",
        "transactionamount",
        "amount_zscore",
        "if_score",
        "if_flag",
        "zscore_flag",
        "combined_flag",
        "risk_level",
        "contamination",
        "zscore_threshold",
        "ingest_seq",
    )


SCORE_UPLOAD_COLUMNS = [
    "upload_id",
    "transactionid",
    "accountid",
    "transactiondate",
    "transactionamount",
    "amount_zscore",
    "if_score",
    "if_flag",
    "zscore_flag",
    "combined_flag",
    "risk_level",
]


def score_uploads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rows of every valid upload, each under its own settings."""
    return score_uploads(read_uploads(spark, tables_dir)).select(*SCORE_UPLOAD_COLUMNS)


def upload_risk_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scored upload: settings used, totals per risk level and mean amount."""
    scored = score_uploads(read_uploads(spark, tables_dir))
    return scored.groupBy("upload_id").agg(
        F.first("contamination").alias("contamination"),
        F.first("zscore_threshold").alias("zscore_threshold"),
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("risk_level") == lvl).alias(lvl.lower()) for lvl in RISK_LEVELS],
        F.avg("transactionamount").alias("mean_amount"),
    )


REVIEW_COLUMNS = [
    "upload_id",
    "rank",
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


def upload_review_list(uploads: DataFrame) -> DataFrame:
    """Every High or Medium transaction of each upload, the most anomalous first.

    ``rank`` counts from 1 in each upload by forest score; equal scores are ordered by
    transaction id, a null one first.
    """
    flagged = scored_rows(uploads).where(F.col("risk_level").isin(*REVIEW_LEVELS))
    # An upload is one file of a few thousand lines, so its list fits into a task.
    rank = F.row_number().over(Window.partitionBy(*SCOPE).orderBy("if_score", F.asc_nulls_first("transactionid")))
    return flagged.withColumn("rank", rank).select(*REVIEW_COLUMNS)


def write_review_lists(lists: DataFrame, path: str) -> None:
    """Write each upload's list as one CSV with a header, in rank order, to ``path/upload_id=...``."""
    ordered = lists.repartition("upload_id").sortWithinPartitions("upload_id", "rank")
    ordered.write.mode("errorifexists").partitionBy("upload_id").options(**CSV_OPTIONS).csv(path)


def upload_review_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the review list of every stored upload for download, and return all lists."""
    lists = materialize(upload_review_list(read_uploads(spark, tables_dir)), "review-lists")
    write_review_lists(lists, stage_path(spark, "review-files"))
    return lists
