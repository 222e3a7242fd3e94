"""Cleaning: typing, core-field filter, median fill, type spelling, first-copy dedup.

The steps run in a fixed order. Medians are taken over complete lines before
duplicate removal, so a line delivered twice weighs twice in them. Every step
can be scoped to independent data sets (for example one per uploaded file) by
passing ``scope`` columns; aggregates then never mix data sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.calendar import calendar_columns
from ledgerwatch.functions.parsing import empty_to_null, normalize_type, parse_number, parse_timestamp
from ledgerwatch.operators.joins import split_by_keys
from ledgerwatch.operators.quantiles import exact_quantiles, grouped_exact_quantiles
from ledgerwatch.schema import FILLED_COLUMNS, NUMERIC_COLUMNS, REQUIRED_COLUMNS
from ledgerwatch.session import materialize


class MissingColumnsError(ValueError):
    """Raised before any work when required columns are absent."""

    def __init__(self, missing: list[str]):
        self.missing = sorted(missing)
        super().__init__("missing required columns: " + ", ".join(self.missing))


def check_required_columns(df: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> None:
    """Raise one error naming every required column the table lacks."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(missing)


def typed_lines(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Type every raw line: empty text is null, dates and numbers are parsed.

    Text columns other than the parsed ones are kept as written. With
    ``keep_raw`` the original text of the parsed columns is kept as ``raw_*``.
    """
    check_required_columns(raw)
    parsed = {"transactiondate": parse_timestamp, **{c: parse_number for c in NUMERIC_COLUMNS}}
    cols = []
    for name, dtype in raw.dtypes:
        c = F.col(name)
        if name in parsed or name == "transactiontype":
            if keep_raw:
                cols.append(F.col(name).alias(f"raw_{name}"))
            # Empty text never parses and normalises to null, so no extra guard.
            c = parsed[name](c) if name in parsed else normalize_type(c)
        elif dtype == "string":
            c = empty_to_null(c)
        cols.append(c.alias(name))
    return raw.select(*cols)


def core_present():
    """True when date, amount and account are all present."""
    return (
        F.col("transactiondate").isNotNull()
        & F.col("transactionamount").isNotNull()
        & F.col("accountid").isNotNull()
    )


def drop_missing_core(lines: DataFrame) -> DataFrame:
    """Keep lines with a parsed date, a parsed amount and a non-empty account."""
    return lines.where(core_present())


def fill_medians(complete: DataFrame) -> dict[str, float | None]:
    """Exact medians of duration, login attempts and balance over complete lines."""
    q = exact_quantiles(complete, FILLED_COLUMNS, [0.5])
    return {c: q[c][0] for c in FILLED_COLUMNS}


def apply_fill(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Fill nulls of the median-filled columns with their median."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(medians[c]).cast("double")) for c in FILLED_COLUMNS}
    )


def grouped_fill(complete: DataFrame, scope: list[str]) -> DataFrame:
    """Per-scope medians as a DataFrame with ``median_{col}`` columns."""
    q = grouped_exact_quantiles(complete, scope, FILLED_COLUMNS, [0.5])
    return q.select(*scope, *[F.col(f"{c}_q0").alias(f"median_{c}") for c in FILLED_COLUMNS])


def apply_grouped_fill(df: DataFrame, medians: DataFrame, scope: list[str]) -> DataFrame:
    joined = df.join(medians, scope, "left")
    return joined.withColumns(
        {c: F.coalesce(F.col(c), F.col(f"median_{c}")) for c in FILLED_COLUMNS}
    ).drop(*[f"median_{c}" for c in FILLED_COLUMNS])


def dedup_first(df: DataFrame, scope: list[str] = (), order_col: str = "ingest_seq") -> DataFrame:
    """Keep the first line in file order per transaction id; null ids are one id.

    Uses a minimum over ``(order, row)`` structs, which Spark pre-aggregates on
    the map side, so a heavily repeated id never gathers its copies in one task.
    Lines that share the order value are exact copies, so the choice is
    deterministic.
    """
    keys = [*scope, "transactionid"]
    rest = [c for c in df.columns if c not in keys and c != order_col]
    packed = df.groupBy(*keys).agg(F.min(F.struct(order_col, *rest)).alias("__first"))
    return packed.select(*keys, *[F.col(f"__first.{c}").alias(c) for c in [order_col, *rest]]).select(
        *df.columns
    )


def dedup_stored(lines: DataFrame) -> DataFrame:
    """``dedup_first`` of a stored table, shuffling only the ids and the rows whose id comes again.

    Nearly every row of a feed is the only one with its id. It stays where it is, and only
    the first copies of the others are stored again.
    """
    repeated = lines.groupBy("transactionid").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    again, single = split_by_keys(lines, repeated, ["transactionid"])
    return single.unionByName(materialize(dedup_first(again), "first-copies"))


def add_calendar(df: DataFrame) -> DataFrame:
    """Hour, weekday (Monday 0), day name, month, weekend and night flags."""
    return df.withColumns(calendar_columns(F.col("transactiondate")))


def clean(raw: DataFrame, medians: dict[str, float | None] | None = None) -> tuple[DataFrame, dict]:
    """Typed, complete, median-filled, first-copy rows with calendar columns.

    Returns the cleaned rows and the medians used.
    """
    # Parsed once and stored: the medians and the dedup both read this copy.
    complete = materialize(drop_missing_core(typed_lines(raw)), "lines")
    if medians is None:
        medians = fill_medians(complete)
    cleaned = add_calendar(apply_fill(dedup_stored(complete), medians))
    return cleaned, medians


def clean_scoped(raw: DataFrame, scope: list[str]) -> DataFrame:
    """``clean`` for many independent data sets at once, one per ``scope`` value."""
    complete = drop_missing_core(typed_lines(raw))
    medians = grouped_fill(complete, scope)
    deduped = dedup_first(complete, scope)
    return add_calendar(apply_grouped_fill(deduped, medians, scope))
