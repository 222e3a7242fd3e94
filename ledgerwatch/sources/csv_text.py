"""Reading whole CSV files held as text, one file per row.

Uploaded statements arrive as the full text of a CSV file. Splitting into
lines, fields and header names is done with Spark's string and array
functions on the file's own row, so files are parsed in parallel with no
shuffle and no per-row Python.

Rules: a leading byte-order mark is ignored; lines end in LF or CRLF and a
final line end adds no line; fields are comma-separated; a field in double
quotes may hold commas, and a doubled quote inside stands for one quote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.parsing import missing_token_to_null, normalize_header_name

# One field after its leading comma: a quoted run (with doubled quotes inside)
# or anything up to the next comma. Lines get a comma in front, so no match is
# ever empty.
FIELD_PATTERN = r',("(?:[^"]|"")*"|[^,]*)'


def file_lines(text: Column) -> Column:
    """The lines of a file's text: BOM dropped, final line end ignored."""
    body = F.regexp_replace(text, r"^\x{FEFF}", "")
    body = F.regexp_replace(body, r"\r?\n\z", "")
    return F.split(body, r"\r?\n")


def split_fields(line: Column) -> Column:
    """The unquoted fields of one CSV line.

    Lines without a quote character (most of them) are split natively; the
    rest go through the quoted-field pattern.
    """
    plain = F.split(line, ",", -1)
    return F.when(F.instr(line, '"') == 0, plain).otherwise(_quoted_fields(line))


def _quoted_fields(line: Column) -> Column:
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def with_parsed_text(files: DataFrame, text_col: str = "csv_text") -> DataFrame:
    """Add ``__header`` (raw names), ``__names`` (normalised) and ``__lines`` (data lines)."""
    lines = file_lines(F.col(text_col))
    parsed = files.withColumn("__all", lines)
    parsed = parsed.withColumn("__header", split_fields(F.col("__all")[0]))
    parsed = parsed.withColumn("__lines", F.slice(F.col("__all"), 2, F.greatest(F.size("__all") - 1, F.lit(0))))
    parsed = parsed.withColumn("__names", F.transform("__header", lambda h: normalize_header_name(h)))
    return parsed.drop("__all")


def scan_long(files: DataFrame, key_cols: list[str], text_col: str = "csv_text") -> DataFrame:
    """One row per file, data line and header field: ``key, line_no, column_name, value``.

    ``value`` is the field text unchanged, null when empty; a short line gives
    nulls for the missing fields.
    """
    parsed = with_parsed_text(files.select(*key_cols, text_col), text_col)
    lines = spread(parsed.select(*key_cols, "__header", F.posexplode("__lines").alias("__pos", "__line")))
    fields = lines.select(
        *key_cols,
        (F.col("__pos") + 1).cast("int").alias("line_no"),
        F.posexplode(F.arrays_zip(F.col("__header").alias("h"), split_fields(F.col("__line")).alias("v"))).alias(
            "__i", "__hv"
        ),
        F.size("__header").alias("__width"),
    )
    fields = fields.where(F.col("__i") < F.col("__width"))
    return fields.select(
        *key_cols,
        "line_no",
        F.col("__hv.h").alias("column_name"),
        F.when(F.col("__hv.v") != F.lit(""), F.col("__hv.v")).alias("value"),
    )


def spread(lines: DataFrame) -> DataFrame:
    """Spread exploded lines evenly before field parsing.

    Files differ in size by three orders of magnitude, and a few large files
    read as one partition would otherwise be parsed by one task.
    """
    return lines.repartition(lines.sparkSession.sparkContext.defaultParallelism)


def field_by_name(names: Column, values: Column, name: str) -> Column:
    """A line's field under the first header whose normalised name is ``name``; null if absent."""
    pos = F.array_position(names, F.lit(name))
    return F.when(pos > 0, F.try_element_at(values, pos.cast("int")))


def scan_wide(files: DataFrame, key_cols: list[str], columns: list[str], text_col: str = "csv_text") -> DataFrame:
    """One row per file and data line, one text column per wanted normalised name.

    Empty fields and the usual missing-value tokens read as null. ``line_no``
    counts data lines from 1 in file order.
    """
    parsed = with_parsed_text(files, text_col)
    keep = [c for c in files.columns if c != text_col]
    lines = spread(parsed.select(*keep, "__names", F.posexplode("__lines").alias("__pos", "__line")))
    values = split_fields(F.col("__line"))
    return lines.select(
        *keep,
        (F.col("__pos") + 1).cast("long").alias("line_no"),
        *[missing_token_to_null(field_by_name(F.col("__names"), values, c)).alias(c) for c in columns],
    )
