"""Raw transaction files in CSV form, given by nothing but their path.

Spark reads the files side by side, each from its start to its end, because a line break
may stand inside quotes. A line's place among all files is kept in ``ingest_seq``: file
name first, then line.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.window import Window

from ledgerwatch.operators.cleaning import MissingColumnsError
from ledgerwatch.schema import BUSINESS_COLUMNS, REQUIRED_COLUMNS

#: Spark's row ids count up inside a partition in their lower 33 bits.
ROW_BITS = 33
OPTIONS = {"multiLine": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "mode": "PERMISSIVE"}


class CollidingColumnsError(ValueError):
    """Different headers of a file mean the same column once they are normalised."""

    def __init__(self, names: list[str]):
        self.names = sorted(names)
        super().__init__("header names that collide: " + ", ".join(self.names))


def normalised_header(name: str) -> str:
    """A header name without outer white space, in lower case, with ``_`` for each space."""
    return name.strip().lower().replace(" ", "_")


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """All lines of the CSV files under ``path`` in the shape of the transaction feed.

    Fields are text as written; an empty field is null. Only in a file whose lines end in
    CR and LF, a line break inside quotes becomes a plain LF. Columns that no header names are
    null, and other columns are left out. ``arrived_at`` is the file's time of change.
    Raises ``FileNotFoundError`` without a file, ``CollidingColumnsError`` for headers
    that become equal, and ``MissingColumnsError`` with every required column that is
    missing, all before any line is read. All files need the header of the first; Spark
    fails on one that differs.
    """
    file = F.col("_metadata")
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    files = listed.where(F.col("length") > 0).select(file["file_path"].alias("file_path"), file["file_name"].alias("src_file"))
    first = files.orderBy("src_file", "file_path").first()
    if first is None:
        raise FileNotFoundError(f"no CSV file under {path}")
    header = spark.read.options(**OPTIONS).csv(first.file_path).first()
    names = [(value or "").removeprefix("\ufeff") for value in header]
    plain = [normalised_header(n) for n in names]
    # Columns without a name cannot be asked for, so they may repeat.
    if repeated := [n for n, times in Counter(plain).items() if times > 1 and n]:
        raise CollidingColumnsError([f"{n} ({', '.join(repr(raw) for raw in names if normalised_header(raw) == n)})" for n in repeated])
    if missing := [c for c in REQUIRED_COLUMNS if c not in plain]:
        raise MissingColumnsError(missing)

    schema = StructType([StructField(value or f"_c{i}", StringType()) for i, value in enumerate(header)])
    lines = spark.read.schema(schema).options(**OPTIONS, header="true", enforceSchema="false", recursiveFileLookup="true").csv(path)
    values = {c: F.col(f"`{schema[plain.index(c)].name.replace('`', '``')}`") if c in plain else F.lit(None).cast("string") for c in BUSINESS_COLUMNS}
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    read = lines.select(
        *(F.when(v != "", v).alias(c) for c, v in values.items()),
        file["file_path"].alias("file_path"),
        file["file_modification_time"].cast("timestamp_ntz").alias("arrived_at"),
        row.alias("row"),
    )
    # One short row for each file.
    ranked = files.withColumn("place", F.row_number().over(Window.orderBy("src_file", "file_path")))
    place = F.shiftleft(F.col("place").cast("long"), ROW_BITS) + F.col("row")
    return read.join(ranked, "file_path").select(*BUSINESS_COLUMNS, "src_file", place.alias("ingest_seq"), "arrived_at")
