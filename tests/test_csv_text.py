"""CSV text parsing of uploaded files."""

from __future__ import annotations

from ledgerwatch.plans.upload_jobs import header_names, validation
from ledgerwatch.sources.csv_text import scan_long

# A made-up statement file: BOM, CRLF line ends, a quoted field with a comma
# and doubled quotes, a short line, a repeated line and a final line end.
TEXT = (
    "﻿ TransactionID ,AccountID,Notes,Amount\r\n"
    'T1,A1,"paid ""as agreed"", see receipt",10.5\r\n'
    "T2,A1\r\n"
    "T2,A1\r\n"
)


def test_scan_long_rules(spark):
    files = spark.createDataFrame([(1, TEXT)], "upload_id long, csv_text string")
    rows = {(r["line_no"], r["column_name"]): r["value"] for r in scan_long(files, ["upload_id"]).collect()}
    assert rows[(1, "Notes")] == 'paid "as agreed", see receipt'
    assert rows[(1, " TransactionID ")] == "T1"
    assert rows[(2, "Notes")] is None and rows[(3, "Amount")] is None
    assert max(k[0] for k in rows) == 3


def test_headers_and_validation(spark):
    files = spark.createDataFrame([(1, TEXT), (2, "TransactionID,transactionid\n")], "upload_id long, csv_text string")
    names = {(r["upload_id"], r["position"]): (r["name"], r["collides"]) for r in header_names(files).collect()}
    assert names[(1, 1)] == ("transactionid", False) and names[(2, 2)] == ("transactionid", True)
    v = {r["upload_id"]: r for r in validation(files).collect()}
    assert not v[1]["valid"] and "transactionamount" in v[1]["missing_columns"] and v[1]["data_lines"] == 3
    assert v[1]["missing_columns"] == sorted(v[1]["missing_columns"])
    assert v[2]["data_lines"] == 0


def test_quoted_line_starting_with_empty_field(spark):
    from pyspark.sql import functions as F

    from ledgerwatch.sources.csv_text import split_fields

    df = spark.createDataFrame([(',A,"x, ""y""",,',), ("a,b,",), ("",)], "line string")
    got = [r[0] for r in df.select(split_fields(F.col("line"))).collect()]
    assert got == [["", "A", 'x, "y"', "", ""], ["a", "b", ""], [""]]
