"""Raw CSV files by path: what a field holds, file order, refused headers, and equal results."""

from __future__ import annotations

import csv
import os

import pytest

from ledgerwatch.operators.cleaning import MissingColumnsError
from ledgerwatch.schema import BUSINESS_COLUMNS, REQUIRED_COLUMNS
from ledgerwatch.sources.csv_files import CollidingColumnsError, read_csv_files

HEADER = [c.capitalize() for c in REQUIRED_COLUMNS]


def write(folder, name, header, rows, encoding="utf-8", end="\n"):
    with open(os.path.join(folder, name), "w", encoding=encoding, newline="") as f:
        csv.writer(f, lineterminator=end).writerows([header, *rows])


def test_fields_arrive_as_written_and_in_file_order(spark, scratch_dir):
    places = [" two  spaces ", 'say "hi", ok', "line\nbreak", "dos\r\nbreak", "", "é漢", '"', "NA"]
    width = len(REQUIRED_COLUMNS)
    rows = [[f"t{i}", *["x"] * (width - 2), place] for i, place in enumerate(places)]
    header = [*(c.upper() for c in REQUIRED_COLUMNS if c != "location"), " Location", "IP Address"]
    for name, part, end in (("b.csv", rows[3:], "\n"), ("a.csv", rows[:3], "\r\n")):
        write(scratch_dir, name, header, [[*r, "1.2.3.4"] for r in part], "utf-8-sig", end)
    read = read_csv_files(spark, scratch_dir)
    assert read.columns == [*BUSINESS_COLUMNS, "src_file", "ingest_seq", "arrived_at"]
    found = read.orderBy("ingest_seq").collect()
    assert [r.transactionid for r in found] == [f"t{i}" for i in range(len(places))]
    assert [r.location for r in found] == [p or None for p in places]
    assert {r.ip_address for r in found} == {"1.2.3.4"} and {r.channel for r in found} == {None}
    assert [r.src_file for r in found] == ["a.csv"] * 3 + ["b.csv"] * 5


def test_bad_headers_and_empty_folders_are_refused(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        read_csv_files(spark, scratch_dir)
    write(scratch_dir, "a.csv", [*HEADER, " LOCATION"], [])
    with pytest.raises(CollidingColumnsError, match="location"):
        read_csv_files(spark, scratch_dir)
    write(scratch_dir, "a.csv", [c for c in HEADER if c not in ("Location", "Accountid")], [])
    with pytest.raises(MissingColumnsError) as error:
        read_csv_files(spark, scratch_dir)
    assert error.value.missing == ["accountid", "location"]
