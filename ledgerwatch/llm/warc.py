"""Write pages as WARC archives and read archives back, damaged ones included.

The reader checks every record: its framing, its length and its payload digest. After a
failed check it searches for the next valid start of a record, a version line or a
compressed member, and goes on from there. The bytes in between come back as a
quarantined gap with the reason, so nothing disappears silently.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators.joins import skew_safe_lookup
from ledgerwatch.session import stage_path

#: Ends every record, and so separates the lines of Spark's text writer.
RECORD_END = "\r\n\r\n"
#: Records in one archive, at most; at 100 kB a page, archives stay below 200 MB.
RECORDS_PER_ARCHIVE = 2_000
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

SALVAGED = (
    "archive string, offset long, length long, kind string, reason string, record_type string, record_id string, "
    "target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def base32(digits: str) -> Column:
    """The upper-case base32 form of 40 hexadecimal digits."""
    # Ten digits are 40 bits, or eight letters.
    parts = F.transform(F.array(*map(F.lit, range(1, 41, 10))), lambda i: F.conv(F.substring(digits, i, F.lit(10)), 16, 10).cast("long"))
    return F.array_join(F.flatten(F.transform(parts, lambda part: F.transform(F.array(*map(F.lit, range(35, -1, -5))), lambda k: F.get(F.array(*map(F.lit, BASE32)), F.call_function("shiftright", part, k).bitwiseAND(F.lit(31)).cast("int"))))), "")


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) to a new folder.

    The payload is the html in UTF-8, empty if null. Of the pages with equal payloads,
    the one with the largest id is written as a response, and the others as revisits
    that refer to it and hold no copy. Repeated rows of that page are responses too, and
    so is a page without an id that no other page equals.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    groups = pages.groupBy("digest").agg(F.count("*").alias("copies"), F.max("page_id").alias("original")).where("copies > 1")
    known = skew_safe_lookup(pages, groups, ["digest"], "copies")
    revisit = (F.col("copies") > 1) & F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit(RECORD_END))
    body = F.when(F.col("revisit"), answer).otherwise(F.concat(answer, F.col("payload").cast("string")))
    uri = F.regexp_replace("url", r"[\x00-\x20]", "")

    def record_id(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("none")), F.lit(">"))

    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_id("page_id")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32("digest")),
        F.when(F.col("revisit"), F.concat(F.lit(f"WARC-Profile: {IDENTICAL}\r\nWARC-Refers-To: "), record_id("original"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("body").cast("string")),
    )
    records = known.withColumn("revisit", F.coalesce(revisit, F.lit(False))).withColumn("body", body)
    records.select(F.concat(head, F.lit(RECORD_END), F.col("body")).alias("value")).write.option("lineSep", RECORD_END).option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path)


def _parsed(data: bytes, at: int) -> tuple[int, dict]:
    """(end, fields) of the record at ``at``; raises ``ValueError`` with the failed check."""
    if not re.compile(rb"WARC/1\.\d\r\n").match(data, at):
        raise ValueError("no version line")
    # A header can have any length. Stopping at the next version line keeps the search linear in damaged archives.
    stop = re.compile(rb"\r\n\r\n|WARC/1\.\d\r\n(?!\r\n)").search(data, at + 1)
    if not stop:
        raise ValueError("header without an end")
    if stop[0] != b"\r\n\r\n":
        raise ValueError("header runs into the next record")
    head_end = stop.start()
    lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    head = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
    size = head.get("content-length", "")
    if not (size.isascii() and size.isdigit()):
        raise ValueError("no content length")
    start, end = head_end + 4, head_end + 4 + int(size)
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("wrong content length")
    payload, payload_bytes = data[start:end], end - start
    if head.get("content-type", "").startswith("application/http"):
        answer, _, payload = payload.partition(b"\r\n\r\n")
        told = re.search(rb"(?i)\ncontent-length: *(\d+)", answer)
        payload_bytes = int(told[1]) if told else len(payload)
    digest = head.get("warc-payload-digest", "").removeprefix("sha1:")
    kind = head.get("warc-type", "")
    if kind != "revisit":
        own = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if digest and digest != own:
            raise ValueError("wrong payload digest")
        digest, payload_bytes = own, len(payload)
    return end + 4, {
        "kind": "record",
        "record_type": kind,
        "record_id": head.get("warc-record-id"),
        "target_uri": head.get("warc-target-uri"),
        "refers_to": head.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": payload_bytes,
        "payload": payload,
    }


def _member(data: bytes, at: int) -> tuple[int, bytes]:
    """(end, content) of the compressed member at ``at``."""
    reader, parts, now = zlib.decompressobj(31), [], at
    while not reader.eof:
        if now >= len(data):
            raise ValueError("compressed member without an end")
        parts.append(reader.decompress(data[now : now + 65536]))
        now += 65536
    return min(now, len(data)) - len(reader.unused_data), b"".join(parts)


def salvage(data: bytes) -> Iterator[dict]:
    """Every valid record of an archive's bytes, and the gaps between them, in order.

    Records lie one after the other, plain or each in a gzip member of its own.
    """
    at, gap, reason = 0, None, None
    starts = re.compile(rb"WARC/1\.\d\r\n|\x1f\x8b\x08")
    while at < len(data):
        try:
            if data.startswith(b"\x1f\x8b", at):
                end, content = _member(data, at)
                inner, record = _parsed(content, 0)
                if inner != len(content):
                    raise ValueError("more than a record in a compressed member")
            else:
                end, record = _parsed(data, at)
        except (ValueError, zlib.error) as error:
            if gap is None:
                gap, reason = at, str(error)
            found = starts.search(data, at + 1)
            at = found.start() if found else len(data)
            continue
        if gap is not None:
            yield {"kind": "gap", "offset": gap, "length": at - gap, "reason": reason}
            gap = None
        yield record | {"offset": at, "length": end - at}
        at = end
    if gap is not None:
        yield {"kind": "gap", "offset": gap, "length": len(data) - gap, "reason": reason}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records and quarantined gaps of the archives in a folder.

    ``kind`` is ``record`` or ``gap``; a gap has its archive, offset, length and reason,
    and no other column. A revisit has an empty payload, and the digest and length
    of the one it stands for. Each archive is read by one task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [
                *((n, pa.string() if n == "archive" else pa.int64()) for n in ("archive", "offset", "length")),
                *((n, pa.string()) for n in ("kind", "reason", "record_type", "record_id", "target_uri", "refers_to", "payload_digest")),
                ("payload_bytes", pa.int64()),
                ("payload", pa.binary()),
            ]
        )
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows, size = [], 0
                for row in salvage(content.as_py()):
                    rows.append(row | {"archive": name.as_py()})
                    size += row["length"]
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, SALVAGED)


def quarantined(salvaged: DataFrame) -> DataFrame:
    """The log of byte gaps that no valid record covers."""
    return salvaged.where("kind = 'gap'").select("archive", "offset", "length", "reason")


def archive_report(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page, read the archives back, and tell what each page's record holds."""
    path = stage_path(spark, "archives")
    write_archives(spark.read.parquet(f"{tables}/pages.parquet"), path)

    def page(record: str) -> Column:
        return F.regexp_extract(record, r"<urn:page:(-?\d+)>", 1).try_cast("long")

    records = read_archives(spark, path).where("kind = 'record'")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
