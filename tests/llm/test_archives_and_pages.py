import gzip
import time
from ledgerwatch.llm.warc import quarantined, read_archives, salvage, write_archives


def record(i, payload=b"text"):
    return b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (i, len(payload), payload)


def test_salvage_recovers_records_after_damage():
    # Made-up damage: a cut record, loose bytes, a broken compressed member and a wrong length.
    member = gzip.compress(record(3))
    parts = [record(1), record(2)[:-9], record(4), b"noise", member, member[:20] + b"\0" + member[21:], gzip.compress(record(5, b"")), record(6).replace(b": 4", b": 5"), record(7), b"end"]
    data = b"".join(parts)
    found = list(salvage(data))
    assert [r["record_id"][7:-1] for r in found if r["kind"] == "record"] == ["1", "4", "3", "5", "7"]
    assert b"".join(data[r["offset"] : r["offset"] + r["length"]] for r in found) == data
    assert [data[r["offset"] : r["offset"] + r["length"]] for r in found if r["kind"] == "gap"] == [parts[i] for i in (1, 3, 5, 7, 9)]


def test_archives_come_back_whole_with_revisits(spark, tmp_path):
    html = "<p>é</p>\r\n\r\nWARC/1.1\r\n"
    rows = [(1, "http://a/ b", html), (2, None, html), (3, "http://c", None), (4, "http://d", ""), (5, "http://e", "x"), (5, "http://e", "x"), (None, None, "alone")]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/new")
    found = read_archives(spark, f"{tmp_path}/new")
    assert quarantined(found).count() == 0
    got = sorted((r.record_id, r.record_type, r.refers_to, r.payload.decode(), r.payload_bytes) for r in found.collect())
    assert got == [
        ("<urn:page:1>", "revisit", "<urn:page:2>", "", len(html.encode())),
        ("<urn:page:2>", "response", None, html, len(html.encode())),
        ("<urn:page:3>", "revisit", "<urn:page:4>", "", 0),
        ("<urn:page:4>", "response", None, "", 0),
        ("<urn:page:5>", "response", None, "x", 1),
        ("<urn:page:5>", "response", None, "x", 1),
        ("<urn:page:none>", "response", None, "alone", 5),
    ]


def test_a_record_with_a_very_long_url_comes_back(spark, tmp_path):
    url = "data:text/plain," + "x" * 200_000
    write_archives(spark.createDataFrame([(1, url, "long"), (2, "http://a/", "short")], "page_id long, url string, html string"), f"{tmp_path}/new")
    found = read_archives(spark, f"{tmp_path}/new").collect()
    assert {(r.kind, r.target_uri, r.payload.decode()) for r in found} == {("record", url, "long"), ("record", "http://a/", "short")}
