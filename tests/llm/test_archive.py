import base64
import datetime as dt
import hashlib
import re

from tidewater.llm.archive import header_value, read_records, write_archive

PAGES = [(5, "http://a/", "<p>é</p>"), (3, "http://b/", "<p>é</p>"), (9, "http://c/", None), (7, None, ""), (1, "http://d/\nX: y", "z"),
         (5, "http://a/", "<p>é</p>"), (None, "http://e/", "z")]


def test_round_trip(spark, scratch):
    write_archive(spark.createDataFrame(PAGES, "page_id long, url string, html string"), f"{scratch}/warc")
    records = read_records(spark, f"{scratch}/warc")
    rows = {r.page_id: r for r in records.select("*", header_value(records.header, "WARC-Type").alias("kind"),
                                                 header_value(records.header, "WARC-Refers-To").alias("original")).collect()}
    assert len(rows) == records.count() == 6
    assert {k: (r.kind, r.original) for k, r in rows.items()} == {
        3: ("response", None), 5: ("revisit", "<urn:page:3>"), 7: ("response", None), 9: ("revisit", "<urn:page:7>"),
        1: ("response", None), None: ("revisit", "<urn:page:1>")}
    assert spark.read.parquet(f"{scratch}/warc/payloads").count() == 3
    for page_id, url, html in PAGES:
        payload, row = (html or "").encode(), rows[page_id]
        assert f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}\r\n" in row.header
        body = payload if row.kind == "response" else b""
        assert bytes(row.record) == row.header.encode() + body + b"\r\n\r\n"
        assert f"Content-Length: {len(body)}\r\n" in row.header
        date = re.search(r"WARC-Date: (\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ)\r\n", row.header)[1]
        assert abs(dt.datetime.fromisoformat(date) - dt.datetime.now(dt.UTC)) < dt.timedelta(minutes=10)


def test_empty_table_and_short_payloads(spark, scratch):
    schema = "page_id long, url string, html string"
    write_archive(spark.createDataFrame([], schema), f"{scratch}/none")
    assert read_records(spark, f"{scratch}/none").count() == 0
    write_archive(spark.createDataFrame(PAGES, schema), f"{scratch}/short", min_revisit_bytes=5)
    kinds = read_records(spark, f"{scratch}/short").where("header like '%: revisit%'").select("page_id").collect()
    assert [r.page_id for r in kinds] == [5]
