"""Web archive with content addressing: payload bytes stored once, record headers apart.

``write_archive`` keeps two tables below a folder: ``payloads`` holds each distinct payload
once under its SHA-256 digest, ``records`` holds one WARC/1.1 header per page.
``read_records`` joins them back into whole WARC records, and checks every payload
against both its digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CRLF = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32, as WARC digests are written."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substr(digest, F.lit(1 + 10 * k), F.lit(10)), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _headers(*fields: tuple[str, Column]) -> Column:
    """Header lines, ended by an empty line; a field whose value is null is left out."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(_CRLF)) for name, value in fields]
    return F.concat(F.lit(f"WARC/1.1{_CRLF}"), *[F.coalesce(line, F.lit("")) for line in lines], F.lit(_CRLF))


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html", min_revisit_bytes: int = 0) -> None:
    """Write ``pages`` as an archive below ``folder``, which must not exist yet.

    The payload is the page in UTF-8; a null page is an empty payload.  Of the pages with
    equal payloads the one with the smallest id becomes a response and the others revisit it;
    payloads shorter than ``min_revisit_bytes`` are always responses.  Rows repeated
    with the same id and payload are one record.  A null id sorts last, as record ``unknown``.
    Records carry the time at which the archive is written, in UTC.
    """
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"),
                        F.regexp_replace(F.col(url_col), "[\r\n]", " ").alias("url"), payload.alias("payload"))
    keyed = rows.select("page_id", "url", F.sha2("payload", 256).alias("content"),
                        base32_sha1(F.col("payload")).alias("sha1"),
                        F.octet_length("payload").cast("bigint").alias("payload_bytes"))
    spark = pages.sparkSession
    # first() takes any of a group's payloads: they are equal
    (rows.groupBy(F.sha2("payload", 256).alias("content")).agg(F.first("payload").alias("payload"))
     .write.parquet(f"{folder}/payloads"))
    keyed.write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index").dropDuplicates(["page_id", "content"])
    first = index.groupBy("content").agg(F.min("page_id").alias("original"))
    revisits = (F.col("payload_bytes") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("original"))
    urn = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("unknown")), F.lit(">"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    header = _headers(
        ("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        ("WARC-Date", now),
        ("WARC-Record-ID", urn(F.col("page_id"))),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        ("WARC-Refers-To", F.when(revisits, urn(F.col("original")))),
        ("WARC-Profile", F.when(revisits, F.lit(REVISIT_PROFILE))),
        ("WARC-Payload-Length", F.col("payload_bytes").cast("string")),
        ("Content-Length", F.when(revisits, "0").otherwise(F.col("payload_bytes").cast("string"))))
    (index.join(first, "content")
     .select("page_id", header.alias("header"), F.when(~revisits, F.col("content")).alias("content"))
     .write.parquet(f"{folder}/records"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Whole records of the archive in ``folder``: page_id, header, payload, record.

    ``record`` is the exact byte string of the WARC record.  A revisit has no payload.
    A payload that is missing or differs from its digests raises an error.
    """
    records = spark.read.parquet(f"{folder}/records")
    payloads = spark.read.parquet(f"{folder}/payloads").withColumnRenamed("content", "stored")
    joined = records.join(payloads, F.col("content") == F.col("stored"), "left")
    whole = F.col("content").isNull() | (
        (F.sha2("payload", 256) == F.col("content"))
        & F.col("header").contains(F.concat(F.lit("sha1:"), base32_sha1(F.col("payload")))))
    checked = F.when(F.coalesce(whole, F.lit(False)), F.col("header")).otherwise(
        F.raise_error(F.lit("a payload in the archive is missing or damaged")))
    return joined.select("page_id", checked.alias("header"), "payload").withColumn(
        "record", F.concat(F.encode("header", "UTF-8"), F.coalesce("payload", F.lit(b"")),
                           F.encode(F.lit(_CRLF * 2), "UTF-8")))


def header_value(header: Column, name: str) -> Column:
    """Value of field ``name``, or null where the header has no such field."""
    return F.nullif(F.regexp_extract(header, rf"\r\n{name}: ([^\r\n]*)\r\n", 1), F.lit(""))
