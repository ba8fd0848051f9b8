"""Content-addressed web archive: every payload is stored once, record headers apart.

``write_archive`` keeps two tables in a folder: ``payloads``, one row per distinct
payload under its SHA-256 digest, and ``headers``, one row per record with the exact
bytes of its WARC and HTTP header blocks and the digest of its payload.
``read_archive`` joins the two, which gives back every original record, and fails if
stored bytes no longer match their digest. ``export_warc`` writes plain WARC files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.llm.common import saved, table
from tabulo.session import output_folder

LINE = "\r\n"

# Base-32 digits of RFC 4648 in the order of the plain digits 0-9, A-V.
PLAIN_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base-32 SHA-1 of a binary column: 160 bits as four groups of eight digits."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), PLAIN_DIGITS, BASE32_DIGITS)


def write_archive(records: DataFrame, folder: str) -> None:
    """Store records (``record_header`` and ``payload``, both binary) in a new folder.

    A null payload is stored as an empty one. Copies of a payload are dropped before
    rows are exchanged, so a payload shared by many records costs one row per task.
    """
    keyed = records.withColumn("payload", F.coalesce("payload", F.lit(b"")))
    keyed = keyed.withColumn("digest", F.sha2("payload", 256))
    keyed.select("digest", "record_header").write.option("compression", "zstd").parquet(f"{folder}/headers")
    payloads = keyed.groupBy("digest").agg(F.first("payload").alias("payload"))
    payloads.write.option("compression", "zstd").parquet(f"{folder}/payloads")


def stored_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The payloads of an archive (``digest``, ``payload``), each checked against its digest."""
    stored = spark.read.parquet(f"{folder}/payloads")
    broken = F.raise_error(F.concat(F.lit("stored payload does not match its digest "), F.col("digest")))
    checked = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(broken.cast("binary"))
    return stored.select("digest", checked.alias("payload"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record as it was written: ``record_header``, ``payload`` and the payload's ``digest``."""
    return spark.read.parquet(f"{folder}/headers").join(stored_payloads(spark, folder), "digest")


def export_warc(records: DataFrame, folder: str) -> None:
    """Write records as gzipped WARC files, one per task: header, payload, two line ends.

    A revisit record names the payload of another record and carries none itself.
    """
    revisit = header_field("WARC-Type") == "revisit"
    body = F.concat("record_header", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    records.select(body.cast("string").alias("value")).write.option("lineSep", LINE * 2).option(
        "compression", "gzip"
    ).text(folder)


def header_field(name: str) -> Column:
    """The value of a field of the WARC header, null where it is absent."""
    head = F.substring_index(F.col("record_header").cast("string"), LINE * 2, 1)
    value = F.regexp_extract(head, rf"(?m)^{name}: ([^\r\n]*)", 1)
    return F.when(value != "", value)


def page_uri(page_id: Column) -> Column:
    """The record id of a page; pages without an id share one."""
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def page_number(field: str) -> Column:
    """The page id in a header field that holds a record id, null for a page without one."""
    digits = F.regexp_extract(header_field(field), r"^<urn:page:(-?\d+)>$", 1)
    return F.when(digits != "", digits).cast("long")


def page_records(pages: DataFrame, captured: str, least_bytes: int = 0) -> DataFrame:
    """WARC records of web pages (``page_id``, ``url``, ``html``): ``record_header`` and ``payload``.

    Of the pages with equal payloads of at least ``least_bytes`` bytes, the one with the
    largest id is a response and the others revisit it; smaller payloads are always
    responses. Null html is an empty payload. Rows that repeat the largest id are all
    responses, and so are pages without an id if no page with their payload has one.
    ``captured`` is the capture time for the records.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("_sha1", base32_sha1(F.col("payload")))
    first = pages.groupBy("_sha1").agg(F.max("page_id").alias("_first"))
    # Ids and digests only: the join must not carry pages, as one payload may be very common.
    ids = saved(pages.select("page_id", "_sha1").distinct().join(first, "_sha1"), "warc_ids")
    other = ids.where(~F.col("page_id").eqNullSafe(F.col("_first"))).select(
        F.col("page_id").alias("_page"), F.col("_sha1").alias("_digest"), "_first"
    )
    same = F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("_sha1") == F.col("_digest"))
    pages = pages.join(other, same, "left")
    size = F.octet_length("payload")
    refers = F.when(size >= least_bytes, F.col("_first"))
    http = F.concat(F.lit(HTTP_HEAD), size.cast("string"), F.lit(LINE * 2))
    # Line ends in an address would start a new header field.
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(refers.isNull(), "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: "), page_uri(F.col("page_id"))),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.lit(f"WARC-Date: {captured}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("_sha1")),
        F.when(refers.isNotNull(), F.concat(F.lit("WARC-Refers-To: "), page_uri(refers))),
        F.when(refers.isNotNull(), F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(
            F.lit("Content-Length: "),
            (F.octet_length(http) + F.when(refers.isNull(), size).otherwise(0)).cast("string"),
        ),
    ]
    header = F.concat(F.concat_ws(LINE, *fields), F.lit(LINE * 2), http)
    return pages.select(header.cast("binary").alias("record_header"), "payload")


def archived_pages(
    spark: SparkSession, tables: str, captured: str = "2024-01-01T00:00:00Z", folder: str | None = None
) -> DataFrame:
    """Archive all pages, write them as WARC files and describe each record that the archive gives back.

    The archive and its ``files`` go to the new folder ``folder``, by default one under
    the shared checkpoint folder.
    """
    folder = folder or output_folder(spark, "warc")
    write_archive(page_records(table(spark, tables, "pages").select("page_id", "url", "html"), captured), folder)
    records = read_archive(spark, folder)
    export_warc(records, f"{folder}/files")
    return records.select(
        page_number("WARC-Record-ID").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        page_number("WARC-Refers-To").alias("refers_to"),
    )
