"""A content-addressed WARC archive: each payload once by its SHA-256, record headers apart, records by joining them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrate.llm.common import read
from newsrate.session import new_folder

SMALLEST_SHARED = 100  # payloads of fewer bytes are too small to refer to
CRLF = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(*lines: tuple[str, Column | str]) -> Column:
    """Header lines, each left out if its value is null, and the empty line that ends them."""
    parts = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value.cast("string"), F.lit(CRLF)) for name, value in lines]
    return F.concat(F.concat_ws("", *parts), F.lit(CRLF))


def record_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Archive every page (``page_id, url, html``) in two Parquet tables under ``folder``.

    ``payloads`` holds each distinct payload once, by digest. ``records`` holds each record's exact
    header block. Of pages with equal payloads of at least 100 bytes, that with the smallest id is a
    response and the others are revisits of it. A null html is an empty payload. Pages without an id,
    and repeated rows, get a record each. Line ends in a URL are percent-encoded.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    full = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    full.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{folder}/payloads")

    records = full.select("page_id", "url", "digest", F.octet_length("payload").cast("long").alias("n"))
    firsts = records.filter(F.col("n") >= SMALLEST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"))
    revisit = F.col("first").isNotNull() & (F.col("page_id").isNull() | (F.col("page_id") != F.col("first")))
    kind = F.when(revisit, "revisit").otherwise("response")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}"), _header(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("n"))))
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    warc = F.concat(F.lit(f"WARC/1.1{CRLF}"), _header(
        ("WARC-Type", F.col("kind")),
        ("WARC-Record-ID", record_uri(F.col("page_id"))),
        ("WARC-Date", captured_at),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Refers-To", F.when(F.col("kind") == "revisit", record_uri(F.col("first")))),
        ("WARC-Profile", F.when(F.col("kind") == "revisit", PROFILE)),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", F.octet_length("http") + F.when(F.col("kind") == "revisit", 0).otherwise(F.col("n"))),
    ))
    headed = records.join(firsts, "digest", "left").withColumn("kind", kind).withColumn("http", http)
    headed.select("page_id", "digest", F.encode(F.concat(warc, "http"), "UTF-8").alias("header")).write.parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: its header, its full payload, and what they say.

    Returns ``page_id, header, payload, payload_bytes, payload_digest, record_type, refers_to``. Length
    and digest are computed again from the stored bytes; a payload that no longer has the digest it is
    stored under ends the job. Payload bytes are only moved if the caller uses them.
    """
    payloads = spark.read.parquet(f"{folder}/payloads")
    found = F.sha2("payload", 256)
    checked = F.when(found == F.col("digest"), found).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest")))
    payloads = payloads.select("digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"), checked.alias("payload_digest"))
    header = F.decode("header", "UTF-8")
    refers = F.regexp_extract(header, r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>\r\n", 1)
    return spark.read.parquet(f"{folder}/records").join(payloads, "digest").select(
        "page_id", "header", "payload", "payload_bytes", "payload_digest",
        F.regexp_extract(header, r"\r\nWARC-Type: (\w+)\r\n", 1).alias("record_type"),
        F.when(refers != "", refers.try_cast("long")).alias("refers_to"),
    )


def record_bytes() -> Column:
    """The original record: header, payload unless it is a revisit, and the two line ends that close it."""
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return F.concat("header", body, F.lit(b"\r\n\r\n"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, then list their records as read back."""
    folder = new_folder(spark, "archive")
    write_archive(read(spark, sf_dir, "pages"), folder)
    return read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
