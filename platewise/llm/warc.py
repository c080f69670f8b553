"""A content-addressed web archive: payloads once, record headers apart.

``write_archive`` stores each distinct payload under its SHA-256 digest, and one exact
header block for each capture. ``records`` puts the original WARC records together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.tables import save, small

HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_BYTES = 1000


def _one_line(text: Column) -> Column:
    """Line ends would end a header field."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def write_archive(pages: DataFrame, path: str, revisit_bytes: int = REVISIT_BYTES, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as ``payloads`` and ``headers`` under ``path``.

    Of equal payloads with at least ``revisit_bytes`` bytes, the page with the largest id
    is a response and the others revisit it; shorter ones are all responses. A null html
    is an empty payload. Rows that repeat an id each get a record.
    """
    body = F.coalesce(F.encode("html", "utf-8"), F.lit(b""))
    pages.select(body.alias("payload")).groupBy(F.sha2("payload", 256).alias("address")).agg(
        F.any_value("payload").alias("payload")).write.option("compression", "zstd").parquet(f"{path}/payloads")
    made = pages.select("page_id", "url", F.sha2(body, 256).alias("address"), F.sha1(body).alias("sha1"), F.octet_length(body).alias("n"))
    first = made.groupBy("address").agg(F.max("page_id").alias("response_id"))
    revisit = (F.col("n") >= revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("response_id"))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), _one_line(F.col("url")), F.lit(f"\r\nWARC-Date: {captured_at}"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("sha1"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                                       "\r\nWARC-Refers-To: <urn:page:"), F.col("response_id").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.lit(len(HTTP)) + F.when(revisit, 0).otherwise(F.col("n"))).cast("string"), F.lit(f"\r\n\r\n{HTTP}"))
    made.join(first, "address").select("page_id", "address", head.alias("header")).write.parquet(f"{path}/headers")


def records(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, record``: the bytes of each WARC record, header, payload and end."""
    headers, payloads = spark.read.parquet(f"{path}/headers"), spark.read.parquet(f"{path}/payloads")
    body = F.when(F.col("header").startswith("WARC/1.1\r\nWARC-Type: revisit"), F.lit(b"")).otherwise(F.col("payload"))
    return headers.join(payloads, "address").select("page_id", F.concat(F.encode("header", "utf-8"), body, F.lit(b"\r\n\r\n")).alias("record"))


def archive_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per record, read from the records as put together again: page_id,
    payload_bytes, payload_digest (SHA-1), record_type, refers_to. A response's payload must
    match the digest in its header; a revisit has the length of the response it repeats."""
    whole = records(spark, path)
    head = F.substring_index(F.col("record").cast("string"), "\r\n\r\n", 1)
    field = lambda name, value: F.nullif(F.regexp_extract("head", f"\r\n{name}: {value}\r\n", 1), F.lit(""))
    before = F.octet_length("head") + len("\r\n\r\n" + HTTP)
    payload = F.substring("record", before + 1, F.octet_length("record") - before - len("\r\n\r\n"))
    read = whole.withColumn("head", head).select(
        "page_id", field("WARC-Type", "(\\w+)").alias("record_type"), field("WARC-Payload-Digest", "sha1:(\\w+)").alias("payload_digest"),
        field("WARC-Refers-To", "<urn:page:(.*?)>").cast(whole.schema["page_id"].dataType).alias("refers_to"), payload.alias("payload"))
    intact = F.assert_true((F.col("record_type") == "revisit") | (F.sha1("payload") == F.col("payload_digest")), "a payload does not match its digest")
    index = save(read.where(intact.isNull()).withColumn("n", F.octet_length("payload").cast("long")).drop("payload"), "archive-records")
    sizes = save(index.where("record_type = 'response'").select(F.col("payload_digest").alias("of"), F.col("n").alias("payload_bytes")).distinct(), "payload-sizes")
    return index.join(small(sizes), F.col("payload_digest") == F.col("of")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
