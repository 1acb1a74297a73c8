"""A content-addressed web archive: each payload is stored once, each record's header on its own.

Payloads are kept under their SHA-256 digest. The header block of every WARC record stays exactly as written, so
the original records come back by joining headers and payloads. Of records with the same longer payload the first
is a response and the others are revisits that refer to it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.scratch import Scratch, table

BREAK = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Archive(NamedTuple):
    """`headers` (header, digest) has a row per record; `payloads` (digest, payload) one per distinct payload."""

    headers: DataFrame
    payloads: DataFrame


def _header(page_id: Column, url: Column, digest: Column, length: Column, first_id: Column) -> Column:
    """The header block of a record; `first_id` names the response that a revisit refers to, else it is null."""
    revisit = first_id.isNotNull()
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"))
    lines = [
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), page_id, F.lit(">"))),
        line("WARC-Target-URI", F.regexp_replace(url, r"[\r\n]", " ")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)),
        F.when(revisit, line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), first_id, F.lit(">")))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, 0).otherwise(length)),
    ]
    return F.concat_ws(BREAK, *lines)


def write_archive(pages: DataFrame, scratch: Scratch, least_bytes: int = 100) -> Archive:
    """Archive `pages` (page_id, url, html) and return the written tables.

    Payloads of under `least_bytes` bytes are never revisits. Null html is an empty payload; a null page id or url
    leaves its header line out. Repeated rows are records of their own: they refer to the page id they share.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    content = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    index = scratch.write(content.select("page_id", "url", "digest", F.octet_length("payload").alias("length")))
    first = scratch.write(index.groupBy("digest").agg(F.min("page_id").alias("first_id")))
    is_revisit = (F.col("length") >= least_bytes) & (F.col("page_id") != F.col("first_id"))
    header = _header(F.col("page_id"), F.col("url"), F.col("digest"), F.col("length"), F.when(is_revisit, F.col("first_id")))
    headers = scratch.write(index.join(first, "digest").select(header.alias("header"), "digest"))
    # Copies are dropped within each task before payloads move, and they move once.
    payloads = scratch.write(content.select("digest", "payload").dropDuplicates(["digest"]))
    return Archive(headers, payloads)


def verified(payloads: DataFrame) -> DataFrame:
    """`digest, payload_bytes` of the stored payloads; a payload that does not match its digest stops the job."""
    actual = F.sha2("payload", 256)
    checked = F.when(actual == F.col("digest"), actual).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest")))
    return payloads.select(checked.alias("digest"), F.octet_length("payload").cast("long").alias("payload_bytes"))


def records(archive: Archive) -> DataFrame:
    """The original records: `header, payload` per record, revisits with the payload they refer to."""
    return archive.headers.join(archive.payloads, "digest").select("header", "payload")


def export(archive: Archive, path: str) -> None:
    """Write the records as standard WARC files: revisits are without payload, as their header says."""
    is_revisit = F.col("header").contains(f"{BREAK}WARC-Type: revisit{BREAK}")
    body = F.when(is_revisit, "").otherwise(F.decode("payload", "UTF-8"))
    text = records(archive).select(F.concat("header", F.lit(BREAK * 2), body).alias("value"))
    text.write.option("lineSep", BREAK * 2).text(path)


def _field(name: str) -> Column:
    """The value of a header line; only line feeds end lines, as other separators can stand in a URL."""
    found = F.regexp_extract("header", rf"(?md)^{name}: (?:<urn:page:|sha256:)?([^>\r\n]*)", 1)
    return F.when(found != "", found)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all `pages`, read the archive back, and list each record's payload and type."""
    pages = table(spark, root, "pages")
    archive = write_archive(pages, Scratch(spark, "archive"))
    kind = pages.schema["page_id"].dataType
    return archive.headers.join(verified(archive.payloads), "digest").select(
        _field("WARC-Record-ID").cast(kind).alias("page_id"),
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        _field("WARC-Type").alias("record_type"),
        _field("WARC-Refers-To").cast(kind).alias("refers_to"),
    )
