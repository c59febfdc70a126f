"""Web archives in which repeated payloads are stored once.

Pages become WARC 1.1 records. Only headers are shuffled by payload digest: of the
records with equal payloads the one with the smallest page id is written as a
response, the others as revisits that refer to it and hold no payload. Payloads
are written where they are read, unless so many pages are revisits that Spark has
to sort both sides.

Records that were read from archives can be written anew, together with those of
other archives. Revisits among them, which have no payload, are joined to a response
with their digest; one whose response is in none of the archives keeps its reference.

A file takes fewer records the longer they are, so that it can be read back whole.
A null page has an empty payload, a null address an empty one. Rows that repeat an
id and payload are written alike. Line breaks in addresses are percent-encoded. An
empty table gives archives without records.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.text import store, whole_text
from cartwheel.session import scratch_dir

BREAK = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 4000
FILE_BYTES = 1 << 29  # most bytes of payload in a file of several records
SIZE_CLASS = 16  # records of the next class are up to so many times longer, and a file takes so many times fewer
RECORD_COLUMNS = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"
)


def base32_sha1(text: Column) -> Column:
    """SHA-1 of the text in base 32, as WARC headers write it."""
    digest = F.sha1(text)
    parts = [F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    digits, letters = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return F.translate(F.concat(*parts), digits, letters)


def page_records(pages: DataFrame) -> DataFrame:
    """``pages`` (``page_id, url, html``) as records with their payloads."""
    html = whole_text("html")
    return pages.select("page_id", whole_text("url").alias("url"), F.lit(None).cast("bigint").alias("refers_to"), html.alias("payload")).select(
        "*", base32_sha1(F.col("payload")).alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_bytes")
    )


def resolve_revisits(headers: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id, payload_digest, held, original`` of the records to write without a payload.

    ``headers`` has ``page_id, payload_digest, payload_bytes`` and ``held``, whether the record has its payload.
    The original is the smallest page that holds the same payload. Records below ``least_bytes`` keep theirs.
    """
    originals = headers.where("held").groupBy("payload_digest").agg(F.min("page_id").alias("original"))
    repeats = ~F.col("held") | (F.col("payload_bytes") >= least_bytes) & (F.col("page_id") != F.col("original"))
    found = headers.join(originals, "payload_digest").where(repeats & F.col("original").isNotNull())
    return found.select("page_id", "payload_digest", "held", "original").distinct()


def _record(date: str) -> Column:
    """The text of a whole record but for the two line breaks that end it."""

    def lines(*parts: Column | str) -> Column:
        return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])

    revisit = F.col("payload").isNull()
    http = lines("HTTP/1.1 200 OK", BREAK, "Content-Type: text/html; charset=utf-8", BREAK, "Content-Length: ", F.col("payload_bytes").cast("string"), BREAK, BREAK)
    body = F.when(revisit, http).otherwise(F.concat(http, F.col("payload").cast("string")))
    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    target = lines("WARC-Refers-To: <urn:page:", F.col("refers_to").cast("string"), ">", BREAK)
    refers = lines(F.coalesce(target, F.lit("")), f"WARC-Profile: {PROFILE}", BREAK)
    return lines(
        "WARC/1.1", BREAK,
        "WARC-Type: ", F.when(revisit, "revisit").otherwise("response"), BREAK,
        "WARC-Record-ID: <urn:page:", F.coalesce(F.col("page_id").cast("string"), F.lit("")), ">", BREAK,
        "WARC-Target-URI: ", address, BREAK,
        f"WARC-Date: {date}", BREAK,
        "WARC-Payload-Digest: sha1:", F.col("payload_digest"), BREAK,
        F.when(revisit, refers).otherwise(""),
        "Content-Type: application/http; msgtype=response", BREAK,
        "Content-Length: ", F.octet_length(body).cast("string"), BREAK, BREAK,
        body,
    )


def _size_class(payload_bytes: Column) -> Column:
    """0 for records of which RECORDS_PER_FILE fit a file, then one more for every SIZE_CLASS times their length."""
    over = F.log(float(SIZE_CLASS), F.greatest(F.lit(1.0), payload_bytes * RECORDS_PER_FILE / FILE_BYTES))
    return F.ceil(over).cast("int")


def write_records(spark: SparkSession, records: DataFrame, path: str, least_bytes: int = 0, date: str | None = None) -> None:
    """Write ``records`` (the columns that ``read_archives`` returns) as new archives under ``path``.

    Equal payloads of ``least_bytes`` or more are stored once. Records without a payload become revisits.
    """
    held = F.col("payload").isNotNull()
    headers = store(spark, records.select("page_id", "payload_digest", "payload_bytes", held.alias("held")), "payload-headers")
    revisits = store(spark, resolve_revisits(headers, least_bytes), "revisits")
    same = (
        records["page_id"].eqNullSafe(revisits["page_id"])
        & (records["payload_digest"] == revisits["payload_digest"])
        & (records["payload"].isNotNull() == revisits["held"])
    )
    original = revisits["original"]
    rows = records.join(revisits, same, "left").select(
        *[records[c] for c in ("page_id", "url", "payload_digest", "payload_bytes")],
        F.coalesce(original, records["refers_to"]).alias("refers_to"),
        F.when(original.isNull(), records["payload"]).alias("payload"),
    )
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    size_class = _size_class(F.col("payload_bytes"))
    classes = [row[0] for row in headers.select(size_class).distinct().collect()] or [0]
    for i, own in enumerate(classes):
        lines = rows.where(size_class == own) if len(classes) > 1 else rows
        writer = lines.select(_record(date).alias("value")).write.mode("append" if i else "error").option("lineSep", BREAK * 2)
        writer.option("maxRecordsPerFile", max(1, RECORDS_PER_FILE // SIZE_CLASS**own)).text(path)


def write_archives(spark: SparkSession, pages: DataFrame, path: str, least_bytes: int = 0, date: str | None = None) -> None:
    """Write ``pages`` (``page_id, url, html``) as archives under ``path``, equal payloads of ``least_bytes`` or more once."""
    write_records(spark, page_records(pages), path, least_bytes, date)


def parse_archive(data: bytes) -> Iterator[tuple]:
    """The records of an archive in the order of RECORD_COLUMNS; a payload that does not fit its digest is an error."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode("utf-8").split(BREAK)[1:])
        start = end + 4
        at = start + int(fields["Content-Length"])
        http_end = data.index(b"\r\n\r\n", start) + 4
        http = dict(line.split(": ", 1) for line in data[start : http_end - 4].decode("utf-8").split(BREAK)[1:])
        digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
        payload = data[http_end:at] if kind == "response" else None
        if payload is not None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"payload of {fields['WARC-Record-ID']} does not fit its digest")
        page, refers = (fields.get(f, "")[len("<urn:page:") : -1] for f in ("WARC-Record-ID", "WARC-Refers-To"))
        yield (
            int(page) if page else None,
            fields["WARC-Target-URI"],
            kind,
            int(refers) if refers else None,
            digest,
            int(http["Content-Length"]),
            payload,
        )
        at += 4


def _parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    names = [column.split()[0] for column in RECORD_COLUMNS.split(", ")]
    for batch in batches:
        for content in batch.column(0):
            columns = list(zip(*parse_archive(content.as_py()), strict=True)) or [()] * len(types)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``; revisits have no payload."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parse_files, RECORD_COLUMNS)


def fill_revisits(records: DataFrame) -> DataFrame:
    """``records`` with the payload of a response with the same digest in each revisit that has one."""
    responses = records.where("record_type = 'response'").groupBy("payload_digest").agg(F.first("payload").alias("found"))
    revisits = records.where("record_type = 'revisit'").join(responses, "payload_digest", "left")
    filled = revisits.select(*[F.col("found").alias(c) if c == "payload" else F.col(c) for c in records.columns])
    return records.where("record_type != 'revisit'").union(filled)


def archive_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archives of ``pages`` in a new folder of the session's shared location, read back."""
    path = scratch_dir(spark, "archives")
    write_archives(spark, pages, path)
    return read_archives(spark, path)
