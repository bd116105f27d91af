"""Web pages as WARC archives, and a reader that recovers what it can from damaged ones."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import small, stored

BREAK = "\r\n"
#: What ends a record; Spark's text writer puts it after each row.
RECORD_END = BREAK * 2
PAGE_URN = "urn:page:"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER = b"\x1f\x8b\x08"


def _first_copies(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(payload_key, bytes, original) of every payload that several pages share; the largest page_id is the original."""
    return (pages.where(F.col("bytes") >= least_bytes).groupBy("payload_key", "bytes")
            .agg(F.max("page_id").alias("original"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000, file_bytes: int = 32 << 20) -> None:
    """Write a WARC 1.1 record per row of ``pages`` (page_id, url, html) to new files under ``folder``.

    The payload is the html in UTF-8, a null one being empty. Of equal payloads of at least
    ``least_bytes`` the page with the largest id keeps it as a 'response'; the others become
    'revisit' records that refer to it and state the payload's size and digest. Rows that repeat
    this page's id are responses too, as is a page without an id if none has one.
    Spark's text writer commits whole files, so a lost task leaves none behind. Files hold about
    ``file_bytes`` of payload, going by the average page.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("bytes"), F.sha2(html, 256).alias("payload_key"))
    copies = stored(_first_copies(rows, least_bytes), "page-copies")
    average = pages.agg(F.avg(F.octet_length(html))).first()[0] or 1
    known = rows.join(small(copies), ["payload_key", "bytes"], "left")
    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))

    def urn(page) -> F.Column:
        return F.concat(F.lit(f"<{PAGE_URN}"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))

    reply = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
                     F.col("bytes").cast("string"), F.lit(RECORD_END), F.when(revisit, "").otherwise(F.col("html")))
    known = known.select("page_id", "url", "original", revisit.alias("revisit"), F.sha1("html").alias("digest"), reply.alias("block"))
    # White space would end a header line or value early.
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]+", "%20")
    fields = [("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")), ("WARC-Record-ID", urn(F.col("page_id"))),
              ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
              ("WARC-Target-URI", address), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
              ("WARC-Refers-To", F.when(F.col("revisit"), urn(F.col("original")))),
              ("WARC-Profile", F.when(F.col("revisit"), IDENTICAL)),
              ("Content-Type", F.lit("application/http;msgtype=response")), ("Content-Length", F.octet_length("block").cast("string"))]
    # A field without a value is left out.
    head = F.concat_ws(BREAK, F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields])
    (known.select(F.concat(head, F.lit(RECORD_END), "block").alias("value"))
     .write.option("lineSep", RECORD_END).option("maxRecordsPerFile", str(max(1, int(file_bytes / max(average, 1))))).text(folder))


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split(BREAK) if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_record(data: bytes, at: int) -> tuple[dict, int] | str:
    """The record that starts at ``at`` and the place after it, or what is wrong with it."""
    version = _VERSION.match(data, at)
    if not version:
        return "no version line"
    head_end = data.find(b"\r\n\r\n", at)
    if head_end < 0:
        return "header without an end"
    fields = _fields(data[version.end():head_end])
    size = fields.get("content-length", "")
    if not size.isdecimal():
        return "no content length"
    start, end = head_end + 4, head_end + 4 + int(size)
    if data[end:end + 4] != b"\r\n\r\n":
        return "content of another length"
    reply, _, payload = data[start:end].partition(b"\r\n\r\n")
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    kind = fields.get("warc-type")
    if kind == "response" and algorithm == "sha1" and hashlib.sha1(payload).hexdigest() != digest:
        return "payload of another digest"
    told = _fields(reply).get("content-length", "")
    return {"record_type": kind, "record_id": fields.get("warc-record-id"), "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"), "payload_digest": digest or None, "payload": payload,
            "payload_bytes": int(told) if kind == "revisit" and told.isdecimal() else len(payload)}, end + 4


def _salvage_records(data: bytes) -> Iterator[tuple[int, int, dict | str]]:
    """(start, end, record) for all that can be read of plain text, and (start, end, fault) for the gaps between."""
    at, size = 0, len(data)
    while at < size:
        found = read_record(data, at)
        if isinstance(found, tuple):
            yield at, found[1], found[0]
            at = found[1]
            continue
        fault, after = found, size
        for version in _VERSION.finditer(data, at + 1):
            if isinstance(read_record(data, version.start()), tuple):
                after = version.start()
                break
        yield at, after, fault
        at = after


def _unpack(data: bytes, at: int) -> tuple[bytes, int] | None:
    """Contents of the gzip member at ``at`` and the place after it, None if it is damaged."""
    member = zlib.decompressobj(31)
    try:
        content = member.decompress(memoryview(data)[at:])
    except zlib.error:
        return None
    return (content, len(data) - len(member.unused_data)) if member.eof else None


def salvage(data: bytes) -> Iterator[tuple[int, int, dict | str]]:
    """(start, end, record) of every sound record of an archive and (start, end, fault) of every gap, in order.

    After a failed check the search goes on at the next version line, or in a compressed
    archive at the next gzip member, from which a sound record can be read. Places are bytes of the
    file; records of one gzip member share the member's.
    """
    if not data.startswith(_MEMBER) and (_VERSION.match(data) or _MEMBER not in data):
        yield from _salvage_records(data)
        return
    at = 0
    while at < len(data):
        member = _unpack(data, at) if data.startswith(_MEMBER, at) else None
        if member:
            yield from ((at, member[1], found) for _, _, found in _salvage_records(member[0]))
            at = member[1]
            continue
        after = data.find(_MEMBER, at + 1)
        while after >= 0 and not _unpack(data, after):
            after = data.find(_MEMBER, after + 1)
        after = after if after >= 0 else len(data)
        yield at, after, "damaged gzip member"
        at = after


FOUND = pa.schema([("file", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("fault", pa.string()), ("record_type", pa.string()),
                   ("record_id", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()),
                   ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the WARC files under ``folder``, and every gap that couldn't be read.

    A row is a record (``fault`` is NULL) or a quarantined range of bytes of ``file``, from ``start``
    to before ``end``, with the first fault met there. A response's payload is checked against its
    digest; a revisit states the size and digest of the payload it stands for. A damaged record that
    quotes a whole sound one gives that one. Plain and gzip-compressed files are read, one at
    a time, so files should be far smaller than a worker's memory. Without ``payloads`` that column is NULL.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                file, rows, held = batch.column("path")[i].as_py(), [], 0
                for start, end, found in salvage(batch.column("content")[i].as_py()):
                    row = {"file": file, "start": start, "end": end}
                    row |= {"fault": found} if isinstance(found, str) else found
                    held += len(row.get("payload") or b"") if payloads else 100
                    rows.append(row if payloads else row | {"payload": None})
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, FOUND)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, FOUND)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(run, "file string, start long, end long, fault string, record_type string, record_id string, "
                                 "target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary")


def archived_pages(archives: DataFrame, id_type: str = "bigint") -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of the records :func:`write_archives` wrote."""

    def page(urn: str) -> F.Column:
        return F.nullif(F.regexp_extract(urn, f"^<{PAGE_URN}(.*)>$", 1), F.lit("")).cast(id_type).alias(urn)

    return archives.where("fault is null").select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                                  page("refers_to").alias("refers_to"))
