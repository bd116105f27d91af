"""WARC archives: what is written comes back, and damaged archives give all sound records. All pages are made up."""

from __future__ import annotations

import gzip
import hashlib

from ledgerline.llm.warc import archived_pages, read_archives, salvage, write_archives

SCHEMA = "page_id long, url string, html string, bytes string, original string"
LONG = "<p>" + "Ünïcode 東京 \r\n\r\nWARC/1.1\r\n text " * 40


def pages():
    texts = [LONG, LONG, LONG, "short", "short", None, "", "x" * 1000, "x" * 1000, "y" * 999, "y" * 999, " \r\n\r\n", LONG + " "]
    return [(i, f"http://example.com/{i}?a b\r\nc", t, "own", None) for i, t in enumerate(texts)] + [(None, None, LONG, None, None)]


def test_pages_come_back(spark, out_dir):
    write_archives(spark.createDataFrame(pages(), SCHEMA).repartition(2), f"{out_dir}/warc", file_bytes=3000)
    found = read_archives(spark, f"{out_dir}/warc")
    assert found.where("fault is not null").count() == 0
    got = {r.page_id: tuple(r)[1:] for r in archived_pages(found).collect()}
    assert len(got) == len(pages())
    for page_id, _, html, *_ in pages():
        payload = (html or "").encode()
        same = [p[0] for p in pages() if (p[2] or "").encode() == payload and p[0] is not None]
        first = max(same) if len(payload) >= 1000 else page_id
        want = ("response", None) if first == page_id else ("revisit", first)
        assert got[page_id] == (len(payload), hashlib.sha1(payload).hexdigest(), *want)
    held = {r.record_id: bytes(r.payload) for r in found.where("record_type = 'response'").collect()}
    assert held["<urn:page:2>"] == LONG.encode() and held["<urn:page:5>"] == b""


def test_empty_table(spark, out_dir):
    write_archives(spark.createDataFrame([], SCHEMA), f"{out_dir}/none")
    assert archived_pages(read_archives(spark, f"{out_dir}/none")).count() == 0


def record(i: int, text: str) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n\r\n{text}".encode()
    head = (f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{i}>\r\n"
            f"WARC-Payload-Digest: sha1:{hashlib.sha1(text.encode()).hexdigest()}\r\nContent-Length: {len(block)}\r\n\r\n")
    return head.encode() + block + b"\r\n\r\n"


def test_salvage_of_damaged_files():
    """Deliberately damaged archives: a record is cut, changed, or followed by noise."""
    records = [record(i, f"page {i} " * 20) for i in range(6)]
    for pack, quoted in ((bytes, "WARC/1.0\r\n"), (gzip.compress, "")):
        parts = [pack(r) for r in records]
        parts[1] = parts[1][:len(parts[1]) // 2]
        parts[3] = parts[3][:-40] + bytes(b ^ 1 for b in parts[3][-40:-10]) + parts[3][-10:]
        parts[5] += b"noise " + quoted.encode()
        data = b"".join(parts)
        found = list(salvage(data))
        assert [f["record_id"] for _, _, f in found if isinstance(f, dict)] == [f"<urn:page:{i}>" for i in (0, 2, 4, 5)]
        gaps = [(a, b) for a, b, f in found if isinstance(f, str)]
        places = [sum(map(len, parts[:i])) for i in range(7)]
        assert gaps == [(places[1], places[2]), (places[3], places[4]), (len(data) - len(b"noise " + quoted.encode()), len(data))]
        assert [a for a, _, _ in found[1:]] == [b for _, b, _ in found[:-1]]


def test_whole_file_compression():
    data = gzip.compress(record(1, "a") + record(2, "b"))
    assert [f["record_id"] for _, _, f in salvage(data)] == ["<urn:page:1>", "<urn:page:2>"]
    assert list(salvage(b"")) == [] and list(salvage(b"no archive")) == [(0, 10, "no version line")]
