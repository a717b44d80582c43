"""Round trip of web archives, with content that looks like archive records."""

import gzip
import hashlib

from balancebook.llm import warc

# Made-up pages: blank lines, line ends right before a record's end, and a forged record.
PAGES = ["<p>a</p>", "", None, "x\r\n", "x\r\n\r\n", "\r\n\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n", "é" * 499, "é" * 500, "é" * 500, "y" * 999, "y" * 999,
         "\r\n" * 5000, "\n\r\n\r", "é" * 500]


def test_every_page_comes_back(spark, tmp_path):
    rows = [(i, None if i == 3 else f"http://example.org/{i}\r\n", html, "clash") for i, html in enumerate(PAGES)] + [(-5, "u", "z" * 2000, "clash")] * 2
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, type string").repartition(3), f"{tmp_path}/a")
    found = warc.captures(warc.read_records(spark, f"{tmp_path}/a")).collect()
    assert len(found) == len(rows)
    by_id = {int(r.metadata[0].payload.split()[1]): r for r in found}
    for i, html in enumerate(PAGES):
        full = (html or "").encode()
        r = by_id[i]
        repeats = i in (7, 8)
        assert (r.payload_bytes, r.payload_digest, r.type) == (len(full), hashlib.sha1(full).hexdigest(), "revisit" if repeats else "response")
        assert bytes(r.payload) == (b"" if repeats else full) and r.refers_to == (by_id[13].record_id if repeats else None)
        assert len(r.requests) == 1 and r.requests[0].head.startswith("GET ") and (r.target_uri is None) == (i == 3)
    assert by_id[-5].type == "response" and len(by_id[-5].requests) == 2  # a repeated row is written twice


def test_an_empty_table_gives_no_captures(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/a")
    assert warc.captures(warc.read_records(spark, f"{tmp_path}/a")).count() == 0


def test_links_of_other_writers(spark, tmp_path):
    """Made-up records: the response names the request, metadata the response; a request has no response."""
    def record(kind, name, to, body=b"b", more=b""):
        link = b"".join(b"WARC-Concurrent-To: <%s>\r\n" % t for t in to)
        return b"WARC/1.0\r\nwarc-type: %s\r\nWARC-Record-ID: <%s>\r\n%s%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (kind, name, link, more, len(body), body)

    sha = b"WARC-Payload-Digest: sha1:" + b"A" * 32 + b"\r\nContent-Type: application/http\r\n"
    members = [record(b"request", b"q1", []), record(b"response", b"r1", [b"q1"], b"\xff\x00"), record(b"metadata", b"m1", [b"r1", b"q1"]),
               record(b"request", b"q2", []), record(b"revisit", b"r3", [], b"HTTP/1.1 200 OK\r\ncontent-length: 7\r\n\r\n", sha)]
    (tmp_path / "x.warc.gz").write_bytes(b"".join(gzip.compress(m) for m in members))
    found = {r.record_id: r for r in warc.captures(warc.read_records(spark, str(tmp_path))).collect()}
    assert set(found) == {"<r1>", "<r3>", None}
    assert bytes(found["<r1>"].payload) == b"\xff\x00" and [len(found["<r1>"][c]) for c in ("requests", "metadata")] == [1, 1]
    assert (found["<r3>"].payload_bytes, found["<r3>"].payload_digest) == (7, "0" * 40) and found[None].requests[0].record_id == "<q2>"
