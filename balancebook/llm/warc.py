"""Web pages written to WARC archives, and archives read back as one nested row per capture.

A capture is several records: the request, the response (or a revisit, if the same content is
stored already) and metadata.  They name each other in ``WARC-Concurrent-To``, in any direction;
records linked that way are assembled into one row.

Archives are gzip files, which Spark reads whole, each by one task, as pieces between blank lines.
The pieces are joined again and cut by the records' own lengths, so content may hold anything.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from balancebook.llm.components import connected_components, saved

END = "\r\n\r\n"
RECORD = """type string, record_id string, concurrent_to array<string>, target_uri string, date string, refers_to string,
    head string, payload binary, payload_bytes long, payload_digest string"""


def _record(kind: Column, key: Column, headers: dict[str, Column], content_type: str, block: Column) -> Column:
    """A record without the blank line that ends it; headers with a null value are left out."""
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), _record_id(key, kind))]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    lines += [F.lit(f"Content-Type: {content_type}"), F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(END), block)


def _record_id(key: Column, kind: Column) -> Column:
    return F.format_string("<urn:page:%s:%s>", key.cast("string"), F.when(kind == "revisit", "response").otherwise(kind))


def repeated_pages(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``page_id`` and ``original`` of pages whose content another page with a larger id holds as well."""
    sized = pages.filter(F.octet_length("html") >= min_bytes).select("page_id", F.sha1("html").alias("digest"))
    originals = sized.groupBy("digest").agg(F.max("page_id").alias("original"), F.min("page_id").alias("least")).filter("least < original")
    return sized.join(originals, "digest").filter("page_id < original").select("page_id", "original").distinct()


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 1000) -> None:
    """Write a request, a response or revisit, and a metadata record for every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.  A null ``html`` is
    empty and a null ``url`` gives no target.  Of equal pages of ``min_revisit_bytes`` or more, the one
    with the largest ``page_id`` is stored and the others only refer to it.  Repeated rows are
    written again.  An empty table gives archives without records.
    """
    html = F.coalesce("html", F.lit(""))
    own = pages.select("page_id", F.regexp_replace("url", r"[\r\n]", " ").alias("url"), html.alias("html"))
    own = own.join(repeated_pages(own, min_revisit_bytes), "page_id", "left")
    key, again = F.col("page_id"), F.col("original").isNotNull()
    response = F.lit("response")
    target = {"WARC-Date": F.lit(date), "WARC-Target-URI": F.col("url")}
    same_capture = target | {"WARC-Concurrent-To": _record_id(key, response)}
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit(END))
    digest = {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("html"))}
    refers = {"WARC-Refers-To": F.when(again, _record_id(F.col("original"), response)),
              "WARC-Profile": F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")}
    records = own.select(F.explode(F.array(
        _record(F.lit("request"), key, same_capture, "application/http; msgtype=request",
                F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{END}"))),
        _record(F.when(again, "revisit").otherwise(response), key, target | digest | refers, "application/http; msgtype=response",
                F.concat(head, F.when(again, "").otherwise(F.col("html")))),
        _record(F.lit("metadata"), key, same_capture, "application/warc-fields", F.concat(F.lit("page-id: "), key.cast("string"), F.lit("\r\n"))),
    )).alias("value"))
    records.write.option("lineSep", END).options(**{"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}).text(folder)


def _digest(value: str) -> str:
    """The hexadecimal form of a labelled digest, which archives write in base 16 or 32."""
    bare = value.split(":")[-1]
    return base64.b32decode(bare.upper()).hex() if len(bare) == 32 else bare.lower()


def _parsed(header: bytes, block: bytes) -> dict:
    fields: dict[str, list[str]] = {}
    for line in header.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields.setdefault(name.strip().lower(), []).append(value.strip())
    one = lambda name: fields.get(name, [None])[0]
    head, payload = b"", block
    if (one("content-type") or "").startswith("application/http"):
        head, _, payload = block.partition(END.encode())
    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    if one("warc-type") == "revisit":  # the content is elsewhere; the headers still describe it
        sizes = [line.split(b":")[1] for line in head.lower().split(b"\r\n") if line.startswith(b"content-length:")]
        size, digest = int(sizes[0]) if sizes else None, _digest(one("warc-payload-digest") or "")
    return {"type": one("warc-type"), "record_id": one("warc-record-id"), "concurrent_to": fields.get("warc-concurrent-to", []),
            "target_uri": one("warc-target-uri"), "date": one("warc-date"), "refers_to": one("warc-refers-to"),
            "head": head.decode("utf-8", "replace"), "payload": payload, "payload_bytes": size, "payload_digest": digest}


def _cut(pieces: Iterator[tuple[str, bytes]]) -> Iterator[dict]:
    """Records of archives that arrive one after the other as (file, piece between blank lines)."""
    now, data, need = None, bytearray(), 0

    def finished():  # joining the pieces can add an empty line at a file's end
        if data.strip():
            raise ValueError(f"{now} ends within a record")

    for file, piece in pieces:
        if file != now:
            finished()
            now, data = file, bytearray()
        data += piece + END.encode()
        while len(data) > need:
            start = data.find(b"WARC/")
            at = data.find(END.encode(), start)
            if start < 0 or at < 0:
                break
            header, block = bytes(data[start:at]), at + len(END)
            size = next(int(line.split(b":")[1]) for line in header.lower().split(b"\r\n") if line.startswith(b"content-length:"))
            need = block + size + len(END) - 1
            if len(data) > need:
                yield _parsed(header, bytes(data[block:block + size]))
                del data[:need + 1]
                need = 0
    finished()


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of gzip-compressed archives.  ``payload`` is the content without HTTP headers (``head``).

    ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1) describe the full content, for revisits too.
    """
    schema = spark.createDataFrame([], RECORD).schema

    def cut(batches):
        arrow, rows, size = to_arrow_schema(schema), [], 0
        pieces = ((f.as_py(), v.as_py()) for b in batches for f, v in zip(b.column(0), b.column(1)))
        for record in _cut(pieces):
            rows.append(record)
            size += len(record["payload"])
            if size > 16 << 20 or len(rows) == 10_000:
                yield pa.RecordBatch.from_pylist(rows, arrow)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow)

    lines = spark.read.option("lineSep", END).text(folder)
    return lines.select("_metadata.file_path", F.col("value").cast("binary")).mapInArrow(cut, schema)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: its response or revisit, with ``requests`` and ``metadata`` nested in it.

    Links may form chains and point either way.  A capture without a response has nulls in its
    place; one with several gives a row for each.  Records without links are captures of their own.
    """
    links = saved(records.select(F.col("record_id").alias("u"), F.explode("concurrent_to").alias("v")).distinct())
    linking = links.groupBy(F.col("u").alias("v")).count()
    if linking.filter("count > 1").select("v").union(links.join(linking, "v", "left_semi").select("v")).isEmpty():
        groups = links.toDF("node", "component")  # every link leads straight to the record that the others name
    else:
        groups = connected_components(links)
    grouped = records.join(groups, F.col("record_id") == F.col("node"), "left").withColumn("capture", F.coalesce("component", "record_id"))
    main = F.col("type").isin("response", "revisit", "resource")
    part = F.struct("record_id", "head", "payload")
    parts = grouped.filter(~main).groupBy("capture").agg(
        *[F.sort_array(F.collect_list(F.when(F.col("type") == kind, part))).alias(name) for kind, name in
          (("request", "requests"), ("metadata", "metadata"))])
    return grouped.filter(main).drop("node", "component", "concurrent_to").join(parts, "capture", "full")
