"""Writing web pages as WARC archives and reading them back.

Every page is an HTTP response in chunked transfer framing.  Pages with equal
payloads are stored once; the others are revisit records that refer to it.
Messages above a size are split into segments: the first record, then
continuation records that name it as their origin.  Reading groups segments by
origin, orders them by number, checks the total length and decodes the framing.

Archives are written and read by Spark's own file formats, so they may lie in
any store that the cluster reads.
"""

from __future__ import annotations

import gzip
import re
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.session import new_work_path

END = b"\r\n\r\n"
RECORD_ID = re.compile(r"<urn:page:([^:>]*):([A-Z2-7]*)>")


def chunked(payload: bytes, size: int) -> bytes:
    """The payload in HTTP's chunked transfer framing."""
    parts = (payload[i:i + size] for i in range(0, len(payload), size))
    return b"".join(b"%X\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload that ``chunked`` framed; fails if a chunk or the end is missing."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        part = body[line + 2:line + 2 + size]
        at = line + 2 + size + 2
        if len(part) < size or body[at - 2:at] != b"\r\n":
            raise ValueError("a chunk is incomplete")
        parts.append(part)


def record(kind: str, fields: dict[str, object], block: bytes) -> bytes:
    """One archive record without the two line ends that follow it."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in fields.items() if v is not None),
             f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + END + block


#: Header field with a page's URL as given, all special characters escaped.
WRITTEN_URL = "Page-URL"


def _url(fields: dict[str, str]) -> str | None:
    return unquote(fields[WRITTEN_URL]) if WRITTEN_URL in fields else fields.get("WARC-Target-URI")


def page_records(page: str | None, url: str | None, payload: bytes, first: str | None, segment: int,
                 chunk: int) -> Iterator[bytes]:
    """Records of one page; ``first`` is the page whose equal payload is stored, if another."""
    digest = b32encode(sha1(payload).digest()).decode()

    def name(of: str | None) -> str:
        return f"<urn:page:{quote(of, safe='').replace('-', '%2D') if of is not None else '-'}:{digest}>"

    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    target = quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else None
    fields = {
        "WARC-Record-ID": name(page), "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": target,
        # Only a URL with characters that none may have needs this to be read back as it was.
        WRITTEN_URL: quote(url, safe="") if target != url and url else None,
        "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response",
    }
    if first is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield record("revisit", fields | {"WARC-Refers-To": name(first), "WARC-Profile": profile},
                     head + b"Content-Length: %d" % len(payload) + END)
        return
    message = head + b"Transfer-Encoding: chunked" + END + chunked(payload, chunk)
    if len(message) <= segment:
        yield record("response", fields, message)
        return
    yield record("response", fields | {"WARC-Segment-Number": 1}, message[:segment])
    for number, at in enumerate(range(segment, len(message), segment), 2):
        last = at + segment >= len(message)
        yield record("continuation", {
            "WARC-Record-ID": f"<urn:segment:{number}:{name(page)[1:-1]}>", "WARC-Date": fields["WARC-Date"],
            "WARC-Segment-Origin-ID": name(page), "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(message) if last else None,
        }, message[at:at + segment])


def parse_records(archive: bytes) -> Iterator[tuple[str, dict[str, str], bytes]]:
    """``(type, header fields, block)`` of every record in an archive file."""
    at = 0
    while at < len(archive):
        end = archive.index(END, at)
        version, *lines = archive[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError("a record does not begin where the last one ends")
        fields = dict(line.split(": ", 1) for line in lines)
        at = end + 4 + int(fields["Content-Length"])
        yield fields.pop("WARC-Type"), fields, archive[end + 4:at]
        at += 4


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_revisit: int = 0, segment: int = 1 << 16, chunk: int = 1 << 14,
                   records_per_file: int = 4000) -> None:
    """Write every row's page under ``path``.

    Among pages with equal payloads of at least ``least_revisit`` bytes, the
    one with the smallest id is stored in full.  A file holds at most
    ``records_per_file`` records of about ``segment`` bytes, so readers need
    bounded memory whatever the pages' sizes.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = new_work_path(spark, "warc-payloads")
    (rows.where(F.octet_length("payload") >= least_revisit).groupBy("digest")
     .agg(F.min("page").alias("first"), F.count(F.lit(1)).alias("pages")).where("pages > 1").drop("pages")
     .write.parquet(shared))
    firsts = spark.read.parquet(shared)
    rows = rows.join(firsts, "digest", "left").select(
        F.col("page").cast("string"), "url", "payload",
        F.when(~F.col("page").eqNullSafe(F.col("first")), F.col("first")).cast("string").alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [r for page, url, payload, first in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                     for r in page_records(page, url, payload, first, segment, chunk)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["value"])

    # The text format writes bytes as they are; its line end is what closes a record.
    (rows.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", END.decode()).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def _opened(kind: str, fields: dict[str, str], message: bytes) -> dict:
    """What a whole record says, with its payload decoded and checked."""
    head, _, body = message.partition(END)
    page, digest = RECORD_ID.fullmatch(fields["WARC-Record-ID"]).groups()
    payload = None
    if kind == "response":
        payload = unchunked(body)
        size = len(payload)
        if b32encode(sha1(payload).digest()).decode() != digest:
            raise ValueError(f"the payload of page {page} is damaged")
    else:
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
    refers = RECORD_ID.fullmatch(fields.get("WARC-Refers-To", ""))
    return {
        "page": None if page == "-" else unquote(page), "url": _url(fields), "payload_bytes": size,
        "payload_digest": digest, "record_type": kind, "refers_to": refers and unquote(refers[1]), "payload": payload,
    }


_PAGE = pa.schema([("page", pa.string()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                   ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                   ("payload", pa.binary())])
_PAGE_SQL = ("page string, url string, payload_bytes long, payload_digest string, record_type string, "
             "refers_to string, payload binary")
_PART = pa.schema([("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()),
                   ("url", pa.string()), ("block", pa.binary())])
_PART_SQL = "origin string, number int, total long, url string, block binary"


def read_archives(spark: SparkSession, path: str, keep_payload: bool = True) -> DataFrame:
    """One row per page in the archives under ``path``.

    Returns ``page``, ``url``, ``payload_bytes``, ``payload_digest`` (base32
    SHA-1), ``record_type``, ``refers_to`` and ``payload`` (null for revisits,
    or for all with ``keep_payload`` off).  Fails on damaged payloads and on
    missing segments.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                pages, parts = [], []
                for kind, fields, block in parse_records(gzip.decompress(content.as_buffer())):
                    if "WARC-Segment-Number" in fields:
                        parts.append({
                            "origin": fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]),
                            "number": int(fields["WARC-Segment-Number"]), "block": block,
                            "total": int(fields["WARC-Segment-Total-Length"]) if "WARC-Segment-Total-Length" in fields
                            else None, "url": _url(fields),
                        })
                    else:
                        pages.append(_opened(kind, fields, block) | ({} if keep_payload else {"payload": None}))
                found = pa.array(pages + [None] * len(parts), pa.struct(_PAGE))
                split = pa.array([None] * len(pages) + parts, pa.struct(_PART))
                yield pa.RecordBatch.from_arrays([found, split], names=["whole", "part"])

    def join_segments(parts: pa.Table) -> pa.Table:
        rows = sorted(parts.to_pylist(), key=lambda row: row["number"])
        by_number = {row["number"]: row for row in rows}
        message = b"".join(row["block"] for row in by_number.values())
        if list(by_number) != list(range(1, len(by_number) + 1)) or len(message) != rows[-1]["total"]:
            raise ValueError(f"segments of {rows[0]['origin']} are missing")
        page = _opened("response", {"WARC-Record-ID": rows[0]["origin"]}, message) | {"url": rows[0]["url"]}
        page |= {} if keep_payload else {"payload": None}
        # A repeated row wrote the same segments again: equal ids mean equal pages.
        return pa.Table.from_pylist([page] * (len(rows) // len(by_number)), schema=_PAGE)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    parsed = files.mapInArrow(run, f"whole struct<{_typed(_PAGE_SQL)}>, part struct<{_typed(_PART_SQL)}>")
    stored = new_work_path(spark, "warc-records")
    parsed.write.parquet(stored)
    parsed = spark.read.schema(parsed.schema).parquet(stored)
    segmented = parsed.where("part IS NOT NULL").select("part.*").groupBy("origin").applyInArrow(join_segments, _PAGE_SQL)
    return parsed.where("whole IS NOT NULL").select("whole.*").unionByName(segmented)


def _typed(columns: str) -> str:
    return columns.replace(" string", ": string").replace(" long", ": bigint").replace(" int", ": int").replace(
        " binary", ": binary")


def archive_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  path: str | None = None, **options) -> DataFrame:
    """Write every row's page to archives and read them back.

    Returns one row per input row: ``id_col``, ``payload_bytes``,
    ``payload_digest``, ``record_type`` (response or revisit) and
    ``refers_to``.  A null page has an empty payload.  Rows repeated with the
    same id and payload are alike.  Other columns are not read.
    """
    path = path or new_work_path(pages.sparkSession, "warc")
    write_archives(pages, path, id_col, url_col, html_col, **options)
    id_type = pages.schema[id_col].dataType
    return read_archives(pages.sparkSession, path, keep_payload=False).select(
        F.col("page").cast(id_type).alias(id_col), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"))
