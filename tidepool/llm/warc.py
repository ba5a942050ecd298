"""WARC archives of web captures: writing them, reading records, and assembling transactions.

A capture is a request, a response (or a revisit of an equal earlier payload) and
a metadata record.  The request and the metadata name the response in
WARC-Concurrent-To, and that identifier brings them back together, whatever
files they lie in.  A revisit keeps the HTTP head with the full payload's length,
and its digest, but not the payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_dir
from .stage import staged

CAPTURES_PER_FILE = 4000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SPACE = uuid.UUID("6f0a9d6e-3c0f-5b8e-9a55-6a0c4c1e7d21")  # of this writer's record ids
_RECORD = ("record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
           "payload_bytes long, payload_digest string, fields map<string,string>, payload binary")


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(capture: int, kind: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(_SPACE, f'{capture}/{kind}')}>"


def record(kind: str, ident: str, date: str, headers: dict[str, str | None], block: bytes) -> bytes:
    """One record without the line feed that ends it; missing headers are left out."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {ident}", f"WARC-Date: {date}",
             *(f"{k}: {v}" for k, v in headers.items() if v is not None), f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n"


def write_captures(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write ``pages(page_id, url, html)`` as gzipped WARC files below ``path``.

    A null html is an empty payload.  Of equal payloads of at least
    ``least_bytes`` bytes the page with the smallest page_id is the response and
    the others revisit it; a missing page_id comes last.  Control characters in
    a url are percent-encoded.
    """
    pages = pages.select(F.monotonically_increasing_id().alias("capture"), F.col("page_id").cast("long").alias("page_id"),
                         F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("sha1", F.sha1("payload"))
    firsts = (pages.filter(F.length("payload") >= least_bytes).groupBy("sha1")
              .agg(F.min(F.struct(F.col("page_id").isNull(), "page_id", "capture")).alias("first"), F.count("*").alias("n"))
              .filter("n > 1").select("sha1", F.col("first.capture").alias("original")))
    joined = staged(pages.select("capture", "sha1").join(firsts, "sha1").filter("capture <> original").select("capture", "original"), "revisits")
    pages = pages.drop("sha1").join(joined, "capture", "left")

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                url = row["url"] and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"])
                payload, own = row["payload"], record_id(row["capture"], "response")
                parts = re.match(r"(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)([^#]*)", url or "")
                head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                http = {"WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http; msgtype=response"}
                if row["original"] is None:
                    main = record("response", own, date, http, head + payload)
                else:
                    main = record("revisit", own, date, http | {"WARC-Refers-To": record_id(row["original"], "response"), "WARC-Profile": REVISIT_PROFILE}, head)
                ask = f"GET {parts[2] if parts and parts[2] else '/'} HTTP/1.1\r\nHost: {parts[1] if parts else ''}\r\n\r\n".encode()
                beside = {"WARC-Target-URI": url, "WARC-Concurrent-To": own}
                notes = "".join(f"{k}: {v}\r\n" for k, v in (("page-id", row["page_id"]), ("fetched-url", url and row["url"].encode("unicode_escape").decode())) if v is not None)
                out.append(b"\r\n".join([
                    record("request", record_id(row["capture"], "request"), date, beside | {"Content-Type": "application/http; msgtype=request"}, ask), main,
                    record("metadata", record_id(row["capture"], "metadata"), date, beside | {"Content-Type": "application/warc-fields"}, notes.encode())]))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["records"])

    (pages.mapInArrow(render, "records binary").select(F.col("records").cast("string"))
     .write.option("lineSep", "\r\n").option("compression", "gzip").option("maxRecordsPerFile", CAPTURES_PER_FILE).text(path))


def _headers(block: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")) if _}


def parse(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, by its Content-Length."""
    at = 0
    while at < len(data):
        if data[at:at + 5] != b"WARC/":
            raise ValueError(f"no record at byte {at}")
        end = data.index(b"\r\n\r\n", at) + 4
        headers = _headers(data[data.index(b"\r\n", at) + 2:end - 4])
        size = int(headers["content-length"])
        yield headers, data[end:end + size]
        at = end + size + 4


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row for each record of the gzipped or plain WARC files below ``path``.

    ``payload_bytes`` and ``payload_digest`` come from the payload itself, or for
    a revisit from its headers.  ``fields`` holds a metadata record's lines.
    Without ``payloads`` that column is null and no payload leaves the reader.
    """
    names = [f.split()[0] for f in _RECORD.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                data, rows = content.as_buffer().to_pybytes(), []
                if data[:2] == b"\x1f\x8b":
                    whole = []
                    while data:  # a file may have one member for all or one for each record
                        z = zlib.decompressobj(31)
                        whole.append(z.decompress(data))
                        data = z.unused_data
                    data = b"".join(whole)
                for h, block in parse(data):
                    kind, size, sha1, fields, payload = h.get("warc-type"), None, None, None, None
                    if kind in ("response", "revisit"):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        if kind == "revisit":
                            size, sha1, payload = int(_headers(head)["content-length"]), h["warc-payload-digest"].partition(":")[2], None
                        else:
                            size, sha1 = len(payload), digest(payload)
                    elif kind == "metadata":
                        fields = list(_headers(block).items())
                    rows.append((h.get("warc-record-id"), kind, h.get("warc-concurrent-to"), h.get("warc-refers-to"), h.get("warc-target-uri"),
                                 size, sha1, fields, payload if payloads else None))
                    if len(rows) == 3000:
                        yield table(rows)
                        rows = []
                if rows:
                    yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.map_(pa.string(), pa.string()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return spark.read.format("binaryFile").load(path).filter("length > 0").select("content").mapInArrow(run, _RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row for each capture: ``capture_id`` and the nested ``response``, ``request`` and ``metadata``.

    The response's own id and the others' concurrent-to identifiers are the key.
    A missing record is null; records without any identifier are left out.
    """
    def of(condition: str, name: str) -> DataFrame:
        key = "record_id" if name == "response" else "concurrent_to"
        body = F.struct("record_id", "record_type", "refers_to", "target_uri", "payload_bytes", "payload_digest", "payload") if name == "response" \
            else F.struct("record_id", "target_uri", "fields") if name == "metadata" else F.struct("record_id", "target_uri")
        return records.filter(f"{condition} AND {key} IS NOT NULL").select(F.col(key).alias("capture_id"), body.alias(name))

    return (of("record_type IN ('response', 'revisit')", "response").join(of("record_type = 'request'", "request"), "capture_id", "full")
            .join(of("record_type = 'metadata'", "metadata"), "capture_id", "full"))


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page as a capture, read the archives back, and return what they say about each page."""
    path = scratch_dir(spark, "warc")
    write_captures(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    found = staged(captures(read_records(spark, path, payloads=False))
                   .select("capture_id", F.col("metadata.fields")["page-id"].cast("long").alias("page_id"), "response.payload_bytes",
                           "response.payload_digest", "response.record_type", F.col("response.refers_to").alias("original")), "captures")
    originals = found.select(F.col("capture_id").alias("original"), F.col("page_id").alias("refers_to"))
    return found.join(originals, "original", "left").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
