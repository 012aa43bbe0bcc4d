"""Web archives (WARC): writing pages with payloads stored once, and reading records back.

A record's beginning can't be told from its first line alone, because a payload may
hold that line too. Every such line is a candidate; its header says where the next
record begins. Only candidates that are reached from the file's beginning over these
links are records. All links of a file are followed at once, in steps that double.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Records in one archive file. A file is read by one task, so this bounds its memory.
RECORDS_PER_FILE = 2000
#: Equal payloads of at least so many bytes are stored once.
LEAST_REVISIT_BYTES = 0
#: More repeated payloads than this are joined by a shuffle.
BROADCAST_ROWS = 100_000

_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)[ \t]*\r\n", re.IGNORECASE)


def _base32(hex_digest: F.Column) -> F.Column:
    """The 40 hex digits of a SHA-1 digest as 32 base-32 digits: five of the one make four of the other."""
    parts = [F.lpad(F.conv(F.substring(hex_digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = LEAST_REVISIT_BYTES, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) to files in the folder ``path``.

    Of equal payloads that with the smallest page_id is a response; the others are
    revisits that refer to it and hold no payload. A null html is an empty payload,
    a null url leaves its header out, and rows that repeat a page_id are all written.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), _base32(F.sha1(payload)).alias("digest"), F.octet_length(payload).alias("size"))
    repeated = (
        rows.where(F.col("size") >= least_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "first_id")
    )
    if repeated.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        repeated = F.broadcast(repeated)
    revisit = F.col("first_id").isNotNull() & (F.col("page_id") != F.col("first_id"))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n"))
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.0"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name("page_id")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s+", "%20")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name("first_id"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.octet_length(http) + F.octet_length(body)).cast("string")),
    )
    # The writer adds the line feed that ends the record.
    record = F.concat(header, F.lit("\r\n\r\n"), http, body, F.lit("\r\n\r"))
    rows.join(repeated, "digest", "left").select(record.alias("value")).write.option("maxRecordsPerFile", records_per_file).text(path)


def reachable(starts: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Which candidates lie on the chain of successors that begins at byte 0.

    ``starts`` is sorted. Each round doubles the length of the jumps.
    """
    n = len(starts)
    jump = np.searchsorted(starts, successors)
    jump[(jump == n) | (starts[np.minimum(jump, n - 1)] != successors)] = n
    jump = np.append(jump, n)
    reached = np.append(starts == 0, False)
    for _ in range(max(1, n).bit_length()):
        reached[jump[reached]] = True
        jump = jump[jump]
    return reached[:n]


def record_places(content: bytes) -> list[tuple[int, int, int]]:
    """Start, end of the header and end of the block of every record in an archive."""
    found = []
    for magic in _MAGIC.finditer(content):
        header_end = content.find(b"\r\n\r\n", magic.end() - 2)
        length = _LENGTH.search(content, magic.end() - 2, header_end + 2) if header_end >= 0 else None
        end = header_end + 4 + int(length[1]) if length else -1
        found.append((magic.start(), header_end + 4, end if content[end : end + 4] == b"\r\n\r\n" else -5))
    if not found:
        return []
    starts, _, ends = np.array(found).T
    return [found[i] for i in np.flatnonzero(reachable(starts, ends + 4) & (ends >= 0))]


def _record(content: bytes, start: int, header_end: int, end: int) -> dict:
    lines = content[start : header_end - 4].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    http_end = content.find(b"\r\n\r\n", header_end, end) + 4
    payload, kind = content[http_end:end], fields.get("warc-type")
    digest, size = fields.get("warc-payload-digest", "").rpartition(":")[2], len(payload)
    if kind == "revisit":
        length = _LENGTH.search(content, header_end, http_end)
        payload, size = None, int(length[1]) if length else None
    else:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {"record_id": fields.get("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": kind, "refers_to": fields.get("warc-refers-to"), "payload_bytes": size, "payload_digest": digest, "payload": payload}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The HTTP records of all uncompressed archives in a folder.

    Digests and sizes of responses are taken from the payloads; those of revisits,
    which have none, from their headers. What follows a damaged record in its file
    is not reached, and so left out. ``payloads=False`` leaves the payloads out.
    """
    schema = pa.schema([(n, pa.string()) for n in ("record_id", "url", "record_type", "refers_to")] + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column("content"):
                content = value.as_py()
                places = record_places(content)
                for i in range(0, len(places), 500):
                    rows = [_record(content, *place) for place in places[i : i + 500]]
                    yield pa.RecordBatch.from_pylist(rows if payloads else [r | {"payload": None} for r in rows], schema=schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(records, "record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary")


def archive_report(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` to archives in ``path``, read them back and say how each page was stored."""
    write_archives(pages, path)
    number = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    return read_archives(pages.sparkSession, path, payloads=False).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"),
    )
