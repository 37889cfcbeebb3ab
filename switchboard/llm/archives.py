"""Conversion of legacy ARC web archives to WARC, and reading of WARC archives.

An ARC file begins with a version block, whose second line names the version and so
the fields of every record's header line: five in version 1, ten in version 2. The
last field is the declared length, by which records are read; their content may hold
anything. Each record becomes a WARC record with a name made from where and when it
was captured, an ISO date, a type and digests. Of captures with equal payloads the
earliest (then the smallest address, then place in the archive) is kept whole as a
response; the others become revisits that refer to it.

A record that breaks off before its declared length keeps what is there. Empty files
hold no records. Other files that are no ARC files, and header lines without a length,
raise an error.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.store import Store

FIELDS = {  # of a record's header line, by version
    "1": ("url", "ip", "date", "content_type", "length"),
    "2": ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
_CAPTURES = "path string, record_id string, url string, ip string, captured string, content_type string, digest string, place long, " \
            "first_id string, first_url string, first_captured string, head binary, payload binary"
_REVISITS = "array<struct<place: bigint, first_id: string, first_url: string, first_captured: string>>"
_RECORDS = "record_type string, record_id string, url string, date string, digest string, refers_to string, head binary, payload binary"


def _content(data: bytes) -> bytes:
    return gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header with its blank line, and payload; content of other kinds is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = block.find(b"\r\n\r\n")
    return (block, b"") if end < 0 else (block[: end + 4], block[end + 4 :])


def arc_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Place, header fields and content of each record after the version block."""
    if not data:
        return
    line_end = data.find(b"\n")
    if not data.startswith(b"filedesc://") or line_end < 0:
        raise ValueError("no ARC version block")
    block = data[line_end + 1 : (at := line_end + 1 + int(data[:line_end].rsplit(b" ", 1)[1]))]
    fields = FIELDS[block.split(b" ", 1)[0].decode()]
    while True:
        while data[at : at + 1] == b"\n":  # between records
            at += 1
        if at >= len(data):
            return
        line_end = data.index(b"\n", at)
        # An address may hold blanks; all other fields do not.
        values = data[at:line_end].decode("utf-8", "replace").rsplit(" ", len(fields) - 1)
        header = dict(zip(fields, values))
        start = line_end + 1
        yield at, header, data[start : start + int(header["length"])]
        at = start + int(header["length"])


def _captures(batches: Iterator[pa.RecordBatch], contents: bool = True) -> Iterator[pa.RecordBatch]:
    """Records of ARC files (path, content, revisits); those listed as revisits name the
    capture that they repeat and leave out their payload. Without ``contents`` all are bare."""
    names = [x.split(" ")[0] for x in _CAPTURES.split(", ")]
    for batch in batches:
        for path, data, revisits in zip(*batch.columns):
            rows, size = [], 0
            firsts = {x["place"]: (x["first_id"], x["first_url"], x["first_captured"]) for x in revisits.as_py() or ()}
            for place, header, block in arc_records(_content(data.as_py())):
                head, payload = split_http(block)
                name = uuid.uuid5(uuid.NAMESPACE_URL, f"{path} {place} {header['date']} {header['url']}")
                rows.append((path.as_py(), f"<urn:uuid:{name}>", header["url"], header["ip"], header["date"], header["content_type"], digest(payload), place,
                             *firsts.get(place, (None, None, None)), head if contents else b"", payload if contents and place not in firsts else b""))
                size += len(block)
                if size > 8 << 20:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], _schema(_CAPTURES))
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], _schema(_CAPTURES))


def _schema(text: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split(" ") for x in text.split(", "))])


def convert(spark: SparkSession, arcs: str, warcs: str) -> None:
    """Write the records of the ARC files in folder ``arcs`` as gzipped WARC files to ``warcs``."""
    store = Store.for_job(spark, "archives")
    files = spark.read.format("binaryFile").load(arcs).select("path", "content")
    index = store.write("index", files.withColumn("revisits", F.lit(None).cast(_REVISITS)).mapInArrow(partial(_captures, contents=False), _CAPTURES)
                        .select("path", "record_id", "url", "captured", "digest", "place"))
    kept = index.groupBy("digest").agg(F.min(F.struct("captured", "url", "place", "record_id")).alias("first"))
    # Files meet the list of their revisits, so compressed archives are shuffled and no payloads.
    revisits = index.join(kept, "digest").where(F.col("record_id") != F.col("first.record_id")).groupBy("path").agg(F.collect_list(F.struct(
        "place", F.col("first.record_id").alias("first_id"), F.col("first.url").alias("first_url"), F.col("first.captured").alias("first_captured"))).alias("revisits"))
    captures = files.join(revisits, "path", "left").select("path", "content", "revisits").mapInArrow(_captures, _CAPTURES)
    iso = lambda c: F.date_format(F.to_timestamp(c, "yyyyMMddHHmmss"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    again = F.col("first_id").isNotNull()
    http = F.length("head") > 0
    text = lambda *parts: F.concat(*(F.lit(p) if isinstance(p, str) else p for p in parts))
    line = lambda name, value: text(name, ": ", value, "\r\n")
    block = F.when(again, F.col("head")).otherwise(F.concat("head", "payload"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, "revisit").when(http, "response").otherwise("resource")),
        line("WARC-Record-ID", F.col("record_id")), line("WARC-Target-URI", F.col("url")), line("WARC-Date", iso("captured")),
        line("WARC-IP-Address", F.col("ip")), line("WARC-Payload-Digest", text("sha1:", F.col("digest"))),
        F.when(again, text(line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                           line("WARC-Refers-To", F.col("first_id")), line("WARC-Refers-To-Target-URI", F.col("first_url")),
                           line("WARC-Refers-To-Date", iso("first_captured")))).otherwise(""),
        line("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        line("Content-Length", F.length(block).cast("string")), F.lit("\r\n"))
    # A record ends with two line ends, of which the text writer adds one.
    captures.select(F.concat(header.cast("binary"), block, F.lit("\r\n").cast("binary")).cast("string").alias("value")) \
        .write.option("lineSep", "\r\n").option("compression", "gzip").text(warcs)


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and content of each record."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        header = {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines[1:])}
        start = end + 4
        at = start + int(header["content-length"])
        yield header, data[start:at]
        at += 4


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = _schema(_RECORDS)
    for batch in batches:
        for data in batch.column(0):
            rows, size = [], 0
            for header, block in warc_records(_content(data.as_py())):
                head, payload = split_http(block)
                values = [header.get(x) for x in ("warc-type", "warc-record-id", "warc-target-uri", "warc-date", "warc-payload-digest", "warc-refers-to")]
                rows.append(dict(zip(schema.names, [*values, head, payload])))
                size += len(block)
                if size > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


def read_warcs(spark: SparkSession, warcs: str) -> DataFrame:
    """All records of the WARC files in a folder."""
    return spark.read.format("binaryFile").load(warcs).select("content").mapInArrow(_read, _RECORDS)
