"""Conversion of legacy ARC archives to WARC 1.1, and a reader for both.

ARC files open with a version block that says which fields the header lines of
their records have; each record's length is declared in its line. The converter
makes equivalent WARC records: identifiers from the record's place, timestamps in
ISO form, types from the protocol, digests of the payloads. Payloads that occur
again are stored once and revisited. Archives may be gzipped, whole or by record.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Field names of the header lines by the version that a file declares.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "content_type", "length"),
    b"2": ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
RECORD_END = "\r\n\r\n"
BATCH_BYTES = 8 << 20
# Repeated payloads up to this many are looked up by broadcast (under 100 bytes each).
BROADCAST_PAYLOADS = 200_000

_ARC = pa.schema([("file", pa.string()), ("position", pa.int64()), ("url", pa.string()), ("ip", pa.string()),
                  ("date", pa.string()), ("content_type", pa.string()), ("http_headers", pa.string()),
                  ("payload", pa.binary())])
_WARC = pa.schema([("file", pa.string()), ("position", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())),
                   ("http_headers", pa.string()), ("payload", pa.binary())])


def _inflated(data: bytes) -> bytes:
    """The content of a file that may be gzipped in one or many members."""
    parts = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(data))
        data = member.unused_data
    return b"".join(parts) if parts else data


def _split_http(block: bytes) -> tuple[str, bytes]:
    """HTTP headers, with the blank line after them, and the payload."""
    end = block.find(b"\r\n\r\n") + 4 if block.startswith(b"HTTP/") else 0
    return block[: end if end > 3 else 0].decode("utf-8", "replace"), block[end if end > 3 else 0 :]


def arc_records(data: bytes) -> Iterator[dict]:
    """The records of an ARC file's content, without its version block.

    A malformed header line or a length beyond the file's end raises ``ValueError``.
    """
    at, fields = 0, None
    while at < len(data):
        end = data.find(b"\n", at)
        line = data[at:end]
        # the address comes first and may hold spaces
        names = fields or ARC_FIELDS[b"1"]
        values = line.rsplit(b" ", len(names) - 1)
        if fields is None and line.startswith(b"filedesc://"):
            version = data[end + 1 : data.find(b"\n", end + 1)].split(b" ")[0]
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown ARC version {version!r}")
            fields, values = ARC_FIELDS[version], line.rsplit(b" ", line.count(b" ") if version == b"2" else 4)
        if end < 0 or len(values) < 2 or not values[-1].isdigit() or end + 1 + int(values[-1]) > len(data):
            raise ValueError(f"not an ARC record at byte {at}: {line[:200]!r}")
        block = data[end + 1 : end + 1 + int(values[-1])]
        if not line.startswith(b"filedesc://"):
            headers, payload = _split_http(block)
            record = dict(zip(names, (v.decode("utf-8", "replace") for v in values)))
            yield {"position": at, "http_headers": headers, "payload": payload} | {
                k: record[k] for k in ("url", "ip", "date", "content_type")}
        at = end + 1 + len(block)
        while data[at : at + 1] == b"\n":
            at += 1


def warc_records(data: bytes) -> Iterator[dict]:
    """The records of a WARC file's content: named fields, HTTP headers and payload."""
    at = 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines if ": " in line)
        length = int(fields.get("Content-Length", -1))
        if not version.startswith("WARC/") or length < 0 or end + 4 + length > len(data):
            raise ValueError(f"not a WARC record at byte {at}: {version[:200]!r}")
        headers, payload = _split_http(data[end + 4 : end + 4 + length])
        yield {"position": at, "fields": list(fields.items()), "http_headers": headers, "payload": payload}
        at = end + 4 + length + len(RECORD_END)


def _read(spark: SparkSession, path: str, parse: Callable[[bytes], Iterator[dict]], kind: pa.Schema, ddl: str) -> DataFrame:
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(*batch.columns):
                rows, size = [], 0
                for record in parse(_inflated(content.as_py())):
                    rows.append(record | {"file": file.as_py()})
                    size += len(record["payload"]) + 500
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=kind)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=kind)

    # one archive at a time in a task's memory
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    return files.mapInArrow(parsed, ddl)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC files in a folder, one row each."""
    return _read(spark, path, arc_records, _ARC, "file string, position bigint, url string, ip string, date string, "
                 "content_type string, http_headers string, payload binary")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files in a folder, one row each."""
    return _read(spark, path, warc_records, _WARC, "file string, position bigint, fields map<string,string>, "
                 "http_headers string, payload binary")


def _record_id(digest: Column) -> Column:
    """A name-based identifier in the form of a UUID (version 5) from a hexadecimal SHA-1."""
    return F.regexp_replace(digest, r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-5$3-a$4-$5>")


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, *, prefer: Column | None = None,
                revisit_bytes: int = 1000) -> None:
    """Write the records of a folder of ARC files as gzipped WARC files to a new folder.

    Of records with equal payloads of at least ``revisit_bytes`` bytes, the one with
    the greatest ``prefer`` (by default the latest date) is stored as it is; the
    others revisit it. Records other than HTTP responses become resources and are
    never revisits. Ties go to the greater identifier.
    """
    records = read_arc(spark, arc_path)
    records = records.select(
        "*", _record_id(F.sha1(F.concat_ws(" ", "file", "position"))).alias("id"), F.sha1("payload").alias("digest"),
        (F.col("date") if prefer is None else prefer).alias("prefer"))
    repeatable = F.col("http_headers").startswith("HTTP/") & (F.length("payload") >= revisit_bytes)
    kept = (records.where(repeatable).groupBy("digest")
            .agg(F.max(F.struct("prefer", "id")).alias("kept"), F.count("*").alias("times"))
            .where("times > 1").select("digest", F.col("kept.id").alias("kept")).persist())
    kept = F.broadcast(kept) if kept.count() <= BROADCAST_PAYLOADS else kept
    records = records.join(kept, "digest", "left")
    revisit = repeatable & F.col("kept").isNotNull() & (F.col("kept") != F.col("id"))
    http = F.col("http_headers").startswith("HTTP/")
    block = F.concat(F.col("http_headers").cast("binary"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    stamp = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d).*", "$1-$2-$3T$4:$5:$6Z")
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        _line("WARC-Record-ID", F.col("id")), _line("WARC-Date", stamp), _line("WARC-Target-URI", F.col("url")),
        _line("WARC-IP-Address", F.col("ip")), _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _line("Payload-Length", F.length("payload").cast("string")),
        F.when(revisit, F.concat(
            _line("WARC-Refers-To", F.col("kept")),
            _line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        _line("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        _line("Content-Length", F.length(block).cast("string")), F.lit("\r\n"))
    # strings keep the bytes of a payload as they are
    whole = F.concat(header.cast("binary"), block).cast("string")
    records.select(whole.alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip").text(warc_path)
