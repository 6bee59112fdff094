"""Conversion of legacy ARC web archives to WARC.

An ARC file opens with a record whose body names the format's version and the fields of every later
header line; each record's line also declares the length of what follows. From these the converter
synthesises what WARC wants: identifiers, ISO timestamps, record types and payload digests. Captures
with an equal payload are stored once; the others become ``revisit`` records.

Archives are written and read by Spark, so any file system that Spark knows will do. A WARC record
ends in two line breaks, which is what the text writer puts after each row.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Header fields by ARC version, for archives whose first record does not list them.
FIELDS = {
    "1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    "2": ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset",
          "Filename", "Archive-length"],
}
#: Header of a capture's HTTP response that numbers it; the lowest number of equal payloads is stored.
KEY_HEADER = "X-Page-Id"
RECORDS = """record_id string, record_type string, uri string, date string, ip string, content_type string,
    key bigint, http binary, payload binary, payload_digest string"""
CAPTURES = """record_id string, record_type string, uri string, date string, key bigint, refers_to bigint,
    payload_bytes bigint, payload_digest string, payload binary"""
#: Bytes of records that a Python worker hands back at once.
BATCH_BYTES = 16_000_000


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as web archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _opened(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _http(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP response's headers, the empty line included, and its payload."""
    head, found, payload = block.partition(b"\r\n\r\n")
    return (head + found, payload) if block.startswith(b"HTTP/") and found else (b"", block)


def _header(head: bytes, name: str) -> str | None:
    for line in head.decode("utf-8", "replace").split("\r\n"):
        field, _, value = line.partition(":")
        if field.lower() == name.lower():
            return value.strip()
    return None


def _number(text: str | None) -> int | None:
    return int(text) if text and text.lstrip("-").isdigit() else None


def arc_records(content: bytes, name: str) -> Iterator[tuple]:
    """The records of one ARC file, plain or gzipped, as rows of ``RECORDS``.

    A header line that does not fit the archive's version, or a record shorter than it declares,
    raises an error: a damaged archive must not shrink unseen.
    """
    file, fields, n = _opened(content), FIELDS["1"], 0
    while line := file.readline():
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)
        if len(values) != len(fields) or not values[-1].isdigit():
            raise ValueError(f"record {n} of {name} has no valid ARC header line")
        header = dict(zip(fields, values))
        block = file.read(int(values[-1]))
        if len(block) != int(values[-1]):
            raise ValueError(f"record {n} of {name} is shorter than it declares")
        stamp = header["Archive-date"].ljust(14, "0")
        date = f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}T{stamp[8:10]}:{stamp[10:12]}:{stamp[12:14]}Z"
        if header["URL"].startswith("filedesc:"):
            version, _, rest = block.decode("utf-8", "replace").partition("\n")
            listed = rest.split("\n")[0].split()
            fields = listed if listed[-1:] == ["Archive-length"] else FIELDS.get(version[:1], fields)
            kind, http, payload = "warcinfo", b"", block
        else:
            http, payload = _http(block)
            kind = "response" if http else "resource"
        identity = uuid.uuid5(uuid.NAMESPACE_URL, f"{name}#{n}")
        yield (f"<urn:uuid:{identity}>", kind, header["URL"], date, header["IP-address"],
               "application/http; msgtype=response" if http else header["Content-type"],
               _number(_header(http, KEY_HEADER)), http, payload, digest(payload))
        n += 1


def _batches(rows: Iterator[tuple], schema: str, sized: int) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in schema.split(",")]
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[sized] or b"")
        if size >= BATCH_BYTES or len(held) >= 5000:
            yield pd.DataFrame(held, columns=columns, dtype=object)
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=columns, dtype=object)


def convert(archives: DataFrame) -> DataFrame:
    """WARC records of ARC files given as ``path`` and ``content``, like Spark's binary files."""

    def converted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, content in zip(frame["path"], frame["content"]):
                yield from _batches(arc_records(content, path), RECORDS, 8)

    return archives.select("path", "content").mapInPandas(converted, RECORDS)


def with_revisits(records: DataFrame) -> DataFrame:
    """Turn responses into revisits of the response with the same payload and the lowest key.

    Adds ``first``: the key, identifier, address and date of that response, null for all others.
    Responses without a key come after those with one.
    """
    first = F.min_by(F.struct("key", "record_id", "uri", "date"), F.struct(F.col("key").isNull(), "key", "record_id"))
    repeated = (records.where("record_type = 'response'").groupBy("payload_digest")
                .agg(first.alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisit = (F.col("record_type") == "response") & (F.col("first.record_id") != F.col("record_id"))
    return (records.join(repeated, "payload_digest", "left")
            .withColumn("first", F.when(revisit, F.col("first")))
            .withColumn("record_type", F.when(F.col("first").isNotNull(), "revisit").otherwise(F.col("record_type"))))


def write_warcs(records: DataFrame, target: str) -> None:
    """Write records from :func:`with_revisits` as gzipped WARC files into the new folder ``target``."""
    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))

    whole = F.concat("http", F.when(F.col("first").isNull(), F.col("payload")).otherwise(F.lit(b"")))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.col("record_type")), line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Target-URI", F.when(F.col("record_type") != "warcinfo", F.col("uri"))),
        line("WARC-Date", F.col("date")), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("X-Payload-Length", F.octet_length("payload")),
        line("WARC-Refers-To", F.col("first.record_id")), line("WARC-Refers-To-Target-URI", F.col("first.uri")),
        line("WARC-Refers-To-Date", F.col("first.date")), line("X-Refers-To-Key", F.col("first.key")),
        line("WARC-Profile", F.when(F.col("first").isNotNull(),
                                    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("Content-Type", F.col("content_type")), line("Content-Length", F.octet_length(whole)), F.lit("\r\n"))
    (records.select(F.concat(head.cast("binary"), whole).cast("string").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(target))


def warc_captures(content: bytes, name: str, payloads: bool) -> Iterator[tuple]:
    """The captures of one WARC file as rows of ``CAPTURES``; the payload only if asked for."""
    file = _opened(content)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name} has no WARC record where one must begin")
        header = {}
        while (line := file.readline()).strip():
            field, _, value = line.decode("utf-8", "replace").partition(":")
            header[field.lower()] = value.strip()
        length = int(header["content-length"])
        block = file.read(length)
        if len(block) != length:
            raise ValueError(f"a record of {name} is shorter than it declares")
        kind, declared = header["warc-type"], header["warc-payload-digest"].removeprefix("sha1:")
        if kind == "warcinfo":
            continue
        http, payload = _http(block)
        if kind == "revisit":
            size = int(header["x-payload-length"])
        elif digest(payload) != declared:
            raise ValueError(f"a payload of {name} does not fit its digest")
        else:
            size = len(payload)
        yield (header["warc-record-id"], kind, header.get("warc-target-uri"), header["warc-date"],
               _number(_header(http, KEY_HEADER)), _number(header.get("x-refers-to-key")), size, declared,
               payload if payloads and kind != "revisit" else None)


def read_warcs(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All captures in a folder's WARC files, each payload checked against its digest."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, content in zip(frame["path"], frame["content"]):
                yield from _batches(warc_captures(content, path, payloads), CAPTURES, 8)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInPandas(read, CAPTURES)


def convert_archives(archives: DataFrame, target: str) -> DataFrame:
    """Convert ARC files to WARC files in ``target`` and list the captures as read back from there."""
    write_warcs(with_revisits(convert(archives)), target)
    return read_warcs(archives.sparkSession, target, payloads=False)
