"""Read legacy ARC archives, convert their records to WARC, write WARC archives, and read them back.

An ARC archive begins with a block that tells its version.  A record is a header
line, as many bytes as the line declares, and a line break.  Version 1 lines have
five fields, version 2 lines ten.  WARC asks for
more than they say, so the missing parts are derived from what is there and come
out alike in every run: record ids from URL, date and digest, timestamps from
14-digit dates, types and digests from the payloads.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.llm.common import persisted

#: Fields of a header line by version of the format.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
BREAK = b"\r\n"
#: Payloads from this size on are stored once; later copies refer to them.
SHARED_BYTES = 1000
#: Bytes of records that a reader hands on at once, about.
BATCH_BYTES = 16_000_000


def arc_blocks(archive: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Version and bytes of every record of an ARC archive, found by declared lengths.

    Archives may follow each other in one file, each with its own version block.
    """
    version = None
    while line := archive.readline():
        if not line.strip(BREAK):
            continue
        size = line.split()[-1:]
        if not size or not size[0].isdigit():
            raise ValueError(f"not an ARC header line: {line[:200]!r}")
        content = archive.read(int(size[0]))
        if len(content) < int(size[0]):
            raise ValueError(f"the archive ends within the record {line[:200]!r}")
        if line.startswith(b"filedesc://"):
            number = content.split(maxsplit=1)[:1]
            version = int(number[0]) if number and number[0].isdigit() else None
            if version not in ARC_FIELDS:
                raise ValueError(f"not a version of ARC: {content[:200]!r}")
        elif version is None:
            raise ValueError(f"no version block before {line[:200]!r}")
        else:
            yield version, line + content


def read_arc(spark, path: str) -> DataFrame:
    """``key``, ``version`` and ``record`` of every record of the ARC archives under ``path``, plain or by gzip.

    Keys follow the names of the files and the places of the records in them.
    """
    files = spark.read.format("binaryFile").load(path)
    names = sorted(r["path"] for r in files.select("path").collect())

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int32(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["key", "version", "record"])

    def run(batches):
        for found in batches:
            for name, content in zip(*found.columns):
                archive = io.BytesIO(content.as_py())
                if archive.getbuffer()[:2] == b"\x1f\x8b":
                    archive = gzip.GzipFile(fileobj=archive)
                rows, size, first = [], 0, bisect_left(names, name.as_py()) << 32
                for k, (version, record) in enumerate(arc_blocks(archive)):
                    rows.append((first + k, version, record))
                    size += len(record)
                    if size > BATCH_BYTES:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)

    return files.select("path", "content").mapInArrow(run, "key long, version int, record binary")


def parse_arc(record: bytes, version: int | None = None) -> tuple[dict[str, str], bytes]:
    """Header fields and content of one ARC record; without a ``version``, the line tells it.

    Counted from the end, fields hold no blanks, so a URL may contain some.
    """
    line, found, rest = record.partition(b"\n")
    words = line.decode("utf-8", "replace").rstrip("\r").split(" ")
    version = version or (2 if len(words) >= 10 and words[-6].isdigit() and words[-1].isdigit() and words[-3].isdigit() else 1)
    names = ARC_FIELDS[version]
    if not found or len(words) < len(names) or not words[-1].isdigit():
        raise ValueError(f"not an ARC header line: {line[:200]!r}")
    extra = len(words) - len(names)
    fields = dict(zip(names, [" ".join(words[: extra + 1]), *words[extra + 1 :]]))
    length = int(fields["length"])
    if len(rest) < length:
        raise ValueError(f"the record declares {length} bytes and has {len(rest)}")
    if rest[length:].strip(BREAK):
        raise ValueError(f"more than one record: {rest[length : length + 200]!r} follows the first")
    return fields, rest[:length]


def payload_of(content: bytes) -> bytes:
    """The body of an HTTP response; content without HTTP headers is all payload."""
    return content.partition(BREAK * 2)[2] if content.startswith(b"HTTP/") else content


def warc_date(date: str) -> str:
    """``20240131235959`` as ``2024-01-31T23:59:59Z``; shorter dates are filled up, others become the epoch."""
    digits = (date + "19700101000000"[len(date) :])[:14] if date.isdigit() and len(date) >= 4 else "19700101000000"
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:14]}Z"


def record_id(url: str, date: str, digest: str, key: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {digest} {key}')}>"


def warc_record(fields: dict[str, str], content: bytes, key: int, digest: str, refers_to: tuple | None) -> bytes:
    """One WARC record without the two line breaks that end it.

    A revisit keeps the HTTP headers and leaves out the payload.
    """
    if refers_to:
        content = content[: len(content) - len(payload_of(content))]
    http = fields["content_type"] if not content.startswith(b"HTTP/") else "application/http; msgtype=response"
    lines = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id(fields["url"], fields["date"], digest, key),
        "WARC-Date": warc_date(fields["date"]),
        "WARC-Target-URI": fields["url"],
        "WARC-IP-Address": fields["ip"],
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Source-Key": str(key),
        "Content-Type": http,
        "Content-Length": str(len(content)),
    }
    if refers_to:
        lines |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": refers_to[1], "Refers-To-Key": str(refers_to[0]), "Payload-Length": str(refers_to[2]),
        }
    head = "".join(f"{k}: {v}\r\n" for k, v in lines.items())
    return b"WARC/1.1\r\n" + head.encode() + BREAK + content


def parse_warc(archive: bytes):
    """Header fields and content of every record, found by declared lengths."""
    at = 0
    while at < len(archive):
        end = archive.index(BREAK * 2, at)
        version, *lines = archive[at:end].decode("utf-8").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines)
        start = end + 4
        at = start + int(fields["Content-Length"])
        yield fields, archive[start:at]
        if archive[at : at + 4] != BREAK * 2:
            raise ValueError(f"the record before byte {at} isn't ended")
        at += 4


def versioned(arc: DataFrame) -> DataFrame:
    """``key``, ``version`` (null where unknown) and ``record``."""
    return arc.select("key", "version" if "version" in arc.columns else F.lit(None).cast("int").alias("version"), "record")


def describe(arc: DataFrame) -> DataFrame:
    """``key``, payload size and digest, and the future record id of every ARC record."""

    def run(batches):
        for batch in batches:
            rows = []
            for key, version, record in zip(*(c.to_pylist() for c in batch.columns)):
                fields, content = parse_arc(record, version)
                payload = payload_of(content)
                digest = hashlib.sha1(payload).hexdigest()
                rows.append((key, len(payload), digest, record_id(fields["url"], fields["date"], digest, key)))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             names=["key", "size", "digest", "record_id"])

    return versioned(arc).mapInArrow(run, "key long, size long, digest string, record_id string")


def convert(arc: DataFrame) -> DataFrame:
    """``key`` and WARC ``record`` for every ARC record, given as ``key``, binary ``record`` and, if known, ``version``.

    Of equal payloads of at least 1000 bytes, the one with the largest key is a
    response and the others revisit it; smaller ones are all responses.  Keys
    are unique.  Records that aren't ARC stop the job with what is wrong.
    """
    found = persisted(describe(arc))
    # One row for each shared payload, however many copies there are.
    first = (
        found.where(F.col("size") >= SHARED_BYTES).groupBy("digest", "size")
        .agg(F.max(F.struct("key", "record_id")).alias("first"), F.count("*").alias("n")).where("n > 1")
    )
    # Written first, so that Spark knows their size and moves the records only if revisits are many.
    revisits = persisted(
        found.join(first, ["digest", "size"]).where("key <> first.key")
        .select("key", F.col("first.key").alias("first_key"), F.col("first.record_id").alias("first_id"))
    )

    def run(batches):
        for batch in batches:
            keys, versions, records, first_keys, first_ids = (c.to_pylist() for c in batch.columns)
            out = []
            for key, version, record, other, other_id in zip(keys, versions, records, first_keys, first_ids):
                fields, content = parse_arc(record, version)
                payload = payload_of(content)
                refers_to = None if other is None else (other, other_id, len(payload))
                out.append(warc_record(fields, content, key, hashlib.sha1(payload).hexdigest(), refers_to))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(out, pa.binary())], names=["key", "record"])

    rows = versioned(arc).join(revisits, "key", "left").select("key", "version", "record", "first_key", "first_id")
    return rows.mapInArrow(run, "key long, record binary")


def write(records: DataFrame, path: str, per_file: int = 2000) -> None:
    """Write WARC records as archives under ``path``, at most ``per_file`` in each.

    The text writer ends each row with the two line breaks that end a record
    and leaves the bytes as they are.
    """
    (
        records.select(F.col("record").cast("string").alias("value"))
        .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", per_file).text(path)
    )


def read(spark, path: str) -> DataFrame:
    """Every record of the archives under ``path``: ``key``, type, sizes, digest (hexadecimal) and what it refers to."""

    def run(batches):
        for batch in batches:
            for archive in batch.column(0):
                rows = []
                for fields, content in parse_warc(archive.as_py()):
                    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    revisit = fields["WARC-Type"] == "revisit"
                    payload = b"" if revisit else payload_of(content)
                    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"the payload of {fields['WARC-Record-ID']} isn't what its digest says")
                    rows.append((
                        int(fields["Source-Key"]), fields["WARC-Type"], fields["WARC-Target-URI"], fields["WARC-Date"],
                        int(fields["Payload-Length"]) if revisit else len(payload), digest,
                        int(fields["Refers-To-Key"]) if revisit else None,
                    ))
                if rows:
                    kinds = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    names = ["key", "record_type", "url", "date", "payload_bytes", "payload_digest", "refers_to"]
    kind = ("key long, record_type string, url string, date string, payload_bytes long, payload_digest string, "
            "refers_to long")
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content").mapInArrow(run, kind)
