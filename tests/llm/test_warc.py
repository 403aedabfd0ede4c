"""ARC records converted to WARC, written and read back."""

from __future__ import annotations

import gzip
import hashlib
import io

import pytest

from rebuy.llm import warc
from rebuy.llm.jobs import archived_records

HTTP = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n"


def arc(content: bytes, version: int, url: str = "http://a.example/x y", date: str = "20200102030405") -> bytes:
    more = " 200 - - 17 f.arc" if version == 2 else ""
    return f"{url} 192.0.2.7 {date} text/html{more} {len(content)}\n".encode() + content + b"\n"


def test_both_versions_are_parsed():
    for version in (1, 2):
        fields, content = warc.parse_arc(arc(b"a\nb", version))
        assert content == b"a\nb" and fields["url"] == "http://a.example/x y" and fields["date"] == "20200102030405"
        assert ("filename" in fields) == (version == 2)
    for bad in (b"", b"one two\n", b"u 1.2.3.4 2020 text/html 9\nshort", b"u 1.2.3.4 2020 text/html x\n"):
        with pytest.raises(ValueError):
            warc.parse_arc(bad)
    assert warc.warc_date("20200102030405") == "2020-01-02T03:04:05Z"
    assert warc.warc_date("2020") == "2020-01-01T00:00:00Z" and warc.warc_date("") == "1970-01-01T00:00:00Z"


def test_archives_hold_every_payload_once(spark):
    big, utf = b"x" * 1000, ("é\r\n\r\nWARC/1.1\r\n\r\n" * 300).encode()
    payloads = [b"", big, b"small", b"small", big, utf, big + b"y", b"\xff\x00" * 600, utf, b"\r\n\r\n", b"z" * 3_000_000]
    rows = [(i, arc(HTTP + p, 1 + i % 2), "n", "n") for i, p in enumerate(payloads)]
    table = spark.createDataFrame(rows, "key long, record binary, digest string, first string")
    found = {r["page_id"]: r for r in archived_records(table.repartition(3)).collect()}
    assert len(found) == len(payloads)
    for i, p in enumerate(payloads):
        last = max(k for k, q in enumerate(payloads) if q == p)
        shared = len(p) >= 1000 and last != i
        assert found[i]["payload_bytes"] == len(p) and found[i]["payload_digest"] == hashlib.sha1(p).hexdigest()
        assert (found[i]["record_type"], found[i]["refers_to"]) == (("revisit", last) if shared else ("response", None))
        assert found[i]["url"] == "http://a.example/x y" and found[i]["date"] == "2020-01-02T03:04:05Z"
    assert archived_records(table.limit(0)).count() == 0


def archive(version: int, records: list[bytes]) -> bytes:
    """An ARC archive with its version block."""
    return arc(f"{version} 0 someone\nURL and so on\n".encode(), version, "filedesc://f.arc") + b"".join(records)


def test_whole_archives_are_read_by_declared_lengths(spark, tmp_path):
    # With these blanks in its URL, a line of version 1 looks like one of version 2.
    odd = "http://a.example/x 1 2 3 4 5"
    contents = [HTTP + b"one\n\nfiledesc://no 1 2 3 4\n", b"", b"\n\n", HTTP + b"\xff" * 2000, b"end"]
    old, new = archive(1, [arc(c, 1, odd) for c in contents]), archive(2, [arc(c, 2) for c in contents])
    files = {"a.arc": old, "b.arc": new, "c.arc": old + new, "d.arc": b"",
             "e.arc.gz": b"".join(gzip.compress(part) for part in (archive(2, []), arc(contents[0], 2), arc(contents[3], 2)))}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    table = warc.read_arc(spark, str(tmp_path))
    rows = table.orderBy("key").collect()
    assert [warc.parse_arc(bytes(r["record"]), r["version"])[1] for r in rows] == [*contents * 4, contents[0], contents[3]]
    assert [r["version"] for r in rows] == [1] * 5 + [2] * 5 + [1] * 5 + [2] * 7
    found = archived_records(table).collect()
    assert len(found) == len(rows) and {r["url"] for r in found} == {odd, "http://a.example/x y"}
    for bad in (arc(b"no version block", 1), old[:-9], archive(3, []), old + b"left over\n"):
        with pytest.raises(ValueError):
            list(warc.arc_blocks(io.BytesIO(bad)))
    with pytest.raises(ValueError):
        warc.parse_arc(arc(b"one", 1) + arc(b"two", 1))
