"""Conversion of legacy archives. All archives here are made up for the tests."""

from __future__ import annotations

import glob
import gzip
import hashlib
import io
import os

import pytest

from filingstat.llm.archive_convert import (ARC_FIELDS, arc_records, convert_archives, payload_index, read_arc, read_warc,
                                            warc_records)

HTTP = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\nX-Name: caf\xe9\r\n\r\n"


def _arc(version: int, records: list[tuple[bytes, bytes, bytes]]) -> bytes:
    """An archive of (address, date, content)."""
    more = b" 200 - - 0 x.arc" if version == 2 else b""
    fields = b"%d 0 maker\n%s\n" % (version, " ".join(ARC_FIELDS[b"%d" % version]).encode())
    parts = [b"filedesc://x.arc 0.0.0.0 20010203040506 text/plain%s %d\n%s" % (more, len(fields), fields)]
    parts += [b"%s 192.0.2.7 %s text/html%s %d\n%s" % (uri, date, more, len(content), content) for uri, date, content in records]
    return b"\n".join(parts) + b"\n"


LONG = b"\r\n\r\nWARC/1.1\r\n\r\nhttp://a 1 2 3 4\n" * 10 + b"\xff\x00"


@pytest.fixture
def folder(tmp_path):
    first = [(b"http://a.example/x y", b"20200101000000", HTTP + LONG), (b"http://a.example/2", b"20190101", HTTP + LONG),
             (b"http://a.example/3", b"20200101000000", HTTP + b"short"), (b"http://a.example/4", b"junk", HTTP + b"short")]
    second = [(b"dns:a.example", b"20200101000000", b"a.example 192.0.2.7"), (b"http://b.example/", b"20200101000000", HTTP),
              (b"http://b.example/same", b"20200102000000", HTTP + LONG), (b"http://b.example/none", b"20200102000000", b"")]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one.arc").write_bytes(_arc(1, first))
    # Two archives strung together, of different versions, the last cut short.
    (tmp_path / "in" / "two.arc.gz").write_bytes(gzip.compress(_arc(2, second)) + gzip.compress(
        _arc(1, [(b"http://c.example/", b"20200101000000", HTTP + LONG)])[:-20]))
    return tmp_path


def test_records_of_both_versions(spark, folder):
    rows = {row.uri: row for row in read_arc(spark, str(folder / "in")).where("uri not like 'filedesc%'").collect()}
    assert len(rows) == 9
    assert bytes(rows["http://a.example/x y"].payload) == LONG and rows["http://a.example/x y"].http == HTTP.decode("latin-1")
    assert rows["http://b.example/same"].payload_digest == hashlib.sha256(LONG).hexdigest()
    assert {uri for uri, row in rows.items() if not row.complete} == {"http://c.example/"}
    assert rows["dns:a.example"].http == "" and rows["http://b.example/none"].payload_bytes == 0


def test_round_trip(spark, folder):
    convert_archives(spark, str(folder / "in"), str(folder / "out"))
    records = read_warc(spark, str(folder / "out"))
    rows = {row.uri: row for row in records.where("uri is not null").collect()}
    assert {uri: row.record_type for uri, row in rows.items()} == {
        "http://a.example/x y": "revisit", "http://a.example/2": "response", "http://a.example/3": "response",
        "http://a.example/4": "response", "dns:a.example": "resource", "http://b.example/": "response",
        "http://b.example/same": "revisit", "http://b.example/none": "resource", "http://c.example/": "response"}
    assert bytes(rows["http://a.example/2"].payload) == LONG and rows["http://a.example/2"].http == HTTP.decode("latin-1")
    assert rows["http://a.example/2"].date == "2019-01-01T00:00:00Z" and rows["http://a.example/4"].date == "1970-01-01T00:00:00Z"
    assert rows["http://b.example/same"].refers_to == rows["http://a.example/2"].record_id
    assert len({row.record_id for row in records.collect()}) == 12 and records.where("record_type = 'warcinfo'").count() == 3
    index = {row.record_id: row for row in payload_index(records).collect()}
    same = index[rows["http://b.example/same"].record_id]
    assert (same.payload_bytes, same.payload_digest) == (len(LONG), hashlib.sha256(LONG).hexdigest())
    assert same.original.record_id == rows["http://a.example/2"].record_id


def test_written_archives_are_plain_warc(spark, folder):
    convert_archives(spark, str(folder / "in"), str(folder / "out"))
    for path in glob.glob(os.path.join(folder, "out", "*.gz")):
        content = gzip.open(path).read()
        end = 0
        for headers, block in warc_records(io.BytesIO(content)):
            assert content.startswith(b"WARC/1.1\r\nWARC-Type: ", end)
            end = content.index(block + b"\r\n\r\n", content.index(b"\r\n\r\n", end) + 4) + len(block) + 4
            assert headers["warc-record-id"].startswith("<urn:uuid:")
        assert end == len(content)


def test_order_decides_which_copy_stays(spark, folder):
    from pyspark.sql import functions as F
    convert_archives(spark, str(folder / "in"), str(folder / "out"), order=-F.ascii(F.substring("uri", 8, 1)))
    kept = read_warc(spark, str(folder / "out")).where("record_type = 'response' and length(payload) > 100")
    assert {row.uri for row in kept.collect()} == {"http://b.example/same", "http://c.example/"}


def test_damaged_lines_are_passed_over():
    archive = _arc(1, [(b"http://a/", b"2020", b"one"), (b"http://b/", b"2020", b"two")]).replace(b"text/html 3\none", b"text/html x\none")
    assert [header["URL"] for _, header, _, _ in arc_records(io.BytesIO(archive))][1:] == [b"http://b/"]


def test_no_archives(spark, tmp_path):
    (tmp_path / "in").mkdir()
    convert_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert payload_index(read_warc(spark, str(tmp_path / "out"))).collect() == []
