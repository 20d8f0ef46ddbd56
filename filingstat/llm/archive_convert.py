"""Conversion of legacy ARC web archives to WARC, and reading of WARC archives."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingstat.llm.runs import arrow_schema, batches_of, join_small, rows_of

# Equal payloads of at least so many bytes are stored once.
LEAST_SHARED = 100
# The header line of a record in both versions of the format.
ARC_FIELDS = {
    b"1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    b"2": ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset",
           "Filename", "Archive-length"],
}
VERSION_BLOCK = b"filedesc:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = "\r\n\r\n"

ARC_RECORD = ("archive string, start long, uri string, ip string, captured string, media_type string, http string, "
              "payload binary, payload_bytes long, payload_digest string, complete boolean")
WARC_RECORD = ("record_id string, record_type string, date string, uri string, refers_to string, http string, "
               "payload binary, payload_digest string")


def _open(content: bytes) -> io.BufferedIOBase:
    """An archive's bytes as a stream, unpacked on the way if they are compressed."""
    stream = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=stream)) if content[:2] == b"\x1f\x8b" else stream


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP headers of a response, with the blank line after them, and its body."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    ends = [(block.index(end) + len(end)) for end in (b"\r\n\r\n", b"\n\n") if end in block]
    end = min(ends, default=len(block))
    return block[:end], block[end:]


def arc_records(stream: io.BufferedIOBase) -> Iterator[tuple[int, dict[str, bytes], bytes, bool]]:
    """(start, header fields, content, complete) of every record of an ARC stream.

    A version block says which fields the header lines after it have; archives strung
    together can change them on the way. Addresses may hold blanks, so fields are counted from
    the end. The declared length alone says where a record ends. Lines that are no header are
    passed over, as after a damaged record. The last record is incomplete if the file ends early.
    """
    fields = ARC_FIELDS[b"1"]
    while True:
        start = stream.tell()
        line = stream.readline()
        if not line:
            return
        first = line.startswith(VERSION_BLOCK)
        parts = line.rstrip(b"\r\n").split(b" ") if first else line.rstrip(b"\r\n").rsplit(b" ", len(fields) - 1)
        if len(parts) < len(ARC_FIELDS[b"1"]) or not first and len(parts) != len(fields) or not parts[-1].isdigit():
            continue
        length = int(parts[-1])
        content = stream.read(length)
        if first:
            fields = ARC_FIELDS.get(content.split(b" ", 1)[0], fields)
            yield start, dict(zip(ARC_FIELDS[b"1"], parts)), content, len(content) == length
        else:
            yield start, dict(zip(fields, parts)), content, len(content) == length


def _text(value: bytes) -> str:
    return value.decode("utf-8", "replace")


def _of_files(spark: SparkSession, path: str, records: Callable[[str, bytes], Iterator[tuple]], columns: str) -> DataFrame:
    schema = arrow_schema(columns)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select("path", "content").mapInArrow(
        lambda batches: batches_of((row for file in rows_of(batches) for row in records(*file)), schema), columns)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the ARC archives below ``path``, plain or compressed, as ARC_RECORD.

    ``start`` is the record's place in the unpacked archive, ``captured`` its 14-digit date.
    ``http`` holds the headers of an HTTP response and ``payload`` what follows; both are of
    the declared length together. One archive is held in memory at a time.
    """
    def records(path: str, content: bytes) -> Iterator[tuple]:
        for start, header, block, complete in arc_records(_open(content)):
            http, payload = split_http(block)
            yield (path.rsplit("/", 1)[-1], start, *[_text(header[name]) for name in ARC_FIELDS[b"1"][:4]],
                   http.decode("latin-1"), payload, len(payload), hashlib.sha256(payload).hexdigest(), complete)

    return _of_files(spark, path, records, ARC_RECORD)


def _record_id() -> Column:
    """The same id whenever the same record of the same archive is converted."""
    name = F.sha2(F.concat_ws(" ", "archive", F.col("start").cast("string"), "uri", "captured", "payload_digest"), 256)
    return F.concat(F.lit("urn:uuid:"), F.regexp_replace(
        F.substring(name, 1, 32), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"))


def _date() -> Column:
    """The 14-digit date in the form of WARC; shorter ones are filled up, unreadable ones mean 1970."""
    digits = F.rpad(F.regexp_extract("captured", "^[1-9][0-9]{3,13}", 0), 14, "0")
    full = F.regexp_replace(digits, "^(....)(..)(..)(..)(..)(..)$", "$1-$2-$3T$4:$5:$6Z")
    full = F.regexp_replace(F.regexp_replace(full, "^(....)-00", "$1-01"), "^(....-..)-00", "$1-01")
    return F.when((full > "1") & F.try_to_timestamp(full).isNotNull(), full).otherwise("1970-01-01T00:00:00Z")


def _header(name: str, value: Column | str) -> Column:
    """One header line, or nothing when the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def to_warc(records: DataFrame, order: Column | None = None, least_shared: int = LEAST_SHARED) -> DataFrame:
    """WARC records, as one column ``value`` without RECORD_END, of records from :func:`read_arc`.

    Identifiers, dates and digests are made from the old headers and contents. A version block
    becomes ``warcinfo``, an HTTP response ``response`` and anything else ``resource``. Of
    responses with equal payloads of at least ``least_shared`` bytes only the first by
    ``order``, then by date and id, keeps its payload; the others ``revisit`` it.
    """
    kind = (F.when(F.col("uri").startswith(VERSION_BLOCK.decode()), "warcinfo")
            .when(F.col("http") != "", "response").otherwise("resource"))
    records = records.withColumns({"record_id": _record_id(), "date": _date(), "kind": kind})
    place = F.struct((F.lit(0) if order is None else order).alias("order"), "date", "record_id", "uri")
    keepers = (records.where((F.col("kind") == "response") & (F.col("payload_bytes") >= least_shared))
               .groupBy("payload_digest").agg(F.min(place).alias("keeper"), F.count("*").alias("copies"))
               .where("copies > 1").drop("copies"))
    shares = ((F.col("kind") == "response") & (F.col("payload_bytes") >= least_shared)
              & (F.col("keeper.record_id") != F.col("record_id")))
    rows = join_small(records, keepers, ["payload_digest"]).withColumn("shares", F.coalesce(shares, F.lit(False)))

    def of_revisit(value: Column) -> Column:
        return F.when(F.col("shares"), value)

    http = F.encode("http", "iso-8859-1")
    block = F.when(F.col("shares"), http).otherwise(F.concat(http, "payload"))
    media_type = (F.when(F.col("kind") == "response", "application/http; msgtype=response")
                  .when(F.col("kind") == "warcinfo", "text/plain").otherwise(F.col("media_type")))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(F.col("shares"), "revisit").otherwise(F.col("kind"))),
        _header("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        _header("WARC-Date", F.col("date")),
        _header("WARC-Filename", F.when(F.col("kind") == "warcinfo", F.col("archive"))),
        _header("WARC-Target-URI", F.when(F.col("kind") != "warcinfo", F.col("uri"))),
        _header("WARC-IP-Address", F.when((F.col("kind") != "warcinfo") & F.col("ip").rlike("^[0-9a-fA-F:.]+$"), F.col("ip"))),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        _header("WARC-Profile", of_revisit(F.lit(PROFILE))),
        _header("WARC-Refers-To", of_revisit(F.concat(F.lit("<"), "keeper.record_id", F.lit(">")))),
        _header("WARC-Refers-To-Target-URI", of_revisit(F.col("keeper.uri"))),
        _header("WARC-Refers-To-Date", of_revisit(F.col("keeper.date"))),
        _header("WARC-Truncated", F.when(~F.col("complete"), "unspecified")),
        _header("Content-Type", media_type),
        _header("Content-Length", F.length("block").cast("string")), F.lit("\r\n"))
    return rows.withColumn("block", block).select(F.concat(F.encode(header, "utf-8"), "block").cast("string").alias("value"))


def convert_archives(spark: SparkSession, source: str, target: str, order: Column | None = None,
                     least_shared: int = LEAST_SHARED) -> None:
    """Convert the ARC archives below ``source`` to compressed WARC archives in the new folder ``target``.

    ``order`` is an expression over ARC_RECORD, see :func:`to_warc`.
    """
    (to_warc(read_arc(spark, source), order, least_shared)
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(target))


def warc_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, with names in lower case, block) of every record of a WARC stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = _text(line).partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers.get("content-length", 0)))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC archives below ``path``, plain or compressed, as WARC_RECORD.

    Of a revisit, ``refers_to`` is the id of the record with its payload. Digests are as written.
    """
    def records(_: str, content: bytes) -> Iterator[tuple]:
        for headers, block in warc_records(_open(content)):
            http, payload = split_http(block)
            refers_to = headers.get("warc-refers-to")
            yield (headers.get("warc-record-id", "").strip("<>"), headers.get("warc-type"), headers.get("warc-date"),
                   headers.get("warc-target-uri"), refers_to and refers_to.strip("<>"), http.decode("latin-1"), payload,
                   headers.get("warc-payload-digest"))

    return _of_files(spark, path, records, WARC_RECORD)


def payload_index(records: DataFrame, *columns: Column) -> DataFrame:
    """Size and digest of the full payload of every captured page, without the payloads.

    ``records`` is of :func:`read_warc`. Returns record_id, record_type, payload_bytes,
    payload_digest (measured, bare SHA-256), ``columns`` (named expressions over the record)
    and ``original``, for revisits these same columns of the record that they refer to. A
    revisit has that record's size and digest; if it is missing, both are null.
    """
    own = records.where(F.col("record_type").isin("response", "revisit", "resource")).select(
        "record_id", "record_type", "refers_to", F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), *columns)
    originals = own.join(own.where("refers_to is not null").select(F.col("refers_to").alias("record_id")).distinct(),
                         "record_id").select(F.col("record_id").alias("refers_to"),
                                             F.struct(*[c for c in own.columns if c != "refers_to"]).alias("original"))
    revisits = F.col("record_type") == "revisit"
    return join_small(own, originals, ["refers_to"]).withColumns({
        name: F.when(revisits, F.col(f"original.{name}")).otherwise(F.col(name))
        for name in ("payload_bytes", "payload_digest")}).drop("refers_to")
