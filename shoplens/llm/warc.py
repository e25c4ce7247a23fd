"""Write web pages to WARC archives and read archives back, damaged ones included.

Each record is a gzip member of its own, so one bad record doesn't spoil the rest of a file. A page
whose content was already stored is written as a revisit record that refers to the first one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import as_text

#: An empty gzip member. Spark's text writer ends every row with a separator; this one holds nothing.
_EMPTY_MEMBER = bytes.fromhex("1f8b0800000000000003" "0300" "0000000000000000")
_MEMBER = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/\d\.\d\r?\n")
_START = re.compile(re.escape(_MEMBER) + b"|" + _VERSION.pattern)
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_RECORDS_PER_FILE = 5_000
_STEP = 1 << 14
_CUT_OFF = "the member is cut off"
RESULT = (
    "file string, offset long, length long, problem string, record_type string, record_id string, uri string,"
    " refers_to string, payload_digest string, payload_length long, payload binary"
)


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1 in upper case, as archives name contents."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int, uri: str | None, payload: bytes, first: int | None, captured: str) -> bytes:
    """One record as a gzip member."""
    body = _HTTP if first is not None else _HTTP + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {captured}",
        # a line break would end the header
        *([f"WARC-Target-URI: {re.sub(r'[\r\n]+', ' ', uri)}"] if uri else []),
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"X-Payload-Length: {len(payload)}",
        *([] if first is None else [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{first}>",
        ]),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + pack.flush()


def write_warc(pages: DataFrame, folder: str, least_bytes: int = 0, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``page_id, url, html`` rows as gzipped WARC files to the new ``folder``.

    The payload is the html in UTF-8 (null: empty). Of pages with equal payloads of at least
    ``least_bytes``, the smallest ``page_id`` is a response and the others are revisits of it; smaller
    payloads are all responses. Rows without ``page_id`` have no record id and are left out. Of repeated
    rows each gets a record; a page is no revisit of itself. Other columns are ignored.
    """
    rows = pages.select(
        pages["page_id"].cast("long").alias("page_id"), pages["url"].cast("string").alias("url"),
        F.coalesce(pages["html"].cast("string"), F.lit("")).alias("html"),
    ).where("page_id is not null")
    digests = rows.where(F.octet_length("html") >= least_bytes).select("page_id", F.unhex(F.sha1("html")).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
    repeated = firsts.where("first < last").select(F.reverse("digest").alias("key"), "first")
    revisits = digests.withColumn("key", F.reverse("digest")).join(repeated, "key").where("page_id > first")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                packed = [
                    _record(row["page_id"], row["url"], row["html"].encode(), row["first"], captured)
                    for row in part.to_pylist()
                ]
                yield pa.RecordBatch.from_arrays([as_text(packed)], names=["record"])

    marked = rows.join(revisits.select("page_id", "first").distinct(), "page_id", "left")
    writer = marked.mapInArrow(records, "record string").write.option("maxRecordsPerFile", _RECORDS_PER_FILE)
    writer.option("encoding", "ISO-8859-1").option("lineSep", _EMPTY_MEMBER.decode("latin-1")).text(folder)


def _parse(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and end of the record that begins at ``at``; ValueError if it isn't whole."""
    if not _VERSION.match(data, at):
        raise ValueError("no version line")
    body = data.find(b"\r\n\r\n", at) + 4
    fields = re.findall(r"([^:\r\n]+):[ \t]*([^\r\n]*)", data[at:body].decode("utf-8", "replace").partition("\n")[2])
    headers = {name.lower(): value for name, value in fields}
    size = headers.get("content-length", "")
    if body < at or not size.isdigit():
        raise ValueError("no content length")
    end = body + int(size)
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("the block doesn't end where its length says")
    return headers, data[body:end], end + 4


def _unpack(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """Content and end of the gzip member that begins at ``at``; if it fails, what came before, and the problem."""
    unpack, parts = zlib.decompressobj(31), []
    while not unpack.eof:
        if at >= len(data):
            return b"".join(parts), at, _CUT_OFF
        before = unpack.copy()
        try:
            parts.append(unpack.decompress(data[at : at + _STEP]))
        except zlib.error as error:
            # a failed step gives nothing, so it is taken again up to the byte that fails
            with suppress(zlib.error):
                for i in range(at, at + _STEP):
                    parts.append(before.decompress(data[i : i + 1]))
            return b"".join(parts), at, str(error)
        at += _STEP
    return b"".join(parts), min(at, len(data)) - len(unpack.unused_data), None


def _checked(headers: dict[str, str], block: bytes) -> bytes:
    """The record's payload; ValueError if it doesn't have the digest that the record names."""
    payload = block.partition(b"\r\n\r\n")[2] if headers.get("content-type", "").startswith("application/http") else block
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if digest and headers.get("warc-type") != "revisit" and digest != payload_digest(payload):
        raise ValueError("the payload doesn't have its digest")
    return payload


def _records(content: bytes) -> Iterator[tuple[str | None, dict[str, str], bytes]]:
    """Problem, headers and payload of each record or unreadable stretch of a member's content."""
    at, problem = 0, None
    while at < len(content):
        try:
            headers, block, end = _parse(content, at)
            payload = _checked(headers, block)
        except ValueError as error:
            problem = problem or str(error)
            following = _VERSION.search(content, at + 1)
            at = following.start() if following else len(content)
            continue
        if problem:
            yield problem, {}, b""
            problem = None
        yield None, headers, payload
        at = end
    if problem:
        yield problem, {}, b""


def _confirmed(headers: dict[str, str]) -> bool:
    """Whether a digest has shown that the record's payload is right."""
    return bool(headers.get("warc-payload-digest")) and headers.get("warc-type") != "revisit"


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes]]:
    """Offset, length, problem, headers and payload of each record or unreadable gap of an archive file.

    After a failed check the search goes on at the next version line, or the next gzip member, so all
    records beyond the damage are found again. What a gzip member gave before it failed is searched too.
    Records and gaps inside a member have the member's place. Where a member's content contradicts its
    checksum or can't be unpacked further, a record without a digest of its own may be the damaged one:
    it comes with the problem.
    """
    at, gap, until, problem = 0, None, 0, ""
    while at < len(data):
        failure, found = None, iter(())
        if data.startswith(_MEMBER, at):
            content, end, failure = _unpack(data, at)
            found = _records(content)
        else:
            try:
                headers, block, end = _parse(data, at)
                found = iter([(None, headers, _checked(headers, block))])
            except ValueError as error:
                failure = str(error)
        if failure:
            following = _START.search(data, at + 1)
            end = following.start() if following else len(data)
        for trouble, headers, payload in found:
            if trouble:
                gap, problem = (at, trouble) if gap is None else (gap, problem)
                until = end
                continue
            if gap is not None:
                yield gap, until - gap, problem, {}, b""
                gap = None
            doubt = failure if failure != _CUT_OFF and not _confirmed(headers) else None
            yield at, end - at, doubt, headers, payload
        if failure:
            gap, problem = (at, failure) if gap in (None, at) else (gap, problem)
            until = end
        at = end
    if gap is not None:
        yield gap, until - gap, problem, {}, b""


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, gzipped or not, and every gap that had to be skipped.

    A gap has a ``problem`` and its place (``file, offset, length``) but no record; for records,
    ``problem`` is null, unless damage around them leaves their content in doubt. ``payload_length`` and ``payload_digest`` are those of the full payload, for
    revisits as the record states them. A file is read by one task, so archives should be of the usual
    size, up to about a gigabyte, and executors have room for one per core.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
            *((name, pa.string()) for name in ("problem", "record_type", "record_id", "uri", "refers_to", "payload_digest")),
            ("payload_length", pa.int64()), ("payload", pa.binary()),
        ])
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                waiting: list[dict] = []
                for offset, length, problem, headers, payload in salvage(content.as_py()):
                    revisit = headers.get("warc-type") == "revisit"
                    stated = headers.get("x-payload-length", "")
                    waiting.append({
                        "file": path, "offset": offset, "length": length, "problem": problem,
                        "record_type": headers.get("warc-type"), "record_id": headers.get("warc-record-id"),
                        "uri": headers.get("warc-target-uri"), "refers_to": headers.get("warc-refers-to"),
                        "payload_digest": None if not headers else headers.get("warc-payload-digest", "").removeprefix("sha1:")
                        if revisit else payload_digest(payload),
                        "payload_length": None if not headers else int(stated) if revisit and stated.isdigit() else len(payload),
                        "payload": None if not headers or revisit else payload,
                    })
                    if len(waiting) == 500:
                        yield pa.RecordBatch.from_pylist(waiting, schema)
                        waiting = []
                yield pa.RecordBatch.from_pylist(waiting, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.where("length > 0").select("path", "content").mapInArrow(rows, RESULT)
