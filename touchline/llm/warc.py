"""Web archives in the WARC/1.1 format: writing them with Spark and reading damaged ones.

Archives hold one gzip member per record, so each record can be read alone. A later copy of
a payload becomes a ``revisit`` record that refers to the one ``response`` holding it.

The reader checks each member's checksum, each record's length and the payload's digest.
Where a check fails it searches for the next gzip member or version line that starts a sound
record, goes on from there, and reports the bytes in between as a gap. A damaged or cut member
still gives the sound records that can be unpacked from it.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.shared import new_path, staged, text_or_empty

#: An archive is read as one value, so its size is bounded: it holds about so many bytes, or one longer record.
ARCHIVE_BYTES = 1 << 27
GZIP = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.\d\r\n")
_START = re.compile(re.escape(GZIP) + b"|" + _VERSION_LINE.pattern)
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, payload: bytes, uri: str | None, date: str, refers_to: str | None = None) -> bytes:
    """One record: an HTTP response, or with ``refers_to`` a revisit without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}"]
    if uri:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", uri))
    lines += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response"]
    if refers_to:
        lines += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <{refers_to}>"]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def gzip_member(record: bytes) -> bytes:
    """The record as gzip whose last byte is 0.

    A member ends with its length's highest byte, which is 0 below 16 MiB; a longer record is
    followed by an empty member, which ends so too.
    """

    def member(data: bytes) -> bytes:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        return packer.compress(data) + packer.flush()

    out = member(record)
    return out if out[-1] == 0 else out + member(b"")


def _joined(members: Iterator[bytes], limit: int) -> Iterator[bytes]:
    """Members joined to runs of up to ``limit`` bytes (or one longer member), without each run's last byte."""
    run, size = [], 0
    for member in members:
        if run and size + len(member) > limit:
            yield b"".join(run)[:-1]
            run, size = [], 0
        run.append(member)
        size += len(member)
    if run:
        yield b"".join(run)[:-1]


def write_archives(payloads: DataFrame, path: str, min_revisit_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write ``id, uri, payload`` rows as archives in the new folder ``path``.

    Of rows with equal payloads of at least ``min_revisit_bytes``, the one with the largest
    id keeps the payload and the others refer to it; rows that repeat that id keep it too. A
    null payload is empty, a null URI is left out, and a null id is below all others.
    """
    row_bytes = max(1, archive_bytes // 128)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = payloads.select(
        F.col("id").cast("string").alias("id"), F.col("id").alias("rank"), F.col("uri").cast("string"),
        F.coalesce(F.col("payload"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    longest = rows.agg(F.max(F.length("payload") + F.coalesce(F.octet_length("uri"), F.lit(0)))).first()[0] or 0
    again = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("digest").agg(
        F.max(F.struct("rank", "id"))["id"].alias("first"), F.count(F.lit(1)).alias("n")
    )
    rows = rows.join(staged(again.where("n > 1").drop("n"), "revisited"), "digest", "left")

    def run(batches):
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            members = (
                gzip_member(record_bytes(f"urn:row:{i}", data, uri, date, f"urn:row:{first}" if first not in (None, i) else None))
                for i, uri, data, first in zip(*columns)
            )
            for joined in _joined(members, row_bytes):
                yield pa.RecordBatch.from_arrays([pa.array([joined], pa.binary())], names=["value"])

    members = rows.select("id", "uri", "payload", "first").mapInArrow(run, "value binary")
    # The text writer writes the bytes as they are and ends each row with the separator,
    # which is the 0 that every member ends with.
    members.select(F.col("value").cast("string")).write.option("lineSep", "\0").option(
        "maxRecordsPerFile", max(1, archive_bytes // max(row_bytes, longest))
    ).text(path)


def _headers(data: bytes) -> dict[str, str]:
    lines = data.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _plain(data: bytes, at: int) -> tuple[dict, bytes, int] | None:
    """Headers, block and end of the sound record whose version line is at ``at``."""
    head = data.find(b"\r\n\r\n", at)
    if head < 0 or not _VERSION_LINE.match(data, at):
        return None
    if _VERSION_LINE.search(data, at + 1, head + 2):  # cut headers run into the next record
        return None
    headers = _headers(data[at:head])
    length = headers.get("content-length", "")
    if not length.isdecimal():
        return None
    end = head + 4 + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        return None
    block = data[head + 4 : end]
    digest = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") == "response" and digest.startswith("sha1:"):
        if payload_digest(block.partition(b"\r\n\r\n")[2]) != digest[5:]:
            return None
    return headers, block, end + 4


def _unpack(data: bytes, at: int) -> tuple[bytes, int, bool]:
    """What the gzip member at ``at`` holds up to its first damage, where reading ended, and whether it is sound.

    A step that fails is taken again in halves, so every byte before the damage comes out.
    """
    reader, out, end, step = zlib.decompressobj(31), [], at, 65536
    while not reader.eof and end < len(data):
        before, piece = reader.copy(), data[end : end + step]
        try:
            out.append(reader.decompress(piece))
        except zlib.error:
            if len(piece) == 1:
                return b"".join(out), end, False
            reader, step = before, len(piece) // 2
            continue
        end += len(piece)
    return b"".join(out), end - len(reader.unused_data), reader.eof


def _unpacked_records(data: bytes) -> tuple[list[tuple[dict, bytes]], bool]:
    """The sound records among a member's unpacked bytes, and whether they are all it holds."""
    records, sound, at = [], True, 0
    while at < len(data):
        found = _plain(data, at)
        if found:
            records.append(found[:2])
            at = found[2]
        else:
            sound = False
            start = _VERSION_LINE.search(data, at + 1)
            at = start.start() if start else len(data)
    return records, sound


def _records_at(data: bytes, at: int) -> tuple[list[tuple[dict, bytes]], int, bool]:
    """Sound records of the member, or the plain record, at ``at``; where it ends; whether all of it is sound."""
    if not data.startswith(GZIP, at):
        found = _plain(data, at)
        return ([found[:2]], found[2], True) if found else ([], at, False)
    inner, end, whole = _unpack(data, at)
    records, sound = _unpacked_records(inner)
    return records, end, whole and sound


def read_archive(data: bytes) -> Iterator[tuple[int, int, dict | None, bytes]]:
    """``(offset, length, headers, block)`` of each record; headers are None for a gap.

    The records of one gzip member share its place. Those that are sound in a damaged member are
    returned too; the member's bytes are then also part of a gap, as some of them are lost.
    """
    at, gap = 0, None
    while at < len(data):
        records, end, sound = _records_at(data, at)
        if sound and gap is not None:
            yield gap, at - gap, None, b""
            gap = None
        for headers, block in records:
            yield at, end - at, headers, block
        if sound:
            at = end
            continue
        gap = at if gap is None else gap
        start = _START.search(data, at + 1)
        at = start.start() if start else len(data)
    if gap is not None:
        yield gap, at - gap, None, b""


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record and per damaged gap of all archives in a folder.

    ``archive, offset, length`` say where; ``kind`` is the record's type or ``gap``.
    ``payload`` is null for revisits and gaps; ``payload_bytes`` is the full payload's size,
    also for revisits. An empty archive gives no row. One archive is read by one task.
    """
    names = ["archive", "offset", "length", "kind", "record_id", "uri", "refers_to", "payload_digest", "payload_bytes", "payload"]
    kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary()]

    def row(archive, offset, length, headers, block):
        if headers is None:
            return archive, offset, length, "gap", None, None, None, None, None, None
        http, _, payload = block.partition(b"\r\n\r\n")
        size = _headers(http).get("content-length", "")
        value = lambda name: headers.get(name, "").strip("<>") or None
        revisit = headers.get("warc-type") == "revisit"
        return (
            archive, offset, length, value("warc-type"), value("warc-record-id"), value("warc-target-uri"), value("warc-refers-to"),
            (value("warc-payload-digest") or "").removeprefix("sha1:") or None,
            int(size) if revisit and size.isdecimal() else len(payload), None if revisit else payload,
        )

    def run(batches):
        for batch in batches:
            for archive, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, size = [], 0
                for found in read_archive(data.as_py()):
                    rows.append(row(archive, *found))
                    size += len(found[3])
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    schema = "archive string, offset long, length long, kind string, record_id string, uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInArrow(run, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page's HTML, read the archives back, and list their records."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    path = new_path(spark, "archives")
    write_archives(pages.select(F.col("page_id").alias("id"), F.col("url").alias("uri"), text_or_empty("html").cast("binary").alias("payload")), path)
    page = lambda column: F.expr(f"try_cast(substring_index({column}, ':', -1) AS bigint)")
    return read_archives(spark, path).where("kind != 'gap'").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
        F.col("kind").alias("record_type"), page("refers_to").alias("refers_to"),
    )
