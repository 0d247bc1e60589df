"""WARC archives in seekable Zstandard files.

Records are grouped into frames that decompress independently.  A seek table at
the end of a file (a skippable frame in the public seekable format) lists the
frames' sizes, and an index maps every record to its frame and its offset there.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.tables import Workspace

FRAME_BYTES, FILE_BYTES = 1 << 20, 1 << 26
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_INDEX = "page_id long, archive string, frame int, offset long, length long"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _location(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:/") else f"file://{folder}")


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC 1.1 record of a UTC time such as 2025-01-31T12:00:00Z; with ``refers_to``, a revisit that leaves the payload out."""
    revisit = refers_to is not None
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            "WARC-Target-URI: " + " ".join((url or "").split()), f"WARC-Payload-Digest: sha1:{_digest(payload)}", f"X-Payload-Length: {len(payload)}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
        payload = b""
    return "\r\n".join([*head, f"Content-Length: {len(payload)}", "", ""]).encode() + payload + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """A record's header fields and its payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


class _Writer:
    """One archive file, written frame by frame."""

    def __init__(self, folder: str):
        system, path = _location(folder)
        self.name = f"{uuid.uuid4().hex}.warc.zst"  # a repeated task writes another file, which no index names
        self.out, self.coder = system.open_output_stream(f"{path}/{self.name}", compression=None), zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.frame, self.size, self.written = [], 0, 0

    def add(self, record: bytes) -> tuple[int, int]:
        if self.size >= FRAME_BYTES:
            self.flush()
        at = len(self.frames), self.size
        self.frame.append(record)
        self.size += len(record)
        return at

    def flush(self) -> None:
        if self.frame:
            data = self.coder.compress(b"".join(self.frame))
            self.out.write(data)
            self.frames.append((len(data), self.size))
            self.written += len(data)
            self.frame, self.size = [], 0

    def close(self) -> None:
        self.flush()
        table = b"".join(struct.pack("<II", *x) for x in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()


def seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Where each frame of an archive starts, and its compressed size."""
    size = file.size()
    count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != _SEEKABLE:
        raise ValueError("the file has no seek table")
    entries, at, out = file.read_at(8 * count, size - 9 - 8 * count), 0, []
    for packed, _ in struct.iter_unpack("<II", entries):
        out.append((at, packed))
        at += packed
    return out


def read_record(folder: str, archive: str, frame: int, offset: int, length: int) -> bytes:
    """One record, decompressing only its frame."""
    system, path = _location(folder)
    with system.open_input_file(f"{path}/{archive}") as file:
        at, packed = seek_table(file)[frame]
        return zstandard.ZstdDecompressor().decompress(file.read_at(packed, at))[offset:offset + length]


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) and return the index.

    The payload is the html in UTF-8 (null: empty).  Of equal payloads of at least
    ``least_bytes`` bytes the smallest page_id gets the response and the others
    refer to it; rows that repeat that page_id are responses too, as are rows
    without a page_id whose payload no other page has.  Pages carry no time of their
    own, so all records have the time of this call.  ``folder`` must be reachable
    from all executors.  The index is lazy: store it before using it twice.
    """
    system, path = _location(folder)
    system.create_dir(path, recursive=True)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.encode("html", "utf-8")))
    first = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    marked = rows.join(first, "digest", "left").select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            index = []
            for page_id, url, html, refers_to in zip(*(x.to_pylist() for x in batch.columns)):
                if writer and writer.written >= FILE_BYTES:
                    writer.close()
                    writer = None
                writer = writer or _Writer(folder)
                record = record_bytes(page_id, url, html.encode(), refers_to, date)
                index.append((page_id, writer.name, *writer.add(record), len(record)))
            if index:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*index), (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))], ["page_id", "archive", "frame", "offset", "length"])
        if writer:
            writer.close()
    return marked.mapInArrow(run, _INDEX)


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Read every indexed record back: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Each task reads the frames of its records one after another.  The payload of
    every response is checked against its digest.
    """
    def number(field: str) -> int | None:
        return int(field[10:-1]) if len(field) > 11 else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _location(folder)
        decoder, place, frame = zstandard.ZstdDecompressor(), None, b""
        file, frames = None, []
        for batch in batches:
            out = []
            for archive, number_, offset, length in zip(*(batch.column(x).to_pylist() for x in ("archive", "frame", "offset", "length"))):
                if place is None or place[0] != archive:
                    file = system.open_input_file(f"{path}/{archive}")
                    frames = seek_table(file)
                if place != (archive, number_):
                    at, packed = frames[number_]
                    frame, place = decoder.decompress(file.read_at(packed, at)), (archive, number_)
                fields, payload = parse_record(frame[offset:offset + length])
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if fields["WARC-Type"] == "response" and _digest(payload) != digest:
                    raise ValueError(f"{archive}: a payload doesn't match its digest")
                out.append((number(fields["WARC-Record-ID"]), int(fields["X-Payload-Length"]), digest, fields["WARC-Type"], number(fields.get("WARC-Refers-To", ""))))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))], ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
    ordered = index.repartition("archive", "frame").sortWithinPartitions("archive", "frame", "offset")
    return ordered.mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write all pages to archives in the cluster's shared folder and return what these hold."""
    work = Workspace(pages.sparkSession, "warc")
    folder = f"{work.folder}/archives"
    return read_archives(work.store(write_archives(pages, folder)), folder)
