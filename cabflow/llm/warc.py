"""Web archives in seekable Zstandard bundles.

A bundle holds WARC/1.1 records in independent Zstandard frames of about a
megabyte and ends with a skippable frame that lists every frame's compressed
and decompressed size (the seekable format's seek table).  An index maps each
record to its bundle, frame and offset in the decompressed frame, so one
record costs one small read.  Pages with equal payloads are stored once; the
others become ``revisit`` records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.storage import open_output, open_random_access, written
from cabflow.session import run_folder

FRAME_BYTES = 1 << 20
FRAMES_PER_TASK = 32
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "urn:page:"

INDEX = "page_id long, bundle string, frame int, frame_offset long, record_bytes long"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool,
           date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response."""
    head = [b"WARC/1.1", b"WARC-Type: " + (b"revisit" if revisit else b"response"),
            f"WARC-Record-ID: <{_RECORD}{'' if page_id is None else page_id}>".encode(), f"WARC-Date: {date}".encode(),
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}".encode(),
            f"X-Payload-Bytes: {len(payload)}".encode()]
    if url:
        head.append(f"WARC-Target-URI: {quote(url, safe=';/?:@&=+$,#%[]!*()~')}".encode())
    if revisit:
        head += [f"WARC-Profile: {_REVISIT}".encode(), f"WARC-Refers-To: <{_RECORD}{refers_to}>".encode()]
    body = _HTTP % len(payload) + (b"" if revisit else payload)
    head += [b"Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}".encode()]
    return b"\r\n".join(head) + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and payload (after the HTTP head) of each record in ``data``."""
    at = 0
    while at < len(data):
        head_end = data.index(b"\r\n\r\n", at)
        fields = dict(x.split(": ", 1) for x in data[at:head_end].decode().split("\r\n")[1:])
        end = head_end + 4 + int(fields["Content-Length"])
        yield fields, data[data.index(b"\r\n\r\n", head_end + 4) + 4:end]
        at = end + 4


class BundleWriter:
    """Appends records to a bundle; ``add`` returns the record's frame and offset in it."""

    def __init__(self, path: str, frame_bytes: int = FRAME_BYTES):
        self.file, self.frame_bytes = open_output(path), frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.parts: list[bytes] = []
        self.filled = 0

    def add(self, data: bytes) -> tuple[int, int]:
        if self.filled and self.filled + len(data) > self.frame_bytes:
            self._flush()
        place = len(self.frames), self.filled
        self.parts.append(data)
        self.filled += len(data)
        return place

    def _flush(self) -> None:
        frame = self.compressor.compress(b"".join(self.parts))
        self.file.write(frame)
        self.frames.append((len(frame), self.filled))
        self.parts, self.filled = [], 0

    def close(self) -> None:
        if self.filled:
            self._flush()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack(
            "<IBI", len(self.frames), 0, _SEEKABLE)
        self.file.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.file.close()


class BundleReader:
    """Reads single frames of a bundle through its seek table."""

    def __init__(self, path: str):
        self.file = open_random_access(path)
        size = self.file.size()
        self.file.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", self.file.read(9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        self.file.seek(size - 9 - 8 * count)
        self.sizes = list(struct.iter_unpack("<II", self.file.read(8 * count)))
        self.starts = [0]
        for compressed, _ in self.sizes:
            self.starts.append(self.starts[-1] + compressed)

    def frame(self, number: int) -> bytes:
        self.file.seek(self.starts[number])
        compressed, plain = self.sizes[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read(compressed), max_output_size=plain)

    def close(self) -> None:
        self.file.close()


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``payload`` (null html: empty) and ``refers_to``, the page that holds an equal payload.

    The largest page_id of equal payloads holds it.  Payloads are compared by
    length and SHA-256; the largest ids are pre-aggregated, and only digests
    that occur twice are joined back.
    """
    plain = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    keyed = plain.withColumn("digest", F.concat(F.sha2("payload", 256), F.octet_length("payload").cast("string")))
    # Written, so that Spark can split the join below where very many pages share a payload.
    shared = written(keyed.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("copies"))
                     .where("copies > 1").drop("copies"), "shared-payloads")
    return (keyed.join(shared, "digest", "left")
            .select("page_id", "url", "payload",
                    F.when(~F.col("holder").eqNullSafe(F.col("page_id")), F.col("holder")).alias("refers_to")))


def write_bundles(pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z",
                  frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as bundles below ``folder``; returns the record index.

    Every task streams its rows into a bundle of its own.  ``date`` is the
    capture time in each record.  Rows that repeat a page_id are records of
    their own; a null page_id is kept as an empty record name, and can't be
    referred to.  An empty table writes no bundle.
    """
    folder = folder or run_folder(pages.sparkSession, "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            index = []
            for row in range(batch.num_rows):
                page_id, url, payload, refers_to = (batch[c][row].as_py() for c in
                                                    ("page_id", "url", "payload", "refers_to"))
                if bundle is None:
                    path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
                    bundle = BundleWriter(path, frame_bytes)
                data = record(page_id, url, payload, refers_to, refers_to is not None, date)
                index.append((page_id, path, *bundle.add(data), len(data)))
            if index:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*index), (pa.int64(), pa.string(), pa.int32(), pa.int64(),
                                                                  pa.int64()))],
                    ["page_id", "bundle", "frame", "frame_offset", "record_bytes"])
        if bundle is not None:
            bundle.close()

    return written(with_revisits(pages).mapInArrow(write, INDEX), "warc-index")


def read_bundles(index: DataFrame) -> DataFrame:
    """Every record of the bundles in ``index``, frame by frame.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` and ``payload`` (null for revisits).  A
    response's length and digest are taken from the payload itself.
    """

    def number(name: str | None) -> int | None:
        digits = (name or "").strip("<>").removeprefix(_RECORD)
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            opened, reader = None, None
            for path, frame in zip(batch["bundle"].to_pylist(), batch["frame"].to_pylist()):
                if path != opened:
                    if reader:
                        reader.close()
                    opened, reader = path, BundleReader(path)
                rows = []
                for fields, payload in parse_records(reader.frame(frame)):
                    revisit = fields["WARC-Type"] == "revisit"
                    rows.append((
                        number(fields["WARC-Record-ID"]),
                        int(fields["X-Payload-Bytes"]) if revisit else len(payload),
                        fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
                        fields["WARC-Type"], number(fields.get("WARC-Refers-To")), None if revisit else payload))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string(),
                                                                 pa.int64(), pa.binary()))],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])
            if reader:
                reader.close()

    frames = index.select("bundle", "frame").distinct()
    # A row here stands for a megabyte or more, which Spark can't know when it sizes partitions.
    tasks = -(-frames.count() // FRAMES_PER_TASK) or 1
    frames = frames.repartition(tasks, "bundle", "frame").sortWithinPartitions("bundle", "frame")
    return frames.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                   "refers_to long, payload binary")


def read_record(index: DataFrame, page_id: int) -> list[tuple[dict[str, str], bytes]]:
    """The records of one page, each by one seek into its frame."""
    found = []
    for row in index.where(F.col("page_id") == page_id).collect():
        reader = BundleReader(row.bundle)
        data = reader.frame(row.frame)[row.frame_offset:row.frame_offset + row.record_bytes]
        found += parse_records(data)
        reader.close()
    return found
