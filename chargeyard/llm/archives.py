"""Web archives as seekable Zstandard bundles.

WARC records are compressed in independent frames. A seek table at the end gives every frame's size, and an index
before it maps record ids to frames and offsets within them, so one record costs one small read. Both are skippable
frames: ordinary Zstandard tools still unpack a bundle to a plain WARC file.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeyard.llm.files import each_file, input_file, output_file

FRAME_BYTES = 1 << 18
REVISIT_BYTES = 100
_SKIPPABLE, _SEEK_TABLE, _SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str(page_id))}>"


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit of an earlier record with the same payload. Control characters of a URL are escaped."""
    address = "".join(c if c > " " and c != "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url or f"urn:page:{page_id}")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_record_id(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {address}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
        f"Page-ID: {page_id}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: {_record_id(refers_to)}", f"Refers-To-Page-ID: {refers_to}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record's WARC fields, HTTP fields and payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


@dataclass
class BundleWriter:
    """Groups records into frames; ``close`` adds the index and the seek table."""

    out: pa.NativeFile
    frames: list[tuple[int, int]] = field(default_factory=list)
    index: list[tuple[int, int, int, int]] = field(default_factory=list)
    pending: bytearray = field(default_factory=bytearray)

    def add(self, key: int, record: bytes) -> None:
        self.index.append((key, len(self.frames), len(self.pending), len(record)))
        self.pending += record
        if len(self.pending) >= FRAME_BYTES:
            self._end_frame()

    def _end_frame(self) -> None:
        if self.pending:
            packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.pending))
            self.out.write(packed)
            self.frames.append((len(packed), len(self.pending)))
            self.pending = bytearray()

    def close(self) -> None:
        self._end_frame()
        index = np.array(self.index, "<i8").tobytes()
        self.out.write(struct.pack("<II", _SKIPPABLE, len(index)) + index)
        entries = b"".join(struct.pack("<II", *frame) for frame in [*self.frames, (8 + len(index), 0)])
        self.out.write(struct.pack("<II", _SEEK_TABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(self.frames) + 1, 0, _SEEKABLE))


class Bundle:
    """Reads a bundle: one record by id, or all in order."""

    def __init__(self, path: str):
        self.file = input_file(path)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = size - 17 - 8 * count
        sizes = np.frombuffer(self._at(table + 8, 8 * count), "<u4").reshape(count, 2).astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(sizes[:, 0])]).tolist()
        index = self._at(self.starts[-2] + 8, int(sizes[-1, 0]) - 8)
        self.index = np.frombuffer(index, "<i8").reshape(-1, 4)

    def _at(self, offset: int, size: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(size)

    def frame(self, number: int) -> bytes:
        return zstandard.ZstdDecompressor().decompress(self._at(self.starts[number], self.starts[number + 1] - self.starts[number]))

    def record(self, key: int) -> bytes:
        """The first record stored under an id."""
        rows = self.index[self.index[:, 0] == key]
        if not len(rows):
            raise KeyError(key)
        _, number, offset, length = rows[0].tolist()
        return self.frame(number)[offset: offset + length]

    def records(self) -> Iterator[bytes]:
        held, frame = -1, b""
        for _, number, offset, length in self.index.tolist():
            if number != held:
                held, frame = number, self.frame(number)
            yield frame[offset: offset + length]


def _revisits(pages: DataFrame) -> DataFrame:
    """Pages that repeat the payload of a page with a smaller id. Only ids and digests are shuffled."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    digests = pages.select(F.col("page_id").cast("long").alias("page_id"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("bytes"))
    digests = digests.where(F.col("bytes") >= REVISIT_BYTES).select("page_id", "digest").distinct()
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1").drop("pages")
    return digests.join(first, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to")


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z") -> list[str]:
    """Write one WARC record per page into bundles below ``folder`` and return their paths, one per task.

    The payload is the page's HTML (NULL: empty). Of pages with the same payload of at least 100 bytes the one with the
    smallest id is stored and the others refer to it. A page repeated under one id is stored each time.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.zst"
        with output_file(path) as out:
            bundle = BundleWriter(out)
            for batch in batches:
                for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    page_id, url, html, refers_to = row
                    bundle.add(page_id, warc_record(page_id, url, (html or "").encode(), refers_to, date))
            bundle.close()
        yield pa.RecordBatch.from_pylist([{"path": path}])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    digest = F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256)
    marked = rows.withColumn("digest", digest).join(_revisits(pages), ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")
    return sorted(f["path"] for f in marked.mapInArrow(write, "path string").collect())


def read_archives(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per stored record: page, payload size and digest, record type, and the page a revisit refers to."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def read(path: str, _: int) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for record in Bundle(path).records():
            fields, http, payload = parse_record(record)
            kind = fields["WARC-Type"]
            digest = fields["WARC-Payload-Digest"].removeprefix("sha256:") if kind == "revisit" else hashlib.sha256(payload).hexdigest()
            refers_to = int(fields["Refers-To-Page-ID"]) if kind == "revisit" else None
            rows.append((int(fields["Page-ID"]), int(http["Content-Length"]), digest, kind, refers_to))
        for first in range(0, len(rows), 10_000):
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows[first: first + 10_000]], schema)

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    schema = pa.schema(list(zip(names, kinds, strict=True)))
    return each_file(spark, paths, read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
