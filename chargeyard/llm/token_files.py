"""Token files with direct access to every token.

Ids are stored as directly addressable codes: level 0 holds the lowest eight bits of every id, and a bitmap says which
ids go on; level 1 holds the next eight bits of only those, and so on. A directory of running bit counts finds an id's
place on the next level, so reading one token touches a few bytes and decodes no block.

A file is a row of segments, each of whole documents, then a directory of the segments. All numbers are little-endian.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeyard.llm.encoding import word_encoder
from chargeyard.llm.files import each_file, input_file, output_file

MAGIC = b"DACTOK01"
SEGMENT_TOKENS = 1 << 21
RANK_BYTES = 64


def encode_levels(ids: np.ndarray) -> tuple[list[dict], bytes]:
    """Chunk levels of the ids with their bitmaps and rank directories: a table of parts, and the parts' bytes."""
    parts, out, rest = [], bytearray(), ids.astype(np.uint32)
    while True:
        more = rest >> 8
        part = {"count": len(rest), "chunks": len(out)}
        out += (rest & 255).astype(np.uint8).tobytes()
        going = more > 0
        if going.any():
            bits = np.packbits(going, bitorder="little")
            padded = np.concatenate([bits, np.zeros(-len(bits) % RANK_BYTES, np.uint8)])
            counts = np.bitwise_count(padded).reshape(-1, RANK_BYTES).sum(1, dtype=np.uint64)
            part["bits"] = len(out)
            out += padded.tobytes()
            part["ranks"] = len(out)
            out += np.concatenate([np.zeros(1, np.uint64), np.cumsum(counts)[:-1]]).astype("<u8").tobytes()
        parts.append(part)
        if "bits" not in part:
            return parts, bytes(out)
        rest = more[going]


def decode_levels(parts: list[dict], data: bytes) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(parts[0]["count"], np.uint32)
    places = np.arange(len(ids))
    for level, part in enumerate(parts):
        ids[places] |= np.frombuffer(data, np.uint8, part["count"], part["chunks"]).astype(np.uint32) << np.uint32(8 * level)
        if "bits" in part:
            bits = np.frombuffer(data, np.uint8, -(-part["count"] // 8), part["bits"])
            places = places[np.unpackbits(bits, count=part["count"], bitorder="little").astype(bool)]
    return ids


class TokenFileWriter:
    """Collects documents and writes a segment whenever enough tokens have come together."""

    def __init__(self, out: pa.NativeFile):
        self.out, self.segments, self.offset, self.tokens = out, [], 0, 0
        self.pending: list[tuple[int, bytes]] = []
        self.waiting = 0

    def add(self, doc_id: int, ids: bytes) -> None:
        self.pending.append((doc_id, ids))
        self.waiting += len(ids) // 4
        if self.waiting >= SEGMENT_TOKENS:
            self.flush()

    def flush(self) -> None:
        if not self.pending:
            return
        parts, data = encode_levels(np.frombuffer(b"".join(ids for _, ids in self.pending), "<u4"))
        names = np.array([doc_id for doc_id, _ in self.pending], "<i8").tobytes()
        ends = np.cumsum([len(ids) // 4 for _, ids in self.pending]).astype("<i8").tobytes()
        self.out.write(data + names + ends)
        self.segments.append({"offset": self.offset, "size": len(data), "documents": len(self.pending), "first": self.tokens, "levels": parts})
        self.offset += len(data) + len(names) + len(ends)
        self.tokens += self.waiting
        self.pending, self.waiting = [], 0

    def close(self) -> None:
        self.flush()
        directory = json.dumps(self.segments).encode()
        self.out.write(directory + struct.pack("<Q", len(directory)) + MAGIC)


class TokenFile:
    """Reads a token file: single tokens by position, or whole documents in order."""

    def __init__(self, path: str):
        self.file = input_file(path)
        size = self.file.size()
        length, magic = struct.unpack("<Q8s", self._at(size - 16, 16))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        self.segments = json.loads(self._at(size - 16 - length, length))

    def _at(self, offset: int, size: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(size)

    def __len__(self) -> int:
        return self.segments[-1]["first"] + self.segments[-1]["levels"][0]["count"] if self.segments else 0

    def __getitem__(self, position: int) -> int:
        """The token at a position of the whole file."""
        if not 0 <= position < len(self):
            raise IndexError(position)
        segment = self.segments[int(np.searchsorted([s["first"] for s in self.segments], position, side="right")) - 1]
        place, base, token = position - segment["first"], segment["offset"], 0
        for level, part in enumerate(segment["levels"]):
            token |= self._at(base + part["chunks"] + place, 1)[0] << (8 * level)
            if "bits" not in part:
                break
            block, inner = divmod(place, 8 * RANK_BYTES)
            bits = int.from_bytes(self._at(base + part["bits"] + block * RANK_BYTES, RANK_BYTES), "little")
            if not bits >> inner & 1:
                break
            place = struct.unpack("<Q", self._at(base + part["ranks"] + 8 * block, 8))[0] + (bits & ((1 << inner) - 1)).bit_count()
        return token

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Each document's id, its first token's position in the file, and its tokens."""
        for segment in self.segments:
            count = segment["documents"]
            data = self._at(segment["offset"], segment["size"] + 16 * count)
            ids = decode_levels(segment["levels"], data)
            names, ends = np.frombuffer(data, "<i8", 2 * count, segment["size"]).reshape(2, count).tolist()
            for name, first, end in zip(names, [0, *ends[:-1]], ends, strict=True):
                yield name, segment["first"] + first, ids[first:end]


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2) -> list[dict]:
    """Encode whole texts and write them in ascending ``doc_id`` order, one file per range of ids.

    Every document ends with ``end_id``; a NULL or empty text is that id alone. Rows of equal id are stored side by
    side. Returns each file's path and number of tokens in order: one short row per task. A retried task writes the
    same file again.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer_file), end_id.to_bytes(4, "little")
        place = TaskContext.get().partitionId()
        path = f"{folder}/tokens-{place:06d}.dac"
        with output_file(path) as out:
            writer = TokenFileWriter(out)
            for batch in batches:
                for first in range(0, batch.num_rows, 256):
                    part = batch.slice(first, 256)
                    for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist()), strict=True):
                        writer.add(doc_id, ids + end)
            writer.close()
        yield pa.RecordBatch.from_pylist([{"place": place, "path": path, "tokens": writer.tokens}])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(write, "place long, path string, tokens long").collect()
    return [{"path": f["path"], "tokens": f["tokens"]} for f in sorted(files, key=lambda f: f["place"])]


def read_token_files(spark: SparkSession, files: list[dict]) -> DataFrame:
    """Each stored document's ``doc_id``, ``start`` among all tokens, ``n_tokens`` and checksum ``ids_crc32``."""
    bases = np.cumsum([0, *(f["tokens"] for f in files)]).tolist()

    def read(path: str, place: int) -> Iterator[pa.RecordBatch]:
        rows = []
        for doc_id, start, ids in TokenFile(path).documents():
            rows.append((doc_id, bases[place] + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
            if len(rows) == 10_000:
                yield _table(rows)
                rows = []
        yield _table(rows)

    def _table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return each_file(spark, [f["path"] for f in files], read, "doc_id long, start long, n_tokens long, ids_crc32 long")
