"""Exact top-k search by inner product over a bit-sliced index.

Every component of a block of vectors is stored as bitmaps, one per binary digit, each with one bit per vector. Sums
of a few components are sliced in advance. A query's scores come from adding shifted slices with bitwise carry-save
arithmetic, for all vectors of the block at once. The top rows are then read off from the most significant slice downward, and ties at the boundary go to the
smallest ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargeyard.runtime import new_run_dir

SCALE = 256
LARGEST = 1 << 62
TOGETHER = 6


class SlicedBlock:
    """Bit slices of a block of integer vectors; rows must be in ascending order of id."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.rows = ids, len(ids)
        self.lowest = values.min(0) if values.size else np.zeros(values.shape[1], np.int64)
        lifted = (values - self.lowest).astype(np.uint64)
        self.digits = max(1, int(lifted.max()).bit_length()) if lifted.size else 1
        padded = np.zeros((lifted.shape[1], -(-self.rows // 64) * 64), np.uint64)
        padded[:, : self.rows] = lifted.T
        bits = [np.packbits((padded >> np.uint64(d) & np.uint64(1)).astype(bool), axis=1, bitorder="little") for d in range(self.digits)]
        slices = np.stack(bits, 1).view("<u8")
        self.present = np.packbits(np.arange(padded.shape[1]) < self.rows, bitorder="little").view("<u8")
        self.width = self.digits + TOGETHER.bit_length()
        self.sums = np.zeros((-(-len(slices) // TOGETHER), 1 << TOGETHER, self.width, len(self.present)), np.uint64)
        for place, own in enumerate(slices):
            group, bit = divmod(place, TOGETHER)
            known = self.sums[group, : 1 << bit]
            carry = np.zeros((len(known), len(self.present)), np.uint64)
            for d in range(self.width):
                added = own[d] if d < self.digits else np.uint64(0)
                half = known[:, d] ^ added
                self.sums[group, 1 << bit: 2 << bit, d] = half ^ carry
                carry = (known[:, d] & added) | (half & carry)

    def score_slices(self, query: np.ndarray) -> tuple[np.ndarray, int]:
        """All rows' inner products with a query as slices of a non-negative number, and the constant to add to it.

        Each binary digit of the query picks one stored sum per group of components. Its sign digit counts negatively:
        the complement is added instead, which only moves the constant.
        """
        factors = query.tolist()
        constant = sum(f * low for f, low in zip(factors, self.lowest.tolist(), strict=True))
        places = max((abs(f).bit_length() for f in factors), default=0) + 1
        width = self.width + places + len(self.sums).bit_length()
        numbers = []
        for shift in range(places):
            digits = (query >> shift & 1).tolist()
            for group, sums in enumerate(self.sums):
                chosen = sum(digit << i for i, digit in enumerate(digits[group * TOGETHER: (group + 1) * TOGETHER]))
                if chosen:
                    number = np.zeros((width, len(self.present)), np.uint64)
                    number[shift: shift + self.width] = ~sums[chosen] if shift == places - 1 else sums[chosen]
                    constant -= ((1 << self.width) - 1) << shift if shift == places - 1 else 0
                    numbers.append(number)
        while len(numbers) > 2:
            a, b, c = numbers.pop(), numbers.pop(), numbers.pop()
            half = a ^ b
            carry = np.zeros_like(a)
            np.bitwise_or(a[:-1] & b[:-1], half[:-1] & c[:-1], out=carry[1:])
            numbers += [carry, half ^ c]
        total, other = [*numbers, *[np.zeros((width, len(self.present)), np.uint64)] * 2][:2]
        out, carry = np.empty_like(total), np.zeros(len(self.present), np.uint64)
        for d in range(width):
            half = total[d] ^ other[d]
            out[d], carry = half ^ carry, (total[d] & other[d]) | (half & carry)
        return out, constant

    def top(self, query: np.ndarray, k: int, own: int | None = None) -> list[tuple[int, int]]:
        """The ``k`` best (id, score) pairs, without rows whose id is ``own``; ties go to the smaller id."""
        slices, constant = self.score_slices(query)
        tied = self.present.copy()
        if own is not None:
            first, end = np.searchsorted(self.ids, [own, own + 1]).tolist()
            for row in range(first, end):
                tied[row // 64] &= ~np.uint64(1 << row % 64)
        sure = np.zeros_like(tied)
        for d in range(len(slices) - 1, -1, -1):
            higher = tied & slices[d]
            count = int(np.bitwise_count(sure | higher).sum())
            if count > k:
                tied = higher
            else:
                sure |= higher
                tied &= ~slices[d]
                if count == k:
                    break
        chosen = np.flatnonzero(np.unpackbits(sure.view(np.uint8), bitorder="little"))
        if len(chosen) < k:
            boundary = np.flatnonzero(np.unpackbits(tied.view(np.uint8), bitorder="little"))
            chosen = np.concatenate([chosen, boundary[: k - len(chosen)]])
        words, shifts = chosen // 64, (chosen % 64).astype(np.uint64)
        return [
            (int(self.ids[row]), constant + sum(int(slices[d, w] >> s & np.uint64(1)) << d for d in range(len(slices))))
            for row, w, s in zip(chosen.tolist(), words.tolist(), shifts, strict=True)
        ]


def quantised(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows that take part and their components as ``floor(256 * x)``; shorter vectors are filled up with zeros.

    Vectors that are NULL or hold NULL or a non-finite component take no part. A component of 2**62 or more after scaling
    is an error, as its scores leave the range of a long.
    """
    rows, vectors = [], []
    for i, vector in enumerate(column.to_pylist()):
        if vector is not None and None not in vector:
            exact = np.array(vector, np.float64)
            if np.isfinite(exact).all():
                scaled = np.floor(SCALE * exact)
                if (np.abs(scaled) >= LARGEST).any():
                    raise OverflowError("a vector's component is too large for scores in the range of a long")
                rows.append(i)
                vectors.append(scaled.astype(np.int64))
    out = np.zeros((len(rows), max(map(len, vectors), default=0)), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return np.array(rows, np.int64), out


def _query_blocks(folder: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    store, path = fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)
    for found in sorted(f.path for f in store.get_file_info(fs.FileSelector(path)) if f.path.endswith(".parquet")):
        for batch in pq.ParquetFile(store.open_input_file(found)).iter_batches(4096, columns=["vec_id", "embedding"]):
            rows, values = quantised(batch.column(1))
            yield batch.column(0).to_numpy()[rows], values


def nearest(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` best vectors: ``query_id``, ``rank`` from 1, ``vec_id`` and integer ``score``.

    The queries are stored once, and every task runs them in blocks against its own part of the index, which yields at
    most ``k`` rows per query and part. Rows that share a query's id are no candidates for it. Of a query repeated
    under one id the smallest vector counts.
    """
    folder = f"{new_run_dir(spark, 'queries')}/queries"
    named = queries.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    named.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).write.parquet(folder)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = quantised(batch.column(1))
            ids = batch.column(0).to_numpy()[rows]
            order = np.argsort(ids, kind="stable")
            block = SlicedBlock(ids[order], values[order])
            for query_ids, query_values in _query_blocks(folder) if len(rows) else ():
                shared = np.zeros((len(query_values), values.shape[1]), np.int64)
                both = min(values.shape[1], query_values.shape[1])
                shared[:, :both] = query_values[:, :both]
                best = [(q, *pair) for q, query in zip(query_ids.tolist(), shared, strict=True) for pair in block.top(query, k, q)]
                columns = zip(*best, strict=True) if best else [()] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    indexed = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = indexed.mapInArrow(search, "query_id long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
