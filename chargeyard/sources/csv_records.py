"""Cut CSV files of any size into records, with many tasks for each file.

Cells may be quoted and hold commas, doubled quotes and line breaks, so whether a line starts a record depends on all the
text before it. Spark splits a file at line breaks, and each split can begin in two ways only: at a new record or inside
a quoted cell. A first pass finds, for both, how the split ends and how many records start in it. These few numbers per
split tell where every split really begins. A second pass then cuts all splits at once. Records that reach over the
end of a split are joined from their pieces.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeyard.runtime import new_run_dir

RECORDS_PER_BATCH = 5000
BYTE_ORDER_MARK = "﻿"
RECORD = "file_path string, record_no long, cells array<string>"
_MAX_CELL = 2**31 - 1


def parse_cells(records: Iterable[str]) -> Iterator[list[str | None]]:
    """The cells of every record; empty lines give none, and empty cells are NULL."""
    csv.field_size_limit(_MAX_CELL)
    for cells in csv.reader(records):
        if cells:
            yield [cell or None for cell in cells]


def parse_text(content: str | None) -> Iterator[list[str | None]]:
    """The records of a whole file's text, without its byte order mark."""
    return parse_cells(io.StringIO((content or "").removeprefix(BYTE_ORDER_MARK), newline=""))


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a line leaves a quoted cell open, given whether it begins ``inside`` one.

    A quote opens a cell only as its first character, and closes it only if it isn't doubled.
    """
    at = 0
    while True:
        if not inside:
            if not line.startswith('"', at):
                at = line.find(",", at) + 1
                if not at:
                    return False
                continue
            at += 1
        at = line.find('"', at)
        while at >= 0 and line.startswith('""', at):
            at = line.find('"', at + 2)
        if at < 0:
            return True
        inside = False
        at = line.find(",", at) + 1
        if not at:
            return False


def _lines(value: str) -> Iterable[str]:
    """A split's line with its line break; one that holds single carriage returns is several lines."""
    return io.StringIO(f"{value}\n", newline="") if "\r" in value[:-1] else (f"{value}\n",)


def _is_blank(line: str) -> bool:
    return not line.rstrip("\r\n")


class _SplitEnds:
    """What becomes of a split that begins at a record (0) or inside a quoted cell (1): its end, and the records it starts."""

    def __init__(self):
        self.inside, self.started = [False, True], [0, 0]

    def read(self, values: pa.Array) -> None:
        special = pc.or_(pc.match_substring(values, '"'), pc.match_substring(values, "\r")).to_numpy(zero_copy_only=False)
        filled = np.concatenate([[0], np.cumsum(pc.greater(pc.binary_length(values), 0).to_numpy(zero_copy_only=False))])
        first = 0
        for at in [*np.flatnonzero(special).tolist(), len(values)]:
            for begin in (0, 1):
                self.started[begin] += 0 if self.inside[begin] else int(filled[at] - filled[first])
            if at < len(values):
                for line in _lines(values[at].as_py()):
                    for begin in (0, 1):
                        self.started[begin] += not (self.inside[begin] or _is_blank(line))
                        self.inside[begin] = ends_inside(line, self.inside[begin])
            first = at + 1


def _split_starts(lines: DataFrame) -> dict[tuple[str, int], tuple[bool, int]]:
    """For every split, whether it begins inside a quoted cell, and how many records of its file start before it.

    The driver holds one small entry per split, as it does to schedule the scan itself.
    """

    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends: dict[tuple[str, int], _SplitEnds] = {}
        for batch in batches:
            for key, values in _by_split(batch):
                ends.setdefault(key, _SplitEnds()).read(values)
        rows = [{"file_path": path, "block": block, "inside": e.inside, "started": e.started} for (path, block), e in ends.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("file_path", pa.string()), ("block", pa.int64()), ("inside", pa.list_(pa.bool_())), ("started", pa.list_(pa.int64()))]))

    found = lines.mapInArrow(summarised, "file_path string, block long, inside array<boolean>, started array<long>").collect()
    starts, path, inside, before = {}, None, False, 0
    for row in sorted(found, key=lambda r: (r.file_path, r.block)):
        if row.file_path != path:
            path, inside, before = row.file_path, False, 0
        starts[path, row.block] = inside, before
        inside, before = row.inside[inside], before + row.started[inside]
    return starts


def _by_split(batch: pa.RecordBatch) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    """The batch's lines by file and split, in order. The first line of a file loses its byte order mark."""
    paths, blocks, values = batch.columns
    codes = paths.dictionary_encode().indices.to_numpy()
    numbers = blocks.to_numpy()
    cuts = [0, *(np.flatnonzero((np.diff(codes) != 0) | (np.diff(numbers) != 0)) + 1).tolist(), len(values)]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if b > a:
            part = values.slice(a, b - a)
            if numbers[a] == 0 and part[0].as_py().startswith(BYTE_ORDER_MARK):
                part = pa.concat_arrays([pa.array([part[0].as_py().removeprefix(BYTE_ORDER_MARK)], part.type), part.slice(1)])
            yield (paths[a].as_py(), int(numbers[a])), part


class _Cutter:
    """Cuts one split into records, and into the pieces of those that reach beyond it."""

    def __init__(self, inside: bool, before: int):
        self.number, self.inside, self.held, self.leading = before - inside, inside, [], inside

    def read(self, values: pa.Array) -> Iterator[tuple[int, str, bool]]:
        """Number and text of every record that ends here, and whether it is only a piece."""
        for value in values.to_pylist():
            for line in _lines(value):
                if not self.held and not self.inside and _is_blank(line):
                    continue
                self.held.append(line)
                self.inside = ends_inside(line, self.inside)
                if not self.inside:
                    yield self.number, "".join(self.held), self.leading
                    self.number, self.held, self.leading = self.number + 1, [], False

    def rest(self) -> Iterator[tuple[int, str, bool]]:
        """The piece of a record that the split's end cuts off."""
        if self.held:
            yield self.number, "".join(self.held), True


def _same_splits(spark: SparkSession) -> SparkSession:
    """A session of its own in which repeated scans split files alike, even if executors come or go in between."""
    own = spark.newSession()
    for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        own.conf.set(name, spark.conf.get(name))
    own.conf.set("spark.sql.files.minPartitionNum", spark.conf.get("spark.sql.files.minPartitionNum", None) or str(spark.sparkContext.defaultParallelism))
    return own


def read_records(spark: SparkSession, paths) -> DataFrame:
    """Every record of the CSV files at ``paths``: ``file_path``, its 0-based ``record_no`` and its ``cells``.

    Empty lines don't count, and empty cells are NULL. The records are stored below the checkpoint folder, so reading
    them again doesn't parse the files again.
    """
    lines = _same_splits(spark).read.option("lineSep", "\n").text(paths).select("_metadata.file_path", F.col("_metadata.file_block_start").alias("block"), "value")
    starts = spark.sparkContext.broadcast(_split_starts(lines))
    schema = pa.schema([("file_path", pa.string()), ("record_no", pa.int64()), ("cells", pa.list_(pa.string())), ("block", pa.int64()), ("piece", pa.string())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, cutter = None, _Cutter(False, 0)

        def batch_of(key: tuple[str, int], found: list[tuple[int, str, bool]]) -> pa.RecordBatch:
            whole, pieces = [r for r in found if not r[2]], [r for r in found if r[2]]
            cells = [*parse_cells(text for _, text, _ in whole), *([None] * len(pieces))]
            numbers, texts = [number for number, _, _ in (*whole, *pieces)], [None] * len(whole) + [text for _, text, _ in pieces]
            columns = [key[0]] * len(cells), numbers, cells, [key[1]] * len(cells), texts
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        for batch in batches:
            for key, values in _by_split(batch):
                if key != current:
                    if cutter.held:
                        yield batch_of(current, list(cutter.rest()))
                    current, cutter = key, _Cutter(*starts.value[key])
                for first in range(0, len(values), RECORDS_PER_BATCH):
                    yield batch_of(key, list(cutter.read(values.slice(first, RECORDS_PER_BATCH))))
        if cutter.held:
            yield batch_of(current, list(cutter.rest()))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [next(parse_text(text), None) for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(cells, schema.field("cells").type)], schema.names[:3])

    folder = new_run_dir(spark, "csv_records")
    lines.mapInArrow(cut, f"{RECORD}, block long, piece string").write.parquet(folder)
    stored = spark.read.parquet(folder)
    pieces = stored.where("piece is not null").groupBy("file_path", "record_no").agg(F.array_sort(F.collect_list(F.struct("block", "piece"))).alias("pieces"))
    broken = pieces.select("file_path", "record_no", F.array_join(F.col("pieces")["piece"], "").alias("text")).mapInArrow(joined, RECORD)
    return stored.where("piece is null").select("file_path", "record_no", "cells").unionByName(broken)
