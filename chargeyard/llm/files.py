"""Files that tasks write to and read from the cluster's shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


@contextmanager
def output_file(path: str) -> Iterator[pa.NativeFile]:
    """A new file that takes its name only once it is complete, so that a retried or doubled task does no harm."""
    store, name = _located(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    part = f"{name}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(part) as out:
        yield out
    store.move(part, name)


def input_file(path: str) -> pa.NativeFile:
    """An open file that supports seeking."""
    store, name = _located(path)
    return store.open_input_file(name)


def each_file(spark: SparkSession, paths: list[str], read: Callable[[str, int], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``read(path, position in paths)`` gives for every file, one task for each."""

    def read_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column(0).to_pylist():
                yield from read(paths[i], i)

    return spark.range(0, len(paths), 1, max(1, len(paths))).mapInArrow(read_all, schema)
