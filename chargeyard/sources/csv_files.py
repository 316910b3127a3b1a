"""Readers for published standard-charge CSV files.

A published file starts with two metadata records (field names, then values), the column header is the third record, and
data follows. Every file is read with its own header and width, however wide it is; :mod:`chargeyard.sources.csv_records`
cuts files of any size into records.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeyard.functions.numbers import parse_decimal
from chargeyard.runtime import new_run_dir
from chargeyard.sources.csv_records import RECORD, RECORDS_PER_BATCH, parse_text, read_records


def parse_records(files: DataFrame) -> DataFrame:
    """Every record of whole files held in a column (``file_path``, ``content``): its 0-based ``record_no`` and its ``cells``.

    A value is parsed by one task. Files that lie in a folder are better read by :func:`read_records`, which splits them.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                path, held, number = batch.column(0)[i].as_py(), [], 0
                for cells in parse_text(batch.column(1)[i].as_py()):
                    held.append(cells)
                    if len(held) == RECORDS_PER_BATCH:
                        yield _numbered(path, number, held)
                        number, held = number + len(held), []
                if held:
                    yield _numbered(path, number, held)

    return files.select("file_path", "content").mapInArrow(parse, RECORD)


def _numbered(path: str, first: int, records: list[list[str | None]]) -> pa.RecordBatch:
    columns = [pa.array([path] * len(records), pa.string()), pa.array(range(first, first + len(records)), pa.int64()), pa.array(records, pa.list_(pa.string()))]
    return pa.RecordBatch.from_arrays(columns, ["file_path", "record_no", "cells"])


def read_preamble_records(spark: SparkSession, paths, n: int = 3) -> DataFrame:
    """The first ``n`` records of every file: ``file_path``, ``record_no`` (0-based), ``cells``."""
    return read_records(spark, paths).filter(F.col("record_no") < n)


def _cell(position: Column) -> Column:
    return F.try_element_at("cells", F.nullif(position, F.lit(0)).cast("int"))


def read_preamble_csv(spark: SparkSession, paths, header_record: int = 2, columns: Sequence[str] | None = None) -> DataFrame:
    """Data records of files whose header is record ``header_record``, all text.

    Returns ``file_path`` plus one string column per name in ``columns`` (published header text; absent in a file gives
    NULL). Without ``columns`` every name in any header becomes a column.
    """
    records = read_records(spark, paths)
    # Stored apart, the headers' size is known: one row per file.
    folder = new_run_dir(spark, "csv_headers")
    records.filter(F.col("record_no") == header_record).select("file_path", F.col("cells").alias("header")).write.parquet(folder)
    headers = spark.read.parquet(folder)
    if columns is None:
        names = headers.select(F.explode("header").alias("name")).where("name is not null").distinct()
        columns = sorted(row.name for row in names.collect())
    places = headers.select("file_path", F.array(*[F.coalesce(F.array_position("header", F.lit(name)), F.lit(0)) for name in columns]).alias("places"))
    data = records.filter(F.col("record_no") > header_record).join(places, "file_path")
    return data.select("file_path", *[_cell(F.col("places")[i]).alias(name) for i, name in enumerate(columns)])


def read_csv_skip_lines(spark: SparkSession, paths, n: int, infer: bool = False) -> DataFrame:
    """Skip ``n`` records, take the next as header, and optionally infer number columns.

    Inference is one aggregate: a column becomes double when every non-NULL value reads as a decimal number.
    """
    df = read_preamble_csv(spark, paths, header_record=n)
    if not infer:
        return df
    cols = [c for c in df.columns if c != "file_path"]
    checks = df.agg(*[F.bool_and(F.col(f"`{c}`").isNull() | parse_decimal(F.col(f"`{c}`")).isNotNull()).alias(f"c{i}") for i, c in enumerate(cols)]).first()
    return df.select("file_path", *[(parse_decimal(F.col(f"`{c}`")) if checks[f"c{i}"] else F.col(f"`{c}`")).alias(c) for i, c in enumerate(cols)])


def read_csv_positional(spark: SparkSession, paths, names: Sequence[str], skip: int = 3) -> DataFrame:
    """Ignore each file's header and name its first ``len(names)`` cells by position."""
    data = read_records(spark, paths).filter(F.col("record_no") >= skip)
    return data.select("file_path", *[_cell(F.lit(i + 1)).alias(name) for i, name in enumerate(names)])


def read_csv_typed(spark: SparkSession, paths, schema: T.StructType, skip: int = 3) -> DataFrame:
    """Read by position with a declared schema; numbers that do not parse become NULL."""
    text = read_csv_positional(spark, paths, schema.names, skip=skip)
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            c = parse_decimal(c).cast(field.dataType)
        elif not isinstance(field.dataType, T.StringType):
            c = F.trim(c).try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return text.select("file_path", *cols)


def file_preambles(records: DataFrame) -> DataFrame:
    """One row per file of parsed ``records``: ``file_path`` and a map from the first record's names to the second's values."""
    first = records.filter(F.col("record_no") < 2).groupBy("file_path").agg(
        F.max(F.when(F.col("record_no") == 0, F.col("cells"))).alias("names"),
        F.coalesce(F.max(F.when(F.col("record_no") == 1, F.col("cells"))), F.array().cast("array<string>")).alias("values"),
    )
    pairs = F.filter(F.arrays_zip("names", "values"), lambda p: p["names"].isNotNull())
    unique = F.filter(pairs, lambda p, i: F.array_position(F.transform(pairs, lambda q: q["names"]), p["names"]) == i + 1)
    return first.select("file_path", F.map_from_entries(unique).alias("metadata"))


def read_file_preamble(spark: SparkSession, paths) -> DataFrame:
    """One row per file from its two metadata records: ``file_path`` and a map from name to value."""
    return file_preambles(read_records(spark, paths))
