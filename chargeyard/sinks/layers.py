"""Writing and reading stored layers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeyard.runtime import same_path


def write_layer(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the layer stored at ``path`` with ``df``."""
    df.write.mode("overwrite").format(fmt).save(path)


def append_rows(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append ``df`` to the table at ``path``; new columns are allowed.

    Stored files are never rewritten.  Read the table back with
    :func:`read_appended` to see old and new columns under one schema.
    """
    df.write.mode("append").format(fmt).save(path)


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """Read an appended Parquet table, merging the schemas of its files."""
    return spark.read.option("mergeSchema", True).parquet(path)


def rewrite_table(
    spark: SparkSession,
    src: str,
    dst: str,
    transform: Callable[[DataFrame], DataFrame],
    fmt: str = "parquet",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Backfill a stored table: read ``src``, apply ``transform``, write ``dst``.

    Writing over the table being read would delete its files mid-scan, so
    ``dst`` must differ from ``src``.  ``src`` is never touched, so a failed
    rewrite leaves it intact.
    """
    if same_path(spark, src, dst):
        raise ValueError(f"refusing to rewrite {src} in place; write to a different path")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    out = transform(reader.load(src))
    out.write.mode("errorifexists").format(fmt).save(dst)
    return spark.read.format(fmt).load(dst)


def folder_value(key: Column) -> Column:
    """The folder value of a key. Spark stores an empty text and NULL in one folder, so texts get a mark in front."""
    return F.concat(F.lit("_"), key.cast("string"))


def folder_key(value: Column) -> Column:
    """The key that :func:`folder_value` stored."""
    return F.substring(value, 2, 2**31 - 1)


def write_by_source(
    df: DataFrame,
    root: str,
    key: str = "hospital_name",
    partition_col: str = "partition_key",
    fmt: str = "parquet",
) -> None:
    """Store one folder per value of ``key``, replacing only the folders in ``df``.

    ``partition_col`` is made from ``key`` and used as the folder column, so the
    key itself stays a typed data column. NULL and empty keys have folders of their own.  Dynamic partition overwrite leaves
    folders of other hospitals alone.  The ``rebalance`` hint clusters rows by
    hospital so each folder gets a few well-sized files instead of one file
    per task, and adaptive execution splits a hospital holding a large share
    of all rows over several tasks instead of one hot task.
    """
    (
        df.withColumn(partition_col, folder_value(F.col(key)))
        .hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .format(fmt)
        .save(root)
    )


def read_by_source(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    partition_col: str = "partition_key",
    fmt: str = "parquet",
) -> DataFrame:
    """Read a table written by :func:`write_by_source` with its declared schema.

    The schema fixes the folder column to text, so names that look like
    numbers or dates are not re-typed by partition inference.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(partition_col, T.StringType())])
    stored = spark.read.schema(full).format(fmt).load(root)
    return stored.withColumn(partition_col, folder_key(F.col(partition_col)))
