"""Scanning stored tables of the landing zone and later layers."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chargeyard.schemas import DOCUMENT


def read_table(spark: SparkSession, location: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Scan a layer by path, or by catalog name when ``fmt`` is ``"table"``."""
    if fmt == "table":
        return spark.table(location)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(location)


def read_charge_json(spark: SparkSession, paths) -> DataFrame:
    """Read nested charge documents (one JSON document per file) with the declared schema.

    A declared schema avoids an inference pass and lets Spark prune unused
    nested fields.  Each document is a single record, read by one task.
    """
    return spark.read.schema(DOCUMENT).option("multiLine", True).json(paths)


class ChargeTables:
    """The landing-zone tables stored as Parquet under one folder.

    ``root/<name>.parquet`` holds table ``name``.  Each property is a lazy
    scan, so column pruning and filters reach the Parquet reader.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def scan(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return self.scan(name)

    @cached_property
    def manifest(self) -> DataFrame:
        return self.table("hospital_manifest")

    @cached_property
    def source_files(self) -> DataFrame:
        return self.table("source_files")

    @cached_property
    def tall_rows(self) -> DataFrame:
        return self.table("tall_charge_rows")

    @cached_property
    def typed_rows(self) -> DataFrame:
        return self.table("typed_charge_rows")

    @cached_property
    def wide_rows(self) -> DataFrame:
        return self.table("wide_charge_rows")

    @cached_property
    def labelled_rows(self) -> DataFrame:
        return self.table("labelled_charge_rows")

    @cached_property
    def documents(self) -> DataFrame:
        return self.table("charge_documents")
