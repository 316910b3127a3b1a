"""Raw published files -> tall charge rows, documents, and the price summary made from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeyard.operators import adapters, cleaning
from chargeyard.operators.reshape import ATTRIBUTES, cell, payer_groups
from chargeyard.operators.warehouse import TableStore, load_snowflake
from chargeyard.plans.common import STAGE_COLUMNS
from chargeyard.plans.warehousing import summarize_warehouse
from chargeyard.runtime import new_run_dir
from chargeyard.sinks import read_by_source, write_by_source
from chargeyard.sources.csv_files import file_preambles, parse_records
from chargeyard.sources.csv_records import read_records
from chargeyard.sources.json_files import document_fields, parse_documents

IDENTITY = ["hospital_name", "hospital_location", "last_updated_on"]
CODES = [f"code_{i}{part}" for i in range(1, 5) for part in ("", "_type")]
TALL = [
    "description", *CODES, "setting", "drug_unit_of_measurement", "drug_type_of_measurement", "standard_charge_gross",
    "standard_charge_discounted_cash", "payer_name", "plan_name", "modifiers", "standard_charge_negotiated_dollar",
    "standard_charge_negotiated_percentage", "standard_charge_negotiated_algorithm", "estimated_amount",
    "standard_charge_methodology", "standard_charge_min", "standard_charge_max", "additional_generic_notes",
    "additional_payer_notes",
]
# Tall columns that a wide file holds once per payer and plan, and the group's field for each.
GROUPED = {"payer_name": "payer", "plan_name": "plan"} | {
    (a if a in TALL else f"standard_charge_{a}"): a for a in ATTRIBUTES
}


def tall_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tall rows of parsed CSV records, and the records that are longer than their file's header.

    A header with payer and plan groups gives one row per record and group, any other one row per record.
    """
    headers = records.filter("record_no = 2").select("file_path", F.col("cells").alias("header"))
    names = F.transform("header", lambda h: F.replace(h, F.lit("|"), F.lit("_")))
    plan = headers.select(
        "file_path",
        F.size("header").alias("width"),
        payer_groups(F.col("header")).alias("groups"),
        F.struct(*[F.nullif(F.array_position(names, F.lit(c)), F.lit(0)).cast("int").alias(c) for c in TALL]).alias("at"),
    )
    data = records.filter("record_no > 2").join(plan, "file_path")
    rejects = data.filter(F.size("cells") > F.col("width")).select("file_path", "record_no", "cells")
    fields = ["payer", "plan", *ATTRIBUTES]
    group = F.transform(
        "groups",
        lambda g: F.struct(g["payer"].alias("payer"), g["plan"].alias("plan"), *[cell(F.col("cells"), g[f"{a}_pos"]).alias(a) for a in ATTRIBUTES]),
    )
    rows = data.filter(F.size("cells") <= F.col("width")).select(
        "file_path", "cells", "at", (F.size("groups") > 0).alias("grouped"), F.inline_outer(group).alias(*fields)
    )
    named = {c: cell(F.col("cells"), F.col("at")[c]) for c in TALL}
    picked = [F.when(F.col("grouped"), F.col(GROUPED[c])).otherwise(named[c]) if c in GROUPED else named[c] for c in TALL]
    return rows.select("file_path", *[value.alias(c) for value, c in zip(picked, TALL, strict=True)]), rejects


def load_csv_records(records: DataFrame, target: str) -> DataFrame:
    """Store parsed CSV records below ``target`` as ``tall`` rows by hospital, ``preambles`` and ``rejects``; returns the tall rows.

    A rerun replaces the preambles, the rejects and the hospitals that the records bring.
    """
    spark = records.sparkSession
    file_preambles(records).write.mode("overwrite").parquet(f"{target}/preambles")
    preambles = spark.read.parquet(f"{target}/preambles")
    rows, rejects = tall_records(records)
    rejects.write.mode("overwrite").parquet(f"{target}/rejects")
    identity = preambles.select("file_path", *[F.col("metadata")[c].alias(c) for c in IDENTITY])
    columns = ["file_path", *IDENTITY, *TALL]
    write_by_source(rows.join(identity, "file_path", "left").select(*columns), f"{target}/tall")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return read_by_source(spark, f"{target}/tall", schema).select(*columns)


def load_csv_files(spark: SparkSession, paths, target: str) -> DataFrame:
    """Load the published CSV files at ``paths`` into ``target``, large files by many tasks each."""
    return load_csv_records(read_records(spark, paths), target)


def _published(spark: SparkSession, root: str, ending: str) -> DataFrame:
    return spark.read.parquet(f"{root}/published_files.parquet").filter(F.col("file_path").endswith(ending))


def ingest_published_csv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the published CSV files of ``root`` into ``target``: tall rows by hospital, preambles and rejected records.

    ``target`` keeps the tables ``tall``, ``preambles`` and ``rejects``; a rerun on it replaces what it stored before.
    Without it a fresh folder is used. Returns the stored tall rows.
    """
    work = new_run_dir(spark, "published_csv")
    parse_records(_published(spark, root, ".csv")).write.parquet(f"{work}/records")
    return load_csv_records(spark.read.parquet(f"{work}/records"), target or f"{work}/layer")


def refresh_prices_from_published_files(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The whole way from published CSV and JSON texts to the price summary by hospital.

    ``target`` (or a fresh folder) keeps every layer: ``csv``, ``silver``, ``stage``, one version of the ``warehouse`` for
    each run, the ``unreadable`` files with the reason, and the ``hospital_summary``, which is returned. Everything is
    made from the files given, so what is stored equals a first run. A file that can't be read stops nothing.
    """
    work = new_run_dir(spark, "published_prices")
    target = target or f"{work}/prices"
    parse_records(_published(spark, root, ".csv")).write.parquet(f"{work}/records")
    records = spark.read.parquet(f"{work}/records")
    parse_documents(_published(spark, root, ".json")).write.parquet(f"{work}/documents")
    parsed = spark.read.parquet(f"{work}/documents")

    headers = records.where("record_no = 2").select("file_path")
    no_header = _published(spark, root, ".csv").select("file_path").join(headers, "file_path", "left_anti").withColumn("reason", F.lit("no column header"))
    cut_off = parsed.where("document is null").select("file_path", F.lit("not one complete JSON document").alias("reason"))
    no_header.unionByName(cut_off).write.mode("overwrite").parquet(f"{target}/unreadable")

    load_csv_records(records, f"{target}/csv")
    tall = read_by_source(spark, f"{target}/csv/tall", T.StructType([T.StructField(c, T.StringType()) for c in ["file_path", *IDENTITY, *TALL]]))
    identity = spark.read.parquet(f"{target}/csv/preambles").select("file_path", *[F.col("metadata")[c].alias(c) for c in IDENTITY])
    documents = parsed.where("document is not null").select("file_path", "document.*")
    charges = adapters.type_measures(adapters.adapt_tall(tall.drop(*IDENTITY), identity)).unionByName(adapters.type_measures(adapters.adapt_documents(documents)))
    charges.write.mode("overwrite").parquet(f"{target}/silver")
    cleaning.clean_current(spark.read.parquet(f"{target}/silver")).select(*STAGE_COLUMNS).write.mode("overwrite").parquet(f"{target}/stage")

    loaded = TableStore(spark, target).next_version("warehouse")
    load_snowflake(spark.read.parquet(f"{target}/stage"), TableStore(spark, loaded))
    return summarize_warehouse(spark, loaded, "hospital_summary", f"{target}/hospital_summary")


def report_document_schemas(spark: SparkSession, root: str) -> DataFrame:
    """The published JSON files of ``root``: fields that are missing, unknown or of another type than expected."""
    return document_fields(_published(spark, root, ".json"))
