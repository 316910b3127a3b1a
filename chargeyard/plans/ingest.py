"""Landing zone -> bronze and silver: one job per layout, and the combined silver table."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeyard.functions import match_form
from chargeyard.operators import adapters
from chargeyard.plans.common import (
    silver_rows,
    split_batches,
    store_by_hospital,
    tables,
    with_received_at,
)
from chargeyard.runtime import new_run_dir
from chargeyard.schemas import LAYOUT_TABLES, SILVER, silver_schema
from chargeyard.sinks import read_by_source, write_by_source

TEXT_SCHEMA = silver_schema(text_measures=True)
TYPED_SCHEMA = silver_schema()


def ingest_tall_files(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Tall records -> canonical CPT rows (all text), stored in bronze one folder per hospital."""
    t = tables(spark, root)
    rows = adapters.adapt_tall(t.tall_rows, t.source_files)
    return store_by_hospital(spark, rows, "bronze_tall", TEXT_SCHEMA, target)


def ingest_typed_files(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Typed records -> canonical CPT rows with numeric measures, stored in bronze."""
    t = tables(spark, root)
    rows = adapters.adapt_typed(t.typed_rows, t.source_files)
    return store_by_hospital(spark, rows, "bronze_typed", TYPED_SCHEMA, target)


def ingest_wide_files(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Wide records -> canonical CPT rows, one per record and payer-plan group, stored in bronze."""
    t = tables(spark, root)
    rows = adapters.adapt_wide(t.wide_rows, t.source_files)
    return store_by_hospital(spark, rows, "bronze_wide", TEXT_SCHEMA, target)


def ingest_labelled_files(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Labelled records -> canonical CPT rows, stored in bronze."""
    t = tables(spark, root)
    rows = adapters.adapt_labelled(t.labelled_rows, t.source_files)
    return store_by_hospital(spark, rows, "bronze_labelled", TYPED_SCHEMA, target)


def ingest_charge_documents(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Nested documents -> canonical CPT rows, stored in bronze."""
    t = tables(spark, root)
    rows = adapters.adapt_documents(t.documents)
    return store_by_hospital(spark, rows, "bronze_json", TYPED_SCHEMA, target)


def build_silver_charges(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """All five layouts as one typed silver table, stored one folder per hospital."""
    t = tables(spark, root)
    return store_by_hospital(spark, silver_rows(t), "silver", TYPED_SCHEMA, target)


def adapt_wide_single_plan(spark: SparkSession, root: str, plan: str = "Commercial") -> DataFrame:
    """Canonical rows from the chosen plan's columns of each wide file."""
    t = tables(spark, root)
    return adapters.adapt_wide_single_plan(t.wide_rows, t.source_files, plan)


def select_sources(rows: DataFrame, hospitals: DataFrame, key: str = "hospital_key") -> DataFrame:
    """Rows of the hospitals listed in ``hospitals`` (by match form), as a semi join.

    The hospital list has one row per manifest entry; the planner broadcasts it
    when it is small.
    """
    return rows.join(hospitals, match_form(rows["hospital_name"]) == hospitals[key], "left_semi")


def source_report(manifest: DataFrame, source_files: DataFrame) -> DataFrame:
    """Per manifest hospital: enabled flag, number of published files and run status."""
    entries = manifest.groupBy(match_form(F.col("HospitalName")).alias("hospital_key")).agg(
        F.coalesce(F.bool_or(F.lower(F.trim(F.col("Run"))) == "true"), F.lit(False)).alias("enabled")
    )
    files = (
        source_files.filter(F.col("hospital_name").isNotNull())
        .groupBy(match_form(F.col("hospital_name")).alias("hospital_key"))
        .agg(F.count(F.lit(1)).alias("n_files"))
    )
    report = entries.join(files, "hospital_key", "left").select(
        "hospital_key", "enabled", F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files")
    )
    return report.withColumn(
        "status",
        F.when(~F.col("enabled"), "skipped").when(F.col("n_files") == 0, "no_files").otherwise("loaded"),
    )


def load_enabled(spark: SparkSession, root: str, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Load silver rows of hospitals whose status is ``loaded`` into ``out_path/charges``.

    A layout table that is missing or cannot be read is listed in
    ``out_path/failures`` and skipped; the other layouts still load. Returns
    the report by hospital and the failures.
    """
    t = tables(spark, root)
    report = source_report(t.manifest, t.source_files)
    loaded = report.filter(F.col("status") == "loaded").select("hospital_key")
    builders = {
        "tall_charge_rows": lambda: adapters.adapt_tall(t.tall_rows, t.source_files),
        "typed_charge_rows": lambda: adapters.adapt_typed(t.typed_rows, t.source_files),
        "wide_charge_rows": lambda: adapters.adapt_wide(t.wide_rows, t.source_files),
        "labelled_charge_rows": lambda: adapters.adapt_labelled(t.labelled_rows, t.source_files),
        "charge_documents": lambda: adapters.adapt_documents(t.documents),
    }
    parts, failures = new_run_dir(spark, "enabled_parts"), []
    rows = None
    for name, build in builders.items():
        try:
            select_sources(adapters.type_measures(build()), loaded).select(*SILVER).write.parquet(f"{parts}/{name}")
        except (PySparkException, Py4JJavaError) as error:
            failures.append((name, str(error).splitlines()[0]))
            continue
        part = spark.read.parquet(f"{parts}/{name}")
        rows = part if rows is None else rows.unionByName(part)
    if rows is not None:
        write_by_source(rows, f"{out_path}/charges")
    failed = spark.createDataFrame(failures, "source_table string, error string")
    failed.write.mode("overwrite").parquet(f"{out_path}/failures")
    return report, spark.read.parquet(f"{out_path}/failures")


def run_enabled_sources(spark: SparkSession, root: str) -> DataFrame:
    """Decide which manifest hospitals run, load their rows, and report every hospital's status."""
    report, _ = load_enabled(spark, root, new_run_dir(spark, "silver_enabled"))
    return report


def read_file_metadata(spark: SparkSession, root: str) -> DataFrame:
    """One row per published file with its preamble facts, header width and record count."""
    t = tables(spark, root)
    counts = None
    for layout, table in LAYOUT_TABLES.items():
        df = t.table(table)
        if layout == "json":
            part = df.select(
                "file_path",
                F.lit(layout).alias("layout"),
                F.coalesce(F.size("standard_charge_information"), F.lit(0)).cast("long").alias("n"),
            )
        else:
            part = df.select("file_path", F.lit(layout).alias("layout"), F.lit(1).cast("long").alias("n"))
        counts = part if counts is None else counts.unionByName(part)
    per_file = counts.groupBy("file_path", "layout").agg(F.sum("n").alias("n_records"))
    sf = t.source_files
    return sf.join(per_file, ["file_path", "layout"], "left").select(
        "file_id",
        "file_path",
        "layout",
        "received_at",
        "hospital_name",
        "last_updated_on",
        "version",
        "hospital_location",
        F.when(F.col("header").isNotNull(), F.size("header")).cast("int").alias("header_width"),
        F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"),
    )


def replace_hospital_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Store early files, then let later files replace only the hospitals they contain."""
    t = tables(spark, root)
    rows = with_received_at(silver_rows(t), t)
    early, late = split_batches(rows)
    path = new_run_dir(spark, "silver_by_hospital")
    write_by_source(early.select(*SILVER), path)
    write_by_source(late.select(*SILVER), path)
    stored = read_by_source(spark, path, TYPED_SCHEMA)
    return stored.select("partition_key", *SILVER)
