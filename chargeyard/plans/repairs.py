"""Jobs that repair a loaded star warehouse. Each writes a repaired copy and returns its facts with their natural keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargeyard.operators import repairs
from chargeyard.operators.warehouse import TableStore, star_facts_with_keys
from chargeyard.plans.common import materialized_stage, tables
from chargeyard.plans.warehousing import STAR_FACT_COLUMNS, load_star_batches, star_state
from chargeyard.runtime import new_run_dir


def merge_duplicate_hospitals(spark: SparkSession, root: str, loaded: str | None = None, target: str | None = None) -> DataFrame:
    """Give hospitals stored under several spellings one member each.

    ``loaded`` is the folder of a loaded star warehouse; without it the tables below ``root`` are loaded first.
    """
    if loaded is None:
        loaded = new_run_dir(spark, "star")
        star_state(spark, root, loaded)
    merged = repairs.merge_hospitals(TableStore(spark, loaded), TableStore(spark, target or new_run_dir(spark, "star_merged")))
    return star_facts_with_keys(merged).select(*STAR_FACT_COLUMNS)


def withdraw_source_files(spark: SparkSession, root: str, files: DataFrame | None = None, target: str | None = None) -> DataFrame:
    """Take ``files`` (column ``file_path``) back out of the warehouse; by default those published without a version."""
    t = tables(spark, root)
    rows, store = materialized_stage(spark, t), TableStore(spark, new_run_dir(spark, "star"))
    load_star_batches(rows, store)
    repairs.record_sources(rows.drop("received_at"), store)
    faulty = t.source_files.where("version is null") if files is None else files
    left = repairs.withdraw_files(store, faulty, TableStore(spark, target or new_run_dir(spark, "star_reduced")))
    return star_facts_with_keys(left).select(*STAR_FACT_COLUMNS)
