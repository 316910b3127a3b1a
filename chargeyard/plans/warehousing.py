"""Stage -> gold: warehouse loads, rebuilds and the serving queries on top of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeyard.operators import summaries, warehouse
from chargeyard.operators.history import load_price_history
from chargeyard.operators.warehouse import TableStore
from chargeyard.plans.common import materialized_stage, split_batches, tables
from chargeyard.runtime import new_run_dir
from chargeyard.schemas import PRICE_COLUMNS


def _stage(spark: SparkSession, root: str) -> DataFrame:
    return materialized_stage(spark, tables(spark, root))


def star_state(spark: SparkSession, root: str, target: str | None = None) -> dict[str, DataFrame]:
    """Load the star at ``target`` (or a fresh folder) twice: files received before the cutoff, then all files."""
    return load_star_batches(_stage(spark, root), TableStore(spark, target or new_run_dir(spark, "star")))


def load_star_batches(rows: DataFrame, store: TableStore) -> dict[str, DataFrame]:
    """Load rows with their arrival time into the star at ``store``: early files first, then all files."""
    early, _ = split_batches(rows)
    warehouse.load_star(early.drop("received_at"), store)
    return warehouse.load_star(rows.drop("received_at"), store)


STAR_FACT_COLUMNS = [
    "charge_id", "hospital_id", "code_id", "setting_id", "plan_id",
    "hospital_name", "cpt_code", "description", "setting", "payer_name", "plan_name", *PRICE_COLUMNS,
]


def _latest_state(spark: SparkSession, root: str, target: str | None) -> tuple[DataFrame, DataFrame]:
    """Latest charges and hospital details, both loaded into ``target`` (or a fresh folder) in two arrival batches."""
    store = TableStore(spark, target or new_run_dir(spark, "latest"))
    for batch in split_batches(_stage(spark, root)):
        charges, hospitals = warehouse.load_latest(batch, store), warehouse.load_latest_hospitals(batch, store)
    return charges, hospitals


def latest_hospital_details(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One current row per hospital, stored beside the latest charges."""
    return _latest_state(spark, root, target)[1]


def load_star_warehouse(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Incremental star load; returns the final fact with its natural keys."""
    star = star_state(spark, root, target)
    return warehouse.star_facts_with_keys(star).select(*STAR_FACT_COLUMNS)


def _loaded_star(spark: SparkSession, root: str, loaded: str | None) -> dict[str, DataFrame]:
    return warehouse.read_star(TableStore(spark, loaded)) if loaded else star_state(spark, root)


def rebuild_charges_from_star(spark: SparkSession, root: str, loaded: str | None = None) -> DataFrame:
    """The flat charge table rebuilt from the star, to check that loading lost nothing.

    ``loaded`` is the folder of a loaded warehouse, which is then only read; so it is in the jobs below.
    """
    star = _loaded_star(spark, root, loaded)
    return warehouse.star_facts_with_keys(star).select(
        "hospital_name", "hospital_location", "last_updated_on", "cpt_code", "description", "setting",
        "payer_name", "plan_name", *PRICE_COLUMNS,
    )


def charges_by_payer(spark: SparkSession, root: str, loaded: str | None = None) -> DataFrame:
    """Every loaded charge with its hospital, code, gross price, plan and payer."""
    star = _loaded_star(spark, root, loaded)
    return warehouse.star_facts_with_keys(star).select(
        "hospital_name", "cpt_code", "standard_charge_gross", "plan_name", "payer_name"
    )


def two_fact_state(spark: SparkSession, root: str, target: str | None = None) -> dict[str, DataFrame]:
    """Load the two-fact warehouse at ``target``, continuing what is stored there, or in a fresh folder."""
    store = TableStore(spark, target or new_run_dir(spark, "two_fact"))
    return warehouse.load_two_fact(_stage(spark, root).drop("received_at"), store)


def load_two_fact_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """List prices and negotiated rates loaded apart; one row per rate with its charge's values."""
    tf = two_fact_state(spark, root)
    rates = tf["fact_negotiated_charge"]
    pl = tf["dim_plan"].select("plan_id", "plan_name", "payer_id")
    py = tf["dim_payer"].select("payer_id", "payer_name")
    charges = warehouse._two_fact_charges(tf)
    out = rates.join(charges, "charge_id").join(pl, "plan_id").join(py, "payer_id")
    return out.select(
        "charge_id", "plan_id", "hospital_name", "setting", "cpt_code", "description",
        "standard_charge_gross", "standard_charge_discounted_cash", "standard_charge_methodology",
        "standard_charge_min", "standard_charge_max", "payer_name", "plan_name",
        "standard_charge_negotiated_dollar", "standard_charge_negotiated_percentage",
        "standard_charge_negotiated_algorithm", "estimated_amount",
    )


def _loaded_two_fact(spark: SparkSession, root: str, loaded: str | None) -> dict[str, DataFrame]:
    return warehouse.read_two_fact(TableStore(spark, loaded)) if loaded else two_fact_state(spark, root)


def denormalize_charges(spark: SparkSession, root: str, loaded: str | None = None) -> DataFrame:
    """Every list-price charge with its own negotiated rates, if any, and all dimension attributes."""
    return warehouse.denormalize_charges(_loaded_two_fact(spark, root, loaded))


def denormalize_negotiated_rates(spark: SparkSession, root: str, loaded: str | None = None) -> DataFrame:
    """One wide row per negotiated rate with its charge's list prices."""
    return warehouse.denormalize_negotiated(_loaded_two_fact(spark, root, loaded))


def snowflake_state(spark: SparkSession, root: str, target: str | None = None) -> dict[str, DataFrame]:
    """Load the snowflake warehouse at ``target``, continuing what is stored there, or in a fresh folder."""
    store = TableStore(spark, target or new_run_dir(spark, "snowflake"))
    return warehouse.load_snowflake(_stage(spark, root).drop("received_at"), store)


def load_snowflake_warehouse(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Snowflake load that feeds the summaries; returns the fact. A second load into ``target`` adds only new facts."""
    return snowflake_state(spark, root, target)["fact"]


def summarize_warehouse(spark: SparkSession, warehouse_path: str, name: str, target: str) -> DataFrame:
    """Overwrite one summary table at ``target`` from a loaded snowflake warehouse, without loading anything."""
    summaries.SUMMARIES[name](warehouse.read_snowflake(TableStore(spark, warehouse_path))).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def _summary(spark: SparkSession, root: str, name: str) -> DataFrame:
    loaded = new_run_dir(spark, "snowflake")
    snowflake_state(spark, root, loaded)
    return summarize_warehouse(spark, loaded, name, new_run_dir(spark, f"summary_{name}"))


def hospital_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per hospital: services and average gross, cash, negotiated and estimated prices."""
    return _summary(spark, root, "hospital_summary")


def procedure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per procedure: hospitals offering it and how its negotiated rates vary."""
    return _summary(spark, root, "procedure_summary")


def payer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per payer plan: hospitals with rates and average negotiated dollar and percentage."""
    return _summary(spark, root, "payer_summary")


def hospital_procedure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Average gross and negotiated price of each procedure at each hospital."""
    return _summary(spark, root, "hospital_procedure_summary")


def setting_summary(spark: SparkSession, root: str) -> DataFrame:
    """Prices compared across care settings."""
    return _summary(spark, root, "setting_summary")


def methodology_summary(spark: SparkSession, root: str) -> DataFrame:
    """How often each contract methodology is used and what it yields on average."""
    return _summary(spark, root, "methodology_summary")


def refresh_price_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite all six summary tables from one snowflake load; one row per table with its size."""
    wh = snowflake_state(spark, root)
    out_root = new_run_dir(spark, "summaries")
    written = summaries.refresh_summaries(wh, out_root)
    rows = [(name, path, spark.read.parquet(path).count()) for name, path in written.items()]
    return spark.createDataFrame(rows, "table_name string, location string, n_rows bigint")


def hospital_negotiated_rates(
    spark: SparkSession,
    root: str,
    hospital: str = "Grand Meridian Health System Medical Center",
    limit: int = 20,
    loaded: str | None = None,
) -> DataFrame:
    """For one hospital, the highest negotiated dollar rates with setting, gross charge and estimate."""
    stored = warehouse.read_snowflake(TableStore(spark, loaded)) if loaded else snowflake_state(spark, root)
    return summaries.negotiated_rates(stored, hospital, limit)


def hash_keyed_state(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    store = TableStore(spark, new_run_dir(spark, "hash_keyed"))
    return warehouse.load_hash_keyed(_stage(spark, root).drop("received_at"), store)


def load_hash_keyed_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Tables keyed by content hashes; one row per (charge, plan) with ids and values."""
    return warehouse.hash_keyed_rows(hash_keyed_state(spark, root))


def load_latest_charges(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Latest charge per hospital, procedure, payer and plan, stored beside the latest hospital details."""
    return _latest_state(spark, root, target)[0]


def build_price_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every negotiated price with the period in which it held, loaded into ``target`` in two arrival batches."""
    store = TableStore(spark, target or new_run_dir(spark, "history"))
    for batch in split_batches(_stage(spark, root)):
        periods = load_price_history(batch, store)
    return periods


def publish_warehouse_tables(spark: SparkSession, root: str, db: str = "charge_warehouse") -> DataFrame:
    """Load the snowflake and its summaries and register them by name as external tables."""
    from chargeyard.sinks import publish_tables

    wh = snowflake_state(spark, root)
    out_root = new_run_dir(spark, "published")
    paths = {}
    for name, df in wh.items():
        path = f"{out_root}/{name}"
        df.write.parquet(path)
        paths[name] = path
    paths.update(summaries.refresh_summaries(wh, f"{out_root}/summaries"))
    return publish_tables(spark, db, paths, replace=True)
