"""Jobs that keep a lasting warehouse current, run after run."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeyard.operators.kept_summaries import update_summaries
from chargeyard.operators.runs import LEDGER, load_star_run
from chargeyard.operators.warehouse import SNOWFLAKE_MEASURES, TableStore, load_snowflake, read_snowflake
from chargeyard.plans.common import SIDE_BY_SIDE, stage_rows, tables, with_received_at
from chargeyard.runtime import new_run_dir

# Files received from one of these instants on belong to the next update run.
UPDATE_CUTOFFS = (datetime(2024, 7, 1, tzinfo=timezone.utc), datetime(2025, 1, 1, tzinfo=timezone.utc))


def _staged_runs(spark: SparkSession, root: str, run: F.Column) -> DataFrame:
    """Cleaned charge rows of known files with their ``run``, stored in one folder for each run."""
    t = tables(spark, root)
    path = new_run_dir(spark, "stage_runs")
    rows = with_received_at(stage_rows(t), t).where("received_at is not null")
    rows.withColumn("run", run).drop("received_at").sortWithinPartitions("run", *SIDE_BY_SIDE).write.partitionBy("run").parquet(path)
    return spark.read.parquet(path)


def continue_warehouse_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the files of each calendar quarter (UTC) into the star warehouse at ``target``, one run after the other.

    Every run knows only where the warehouse lies and continues what is stored there. Returns what each run added.
    Starting the job again with the same files adds nothing.
    """
    target = target or new_run_dir(spark, "star")
    quarter = F.to_date(F.trunc(F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("received_at").cast("timestamp_ntz"))), "quarter"))
    files = tables(spark, root).source_files.select(quarter.alias("quarter")).groupBy("quarter").agg(F.count(F.lit(1)).alias("n")).orderBy("quarter").collect()
    rows = _staged_runs(spark, root, quarter)
    for period in files:
        load_star_run(rows.where(F.col("run") == F.lit(period.quarter)).drop("run"), TableStore(spark, target), period.quarter, period.n)
    return TableStore(spark, target).read(LEDGER).drop("digest").withColumnRenamed("period", "quarter_start")


def _update_runs(spark: SparkSession, root: str, target: str, summaries: bool) -> None:
    number = sum(((F.col("received_at") >= F.lit(cutoff)).cast("int") for cutoff in UPDATE_CUTOFFS), F.lit(0))
    rows = _staged_runs(spark, root, number)
    for run in range(len(UPDATE_CUTOFFS) + 1):
        store = TableStore(spark, target)
        load_snowflake(rows.where(F.col("run") == run).drop("run"), store, update=True)
        if summaries:
            update_summaries(store)


def update_snowflake_warehouse(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the snowflake warehouse at ``target`` in three runs by arrival; later runs update the prices of known charges.

    Returns the final facts with their dimensions' values.
    """
    target = target or new_run_dir(spark, "snowflake")
    _update_runs(spark, root, target, summaries=False)
    stored = read_snowflake(TableStore(spark, target))
    out = stored["fact"]
    for name, id_col, values in (
        ("dim_hospital", "hospital_id", ["hospital_name"]), ("dim_procedure", "procedure_id", ["cpt_code", "description"]),
        ("dim_plan", "plan_id", ["plan_name", "payer_id"]), ("dim_payer", "payer_id", ["payer_name"]), ("dim_setting", "setting_id", ["setting"]),
        ("dim_methodology", "methodology_id", ["methodology"]),
    ):
        out = out.join(stored[name].select(id_col, *values), id_col)
    return out.select("fact_id", "hospital_name", "cpt_code", "description", "payer_name", "plan_name", "setting", "methodology", *[name for _, name in SNOWFLAKE_MEASURES])


def update_price_summaries(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The same runs, with the stored price summaries brought up to date after each; returns the procedure summary."""
    target = target or new_run_dir(spark, "snowflake")
    _update_runs(spark, root, target, summaries=True)
    store = TableStore(spark, target)
    procedures = read_snowflake(store)["dim_procedure"]
    return store.latest_version("procedure_summary").join(procedures, "procedure_id").drop("procedure_id").select(
        "cpt_code", "description", "num_hospitals_offering", "avg_gross_charge", "avg_negotiated_rate", "stddev_negotiated"
    )
