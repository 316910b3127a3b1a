"""Dashboard summaries over the snowflake warehouse.

Each summary inner-joins the fact to the dimensions it needs and
aggregates with partial (map-side) aggregation; distinct counts are planned
by Spark as a two-level aggregate, so no group is gathered whole in one task.
Averages are unweighted and skip NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Warehouse = dict  # table name -> DataFrame, as returned by load_snowflake


def hospital_summary(wh: Warehouse) -> DataFrame:
    h = wh["dim_hospital"].select("hospital_id", "hospital_name")
    return (
        wh["fact"].join(h, "hospital_id")
        .groupBy("hospital_id", "hospital_name")
        .agg(
            F.count(F.lit(1)).alias("num_services"),
            F.avg("gross_charge").alias("avg_gross_charge"),
            F.avg("discounted_cash").alias("avg_cash_price"),
            F.avg("negotiated_dollar").alias("avg_negotiated_rate"),
            F.avg("estimated_amount").alias("avg_estimated_paid"),
        )
    )


def procedure_summary(wh: Warehouse) -> DataFrame:
    p = wh["dim_procedure"].select("procedure_id", "cpt_code", "description")
    return (
        wh["fact"].join(p, "procedure_id")
        .groupBy("procedure_id", "cpt_code", "description")
        .agg(
            F.count_distinct("hospital_id").alias("num_hospitals_offering"),
            F.avg("gross_charge").alias("avg_gross_charge"),
            F.avg("negotiated_dollar").alias("avg_negotiated_rate"),
            F.stddev_samp("negotiated_dollar").alias("stddev_negotiated"),
        )
    )


def payer_summary(wh: Warehouse) -> DataFrame:
    pl = wh["dim_plan"].select("plan_id", "plan_name", "payer_id")
    py = wh["dim_payer"].select("payer_id", "payer_name")
    return (
        wh["fact"].join(pl, "plan_id").join(py, "payer_id")
        .groupBy("payer_id", "payer_name", "plan_name")
        .agg(
            F.count_distinct("hospital_id").alias("num_hospitals"),
            F.avg("negotiated_dollar").alias("avg_negotiated_dollar"),
            F.avg("negotiated_pct").alias("avg_negotiated_pct"),
        )
    )


def hospital_procedure_summary(wh: Warehouse) -> DataFrame:
    h = wh["dim_hospital"].select("hospital_id", "hospital_name")
    p = wh["dim_procedure"].select("procedure_id", "cpt_code")
    return (
        wh["fact"].join(h, "hospital_id").join(p, "procedure_id")
        .groupBy("hospital_id", "procedure_id", "hospital_name", "cpt_code")
        .agg(
            F.avg("gross_charge").alias("avg_gross_charge"),
            F.avg("negotiated_dollar").alias("avg_negotiated_rate"),
        )
    )


def setting_summary(wh: Warehouse) -> DataFrame:
    s = wh["dim_setting"].select("setting_id", "setting")
    return (
        wh["fact"].join(s, "setting_id")
        .groupBy("setting_id", "setting")
        .agg(
            F.count_distinct("hospital_id").alias("num_hospitals"),
            F.avg("gross_charge").alias("avg_gross_charge"),
            F.avg("discounted_cash").alias("avg_cash_price"),
            F.avg("negotiated_dollar").alias("avg_negotiated_rate"),
        )
    )


def methodology_summary(wh: Warehouse) -> DataFrame:
    m = wh["dim_methodology"].select("methodology_id", "methodology")
    return (
        wh["fact"].join(m, "methodology_id")
        .groupBy("methodology_id", "methodology")
        .agg(
            F.count(F.lit(1)).alias("num_records"),
            F.avg("negotiated_dollar").alias("avg_negotiated_rate"),
            F.avg("estimated_amount").alias("avg_estimated_paid"),
        )
    )


SUMMARIES = {
    "hospital_summary": hospital_summary,
    "procedure_summary": procedure_summary,
    "payer_summary": payer_summary,
    "hospital_procedure_summary": hospital_procedure_summary,
    "setting_summary": setting_summary,
    "methodology_summary": methodology_summary,
}


def refresh_summaries(wh: Warehouse, root: str) -> dict[str, str]:
    """Fully rewrite the six summary tables under ``root``; returns name -> path."""
    written = {}
    for name, build in SUMMARIES.items():
        path = f"{root.rstrip('/')}/{name}"
        build(wh).write.mode("overwrite").parquet(path)
        written[name] = path
    return written


def negotiated_rates(wh: Warehouse, hospital: str, limit: int = 20) -> DataFrame:
    """One hospital's highest negotiated dollar rates, ranked.

    The top ``limit`` rows are taken with a distributed top-k (each task
    keeps its best ``limit`` candidates), so only ``limit`` rows per task
    meet in the final step; the rank is numbered over those few rows.
    """
    h = wh["dim_hospital"].filter(F.col("hospital_name") == hospital).select("hospital_id")
    s = wh["dim_setting"].select("setting_id", "setting")
    facts = (
        wh["fact"].filter(F.col("negotiated_dollar").isNotNull())
        .join(h, "hospital_id", "left_semi")
        .join(s, "setting_id", "left")
    )
    order = [
        F.col("negotiated_dollar").desc_nulls_last(),
        F.col("gross_charge").desc_nulls_last(),
        F.col("estimated_amount").desc_nulls_last(),
        F.col("setting").asc_nulls_last(),
    ]
    top = facts.select("setting", "gross_charge", "negotiated_dollar", "estimated_amount").orderBy(*order).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "setting", "gross_charge", "negotiated_dollar", "estimated_amount")
