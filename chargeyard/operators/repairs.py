"""Repairs of a loaded star warehouse: merging hospitals stored under several spellings, and withdrawing faulty files.

A repair reads one store and writes the repaired warehouse to another, the fact table last. The warehouse it read stays as it
was, so an interrupted repair changes nothing; later loads continue in the new store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeyard.functions import match_form
from chargeyard.operators.keys import new_rows, resolve_keys
from chargeyard.operators.warehouse import STAR_IDENTITY, TableStore, read_star, with_star_ids

SOURCES = "charge_source"


def merge_hospitals(store: TableStore, target: TableStore) -> dict[str, DataFrame]:
    """Write the warehouse at ``store`` to ``target`` with one member for all spellings of a hospital.

    Spellings agree in their match form; names without letters or digits merge with nothing. The lowest ids stay, and
    ``merged_hospital`` in the target lists the ids that went with those that replace them. Procedures and facts that have
    become equal are merged too. Facts of other hospitals are copied without a shuffle of their own.
    """
    star = read_star(store)
    spelling = Window.partitionBy("form")
    members = (
        star["dim_hospital"].select("hospital_id", match_form(F.col("hospital_name")).alias("form")).where("form != ''")
        .select("hospital_id", F.min("hospital_id").over(spelling).alias("kept_hospital_id"), F.count(F.lit(1)).over(spelling).alias("spellings"))
        .where("spellings > 1").drop("spellings")
    )
    target.create("merged_hospital", members.where("hospital_id != kept_hospital_id"))
    gone = target.read("merged_hospital")
    target.create("dim_hospital", star["dim_hospital"].join(gone, "hospital_id", "left_anti"))

    procedures = star["dim_procedure_code"]
    same = Window.partitionBy("kept_hospital_id", "cpt_code", "description")
    codes = procedures.join(members, "hospital_id").select("code_id", "kept_hospital_id", F.min("code_id").over(same).alias("kept_code_id"), "cpt_code", "description")
    kept = codes.where("code_id = kept_code_id").select("code_id", F.col("kept_hospital_id").alias("hospital_id"), "cpt_code", "description")
    target.create("dim_procedure_code", procedures.join(members, "hospital_id", "left_anti").unionByName(kept))
    for name in ("dim_setting", "dim_plan"):
        target.create(name, star[name])

    facts = star["fact_charge"]
    moved = (
        facts.join(codes.select("code_id", "kept_hospital_id", "kept_code_id"), "code_id")
        .withColumns({"hospital_id": F.col("kept_hospital_id"), "code_id": F.col("kept_code_id")})
        .withColumn("kept_charge_id", F.min("charge_id").over(Window.partitionBy(*STAR_IDENTITY)))
    )
    sources = store.read(SOURCES)
    if sources is not None:
        renamed = sources.join(moved.where("charge_id != kept_charge_id").select("charge_id", "kept_charge_id"), "charge_id", "left")
        target.create(SOURCES, renamed.select(F.coalesce("kept_charge_id", "charge_id").alias("charge_id"), "file_path").distinct())
    untouched = facts.join(members, "hospital_id", "left_anti")
    target.create("fact_charge", untouched.unionByName(moved.where("charge_id = kept_charge_id").select(*facts.columns)))
    return read_star(target)


def record_sources(charges: DataFrame, store: TableStore) -> None:
    """Note for every loaded fact which files supply it. ``charges`` are rows that the star at ``store`` has loaded."""
    star = read_star(store)
    rows = with_star_ids(charges, star).select("file_path", *STAR_IDENTITY).distinct()
    supplied = resolve_keys(rows, star["fact_charge"], STAR_IDENTITY, "charge_id", "inner").select("charge_id", "file_path")
    known = store.read(SOURCES)
    store.append(SOURCES, supplied if known is None else new_rows(supplied, known, ["charge_id", "file_path"]))


def withdraw_files(store: TableStore, files: DataFrame, target: TableStore) -> dict[str, DataFrame]:
    """Write the warehouse at ``store`` to ``target`` without the facts that only ``files`` (column ``file_path``) supply.

    Facts that another file supplies too, or whose files were never recorded, stay with their ids. So do all dimension
    members. Files that are unknown or already withdrawn change nothing.
    """
    star, sources = read_star(store), store.read(SOURCES)
    if sources is None:
        raise ValueError(f"the files behind the facts at {store.root} were never recorded")
    withdrawn = files.select("file_path", F.lit(True).alias("withdrawn")).distinct()
    supply = sources.join(withdrawn, "file_path", "left").withColumn("withdrawn", F.col("withdrawn").isNotNull())
    for name in ("dim_hospital", "dim_procedure_code", "dim_setting", "dim_plan"):
        target.create(name, star[name])
    target.create(SOURCES, supply.where("not withdrawn").drop("withdrawn"))
    gone = supply.groupBy("charge_id").agg(F.bool_and("withdrawn").alias("gone")).where("gone")
    target.create("fact_charge", star["fact_charge"].join(gone, "charge_id", "left_anti"))
    return read_star(target)
