"""Warehouse loads: stable ids, idempotent reloads, null-safe keys and separate plans per payer."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from chargeyard.operators import history, keys, warehouse
from chargeyard.operators.warehouse import TableStore
from chargeyard.plans.common import materialized_stage, split_batches, stage_rows, tables
from chargeyard.schemas import PRICE_COLUMNS, SILVER, ADDRESS_PARTS
from chargeyard.sinks.buckets import PLACE, BucketedTable
from tests.support import normalized

STAGE_COLS = [*SILVER, *ADDRESS_PARTS]


def _charges(spark, rows):
    """Small cleaned charge rows: (hospital, code, description, setting, payer, plan, gross, dollar)."""
    out = []
    for h, code, desc, setting, payer, plan, gross, dollar in rows:
        rec = {c: None for c in STAGE_COLS}
        rec.update(
            file_path="f", hospital_name=h, hospital_location="1 Main St, Town, CA 90001",
            last_updated_on="2024-01-01", description=desc, cpt_code=code, setting=setting,
            payer_name=payer, plan_name=plan, standard_charge_gross=gross, standard_charge_negotiated_dollar=dollar,
        )
        out.append(rec)
    schema = ", ".join(
        f"{c} double" if c.startswith("standard_charge_") and c not in (
            "standard_charge_negotiated_algorithm", "standard_charge_methodology") or c == "estimated_amount"
        else f"{c} string"
        for c in STAGE_COLS
    )
    return spark.createDataFrame([tuple(r[c] for c in STAGE_COLS) for r in out], schema)


def test_star_reload_adds_nothing_and_ids_stay(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    a = _charges(spark, [
        ("H1", "100", "x", "Inpatient", "Aetna", "PPO", 10.0, None),
        ("H1", "100", None, "inpatient", "Cigna", "PPO", 10.0, 5.0),
    ])
    first = warehouse.load_star(a, store)
    fact_a = {tuple(r) for r in first["fact_charge"].collect()}
    again = warehouse.load_star(a, store)
    assert again["fact_charge"].count() == len(fact_a)
    b = a.unionByName(_charges(spark, [("H1", "100", "x", "Inpatient", "Aetna", "PPO", 11.0, None)]))
    after = warehouse.load_star(b, store)
    fact_b = {tuple(r) for r in after["fact_charge"].collect()}
    assert fact_a <= fact_b and len(fact_b) == len(fact_a) + 1
    # Two payers sharing a plan name are two plan members; settings differing only in case are one.
    assert after["dim_plan"].count() == 2
    assert after["dim_setting"].count() == 1
    # A NULL description is a member, not a dropped fact.
    assert after["dim_procedure_code"].filter(F.col("description").isNull()).count() == 1


def test_one_shuffle_finds_and_orders_new_facts(spark):
    stored = spark.createDataFrame([(1, None), (2, 1.0)], "place_id long, price double")
    incoming = spark.createDataFrame([(2, 2.0), (1, None), (2, 2.0), (None, 1.0)], "place_id long, price double")
    fresh = warehouse.facts_not_stored(incoming, stored, ["place_id", "price"], ranged=1)
    ordered = fresh.orderBy("place_id", "price")
    assert ordered._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert list(map(tuple, ordered.collect())) == [(None, 1.0), (2, 2.0)]


def test_charges_of_one_procedure_stay_together(spark, small_root):
    plan = stage_rows(tables(spark, small_root))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(file_path#\d+, cpt_code#\d+, description#\d+, \d+\)", plan)


def test_star_rebuild_equals_distinct_input(spark, small_root):
    rows = materialized_stage(spark, tables(spark, small_root)).drop("received_at")
    store = TableStore(spark, f"{spark.conf.get('spark.checkpoint.dir')}/star-rebuild-test")
    star = warehouse.load_star(rows, store)
    rebuilt = warehouse.star_facts_with_keys(star).select(
        "hospital_name", "cpt_code", "description", "setting", "payer_name", "plan_name", *PRICE_COLUMNS
    )
    expected = rows.select(
        "hospital_name", "cpt_code", "description", F.lower("setting").alias("setting"), "payer_name",
        "plan_name", *PRICE_COLUMNS,
    ).distinct()
    assert set(normalized(rebuilt.collect())) == set(normalized(expected.collect()))
    ids = star["fact_charge"].select("charge_id")
    assert ids.distinct().count() == ids.count()
    assert star["fact_charge"].agg(F.min("charge_id"), F.max("charge_id")).first() == (1, ids.count())


def test_dense_ids_ignore_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).cast("string").alias("k"))
    one = keys.assign_dense_ids(df.repartition(1), ["k"], "id", 10)
    many = keys.assign_dense_ids(df.repartition(13), ["k"], "id", 10)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    got = {r["k"]: r["id"] for r in one.collect()}
    assert [got[k] for k in sorted(got)] == list(range(11, 5011))


def test_sparse_ids_unique_and_fixed(spark):
    df = spark.range(0, 3000).repartition(7)
    ids = keys.assign_sparse_ids(df, "row_id", 5000)
    first = sorted(r["row_id"] for r in ids.collect())
    assert len(set(first)) == 3000 and min(first) > 5000
    assert first == sorted(r["row_id"] for r in ids.collect())


def test_hardly_repeated_keys_are_sorted_after_the_shuffle(spark):
    rows = spark.createDataFrame([("a", 2.0), ("a", 1.0), (None, None), (None, 3.0)], "key string, price double")
    first = keys.keep_first(rows, ["key"], ["price"], seldom_repeated=True)
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("Sort ") < plan.index("Exchange"), "tasks sort all their input first"
    assert {tuple(r) for r in first.collect()} == {("a", 1.0), (None, 3.0)}


def test_keep_first_orders_nulls_last(spark):
    df = spark.createDataFrame(
        [("k", None, "a"), ("k", 2.0, "b"), ("k", 1.0, "c"), (None, None, "d"), (None, 3.0, "e")],
        "key string, price double, tag string",
    )
    got = {(r["key"], r["tag"]) for r in keys.keep_first(df, ["key"], ["price"]).collect()}
    assert got == {("k", "c"), (None, "e")}
    desc = {(r["key"], r["tag"]) for r in keys.keep_first(df, ["key"], [("price", "desc", "last")]).collect()}
    assert desc == {("k", "b"), (None, "e")}


def test_new_rows_match_nulls(spark):
    stored = spark.createDataFrame([("a", None), ("b", 1.0)], "k string, v double")
    incoming = spark.createDataFrame([("a", None), ("a", None), ("b", 2.0), (None, None)], "k string, v double")
    got = sorted(map(tuple, keys.new_rows(incoming, stored, ["k", "v"]).collect()), key=str)
    assert got == sorted([("b", 2.0), (None, None)], key=str)


def test_merge_upsert_keeps_ids(spark):
    target = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0)], "row_id long, k string, v double")
    source = spark.createDataFrame([("b", 20.0), ("c", 3.0), (None, 4.0)], "k string, v double")
    got = sorted(map(tuple, warehouse.merge_upsert(target, source, ["k"], "row_id").collect()))
    assert got == [(1, "a", 1.0), (2, "b", 20.0), (3, None, 4.0), (4, "c", 3.0)]


def test_latest_is_order_free(spark, small_root):
    rows = materialized_stage(spark, tables(spark, small_root))
    early, late = split_batches(rows)
    root = spark.conf.get("spark.checkpoint.dir")
    forward = TableStore(spark, f"{root}/latest-forward")
    warehouse.load_latest(early, forward)
    a = warehouse.load_latest(late, forward)
    backward = TableStore(spark, f"{root}/latest-backward")
    warehouse.load_latest(late, backward)
    b = warehouse.load_latest(early, backward)
    assert normalized(a.collect()) == normalized(b.collect())


def test_empty_batch_adds_nothing(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    a = _charges(spark, [("H1", "100", "x", "Inpatient", "Aetna", "PPO", 10.0, None)])
    first = warehouse.load_star(a, store)["fact_charge"].count()
    after = warehouse.load_star(a.limit(0), store)
    assert after["fact_charge"].count() == first


def test_unfinished_table_is_an_error_not_a_first_load(spark, scratch_dir):
    import os

    import pytest

    os.makedirs(f"{scratch_dir}/dim_plan")
    with open(f"{scratch_dir}/dim_plan/part-00000.parquet", "w") as f:
        f.write("partial")
    with pytest.raises(RuntimeError):
        TableStore(spark, scratch_dir).read("dim_plan")


def _shuffles(df, column="") -> int:
    """How often a plan shuffles rows, or those by ``column``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len([line for line in plan.splitlines() if re.search(r"(?<!Broadcast)Exchange (hash|range)partitioning", line) and column in line])


def _arrived(spark):
    rows = _charges(spark, [
        ("H1", "100", "x", "inpatient", "Aetna", "PPO", 10.0, 5.0), ("H1", "100", "x", "inpatient", "Aetna", "PPO", 10.0, 4.0),
        (None, "100", None, "inpatient", None, None, None, None),
    ])
    return rows.withColumn("received_at", F.lit("2024-01-01").cast("timestamp"))


def test_latest_charges_are_chosen_and_stored_with_one_shuffle(spark, scratch_dir):
    table = BucketedTable(spark, scratch_dir, ["hospital_name"])
    latest = warehouse.latest_per_key(table.gather(_arrived(spark), ["cpt_code"]), within=PLACE)
    assert _shuffles(latest) == 1
    table.write(latest, gathered=True)
    stored = {(r.hospital_name, r.standard_charge_negotiated_dollar) for r in BucketedTable(spark, scratch_dir).read().collect()}
    assert stored == {("H1", 4.0), (None, None)}


def test_price_history_shuffles_rates_once(spark, scratch_dir):
    table = BucketedTable(spark, scratch_dir, ["hospital_name"])
    listed = history.listed_rates(_arrived(spark))
    rates = history.file_rates(table.gather(listed, ["cpt_code"]))
    assert _shuffles(rates) == 1
    table.write(rates, gathered=True)
    periods = history.price_history(table.read(), table)
    assert _shuffles(periods, "share") == 1 and _shuffles(periods, "cpt_code") == 0
    assert {(r.hospital_name, r.rate, r.n_files) for r in periods.collect()} == {("H1", 4.0, 1), (None, None, 1)}


def test_survivors_are_chosen_and_numbered_in_order_with_one_shuffle(spark):
    rows = spark.createDataFrame([("b", 2.0), ("a", 1.0), (None, None), ("b", 3.0)], "key string, price double")
    ordered = keys.keep_first(rows, ["key"], ["price"], seldom_repeated=True).orderBy(F.asc_nulls_first("key"))
    assert _shuffles(ordered) == 1
    assert list(map(tuple, ordered.collect())) == [(None, None), ("a", 1.0), ("b", 2.0)]


def test_merge_shuffles_stored_rows_once_for_each_result(spark):
    stored = spark.createDataFrame([(1, None, 1.0), (2, "a", 2.0), (3, "b", 3.0)], "id long, key string, price double")
    batch = spark.createDataFrame([(None, None), ("a", 5.0), ("c", 6.0)], "key string, price double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert _shuffles(keys.new_rows(batch, stored, ["key"])) == 2
        merged = warehouse.merge_upsert(stored, batch, ["key"], "id")
        assert _shuffles(merged, "key") == 2
        assert {tuple(r) for r in merged.collect()} == {(1, None, None), (2, "a", 5.0), (3, "b", 3.0), (4, "c", 6.0)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_stored_stage_keeps_charges_of_one_procedure_side_by_side(spark, small_root):
    stage = materialized_stage(spark, tables(spark, small_root))
    lying = stage.select(F.input_file_name(), "file_path", "cpt_code", "description").collect()
    steps = [row for i, row in enumerate(lying) if i == 0 or row != lying[i - 1]]
    assert len(steps) == len(set(steps)) < len(lying)
