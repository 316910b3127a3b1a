"""Warehouses kept current over several runs: what runs add, updated prices, untouched buckets and kept summaries."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from chargeyard.operators.kept_summaries import KEPT, update_summaries
from chargeyard.operators.runs import LEDGER, load_star_run
from chargeyard.operators.summaries import SUMMARIES
from chargeyard.operators.warehouse import TableStore, load_snowflake, load_star, read_snowflake, snowflake_facts
from chargeyard.plans import updates
from chargeyard.plans.common import STAGE_SCHEMA
from chargeyard.sinks.buckets import BucketedTable


def _charges(spark, *rows):
    """Made-up charges: hospital, code, payer, negotiated rate, and optionally gross charge."""
    values = []
    for hospital, code, payer, rate, *gross in rows:
        given = {
            "file_path": "f", "hospital_name": hospital, "cpt_code": code, "description": "d", "payer_name": payer, "plan_name": "p",
            "setting": "both", "standard_charge_negotiated_dollar": rate, "standard_charge_gross": gross[0] if gross else None,
        }
        values.append(tuple(given.get(f.name) for f in STAGE_SCHEMA.fields))
    return spark.createDataFrame(values, STAGE_SCHEMA)


def test_the_ledger_tells_what_every_run_added(spark, scratch_dir):
    first, second = _charges(spark, ("A", "1", "x", 1.0), (None, "1", None, 2.0)), _charges(spark, ("A", "1", "x", 1.0), ("A", "2", "x", 1.0), ("B", "1", "y", 3.0))
    for charges, period in ((first, date(2024, 1, 1)), (first, date(2024, 1, 1)), (second, date(2024, 4, 1)), (second, date(2024, 4, 1))):
        load_star_run(charges, TableStore(spark, scratch_dir), period, 1)
    ledger = TableStore(spark, scratch_dir).read(LEDGER).drop("digest").orderBy("period").collect()
    assert [tuple(row) for row in ledger] == [(date(2024, 1, 1), 1, 2, 2, 2, 1, 2, 2), (date(2024, 4, 1), 1, 3, 1, 2, 0, 1, 2)]


def test_an_interrupted_run_is_made_up_for(spark, scratch_dir):
    store, charges = TableStore(spark, scratch_dir), _charges(spark, ("A", "1", "x", 1.0), ("B", "1", "y", 3.0))
    load_star(charges, store)
    load_star_run(charges, store, date(2024, 1, 1), 1)
    assert [row.new_charges for row in store.read(LEDGER).collect()] == [2]


def _files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_an_update_leaves_other_buckets_alone(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    load_snowflake(_charges(spark, *[(f"H{i}", "1", "x", 1.0, 9.0) for i in range(8)]), store)
    before, parts = _files(f"{scratch_dir}/fact"), snowflake_facts(store).loads()
    load_snowflake(_charges(spark, ("H3", "1", "x", 5.0), ("H3", "2", "x", 6.0), ("New", "1", "x", 7.0)), store, update=True)
    assert before < _files(f"{scratch_dir}/fact")
    now = snowflake_facts(store).loads()
    assert 0 < sum(now.get(bucket) != loads for bucket, loads in parts.items()) <= 2
    facts = read_snowflake(store)["fact"].join(read_snowflake(store)["dim_hospital"], "hospital_id").orderBy("fact_id").collect()
    rows = [(r.fact_id, r.hospital_name, r.negotiated_dollar, r.gross_charge) for r in facts]
    assert rows == [(i + 1, f"H{i}", 5.0 if i == 3 else 1.0, None if i == 3 else 9.0) for i in range(8)] + [(9, "H3", 6.0, None), (10, "New", 7.0, None)]


def test_a_write_without_its_list_changes_nothing(spark, scratch_dir):
    rows = spark.range(50).select("id", (F.col("id") % 7).alias("k"))
    table = BucketedTable(spark, scratch_dir, ["k"], "id", buckets=4)
    assert not table.exists
    table.write(rows)
    os.makedirs(f"{scratch_dir}/versions/v=1/_temporary")
    os.makedirs(f"{scratch_dir}/loads/load=cut-off/bucket=1")
    again = BucketedTable(spark, scratch_dir, ["k"], "id")
    assert (again.buckets, again.last_id, again.read().count()) == (4, 49, 50)
    for i in range(10):
        again.write(spark.createDataFrame([(100 + i, 1)], "id long, k long"))
    assert BucketedTable(spark, scratch_dir, ["k"], "id").read().count() == 60 and len(again.parts) < 12
    again.write(rows.limit(0), again.touched(rows.where("k = 1")))
    assert again.read().where("k = 1").count() == 0 and again.last_id == 109


def test_kept_summaries_equal_new_ones(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    runs = [
        [(f"H{i}", str(i % 3), "xyz"[i % 2], 100.0 + i * i, 10.0 * i) for i in range(20)] + [(None, "1", None, None)],
        [("H3", "0", "y", None, 4.5), ("H4", "1", "x", 7.25), ("H99", None, "x", 1.0)],
        [("H3", "0", "y", 3.0)],
    ]
    for rows in runs:
        load_snowflake(_charges(spark, *rows), store, update=True)
        kept, loaded = update_summaries(store), read_snowflake(store)
        dimensions = {"payer_summary": loaded["dim_plan"].join(loaded["dim_payer"], "payer_id")}
        for name in KEPT:
            anew = SUMMARIES[name](loaded)
            found = kept[name].join(dimensions[name], "plan_id") if name in dimensions else kept[name]
            common = [c for c in anew.columns if c in found.columns]
            a, b = (sorted(df.select(*common).collect(), key=str) for df in (anew, found))
            key = [c for c in common if dict(anew.dtypes)[c] != "double"]
            b = {tuple(row[c] for c in key): row for row in b}
            assert len(a) == len(b) == kept[name].count()
            for row in a:
                assert [row[c] for c in common if c not in key] == pytest.approx([b[tuple(row[c] for c in key)][c] for c in common if c not in key])
    versions = len(os.listdir(f"{scratch_dir}/setting_summary"))
    update_summaries(store)
    assert len(os.listdir(f"{scratch_dir}/setting_summary")) == versions


def test_quarters_add_up_to_the_whole_warehouse(spark, small_root, scratch_dir):
    found = updates.continue_warehouse_load(spark, small_root, scratch_dir).toPandas()
    stored = TableStore(spark, scratch_dir)
    assert found.new_charges.sum() == stored.read("fact_charge").count() > 0
    assert found.n_files.sum() == spark.read.parquet(f"{small_root}/source_files.parquet").count()
