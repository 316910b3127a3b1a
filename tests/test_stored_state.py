"""Stored layers and warehouses over several runs: blank names, interrupted writes, updates and lasting targets."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from chargeyard.functions.addresses import address_zip
from chargeyard.functions.numbers import parse_decimal
from chargeyard.operators.warehouse import TableStore, load_latest, load_latest_hospitals, load_snowflake, read_snowflake
from chargeyard.plans import ingest, published, warehousing
from chargeyard.schemas import silver_schema
from chargeyard.sinks import read_by_source, write_by_source
from chargeyard.sources import read_csv_skip_lines, read_preamble_csv


def test_null_and_blank_hospitals_have_their_own_folders(spark, scratch_dir):
    path = f"{scratch_dir}/layer"
    schema = "hospital_name string, n int"
    write_by_source(spark.createDataFrame([(None, 1), ("A=b/c", 2)], schema), path)
    write_by_source(spark.createDataFrame([("", 3)], schema), path)
    stored = read_by_source(spark, path, spark.createDataFrame([], schema).schema)
    assert {(r.hospital_name, r.n, r.partition_key) for r in stored.collect()} == {(None, 1, None), ("A=b/c", 2, "A=b/c"), ("", 3, "")}


def test_wide_files_keep_every_cell(spark, scratch_dir):
    names = [f"column {i}" for i in range(300)]
    lines = ["name", "value", ",".join(names), *[",".join(f"{row}-{i}" for i in range(300)) for row in range(20)]]
    with open(f"{scratch_dir}/wide.csv", "w") as f:
        f.write("\r\n".join(lines))
    rows = read_preamble_csv(spark, f"{scratch_dir}/wide.csv", columns=names).orderBy("column 0").collect()
    assert len(rows) == 20
    assert list(rows[0])[1:] == [f"0-{i}" for i in range(300)]


def test_skipped_lines_and_inferred_numbers(spark, scratch_dir):
    with open(f"{scratch_dir}/a.csv", "w") as f:
        f.write("made up\ncode,price,note\n001,1.5,x\n002,,7\n")
    df = read_csv_skip_lines(spark, f"{scratch_dir}/a.csv", 1, infer=True)
    assert dict(df.dtypes) == {"file_path": "string", "code": "double", "price": "double", "note": "string"}
    assert sorted((r.code, r.price, r.note) for r in df.collect()) == [(1.0, 1.5, "x"), (2.0, None, "7")]


def test_a_final_line_break_is_no_part_of_a_number(spark):
    df = spark.createDataFrame([("123\n", "Main St, Town, CA 90001\n"), (" 123 ", "Main St, Town, CA 90001")], "price string, address string")
    rows = df.select(parse_decimal(F.col("price")), address_zip(F.col("address"))).collect()
    assert [tuple(r) for r in rows] == [(None, None), (123.0, "90001")]


def _charge(spark, hospital, code, price, updated="2024-01-01", address="1 Main St, Town, CA 90001", received="2024-02-01 00:00:00"):
    given = {
        "hospital_name": hospital, "cpt_code": code, "standard_charge_gross": price, "last_updated_on": updated,
        "hospital_location": address, "payer_name": "P", "plan_name": "L", "setting": "both", "description": "d",
    }
    row = spark.createDataFrame([tuple(given.get(f.name) for f in silver_schema().fields)], silver_schema())
    parts = [F.lit(None).cast("string").alias(f"hospital_{part}") for part in ("street", "city", "state", "zip")]
    return row.select("*", *parts, F.lit(received).cast("timestamp").alias("received_at"))


def test_repeated_updates_keep_earlier_facts(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/snowflake")
    load_snowflake(_charge(spark, "A", "1", 10.0), store)
    load_snowflake(_charge(spark, "A", "2", 20.0), store, update=True)
    load_snowflake(_charge(spark, "A", "1", 11.0), store, update=True)
    load_snowflake(_charge(spark, "A", "3", 30.0), store)
    facts = read_snowflake(store)["fact"].orderBy("fact_id").collect()
    assert [(r.fact_id, r.gross_charge) for r in facts] == [(1, 11.0), (2, 20.0), (3, 30.0)]


def test_an_interrupted_version_is_skipped(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/latest")
    load_latest(_charge(spark, "A", "1", 10.0), store)
    os.makedirs(f"{scratch_dir}/latest/latest_charge/versions/v=1/_temporary")
    merged = load_latest(_charge(spark, "A", "1", 12.0, updated="2024-05-01"), store)
    assert [r.standard_charge_gross for r in merged.collect()] == [12.0]


def test_latest_hospital_details_ignore_late_old_files(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/latest")
    load_latest_hospitals(_charge(spark, "A", "1", 1.0, "2024-05-01", "New St"), store)
    rows = load_latest_hospitals(_charge(spark, "A", "1", 1.0, "2024-01-01", "Old St", "2024-09-01 00:00:00"), store).collect()
    assert [(r.hospital_name, r.hospital_location, r.last_updated_on) for r in rows] == [("A", "New St", "2024-05-01")]


def test_jobs_continue_on_a_lasting_target(spark, small_root, scratch_dir):
    counts = [ingest.ingest_tall_files(spark, small_root, f"{scratch_dir}/tall").count() for _ in range(2)]
    assert counts[0] == counts[1] > 0
    counts = [published.ingest_published_csv(spark, small_root, f"{scratch_dir}/published").count() for _ in range(2)]
    assert counts[0] == counts[1] > 0
    loads = [warehousing.load_snowflake_warehouse(spark, small_root, f"{scratch_dir}/snowflake").count() for _ in range(2)]
    assert loads[0] == loads[1] > 0
    tables = [warehousing.summarize_warehouse(spark, f"{scratch_dir}/snowflake", "hospital_summary", f"{scratch_dir}/summary").count() for _ in range(2)]
    assert tables[0] == tables[1] > 0


def test_unreadable_sources_are_listed_and_the_rest_loads(spark, small_root, scratch_dir):
    root = f"{scratch_dir}/landing"
    os.makedirs(root)
    for name in os.listdir(small_root):
        shutil.copyfile(f"{small_root}/{name}", f"{root}/{name}")
    with open(f"{root}/labelled_charge_rows.parquet", "wb") as f:
        f.write(b"not a table, made up for the test")
    os.rename(f"{root}/typed_charge_rows.parquet", f"{root}/typed_charge_rows.gone")
    report, failures = ingest.load_enabled(spark, root, f"{scratch_dir}/silver")
    assert {r.source_table for r in failures.collect()} == {"labelled_charge_rows", "typed_charge_rows"}
    assert report.count() > 0
    assert spark.read.parquet(f"{scratch_dir}/silver/charges").count() > 0
