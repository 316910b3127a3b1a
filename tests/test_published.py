"""Published CSV and JSON texts to rows, price summary and field reports. All files are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from chargeyard.plans.published import ingest_published_csv, load_csv_files, refresh_prices_from_published_files, report_document_schemas
from chargeyard.sources.json_files import is_one_object

TALL = (
    "﻿hospital_name,last_updated_on,version,hospital_location,,\r\n"
    ' TEST GENERAL ,6/25/2024,2.0,"1 Main St,Town, CA 90001",,\r\n'
    "code|1,code|1|type,code|2,code|2|type,description,setting,standard_charge|gross,standard_charge|discounted_cash,payer_name,plan_name,standard_charge|negotiated_dollar,estimated_amount\r\n"
    'X1,CDM,10001,CPT,"Scan, ""full""",Inpatient,"$1,000.00",500,Aetna,PPO,400,10\r\n'
    'X1,CDM,10001,CPT,"Scan, ""full""",Inpatient, 1000 ,500,Aetna,PPO,400,10\r\n'
    'X2,CDM,10002,CPT,"Two\nlines",Inpatient,N/A,300,Aetna,PPO,200\r\n'
    "X3,CDM,10003,HCPCS,Dropped,Inpatient,9,9,Aetna,PPO,9,9\r\n"
    "X4,CDM,10004,CPT,Too long,Inpatient,9,9,Aetna,PPO,9,9,stray\r\n"
)
WIDE = (
    "hospital_name,last_updated_on\nWide Clinic,2024-12-03\n"
    "description,code|1,code|1|type,setting,standard_charge|gross,\"standard_charge|[Cigna]|[Open, A]|negotiated_dollar\",standard_charge|Aetna|HMO|negotiated_dollar\n"
    "Visit,20001,CPT,outpatient,100,80,60\n"
)
CHARGE = {
    "hospital_name": "json house", "hospital_address": ["2 Side St, Town, CA 90002"],
    "standard_charge_information": [{
        "description": "Test", "code_information": [{"code": "30001", "type": "CPT"}],
        "standard_charges": [{"gross_charge": 50, "setting": "both", "payers_information": [{"payer_name": "Aetna", "plan_name": "HMO", "standard_charge_dollar": 30.5}]}],
    }],
}
FILES = {
    "a.csv": TALL, "b.csv": WIDE, "c.csv": "only one record\n",
    "d.json": json.dumps(CHARGE, indent=1), "e.json": json.dumps(CHARGE | {"hospital_name": "cut off"})[:-1], "f.json": "﻿" + json.dumps(CHARGE | {"extra": [{"a": None}, {"a": 1}], "version": 2}),
}


@pytest.fixture()
def published(spark, scratch_dir):
    spark.createDataFrame(list(FILES.items()), "file_path string, content string").write.parquet(f"{scratch_dir}/published_files.parquet")
    return scratch_dir


def test_published_csv_cells_reach_their_columns(spark, published):
    stored = ingest_published_csv(spark, published, f"{published}/layer").orderBy("file_path", "code_1", "plan_name", "standard_charge_gross").collect()
    got = [(r.file_path, r.hospital_name, r.description, r.code_2, r.standard_charge_gross, r.payer_name, r.plan_name, r.standard_charge_negotiated_dollar) for r in stored]
    assert got == [
        ("a.csv", " TEST GENERAL ", 'Scan, "full"', "10001", " 1000 ", "Aetna", "PPO", "400"),
        ("a.csv", " TEST GENERAL ", 'Scan, "full"', "10001", "$1,000.00", "Aetna", "PPO", "400"),
        ("a.csv", " TEST GENERAL ", "Two\nlines", "10002", "N/A", "Aetna", "PPO", "200"),
        ("a.csv", " TEST GENERAL ", "Dropped", "10003", "9", "Aetna", "PPO", "9"),
        ("b.csv", "Wide Clinic", "Visit", None, "100", "Aetna", "HMO", "60"),
        ("b.csv", "Wide Clinic", "Visit", None, "100", "[Cigna]", "[Open, A]", "80"),
    ]
    assert [(r.file_path, r.record_no) for r in spark.read.parquet(f"{published}/layer/rejects").collect()] == [("a.csv", 7)]


def test_files_in_a_folder_load_like_texts_in_a_table(spark, published):
    for name in ("a.csv", "b.csv"):
        with open(f"{published}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(FILES[name])
    columns = ["hospital_name", "description", "standard_charge_gross", "plan_name"]
    loaded = load_csv_files(spark, [f"{published}/a.csv", f"{published}/b.csv"], f"{published}/files").select(*columns)
    assert sorted(map(str, loaded.collect())) == sorted(map(str, ingest_published_csv(spark, published).select(*columns).collect()))


def test_published_files_to_price_summary(spark, published):
    expected = [("Json House", 1, 50.0, None, 30.5, None), ("Test General", 2, 1000.0, 400.0, 300.0, 10.0), ("Wide Clinic", 2, 100.0, None, 70.0, None)]
    for _ in range(2):
        rows = refresh_prices_from_published_files(spark, published, f"{published}/prices").orderBy("hospital_id").collect()
        assert [tuple(r)[1:] for r in rows] == expected and [r.hospital_id for r in rows] == [1, 2, 3]
    unreadable = spark.read.parquet(f"{published}/prices/unreadable")
    assert {tuple(r) for r in unreadable.collect()} == {("c.csv", "no column header"), ("e.json", "not one complete JSON document")}


def test_fields_of_json_files(spark, published):
    found = {(r.file_path, r.field): (r.status, r.n_values, r.types) for r in report_document_schemas(spark, published).collect()}
    assert found["e.json", None] == ("unreadable", 0, [])
    assert found["d.json", "version"] == ("missing", 0, []) and found["f.json", "version"] == ("retyped", 1, ["number"])
    assert found["f.json", "extra[].a"] == ("unknown", 1, ["number"]) and found["f.json", "extra[]"] == ("unknown", 2, ["object"])
    assert found["d.json", "standard_charge_information[].standard_charges[].payers_information[].standard_charge_dollar"] == ("ok", 1, ["number"])
    assert ("d.json", "") not in found and ("d.json", "file_path") not in found


def test_only_one_whole_object_is_a_document(spark):
    whole = ['{"a": 1}', ' {"a": [1, "}"]}\n']
    other = ['{"a": 1', '{"a": 1} x', '{"a": 1}]', '{"a": 1}}', '{"a": 1},{"b": 2}', '{"a": 1},"b":2', "[1]", "3", "null", "", " ", None, '{"a": NaN}', "{'a': 1}"]
    rows = spark.createDataFrame([(text,) for text in whole + other], "content string").select("content", is_one_object(F.col("content")).alias("whole")).collect()
    assert [r.whole for r in rows] == [r.content in whole for r in rows]
