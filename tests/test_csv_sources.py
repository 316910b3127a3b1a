"""Reading published CSV files with a two-record preamble."""

from __future__ import annotations

import csv
import io
import os
import random

from pyspark.sql import types as T

from chargeyard.sources import read_csv_positional, read_csv_typed, read_preamble_csv
from chargeyard.sources.csv_files import read_file_preamble
from chargeyard.sources.csv_records import ends_inside, parse_text, read_records

# Made-up published files for the test: two metadata records, a header, then data.
FILE_A = (
    'hospital_name,last_updated_on,version,hospital_location\n'
    '"Test General",6/25/2024,1.0,"1 Main St, Town, CA 90001"\n'
    'description,code|1,code|1|type,standard_charge|gross\n'
    '"Item, with comma",12345,CPT,100.50\n'
    '"Quoted ""word"" item",23456,HCPCS,"$1,200.50"\n'
    '"Multi\nline item",34567,CPT,N/A\n'
)
FILE_B = (
    'hospital_name,last_updated_on\n'
    'Other Hospital,2024-12-03\n'
    'description,setting,code|1,code|1|type\n'
    'Plain item,inpatient,99999,CPT\n'
)


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_preamble_files_with_different_headers(spark, scratch_dir):
    _write(scratch_dir, "a.csv", FILE_A)
    _write(scratch_dir, "b.csv", FILE_B)
    df = read_preamble_csv(spark, scratch_dir, columns=["description", "code|1", "code|1|type", "setting", "standard_charge|gross"])
    rows = sorted((r["description"], r["code|1"], r["setting"], r["standard_charge|gross"]) for r in df.collect())
    assert rows == sorted([
        ("Item, with comma", "12345", None, "100.50"),
        ('Quoted "word" item', "23456", None, "$1,200.50"),
        ("Multi\nline item", "34567", None, "N/A"),
        ("Plain item", "99999", "inpatient", None),
    ])


def test_preamble_metadata(spark, scratch_dir):
    _write(scratch_dir, "a.csv", FILE_A)
    meta = read_file_preamble(spark, scratch_dir).collect()
    assert len(meta) == 1
    m = meta[0]["metadata"]
    assert m["hospital_name"] == "Test General"
    assert m["hospital_location"] == "1 Main St, Town, CA 90001"


def test_positional_and_typed(spark, scratch_dir):
    _write(scratch_dir, "a.csv", FILE_A)
    names = ["description", "code", "code_type", "gross"]
    pos = read_csv_positional(spark, scratch_dir, names)
    assert pos.count() == 3
    schema = T.StructType([
        T.StructField("description", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("code_type", T.StringType()),
        T.StructField("gross", T.DoubleType()),
    ])
    typed = {r["code"]: r["gross"] for r in read_csv_typed(spark, scratch_dir, schema).collect()}
    assert typed == {"12345": 100.5, "23456": None, "34567": None}


def test_lines_that_leave_a_quoted_cell_open():
    numbers = random.Random(3)
    for _ in range(20_000):
        line = "".join(numbers.choice(['"', '"', ",", "a", " "]) for _ in range(numbers.randrange(9)))
        for inside in (False, True):
            rows = list(csv.reader(io.StringIO(('"' if inside else "") + line + "\nx,y\n", newline="")))
            assert ends_inside(f"{line}\n", inside) == (len(rows) < 2 and bool(line or inside))


def test_files_cut_by_many_tasks_equal_reading_them_whole(spark, scratch_dir):
    numbers, texts = random.Random(4), {}
    parts = ["a", "bc", ",", ",", '"x"', '"l\n1"', '"l\r\n2"', '"say ""hi"", ok"', 'in"ch', "é", "\n", "\n", "\r\n", "\n\n", "\r"]
    for i in range(6):
        text = "".join(numbers.choice(parts) for _ in range(3000))
        texts[f"{i}.csv"] = "﻿name,b\n" + text.replace('"\n"', '"') + ("\n" if i % 2 else "")
    texts["long.csv"] = 'a,"' + "quoted line\n" * 2000 + '",b\nlast,"never closed\n1\n'
    texts["empty.csv"] = ""
    for name, text in texts.items():
        with open(f"{scratch_dir}/{name}", "w", newline="", encoding="utf-8") as f:
            f.write(text)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = {(r.file_path.rsplit("/", 1)[1], r.record_no): r.cells for r in read_records(spark, scratch_dir).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    expected = {(name, i): cells for name, text in texts.items() for i, cells in enumerate(parse_text(text))}
    assert found == expected
