"""Layer writers: per-hospital replacement, safe rewrites and the table catalog."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from chargeyard.sinks import publish_tables, read_by_source, rewrite_table, write_by_source

SCHEMA = T.StructType([T.StructField("hospital_name", T.StringType()), T.StructField("v", T.LongType())])


def test_write_by_source_replaces_only_batch_hospitals(spark, scratch_dir):
    path = f"{scratch_dir}/layer"
    write_by_source(spark.createDataFrame([("A", 1), ("B", 2), (None, 3), ("2024", 4)], SCHEMA), path)
    write_by_source(spark.createDataFrame([("A", 10), ("A", 10)], SCHEMA), path)
    got = sorted(((r["hospital_name"] or ""), r["v"], r["partition_key"]) for r in read_by_source(spark, path, SCHEMA).collect())
    assert got == [("", 3, None), ("2024", 4, "2024"), ("A", 10, "A"), ("A", 10, "A"), ("B", 2, "B")]


def test_rewrite_refuses_same_path(spark, scratch_dir):
    src = f"{scratch_dir}/src"
    spark.createDataFrame([("A", 1)], SCHEMA).write.parquet(src)
    with pytest.raises(ValueError):
        rewrite_table(spark, src, src + "/", lambda df: df)
    out = rewrite_table(spark, src, f"{scratch_dir}/dst", lambda df: df.withColumn("v", df.v + 1))
    assert [r["v"] for r in out.collect()] == [2]
    assert [r["v"] for r in spark.read.parquet(src).collect()] == [1]


def test_publish_tables(spark, scratch_dir):
    path = f"{scratch_dir}/t1"
    spark.createDataFrame([("A", 1), ("B", 2)], SCHEMA).write.parquet(path)
    listing = publish_tables(spark, "chargeyard_test", {"t1": path}, replace=True).collect()
    assert [(r["table_name"], r["n_rows"]) for r in listing] == [("t1", 2)]
    assert spark.table("chargeyard_test.t1").count() == 2
