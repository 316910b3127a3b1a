"""Streaming ingestion: a stop and restart gives the batch result, each record once."""

from __future__ import annotations

import os
import shutil
from pyspark.sql import functions as F

from chargeyard.operators import  warehouse


def test_equal_rows_count_as_stored(spark):
    columns = ", ".join(f"cast(null as {'timestamp' if c == 'received_at' else 'string'}) as {c}" for c in warehouse.LATEST_COLUMNS)
    rows = spark.sql(f"select {columns}, folder from values ('batch=1'), (null), ('batch=0') as t(folder)")
    assert [row.folder for row in warehouse.latest_per_key(rows, "folder").collect()] == [None]
