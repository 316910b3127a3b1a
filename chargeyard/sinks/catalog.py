"""Registering stored tables by name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_IDENT = "`{}`"


def publish_tables(
    spark: SparkSession,
    db: str,
    tables: Mapping[str, str | DataFrame],
    location: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Make warehouse and summary tables queryable as ``db.name``.

    A value that is a path registers an external Parquet table over the
    stored files.  A DataFrame is saved as a managed table, or under
    ``location/name`` as an external one when ``location`` is given.  With
    ``replace`` an existing table of that name is dropped first; otherwise an
    existing table is kept.  Returns one row per table: database, name,
    kind, location and row count.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_IDENT.format(db)}")
    rows = []
    for name, source in tables.items():
        qualified = f"{_IDENT.format(db)}.{_IDENT.format(name)}"
        if replace:
            spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        if not spark.catalog.tableExists(f"{db}.{name}"):
            if isinstance(source, str):
                spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{source}'")
            elif location is not None:
                source.write.mode("errorifexists").option("path", f"{location}/{name}").saveAsTable(
                    f"{db}.{name}"
                )
            else:
                source.write.mode("errorifexists").saveAsTable(f"{db}.{name}")
        table = spark.catalog.getTable(f"{db}.{name}")
        detail = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").filter(F.col("col_name") == "Location")
        loc = detail.first()
        rows.append(
            (db, name, table.tableType, loc.data_type if loc else None, spark.table(qualified).count())
        )
    return spark.createDataFrame(
        rows, "database string, table_name string, table_type string, location string, n_rows bigint"
    )
