"""Stored tables in key buckets, so that an update rewrites only the buckets it touches.

Every write puts its rows in a new folder, one sub-folder for each bucket. A small list of the folders that make up the
table is written last, as a new version. Until then readers see the version before, so an interrupted write changes
nothing. Folders that are no longer listed stay until an operator removes them.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeyard.runtime import is_complete, list_versions

MOST_PARTS = 8
PLACE = ["bucket", "share"]
SHARES = 8


class BucketedTable:
    """A table below ``root`` whose rows lie in buckets by a hash of ``keys``, or by number in the column ``place``.

    ``note`` is what the last write said about its rows. ``id_col`` names a column of ids, if there is one; ``last_id`` is then known without reading the table. A stored
    table keeps the number of buckets it began with.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str] = (), id_col: str | None = None, buckets: int = 32, place: str | None = None):
        self.spark, self.root, self.keys, self.id_col, self.place = spark, root.rstrip("/"), list(keys), id_col, place
        self.note: dict = {}
        self.schema: T.StructType | None = None
        self.parts: list[dict] = []
        self.last_id, self.buckets = 0, buckets
        for version in reversed(list_versions(spark, f"{self.root}/versions")):
            path = f"{self.root}/versions/v={version}"
            if is_complete(spark, path):
                stored = json.loads(spark.read.text(path, wholetext=True).first().value)
                self.schema = T.StructType.fromJson(stored["schema"])
                self.parts, self.last_id, self.buckets, self.note = stored["parts"], stored["last_id"], stored["buckets"], stored["note"]
                break

    @property
    def exists(self) -> bool:
        """Whether a first write has been completed."""
        return self.schema is not None

    def bucket(self) -> Column:
        """The bucket of a row."""
        return F.col(self.place) if self.place else F.pmod(F.hash(*self.keys), F.lit(self.buckets))

    def loads(self) -> dict[str, list[str]]:
        """The folders of every bucket. They change exactly when its rows do."""
        found: dict[str, list[str]] = {}
        for part in self.parts:
            found.setdefault(str(part["bucket"]), []).append(part["load"])
        return found

    def touched(self, rows: DataFrame) -> set[int]:
        """The buckets that ``rows`` fall into."""
        return {row.bucket for row in rows.select(self.bucket().alias("bucket")).distinct().collect()}

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """The stored rows, of all buckets or of the given ones; other buckets' files aren't opened."""
        paths = [f"{self.root}/loads/load={p['load']}/bucket={p['bucket']}" for p in self.parts if buckets is None or p["bucket"] in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def gather(self, rows: DataFrame, by: Sequence[str]) -> DataFrame:
        """Shuffle ``rows`` by bucket and, within it, by one of a few shares that the columns ``by`` decide.

        The columns ``PLACE`` are added. Groupings by them, the table's keys and ``by`` need no other shuffle, nor does writing
        the result, and a bucket that holds most rows is still spread over several tasks.
        """
        return rows.withColumns({"bucket": self.bucket(), "share": F.pmod(F.hash(*by), F.lit(SHARES))}).repartition(*PLACE)

    def write(self, rows: DataFrame, replaced: Collection[int] = (), note: dict | None = None, gathered: bool = False) -> None:
        """Add ``rows``, in place of everything in the ``replaced`` buckets. Buckets of many parts are written anew too.

        Rows that :meth:`gather` brought together are written as they lie (``gathered``), others are shuffled by bucket first.
        """
        crowded = {bucket for bucket, parts in Counter(p["bucket"] for p in self.parts).items() if parts >= MOST_PARTS} - set(replaced)
        schema = self.schema or rows.schema
        rows = rows.select(*schema.names)
        if crowded:
            rows = rows.unionByName(self.read(crowded))
        load = f"l{uuid.uuid4().hex}"
        path = f"{self.root}/loads/load={load}"
        placed = rows.withColumn("bucket", self.bucket())
        if crowded or not gathered:
            placed = placed.hint("rebalance", "bucket")
        placed.write.partitionBy("bucket").parquet(path)
        last = F.max(self.id_col) if self.id_col else F.lit(0)
        stored = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])).parquet(path)
        found = stored.groupBy("bucket").agg(last.alias("last")).collect()
        gone = crowded | set(replaced)
        self.parts = [p for p in self.parts if p["bucket"] not in gone] + [{"bucket": row.bucket, "load": load} for row in found]
        self.last_id = max([self.last_id, *(row["last"] or 0 for row in found)])
        self.schema = T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields])
        self.note = note or {}
        state = {"note": self.note, "buckets": self.buckets, "last_id": self.last_id, "schema": self.schema.jsonValue(), "parts": self.parts}
        version = max(list_versions(self.spark, f"{self.root}/versions"), default=-1) + 1
        self.spark.createDataFrame([(json.dumps(state),)], "value string").coalesce(1).write.text(f"{self.root}/versions/v={version}")
