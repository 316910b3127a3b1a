"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def components(spark: SparkSession, edges: DataFrame, folder: str) -> DataFrame:
    """The smallest reachable node (``component``) of every ``node`` of the edges (``node``, ``other``) but that node itself.

    Alternates two steps until nothing changes: every node first ties its larger neighbours to the smallest one it
    knows, then its smaller ones. Each round is stored below ``folder``, which cuts the lineage. Edge counts never grow,
    and minima are aggregated before the shuffle.
    """
    current = edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).where("node != other")
    state, turn = None, 0
    while True:
        current.distinct().write.parquet(f"{folder}/round-{turn}")
        current = spark.read.parquet(f"{folder}/round-{turn}")
        now = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("node", "other") % 1_000_003)).first())
        if now == state or not now[0]:
            return current.select("node", F.col("other").alias("component"))
        state, turn = now, turn + 1
        both = current.union(current.select("other", "node"))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        large = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        least = large.groupBy("node").agg(F.min("other").alias("least"))
        small = large.join(least, "node").where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        current = small.union(least.select("node", "least"))
