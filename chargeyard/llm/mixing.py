"""Mix sources to target weights by Pareto order sampling.

A source's target fixes how often its documents are taken on average. Every document gets the whole copies of that
number, and the rest of the target is drawn: documents are ranked by random odds over inclusion odds, and the lowest
ranks are taken until their words reach it. A histogram of the ranks finds where that happens, so only documents in
one narrow bin per source are ever put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargeyard.runtime import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
BINS = 1 << 14


def text_sizes(documents: DataFrame) -> DataFrame:
    """Each document's ``doc_id``, ``source`` and number of words (``size``; 0 for NULL)."""
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), size.alias("size"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Words to take from each source: all words shared out by weight, at most ``MAX_COPIES`` times a source's own.

    Sources take the weights in turn, in code point order with NULL last. What full sources leave over goes to the
    others by weight. There is one row per source, so the windows here order a short table.
    """
    by_name, by_room = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("room", "place")
    before, everything = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.sum(F.sqrt("size")).alias("roots"))
        .withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")))
        .withColumn("most", MAX_COPIES * F.col("source_size"))
        .withColumn("room", F.col("most") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0)))
        .withColumn("sharing", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("level", F.col("left") / F.col("sharing"))
    )
    level = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "place", "level"))).over(everything)["level"]
    target = F.least(F.col("most").cast("double"), F.coalesce(level, F.lit(0.0)) * F.col("weight"))
    return sources.select("source", "source_size", "roots", target.alias("target"))


def _uniform(*columns: str) -> Column:
    return (F.shiftrightunsigned(F.xxhash64(*columns, F.lit("mix")), 11) + 0.5) / float(1 << 53)


def choose_copies(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """How many copies of each document the mix takes: ``doc_id``, ``source``, ``size``, source columns and ``copies``.

    Inclusion falls with the square root of a document's size, so that no single long text decides a source's total.
    Documents are taken while they fit whole, and the one that best fills what is left comes last. Choices depend only on
    ids and sizes, so reruns agree. Empty documents are never taken.
    """
    key = [F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("unnamed")]
    named = targets.select(*key, *[c for c in targets.columns if c != "source"])
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    chance = F.greatest(F.least(rest / F.col("roots") / F.sqrt("size"), F.lit(1 - 1e-9)), F.lit(1e-12))
    random = _uniform("doc_id", "size")
    odds = random / (1 - random) / (chance / (1 - chance))
    ranked = (
        sizes.select("*", *key)
        .join(named, ["name", "unnamed"])
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0))
        .withColumn("rest", F.greatest(rest, F.lit(0.0)))
        .withColumn("rank", F.when(F.col("size") > 0, odds / (1 + odds)).otherwise(1.0))
        .withColumn("bin", F.floor(F.col("rank") * BINS))
    )
    filled = Window.partitionBy("name", "unnamed").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (
        ranked.groupBy("name", "unnamed", "bin")
        .agg(F.sum("size").alias("words"), F.first("rest").alias("due"))
        .withColumn("before", F.coalesce(F.sum("words").over(filled), F.lit(0)))
        .where("before <= due and before + words > due")
        .groupBy("name", "unnamed")
        .agg(F.min("bin").alias("edge"), F.min_by("before", "bin").alias("before"))
    )
    placed = ranked.join(bins, ["name", "unnamed"], "left")
    clear = placed.where("edge is null or bin != edge").withColumn("drawn", (F.col("edge").isNull() & (F.col("rest") > 0)) | (F.col("bin") < F.col("edge")))
    in_order = Window.partitionBy("name", "unnamed").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    at_edge = placed.where("bin = edge").withColumn("drawn", F.col("before") + F.sum("size").over(in_order) <= F.col("rest"))
    decided = clear.unionByName(at_edge)
    gaps = decided.groupBy("name", "unnamed").agg((F.first("rest") - F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0))).alias("gap"))
    fitting = F.when(~F.col("drawn") & (F.col("size") > 0) & (F.col("size") < 2 * F.col("gap")), F.struct(F.abs(F.col("size") - F.col("gap")), "doc_id", "size"))
    last = decided.join(gaps, ["name", "unnamed"]).groupBy("name", "unnamed").agg(F.min(fitting).alias("last"))
    is_last = (F.col("doc_id") == F.col("last.doc_id")) & (F.col("size") == F.col("last.size"))
    taken = F.col("drawn") | F.coalesce(is_last, F.lit(False))
    copies = F.when(F.col("size") > 0, F.col("whole") + taken.cast("long")).otherwise(0).cast("long")
    return decided.join(last, ["name", "unnamed"]).select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def plan_mix(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """What ``choose_copies`` gives for all documents. Their sizes are counted once and stored."""
    folder = new_run_dir(spark, "mix")
    text_sizes(documents).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    return choose_copies(sizes, source_targets(sizes))


def mix(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them, with all their columns. Rows that share an id are taken alike."""
    copies = plan_mix(spark, documents).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    repeated = copies.select(F.col("doc_id"), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return documents.join(repeated.drop("copy"), "doc_id").select(*documents.columns)
