"""Near-duplicate texts by exact Jaccard similarity of their word shingles.

Documents with equal shingle sets form a class, and one document stands for it. Two similar sets must share one of the
few shingles that come first in hash order, so documents meet under the smallest document with which they share such a
shingle. Within each meeting a signature tree rules out most pairs from bitmaps and sizes. What remains forms small
candidate groups, whose texts are then compared exactly, again by a tree. No step lists all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeyard.llm.components import components
from chargeyard.llm.signature_tree import link, signature
from chargeyard.llm.words import WordHasher, shingles, text_slices
from chargeyard.runtime import new_run_dir

BLOCK = 4096
TEXT_BLOCK = 2048
ID_SLOTS = 1 << 20
_LINKS = "node long, other long"


def _described(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document: set size, a 128-bit name of the set, its first shingles in hash order, and its bitmap."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for first, part in text_slices(batch.column(1)):
                sets = shingles(*hasher(part))
                names = np.array([(s.sum(dtype=np.uint64), np.bitwise_xor.reduce(s * s | np.uint64(1))) if len(s) else (0, 0) for s in sets], np.uint64)
                heads = [s[: len(s) - -(-percent * len(s) // 100) + 1].view(np.int64) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(part)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        *(pa.array(column.view(np.int64)) for column in np.ascontiguousarray(names.T)),
                        pa.ListArray.from_arrays(np.cumsum([0, *map(len, heads)]).astype(np.int32), np.concatenate(heads)),
                        pa.array([signature(s) for s in sets], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "name_a", "name_b", "heads", "bitmap"],
                )

    return described


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (key, doc_id) in order: each document with the smallest one of its key, for keys with several documents.

    Rows stream through, so a very common key needs no memory.
    """
    key, leader = None, 0
    for batch in batches:
        keys, docs = (column.to_numpy() for column in batch.columns)
        if not len(keys):
            continue
        new = np.concatenate([[key is None or keys[0] != key], keys[1:] != keys[:-1]])
        starts = np.flatnonzero(new)
        leaders = np.concatenate([[leader], docs[starts]])[np.cumsum(new)]
        key, leader = keys[-1], leaders[-1]
        others = docs != leaders
        pairs = np.unique(np.stack([np.concatenate([leaders[others]] * 2), np.concatenate([docs[others], leaders[others]])]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["meeting", "doc_id"])


def _in_blocks(members: DataFrame, block: int) -> DataFrame:
    """Deal the members of large meetings into blocks and meet block with block; small meetings stay whole.

    Every two members share exactly one pair of blocks, or the one block that both are in.
    """
    sizes = members.groupBy("meeting").agg(F.count("*").alias("members")).where("members > 1")
    dealt = members.join(sizes, "meeting").withColumn("blocks", F.ceil(F.col("members") / block).cast("int"))
    dealt = dealt.withColumn("home", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    dealt = dealt.withColumn("away", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select(
        "meeting", F.least("home", "away").alias("low"), F.greatest("home", "away").alias("high"), "doc_id", (F.col("home") < F.col("away")).alias("side")
    )


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[int]]]:
    """Tables of complete groups of sorted rows with the groups' bounds; the first three columns name the group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        table = pa.Table.from_batches(held)
        bounds = _bounds(table)
        if len(bounds) > 2:
            yield table.slice(0, bounds[-2]), bounds[:-1]
            held = table.slice(bounds[-2]).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, _bounds(table)


def _bounds(table: pa.Table) -> list[int]:
    columns = [table.column(i).to_numpy() for i in range(3)]
    changed = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return [0, *(np.flatnonzero(changed) + 1).tolist(), table.num_rows]


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    nodes = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(nodes[:, 0]), pa.array(nodes[:, 1])], ["node", "other"])


def _likely(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links that bitmaps and sizes allow, within each group."""

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in _whole_groups(batches):
            docs, sides, sizes = (table.column(c).to_numpy() for c in ("doc_id", "side", "n_shingles"))
            bitmaps = table.column("bitmap").to_pylist()
            links: list[tuple[int, int]] = []
            for first, end in zip(bounds[:-1], bounds[1:], strict=True):
                if end - first > 1:
                    links += link(docs[first:end], sizes[first:end], bitmaps[first:end], sides[first:end], percent)
            yield _link_batch(links)

    return likely


def _certain(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links that the texts' whole shingle sets confirm, within each group."""

    def certain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for table, bounds in _whole_groups(batches):
            links: list[tuple[int, int]] = []
            for first, end in zip(bounds[:-1], bounds[1:], strict=True):
                group = table.slice(first, end - first)
                texts = pc.fill_null(group.column("text"), "").cast(pa.large_string()).combine_chunks()
                sets = [s for _, part in text_slices(texts) for s in shingles(*hasher(part))]
                sizes = np.array([len(s) for s in sets])
                links += link(group.column("doc_id").to_numpy(), sizes, list(map(signature, sets)), group.column("side").to_numpy(), percent, sets)
            yield _link_batch(links)

    return certain


def _present(texts: DataFrame, documents: DataFrame) -> DataFrame:
    """Texts of the given documents and a few others, by a bitmap of hashed ids whose size is fixed.

    It spares the following join from shuffling all texts.
    """
    slots = documents.select(F.pmod(F.xxhash64("doc_id"), F.lit(ID_SLOTS)).alias("slot")).distinct().toArrow()["slot"].to_numpy()
    marked = np.zeros(ID_SLOTS, bool)
    marked[slots] = True

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(marked[batch.column(2).to_numpy()]))

    slotted = texts.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(ID_SLOTS)).alias("slot"))
    return slotted.mapInArrow(kept, "doc_id long, text string, slot long").drop("slot")


def _grouped(rows: DataFrame) -> DataFrame:
    return rows.repartition("meeting", "low", "high").sortWithinPartitions("meeting", "low", "high")


def similar_documents(spark: SparkSession, documents: DataFrame, percent: int = 80) -> DataFrame:
    """Each document's number of distinct 5-word shingles and the smallest document it is linked with.

    Two documents link when their shingle sets overlap in at least ``percent`` of their union; ``component_id`` is the
    smallest ``doc_id`` reachable by links. A text of one to four words is one shingle. A text without words links with
    nothing and is its own component, as is NULL. Equal texts link. Rows that share a ``doc_id`` share their links.
    """
    folder = new_run_dir(spark, "similarity")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n_shingles long, name_a long, name_b long, heads array<long>, bitmap binary"
    texts.mapInArrow(_described(percent), schema).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    name = ["n_shingles", "name_a", "name_b"]
    classes = sets.where("n_shingles > 0").groupBy(*name).agg(F.min("doc_id").alias("first"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    speakers = sets.join(classes.select(*name, F.col("first").alias("doc_id")), [*name, "doc_id"], "left_semi")

    keys = speakers.select(F.explode("heads").alias("key"), "doc_id").repartition("key").sortWithinPartitions("key", "doc_id")
    keys.mapInArrow(_meetings, "meeting long, doc_id long").distinct().write.parquet(f"{folder}/meetings")
    members = _in_blocks(spark.read.parquet(f"{folder}/meetings"), BLOCK)
    drawn = _grouped(members.join(speakers.select("doc_id", "n_shingles", "bitmap"), "doc_id").select("meeting", "low", "high", "doc_id", "side", "n_shingles", "bitmap"))
    likely = components(spark, drawn.mapInArrow(_likely(percent), _LINKS), f"{folder}/likely")

    groups = likely.select(F.col("component").alias("meeting"), F.col("node").alias("doc_id"))
    groups = groups.union(likely.select("component", "component").distinct())
    close = _in_blocks(groups, TEXT_BLOCK).join(_present(texts, groups), "doc_id").select("meeting", "low", "high", "doc_id", "side", "text")
    linked = components(spark, _grouped(close).mapInArrow(_certain(percent), _LINKS), f"{folder}/linked")

    found = classes.join(linked.withColumnRenamed("node", "first"), "first", "left").select(*name, F.coalesce("component", "first").alias("component_id"))
    placed = sets.select("doc_id", *name).join(found, name, "left")
    return placed.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each group of linked ones, the one with the smallest id, with all its columns.

    Of rows that share an id one stays. Documents without words all stay, and so do those whose id is NULL: they are
    compared with nothing.
    """
    named = documents.where(F.col("doc_id").isNotNull())
    links = similar_documents(spark, named, percent)
    first = links.where("doc_id = component_id").select("doc_id").distinct()
    kept = named.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(*documents.columns).union(documents.where(F.col("doc_id").isNull()))
