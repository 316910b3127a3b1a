"""Exact ranked search: the best documents for each query text, by words weighted with their rarity.

A document is a sparse vector with one whole number for each word that the queries use, and a query weighs its words, so
a score is an inner product. Tasks arrange their documents in trees. A node encloses its documents with a centre and a
radius in the direction of every word, which bounds any score below it. Nodes are visited from the highest bound down, and
what cannot reach the query's k-th best score yet is passed over. Bounds are rounded up; scores are added up in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargeyard.llm.words import WordHasher, text_slices
from chargeyard.runtime import new_run_dir

GAPS = bytes(c for c in range(128) if not chr(c).isalnum())
WORDS_PER_BLOCK = 1 << 15
CELLS = 1 << 23
LEAF = 16


@dataclass
class Queries:
    """Some queries: their ids, all their words' hashes in order, and each query's words by place among those."""

    ids: list[int | None]
    vocabulary: np.ndarray
    words: list[np.ndarray]


def _query_words(queries: DataFrame, id_column: str) -> DataFrame:
    """The distinct words (hashes) of each query id."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(GAPS)
        for batch in batches:
            for first, part in text_slices(batch.column(1)):
                hashes, bounds = hasher(part)
                owner = np.repeat(np.arange(first, first + len(part)), np.diff(bounds))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), pa.array(hashes.view(np.int64))], ["id", "word"])

    return queries.select(F.col(id_column).cast("long"), F.col("text").cast("string")).mapInArrow(split, "id long, word long").distinct()


def _query_blocks(words: DataFrame) -> Iterator[Queries]:
    """The queries in blocks of about ``WORDS_PER_BLOCK`` words, so that what tasks are sent does not grow with the queries."""
    number = max(1, -(-words.count() // WORDS_PER_BLOCK))
    for block in range(number):
        rows = words.where(F.pmod(F.hash("id"), F.lit(number)) == block).groupBy("id").agg(F.collect_list("word").alias("words")).collect()
        if rows:
            hashes = [np.array(row.words, np.int64).view(np.uint64) for row in rows]
            vocabulary = np.unique(np.concatenate(hashes))
            yield Queries([row.id for row in rows], vocabulary, [np.sort(np.searchsorted(vocabulary, h)) for h in hashes])


def _word_counts(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Every document's length in words and how often it holds each word of ``vocabulary``."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, known = WordHasher(GAPS), shared.value
        for batch in batches:
            for first, part in text_slices(batch.column(1)):
                hashes, bounds = hasher(part)
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                meant = known[place] == hashes
                owner = np.repeat(np.arange(len(part)), np.diff(bounds))
                pairs, counts = np.unique(owner[meant] * len(known) + place[meant], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs, np.arange(len(part) + 1) * len(known)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32))) for values in (pairs % len(known), counts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(part)), pa.array(np.diff(bounds)), *lists], ["doc_id", "length", "words", "counts"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(count, "doc_id long, length long, words array<int>, counts array<int>")


def _word_weights(vectors: DataFrame, size: int, documents: int) -> np.ndarray:
    """Each word's weight, the higher the fewer documents hold it. Tasks send one number for each word."""

    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, np.int64)
        for batch in batches:
            found += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(found)], ["word", "n"])

    rows = vectors.select("words").mapInArrow(holding, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(size, np.int64)
    held[rows["word"].to_numpy()] = rows["n"].to_numpy()
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)


class DocumentTree:
    """Documents below nodes that bound each word's value. ``far[node]`` is the far end of the node's ball for every word."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.members: list[np.ndarray] = []
        self.children: list[tuple[int, int] | None] = []
        far: list[np.ndarray] = []
        self._grow(np.arange(len(vectors)), far)
        self.far = np.stack(far)

    def _grow(self, rows: np.ndarray, far: list[np.ndarray]) -> int:
        node, points = len(far), self.vectors[rows]
        high, low = points.max(0), points.min(0)
        centre = (high + low) / 2
        radius = high - centre
        far.append(centre + radius)
        self.members.append(rows)
        self.children.append(None)
        if len(rows) > LEAF:
            first = points[np.argmax(np.square(points - centre).sum(1))]
            second = points[np.argmax(np.square(points - first).sum(1))]
            order = np.argsort(points @ (second - first), kind="stable")
            half = len(rows) // 2
            self.children[node] = self._grow(rows[order[:half]], far), self._grow(rows[order[half:]], far)
        return node

    def bounds(self, weights: np.ndarray) -> np.ndarray:
        """An upper bound of each query's scores below each node, safe against rounding: all terms are positive."""
        return (self.far @ weights.T).astype(np.float64) * (1 + (self.vectors.shape[1] + 4) * 2.0**-22)

    def search(self, bounds: np.ndarray, words: np.ndarray, weights: np.ndarray, ids: list[int | None], best: list[tuple], k: int) -> None:
        """Merge this tree's best documents for one query into ``best``: up to ``k`` of (-score, id is missing, id)."""
        frontier = [(-bounds[0], 0)]
        while frontier:
            bound, node = heappop(frontier)
            if len(best) == k and -bound < -best[-1][0]:
                return
            if self.children[node]:
                for child in self.children[node]:
                    heappush(frontier, (-bounds[child], child))
                continue
            rows = self.members[node]
            scores = self.vectors[rows[:, None], words].astype(np.int64) @ weights
            for at in np.flatnonzero(scores >= (max(1, -best[-1][0]) if len(best) == k else 1)).tolist():
                identity = ids[rows[at]]
                best.append((-int(scores[at]), identity is None, identity or 0))
            best.sort()
            del best[k:]


def _best_of_tasks(vectors: DataFrame, queries: Queries, weights: np.ndarray, documents: int, words: int, k: int) -> DataFrame:
    """Each task's best documents for each query: at most ``k`` rows a query."""
    size = len(queries.vocabulary)
    shared = vectors.sparkSession.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        matrix = np.zeros((len(queries.ids), size), np.float32)
        for row, used in enumerate(queries.words):
            matrix[row, used] = weights[used]
        best: list[list[tuple]] = [[] for _ in queries.ids]
        at_once = max(LEAF, CELLS // size)
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                part = batch.slice(start, at_once)
                lists = part.column(2)
                owner = np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy()))
                counts = part.column(3).flatten().to_numpy().astype(np.int64)
                damping = 100 - 90 + 90 * part.column(1).to_numpy() * documents // words
                values = np.zeros((part.num_rows, size), np.float32)
                values[owner, lists.flatten().to_numpy()] = 1_000_000_000 * counts // (1000 * counts + 8 * damping[owner])
                tree, ids = DocumentTree(values), part.column(0).to_pylist()
                bounds = tree.bounds(matrix)
                for row, used in enumerate(queries.words):
                    if len(best[row]) < k or bounds[0, row] >= -best[row][-1][0]:
                        tree.search(bounds[:, row], used, weights[used], ids, best[row], k)
        rows = [(queries.ids[row], None if missing else identity, -score) for row, found in enumerate(best) for score, missing, identity in found]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in (zip(*rows, strict=True) if rows else ((), (), ()))], ["id", "doc_id", "score"])

    return vectors.mapInArrow(search, "id long, doc_id long, score long")


def ranked_search(spark: SparkSession, documents: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "item_id") -> DataFrame:
    """The ``k`` best documents for each query: its id, ``rank`` from 1, ``doc_id`` and ``score``.

    Words are runs of letters and digits, with A-Z lower-cased. A score adds up, over the query's distinct words, the word's
    weight times how much the document is about it, damped for long documents. Documents score above 0 or are left out;
    equal scores go to the smaller ``doc_id``, a missing one last. Queries that share an id count as one with all their
    words; those without words find nothing, nor do NULL and empty texts.
    """
    folder, found = new_run_dir(spark, "ranked_search"), None
    for block, some in enumerate(_query_blocks(_query_words(queries, id_column))):
        _word_counts(documents, some.vocabulary).write.parquet(f"{folder}/{block}")
        vectors = spark.read.parquet(f"{folder}/{block}")
        size = vectors.agg(F.count_if(F.col("length") > 0).alias("documents"), F.coalesce(F.sum("length"), F.lit(0)).alias("words")).first()
        if size.documents:
            weights = _word_weights(vectors, len(some.vocabulary), size.documents)
            part = _best_of_tasks(vectors.where(F.size("words") > 0), some, weights, size.documents, size.words, k)
            found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], f"{id_column} long, rank int, doc_id long, score long")
    order = Window.partitionBy("id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("id").alias(id_column), "rank", "doc_id", "score")
