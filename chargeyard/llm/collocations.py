"""Mine collocations: phrases whose words occur together far more often than their parts would by chance.

Phrases are counted exactly in three passes over the texts: words, then pairs of frequent words, then phrases of up to
five words whose pairs are all frequent. A phrase is never more frequent than its parts, so nothing frequent is passed
over. What is frequent travels to the next pass as a bit table of fixed size; a full table lets more through to be counted,
and changes no result.

Each task counts in a trie over the ids of a phrase's first words. Its leaves hold containers of counts, which burst into
smaller ones as they fill. When a task holds too much, it writes its fullest subtrees out as sorted runs, and the runs
of each range of first words are merged in order by one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargeyard.llm.words import WordHasher, find_words, mixed, text_bytes, text_slices
from chargeyard.runtime import new_run_dir

LONGEST = 5
ROUTED_WORDS = 3
PARTITION_BITS = 12
FILTER_BITS = 26
WORD_GAPS = b" \t"
PIECE_GAPS = b".,;:!?\n\x0b\x0c\r"
NO_LANGUAGE = "und"
RUN = "part int, first long, words binary, counts binary"


def _routes(phrases: np.ndarray) -> np.ndarray:
    """Where in the trie each phrase belongs. It depends on the first words alone, hashed so that common words spread."""
    route = phrases[:, 0].copy()
    for k in range(1, min(ROUTED_WORDS, phrases.shape[1])):
        route = mixed(route * np.uint64(0x9E3779B97F4A7C15) + phrases[:, k])
    return route


def _summed(phrases: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Routes, phrases and total counts of the distinct phrases, in order of route and then of the words after it."""
    routes = _routes(phrases)
    order = np.lexsort((*phrases[:, :ROUTED_WORDS - 1:-1].T, routes)) if phrases.shape[1] > ROUTED_WORDS else np.argsort(routes)
    routes, phrases, counts = routes[order], phrases[order], counts[order]
    if not len(routes):
        return routes, phrases, counts
    new = np.ones(len(routes), bool)
    new[1:] = (phrases[1:] != phrases[:-1]).any(1)
    at = np.flatnonzero(new)
    return routes[at], phrases[at], np.add.reduceat(counts, at)


class PhraseTrie:
    """Counts of phrases (rows of word ids, padded with 0), within bounded memory.

    The trie branches on four bits of the route at a time. ``starts`` has the first route of every leaf in order.
    """

    def __init__(self, width: int, capacity: int = 1 << 21, burst: int = 1 << 17):
        self.width, self.capacity, self.burst = width, capacity, burst
        self.starts, self.spans = [0], [64]
        self.leaves: list[list[tuple[np.ndarray, np.ndarray]]] = [[]]
        self.sizes, self.settled = [0], [0]

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, bytes, bytes]]:
        """Count ``phrases``; yields the runs of what no longer fits."""
        routes, phrases, counts = _summed(phrases, counts)
        cuts = [*np.searchsorted(routes, np.array(self.starts, np.uint64)).tolist(), len(routes)]
        for leaf in reversed([i for i in range(len(self.starts)) if cuts[i] < cuts[i + 1]]):
            self.leaves[leaf].append((phrases[cuts[leaf]: cuts[leaf + 1]], counts[cuts[leaf]: cuts[leaf + 1]]))
            self.sizes[leaf] += cuts[leaf + 1] - cuts[leaf]
            if self.sizes[leaf] > max(self.burst, 2 * self.settled[leaf]):
                self._settle(leaf)
        if sum(self.sizes) > self.capacity:
            for leaf in sorted(range(len(self.sizes)), key=self.sizes.__getitem__, reverse=True):
                yield from self._run(leaf)
                if sum(self.sizes) <= self.capacity // 2:
                    break

    def _settle(self, leaf: int) -> None:
        """Add up a container's counts, and let it burst if it is still too full."""
        routes, phrases, counts = _summed(*(np.concatenate(part) for part in zip(*self.leaves[leaf], strict=True)))
        span = self.spans[leaf]
        parts = 16 if len(routes) > self.burst and span > 4 else 1
        starts = [self.starts[leaf] + (i << (span - 4)) for i in range(parts)]
        cuts = [*np.searchsorted(routes, np.array(starts, np.uint64)).tolist(), len(routes)]
        sizes = np.diff(cuts).tolist()
        self.starts[leaf: leaf + 1], self.spans[leaf: leaf + 1] = starts, [span - 4 if parts > 1 else span] * parts
        self.leaves[leaf: leaf + 1] = [[(phrases[a:b].copy(), counts[a:b].copy())] if b > a else [] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        self.sizes[leaf: leaf + 1], self.settled[leaf: leaf + 1] = sizes, sizes

    def _run(self, leaf: int) -> Iterator[tuple[int, int, bytes, bytes]]:
        """Empty a leaf into sorted runs, one for each partition: its number, first route, words by column and counts."""
        if self.leaves[leaf]:
            routes, phrases, counts = _summed(*(np.concatenate(part) for part in zip(*self.leaves[leaf], strict=True)))
            parts = (routes >> np.uint64(64 - PARTITION_BITS)).astype(np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                yield int(parts[a]), int(routes[a] >> np.uint64(1)), phrases[a:b].T.tobytes(), counts[a:b].astype("<u4" if counts[a:b].max() < 1 << 32 else "<u8").tobytes()
        self.leaves[leaf], self.sizes[leaf], self.settled[leaf] = [], 0, 0

    def rest(self) -> Iterator[tuple[int, int, bytes, bytes]]:
        """The runs of everything still held."""
        for leaf in range(len(self.leaves)):
            yield from self._run(leaf)


def _run_batch(runs: list[tuple[int, int, bytes, bytes]]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int64(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*runs, strict=True), kinds, strict=True)], ["part", "first", "words", "counts"])


def _batched(runs: Iterator[tuple[int, int, bytes, bytes]], size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about ``size`` bytes."""
    held, held_bytes = [], 0
    for run in runs:
        held.append(run)
        held_bytes += len(run[2])
        if held_bytes > size:
            yield _run_batch(held)
            held, held_bytes = [], 0
    if held:
        yield _run_batch(held)


class TextPieces:
    """Word ids of texts and how many words of its piece each word ends; ids tell languages apart."""

    def __init__(self):
        self.hasher = WordHasher(WORD_GAPS + PIECE_GAPS)
        self.breaks = np.zeros(256, bool)
        self.breaks[list(PIECE_GAPS)] = True
        self.languages: dict[str, np.uint64] = {}

    def language(self, name: str | None) -> np.uint64:
        """A language's part of its words' ids."""
        name = NO_LANGUAGE if name is None else name
        if name not in self.languages:
            digest = hashlib.blake2b(name.encode(), digest_size=8).digest()
            self.languages[name] = np.uint64(int.from_bytes(digest) | 1)
        return self.languages[name]

    def __call__(self, texts: pa.Array, languages: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple]:
        """Ids, places in their piece (from 0), and each text's first word; then bytes, starts and ends of the words."""
        data, bounds = text_bytes(texts)
        starts, ends = find_words(self.hasher.separates[data], bounds)
        firsts = np.searchsorted(starts, bounds)
        language = np.repeat(np.array([self.language(name) for name in languages], np.uint64), np.diff(firsts))
        ids = np.maximum(mixed(self.hasher.hashes(data, starts, ends) ^ language), np.uint64(1))
        broken = np.concatenate([[0], np.cumsum(self.breaks[data])])
        opens = np.ones(len(starts), bool)
        opens[1:] = broken[starts[1:]] != broken[starts[:-1]]
        opens[firsts[:-1][np.diff(firsts) > 0]] = True
        number = np.arange(len(starts))
        return ids, number - np.maximum.accumulate(np.where(opens, number, 0)), firsts, (data, starts, ends)


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))


def _count(runs: DataFrame, width: int, least: int) -> DataFrame:
    """Merge sorted runs into the phrases counted at least ``least`` times: ``words`` (array of ids) and ``n``."""

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, limit, current = [], 0, 1 << 19, None

        def frequent(phrases: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
            at = np.flatnonzero(counts >= least)
            if len(at):
                found = phrases[at]
                lengths = np.count_nonzero(found, axis=1)
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), found[found != 0].view(np.int64))
                yield pa.RecordBatch.from_arrays([lists, pa.array(counts[at])], ["words", "n"])

        for batch in batches:
            for part, first, words, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if held and (part != current or size > limit):
                    routes, phrases, sums = _summed(*(np.concatenate(column) for column in zip(*held, strict=True)))
                    done = len(routes) if part != current else int(np.searchsorted(routes, np.uint64(first << 1)))
                    yield from frequent(phrases[:done], sums[:done])
                    held, size = ([(phrases[done:], sums[done:])], len(routes) - done) if done < len(routes) else ([], 0)
                    limit = max(1 << 19, 2 * size)
                current = part
                phrases = np.frombuffer(words, np.uint64).reshape(width, -1).T
                held.append((phrases, np.frombuffer(counts, f"<u{len(counts) // len(phrases)}").astype(np.int64)))
                size += len(phrases)
        if held:
            _, phrases, sums = _summed(*(np.concatenate(column) for column in zip(*held, strict=True)))
            yield from frequent(phrases, sums)

    return runs.repartition("part").sortWithinPartitions("part", "first").mapInArrow(merged, "words array<long>, n long")


def _filter_slots(phrases: np.ndarray) -> np.ndarray:
    return _routes(phrases) >> np.uint64(64 - FILTER_BITS)


def _bit_table(found: DataFrame, width: int) -> np.ndarray:
    """A table of ``2 ** FILTER_BITS`` bits with those of all ``found`` phrases set. Its size does not depend on the data."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = _filter_slots(batch.column(0).flatten().to_numpy().view(np.uint64).reshape(-1, width))
            masks = np.uint64(1) << (slots & np.uint64(63))
            yield pa.RecordBatch.from_arrays([pa.array((slots >> np.uint64(6)).view(np.int64)), pa.array(masks.view(np.int64))], ["place", "bits"])

    rows = found.select("words").mapInArrow(placed, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[rows["place"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def _passes(table: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    slots = _filter_slots(phrases)
    return (table[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def _word_runs(documents: DataFrame) -> DataFrame:
    """Runs of the counts of single words. A language's own id counts all its words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, trie = TextPieces(), PhraseTrie(1)

        def runs() -> Iterator[tuple[int, int, bytes, bytes]]:
            for batch in batches:
                for first, part in text_slices(batch.column(1)):
                    languages = batch.column(0).slice(first, len(part)).to_pylist()
                    ids, _, firsts, _ = pieces(part, languages)
                    totals = np.array([pieces.language(name) for name in languages], np.uint64)
                    phrases = np.concatenate([ids, totals])[:, None]
                    yield from trie.add(phrases, np.concatenate([np.ones(len(ids), np.int64), np.diff(firsts)]))
            yield from trie.rest()

        yield from _batched(runs())

    return _texts(documents).mapInArrow(counted, RUN)


def _pair_runs(documents: DataFrame, words: np.ndarray) -> DataFrame:
    """Runs of the counts of pairs whose words are both in the bit table ``words``."""
    shared = documents.sparkSession.sparkContext.broadcast(words)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, trie = TextPieces(), PhraseTrie(2)

        def runs() -> Iterator[tuple[int, int, bytes, bytes]]:
            for batch in batches:
                for first, part in text_slices(batch.column(1)):
                    ids, place, _, _ = pieces(part, batch.column(0).slice(first, len(part)).to_pylist())
                    common = _passes(shared.value, ids[:, None])
                    at = np.flatnonzero(common[1:] & common[:-1] & (place[1:] > 0)) + 1
                    yield from trie.add(np.stack([ids[at - 1], ids[at]], 1), np.ones(len(at), np.int64))
            yield from trie.rest()

        yield from _batched(runs())

    return _texts(documents).mapInArrow(counted, RUN)


def _phrase_runs(documents: DataFrame, pairs: np.ndarray) -> DataFrame:
    """Runs of the counts of phrases of two to ``LONGEST`` words whose pairs are all in the bit table ``pairs``.

    Rows with a ``lang`` name a word instead: ``first`` is its id and ``words`` its text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(pairs)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, trie, named = TextPieces(), PhraseTrie(LONGEST), np.zeros(0, np.uint64)
        for batch in batches:
            for first, part in text_slices(batch.column(1)):
                languages = batch.column(0).slice(first, len(part)).to_pylist()
                ids, place, firsts, (data, starts, ends) = pieces(part, languages)
                if len(ids) < 2:
                    continue
                common = np.zeros(len(ids), bool)
                common[1:] = (place[1:] > 0) & _passes(shared.value, np.stack([ids[:-1], ids[1:]], 1))
                number = np.arange(len(ids))
                chain = np.minimum(number - np.maximum.accumulate(np.where(common, 0, number)), LONGEST - 1)
                found = []
                for length in range(2, LONGEST + 1):
                    at = np.flatnonzero(chain >= length - 1)
                    phrases = np.zeros((len(at), LONGEST), np.uint64)
                    for k in range(length):
                        phrases[:, k] = ids[at - length + 1 + k]
                    found.append(phrases)
                found = np.concatenate(found)
                yield from _with_names(_batched(trie.add(found, np.ones(len(found), np.int64))))
                used = np.flatnonzero(common | np.append(common[1:], False))
                new, at = np.unique(ids[used], return_index=True)
                fresh = ~np.isin(new, named)
                if fresh.any():
                    named = np.concatenate([named, new[fresh]])
                    at = used[at[fresh]]
                    texts = np.searchsorted(firsts, at, side="right") - 1
                    yield pa.RecordBatch.from_arrays([
                        pa.nulls(len(at), pa.int32()), pa.array(ids[at].view(np.int64)),
                        pa.array([data[a:b].tobytes().lower() for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)], pa.binary()),
                        pa.nulls(len(at), pa.binary()), pa.array([NO_LANGUAGE if languages[t] is None else languages[t] for t in texts.tolist()], pa.string()),
                    ], ["part", "first", "words", "counts", "lang"])
        yield from _with_names(_batched(trie.rest()))

    def _with_names(runs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs:
            yield run.append_column("lang", pa.nulls(run.num_rows, pa.string()))

    return _texts(documents).mapInArrow(counted, f"{RUN}, lang string")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def frequent_phrases(spark: SparkSession, documents: DataFrame, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to ``LONGEST`` words counted at least ``least`` times in a language, and the names of their words.

    The first table has ``words`` (array of word ids) and ``n``, the second ``id``, ``lang`` and ``word``. A language's own
    id (``TextPieces.language``) stands for all of its words. NULL and empty texts hold no words.
    """
    folder = new_run_dir(spark, "collocations")
    words = _stored(_count(_word_runs(documents), 1, least), f"{folder}/words")
    pairs = _stored(_count(_pair_runs(documents, _bit_table(words, 1)), 2, least), f"{folder}/pairs")
    runs = _stored(_phrase_runs(documents, _bit_table(pairs, 2)), f"{folder}/runs")
    names = runs.where("lang is not null").groupBy(F.col("first").alias("id")).agg(F.first("lang").alias("lang"), F.first(F.decode("words", "UTF-8")).alias("word"))
    phrases = _count(runs.where("lang is null").drop("lang"), LONGEST, least)
    return _stored(words.unionByName(phrases), f"{folder}/phrases"), names


def _score(a: str, n: str, left: str, right: str) -> F.Column:
    """floor(1000 * a * n / (left * right)) in exact integers."""
    whole = {name: F.col(name).cast("decimal(19,0)") for name in (a, n, left, right)}
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * whole[a] * whole[n], whole[left] * whole[right])


def collocations(spark: SparkSession, documents: DataFrame, least: int = 100, best: int = 2000) -> DataFrame:
    """Each language's ``best`` collocations of two to ``LONGEST`` words that occur at least ``least`` times.

    A phrase scores as the weakest of its cuts in two: how many times more often it occurs than chance would join the two
    parts, in thousandths. Phrases that only ever occur inside one longer phrase are left out. Languages are taken from
    ``lang``, NULL as ``und``; phrases stay within a piece of text between marks or line breaks.
    """
    phrases, names = frequent_phrases(spark, documents, least)
    long = phrases.where(F.size("words") > 1).withColumnRenamed("n", "a")
    inner = long.select(F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))).alias("words"), "a")
    covered = inner.where(F.size("words") > 1).groupBy("words").agg(F.max("a").alias("longest"))
    free = long.join(covered, "words", "left").where("longest is null or longest < a").drop("longest")
    cut = free.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    parts = cut.select("*", F.expr("slice(words, 1, k)").alias("left"), F.expr("slice(words, k + 1, size(words))").alias("right"))
    left, right = phrases.select(F.col("words").alias("left"), F.col("n").alias("l")), phrases.select(F.col("words").alias("right"), F.col("n").alias("r"))
    named = names.select(F.col("id"), "lang", "word")
    spelled = (
        free.select("words", F.posexplode("words").alias("place", "id")).join(named, "id")
        .groupBy("words").agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelled"))
        .select("words", "lang", F.array_join(F.col("spelled")["word"], " ").alias("phrase"))
    )
    totals = language_totals(phrases, names)
    scored = parts.join(left, "left").join(right, "right").join(spelled, "words").join(totals, "lang").withColumn("score", _score("a", "n", "l", "r"))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return weakest.withColumn("rank", rank).where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def language_totals(phrases: DataFrame, names: DataFrame) -> DataFrame:
    """All word occurrences of each language: ``lang`` and ``n``. There is one row per language."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = TextPieces()
        for batch in batches:
            ids = np.array([pieces.language(name) for name in batch.column(0).to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids)], ["lang", "id"])

    own = names.select("lang").distinct().mapInArrow(keyed, "lang string, id long")
    return own.join(phrases.where(F.size("words") == 1).select(F.col("words")[0].alias("id"), "n"), "id").select("lang", "n")
