"""Find documents that hold benchmark passages, also reworded ones, by latent semantic retrieval.

Passages become vectors of hashed words, weighted by inverse document frequency over the whole corpus. A distributed
randomised singular value decomposition finds the latent space of the corpus' passages, in which words that share their
contexts lie close. Every window of every document is compared with the benchmark's passages by cosine in that space. A
small space keeps little of a rare passage, so windows that share half of a passage's words, told by bits, are near as
well. For near windows, the longest common subsequence of words and a check of the item's answer decide.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeyard.llm.files import input_file, output_file
from chargeyard.llm.words import PUNCTUATION, SPACES, WordHasher, mixed, text_slices
from chargeyard.runtime import new_run_dir

BUCKET_BITS = 16
STEP = 16
STEPS_PER_WINDOW = 4
BLOCK = 256
ITEMS_PER_TASK = 4096
WORDS_AT_ONCE = 1 << 12
LEAST_WEIGHT = 1.0
PASSAGE = 32
RANK = 48
SVD_TASKS = 4
PASSAGES_PER_TASK = 1 << 19
SUM_PARTS = 64
WORD_BITS = 256
COPIED_SHARE = 0.5
REWORDED_SHARE = 0.4
BITMAPS = ("a", "b", "c", "d")
ANSWER = re.compile(r"(?is).*(?:\banswer\s*:|\?)(.*\w.*)$")


def _hasher() -> WordHasher:
    return WordHasher(SPACES + PUNCTUATION)


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _passages(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and content hash of every passage. Passages begin at certain words, so copies are cut alike wherever they stand."""
    opens = hashes % np.uint64(PASSAGE) == 0
    opens[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(opens)
    return starts, mixed(np.add.reduceat(hashes, starts)) if len(starts) else hashes


def survey_passages(documents: DataFrame) -> tuple[np.ndarray, DataFrame, int]:
    """Inverse document frequency of every word bucket over the corpus' passages, all distinct passages and their estimated number.

    Each distinct passage counts once, however often it is copied. Passages are counted by probabilistic bitmaps of fixed
    size, which tasks combine with OR. Every weight is at least ``LEAST_WEIGHT``. The passages' column ``words`` holds their
    word buckets, two bytes for each.
    """
    rows = (1 << BUCKET_BITS) + 1

    def surveyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, bitmaps = _hasher(), np.zeros(rows * len(BITMAPS), np.uint64)
        for batch in batches:
            for _, part in text_slices(batch.column(0)):
                hashes, bounds = hasher(part)
                starts, contents = _passages(hashes, bounds)
                if not len(starts):
                    continue
                buckets, ends = _buckets(hashes), np.append(starts[1:], len(hashes))
                group, bit = (contents >> np.uint64(62)).astype(np.int64), contents & (~contents + np.uint64(1))
                owner = np.repeat(np.arange(len(starts)), ends - starts)
                np.bitwise_or.at(bitmaps, buckets * len(BITMAPS) + group[owner], bit[owner])
                np.bitwise_or.at(bitmaps, (rows - 1) * len(BITMAPS) + group, bit)
                offsets = (2 * np.append(starts, len(hashes))).astype(np.int32)
                words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(buckets.astype(np.uint16))])
                missing = [pa.nulls(len(starts), pa.int64())] * (len(BITMAPS) - 1)
                yield pa.RecordBatch.from_arrays([pa.nulls(len(starts), pa.int64()), pa.array(contents.view(np.int64)), *missing, words], names)
        counts = bitmaps.view(np.int64).reshape(-1, len(BITMAPS))
        used = np.flatnonzero(counts.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(column) for column in np.ascontiguousarray(counts[used].T)), pa.nulls(len(used), pa.binary())], names)

    names = ["bucket", *BITMAPS, "words"]
    folder = new_run_dir(documents.sparkSession, "passages")
    documents.select(F.col("text").cast("string")).mapInArrow(surveyed, ", ".join([*(f"{name} long" for name in names[:-1]), "words binary"])).write.parquet(folder)
    stored = documents.sparkSession.read.parquet(folder)
    found = stored.where("bucket is not null").groupBy("bucket").agg(*(F.bit_or(name).alias(name) for name in BITMAPS)).toArrow()
    bitmaps = np.zeros((rows, len(BITMAPS)), np.uint64)
    bitmaps[found["bucket"].to_numpy()] = np.stack([found[name].to_numpy() for name in BITMAPS], 1).view(np.uint64)
    filled = np.bitwise_count((~bitmaps & (bitmaps + np.uint64(1))) - np.uint64(1)).mean(1)
    passages = len(BITMAPS) / 0.77351 * (2.0 ** filled - 2.0 ** (-1.75 * filled))
    weights = np.maximum(np.log((passages[-1] + 1) / (passages[:-1] + 1)), LEAST_WEIGHT).astype(np.float32)
    distinct = stored.where("bucket is null").select(F.col(BITMAPS[0]).alias("hash"), "words").dropDuplicates(["hash"])
    return weights, distinct.select("words"), int(passages[-1])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _weighted_sums(table: np.ndarray, rows: np.ndarray, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each run of ``rows``, which begin at ``starts``, the sum of these rows of ``table`` times their ``values``.

    Runs of one length are summed by one batched matrix product.
    """
    sizes = np.diff(np.append(starts, len(rows)))
    sums, by_size = np.empty((len(starts), table.shape[1]), np.float32), np.argsort(sizes, kind="stable")
    for runs in np.split(by_size, np.flatnonzero(np.diff(sizes[by_size])) + 1):
        places = starts[runs, None] + np.arange(sizes[runs[0]])
        sums[runs] = np.matmul(values[places][:, None], table[rows[places]])[:, 0]
    return sums


def latent_space(passages: DataFrame, weights: np.ndarray, tasks: int = SVD_TASKS) -> np.ndarray:
    """Latent coordinates of every word bucket, by a distributed randomised singular value decomposition.

    The matrix has a row of weighted words for each of the ``passages``. Up to ``tasks`` tasks multiply their rows, and the
    transpose again, with the same random directions and send the sums. The driver decomposes the small product. Coordinates
    are divided by the singular values, so that what most passages share, such as their language, does not decide, and every
    word's are as long as its weight.
    """
    directions = RANK + 8

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(7).standard_normal((1 << BUCKET_BITS, directions), np.float32)
        sums = np.zeros_like(random)
        for batch in batches:
            for first in range(0, len(batch), WORDS_AT_ONCE):
                texts = batch.column(0).slice(first, WORDS_AT_ONCE).to_pylist()
                words, sizes = np.frombuffer(b"".join(texts), np.uint16), np.array([len(text) // 2 for text in texts])
                owner = np.repeat(np.arange(len(sizes)), sizes)
                norms = np.sqrt(np.bincount(owner, weights[words] ** 2, len(sizes)))
                values = (weights[words] / norms[owner]).astype(np.float32)
                sketch = _weighted_sums(random, words, values, np.cumsum(sizes) - sizes)
                order = np.argsort(words, kind="stable")
                found, places = np.unique(words[order], return_index=True)
                sums[found] += _weighted_sums(sketch, owner[order], values[order], places)
        parts = np.split(sums, SUM_PARTS)
        yield pa.RecordBatch.from_arrays([pa.array(range(SUM_PARTS), pa.int32()), pa.array([part.tobytes() for part in parts], pa.binary())], ["part", "sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                totals[part] = totals.get(part, 0) + np.frombuffer(sums, np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array([total.tobytes() for total in totals.values()], pa.binary())], ["part", "sums"])

    rows = passages.select("words").coalesce(tasks).mapInArrow(multiplied, "part int, sums binary")
    rows = rows.repartition(SVD_TASKS, "part").mapInArrow(added, "part int, sums binary").collect()
    if not rows:
        return np.zeros((1 << BUCKET_BITS, 1), np.float32)
    product = np.concatenate([np.frombuffer(row.sums, np.float32) for row in sorted(rows)]).reshape(-1, directions).astype(np.float64)
    random = np.random.default_rng(7).standard_normal((1 << BUCKET_BITS, directions), np.float32)
    core = random.T @ product
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    sound = values > values[-1] * 1e-6
    if not sound.any():
        return np.zeros((1 << BUCKET_BITS, 1), np.float32)
    basis, strength, _ = np.linalg.svd(product @ (vectors[:, sound] / np.sqrt(values[sound])), full_matrices=False)
    words = _unit(basis[:, :RANK] / np.maximum(strength[:RANK], strength[0] * 1e-3))
    return (words * weights[:, None]).astype(np.float32)


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, one bit operation per word of ``b``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    row = full = (1 << len(a)) - 1
    for word in b:
        met = row & places.get(word, 0)
        row = ((row + met) | (row - met)) & full
    return len(a) - row.bit_count()


@dataclass
class Item:
    """A benchmark item: its place in the benchmark, which tells repeated ids apart, its id, words and answer words."""

    place: tuple[int, int]
    item_id: int
    words: list[int]
    answer: list[int]
    known: frozenset[int]


@dataclass
class Block:
    """Some benchmark passages: unit latent vectors, which word bits each has, and each one's item."""

    latent: np.ndarray
    bits: np.ndarray
    owners: list[Item]


@dataclass
class BenchmarkIndex:
    """Latent coordinates of words, and the files that hold the blocks of the benchmark."""

    space: np.ndarray
    blocks: list[str]


def _block(pieces: list[tuple[Item, np.ndarray]], space: np.ndarray) -> Block:
    bits = np.zeros((len(pieces), WORD_BITS), np.float32)
    for row, (_, words) in enumerate(pieces):
        bits[row, words % WORD_BITS] = 1
    return Block(_unit(np.stack([space[words].sum(0) for _, words in pieces])), bits, [item for item, _ in pieces])


def _pieces(place: tuple[int, int], item_id: int, text: str | None, hasher: WordHasher) -> Iterator[tuple[Item, np.ndarray]]:
    """An item's passages, each about as long as a window; none for an item without words."""
    answer = ANSWER.match(text or "")
    hashes, bounds = hasher(pa.array([text or "", answer[1] if answer else ""], pa.large_string()))
    own = hashes[: bounds[1]]
    if len(own):
        words = own.tolist()
        item = Item(place, item_id, words, hashes[bounds[1]:].tolist(), frozenset(words))
        for piece in np.array_split(_buckets(own), max(1, round(len(own) / (STEP * (STEPS_PER_WINDOW - 1))))):
            yield item, piece


def index_benchmark(documents: DataFrame, benchmark: DataFrame) -> BenchmarkIndex:
    """Prepare the search for all benchmark items, in stored blocks of up to ``BLOCK`` passages.

    Tasks build the blocks and the search reads them one by one, so a benchmark of any size needs the memory of one
    block. Items without an id or without words are left out. Items longer than a window have several passages.
    """
    weights, passages, count = survey_passages(documents)
    space = latent_space(passages, weights, max(SVD_TASKS, count // PASSAGES_PER_TASK))
    folder = new_run_dir(documents.sparkSession, "benchmark")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("item_id is not null")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, task = _hasher(), TaskContext.get().partitionId()
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        pieces = (piece for i, row in enumerate(rows) for piece in _pieces((task, i), *row, hasher))
        for number, some in enumerate(iter(lambda: list(islice(pieces, BLOCK)), [])):
            path = f"{folder}/block-{task:06d}-{number:06d}"
            with output_file(path) as out:
                out.write(pickle.dumps(_block(some, space)))
            yield pa.RecordBatch.from_pylist([{"path": path}])

    tasks = max(1, -(-items.count() // ITEMS_PER_TASK))
    paths = items.coalesce(tasks).sortWithinPartitions("item_id", "text").mapInArrow(build, "path string").collect()
    return BenchmarkIndex(space, [row.path for row in paths])


@lru_cache(maxsize=4)
def _stored_block(path: str) -> Block:
    with input_file(path) as stored:
        return pickle.loads(stored.read())


def _windows(space: np.ndarray, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unit latent vectors and word bits of all windows, with each one's text and first word."""
    lengths = np.diff(bounds)
    steps = -(-lengths // STEP)
    owner = np.repeat(np.arange(len(lengths)), steps)
    starts = bounds[owner] + STEP * (np.arange(len(owner)) - np.repeat(np.cumsum(steps) - steps, steps))
    sums, buckets = np.zeros((len(starts), space.shape[1]), np.float32), _buckets(hashes)
    for first in range(0, len(starts), WORDS_AT_ONCE):
        some = starts[first: first + WORDS_AT_ONCE]
        end = starts[first + WORDS_AT_ONCE] if first + WORDS_AT_ONCE < len(starts) else len(hashes)
        sums[first: first + WORDS_AT_ONCE] = np.add.reduceat(space[buckets[some[0]: end]], some - some[0])
    bits = np.zeros((len(starts), WORD_BITS), bool)
    bits[np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(hashes)))), buckets % WORD_BITS] = True
    windows, held = sums.copy(), bits.copy()
    for k in range(1, STEPS_PER_WINDOW):
        same = (owner[k:] == owner[:-k])[:, None]
        windows[:-k] += sums[k:] * same
        held[:-k] |= bits[k:] * same
    return _unit(windows), held, owner, starts


def _leaks(index: BenchmarkIndex, hasher: WordHasher, texts: pa.Array, least_cosine: float, least_overlap: float) -> dict[tuple[int, tuple[int, int], int], tuple[float, float]]:
    """Best cosine and overlap by (text, item's place, item's id) for the items that the texts hold."""
    hashes, bounds = hasher(texts)
    best: dict[tuple[int, tuple[int, int], int], tuple[float, float]] = {}
    windows, held, owner, starts = _windows(index.space, hashes, bounds)

    def check(text: int, start: int, item: Item, cosine: float) -> None:
        size = len(item.words)
        near = hashes[max(bounds[text], start - size): min(bounds[text + 1], start + STEP * STEPS_PER_WINDOW + size)].tolist()
        if size - len(item.known.difference(near)) < least_overlap * size:
            return
        overlap = common_subsequence(item.words, near) / size
        if overlap >= least_overlap and 2 * common_subsequence(item.answer, near) >= len(item.answer):
            key = text, item.place, item.item_id
            was = best.get(key, (0.0, 0.0))
            best[key] = max(was[0], cosine), max(was[1], overlap)

    for path in index.blocks:
        block = _stored_block(path)
        sizes = block.bits.sum(1)
        for begin in range(0, len(windows), WORDS_AT_ONCE):
            cosines = windows[begin: begin + WORDS_AT_ONCE] @ block.latent.T
            bits = held[begin: begin + WORDS_AT_ONCE].astype(np.float32)
            shared, by_chance = bits @ block.bits.T, bits.mean(1, keepdims=True)
            near = (shared >= (COPIED_SHARE + (1 - COPIED_SHARE) * by_chance) * sizes) | ((cosines >= least_cosine) & (shared >= REWORDED_SHARE * sizes))
            for at, passage in np.argwhere(near).tolist():
                check(int(owner[begin + at]), int(starts[begin + at]), block.owners[passage], float(cosines[at, passage]))
    return best


def find_leaks(documents: DataFrame, index: BenchmarkIndex, least_cosine: float = 0.6, least_overlap: float = 0.6) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, best ``cosine`` and ``overlap``.

    The cosine is that of the nearest window in the latent space. The overlap is the share of the item's words that appear
    in order near the window. An item with a marked answer also needs half of the answer's words there. Texts that are NULL
    or empty hold nothing; repeated rows repeat theirs.
    """
    kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _hasher()
        for batch in batches:
            for first, part in text_slices(batch.column(1)):
                ids = batch.column(0).slice(first, len(part)).to_pylist()
                best = _leaks(index, hasher, part, least_cosine, least_overlap)
                rows = [(ids[text], item_id, *values) for (text, _, item_id), values in best.items()]
                columns = zip(*rows, strict=True) if rows else [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "item_id", "cosine", "overlap"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, item_id long, cosine double, overlap double"
    return texts.mapInArrow(found, schema) if index.blocks else texts.sparkSession.createDataFrame([], schema)


def drop_leaks(documents: DataFrame, index: BenchmarkIndex, least_cosine: float = 0.6, least_overlap: float = 0.6) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; nothing is shuffled."""
    text_column = documents.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _hasher()
        for batch in batches:
            for first, part in text_slices(batch.column(text_column)):
                clean = np.ones(len(part), bool)
                clean[[text for text, *_ in _leaks(index, hasher, part, least_cosine, least_overlap)]] = False
                yield batch.slice(first, len(part)).filter(pa.array(clean))

    return documents.mapInArrow(kept, documents.schema) if index.blocks else documents
