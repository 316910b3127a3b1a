"""A convolutional toxicity classifier: hashed word embeddings, filters of several widths, max pooling.

The network is trained in numpy on a bounded sample of labelled documents and then applied to every whole text in
Arrow batches; scoring is one narrow pass without a shuffle. The score depends on the text alone. Rejection
compares it with a threshold calibrated for the document's language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeyard.llm.training import labelled_texts
from chargeyard.llm.words import PUNCTUATION, SPACES, WordHasher, text_slices

WIDTHS = (1, 2, 3)
BUCKET_BITS = 15


@dataclass
class TextCnn:
    """Embeddings, one filter bank per width, and a logistic output over the pooled filters."""

    dim: int = 12
    filters: int = 8
    seed: int = 5
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.weights:
            return
        rng = np.random.default_rng(self.seed)
        self.weights["embedding"] = rng.normal(0, 0.02, (1 << BUCKET_BITS, self.dim)).astype(np.float32)
        for w in WIDTHS:
            self.weights[f"filter{w}"] = rng.normal(0, (w * self.dim) ** -0.5, (w, self.dim, self.filters)).astype(np.float32)
        self.weights["bias"] = np.zeros(len(WIDTHS) * self.filters, np.float32)
        self.weights["out"] = rng.normal(0, 0.3, len(WIDTHS) * self.filters).astype(np.float32)
        self.weights["offset"] = np.zeros(1, np.float32)

    def _responses(self, buckets: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Per width, the filters' response at each word; windows that leave their text count as zero."""
        embedded = self.weights["embedding"][buckets].sum(1)
        last = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(buckets))
        for w in WIDTHS:
            response = embedded @ self.weights[f"filter{w}"][0]
            for k in range(1, w):
                response[:-k] += embedded[k:] @ self.weights[f"filter{w}"][k]
            response[last < w] = 0
            yield w, response

    def pooled(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The largest response of each filter over each text (zero for an empty text)."""
        out = np.zeros((len(bounds) - 1, len(WIDTHS) * self.filters), np.float32)
        full = np.flatnonzero(np.diff(bounds))
        if len(full):
            for i, (_, response) in enumerate(self._responses(buckets, bounds)):
                out[full, i * self.filters: (i + 1) * self.filters] = np.maximum.reduceat(response, bounds[full])
        return out

    def scores(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        hidden = np.maximum(self.pooled(buckets, bounds) + self.weights["bias"], 0)
        return 1 / (1 + np.exp(-(hidden @ self.weights["out"] + self.weights["offset"][0]).astype(np.float64)))

    def gradients(self, texts: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the logistic loss; only the words that won a pooling carry one."""
        buckets, bounds = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
        hidden = np.zeros((len(texts), len(WIDTHS) * self.filters), np.float32)
        won = np.zeros(hidden.shape, np.int64)
        for i, (_, response) in enumerate(self._responses(buckets, bounds)):
            own = slice(i * self.filters, (i + 1) * self.filters)
            for t in range(len(texts)):
                part = response[bounds[t]: bounds[t + 1]]
                won[t, own] = at = part.argmax(0)
                hidden[t, own] = part[at, np.arange(self.filters)]
        won += bounds[:-1, None]
        active = hidden + self.weights["bias"]
        relu = np.maximum(active, 0)
        error = (1 / (1 + np.exp(-(relu @ self.weights["out"] + self.weights["offset"][0]))) - labels) / len(labels)
        back = (error[:, None] * self.weights["out"] * (active > 0)).astype(np.float32)
        grads = {"out": relu.T @ error, "offset": error.sum(keepdims=True), "bias": back.sum(0)}
        grads["embedding"] = np.zeros_like(self.weights["embedding"])
        ends = np.repeat(bounds[1:, None], hidden.shape[1], 1)
        for i, w in enumerate(WIDTHS):
            own = slice(i * self.filters, (i + 1) * self.filters)
            weight = self.weights[f"filter{w}"]
            grads[f"filter{w}"] = grad = np.zeros_like(weight)
            inside = won[:, own] + w <= ends[:, own]
            flow = back[:, own] * inside
            for k in range(w):
                word = buckets[np.minimum(won[:, own] + k, len(buckets) - 1)]
                grad[k] = np.einsum("tfd,tf->df", self.weights["embedding"][word].sum(2), flow)
                for part in range(2):
                    np.add.at(grads["embedding"], word[..., part].ravel(), (flow[:, :, None] * weight[k].T[None]).reshape(-1, self.dim))
        return grads

    def start_from_counts(self, texts: list[np.ndarray], labels: np.ndarray) -> None:
        """Begin with one filter that knows which words toxic texts use more often than others.

        A word's first component becomes its log odds between the classes over their standard error, so rare words weigh
        little. Few labelled texts suffice for this; training then refines it.
        """
        found = np.zeros((2, 1 << BUCKET_BITS))
        for words, label in zip(texts, labels, strict=True):
            found[int(label > 0), np.unique(words)] += 1
        shares = (found + 0.5) / (np.array([[(labels == 0).sum()], [(labels > 0).sum()]]) + 1)
        odds = np.log(shares[1] / shares[0]) / np.sqrt((1 / (found + 0.5)).sum(0))
        self.weights["embedding"][:, 0] += np.where(found.any(0), odds / 3, 0).astype(np.float32)
        self.weights["filter1"][0][:, 0] = np.eye(self.dim, dtype=np.float32)[0]
        self.weights["out"][0] = 1

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, steps: int = 250, batch: int = 64, rate: float = 0.01) -> TextCnn:
        """Adam over ``steps`` batches that hold both classes in equal numbers."""
        rng = np.random.default_rng(self.seed)
        classes = [np.array([i for i in np.flatnonzero(labels == c) if len(texts[i])], np.int64) for c in (0, 1)]
        if not all(map(len, classes)):
            return self
        self.start_from_counts(texts, labels)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = np.concatenate([rng.choice(c, batch // 2) for c in classes])
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1))) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            for k, g in self.gradients([texts[i] for i in rows], labels[rows]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                self.weights[k] -= (pace * first[k] / (np.sqrt(second[k]) + 1e-8)).astype(np.float32)
        return self


def best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The cut with the best F1 score, in the middle of the gap it falls into. There must be a positive label."""
    order = np.argsort(scores, kind="stable")
    ranked, positive = scores[order], labels[order] > 0
    missed = np.concatenate([[0], np.cumsum(positive)])
    flagged = len(labels) - np.arange(len(labels) + 1)
    f1 = 2 * (positive.sum() - missed) / (positive.sum() + flagged)
    edges = np.concatenate([[0.0], ranked, [1.0]])
    f1 = np.where(edges[1:] > edges[:-1], f1, -1)
    best = np.flatnonzero(f1 == f1.max())
    cut = best[len(best) // 2]
    return float((edges[cut] + edges[cut + 1]) / 2)


def _logit(share: np.ndarray | float) -> np.ndarray:
    return np.log(np.clip(share, 1e-9, 1) / np.clip(1 - np.asarray(share), 1e-9, 1))


@dataclass
class ToxicityModel:
    """A trained network, its overall threshold and one per language with labelled texts of both classes."""

    network: TextCnn
    threshold: float
    by_language: dict[str, float]


class WordBuckets:
    """Two embedding rows for each word of given texts: the word's own and its first bytes', so inflections share one."""

    def __init__(self) -> None:
        self.hashers = [WordHasher(SPACES + PUNCTUATION), WordHasher(SPACES + PUNCTUATION, stem=4)]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        (words, bounds), (stems, _) = (hasher(texts) for hasher in self.hashers)
        return (np.stack([words, stems + np.uint64(1)], 1) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), bounds


def fit_model(texts: pa.Array, labels: np.ndarray, languages: list[str | None], prior: int = 50, steps: int = 250) -> ToxicityModel:
    """Train on given texts; a quarter of them only calibrates the thresholds.

    A language's threshold lies between its own best one and the overall one: the more texts it has of its rarer class, the
    closer to its own, and half-way at ``prior``. Without texts of both classes every score is near 0 and nothing is rejected.
    """
    hashed, words = WordBuckets(), []
    for _, part in text_slices(texts):
        buckets, bounds = hashed(part)
        words += np.split(buckets, bounds[1:-1])
    held = np.arange(len(labels)) % 4 == 3
    network = TextCnn().fit([w for w, h in zip(words, held, strict=True) if not h], labels[~held], steps)
    if min(len(np.unique(labels[held])), len(np.unique(labels[~held]))) < 2:
        return ToxicityModel(network, 1.0, {})
    scores = np.array([network.scores(w, np.array([0, len(w)]))[0] if h else 0.0 for w, h in zip(words, held, strict=True)])
    overall = best_threshold(scores[held], labels[held])
    spoken = np.array([x or "" for x in languages])
    own = {}
    for language in np.unique(spoken):
        rows = held & (spoken == language)
        known = min((labels[rows] > 0).sum(), (labels[rows] == 0).sum())
        if known:
            mixed = (known * _logit(best_threshold(scores[rows], labels[rows])) + prior * _logit(overall)) / (known + prior)
            own[str(language)] = float(1 / (1 + np.exp(-mixed)))
    return ToxicityModel(network, overall, own)


def train_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 4000) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled documents of each class, chosen by a hash of their id."""
    texts, marks, languages = labelled_texts(documents, labels, "toxic", per_class)
    return fit_model(texts, marks, languages)


def _judged(model: ToxicityModel, hashed: WordBuckets, texts: pa.Array, languages: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Scores and rejections of consecutive runs of texts, each with its first row."""
    shift = np.log(max(model.threshold, 1e-9) / max(1 - model.threshold, 1e-9))
    for first, part in text_slices(texts, 1 << 20):
        raw = model.network.scores(*hashed(part))
        cut = np.array([model.by_language.get(x or "", model.threshold) for x in languages.slice(first, len(part)).to_pylist()])
        logit = np.log(np.clip(raw, 1e-12, 1) / np.clip(1 - raw, 1e-12, 1)) - shift
        yield first, 1 / (1 + np.exp(-logit)), raw >= cut


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every document's toxicity: ``doc_id``, ``score`` from 0 to 1 and whether it is ``rejected``.

    The score is scaled so that the overall threshold lies at 0.5. NULL and empty texts have the score of a text
    without a toxic word. Repeated rows are scored alike, and other columns are ignored.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = WordBuckets()
        for batch in batches:
            for first, scores, rejected in _judged(model, hashed, batch.column(1), batch.column(2)):
                ids = batch.column(0).slice(first, len(scores))
                yield pa.RecordBatch.from_arrays([ids, pa.array(scores), pa.array(rejected)], ["doc_id", "score", "rejected"])

    columns = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    return columns.mapInArrow(scored, "doc_id long, score double, rejected boolean")


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that are not rejected, with all their columns; nothing is shuffled."""
    text, lang = documents.columns.index("text"), documents.columns.index("lang")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = WordBuckets()
        for batch in batches:
            for first, _, rejected in _judged(model, hashed, batch.column(text), batch.column(lang)):
                yield batch.slice(first, len(rejected)).filter(pa.array(~rejected))

    return documents.mapInArrow(kept, documents.schema)
