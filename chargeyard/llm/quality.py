"""Document quality by Bradley-Terry ranking: a score learnt from pairs of a better and a worse text.

Each pair compares a text marked good with one marked bad. Logistic loss on the difference of their features gives
one weight per feature, so a text's strength is a weighted sum. The cut between good and bad is a quantile of the
strengths. All labelled texts take part: tasks learn from a share each, and the mean of their models is used. Scoring is a
narrow pass over whole texts in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeyard.llm.training import held_out, labelled_ids
from chargeyard.llm.words import WordHasher, text_bytes, text_slices

CUT_SCORE = 0.3
FEATURES = 256 + 5
TEXTS_PER_MODEL = 8192
FOLDS = 4


def text_features(texts: pa.Array, hasher: WordHasher) -> np.ndarray:
    """One row per text: the square roots of its byte shares, then length, word length, repeated words and lines."""
    data, bounds = text_bytes(texts)
    words, word_bounds = hasher(texts)
    rows = np.zeros((len(texts), FEATURES), np.float32)
    for i, (first, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        if end == first:
            continue
        counts = np.bincount(data[first:end], minlength=256)
        own = words[word_bounds[i]: word_bounds[i + 1]]
        rows[i, :256] = np.sqrt(counts / (end - first))
        rows[i, 256:] = (
            np.log1p(end - first) / 10,
            np.log1p(len(own)) / 10,
            np.log1p((end - first) / max(1, len(own))) / 3,
            len(np.unique(own)) / max(1, len(own)),
            np.log1p(counts[10]) / np.log1p(len(own) + 1),
        )
    return rows


@dataclass
class QualityModel:
    """One weight per feature, and the strength that separates good from bad texts."""

    weights: np.ndarray
    cut: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Strengths on a scale from 0 to 1 on which the cut lies at ``CUT_SCORE``."""
        logit = features.astype(np.float64) @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(logit, -500, 500)) * (1 - CUT_SCORE) / CUT_SCORE)


def mean_model(models: list[QualityModel]) -> QualityModel:
    """The model whose distance from the cut is the mean of the others'. Without any, all texts are equal."""
    if not models:
        return QualityModel(np.zeros(FEATURES), 0.0)
    return QualityModel(np.mean([model.weights for model in models], 0), float(np.mean([model.cut for model in models])))


def _pair_weights(scaled: np.ndarray, good: np.ndarray, bad: np.ndarray, steps: int, pairs: int, rate: float) -> np.ndarray:
    """Weights by Adam over pairs. Each class is gone through in a random order, again and again, so every text takes part."""
    rng = np.random.default_rng(3)
    good, bad = rng.permutation(good), rng.permutation(bad)
    weights = np.zeros(scaled.shape[1], np.float32)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        places = np.arange((step - 1) * pairs, step * pairs)
        # The better texts move on by one after each round, so that they meet other worse ones.
        difference = scaled[good[(places + places // len(good)) % len(good)]] - scaled[bad[places % len(bad)]]
        lost = 1 / (1 + np.exp(np.clip(difference @ weights, -50, 50)))
        grad = -(difference.T @ lost) / pairs + 1e-3 * weights
        first += 0.1 * (grad - first)
        second += 0.001 * (grad * grad - second)
        pace = rate * (1 - step / (steps + 1)) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        weights -= (pace * first / (np.sqrt(second) + 1e-8)).astype(np.float32)
    return weights


def _best_cut(strengths: np.ndarray, labels: np.ndarray) -> float:
    """The quantile of the strengths with the lowest mean error of both classes."""
    quantiles = np.quantile(strengths, np.linspace(0, 1, 513))
    lost_good = np.searchsorted(np.sort(strengths[labels == 1]), quantiles) / (labels == 1).sum()
    kept_bad = 1 - np.searchsorted(np.sort(strengths[labels == 0]), quantiles) / (labels == 0).sum()
    error = lost_good + kept_bad
    best = np.flatnonzero(error <= error.min() + 1e-12)
    return float(quantiles[best[len(best) // 2]])


def fit_pairs(features: np.ndarray, labels: np.ndarray, steps: int = 1500, pairs: int = 512, rate: float = 0.02) -> QualityModel | None:
    """Learn from pairs of one good and one bad text; none for texts of one class.

    The result is the mean of ``FOLDS`` models. Each text sets the cut of one of them and trains the others.
    """
    if len(np.unique(labels)) < 2:
        return None
    centre, scale = features.mean(0, dtype=np.float64), features.std(0, dtype=np.float64) + 1e-3
    scaled, models = ((features - centre) / scale).astype(np.float32), []
    for fold in range(FOLDS):
        held = np.arange(len(labels)) % FOLDS == fold
        good, bad = (np.flatnonzero((labels == c) & ~held) for c in (1, 0))
        if len(good) and len(bad):
            weights = _pair_weights(scaled, good, bad, steps, pairs, rate)
            some = held if len(np.unique(labels[held])) == 2 else np.ones(len(labels), bool)
            cut = _best_cut(scaled[some] @ weights, labels[some])
            models.append(QualityModel(weights / scale, cut + float(centre @ (weights / scale))))
    return mean_model(models)


def labelled_features(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``features`` and 0/1 ``mark`` of every labelled document that is not held out.

    Texts become features before they meet their labels, so that only the much shorter features are ever shuffled.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for first, part in text_slices(batch.column(1)):
                rows = pa.array([row.tobytes() for row in text_features(part, hasher)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(part)), rows], ["doc_id", "features"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string")).where(~held_out(F.col("doc_id")))
    return texts.mapInArrow(described, "doc_id long, features binary").join(labelled_ids(labels, "quality"), "doc_id")


def train_quality(documents: DataFrame, labels: DataFrame, texts_per_model: int = TEXTS_PER_MODEL) -> QualityModel:
    """Learn from every labelled document that is not held out.

    Documents are dealt by a hash of their id into shares of about ``texts_per_model``. Each share gives a model, and their
    mean is the result, so no task and no driver holds more than one share's features.
    """
    shares = max(1, round(labels.where(F.col("quality").isNotNull()).count() / texts_per_model))

    def fitted(share: pa.Table) -> pa.Table:
        share = share.sort_by([("doc_id", "ascending"), ("features", "ascending")])
        features = np.frombuffer(b"".join(share["features"].to_pylist()), np.float32).reshape(-1, FEATURES)
        model = fit_pairs(features, share["mark"].to_numpy())
        return pa.table({"weights": pa.array([model.weights.tobytes()] if model else [], pa.binary()), "cut": pa.array([model.cut] if model else [], pa.float64())})

    rows = labelled_features(documents, labels)
    models = rows.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(shares)).alias("share")).applyInArrow(fitted, "weights binary, cut double").collect()
    return mean_model([QualityModel(np.frombuffer(row.weights), row.cut) for row in sorted(models)])


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Every document's ``doc_id`` and quality ``score`` from 0 to 1; NULL and empty texts are scored alike.

    Repeated rows get equal scores, and other columns are ignored.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for first, part in text_slices(batch.column(1)):
                scores = pa.array(model.scores(text_features(part, hasher)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(part)), scores], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scored, "doc_id long, score double")
