"""Text quality by a support vector machine over naive Bayes features.

The features of a text are the pairs of neighbouring bytes that occur in it, and how often
it says a word twice in a row, which no set of byte pairs can show. Each feature counts
with the log ratio of its frequencies in good and in bad texts, and a linear classifier
with hinge loss is fitted to these by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.training import calibrate, distinct_features, held_out, labelled_features, score_texts
from tillsight.llm.words import SPACED, Texts, find_words

PAIRS = 1 << 16
#: A text has a feature for each of these numbers of doubled words that it reaches.
DOUBLED_WORDS = (1, 3, 9)
FEATURES = PAIRS + len(DOUBLED_WORDS)
#: Labelled documents that a model learns from at most.
TRAINING_DOCUMENTS = 8000


def quality_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct pairs of neighbouring bytes, and its steps of doubled words."""
    data = texts.data.astype(np.uint32)
    pair = data[:-1] << 8 | data[1:]
    text = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    inside = text[:-1] == text[1:]
    words = find_words(texts, SPACED)
    owner = words.text_of
    doubled = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    times = np.bincount(owner[1:][doubled], minlength=len(texts))
    reached, step = np.nonzero(times[:, None] >= np.array(DOUBLED_WORDS))
    return distinct_features(
        np.concatenate([text[:-1][inside], reached]), np.concatenate([pair[inside], PAIRS + step]), len(texts)
    )


@dataclass
class QualityModel:
    """Weight of each feature, and the curve from their sum to a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, texts: Texts) -> np.ndarray:
        features, first = quality_features(texts)
        sums = np.concatenate([[0.0], np.cumsum(self.weights[features])])
        margin = sums[first[1:]] - sums[first[:-1]]
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def fit_quality(
    documents: DataFrame, labels: DataFrame, label: str = "quality", limit: int = TRAINING_DOCUMENTS
) -> QualityModel:
    """Learn a 0/1 label from at most ``limit`` of the labelled documents.

    A quarter of them sets the probability curve and the rest the weights. Without
    labels of both kinds every text gets the same score: the share of 1 among the
    labels, smoothed.
    """
    rows, y = labelled_features(documents, labels, label, quality_features, limit)
    learn = np.arange(len(rows)) % 4 != 0
    if len(set(y[learn])) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        return QualityModel(np.zeros(FEATURES), 1.0, float(np.log(share / (1 - share))))
    examples = [row for row, used in zip(rows, learn, strict=True) if used]
    counts = np.ones((2, FEATURES))
    for row, kind in zip(examples, y[learn], strict=True):
        counts[kind, row] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights, bias = _hinge(examples, 2 * y[learn] - 1, ratio)
    margins = np.array([weights[row].sum() + bias for row in rows])
    slope, offset = calibrate(margins[~learn], y[~learn])
    return QualityModel(weights, slope, offset + slope * bias)


def _hinge(
    examples: list[np.ndarray], signs: np.ndarray, ratio: np.ndarray, cost: float = 0.01, passes: int = 15
) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the L2-regularised hinge loss.

    Returns the weight of each indicator, its scale included, and the bias.
    """
    weights, bias = np.zeros(FEATURES), 0.0
    dual = np.zeros(len(examples))
    norms = np.array([(ratio[row] ** 2).sum() + 1 for row in examples])
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            row = examples[i]
            scaled = ratio[row]
            gradient = signs[i] * (weights[row] @ scaled + bias) - 1
            new = min(max(dual[i] - gradient / norms[i], 0.0), cost)
            if new != dual[i]:
                step = (new - dual[i]) * signs[i]
                weights[row] += step * scaled
                bias += step
                dual[i] = new
    return weights * ratio, bias


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every text in ``documents``, learned from ``labels``.

    A fifth of the labels is held out, as marked. Texts from 0.3 up are predicted good.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    model = fit_quality(documents, labels)
    return score_texts(documents, model.score).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
