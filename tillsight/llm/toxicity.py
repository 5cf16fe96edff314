"""Toxicity by a factorization machine over hashed terms.

Besides a weight, every term has a short vector, and each pair of terms in a text adds
the product of their vectors. So two words that are harmless alone, such as an insult
and the name of a group, can count together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.training import calibrate, distinct_features, held_out, labelled_features, score_texts
from tillsight.llm.words import ALPHANUMERIC, Texts, find_words

HASH_BITS = 20
FACTORS = 4
#: Likelihood ratio below which a term's choice of labels may be chance, and a pair's. There
#: are thousands of times as many pairs.
LEAST_SURPRISE, LEAST_PAIR_SURPRISE = 20, 40
#: Share of texts from which on a term is tried in pairs. Rarer ones meet too seldom to tell.
COMMON = 0.01
#: Terms and texts that are counted together.
PAIR_BLOCK, TEXT_BLOCK = 256, 1024
#: Labelled documents that a model learns from at most.
TRAINING_DOCUMENTS = 30_000


def hashed_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct words, hashed."""
    words = find_words(texts, ALPHANUMERIC)
    return distinct_features(words.text_of, words.hashes >> np.uint64(64 - HASH_BITS), len(texts))


@dataclass
class ToxicityModel:
    """``place`` gives a hashed term's row in ``weights`` and ``factors``, or -1.

    The last row belongs to a term that every text has.
    """

    place: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, texts: int, text: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Sum of weights and pairwise products for each text's terms."""
        place = self.place[terms]
        text = np.concatenate([text[place >= 0], np.arange(texts)])
        place = np.concatenate([place[place >= 0], np.full(texts, len(self.weights) - 1)])

        def total(values: np.ndarray) -> np.ndarray:
            return np.bincount(text, values, texts)

        margin = total(self.weights[place])
        for factor in self.factors.T:
            margin += (total(factor[place]) ** 2 - total(factor[place] ** 2)) / 2
        return margin

    def score(self, texts: Texts) -> np.ndarray:
        terms, first = hashed_terms(texts)
        margin = self.margins(len(texts), np.repeat(np.arange(len(texts)), np.diff(first)), terms)
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, label: str = "toxic", limit: int = TRAINING_DOCUMENTS
) -> ToxicityModel:
    """Learn a 0/1 label from at most ``limit`` of the labelled documents.

    A quarter of them sets the probability curve and the rest the machine. It takes every term that goes
    with a label by itself or beside another term. Without labels of both kinds every text
    gets the same score: the share of 1 among the labels, smoothed.
    """
    rows, y = labelled_features(documents, labels, label, hashed_terms, limit)
    share = (y.sum() + 1) / (len(y) + 2)
    bias = float(np.log(share / (1 - share)))
    place = np.full(1 << HASH_BITS, -1, np.int32)
    learn = np.arange(len(rows)) % 4 != 0
    if len(set(y[learn])) < 2:
        return ToxicityModel(place, np.array([bias]), np.zeros((1, FACTORS)))
    examples = [row for row, used in zip(rows, learn, strict=True) if used]
    terms = _telling_terms(examples, y[learn])
    place[terms] = np.arange(len(terms))
    everywhere = np.array([len(terms)], np.int32)
    known = [np.concatenate([found[found >= 0], everywhere]) for found in (place[row] for row in examples)]
    model = ToxicityModel(place, *_descend(known, y[learn], len(terms) + 1, bias))
    others = [row for row, used in zip(rows, learn, strict=True) if not used]
    text = np.repeat(np.arange(len(others)), [len(row) for row in others])
    model.slope, model.offset = calibrate(model.margins(len(others), text, np.concatenate(others)), y[~learn])
    return model


def _surprise(count: np.ndarray, positive: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Likelihood ratio of ``positive`` out of ``count`` texts, where ``expected`` were likely."""
    with np.errstate(divide="ignore", invalid="ignore"):
        more = np.where(positive > 0, positive * np.log(positive / expected), 0)
        rest = count - positive
        return 2 * (more + np.where(rest > 0, rest * np.log(rest / (count - expected)), 0))


def _telling_terms(rows: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """Terms whose presence goes with a label, alone or beside another term."""
    count, positive = np.zeros((2, 1 << HASH_BITS), np.int32)
    for row, label in zip(rows, y, strict=True):
        count[row] += 1
        positive[row] += label
    telling = _surprise(count, positive, count * y.mean()) >= LEAST_SURPRISE
    common = np.flatnonzero((count >= COMMON * len(rows)) & (count <= (1 - COMMON) * len(rows)))
    telling[common[_in_pairs(rows, y, common, count[common], positive[common])]] = True
    return np.flatnonzero(telling)


def _in_pairs(
    rows: list[np.ndarray], y: np.ndarray, terms: np.ndarray, count: np.ndarray, positive: np.ndarray
) -> np.ndarray:
    """Terms that tell the labels apart beside another one otherwise than both do by themselves."""
    place = np.full(1 << HASH_BITS, -1, np.int32)
    place[terms] = np.arange(len(terms))
    rows = [found[found >= 0] for found in (place[row] for row in rows)]
    share = (positive + y.mean()) / (count + 1)
    odds, usual = np.log(share / (1 - share)), np.log(y.mean() / (1 - y.mean()))
    found = np.zeros(len(terms), bool)
    for start in range(0, len(terms), PAIR_BLOCK):
        block = slice(start, start + PAIR_BLOCK)
        both = np.zeros((2, len(terms) - start, len(terms[block])))
        for label in (0, 1):
            chosen = np.flatnonzero(y == label)
            for k in range(0, len(chosen), TEXT_BLOCK):
                part = [rows[i] for i in chosen[k : k + TEXT_BLOCK]]
                present = np.zeros((len(part), len(terms)), np.float32)
                present[np.repeat(np.arange(len(part)), [len(row) for row in part]), np.concatenate(part)] = 1
                both[label] += present[:, start:].T @ present[:, block]
        together = both.sum(axis=0)
        expected = together / (1 + np.exp(usual - odds[start:, None] - odds[block]))
        pairs = _surprise(together, both[1], expected) >= LEAST_PAIR_SURPRISE
        np.fill_diagonal(pairs, False)
        found[start:] |= pairs.any(axis=1)
        found[block] |= pairs.any(axis=0)
    return found


def _descend(
    rows: list[np.ndarray], y: np.ndarray, terms: int, bias: float, passes: int = 20, batch: int = 256, rate: float = 0.05
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and factors to the logistic loss. Each step touches the terms of a few texts only."""
    draw = np.random.default_rng(0)
    values = np.concatenate([np.zeros((terms, 1)), draw.normal(0, 0.05, (terms, FACTORS))], axis=1)
    values[-1, 0] = bias
    squares = np.full(values.shape, 1e-4)
    for _ in range(passes):
        order = draw.permutation(len(rows))
        for start in range(0, len(order), batch):
            chosen = order[start : start + batch]
            sizes = np.array([len(rows[i]) for i in chosen])
            term, first = np.concatenate([rows[i] for i in chosen]), np.cumsum(sizes) - sizes
            own = values[term]
            sums = np.add.reduceat(own, first, axis=0)
            pairs = (sums[:, 1:] ** 2 - np.add.reduceat(own[:, 1:] ** 2, first, axis=0)).sum(axis=1) / 2
            error = 1 / (1 + np.exp(-np.clip(sums[:, 0] + pairs, -30, 30))) - y[chosen]
            slope = np.repeat(sums, sizes, axis=0) - own
            slope[:, 0] = 1
            slope *= np.repeat(error, sizes)[:, None]
            touched, at = np.unique(term, return_inverse=True)
            gradient = np.stack([np.bincount(at, column) for column in slope.T], axis=1)
            gradient += 1e-4 * len(chosen) * values[touched]
            squares[touched] += gradient**2
            values[touched] -= rate * gradient / np.sqrt(squares[touched])
    return values[:, 0], values[:, 1:]


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every text in ``documents``, learned from ``labels``.

    A fifth of the labels is held out, as marked. Texts from 0.5 up are predicted toxic.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    model = fit_toxicity(documents, labels)
    return score_texts(documents, model.score).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
