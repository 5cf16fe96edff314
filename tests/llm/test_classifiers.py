"""The classifiers by what they get right on texts held out from training."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import documents, odd_texts, prose
from tillsight.llm.quality import fit_quality
from tillsight.llm.training import held_out, score_texts
from tillsight.llm.toxicity import fit_toxicity


def labelled(spark, change):
    """Invented texts, every third of them changed and labelled 1."""
    texts = {i: change(prose(i, 40)) if i % 3 == 0 else prose(i, 40) for i in range(600)}
    docs = documents(spark, texts)
    return docs, docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("y"))


def correct_share(docs, labels, model) -> float:
    scored = score_texts(docs, model.score).join(labels, "doc_id").where(held_out(F.col("doc_id")))
    return scored.select(F.avg(((F.col("score") >= 0.5) == (F.col("y") == 1)).cast("double"))).first()[0]


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_learns_from_the_labels(spark, fit):
    draw = random.Random(0)
    docs, labels = labelled(spark, lambda t: t.replace(" ", f" {draw.choice(['blurgh', 'fnord'])} ", 5))
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))), "y")
    assert correct_share(docs, labels, model) > 0.95


def test_repeated_words_lower_the_quality(spark):
    """The bad texts are made up: the words of a good one, but each twice in a row."""
    texts = {}
    for i in range(0, 800, 2):
        words = prose(i, 40).split()
        texts[i] = " ".join(word for word in words for _ in range(2))
        texts[i + 1] = " ".join(words + words)
    docs = documents(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("y"))
    model = fit_quality(docs, labels.where(~held_out(F.col("doc_id"))), "y")
    assert correct_share(docs, labels, model) > 0.95


def test_pairs_of_terms_count_together(spark):
    """Either made-up word alone is harmless; both in one text are not."""
    texts = {i: f"{prose(i, 12)} {'zork' if i % 2 else ''} {'quux' if i % 4 > 1 else ''}" for i in range(1500)}
    docs = documents(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 3).cast("int").alias("y"))
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))), "y")
    assert correct_share(docs, labels, model) > 0.95


def test_rare_pairs_of_common_terms_are_learned(spark):
    """Two made-up words, in 4% and 10% of the texts, are toxic only together."""
    texts = {
        i: f"{prose(i, 8)} {'zork' if i % 25 == 0 else ''} {'quux' if i // 25 % 10 == 0 else ''}" for i in range(15_000)
    }
    docs = documents(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 250 == 0).cast("int").alias("y"))
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))), "y")
    scored = score_texts(docs, model.score).join(labels, "doc_id").where(held_out(F.col("doc_id")) & (F.col("doc_id") % 25 == 0))
    found, wrong = scored.agg(F.avg(F.when(F.col("y") == 1, (F.col("score") >= 0.5).cast("int"))),
                              F.avg(F.when(F.col("y") == 0, (F.col("score") >= 0.5).cast("int")))).first()
    assert found >= 0.9 and wrong <= 0.02


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_odd_texts_and_missing_labels(spark, fit):
    docs = documents(spark, odd_texts()).withColumn("score", F.lit("replaced"))
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("y"))
    scores = [r.score for r in score_texts(docs, fit(docs, labels, "y").score).collect()]
    assert scores == [pytest.approx(0.5)] * len(odd_texts())
