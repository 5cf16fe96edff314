"""What the text classifiers share: labelled samples, scores and their calibration."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.words import Texts, text_slices

#: Maps some texts to the numbers of each text's distinct features, and where each begins.
Features = Callable[[Texts], tuple[np.ndarray, np.ndarray]]


def distinct_features(text: np.ndarray, feature: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct features in order, and where each text's begin."""
    both = np.unique((text.astype(np.uint64) << np.uint64(32)) | feature.astype(np.uint64))
    first = np.searchsorted(both, np.arange(texts + 1, dtype=np.uint64) << np.uint64(32))
    return (both & np.uint64(0xFFFFFFFF)).astype(np.int64), first


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, fixed by their ids, that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def labelled_features(
    documents: DataFrame, labels: DataFrame, label: str, features: Features, limit: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and labels of at most ``limit`` labelled documents, drawn by their ids' hashes.

    The ids are few enough to broadcast; whole texts are turned into features by the
    tasks that read them. Rows without an id or a label, and texts that are null, are
    passed over.
    """
    drawn = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .select(F.col("doc_id").cast("long").alias("id"), F.col(label).cast("int").alias("y"))
        .orderBy(F.xxhash64("id"), "id", "y")
        .limit(limit)
    )
    texts = documents.where("text is not null").select(F.col("doc_id").cast("long").alias("id"), "text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                numbers, first = features(part)
                rows = [numbers[a:b].astype(np.int32).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                there = slice(part.first_row, part.first_row + len(part))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[there], batch.column("y")[there], pa.array(rows, pa.binary())],
                    ["id", "y", "features"],
                )

    found = texts.join(F.broadcast(drawn), "id").select("id", "y", "text").mapInArrow(
        extract, "id long, y int, features binary"
    )
    rows = sorted(found.collect(), key=lambda row: (row.id, row.y, row.features))
    return [np.frombuffer(row.features, np.int32) for row in rows], np.array([row.y for row in rows], np.int64)


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns margins into probabilities."""
    # Smoothed targets keep the curve finite where the margins separate the labels.
    positive, negative = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    scale = max(float(np.abs(margins).mean()), 1e-9) if len(margins) else 1.0
    x = np.stack([margins / scale, np.ones(len(margins))], axis=1)

    def loss(curve: np.ndarray) -> float:
        return float((np.logaddexp(0, x @ curve) - target * (x @ curve)).sum())

    curve = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        bend = x.T @ (x * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2)
        step = np.linalg.solve(bend, x.T @ (p - target))
        while loss(curve - step) > loss(curve) and np.abs(step).max() > 1e-6:
            step = step / 2
        curve = curve - step
        if np.abs(step).max() <= 1e-6:
            break
    return float(curve[0] / scale), float(curve[1])


def score_texts(documents: DataFrame, score: Callable[[Texts], np.ndarray], column: str = "score") -> DataFrame:
    """Add to each row the score of its text; a column of that name is replaced."""
    out = documents.drop(column).withColumn(column, F.lit(0.0))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(column)
            for texts in text_slices(batch.column("text")):
                part = batch.slice(texts.first_row, len(texts))
                yield part.set_column(at, part.schema.field(at), pa.array(score(texts).astype(np.float64)))

    return out.mapInArrow(add, out.schema)
