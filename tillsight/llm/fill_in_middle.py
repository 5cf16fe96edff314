"""Fill-in-the-middle samples: texts cut in three, with the middle moved to the end.

A model that reads the ends of a text first learns to write what stands between them. The
cuts fall between units, which are words of A-Z letters and all other single characters.
An indexable skip list over the units of a text leads from the rank of a cut to its place.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from operator import sub

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.words import text_slices

#: Nodes of a lane that one node of the lane above spans.
SPAN = 64
_UNIT = re.compile(r"[A-Za-z]++|[^A-Za-z]")
_SPAN_OF_UNITS = re.compile(r"(?:[A-Za-z]++|[^A-Za-z]){1,%d}+" % SPAN)

#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
SAMPLE = "struct<n_units: long, form: string, prefix_chars: long, middle_chars: long, text: string>"


class SkipList:
    """The units of a text, reachable by their rank through express lanes.

    The text itself is the lowest lane. A node of the lanes above carries two widths: how
    many units it spans, and how many code points. Every lane has a ``SPAN``-th of the
    nodes below it, so the lanes take little memory beside the text.
    """

    def __init__(self, text: str) -> None:
        self.text = text
        ends = [span.end() for span in _SPAN_OF_UNITS.finditer(text)]
        code_points = list(map(sub, ends, [0, *ends]))
        units = [SPAN] * len(ends)
        if ends:  # the last span may be short
            units[-1] = len(_UNIT.findall(text, len(text) - code_points[-1]))
        self.lanes = [list(zip(units, code_points, strict=True))]
        while len(below := self.lanes[-1]) > SPAN:
            groups = (below[k : k + SPAN] for k in range(0, len(below), SPAN))
            self.lanes.append([(sum(u for u, _ in g), sum(c for _, c in g)) for g in groups])
        self.n_units = sum(units)

    def place(self, rank: int) -> int:
        """Code points before the unit of this rank, counted from 0; all for ``n_units``."""
        node = place = 0
        for lane in reversed(self.lanes):
            while node < len(lane) and lane[node][0] <= rank:
                rank -= lane[node][0]
                place += lane[node][1]
                node += 1
            node *= SPAN
        for _ in range(rank):
            place = _UNIT.match(self.text, place).end()
        return place


def fill_in_middle(
    documents: DataFrame,
    column: str = "sample",
    seed: int = 1,
    moved_percent: int = 90,
    suffix_first_percent: int = 20,
    marks: tuple[str, str, str] = MARKS,
) -> DataFrame:
    """Add to each document its fill-in-the-middle sample.

    ``documents`` needs ``doc_id`` and ``text``; all columns are returned, with ``column``
    added (a column of that name is replaced): a struct of ``n_units``, ``form``, the code
    points of prefix and middle, and the sample's ``text``. Forms are ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix, prefix, middle) and ``plain``, the text as it is, which has
    no prefix or middle. About ``moved_percent`` of the texts are cut, and of these
    ``suffix_first_percent`` become ``spm``.

    The choice follows from ``seed`` and ``doc_id`` alone, so reruns agree and rows that share an
    id are cut at the same ranks. A null id draws like an empty one. Null counts as an empty text.
    Empty texts, and texts that hold one of the ``marks``, stay plain.
    """
    out = documents.drop(column).withColumn(column, F.lit(None).cast(SAMPLE))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(column)
            for texts in text_slices(batch.column("text")):
                part = batch.slice(texts.first_row, len(texts))
                rows = [
                    _sample(text or "", _draws(seed, doc_id), moved_percent, suffix_first_percent, marks)
                    for doc_id, text in zip(
                        part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True
                    )
                ]
                yield part.set_column(at, part.schema.field(at), pa.array(rows, part.schema.field(at).type))

    return out.mapInArrow(add, out.schema)


def _draws(seed: int, doc_id: object) -> list[int]:
    """Four numbers below 2**32 that look random."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]


def _sample(
    text: str, draws: list[int], moved_percent: int, suffix_first_percent: int, marks: tuple[str, str, str]
) -> dict[str, object]:
    units = SkipList(text)
    if not text or draws[2] % 100 >= moved_percent or any(mark in text for mark in marks):
        return {"n_units": units.n_units, "form": "plain", "text": text}
    first, last = (units.place(rank) for rank in sorted(draw % (units.n_units + 1) for draw in draws[:2]))
    prefix, middle, suffix = marks[0] + text[:first], marks[2] + text[first:last], marks[1] + text[last:]
    suffix_first = draws[3] % 100 < suffix_first_percent
    return {
        "n_units": units.n_units,
        "form": "spm" if suffix_first else "psm",
        "prefix_chars": first,
        "middle_chars": last - first,
        "text": (suffix + prefix if suffix_first else prefix + suffix) + middle,
    }


def original_text(sample: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that a sample was made from, put together from its form and text."""
    pieces = F.split(sample["text"], "|".join(rf"\Q{mark}\E" for mark in marks), -1)
    return (
        F.when(sample["form"] == "psm", F.concat(F.get(pieces, 1), F.get(pieces, 3), F.get(pieces, 2)))
        .when(sample["form"] == "spm", F.concat(F.get(pieces, 2), F.get(pieces, 3), F.get(pieces, 1)))
        .otherwise(sample["text"])
    )


def report_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each text of ``documents`` was cut, and digests of the sample and of the text it gives back."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return fill_in_middle(documents).select(
        "doc_id",
        F.col("sample.n_units").alias("n"),
        F.col("sample.form").alias("form"),
        F.col("sample.prefix_chars").alias("prefix_chars"),
        F.col("sample.middle_chars").alias("middle_chars"),
        F.sha2("sample.text", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("sample")), 256).alias("restored_sha256"),
    )
