"""Remove passages of three or more lines that occurred before.

Every three consecutive lines of a document form a window, and windows overlap. The
first occurrence of a window stays; the lines of every later one go. A line stands
where none of its windows has occurred before, so a single common line is left alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.words import byte_set, find_words, shingles, text_slices, without_spans

WINDOW_LINES = 3
#: A line is what stands between line breaks, if it is not empty.
IN_LINE = ~byte_set((0x0A, 0x0A), (0x0D, 0x0D))


def without_repeated_lines(documents: DataFrame, removed: str = "removed_lines") -> DataFrame:
    """Documents without the line windows that an earlier one has.

    Takes ``doc_id`` and ``text`` among any other columns and returns them all, with
    the text cut and the number of lines cut in ``removed`` (a column of that name is
    replaced). Earlier means a smaller id, or the same document and further up. All
    windows are judged on the input, not on what is left.

    Lines are compared without regard to the case of A-Z; empty lines do not count. A
    document of fewer than three lines has no window and stays as it is, and so do null
    and empty texts and rows without an id. Rows that repeat both id and text count as
    one and are cut alike. A document may end up empty.
    """
    keyed = documents.drop(removed).withColumn("_digest", F.xxhash64("text"))
    windows = keyed.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "_digest", "text")
    windows = windows.mapInArrow(_windows, "id long, digest long, line int, window long, again boolean")
    firsts = windows.groupBy("window").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    repeats = windows.join(firsts, "window").where("again or id > first_id")
    lines = repeats.groupBy(F.col("id").alias("_of_id"), F.col("digest").alias("_of_digest")).agg(
        F.collect_set("line").alias("_lines")
    )
    marked = keyed.join(
        lines, (F.col("doc_id") == F.col("_of_id")) & (F.col("_digest") == F.col("_of_digest")), "left"
    ).drop("_of_id", "_of_digest", "_digest")
    schema = T.StructType([f for f in marked.schema if f.name != "_lines"]).add(removed, "long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _cut(batch, removed)

    return marked.mapInArrow(cut, schema)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per window: its first line's number, its hash, whether the text had it above."""
    for batch in batches:
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        digests = batch.column("_digest").to_numpy(zero_copy_only=False)
        for texts in text_slices(batch.column("text")):
            hashes, first = shingles(lines := find_words(texts, IN_LINE), WINDOW_LINES)
            text = np.repeat(np.arange(len(texts)), np.diff(first))
            line = np.arange(len(hashes)) - first[text]
            full = lines.counts[text] >= WINDOW_LINES
            order = np.lexsort([line, hashes, text])
            again = np.zeros(len(hashes), bool)
            again[order[1:]] = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
            row = texts.first_row + text[full]
            columns = [ids[row], digests[row], line[full].astype(np.int32), hashes[full].view(np.int64), again[full]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in columns], ["id", "digest", "line", "window", "again"]
            )


def _cut(batch: pa.RecordBatch, removed: str) -> Iterator[pa.RecordBatch]:
    at = batch.schema.get_field_index("text")
    marks = batch.column("_lines")
    for texts in text_slices(batch.column("text")):
        lines = find_words(texts, IN_LINE)
        marked = marks.slice(texts.first_row, len(texts))
        counts = marked.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        window = marked.flatten().to_numpy(zero_copy_only=False) + np.repeat(lines.first[:-1], counts)
        gone = np.unique(window[:, None] + np.arange(WINDOW_LINES))
        ends = np.append(lines.starts[1:], len(texts.data))  # with the line breaks behind
        last = lines.first[1:][lines.counts > 0] - 1
        ends[last] = texts.offsets[1:][lines.counts > 0]
        data, offsets = without_spans(texts, lines.starts[gone], ends[gone])
        text = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data))
        part = batch.slice(texts.first_row, len(texts))
        text = pa.compute.if_else(part.column(at).is_null(), None, text).cast(part.column(at).type)
        cut = np.diff(np.searchsorted(gone, lines.first))
        part = part.set_column(at, part.schema.field(at), text)
        yield part.drop_columns(["_lines"]).append_column(removed, pa.array(cut))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` without passages of three or more lines seen before."""
    return without_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
