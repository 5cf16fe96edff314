"""Remove every passage of 100 bytes or more that occurred before, wherever it starts.

Sorting all suffixes of a corpus would move a hundred times its size. Two steps leave
only a small part to be sorted:

1. Every 100-byte window of a text is filed under its anchor, the 24 bytes in it with the
   least hash. Equal windows have equal anchors. Neighbouring windows mostly share theirs,
   so a text falls into runs of windows, about one for each 40 bytes. A run whose whole
   string occurred before is removed without a closer look, and one whose anchor occurs
   in no other string is new.
2. The runs left are those at the edges of repeated passages. Their suffixes are sorted,
   anchor by anchor, which shows every window that an earlier run also has.

A passage that very many texts share gives its anchors as many distinct strings, too many
to sort in one task. The windows of such a crowded anchor are filed one by one instead,
each under the hash of its own bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.suffix_sort import equal_prefixes
from tillsight.llm.words import Texts, byte_hashes, mix, text_slices, without_spans
from tillsight.session import checkpoint_root

PASSAGE_BYTES = 100
ANCHOR_BYTES = 24
#: Bytes of run strings that a task sorts together. An anchor that has more is crowded.
SORT_BYTES = 1 << 20
#: Bytes of text that are worked on together. Each takes over a hundred bytes of memory.
SLICE_BYTES = 1 << 20

_RUN = "anchor long, run long, id long, start long, size long, turns boolean, gone boolean"
_SETTLED = "anchor long, id long, start long, size long, gone boolean, crowded boolean"
_POSITION = np.uint64(0xFFFFFFFF)


def _anchors(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, Callable]:
    """Position, anchor place and anchor hash of every full window of the texts."""
    hash_of = byte_hashes(texts.data)
    places = np.arange(max(len(texts.data) - ANCHOR_BYTES + 1, 0))
    grams = hash_of(places, places + ANCHOR_BYTES)
    least = (grams & ~_POSITION) | places.astype(np.uint64)  # the leftmost of equal hashes
    width, wanted = 1, PASSAGE_BYTES - ANCHOR_BYTES + 1
    while width < wanted and len(least):
        step = min(width, wanted - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    sizes = np.maximum(np.diff(texts.offsets) - PASSAGE_BYTES + 1, 0)
    skipped = texts.offsets[:-1] - (np.cumsum(sizes) - sizes)
    window = np.arange(sizes.sum()) + np.repeat(skipped, sizes)
    place = (least[window] & _POSITION).astype(np.int64)
    return window, place, grams[place], hash_of


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one anchor; repeats within some texts are settled at once."""
    for batch in batches:
        ids = batch.column("id").to_numpy().astype(np.int64)
        for texts in text_slices(batch.column("text"), SLICE_BYTES):
            window, place, anchor, hash_of = _anchors(texts)
            if not len(window):
                continue
            new = np.ones(len(window), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (window[1:] != window[:-1] + 1)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(window)) - 1
            start, end = window[first], window[last] + PASSAGE_BYTES
            text = np.searchsorted(texts.offsets, start, "right") - 1
            run = mix(hash_of(start, end) + (end - start).astype(np.uint64))
            rows = {
                "anchor": anchor[first].view(np.int64),
                "run": run.view(np.int64),
                "id": ids[texts.first_row + text],
                "start": start - texts.offsets[text],
                "size": end - start,
                "turns": place[first] != place[last],
                "gone": np.zeros(len(first), bool),
            }
            order = np.lexsort([rows["start"], rows["id"], rows["run"]])
            rows = {name: values[order] for name, values in rows.items()}
            rows["gone"] = _later(rows)
            rows["anchor"] = np.where(rows["gone"], _scattered(rows["id"], rows["start"]), rows["anchor"])
            yield pa.RecordBatch.from_pydict(rows)


def _scattered(ids: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Anchors for rows that are settled, so that copies of one passage go to many tasks."""
    return mix(mix(ids.view(np.uint64)) + start.astype(np.uint64)).view(np.int64)


def _later(rows: dict[str, np.ndarray]) -> np.ndarray:
    """Which rows repeat the run of an earlier one; rows are in order of run, id, start."""
    new = np.ones(len(rows["run"]), bool)
    new[1:] = rows["run"][1:] != rows["run"][:-1]
    owner = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return (rows["id"] != rows["id"][owner]) | (rows["start"] != rows["start"][owner])


def _by_anchor(
    batches: Iterator[pa.RecordBatch], settle: Callable[[pa.Table], pa.RecordBatch], enough: Callable[[pa.Table], bool]
) -> Iterator[pa.RecordBatch]:
    """Hand over rows sorted by anchor in portions that never split an anchor."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if not enough(table := pa.Table.from_batches(held)):
            continue
        anchors = table.column("anchor").to_numpy()
        whole = int(np.searchsorted(anchors, anchors[-1]))
        if whole:
            yield settle(table[:whole])
        held = table[whole:].combine_chunks().to_batches()
    if held:
        yield settle(pa.Table.from_batches(held))


def _settle_runs(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Mark repeated runs as gone and keep those that need a closer look.

    Rows come in order of anchor, run, id and start. An anchor is ``crowded`` if its
    distinct strings have more than ``most`` bytes; no more than that is held of it.
    """
    held: dict[str, np.ndarray] = {}
    owner: dict[str, np.ndarray] = {}
    crowd = None
    for batch in batches:
        rows = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
        yield _settled(_take(rows, rows["gone"]), True, False)
        rows = _take(rows, ~rows["gone"])
        if not len(rows["run"]):
            continue
        known = len(owner.get("run", ()))  # the first row of the run that the last batch ended in
        rows = _join(owner, rows)
        later, new = _later(rows), np.ones(len(rows["run"]), bool)
        new[1:] = rows["run"][1:] != rows["run"][:-1]
        owner = _take(rows, np.flatnonzero(new)[-1:])
        yield _settled(_take(rows, later), True, False)
        new[:known] = False
        held = _join(held, _take(rows, new))
        anchors = held["anchor"]
        if not len(anchors):
            continue
        whole = int(np.searchsorted(anchors, anchors[-1]))
        if anchors[-1] == crowd or held["size"][whole:].sum() > most:
            yield _close(held, most, crowd, anchors[-1])
            crowd, held = anchors[-1], _take(held, slice(0, 0))
        elif whole:
            yield _close(_take(held, slice(0, whole)), most, crowd)
            held = _take(held, slice(whole, None))
    if held:
        yield _close(held, most, crowd)


def _close(rows: dict[str, np.ndarray], most: int, *crowds: int | None) -> pa.RecordBatch:
    """Of distinct runs, those whose anchor has several, or one that may repeat within itself."""
    anchor = rows["anchor"]
    new = np.ones(len(anchor), bool)
    new[1:] = anchor[1:] != anchor[:-1]
    group = np.cumsum(new) - 1
    crowded = np.bincount(group, rows["size"])[group] > most
    for crowd in crowds:
        if crowd is not None:
            crowded |= anchor == crowd
    several = np.bincount(group)[group] > 1
    kept = several | rows["turns"] | crowded
    return _settled(_take(rows, kept), False, crowded[kept])


def _take(rows: dict[str, np.ndarray], which: np.ndarray | slice) -> dict[str, np.ndarray]:
    return {name: values[which] for name, values in rows.items()}


def _join(left: dict[str, np.ndarray], right: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {name: np.concatenate([left[name], right[name]]) for name in right} if left else right


def _settled(rows: dict[str, np.ndarray], gone: bool, crowded: np.ndarray | bool) -> pa.RecordBatch:
    marks = {"gone": np.full(len(rows["id"]), gone), "crowded": np.full(len(rows["id"]), crowded)}
    return pa.RecordBatch.from_pydict({name: rows[name] for name in ("anchor", "id", "start", "size")} | marks)


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each run that is looked at closely."""
    for batch in batches:
        texts, runs = batch.column("text"), batch.column("runs")
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :].astype(np.int64)
        rows = runs.flatten()
        anchor, start, size = (rows.field(k).to_numpy() for k in range(3))
        text = np.repeat(np.arange(len(texts)), runs.value_lengths().to_numpy())
        for a in range(0, len(anchor), 50_000):
            part = slice(a, a + 50_000)
            begin, ends = offsets[text[part]] + start[part], np.cumsum(size[part])
            at = np.repeat(begin - ends + size[part], size[part]) + np.arange(ends[-1])
            string = pa.Array.from_buffers(
                pa.binary(),
                len(begin),
                [None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32)), pa.py_buffer(data[at])],
            )
            ids = batch.column("doc_id").take(pa.array(text[part])).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[part]), ids, pa.array(start[part]), string], ["anchor", "id", "start", "string"]
            )


def _settle_strings(table: pa.Table) -> pa.RecordBatch:
    """Sort the suffixes of some runs and return the spans that earlier ones have."""
    table = table.combine_chunks()
    ids, begin = table.column("id").to_numpy(), table.column("start").to_numpy()
    (texts,) = text_slices(table.column("string").chunk(0), 1 << 62)
    window, place, anchor, _ = _anchors(texts)
    string = np.searchsorted(texts.offsets, window, "right") - 1
    start = begin[string] + window - texts.offsets[string]
    # Equal windows have their anchor at the same distance.
    group = equal_prefixes(texts.data, window, mix(anchor + (place - window).astype(np.uint64)), PASSAGE_BYTES)
    order = np.lexsort([start, ids[string], group])
    later = np.zeros(len(window), bool)
    later[order] = _later({"run": group[order], "id": ids[string][order], "start": start[order]})
    first, size = _spans(later, string, start)
    return pa.RecordBatch.from_pydict({"id": ids[string[first]], "start": start[first], "size": size})


def _spans(later: np.ndarray, string: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join neighbouring marked windows of a string: the first of each span, and its bytes."""
    marked = np.flatnonzero(later)
    new = np.ones(len(marked), bool)
    new[1:] = (marked[1:] != marked[:-1] + 1) | (string[marked[1:]] != string[marked[:-1]])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(marked))[: len(first)] - 1
    return marked[first], start[marked[last]] - start[marked[first]] + PASSAGE_BYTES


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of some strings as a run of its own, under the hash of its bytes."""
    for batch in batches:
        ids, begin = batch.column("id").to_numpy(), batch.column("start").to_numpy()
        for texts in text_slices(batch.column("string"), SLICE_BYTES):
            window, _, anchor, hash_of = _anchors(texts)
            string = np.searchsorted(texts.offsets, window, "right") - 1
            start = begin[texts.first_row + string] + window - texts.offsets[string]
            owner = ids[texts.first_row + string]
            whole = hash_of(window, window + PASSAGE_BYTES)
            run = mix(whole + anchor)
            order = np.lexsort([start, owner, run])
            later = np.zeros(len(window), bool)
            later[order] = _later({"run": run[order], "id": owner[order], "start": start[order]})
            first, size = _spans(later, string, start)
            own = np.flatnonzero(~later)
            row = np.concatenate([first, own])
            gone = np.arange(len(row)) < len(first)
            yield pa.RecordBatch.from_pydict(
                {
                    "anchor": np.where(gone, _scattered(owner[row], start[row]), whole[row].view(np.int64)),
                    "run": run[row].view(np.int64),
                    "id": owner[row],
                    "start": start[row],
                    "size": np.concatenate([size, np.full(len(own), PASSAGE_BYTES)]),
                    "turns": np.zeros(len(row), bool),
                    "gone": gone,
                }
            )


def _with_text(documents: DataFrame) -> DataFrame:
    """The rows that can repeat one another, in one form, so that Spark shuffles them once."""
    return documents.where("doc_id is not null and text is not null").select("doc_id", "text")


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Byte ranges that are covered by a passage which also starts earlier.

    Takes ``doc_id`` (integer) and ``text``. Earlier means in a document of a smaller
    id, or further up in the same one. Returns one row for each document with any:
    ``id`` and ``spans``, an array of ``start`` and ``size`` in bytes; spans may overlap.

    Null and short texts have no passage. Rows without an id are passed over. Rows that
    repeat both id and text count as one document; rows that repeat an id with another
    text share their spans, so ids should be unique.
    """
    checkpoint_root(documents.sparkSession)
    texts = _with_text(documents)
    most = SORT_BYTES

    def settle_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _by_anchor(batches, _settle_strings, lambda table: table.nbytes >= most)

    def settled(runs: DataFrame) -> DataFrame:
        runs = runs.repartition("anchor").sortWithinPartitions("anchor", "run", "id", "start")
        return runs.mapInArrow(lambda batches: _settle_runs(batches, most), _SETTLED)

    def strings(wanted: str) -> DataFrame:
        close = runs.where(wanted).groupBy("id").agg(F.collect_list(F.struct("anchor", "start", "size")).alias("runs"))
        found = texts.join(close, F.col("doc_id") == F.col("id")).select("doc_id", "text", "runs")
        return found.mapInArrow(_strings, "anchor long, id long, start long, string binary")

    runs = settled(texts.withColumnRenamed("doc_id", "id").mapInArrow(_runs, _RUN)).checkpoint()
    sorted_strings = strings("not gone and not crowded").repartition("anchor").sortWithinPartitions("anchor")
    found = sorted_strings.mapInArrow(settle_strings, "id long, start long, size long")
    spans = runs.where("gone").select("id", "start", "size").unionByName(found)
    if not runs.where("crowded").isEmpty():
        windows = settled(strings("crowded").mapInArrow(_windows, _RUN))
        spans = spans.unionByName(windows.where("gone").select("id", "start", "size"))
    return spans.groupBy("id").agg(F.collect_list(F.struct("start", "size")).alias("spans"))


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = batch.column("spans")
        for texts in text_slices(batch.column("text"), SLICE_BYTES):
            marked = marks.slice(texts.first_row, len(texts))
            counts = marked.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            rows = marked.flatten()
            limit = np.repeat(texts.offsets[1:], counts)
            start = np.minimum(rows.field(0).to_numpy() + np.repeat(texts.offsets[:-1], counts), limit)
            end = np.minimum(start + rows.field(1).to_numpy(), limit)
            data, offsets = without_spans(texts, start, end)
            left = data.tobytes()
            order = np.lexsort([start, np.repeat(np.arange(len(texts)), counts)])
            text = np.repeat(np.arange(len(texts)), counts)[order]
            reach = np.maximum.accumulate(end[order]) if len(end) else end
            apart = np.ones(len(order), bool)
            apart[1:] = (start[order][1:] > reach[:-1]) | (text[1:] != text[:-1])
            sizes = np.diff(texts.offsets)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id").slice(texts.first_row, len(texts)).cast(pa.int64()),
                    "n_bytes": sizes,
                    "n_removed": sizes - np.diff(offsets),
                    "n_spans": np.bincount(text[apart], minlength=len(texts)),
                    "kept_sha256": [
                        hashlib.sha256(left[a:b]).hexdigest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)
                    ],
                }
            )


def report_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of ``documents``: its bytes, those removed, and a digest of the rest."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    spans = repeated_spans(documents)
    marked = _with_text(documents).join(spans, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "spans")
    others = documents.where("doc_id is null or text is null").select(
        "doc_id", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans")
    )
    return marked.unionByName(others).mapInArrow(
        _report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
