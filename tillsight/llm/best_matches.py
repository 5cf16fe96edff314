"""Exact best matches of vectors by inner product, found by selection instead of sorting.

Every query is scored against every vector. Histograms over all scores of a query show in
which range its k-th best score lies, and finer histograms of that range narrow it down to
one value. A last pass takes what scores better, and of the ties those with the smallest
ids. Components are turned into integers first, so scores are exact on any machine.

Queries are taken in blocks of bounded size, each of which goes to all tasks; the vectors
stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.session import checkpoint_root, unique_suffix

#: Queries that are searched together.
BLOCK_QUERIES = 4096
#: A histogram has two to this power bins.
BIN_BITS = 9
#: Scores that a task computes at once.
BLOCK_SCORES = 1 << 20
#: Integer components are at most this factor times a vector's own.
SCALE = 256
#: Scores further from 0 than this count as this.
MOST = 1 << 60
_ANY, _OWN = np.iinfo(np.int64).max, -1

MATCHES = "query_id long, rank int, vec_id long, score long"


@dataclass
class Block:
    """Some queries, and what is known of each one's k-th best score.

    Scores are counted down from ``top``, which none exceeds: ``place`` is the leading part
    of the k-th best one's distance from there, and ``needed`` how many of the k have it.
    """

    ids: np.ndarray
    vectors: np.ndarray
    top: int
    place: np.ndarray
    needed: np.ndarray

    def distances(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Some vectors' ids, and how far below ``top`` each query's score with them lies."""
        step = max(1, BLOCK_SCORES // len(self.ids))
        for batch in batches:
            ids, vectors = _integer_vectors(batch, self.vectors.shape[1])
            for k in range(0, len(ids), step):
                below = self.top - _scores(self.vectors, vectors[k : k + step], self.top)
                own = np.flatnonzero(np.isin(ids[k : k + step], self.ids))
                below[:, own] = np.where(self.ids[:, None] == ids[k : k + step][own], _OWN, below[:, own])
                yield ids[k : k + step], below


def _integer_vectors(batch: pa.RecordBatch, width: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Ids and integer components of the vectors that are finite, in ``width`` columns if given."""
    lists = batch.column("embedding")
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = np.bincount(row, ~np.isfinite(values), len(sizes)) == 0
    out = np.zeros((len(sizes), width or max(sizes, default=0)))
    here = column < out.shape[1]
    out[row[here], column[here]] = np.floor(values[here] * SCALE)
    return batch.column("vec_id").to_numpy(zero_copy_only=False)[whole], out[whole]


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors**2).sum(axis=1))


def _scores(queries: np.ndarray, vectors: np.ndarray, top: int) -> np.ndarray:
    """Inner products as exact integers. Floating-point sums are exact while they are small."""
    kind = np.float32 if top < 1 << 24 else np.float64
    out = queries.astype(kind) @ vectors.astype(kind).T
    if top < 1 << 52:
        return out.astype(np.int64)
    out = np.clip(out, -MOST, MOST).astype(np.int64)
    long_queries, long_vectors = _lengths(queries) >= 1 << 26, _lengths(vectors) >= 1 << 26
    out[long_queries] = _large_scores(queries[long_queries], vectors)
    out[:, long_vectors] = _large_scores(queries, vectors[long_vectors])
    return out


def _large_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    whole = np.frompyfunc(int, 1, 1)
    if not queries.size or not vectors.size:
        return np.zeros((len(queries), len(vectors)), np.int64)
    return np.clip(whole(queries) @ whole(vectors).T, -MOST, MOST).astype(np.int64)


def best_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest scores for each query, out of all ``vectors``.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. A score is the
    inner product of the vectors' components, each turned into the integer part of
    ``SCALE`` times its value; beyond ``MOST`` it stays there. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``;
    equal scores go to the smaller id. A query with fewer than ``k`` vectors to choose from
    gets them all.

    Rows without an id or a vector, and vectors with null or non-finite components, take no
    part. A query never matches rows of its own id. Queries that repeat another one, id and
    vector alike, are answered once; other repeated rows count one by one. Where vectors
    differ in length, missing components count as 0.
    """
    spark = vectors.sparkSession
    folder = f"{checkpoint_root(spark)}/best-matches-{unique_suffix()}"
    vectors, queries = (
        t.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").dropna() for t in (vectors, queries)
    )
    queries = queries.distinct().checkpoint()
    blocks = -(-queries.count() // BLOCK_QUERIES)
    longest = _longest(vectors) if blocks else 0
    for number in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks)) == number)
        block = _block(rows.toArrow(), longest, k)
        if len(block.ids):
            _search(vectors, block, k).write.parquet(f"{folder}/block={number}")
    found = spark.createDataFrame([], MATCHES)
    if blocks and _exists(spark, folder):
        found = spark.read.schema(MATCHES).parquet(folder)
    return found.select("query_id", "rank", "vec_id", "score")


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def _longest(vectors: DataFrame) -> float:
    """Euclidean length of the longest vector."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = _lengths(_integer_vectors(batch)[1])
            yield pa.RecordBatch.from_arrays([pa.array([lengths.max(initial=0)], pa.float64())], ["length"])

    return vectors.mapInArrow(measure, "length double").agg(F.max("length")).first()[0] or 0


def _block(queries: pa.Table, longest: float, k: int) -> Block:
    batch = queries.combine_chunks().to_batches()
    ids, vectors = _integer_vectors(batch[0]) if batch else (np.zeros(0, np.int64), np.zeros((0, 0)))
    top = min(int(_lengths(vectors).max(initial=0) * longest * (1 + 1e-9)) + 1, MOST)
    return Block(ids, vectors, top, np.zeros(len(ids), np.int64), np.full(len(ids), k))


def _search(vectors: DataFrame, block: Block, k: int) -> DataFrame:
    """Locate each query's k-th best score, then take the vectors that reach it."""
    rounds = -(-(2 * block.top).bit_length() // BIN_BITS)
    for shift in range((rounds - 1) * BIN_BITS, -1, -BIN_BITS):
        found = _with_block(vectors, block, _histograms(shift), "query int, bin int, n long, needed long")
        bins = found.groupBy("query", "bin").agg(F.sum("n").alias("n"), F.max("needed").alias("needed"))
        better = Window.partitionBy("query").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
        bins = bins.withColumn("better", F.coalesce(F.sum("n").over(better), F.lit(0)))
        reached = bins.where("better < needed and needed <= better + n").select("query", "bin", "better").toArrow()
        query, bin_, better_ = (c.to_numpy() for c in reached.columns)
        place, needed = np.full(len(block.ids), _ANY), np.zeros(len(block.ids), np.int64)
        place[query] = (block.place[query] << BIN_BITS) + bin_
        needed[query] = block.needed[query] - better_
        block = Block(block.ids, block.vectors, block.top, place, needed)
    found = _with_block(vectors, block, _within_reach(k), "query int, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


Task = Callable[[Block, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _with_block(vectors: DataFrame, block: Block, task: Task, schema: str) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast(block)
    return vectors.mapInArrow(lambda batches: task(shared.value, batches), schema)


def _histograms(shift: int) -> Task:
    """Count each query's scores by the next part of their distance from the top.

    Only scores whose distance begins like that of the k-th best one are counted. A task
    leaves out the bins behind its own k-th best: the best k of all can't reach there.
    """

    def count(block: Block, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(block.ids) << BIN_BITS, np.int64)
        for _ids, below in block.distances(batches):
            below >>= shift
            query, column = np.nonzero(below >> BIN_BITS == block.place[:, None])
            bins = (query << BIN_BITS) + (below[query, column] & ((1 << BIN_BITS) - 1))
            counts += np.bincount(bins, minlength=len(counts))
        counts = counts.reshape(len(block.ids), -1)
        better = np.cumsum(counts, axis=1) - counts
        query, bin_ = np.nonzero((counts > 0) & (better < block.needed[:, None]))
        columns = [query.astype(np.int32), bin_.astype(np.int32), counts[query, bin_], block.needed[query]]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query", "bin", "n", "needed"])

    return count


def _within_reach(k: int) -> Task:
    """Each query's best ``k`` of a task's vectors among those that reach its k-th best score."""

    def take(block: Block, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((3, 0), np.int64)
        for ids, below in block.distances(batches):
            query, column = np.nonzero((below <= block.place[:, None]) & (below != _OWN))
            best = np.concatenate([best, [query, below[query, column], ids[column]]], axis=1)
            best = best[:, np.lexsort(best[::-1])]
            best = best[:, np.arange(best.shape[1]) - np.searchsorted(best[0], best[0]) < k]
        query, below, vec_id = best
        columns = [query.astype(np.int32), block.ids[query], vec_id, block.top - below]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query", "query_id", "vec_id", "score"])

    return take


def match_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches in ``embeddings`` for every fiftieth vector by id."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return best_matches(vectors, vectors.where("vec_id % 50 = 0"))
