"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import checkpoint_root

#: Edges that a task works on at least, where there are more tasks than cores.
TASK_EDGES = 200_000


def components(edges: DataFrame) -> DataFrame:
    """Label every node of an edge list with the least node it can reach.

    ``edges`` has columns ``a`` and ``b``; direction, loops, repeats and nulls do
    not matter. Returns one row per node: ``node``, ``component``.

    Each pass hangs every node's larger neighbours, then its smaller ones, on the
    least neighbour known, until nothing moves. That takes a logarithmic number of
    passes, keeps at most one row per edge, and never gathers a node's neighbours:
    only their minimum is aggregated, so a node with millions of links is no
    burden. Every pass is checkpointed, so lost executors cost one pass. A pass has as
    many tasks as its edges need: each task leaves files for every shuffle.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    known = (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _content(known)) != before:
        before = now
        tasks = max(spark.sparkContext.defaultParallelism, now[0] // TASK_EDGES)
        known = known.coalesce(tasks)
        both = known.unionByName(known.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        hung = hung.coalesce(tasks).distinct().coalesce(tasks)
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        known = (
            hung.join(least, "a")
            .where("b <> m")
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b")))
            .coalesce(tasks)
            .distinct()
            .coalesce(tasks)
            .checkpoint()
        )
    return known.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        known.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _content(edges: DataFrame) -> tuple:
    """Number and order-free digest of the edges: equal for equal edge sets."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), digest).first())
