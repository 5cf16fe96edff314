"""Global order of rows without sorting them in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.session import checkpoint_root


def numbered(rows: DataFrame, column: str, descending: bool = False, name: str = "number") -> DataFrame:
    """Number rows from 0 by a column, nulls last: adds ``name``, a long.

    Rows are dealt out by ranges of the column and numbered within each range; the
    sizes of the earlier ranges, one row for each partition, are then added. Equal
    values get different numbers in no given order. Pass narrow rows: they are
    checkpointed, so that the ranges stay as they are when a task runs again.
    """
    checkpoint_root(rows.sparkSession)
    order = F.col(column).desc_nulls_last() if descending else F.col(column).asc_nulls_last()
    ranged = rows.repartitionByRange(order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("_range").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(order))
    return (
        ranged.withColumn("_within", within)
        .join(F.broadcast(starts), "_range")
        .withColumn(name, F.col("_start") + F.col("_within") - 1)
        .drop("_range", "_start", "_within")
    )
