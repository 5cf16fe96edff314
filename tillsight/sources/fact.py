"""The fact table of purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.schema import FACT_COLUMNS, FACT_SCHEMA


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read a fact table stored as Parquet at ``path`` with the fixed columns.

    Only the 13 fact columns are selected, so Catalyst prunes whatever a query
    does not use and pushes filters into the scan.
    """
    return conform(spark.read.parquet(path))


def conform(df: DataFrame) -> DataFrame:
    """Select the 13 fact columns in order, cast to the fixed types."""
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields]
    )


def fact_path(data_dir: str, table: str = "pos_transactions") -> str:
    """Path of a table stored as ``<table>.parquet`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


__all__ = ["read_fact", "conform", "fact_path", "FACT_COLUMNS"]
