"""Session helpers: shared folders for checkpoints, stream state and tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the cluster names it.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Where neither is set, a ``_checkpoints`` folder under the warehouse is
    used, which on a cluster is shared storage too, and registered as the
    context's checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable, shared directory."""
    return checkpoint_root(spark)


def unique_suffix() -> str:
    """A short unique token for staging names created by one run."""
    return uuid.uuid4().hex[:12]


def database_location(spark: SparkSession, database: str) -> str:
    """Storage location of a catalog database."""
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)
