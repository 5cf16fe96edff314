"""Continuous load of landing files, with the same result as the batch load.

Arriving files are read as a stream of (file_name, received_at, csv_text) rows. Each
micro-batch is one load of the fact table, by the same code and ledger as the batch
load. A micro-batch replayed after a crash finds its files in the ledger and appends
nothing twice. A file name is loaded once; what comes later under it is rejected with that
reason. Lines load however late their sale date is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.plans.load import load_transactions
from tillsight.schema import FACT_TABLE
from tillsight.sources.landing import spread

LANDING_SCHEMA = "file_name string, received_at timestamp_ntz, csv_text string"


def read_landing_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Landing rows stored as Parquet files at ``source`` (folder or glob), as a stream."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_landing_stream(
    files: DataFrame, checkpoint: str, fact_table: str = FACT_TABLE, available_now: bool = True
):
    """Start the continuous load into ``fact_table``; returns the streaming query."""
    writer = files.writeStream.foreachBatch(
        lambda batch, _batch_id: load_transactions(spread(batch), fact_table, names_once=True)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
