"""Streaming jobs: a stopped and resumed stream equals the batch result."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tests.compare import rows_equal
from tillsight.operators.landing import loadable_rows
from tillsight.operators.summaries import customer_segment_metrics, daily_city_metrics
from tillsight.session import unique_suffix
from tillsight.sources.fact import fact_path
from tillsight.sources.landing import read_landing_table
from tillsight.streaming import landing_stream as ls


def _split_by_id(df, parts):
    """Split rows into ``parts`` slices by transaction id order (load order)."""
    bounds = df.approxQuantile("transaction_id", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    out = []
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("transaction_id") > lo)
        if hi is not None:
            cond = cond & (F.col("transaction_id") <= hi)
        out.append(df.filter(cond))
    return out


def _agrees(got, want):
    got = got.select(*want.columns)
    assert rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None


def test_landing_stream_loads_each_file_once(spark, sf001):
    files = read_landing_table(spark, fact_path(sf001, "pos_landing_files"))
    work = tempfile.mkdtemp(prefix="landing-stream-")
    table = f"stream_{unique_suffix()}.pos_transactions"
    names = sorted(r.file_name for r in files.select("file_name").collect())
    half = names[: len(names) // 2]
    files.filter(F.col("file_name").isin(half)).write.parquet(f"{work}/in/part=0")
    for i in range(3):
        # The last run has lost its progress and gets every file again.
        stream = ls.read_landing_stream(spark, f"{work}/in/part=*")
        ls.run_landing_stream(stream, f"{work}/progress-{i // 2}", table).awaitTermination()
        if i == 0:
            files.filter(~F.col("file_name").isin(half)).write.parquet(f"{work}/in/part=1")
    spark.catalog.refreshTable(table)
    want = loadable_rows(files).drop("line_no")
    got = spark.table(table).select(*want.columns)
    assert rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None
