"""Nightly job: load what the tills delivered, renew the summaries, report what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.measures import is_promoted, n
from tillsight.operators.summaries import SUMMARIES
from tillsight.plans.catalog import attach_loads, committed_loads, ensure_database, table_create
from tillsight.plans.load import load_transactions
from tillsight.plans.refresh import refresh_summaries
from tillsight.schema import FACT_TABLE, SUMMARY_DATABASE
from tillsight.session import database_location


def load_and_refresh(files: DataFrame, fact_table: str = FACT_TABLE, database: str = SUMMARY_DATABASE) -> DataFrame:
    """Load landing ``files`` into ``fact_table`` and rebuild the four daily summaries over it.

    Returns one row per summary: ``table_name``, ``rows_before`` and ``rows_after`` (its size without
    and with the new rows), ``transactions_added`` and ``revenue_added`` (the new rows it covers).
    New is what was loaded since the last night that finished: a night that stops after its load
    reports the same when it runs again, and loads no file twice. Rejected files are listed in
    the load ledger with their reasons. A summary whose rebuild fails keeps its old rows.
    """
    spark = files.sparkSession
    table_create(spark, fact_table)
    attach_loads(spark, fact_table)
    covered = f"{database}.covered_loads"
    ensure_database(spark, database)
    if not spark.catalog.tableExists(covered):
        location = f"{database_location(spark, database)}/covered_loads"
        spark.sql(f"CREATE TABLE {covered} (load_id string) USING parquet LOCATION '{location}'")
        if spark.table(covered).isEmpty():  # the first night starts from what is there
            committed_loads(spark, fact_table).write.mode("append").insertInto(covered)
    load_transactions(files, fact_table)
    known = {r.load_id for r in spark.table(covered).collect()}
    new = sorted({r.load_id for r in committed_loads(spark, fact_table).collect()} - known)

    fact = spark.table(fact_table)
    refresh_summaries(fact, database)
    changes = _changes(fact.withColumn("is_new", F.col("load_id").isin(new))).checkpoint()
    if new:
        spark.createDataFrame([(load_id,) for load_id in new], "load_id string").write.insertInto(covered)
    return changes


def _changes(fact: DataFrame) -> DataFrame:
    """What the rows marked ``is_new`` changed in each summary."""
    reports = []
    for name, (_build, (_day, label)) in SUMMARIES.items():
        rows = fact.where(is_promoted()) if name == "promo_effectiveness" else fact
        groups = rows.groupBy(F.to_date("transaction_ts"), label).agg(
            F.count_if("is_new").alias("added"),
            F.sum(F.when(F.col("is_new"), F.col("total_cost"))).alias("revenue"),
            F.bool_and("is_new").alias("all_new"),
        )
        reports.append(
            groups.agg(
                F.lit(name).alias("table_name"),
                F.count_if(~F.col("all_new")).alias("rows_before"),
                n().alias("rows_after"),
                F.coalesce(F.sum("added"), F.lit(0)).alias("transactions_added"),
                F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue_added"),
            )
        )
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out
