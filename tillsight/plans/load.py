"""Load job: CSV files into the fact table, each file all or nothing.

A load checks every file's header and lines, records each file's verdict in the
ledger and appends the rows of the accepted files as one load of the fact table.
The ledger counts only for loads that the fact table lists, and the table lists a
load when all its rows are written. So a load interrupted at any point leaves no
rows behind, and the next one takes the same files again; files that a finished load
holds (same name and same content) are skipped.

Each line is parsed once: the checked lines are staged beside the cluster's
checkpoints, and both the verdicts and the rows come from there.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.operators.landing import fact_row, latest_versions
from tillsight.plans.catalog import (
    append_load,
    attach_loads,
    committed_loads,
    ensure_database,
    fact_rows,
    merge_load,
    table_create,
)
from tillsight.schema import FACT_COLUMNS, FACT_TABLE
from tillsight.session import checkpoint_root, database_location, unique_suffix
from tillsight.sources.landing import (
    checked_lines,
    file_checks,
    file_heads,
    list_csv_files,
    numbered_lines,
    read_csv_lines,
    show_hidden_files,
    true_names,
)

log = logging.getLogger(__name__)

LEDGER_COLUMNS = (
    "file_name string, digest string, received_at timestamp_ntz, loaded boolean, reason string, "
    "line_count bigint, load_id string, recorded_at timestamp"
)


# Columns of a checked line that the fact row is built from.
PARSED = [
    "parsed_transaction_id",
    "parsed_transaction_ts",
    "parsed_product",
    "parsed_total_items",
    "parsed_total_cost",
]
PASSED_THROUGH = [
    "Customer_Name",
    "Payment_Method",
    "City",
    "Store_Type",
    "Discount_Applied",
    "Customer_Category",
    "Season",
    "Promotion",
]


def ledger_table_for(fact_table: str) -> str:
    return f"{fact_table}_load_ledger"


def _ensure_ledger(spark: SparkSession, ledger: str) -> None:
    db, _, name = ledger.rpartition(".")
    ensure_database(spark, db)
    location = f"{database_location(spark, db)}/{name}"
    if not spark.catalog.tableExists(ledger):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{db}`.`{name}` ({LEDGER_COLUMNS}) USING parquet LOCATION '{location}'"
        )


def load_transactions(files: DataFrame, fact_table: str = FACT_TABLE, names_once: bool = False) -> DataFrame:
    """Load landing files (file_name, received_at, csv_text) into ``fact_table``.

    A name that comes again with another content is a new file, or with ``names_once`` is
    rejected.

    Returns the fact rows, with file_name, of every accepted file of ``files``:
    those appended now and those an earlier attempt appended. Rejected files are
    listed with the reason in the ledger table ``<fact_table>_load_ledger``.
    """
    return _load(files.withColumn("digest", F.sha2("csv_text", 256)), None, fact_table, names_once)


def merge_transactions(files: DataFrame, fact_table: str = FACT_TABLE) -> DataFrame:
    """Load landing files whose rows replace those that the fact table has under the same ids.

    Tills send a purchase again, under its transaction id, to correct it. Each id of the
    accepted files keeps only its latest version, as ``latest_versions`` chooses it; all other
    rows stay as they are, repeated ids included. Returns the rows of the fact table.

    Files are checked, recorded and loaded once as by ``load_transactions``, so merging the
    same files again changes nothing, and a merge that fails leaves the table as it was.
    """
    _load(files.withColumn("digest", F.sha2("csv_text", 256)), None, fact_table, replace=True)
    return fact_rows(files.sparkSession, fact_table)


def load_folder(spark: SparkSession, path: str, fact_table: str = FACT_TABLE) -> DataFrame:
    """Load a CSV file, or all files below a folder, as ``load_transactions`` does.

    Files may have any size: their lines are spread over tasks. ``file_name`` is the path
    below the folder. A missing path is an error and changes nothing; an empty folder
    loads nothing.
    """
    found = list_csv_files(spark, path)
    lines = read_csv_lines(spark, path)
    staged = f"{checkpoint_root(spark)}/csv-{unique_suffix()}"
    if show_hidden_files(spark, path, f"{staged}/shown"):
        found = found.unionByName(true_names(list_csv_files(spark, f"{staged}/shown"))).checkpoint()
        lines = lines.unionByName(true_names(read_csv_lines(spark, f"{staged}/shown")))
    lines.write.parquet(f"{staged}/lines")
    lines = numbered_lines(spark.read.parquet(f"{staged}/lines"))
    content = F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).cast("string")
    heads = lines.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 0, F.col("line"))).alias("csv_text"),
        F.concat_ws("/", F.count("*").cast("string"), content).alias("digest"),
    )
    files = found.join(heads, "file_name", "left").fillna("", ["csv_text", "digest"])
    rows = _load(files, lines.where("line_no > 0"), fact_table)
    _remove(spark, staged)
    return rows


def _load(
    files: DataFrame, lines: DataFrame | None, fact_table: str, names_once: bool = False, replace: bool = False
) -> DataFrame:
    """Load files with a ``digest``, whose data lines are in ``csv_text`` or in ``lines``.

    With ``names_once``, another content under a loaded file's name is rejected. With
    ``replace``, loaded rows replace those with the same transaction ids.
    """
    spark = files.sparkSession
    checkpoint_root(spark)
    table_create(spark, fact_table)
    attach_loads(spark, fact_table)
    ledger_name = ledger_table_for(fact_table)
    _ensure_ledger(spark, ledger_name)
    load_id = unique_suffix()
    # The texts are read twice: for what names a file and its columns, and for its lines.
    known = file_heads(files, "digest").checkpoint()
    heads = known.join(_loaded_files(spark, fact_table), ["file_name", "digest"], "left_anti")
    heads = heads.withColumn("name_taken", F.lit(False))
    if names_once:
        heads = _with_taken_names(heads, _loaded_files(spark, fact_table))
    wanted = heads.where("header_ok and not name_taken").select("file_name", "digest")
    pending = files.join(wanted, ["file_name", "digest"], "left_semi")

    staged = f"{checkpoint_root(spark)}/landing-{load_id}"
    checked = checked_lines(pending, lines).select("file_name", "line_no", "reason", *PARSED, *PASSED_THROUGH)
    checked.write.parquet(staged)
    checked = spark.read.parquet(staged)
    file_checks(heads, checked).select(
        "file_name",
        "digest",
        "received_at",
        (F.col("file_ok") & ~F.col("name_taken")).alias("loaded"),
        F.when(F.col("name_taken"), F.lit("name_already_loaded"))
        .when(~F.col("header_ok"), F.concat(F.lit("missing_column: "), F.array_join("missing", ", ")))
        .when(
            F.col("first_bad").isNotNull(),
            F.concat(F.col("first_bad.reason"), F.lit(" at line "), F.col("first_bad.line_no").cast("string")),
        )
        .alias("reason"),
        "line_count",
        F.lit(load_id).alias("load_id"),
        F.current_timestamp().alias("recorded_at"),
    ).write.mode("append").insertInto(ledger_name)
    spark.catalog.refreshTable(ledger_name)

    now = spark.table(ledger_name).where(F.col("load_id") == load_id)
    n_accepted, n_rejected = now.agg(F.count_if("loaded"), F.count_if(~F.col("loaded"))).first()
    if n_rejected:
        log.warning("%d landing files rejected; see %s", n_rejected, ledger_name)
    if n_accepted:
        accepted = checked.join(now.where("loaded").select("file_name"), "file_name", "left_semi")
        rows = fact_row(accepted)
        if replace:
            received = heads.select("file_name", "received_at")
            latest = latest_versions(rows.join(received, "file_name")).checkpoint()
            merge_load(latest, fact_table, load_id)
        else:
            append_load(rows.select(*FACT_COLUMNS, "file_name"), fact_table, load_id)
    _remove(spark, staged)
    return loaded_rows(known, fact_table)


def _with_taken_names(heads: DataFrame, loaded: DataFrame) -> DataFrame:
    """Mark files whose name a loaded file has, or one of ``heads`` received before."""
    earlier = F.row_number().over(Window.partitionBy("file_name").orderBy("received_at", "digest")) > 1
    names = loaded.select("file_name", F.lit(True).alias("_loaded")).distinct()
    marked = heads.withColumn("name_taken", earlier).join(names, "file_name", "left")
    return marked.withColumn("name_taken", F.col("name_taken") | F.col("_loaded").isNotNull()).drop("_loaded")


def _loaded_files(spark: SparkSession, fact_table: str) -> DataFrame:
    """Name, digest and load of every file that the fact table holds."""
    ledger = spark.table(ledger_table_for(fact_table)).where("loaded")
    return ledger.join(committed_loads(spark, fact_table), "load_id").select("file_name", "digest", "load_id")


def loaded_rows(files: DataFrame, fact_table: str = FACT_TABLE) -> DataFrame:
    """Rows of the fact table, with file_name, that came from ``files`` (file_name, digest)."""
    spark = files.sparkSession
    loads = files.select("file_name", "digest").join(_loaded_files(spark, fact_table), ["file_name", "digest"])
    loads = loads.select("file_name", "load_id").checkpoint()
    rows = spark.table(fact_table).join(loads, ["file_name", "load_id"], "left_semi")
    return rows.select(*FACT_COLUMNS, "file_name")


def _remove(spark: SparkSession, folder: str) -> None:
    """Delete a staging folder that this load wrote."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
