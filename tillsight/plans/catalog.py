"""Fact and summary tables in the Spark catalog.

Tables are Parquet data-source tables. A summary is replaced by writing the
new result to a fresh versioned folder first and only then pointing the table
at it, so a failed rebuild leaves the previous table readable.

The fact table is partitioned by load: each append writes a new
partition folder, and readers see it only once the table lists that partition.
So an append shows all of its rows or none, wherever it is interrupted. A merge writes
new versions of the loads that it changes, and counts once all of them are written.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.schema import FACT_COLUMNS, FACT_SCHEMA
from tillsight.session import database_location, unique_suffix
from tillsight.sources.fact import conform

log = logging.getLogger(__name__)


def _split(table: str) -> tuple[str, str]:
    db, _, name = table.rpartition(".")
    if not db:
        raise ValueError(f"table name must be qualified as database.table: {table}")
    return db, name


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def fact_table_ddl() -> str:
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in FACT_SCHEMA.fields)
    return f"{columns}, file_name string, load_id string"


def _location(spark: SparkSession, table: str) -> str:
    db, name = _split(table)
    return f"{database_location(spark, db)}/{name}"


def fact_rows(spark: SparkSession, table: str) -> DataFrame:
    """The fact columns of every row in ``table``, without where each row came from."""
    return spark.table(table).select(*FACT_COLUMNS)


def table_create(spark: SparkSession, table: str) -> DataFrame:
    """Create the empty fact table if absent and return its rows.

    The namespace is created if needed. An existing table keeps its rows and
    columns: nothing is dropped, altered or rewritten, and running twice
    changes nothing. The table lives in a fixed folder under its database, so
    a table whose files outlive the catalog entry is picked up again as is.
    Beside the fact columns it holds each row's ``file_name`` and ``load_id``.
    """
    db, name = _split(table)
    ensure_database(spark, db)
    if not spark.catalog.tableExists(table):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{db}`.`{name}` ({fact_table_ddl()}) "
            f"USING parquet PARTITIONED BY (load_id) LOCATION '{_location(spark, table)}'"
        )
        attach_loads(spark, table)
    return fact_rows(spark, table)


def attach_loads(spark: SparkSession, table: str) -> None:
    """Let ``table`` show every load and merge that is completely written.

    Spark marks a folder as complete after its last file; folders of interrupted
    loads lack the mark and stay invisible. A merge has new versions of the loads that it
    changes in one folder, so its mark stands for all of them.
    """
    root = _location(spark, table)
    written = [folder.rsplit("=", 1)[1] for folder in _complete_folders(spark, f"{root}/load_id=*")]
    known = {r.load_id for r in committed_loads(spark, table).collect()}
    versions = {load_id: root for load_id in written if load_id not in known}
    merged = _property(spark, table, "merged_up_to") or ""
    merges = [folder for folder in _complete_folders(spark, f"{root}/v_*") if folder.rsplit("/", 1)[1] > merged]
    for folder in merges:
        versions |= dict.fromkeys(_written_partitions(spark, folder, "load_id"), folder)
    _point_partitions(spark, table, "load_id", versions)
    if merges:
        _set_property(spark, table, "merged_up_to", merges[-1].rsplit("/", 1)[1])


def _complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that Spark has finished writing, in order of their names."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []
    return sorted(str(mark.getPath().getParent()) for mark in found)


def _written_partitions(spark: SparkSession, version: str, partition_by: str) -> list[str]:
    """Values of ``partition_by`` that have a folder in ``version``."""
    parts = spark._jvm.org.apache.hadoop.fs.Path(f"{version}/{partition_by}=*")
    found = parts.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(parts) or []
    return [part.getPath().getName().split("=", 1)[1] for part in found]


def committed_loads(spark: SparkSession, table: str) -> DataFrame:
    """The ``load_id`` of every load that readers of ``table`` see now."""
    db, name = _split(table)
    return spark.sql(f"SHOW PARTITIONS `{db}`.`{name}`").select(
        F.substring_index("partition", "=", -1).alias("load_id")
    )


def append_load(rows: DataFrame, table: str, load_id: str) -> None:
    """Append ``rows`` (fact columns and optionally ``file_name``) as one load, all or nothing.

    Rows are sorted by transaction_id within each written file, which keeps
    Parquet min/max statistics tight on the table's natural key.
    """
    folder = f"{_location(rows.sparkSession, table)}/load_id={load_id}"
    rows.sortWithinPartitions("transaction_id").write.parquet(folder)
    attach_loads(rows.sparkSession, table)


def merge_load(rows: DataFrame, table: str, load_id: str) -> None:
    """Put ``rows`` in place of all rows with their transaction ids, all or nothing.

    ``rows`` have the fact columns and ``file_name`` and become one load. Earlier loads that
    hold any of the ids are written anew without them; the others are only searched for ids.
    """
    spark = rows.sparkSession
    ids = rows.select("transaction_id").distinct()
    old = spark.table(table)
    hit = [r.load_id for r in old.join(ids, "transaction_id", "left_semi").select("load_id").distinct().collect()]
    kept = old.where(F.col("load_id").isin(hit)).join(ids, "transaction_id", "left_anti")
    both = rows.withColumn("load_id", F.lit(load_id)).unionByName(kept)
    version = _new_version(spark, table)
    for replaced in hit:  # a load may have no row left
        folder = spark._jvm.org.apache.hadoop.fs.Path(f"{version}/load_id={replaced}")
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    # Rebalancing splits large loads over tasks and keeps small ones in one file.
    dealt = both.hint("rebalance", "load_id").sortWithinPartitions("load_id", "transaction_id")
    dealt.write.mode("append").partitionBy("load_id").parquet(version)
    attach_loads(spark, table)


def table_append(tx: DataFrame, table: str) -> DataFrame:
    """Append fact rows to ``table`` with no deduplication; return the table's rows.

    Existing files are never touched, and a failed append adds no rows.
    """
    append_load(conform(tx), table, unique_suffix())
    return fact_rows(tx.sparkSession, table)


def summary_replace(df: DataFrame, table: str, sort_by: list[str], source: str = "") -> DataFrame:
    """Replace ``table`` with ``df``, keeping the old table if the rebuild fails.

    ``source`` names the data that ``df`` comes from, for ``saved_summary``.
    The result is written, each file ordered by ``sort_by``, to a new version folder
    beside the table; only after that write has committed is the table
    re-pointed at it.
    """
    spark = df.sparkSession
    location = _new_version(spark, table)
    df.sortWithinPartitions(*sort_by).write.parquet(location)
    point_table(spark, table, location, source)
    return spark.table(table)


def _new_version(spark: SparkSession, table: str) -> str:
    """A new folder of ``table``; later ones have greater names."""
    ensure_database(spark, _split(table)[0])
    return f"{_location(spark, table)}/v_{time.time_ns()}_{unique_suffix()}"


def point_table(spark: SparkSession, table: str, location: str, source: str = "") -> None:
    """Let ``table`` show the Parquet files at ``location`` from now on.

    Readers find the old rows or the new ones at any time. Only if the columns change is
    the table dropped and made anew, and missing for a moment.
    """
    db, name = _split(table)
    ensure_database(spark, db)
    if spark.catalog.tableExists(table):
        if spark.table(table).dtypes == spark.read.parquet(location).dtypes:
            known = _property(spark, table, "built_from") == source
            if not known:  # no rows may pass for those of another source in between
                _set_property(spark, table, "built_from", "")
            spark.sql(f"ALTER TABLE `{db}`.`{name}` SET LOCATION '{location}'")
            spark.catalog.refreshTable(table)
            if not known:
                _set_property(spark, table, "built_from", source)
            return
        spark.sql(f"DROP TABLE `{db}`.`{name}`")
    spark.sql(
        f"CREATE TABLE `{db}`.`{name}` USING parquet LOCATION '{location}' TBLPROPERTIES (built_from = '{source}')"
    )


def partitioned_table(spark: SparkSession, table: str, columns: StructType, partition_by: str) -> DataFrame:
    """A table whose partitions ``replace_partitions`` renews one by one; made if absent.

    If its files outlive the catalog entry, every partition shows its newest version again.
    """
    db, name = _split(table)
    ensure_database(spark, db)
    if not spark.catalog.tableExists(table):
        ddl = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in columns)
        location = _location(spark, table)
        spark.sql(
            f"CREATE TABLE `{db}`.`{name}` ({ddl}) USING parquet PARTITIONED BY ({partition_by}) LOCATION '{location}'"
        )
        newest = {}
        for version in _complete_folders(spark, f"{location}/v_*"):
            newest |= dict.fromkeys(_written_partitions(spark, version, partition_by), version)
        _point_partitions(spark, table, partition_by, newest)
    return spark.table(table)


def replace_partitions(df: DataFrame, table: str, sort_by: list[str], partition_by: str) -> None:
    """Replace those partitions of ``table`` that ``df`` has rows of, and leave the others as they are.

    The new partitions are written aside; then each is re-pointed at its new files. If that
    is interrupted, every partition is either old or new. The values of ``partition_by`` must be
    plain words or numbers.
    """
    spark = df.sparkSession
    location = _new_version(spark, table)
    # Given their number, Spark keeps small tasks apart, and they write their files side by side.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.repartition(tasks, partition_by).sortWithinPartitions(partition_by, *sort_by)
    rows.write.partitionBy(partition_by).parquet(location)
    written = _written_partitions(spark, location, partition_by)
    _point_partitions(spark, table, partition_by, dict.fromkeys(written, location))


def _point_partitions(spark: SparkSession, table: str, partition_by: str, versions: dict[str, str]) -> None:
    db, name = _split(table)
    listed = spark.sql(f"SHOW PARTITIONS `{db}`.`{name}`").collect()
    known = {r.partition.split("=", 1)[1] for r in listed}
    parts = {
        value: (f"PARTITION ({partition_by} = '{value}')", f"LOCATION '{version}/{partition_by}={value}'")
        for value, version in sorted(versions.items())
    }
    new = " ".join(f"{part} {files}" for value, (part, files) in parts.items() if value not in known)
    if new:
        spark.sql(f"ALTER TABLE `{db}`.`{name}` ADD {new}")
    for part, files in (parts[value] for value in parts if value in known):
        spark.sql(f"ALTER TABLE `{db}`.`{name}` {part} SET {files}")
    spark.catalog.refreshTable(table)


def _property(spark: SparkSession, table: str, name: str) -> str | None:
    rows = spark.sql("SHOW TBLPROPERTIES `{}`.`{}`".format(*_split(table))).collect()
    return {r.key: r.value for r in rows}.get(name)


def _set_property(spark: SparkSession, table: str, name: str, value: str) -> None:
    spark.sql("ALTER TABLE `{}`.`{}` SET TBLPROPERTIES ({} = '{}')".format(*_split(table), name, value))


def saved_summary(spark: SparkSession, table: str, source: str) -> DataFrame | None:
    """The saved ``table``, or None if there is none or it was built from other data."""
    if not spark.catalog.tableExists(table):
        return None
    return spark.table(table) if _property(spark, table, "built_from") == source else None


def table_query(spark: SparkSession, sql: str) -> DataFrame:
    """Run a SQL query (Spark dialect) over the catalog's fact and summary tables."""
    return spark.sql(sql)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a frame to SQL queries under ``name`` for the session."""
    df.createOrReplaceTempView(name)
    return df
