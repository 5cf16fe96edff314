"""Dashboard tabs: reports with snapshot fallback, and snapshot export.

A report is served live from the fact table; when the table cannot be read
(an analysis error such as a missing table or path) the report's saved CSV
snapshot is served instead, with a warning. Other errors are raised.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.session import unique_suffix
from tillsight.sources.snapshots import snapshot_rows

log = logging.getLogger(__name__)

# Display labels of each dashboard report's columns, in column order; saved
# snapshots carry these as their CSV header.
DISPLAY_LABELS = {
    "top_customers": ["Customer_Name", "City", "Total Transaction Value", "Total Transaction Count", "Last Transaction Date"],
    "promo_response": ["Customer_Name", "Promo_Transactions", "Total_Transactions", "Promo_Response_Rate"],
    "loyalty_score": ["Customer_Name", "Total_Transactions", "Last_Transaction_Date", "Days_Since_Last_Purchase", "Loyalty_Score"],
    "city_metrics": ["City", "Transaction Count", "Total Revenue", "Average Transaction Value"],
    "yoy_city": ["City", "Year", "Transaction Count", "Total Revenue"],
    "payment_metrics": ["Payment_Method", "Transaction Count", "Total Transaction Value", "Average Cart Size"],
    "yoy_payment": ["Year", "Payment_Method", "Transaction Count", "Total Transaction Value"],
    "avg_tx_by_payment": ["Payment_Method", "Avg_Transaction_Value"],
}


# Text is saved exactly as it is, spaces at its ends included.
CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

MISSING = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")


def _open(build: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``build`` reads, or None if its table is missing; other errors are raised."""
    try:
        return build()
    except AnalysisException as error:
        if (error.getCondition() or "").split(".")[0] not in MISSING:
            raise
        log.warning("table not found: %s", error)
        return None


def with_fallback(
    spark: SparkSession,
    build: Callable[[], DataFrame],
    snapshots: Callable[[], DataFrame],
    report_name: str,
    schema: StructType,
) -> tuple[DataFrame, str]:
    """Run ``build``; where its table is missing serve the report's saved snapshot.

    Returns the frame and its source: ``live``, ``snapshot`` or ``empty`` (no
    snapshots either: zero rows with ``schema``). The snapshots are opened only
    when they are needed.
    """
    live = _open(build)
    if live is not None:
        return live, "live"
    saved = _open(snapshots)
    if saved is not None:
        return snapshot_rows(saved, report_name, schema), "snapshot"
    return spark.createDataFrame([], schema), "empty"


def panel_rows(panels: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """The rows of all panels of a tab: panel, source and the row as JSON."""
    parts = [
        df.select(
            F.lit(name).alias("panel"),
            F.lit(source).alias("source"),
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"),
        )
        for name, (df, source) in panels.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def export_report_snapshots(reports: dict[str, DataFrame], folder: str) -> DataFrame:
    """Save each report as the file ``<folder>/<report_name>.csv`` with display labels.

    Tasks write a report in parts, which are then streamed into one file under one
    header. Only when that file is complete is the older snapshot moved aside, into
    ``_retired_<run>``, and the new one renamed into its place. Returns report_name and
    row_count, the number of data rows written.
    """
    spark = next(iter(reports.values())).sparkSession
    hadoop, conf = spark._jvm.org.apache.hadoop, spark._jsc.hadoopConfiguration()
    folder, token, counts = folder.rstrip("/"), unique_suffix(), []
    staging = f"{folder}/_staging_{token}"
    fs = hadoop.fs.Path(folder).getFileSystem(conf)
    for name, df in reports.items():
        df.write.options(**CSV_OPTIONS).csv(f"{staging}/{name}")
        counts.append((name, spark.read.schema(df.schema).options(**CSV_OPTIONS).csv(f"{staging}/{name}").count()))
        joined = hadoop.fs.Path(f"{staging}/{name}.csv")
        out = fs.create(joined)
        out.write(bytearray(",".join(f'"{label}"' for label in DISPLAY_LABELS[name]) + "\n", "utf-8"))
        for part in sorted(s.getPath().toString() for s in fs.globStatus(hadoop.fs.Path(f"{staging}/{name}/part-*"))):
            content = fs.open(hadoop.fs.Path(part))
            hadoop.io.IOUtils.copyBytes(content, out, conf, False)
            content.close()
        out.close()
        final = hadoop.fs.Path(f"{folder}/{name}.csv")
        if fs.exists(final):
            retired = hadoop.fs.Path(f"{folder}/_retired_{token}/{name}.csv")
            fs.mkdirs(retired.getParent())
            _rename(fs, final, retired)
        _rename(fs, joined, final)
    fs.delete(hadoop.fs.Path(staging), True)
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


def _rename(fs, source, target) -> None:
    if not fs.rename(source, target):
        raise OSError(f"cannot rename {source} to {target}")
