"""Saved report snapshots: CSV text of a report kept for offline fallback.

Snapshots are stored either as a table of (report_name, file_name, saved_at,
csv_text) rows or as CSV folders written by ``plans.dashboard``. A snapshot's
header holds display labels; its columns are mapped to report columns by
position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.sources.landing import field_text, fields


def snapshot_rows(snapshots: DataFrame, report_name: str, schema: StructType) -> DataFrame:
    """Data rows of one saved report, columns in order cast to ``schema``.

    Zero rows with the same columns when the report has no snapshot.
    """
    one = snapshots.filter(F.col("report_name") == F.lit(report_name))
    lines = one.select(
        F.posexplode(F.filter(F.split("csv_text", r"\r?\n"), lambda l: l != F.lit(""))).alias(
            "pos", "line"
        )
    ).filter(F.col("pos") > 0)
    parsed = lines.select(fields(F.col("line")).alias("r"))
    return parsed.select(
        *[
            field_text(F.get("r", i)).cast(field.dataType).alias(field.name)
            for i, field in enumerate(schema.fields)
        ]
    )
