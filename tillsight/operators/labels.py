"""Standard spellings: variants of one label, such as ``cash`` and ``Cash ``, become one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.text import with_clean_labels
from tillsight.operators.quality import value_counts
from tillsight.schema import LABEL_COLUMNS
from tillsight.session import checkpoint_root

#: Characters of changed spellings up to which every task gets them all.
BROADCAST_CHARACTERS = 16 << 20


def changed_spellings(tx: DataFrame, columns: list[str]) -> DataFrame:
    """Labels that aren't spelled the standard way: column_name, value and ``label``, the standard.

    Labels are compared in Unicode NFC form, without spaces and tabs at their ends and in
    lower case. Of those that agree, the spelling that most rows have is the standard, and on a
    tie the greatest by code point. White space and accents inside a label tell it apart.
    """
    cleaned = with_clean_labels(value_counts(tx, columns), "value", "clean")
    same = Window.partitionBy("column_name", "clean")
    alike = Window.partitionBy("column_name", F.lower("clean"))
    counted = cleaned.withColumn("spelled", F.sum("rows").over(same))
    standard = F.max(F.struct("spelled", "clean")).over(alike)["clean"]
    return counted.select("column_name", "value", standard.alias("label")).where("value <> label")


def standardize_labels(tx: DataFrame, columns: list[str] = LABEL_COLUMNS) -> DataFrame:
    """Every fact row with its labels in the standard spelling; other columns stay as they are.

    Only changed spellings are looked up, and these are rare: as long as they are small they
    go to all tasks, and no fact row is moved. Beyond that a column is joined by value, where
    Spark splits the partitions of frequent labels.
    """
    checkpoint_root(tx.sparkSession)
    changed = changed_spellings(tx, columns).checkpoint()
    sizes = changed.groupBy("column_name").agg(F.sum(F.length("value") + F.length("label")).alias("n")).collect()
    out = tx
    for name, size in sizes:
        found = changed.where(F.col("column_name") == name).select(F.col("value").alias(name), "label")
        found = F.broadcast(found) if size <= BROADCAST_CHARACTERS else found
        out = out.join(found, name, "left").withColumn(name, F.coalesce("label", name)).drop("label")
    return out.select(*tx.columns)
