"""Data-quality jobs over the fact table: duplicates, profiles, label variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.measures import n, year
from tillsight.functions.text import basket_items, has_padding, with_clean_labels
from tillsight.schema import FACT_COLUMNS, LABEL_COLUMNS, TEXT_COLUMNS


def dedupe_fact_rows(tx: DataFrame) -> DataFrame:
    """One row per distinct fact row, comparing all 13 columns exactly.

    Rows that share a transaction_id but differ anywhere are all kept. The
    distinct runs as a hash aggregate with map-side combining, so a row
    repeated millions of times collapses on its own partition first.
    """
    return tx.select(*FACT_COLUMNS).distinct()


def duplicate_load_audit(tx: DataFrame) -> DataFrame:
    """Transaction ids on two or more rows: copies and distinct versions.

    Rows are first counted per id and 64-bit hash of all 13 columns, then per id;
    both steps combine partially before their shuffles, so only ids and hashes are
    moved and a hot id costs one row per version per partition.
    """
    versions = tx.groupBy("transaction_id", F.xxhash64(*FACT_COLUMNS).alias("_version")).agg(n().alias("_copies"))
    return (
        versions.groupBy("transaction_id")
        .agg(F.sum("_copies").cast("long").alias("copies"), n().alias("versions"))
        .filter(F.col("copies") >= 2)
    )


def value_counts(tx: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, rows) for every exact value of each column.

    One stacked aggregation: each fact row emits one (column, value) pair per
    column, and partial aggregation collapses them before the shuffle.
    """
    stacked = tx.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                    for c in columns
                ]
            )
        ).alias("p")
    ).select("p.column_name", "p.value")
    return stacked.groupBy("column_name", "value").agg(n().alias("rows"))


def fact_column_profile(tx: DataFrame) -> DataFrame:
    """Per text column: blank rows, padded rows, distinct values and distinct folded forms.

    The folded form (NFC, trimmed of spaces and tabs, lower case) is computed
    once per distinct value, after aggregation, not per fact row.
    """
    counts = with_clean_labels(value_counts(tx, TEXT_COLUMNS), "value", "_clean")
    per_value = counts.select(
        "column_name",
        "rows",
        F.when(F.col("value") == "", F.col("rows")).otherwise(0).alias("_blank"),
        F.when(has_padding("value"), F.col("rows")).otherwise(0).alias("_padded"),
        F.lower("_clean").alias("_folded"),
    )
    return per_value.groupBy("column_name").agg(
        F.sum("_blank").cast("long").alias("blank_rows"),
        F.sum("_padded").cast("long").alias("padded_rows"),
        n().alias("distinct_values"),
        F.count_distinct("_folded").alias("distinct_folded"),
    )


def label_variants(tx: DataFrame) -> DataFrame:
    """Exact values that share a folded form with another value of the same column.

    One row per column and exact value: folded_value, raw_value, row_count.
    """
    counts = with_clean_labels(value_counts(tx, LABEL_COLUMNS), "value", "_clean")
    counts = counts.withColumn("folded_value", F.lower("_clean"))
    # A folded form groups only its own spelling variants, so window
    # partitions stay small even for the busiest label.
    variants = F.count(F.lit(1)).over(Window.partitionBy("column_name", "folded_value"))
    shared = counts.withColumn("_variants", variants).filter(F.col("_variants") >= 2)
    return shared.select(
        "column_name",
        "folded_value",
        F.col("value").alias("raw_value"),
        F.col("rows").alias("row_count"),
    )


def item_count_mismatch(tx: DataFrame) -> DataFrame:
    """Per year: all rows and rows whose total_items is below the number of listed items."""
    listed = F.size(basket_items("product"))
    return tx.groupBy(year().alias("year")).agg(
        n().alias("total_rows"),
        F.count_if(F.col("total_items") < listed).cast("long").alias("short_rows"),
    )


DEDUPE_FACT_ROWS_SQL = "SELECT DISTINCT * FROM pos_transactions"

DUPLICATE_LOAD_AUDIT_SQL = """
SELECT transaction_id, CAST(sum(c) AS BIGINT) AS copies, count(*) AS versions
FROM (SELECT *, count(*) AS c FROM pos_transactions GROUP BY ALL)
GROUP BY transaction_id HAVING sum(c) >= 2
"""

ITEM_COUNT_MISMATCH_SQL = """
SELECT CAST(year(transaction_ts) AS BIGINT) AS year, count(*) AS total_rows,
       CAST(count_if(total_items < CASE WHEN product = '' THEN 0
                      ELSE len(string_split(product, ', ')) END) AS BIGINT) AS short_rows
FROM pos_transactions GROUP BY 1
"""

_FOLD = "lower(trim(nfc_normalize({c}), ' \t'))"

FACT_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(count_if({c} = '') AS BIGINT) AS blank_rows,
       CAST(count_if(regexp_matches({c}, '^\\s|\\s$')) AS BIGINT) AS padded_rows,
       count(DISTINCT {c}) AS distinct_values,
       count(DISTINCT {_FOLD.format(c=c)}) AS distinct_folded
FROM pos_transactions"""
    for c in TEXT_COLUMNS
)

LABEL_VARIANTS_SQL = " UNION ALL ".join(
    f"""SELECT column_name, folded_value, raw_value, row_count FROM (
  SELECT '{c}' AS column_name, {_FOLD.format(c=c)} AS folded_value, {c} AS raw_value,
         count(*) AS row_count,
         count(*) OVER (PARTITION BY {_FOLD.format(c=c)}) AS variants
  FROM pos_transactions GROUP BY {c}) WHERE variants >= 2"""
    for c in LABEL_COLUMNS
)
