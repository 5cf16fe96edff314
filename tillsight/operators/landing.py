"""Checks and parsing of landing lines, and reports about landing files.

All functions take a landing frame (file_name, received_at, csv_text). Lines
are exploded and parsed by ``sources.landing``; the per-file verdict (all 13
header names present and every line valid) is a small per-file aggregate
joined back to the lines where a job needs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import landing_rules as rules
from tillsight.sources.landing import (
    checked_lines,
    file_checks,
    file_heads,
    landing_lines,
    with_file_verdict,
)


def fact_row(lines: DataFrame) -> DataFrame:
    """Typed fact columns (plus file_name, line_no) from checked lines."""
    return lines.select(
        F.col("parsed_transaction_id").alias("transaction_id"),
        F.col("parsed_transaction_ts").alias("transaction_ts"),
        F.coalesce(F.col("Customer_Name"), F.lit("")).alias("customer_name"),
        F.col("parsed_product").alias("product"),
        F.col("parsed_total_items").alias("total_items"),
        F.col("parsed_total_cost").alias("total_cost"),
        F.coalesce(F.col("Payment_Method"), F.lit("")).alias("payment_method"),
        F.coalesce(F.col("City"), F.lit("")).alias("city"),
        F.coalesce(F.col("Store_Type"), F.lit("")).alias("store_type"),
        rules.discount_flag(F.col("Discount_Applied")).alias("discount_applied"),
        F.coalesce(F.col("Customer_Category"), F.lit("")).alias("customer_category"),
        F.coalesce(F.col("Season"), F.lit("")).alias("season"),
        rules.promotion_text(F.col("Promotion")).alias("promotion"),
        F.col("file_name"),
        F.col("line_no"),
    )


def validate_landing_rows(files: DataFrame) -> DataFrame:
    """Verdict for every landing line, plus one row per file with a bad header.

    Columns: file_name, line_no, line_ok, file_ok, reason. A file whose header
    lacks any of the 13 names gets one row with line_no 0 and reason
    ``missing_column`` and no line rows. ``reason`` is otherwise the first
    failing rule of the line (bad_product, bad_id, bad_date, bad_items,
    bad_cost) or NULL.
    """
    lines = checked_lines(files).filter(F.col("header_ok")).select("file_name", "line_no", "reason")
    # The verdict needs only (file, line, reason) per line, so the window
    # shuffles three small columns; a file's lines come from one input row.
    file_ok = F.min(F.col("reason").isNull()).over(Window.partitionBy("file_name"))
    good_header = lines.select(
        "file_name",
        "line_no",
        F.col("reason").isNull().alias("line_ok"),
        file_ok.alias("file_ok"),
        "reason",
    )
    bad_header = (
        file_heads(files)
        .filter(~F.col("header_ok"))
        .select(
            "file_name",
            F.lit(0).cast("long").alias("line_no"),
            F.lit(False).alias("line_ok"),
            F.lit(False).alias("file_ok"),
            F.lit("missing_column").alias("reason"),
        )
    )
    return good_header.unionByName(bad_header)


def parse_transaction_rows(files: DataFrame) -> DataFrame:
    """Every valid line as a typed fact row, whatever the rest of its file holds.

    Only files whose header holds all 13 names take part. Columns: the 13 fact
    columns, file_name and line_no.
    """
    lines = checked_lines(files).filter(F.col("header_ok") & F.col("reason").isNull())
    return fact_row(lines)


def loadable_rows(files: DataFrame) -> DataFrame:
    """Fact rows of the files that load as a whole (header complete, every line valid)."""
    lines = checked_lines(files).filter(F.col("header_ok"))
    checks = file_checks(file_heads(files), lines)
    return fact_row(with_file_verdict(lines, checks).filter(F.col("file_ok")))


def latest_versions(rows: DataFrame) -> DataFrame:
    """One fact row per transaction id: the last one of the file received last.

    Takes fact rows with received_at, file_name and line_no. Of files received at the same
    time, the one with the greatest name by code point counts as the last.
    """
    place = F.struct("received_at", "file_name", "line_no")
    row = F.struct(*[c for c in rows.columns if c not in ("received_at", "line_no")])
    return rows.groupBy("transaction_id").agg(F.max_by(row, place).alias("row")).select("row.*")


def landing_file_report(files: DataFrame) -> DataFrame:
    """Per file: arrival, line count, load verdict and sales time range.

    first_ts and last_ts span the valid lines of the file (NULL when none is
    valid or the header is incomplete).
    """
    lines = checked_lines(files)
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.min(F.when(F.col("header_ok") & F.col("reason").isNull(), F.col("parsed_transaction_ts"))).alias("first_ts"),
        F.max(F.when(F.col("header_ok") & F.col("reason").isNull(), F.col("parsed_transaction_ts"))).alias("last_ts"),
        F.count_if(F.col("reason").isNotNull()).alias("_bad"),
    )
    joined = file_heads(files).join(per_file, "file_name", "left")
    return joined.select(
        "file_name",
        "received_at",
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
        (F.col("header_ok") & (F.coalesce(F.col("_bad"), F.lit(0)) == 0)).alias("loadable"),
        "first_ts",
        "last_ts",
    )


def late_landing_rows(files: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Valid lines whose sale date lies more than ``max_lag_days`` before arrival.

    lag_days counts calendar days from the sale date to the arrival date.
    """
    lines = checked_lines(files).filter(F.col("header_ok") & F.col("reason").isNull())
    lag = F.datediff(F.to_date("received_at"), F.to_date("parsed_transaction_ts")).cast("long")
    return lines.select(
        "file_name",
        "line_no",
        F.col("parsed_transaction_id").alias("transaction_id"),
        F.col("parsed_transaction_ts").alias("transaction_ts"),
        "received_at",
        lag.alias("lag_days"),
    ).filter(F.col("lag_days") > F.lit(max_lag_days))


def normalize_products(files: DataFrame) -> DataFrame:
    """Flat product text for every line of every file that has a Product column.

    product is NULL when the text is not a list or string literal.
    """
    lines = landing_lines(files).filter(~F.array_contains("missing", "Product"))
    return lines.select("file_name", "line_no", rules.product_text(F.col("Product")).alias("product"))


def duplicate_landing_files(files: DataFrame) -> DataFrame:
    """Files whose text repeats, byte for byte, a file received earlier.

    Files are grouped by a SHA-256 digest and length of their text, so only
    digests (not whole texts) are shuffled. ``original_file`` is the earliest file
    (by received_at, then file_name) with the same text.
    """
    keyed = files.select(
        "file_name",
        "received_at",
        F.sha2(F.col("csv_text"), 256).alias("digest"),
        F.length("csv_text").alias("n_chars"),
    )
    first = keyed.groupBy("digest", "n_chars").agg(
        F.min(F.struct("received_at", "file_name"))["file_name"].alias("original_file"),
        F.count(F.lit(1)).alias("copies"),
    ).filter(F.col("copies") > 1)
    repeats = keyed.join(first, ["digest", "n_chars"]).filter(F.col("file_name") != F.col("original_file"))
    return repeats.select("file_name", "original_file")
