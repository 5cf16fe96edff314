"""Measures and predicates used by the summaries and reports.

Money sums are taken over the exact decimal column and cast to double last, so
results do not depend on how rows are partitioned. Rounding is half-to-even on
the double value, as ``round2`` describes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def n() -> Column:
    """Row count of the group."""
    return F.count(F.lit(1))


def revenue() -> Column:
    """Exact sum of ``total_cost`` as a double."""
    return F.sum("total_cost").cast("double")


def items() -> Column:
    """Sum of ``total_items`` as a double."""
    return F.sum("total_items").cast("double")


def round2(c: Column) -> Column:
    """Round a double to two places, ties to even (0.125 -> 0.12)."""
    return F.rint(c.cast("double") * F.lit(100.0)) / F.lit(100.0)


def day(ts: str = "transaction_ts") -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(F.col(ts))


def year(ts: str = "transaction_ts") -> Column:
    """Calendar year of a wall-clock timestamp, as bigint."""
    return F.year(F.col(ts)).cast("long")


def is_promoted() -> Column:
    """A transaction carries a promotion unless its text is exactly ``None``.

    The blank promotion ``''`` and other spellings such as ``none`` count as
    promotions.
    """
    return F.col("promotion") != F.lit("None")
