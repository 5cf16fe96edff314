"""Text helpers: basket items and label folding."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def basket_items(product: str | Column = "product") -> Column:
    """Items of a basket: ``product`` split at each ``', '``; ``''`` has none.

    Repeats are kept, in listed order.
    """
    c = F.col(product) if isinstance(product, str) else product
    return F.when(c == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(c, ", ")
    )


@pandas_udf(StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(
        lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v
    )


def with_clean_labels(values: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name``: the label ``column`` in Unicode NFC form, without spaces and tabs at its ends.

    Spark has no Unicode normalization built in, so labels beyond ASCII go through an
    Arrow-batched pandas UDF. Pass distinct values, after an aggregation has shrunk the
    data, never fact rows.
    """
    # The one-element inline keeps both filters above the aggregation, which then runs once.
    staged = values.select(F.inline(F.array(F.struct(*values.columns))))
    is_ascii = F.octet_length(column) == F.char_length(column)
    plain = staged.where(is_ascii).withColumn(name, F.col(column))
    other = staged.where(~is_ascii).withColumn(name, _nfc(F.col(column)))
    return plain.unionByName(other).withColumn(name, F.trim(F.col(name), F.lit(" \t")))


def has_padding(c: str | Column) -> Column:
    """True when the text starts or ends with white space."""
    col = F.col(c) if isinstance(c, str) else c
    return col.rlike(r"^\s|\s$")
