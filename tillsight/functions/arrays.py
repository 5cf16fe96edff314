"""Helpers for per-row array work with higher-order functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and hand it to ``fn`` as a lambda variable.

    Catalyst inlines a column that a later projection references only once,
    even when that reference sits inside a lambda run for every array
    element. Passing a per-row value into element lambdas through ``bind``
    keeps it computed once per row instead of once per element.
    """
    return F.element_at(F.transform(F.array(value), fn), 1)
