"""Filters and sort orders with fixed rules for NULLs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Exact, case-sensitive match; NULL rows never match."""
    return df.where(F.col(col) == F.lit(value))


def filter_not_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows that differ from a value; NULL rows are kept (a pandas-style mask)."""
    return df.where(~F.col(col).eqNullSafe(F.lit(value)))


def order_columns(by: Sequence[tuple[str, str] | str]) -> list[Column]:
    """Sort expressions with NULLs last, from ``(column, 'asc'|'desc')`` pairs."""
    out = []
    for item in by:
        name, direction = (item, "asc") if isinstance(item, str) else item
        c = F.col(name)
        out.append(c.desc_nulls_last() if direction == "desc" else c.asc_nulls_last())
    return out
