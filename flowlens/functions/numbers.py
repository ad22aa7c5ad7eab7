"""Column expressions for counts written as text, and for period arithmetic."""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.settings import MISSING_MARK

# A whole number in decimal, optionally written with a '.0' part (as a float export does).
WHOLE_NUMBER_PATTERN = r"\A-?[0-9]+(\.0)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, mark: str = MISSING_MARK) -> Column:
    """NULL or the census missing-value mark."""
    col = _col(c)
    return col.isNull() | (col == mark)


def _digits(c: Column) -> Column:
    return F.regexp_extract(c, r"^(-?[0-9]+)", 1)


def is_whole_number(c: Column | str) -> Column:
    """True when the text is a whole number of at most 64 bits (NULL for NULL input)."""
    col = _col(c)
    return col.rlike(WHOLE_NUMBER_PATTERN) & (col.isNull() | _digits(col).try_cast("bigint").isNotNull())


def try_parse_whole(c: Column | str) -> Column:
    """Text to a 64-bit integer; NULL for NULL, the missing mark or any other text."""
    col = _col(c)
    return F.when(col.rlike(WHOLE_NUMBER_PATTERN), _digits(col).try_cast("bigint"))


def parse_whole_strict(c: Column | str, name: str | None = None, mark: str = MISSING_MARK) -> Column:
    """Text to a 64-bit integer, failing the job on text that is not a whole number.

    NULL and the missing mark give NULL instead of failing, so the expression is safe
    whatever order the optimizer evaluates filters in.
    """
    col = _col(c)
    label = name or "value"
    return (
        F.when(is_missing(col, mark), F.lit(None).cast("bigint"))
        .when(is_whole_number(col), try_parse_whole(col))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"not a whole number in {label}: "), col)).cast("bigint")
        )
    )


def row_total(cols: Sequence[Column | str]) -> Column:
    """Sum of the columns within a row; NULL propagates."""
    return functools.reduce(operator.add, [_col(c) for c in cols])
