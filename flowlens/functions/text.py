"""Column expressions for text: stripping, white-space normalisation, splitting, labelling.

All of them are built from Spark's own expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.settings import LINK_SEPARATOR, NETWORK_RULES

# Python's notion of white space: Unicode White_Space plus the four information
# separators U+001C to U+001F. Java's (?U)\s covers the first part.
WHITESPACE_CLASS = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"(?U)^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
_RUN_PATTERN = rf"(?U){WHITESPACE_CLASS}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces...)."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def normalize_whitespace(c: Column | str) -> Column:
    """Replace every white-space run by one space, then strip; case is kept."""
    return strip_text(F.regexp_replace(_col(c), _RUN_PATTERN, " "))


def canonical_label(c: Column | str) -> Column:
    """Lower case with surrounding white space removed, to compare spelling variants."""
    return F.lower(strip_text(c))


def split_delimited(c: Column | str, sep: str = LINK_SEPARATOR) -> Column:
    """Split on an exact separator; pieces are not trimmed and empty pieces stay."""
    return F.split(_col(c), re.escape(sep), -1)


def classify_by_substring(
    c: Column | str, rules: Sequence[tuple[str, str]] = NETWORK_RULES
) -> Column:
    """Label of the first rule whose substring occurs (case-sensitive), else NULL."""
    col = _col(c)
    expr = None
    for needle, label in rules:
        cond = col.contains(needle)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr if expr is not None else F.lit(None).cast("string")


def count_substring_matches(c: Column | str, needles: Iterable[str] | None = None) -> Column:
    """How many of the given substrings (default: the network words) occur in the
    text, each counted once."""
    col = _col(c)
    words = list(needles) if needles is not None else [w for w, _ in NETWORK_RULES]
    terms = [F.when(col.contains(n), 1).otherwise(0) for n in words]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("long")
