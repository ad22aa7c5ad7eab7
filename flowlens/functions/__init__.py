"""Column-level building blocks (text and number expressions)."""

from flowlens.functions.numbers import (
    is_missing,
    is_whole_number,
    parse_whole_strict,
    row_total,
    try_parse_whole,
)
from flowlens.functions.text import (
    canonical_label,
    classify_by_substring,
    count_substring_matches,
    normalize_whitespace,
    split_delimited,
    strip_text,
)

__all__ = [
    "canonical_label",
    "classify_by_substring",
    "count_substring_matches",
    "is_missing",
    "is_whole_number",
    "normalize_whitespace",
    "parse_whole_strict",
    "row_total",
    "split_delimited",
    "strip_text",
    "try_parse_whole",
]
