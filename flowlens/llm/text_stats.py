"""Counts that describe a text's shape: words, symbols, repeated lines and repeated words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
MARKS = b"!?.,;:"

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct_words", "n_capitals", "n_digits", "n_marks",
)

# Words in a window whose repetition counts.
WINDOW = 3


def word_hashes(text: str) -> np.ndarray:
    """Hash of each word, words being separated by ASCII white space."""
    import xxhash

    words = text.encode("utf-8", "surrogatepass").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def repeated_words(words: np.ndarray) -> int:
    """Words lying in a window of three words that the text holds twice or more."""
    if len(words) <= WINDOW:
        return 0
    first, second, third = words[:-2], words[1:-1], words[2:]
    windows = first * np.uint64(0x9E3779B97F4A7C15) + (second ^ (second >> np.uint64(31))) * np.uint64(
        0xC2B2AE3D27D4EB4F
    ) + third
    in_order = np.sort(windows)
    again = in_order[1:][in_order[1:] == in_order[:-1]]
    if not len(again):
        return 0
    at = np.flatnonzero(np.isin(windows, again))
    covered = np.zeros(len(words), bool)
    for k in range(WINDOW):
        covered[at + k] = True
    return int(covered.sum())


def repeated_lines(lines: list[str]) -> int:
    """Lines with a word that equal an earlier line."""
    seen: set[str] = set()
    again = 0
    for line in lines:
        if line.strip(WHITE_SPACE):
            again += line in seen
            seen.add(line)
    return again


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS``; all 0 for a missing text but for its one empty line."""
    text = text or ""
    raw, words, lines = text.encode("utf-8", "surrogatepass"), word_hashes(text), text.split("\n")

    def among(characters: bytes) -> int:
        return len(raw) - len(raw.translate(None, characters))

    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        repeated_lines(lines),
        repeated_words(words),
        len(lines),
        len(np.unique(words)),
        among(CAPITALS),
        among(DIGITS),
        among(MARKS),
    )


def text_statistics(text: Column | str) -> Column:
    """Struct of the counts of a text column."""

    @F.arrow_udf("struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">")
    def statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts = np.array([text_counts(value.as_py()) for value in batch], np.int64).reshape(-1, len(COUNTS))
            yield pa.StructArray.from_arrays([pa.array(column) for column in counts.T], list(COUNTS))

    return statistics(text)


# Shares that do not depend on a text's length, from the counts.
SHARES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
}
