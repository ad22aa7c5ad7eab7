"""Small tables for the tests of the text operators; all texts are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, run string, label string, node int"


def prose(n_words: int, seed: int) -> str:
    """Invented words that hardly repeat."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnoprstuv", k=pick.randint(2, 9))) for _ in range(n_words))


ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "one",
    "one two three four",
    "a  b \n c d \x1c e",
    "it's we'll 'S 12ab  ",
    "é é \U0001f600 漢字 İſ",
    "<|endoftext|> x<|endoftext|>y",
    "x" * 5000,
    "-" * 700 + " ab" * 2000,
    prose(30_000, 1),
]


def documents(spark: SparkSession, texts: list[str | None], partitions: int = 3, first_id: int = 0) -> DataFrame:
    """A documents table with columns whose names the operators use themselves."""
    rows = [
        (first_id + i, text, None, "s", None if text is None else len(text), "x", None, "y", 7)
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted((tuple(row) for row in df.select(*columns).collect()), key=repr)
