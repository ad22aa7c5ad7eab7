"""Token counts of whole texts, without moving the tokens.

An Arrow function encodes in batches of about equal size and returns lengths only. Long
texts are cut at spaces between words, where the tokenizer cuts as well, so no call
encodes more than a bounded piece of running text and equal words are encoded once.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.chunks import ChunkMemory, slices
from flowlens.llm.tables import read_table

# Chunks whose lengths a worker remembers: these take little room.
REMEMBERED = 800_000

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def default_tokenizer(name: str = TOKENIZER_FILE) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The tokenizer of a file, on one thread: Spark runs one task per core already."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@functools.lru_cache(maxsize=2)
def _lengths(path: str) -> ChunkMemory:
    tokenizer = load_tokenizer(path)
    return ChunkMemory(
        lambda chunks: [len(e.ids) for e in tokenizer.encode_batch(chunks, add_special_tokens=False)], REMEMBERED
    )


def count_tokens(text: Column | str, tokenizer_path: str) -> Column:
    """Number of tokens of a text column, 0 where it is missing or empty.

    The file must lie at the same path on every executor.
    """

    @F.arrow_udf("long")
    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memory = _lengths(tokenizer_path)
        for batch in batches:
            texts = (value.as_py() for value in batch)
            yield pa.array([sum(n) for part in slices(texts) for n in memory.look_up(part)], pa.int64())

    return lengths(text)


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its size in bytes and tokens, and whether it exceeds the context."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens("text", default_tokenizer()).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
