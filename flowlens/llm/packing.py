"""Training sequences by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are the powers of two that add up
to n (full sequences first). Every piece is a sequence of its own, so no sequence crosses
documents and none needs padding; training batches are drawn from pieces of one length.
"""

from __future__ import annotations

import functools
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.byte_bpe import RANK_FILE, SPLIT_PATTERN, read_ranks
from flowlens.llm.chunks import ChunkMemory, slices
from flowlens.llm.tables import read_table
from flowlens.llm.token_counts import default_tokenizer

MAX_LENGTH = 1024

# The vocabulary's one special token. Where it stands in a text, it is encoded as such.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

# Id written after each document.
END_OF_DOCUMENT = 0


def piece_lengths(n: int, max_length: int = MAX_LENGTH) -> list[int]:
    """Lengths of the pieces of n tokens: full ones, then the binary digits of the rest."""
    full, rest = divmod(n, max_length)
    bits = [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
    return [max_length] * full + bits


@functools.lru_cache(maxsize=2)
def _ids(path: str) -> ChunkMemory:
    import tiktoken

    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens=SPECIAL_TOKENS
    )

    def encode(chunk: str) -> bytes:
        special = any(token in chunk for token in SPECIAL_TOKENS)
        ids = encoding.encode(chunk, allowed_special="all") if special else encoding.encode_ordinary(chunk)
        return struct.pack(f"<{len(ids)}I", *ids)

    return ChunkMemory(lambda chunks: [encode(chunk) for chunk in chunks])


def _pieces(doc_ids: pa.Array, encoded: list[bytes], max_length: int, with_ids: bool) -> pa.RecordBatch:
    """One row per piece of some documents, given their ids as 32-bit integers."""
    owners, starts, lengths, totals = [], [], [], []
    for owner, tokens in enumerate(encoded):
        own = piece_lengths(len(tokens) // 4, max_length)
        owners += [owner] * len(own)
        starts += np.cumsum([0, *own[:-1]]).tolist()
        lengths += own
        totals += [len(tokens) // 4] * len(own)
    sums = [zlib.crc32(encoded[o][4 * s : 4 * (s + n)]) for o, s, n in zip(owners, starts, lengths)]
    columns = {
        "doc_id": doc_ids.take(pa.array(owners, pa.int64())),
        "start": pa.array(starts, pa.int64()),
        "length": pa.array(lengths, pa.int64()),
        "ids_crc32": pa.array(sums, pa.int64()),
        "doc_tokens": pa.array(totals, pa.int64()),
    }
    if with_ids:
        offsets = pa.array(np.cumsum([0, *lengths]), pa.int32())
        columns["input_ids"] = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(encoded), "<i4")))
    return pa.RecordBatch.from_pydict(columns)


def pack_documents(
    docs: DataFrame,
    rank_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_length: int = MAX_LENGTH,
    with_ids: bool = True,
) -> DataFrame:
    """Cut every document into sequences, one row per sequence.

    A document's tokens are followed by the id 0; a missing or empty text is that id
    alone. Repeated rows are packed each for themselves, a missing doc_id stays missing,
    an empty table gives no rows, and other columns of ``docs`` are not read. Columns:
    doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset (always 0, as each
    sequence is one piece) and, if ``with_ids``, input_ids.
    """
    if max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sequences leave slice by slice, so a task never holds the ids of a whole batch.
        memory, end = _ids(rank_path), struct.pack("<I", END_OF_DOCUMENT)
        for batch in batches:
            at = 0
            for texts in slices(value.as_py() for value in batch.column("text")):
                encoded = [b"".join(ids) + end for ids in memory.look_up(texts)]
                yield _pieces(batch.column("doc_id").slice(at, len(texts)), encoded, max_length, with_ids)
                at += len(texts)

    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id {named.schema['doc_id'].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long"
    rows = named.mapInArrow(cut, schema + (", input_ids array<int>" if with_ids else ""))
    return rows.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        *(["input_ids"] if with_ids else []),
    )


def write_length_buckets(sequences: DataFrame, path: str) -> None:
    """Store sequences in one folder per length, from which batches need no padding."""
    sequences.write.partitionBy("length").parquet(path)


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of the documents lies in the training sequences."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, default_tokenizer(RANK_FILE), with_ids=False)
