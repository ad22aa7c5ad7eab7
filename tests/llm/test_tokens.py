"""Token counts, byte-level BPE and packing against the public libraries."""

from __future__ import annotations

import random
import struct
import zlib
from collections import defaultdict

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flowlens.llm import byte_bpe, packing, token_counts
from tests.llm.rows import ODD_TEXTS, documents

RANKS = token_counts.default_tokenizer(byte_bpe.RANK_FILE)
WORDS = token_counts.default_tokenizer()


@pytest.fixture(scope="module")
def public_bpe():
    return tiktoken.Encoding(
        "public", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={}
    )


@pytest.fixture(scope="module")
def own_bpe():
    return byte_bpe.BytePairEncoder(RANKS)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(max_size=60), min_size=1, max_size=5))
def test_matrix_merges_equal_the_public_encoder(own_bpe, public_bpe, texts):
    assert [ids.tolist() for ids in own_bpe.encode(texts)] == [public_bpe.encode_ordinary(text) for text in texts]


def test_long_pieces_merge_alike(own_bpe, public_bpe):
    pick = random.Random(3)
    texts = ["".join(pick.choices("abt", k=n)) for n in (2, 511, 512, 513, 3000)] + ["\n" * 900, "ab" * 400]
    assert [ids.tolist() for ids in own_bpe.encode(texts)] == [public_bpe.encode_ordinary(text) for text in texts]


def test_ids_decode_to_the_text(spark, public_bpe):
    docs = documents(spark, ODD_TEXTS)
    ids = docs.select("text", byte_bpe.encode_text("text", RANKS).alias("ids"))
    for text, own, decoded in ids.select("text", "ids", byte_bpe.decode_ids("ids", RANKS)).collect():
        assert own == public_bpe.encode_ordinary(text or "")
        assert bytes(decoded) == (text or "").encode()


def test_token_counts_equal_the_library(spark):
    library = Tokenizer.from_file(WORDS)
    rows = documents(spark, ODD_TEXTS).select("text", token_counts.count_tokens("text", WORDS)).collect()
    assert len(rows) == len(ODD_TEXTS)
    for text, n in rows:
        assert n == len(library.encode(text or "", add_special_tokens=False).ids)


def test_piece_lengths():
    assert packing.piece_lengths(1) == [1]
    assert packing.piece_lengths(2048 + 5) == [1024, 1024, 4, 1]
    assert packing.piece_lengths(13, 4) == [4, 4, 4, 1]


def test_sequences_hold_every_token_once(spark):
    library = Tokenizer.from_file(token_counts.default_tokenizer("byte_bpe_50k.json"))
    pieces = defaultdict(list)
    rows = packing.pack_documents(documents(spark, ODD_TEXTS), RANKS).collect()
    for row in rows:
        assert row.offset == 0 and row.length == len(row.input_ids) and row.length & (row.length - 1) == 0
        assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{row.length}I", *row.input_ids))
        pieces[row.doc_id].append((row.start, row.input_ids, row.doc_tokens))
    assert len({row.sequence_id for row in rows}) == len(rows)
    for doc_id, text in enumerate(ODD_TEXTS):
        wanted = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted(pieces[doc_id])
        assert [token for _, ids, _ in own for token in ids] == wanted
        assert {total for _, _, total in own} == {len(wanted)}


def test_buckets_and_empty_tables(spark, scratch):
    docs = documents(spark, ["a b c", "d"])
    packing.write_length_buckets(packing.pack_documents(docs, RANKS), f"{scratch}/buckets")
    assert {row.length for row in spark.read.parquet(f"{scratch}/buckets").collect()} == {4, 2}
    empty = docs.limit(0)
    assert packing.pack_documents(empty, RANKS).count() == 0
    assert empty.select(byte_bpe.encode_text("text", RANKS), token_counts.count_tokens("text", WORDS)).count() == 0
