"""Whole reports over a stored table, column by column, against direct computations."""

from __future__ import annotations

import hashlib
import re
import struct
import zlib
from collections import defaultdict

import pytest
import tiktoken
from tokenizers import Tokenizer

from flowlens.llm import byte_bpe, packing, secret_scan, token_counts
from tests.llm.rows import ODD_TEXTS, documents, prose

# Made-up credentials between odd characters, some too short to count.
SECRETS = [
    "é\U0001f600 Password = 'hunter2hunter2' and token:abc, API-KEY api_key=\"Zz9+/_.=-\"",
    "AKIA" + "Q7" * 8 + " AKIA" + "Q7" * 7 + " akia" + "q7" * 8,
    "deadbeef" * 3 + " " + "deadbeef" * 2 + " secret: " + "0a" * 14 + " passwd=" + "AKIA" + "B2" * 9,
]
TEXTS = [*ODD_TEXTS, *SECRETS, prose(300, 5) + " " + SECRETS[0], SECRETS[1]]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Folder with a documents table, and its texts by id."""
    root = str(tmp_path_factory.mktemp("reports"))
    documents(spark, TEXTS).write.parquet(f"{root}/documents.parquet")
    return root, {doc_id: text or "" for doc_id, text in enumerate(TEXTS)}


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _rows(report, *columns: str) -> dict[int, tuple]:
    rows = report.select("doc_id", *columns).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: tuple(row)[1:] for row in rows}


def test_token_counts(spark, stored):
    root, texts = stored
    library = Tokenizer.from_file(token_counts.default_tokenizer())
    wanted = {}
    for doc_id, text in texts.items():
        n = len(library.encode(text, add_special_tokens=False).ids)
        wanted[doc_id] = (len(text.encode()), n, n > 2048)
    assert _rows(token_counts.token_count_report(spark, root), "n_bytes", "n_tokens", "over_limit") == wanted


def test_byte_bpe(spark, stored):
    root, texts = stored
    ranks = byte_bpe.read_ranks(token_counts.default_tokenizer(byte_bpe.RANK_FILE))
    library = tiktoken.Encoding("public", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    wanted = {}
    for doc_id, text in texts.items():
        ids = library.encode_ordinary(text)
        wanted[doc_id] = (len(ids), _sha256(" ".join(map(str, ids)).encode()), _sha256(text.encode()))
    assert _rows(byte_bpe.byte_bpe_report(spark, root), "n_tokens", "ids_sha256", "decoded_sha256") == wanted


def test_packing(spark, stored):
    root, texts = stored
    library = Tokenizer.from_file(token_counts.default_tokenizer("byte_bpe_50k.json"))
    ids = {doc_id: [*library.encode(text, add_special_tokens=False).ids, 0] for doc_id, text in texts.items()}
    ends, sequences = defaultdict(list), defaultdict(list)
    for row in packing.packing_report(spark, root).collect():
        own = ids[row.doc_id][row.start : row.start + row.length]
        assert row.doc_tokens == len(ids[row.doc_id]) and len(own) == row.length
        assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{len(own)}I", *own))
        ends[row.doc_id].append((row.start, row.start + row.length))
        sequences[row.sequence_id].append((row.offset, row.offset + row.length))
    assert ends.keys() == ids.keys()
    for whole in [*ends.values(), *sequences.values()]:
        whole.sort()
        assert [start for start, _ in whole] == [0, *(end for _, end in whole[:-1])]
    assert all(whole[-1][1] == len(ids[doc_id]) for doc_id, whole in ends.items())
    assert all(whole[-1][1] <= 1024 for whole in sequences.values())


def test_secrets(spark, stored):
    root, texts = stored
    assign = r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""
    wanted = {}
    for doc_id, text in texts.items():
        found = [
            [m.span() for m in re.finditer(assign, text) if len(m[1]) >= 6],
            [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
            [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
        ]
        spans = sorted((start, kind, end) for kind, own in enumerate(found) for start, end in own)
        joined = ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in spans)
        wanted[doc_id] = (*map(len, found), _sha256(joined.encode()), joined)
    assert sum(map(sum, (row[:3] for row in wanted.values()))) >= 9
    got = _rows(secret_scan.secret_report(spark, root), "n_assign", "n_access", "n_hex", "base_sha256", "spans")
    assert got == wanted
