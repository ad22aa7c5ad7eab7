"""Byte-level BPE encoding and decoding on padded numpy matrices.

Texts are split by the vocabulary's pattern into pieces. Distinct pieces of similar
length form the rows of a matrix of token ids. In each round every row merges its
leftmost pair of lowest rank; pair ranks come from a hash table, merged columns are closed
up, and rows without a mergeable pair leave the matrix.
"""

from __future__ import annotations

import base64
import functools
import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.chunks import ChunkMemory, slices
from flowlens.llm.tables import read_table
from flowlens.llm.token_counts import default_tokenizer

RANK_FILE = "byte_bpe_50k.tiktoken"

# How texts are split into pieces before merging, as published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pieces above this many bytes are merged one by one with a heap: a matrix row would need
# a round for each of their merges.
LONGEST_ROW = 512

# Cells of one matrix, which bounds its memory.
MATRIX_CELLS = 500_000

_NO_RANK = np.int32(np.iinfo(np.int32).max)
_NO_KEY = np.uint64(np.iinfo(np.uint64).max)


class PairRanks:
    """Hash table from a pair of token ids to the rank (and id) of their merged token."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = {
            (ranks[token[:cut]] << 32) | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.by_pair = pairs
        bits = max(4, (4 * len(pairs)).bit_length())
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._keys = np.full(1 << bits, _NO_KEY, np.uint64)
        self._ranks = np.full(1 << bits, _NO_RANK, np.int32)
        keys, values = np.array(list(pairs), np.uint64), np.array(list(pairs.values()), np.int32)
        slots = self._slots(keys)
        while len(keys):  # place one key per free slot, move the others one slot on
            free = self._keys[slots] == _NO_KEY
            taken, first = np.unique(slots[free], return_index=True)
            chosen = np.flatnonzero(free)[first]
            self._keys[taken], self._ranks[taken] = keys[chosen], values[chosen]
            rest = np.ones(len(keys), bool)
            rest[chosen] = False
            keys, values, slots = keys[rest], values[rest], (slots[rest] + 1) & self._mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).astype(np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; the largest int32 where no token joins it or a side is padding."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint32)
        keys[(left < 0) | (right < 0)] = _NO_KEY
        slots = self._slots(keys)
        found = self._keys[slots]
        ranks = np.where(found == keys, self._ranks[slots], _NO_RANK)
        open_at = np.flatnonzero((found != keys) & (found != _NO_KEY) & (keys != _NO_KEY))
        while len(open_at):
            slots[open_at] = (slots[open_at] + 1) & self._mask
            found = self._keys[slots[open_at]]
            hit = found == keys[open_at]
            ranks[open_at[hit]] = self._ranks[slots[open_at[hit]]]
            open_at = open_at[~hit & (found != _NO_KEY)]
        return ranks


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with one base64 token and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class BytePairEncoder:
    """Encoder for one file of ranked tokens."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN) -> None:
        import regex

        ranks = read_ranks(path)
        self._pairs = PairRanks(ranks)
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self._split = regex.compile(pattern)
        self._chunks = ChunkMemory(self._encode_chunks)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        return [np.frombuffer(b"".join(ids), "<i4") for ids in self._chunks.look_up(texts)]

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        pieces = [self._split.findall(chunk) for chunk in chunks]
        distinct = list({piece for own in pieces for piece in own})
        encoded = dict(zip(distinct, self._merge([piece.encode() for piece in distinct])))
        return [b"".join(map(encoded.__getitem__, own)) for own in pieces]

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as little-endian 32-bit integers."""
        out: list[bytes] = [b""] * len(pieces)
        sizes = np.array([len(piece) for piece in pieces], np.int64)
        for row in np.flatnonzero(sizes > LONGEST_ROW):
            out[row] = self._merge_long(pieces[row])
        width = 1
        while width <= LONGEST_ROW:
            rows = np.flatnonzero((sizes <= width) & (sizes > width // 2))
            step = max(1, MATRIX_CELLS // width)
            for at in range(0, len(rows), step):
                self._merge_rows(pieces, rows[at : at + step], width, out)
            width *= 2
        return out

    def _merge_rows(self, pieces: list[bytes], rows: np.ndarray, width: int, out: list[bytes]) -> None:
        padded = np.frombuffer(b"".join(pieces[row].ljust(width, b"\0") for row in rows), np.uint8)
        ids = self._byte_ids[padded].reshape(len(rows), width)
        sizes = np.array([len(pieces[row]) for row in rows], np.int64)
        ids[np.arange(width) >= sizes[:, None]] = -1
        ranks = np.full((len(rows), width), _NO_RANK, np.int32)  # rank of the pair that starts at each column
        ranks[:, :-1] = self._pairs.look_up(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(rows), width - 1)
        while len(rows):
            at = ranks.argmin(axis=1)  # the leftmost of the lowest
            line = np.arange(len(rows))
            best = ranks[line, at]
            done = best == _NO_RANK
            if done.any():
                for row, own, size in zip(rows[done], ids[done], sizes[done]):
                    out[row] = own[:size].astype("<i4").tobytes()
                going = ~done
                rows, ids, ranks, sizes = rows[going], ids[going], ranks[going], sizes[going]
                at, best, line = at[going], best[going], np.arange(len(rows))
                if not len(rows):
                    return
            ids[line, at] = best  # a merged token's id is its rank
            # Close the gap that the right half of the pair leaves.
            source = np.arange(ids.shape[1] - 1)
            source = source + (source > at[:, None])
            ids, ranks = np.take_along_axis(ids, source, 1), np.take_along_axis(ranks, source, 1)
            sizes = sizes - 1
            if ids.shape[1] > sizes.max():
                ids, ranks = ids[:, : sizes.max()], ranks[:, : sizes.max()]
            ends = at + 1 < ids.shape[1]
            ranks[line[~ends], at[~ends]] = _NO_RANK
            ranks[line[ends], at[ends]] = self._pairs.look_up(ids[line[ends], at[ends]], ids[line[ends], at[ends] + 1])
            before = at > 0
            ranks[line[before], at[before] - 1] = self._pairs.look_up(
                ids[line[before], at[before] - 1], ids[line[before], at[before]]
            )

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one long piece, lowest rank first, leftmost among equals."""
        ids = self._byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        following, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        rank_of = self._pairs.by_pair
        heap = [
            (rank, at, ids[at], ids[at + 1])
            for at in range(len(ids) - 1)
            if (rank := rank_of.get(ids[at] << 32 | ids[at + 1])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, at, left, right = heapq.heappop(heap)
            after = following[at]
            if ids[at] != left or after >= len(ids) or ids[after] != right:
                continue  # one of the two was merged since
            ids[at], ids[after] = rank, -1
            following[at] = following[after]
            if following[at] < len(ids):
                before[following[at]] = at
            for start in (before[at], at):
                end = following[start] if start >= 0 else len(ids)
                if end < len(ids) and (new := rank_of.get(ids[start] << 32 | ids[end])) is not None:
                    heapq.heappush(heap, (new, start, ids[start], ids[end]))
        return np.array([i for i in ids if i >= 0], "<i4").tobytes()


@functools.lru_cache(maxsize=2)
def load_encoder(path: str) -> BytePairEncoder:
    return BytePairEncoder(path)


@functools.lru_cache(maxsize=2)
def load_tokens(path: str) -> list[bytes]:
    """The bytes of each token id."""
    ranks = read_ranks(path)
    return sorted(ranks, key=ranks.__getitem__)


def _as_lists(ids: list[np.ndarray]) -> pa.Array:
    values = np.concatenate([np.array([], np.int32), *ids])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(values, pa.int32()))


def encode_text(text: Column | str, rank_path: str) -> Column:
    """Array of the token ids of a text; empty where the text is missing or empty."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_encoder(rank_path)
        for batch in batches:
            ids = [own for part in slices(value.as_py() for value in batch) for own in encoder.encode(part)]
            yield _as_lists(ids)

    return encode(text)


def decode_all(rows: Iterable[np.ndarray | None], tokens: list[bytes]) -> pa.Array:
    """The bytes that each row of ids stands for."""
    return pa.array(
        [None if ids is None else b"".join(map(tokens.__getitem__, ids.tolist())) for ids in rows], pa.binary()
    )


def encode_and_decode(text: Column | str, rank_path: str) -> Column:
    """Struct of the token ids of a text and the bytes they decode to, in one pass."""

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, tokens = load_encoder(rank_path), load_tokens(rank_path)
        for batch in batches:
            ids = [own for part in slices(value.as_py() for value in batch) for own in encoder.encode(part)]
            yield pa.StructArray.from_arrays([_as_lists(ids), decode_all(ids, tokens)], ["ids", "decoded"])

    return both(text)


def decode_ids(ids: Column | str, rank_path: str) -> Column:
    """The bytes that an array of token ids stands for; missing ids give missing bytes."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = load_tokens(rank_path)
        for batch in batches:
            yield decode_all((value.values.to_numpy() if value.is_valid else None for value in batch), tokens)

    return decode(ids)


def byte_bpe_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text they decode to."""
    path = default_tokenizer(RANK_FILE)
    found = read_table(spark, data_dir, "documents").select("doc_id", encode_and_decode("text", path).alias("found"))
    return found.select("doc_id", "found.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
