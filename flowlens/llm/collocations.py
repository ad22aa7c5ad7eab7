"""Phrases whose words occur together more often than their parts suggest.

Every prefix keys a counter of the words that follow it (a stripe). Tasks build the stripes
of their texts, and stripes of one prefix are merged entry by entry. The merged counters give
all that scoring needs: how often a phrase occurs (the entry of its last word), how often its
parts do (entries of shorter prefixes), how many words there are (the total of the empty
prefix), and the most frequent phrase around another one (the largest entry that extends it).

Most phrases are rare, and their entries would only be moved to be dropped. So phrases are
first counted by hash, one word longer in each pass over the texts. A phrase can only be frequent if
the phrase without its last word and the one without its first word are, so each pass counts
only extensions of frequent phrases. Tasks know these from a bitmap of bounded size. Phrases
that share a hash or a bit add work, but none is lost, and the counters decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowlens.llm.tables import read_table, small_side, write_and_read
from flowlens.session import new_run_dir

MIN_COUNT = 30
LONGEST = 4
PER_LANG = 2000

# A phrase with a share of at least 80 of 100 inside one longer phrase is left out.
SUBSUMED_PERCENT = 80

# Texts are counted in slices of about so many bytes, which bounds a task's memory.
SLICE_BYTES = 8 << 20

# Bits of the bitmap of frequent phrases: so many per phrase, within these limits.
BITS_PER_PHRASE, FEWEST_BITS, MOST_BITS = 32, 1 << 15, 1 << 27

_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BREAKS = b".,;:!?\x0b\x0c\r"
# Lower case; one mark between pieces, one between words. All bytes concerned are ASCII.
_PLAIN = bytes.maketrans(_CAPITALS + _BREAKS + b"\t", _CAPITALS.lower() + b"\n" * len(_BREAKS) + b" ")

MapBatches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def text_slices(rows: Iterable[tuple[str, str]], size: int = SLICE_BYTES) -> Iterator[tuple[str, bytes]]:
    """Plain texts of one language each, together about ``size`` bytes; pieces stay whole."""
    held: dict[str, list[bytes]] = {}
    total = 0
    for lang, text in rows:
        plain = memoryview(text.encode("utf-8", "surrogatepass").translate(_PLAIN))
        start = 0
        while len(plain) - start > size:
            end = bytes(plain[start : start + size]).rfind(b"\n")
            if end < 0:
                end = bytes(plain[start:]).find(b"\n")
            if end < 0:
                break
            yield lang, bytes(plain[start : start + end])
            start += end + 1
        held.setdefault(lang, []).append(bytes(plain[start:]))
        total += len(plain) - start
        if total >= size:
            yield from ((key, b"\n".join(parts)) for key, parts in held.items())
            held, total = {}, 0
    yield from ((key, b"\n".join(parts)) for key, parts in held.items())


def split_words(plain: bytes) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of a plain text, each distinct one stored once, and the piece of each."""
    data = np.frombuffer(plain, np.uint8)
    in_word = (data != 32) & (data != 10)
    edges = np.diff(in_word.view(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[in_word])]
    words = pa.Array.from_buffers(pa.large_string(), len(starts), buffers)
    piece = np.cumsum(data == 10, dtype=np.int32)[starts]
    return words.dictionary_encode(), piece


def _mix(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    phrase = (phrase ^ (phrase >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (phrase + word) * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ (mixed >> np.uint64(32))


def _has_bit(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    slot = bits & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


class Phrases(NamedTuple):
    """Distinct phrases of one length in a text: where each starts first, how often it occurs,
    which shorter phrase its words but the last make, and a hash."""

    length: int
    first: np.ndarray
    counts: np.ndarray
    prefix: np.ndarray
    bits: np.ndarray

    def take(self, chosen: np.ndarray) -> Phrases:
        return Phrases(self.length, *(column[chosen] for column in self[1:]))


def phrases_by_length(
    lang: str, words: pa.DictionaryArray, piece: np.ndarray, frequent: list[np.ndarray]
) -> Iterator[Phrases]:
    """Phrases of one word, of two words and so on, while all shorter parts may be frequent.

    ``frequent`` holds a bitmap of frequent phrases for each length but the last.
    """
    import xxhash

    code, vocabulary = words.indices.to_numpy().astype(np.int64), words.dictionary
    n = len(code)
    seed = xxhash.xxh3_64_intdigest(lang.encode())
    distinct = vocabulary.cast(pa.large_binary()).to_pylist()
    word_bits = np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in distinct), np.uint64, len(distinct))
    first = np.empty(len(distinct), np.int64)
    first[code[::-1]] = np.arange(n)[::-1]
    found = Phrases(1, first, np.bincount(code, minlength=len(distinct)), np.zeros(len(distinct), np.int64), word_bits)
    yield found
    # The number of the phrase that starts at each word, or -1.
    phrase_at = code
    for length, bitmap in enumerate(frequent, start=2):
        known = np.append(_has_bit(bitmap, found.bits), False)
        phrase_at = np.where(known[phrase_at], phrase_at, -1)
        whole, rest = phrase_at[: n - length + 1], phrase_at[1 : n - length + 2]
        at = np.flatnonzero((whole >= 0) & (rest >= 0) & (piece[: n - length + 1] == piece[length - 1 :]))
        if not len(at):
            return
        pairs, where, inverse, counts = np.unique(
            whole[at] * len(found.bits) + rest[at], return_index=True, return_inverse=True, return_counts=True
        )
        prefix, first = pairs // len(found.bits), at[where]
        bits = _mix(found.bits[prefix], word_bits[code[first + length - 1]])
        found = Phrases(length, first, counts, prefix, bits)
        yield found
        phrase_at = np.full(n, -1)
        phrase_at[at] = inverse


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.DictionaryArray, np.ndarray]]:
    texts = ((lang.as_py(), text.as_py()) for batch in batches for lang, text in zip(batch["lang"], batch["text"]))
    for lang, plain in text_slices(texts):
        words, piece = split_words(plain)
        if len(words):
            yield lang, words, piece


def _hash_counter(length: int, frequent: list[np.ndarray]) -> MapBatches:
    """Counts the phrases of one length by their hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, piece in _rows(batches):
            for found in phrases_by_length(lang, words, piece, frequent):
                if found.length == length:
                    yield pa.record_batch({"bits": found.bits.view(np.int64), "n": found.counts.astype(np.int64)})

    return count


def _stripe_builder(frequent: list[np.ndarray]) -> MapBatches:
    """Builds next-word counters of all prefixes, for phrases that may be frequent.

    The counter of the empty prefix has an entry without a word: the number of all words.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, piece in _rows(batches):
            yield _stripes(lang, pa.array([""]), [0, 1], pa.array([None], pa.string()), np.array([len(words)]))
            for found, bitmap in zip(phrases_by_length(lang, words, piece, frequent[:-1]), frequent):
                found = found.take(_has_bit(bitmap, found.bits))
                if not len(found.first):
                    break
                edges = np.flatnonzero(np.diff(found.prefix, prepend=-1))
                before = [_words_at(words, found.first[edges] + k) for k in range(found.length - 1)]
                prefixes = pc.binary_join_element_wise(*before, " ") if before else pa.array([""])
                following = _words_at(words, found.first + found.length - 1)
                yield _stripes(lang, prefixes, np.append(edges, len(following)), following, found.counts)

    return build


def _words_at(words: pa.DictionaryArray, at: np.ndarray) -> pa.Array:
    return words.dictionary.take(words.indices.take(pa.array(at))).cast(pa.string())


def _stripes(lang: str, prefixes: pa.Array, edges: Iterable[int], following: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    offsets = pa.array(edges, pa.int32())
    return pa.record_batch(
        {
            "lang": pa.array([lang] * len(prefixes)),
            "prefix": prefixes,
            "next": pa.ListArray.from_arrays(offsets, following),
            "n": pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64())),
        }
    )


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """Bitmap of stored hashes, of at most ``MOST_BITS`` bits however many there are."""
    wanted = max(FEWEST_BITS, min(MOST_BITS, hashes.count() * BITS_PER_PHRASE))
    size = 1 << (wanted - 1).bit_length()
    slot = F.col("bits").bitwiseAND(size - 1) + 1
    parts = (
        hashes.groupBy(F.bitmap_bucket_number(slot).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bitmap"))
        .collect()
    )
    bitmap = np.zeros(size // 8, np.uint8)
    for part, piece in parts:
        bitmap[(part - 1) * len(piece) : part * len(piece)] = np.frombuffer(piece, np.uint8)
    return bitmap


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST) -> DataFrame:
    """Phrases of up to ``longest`` words that occur ``min_count`` times or more in a language.

    ``docs`` has the columns text and lang. Returns lang, phrase, n_words and n. The row
    without a phrase, of 0 words, holds the number of all words of the language.
    """
    path = new_run_dir(docs.sparkSession, "phrases")
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    frequent: list[np.ndarray] = []
    for length in range(1, longest + 1):
        hashes = texts.mapInArrow(_hash_counter(length, frequent), "bits bigint, n bigint")
        often = hashes.groupBy("bits").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
        frequent.append(_bitmap(write_and_read(often.select("bits"), f"{path}/hashes-{length}")))
    counters = texts.mapInArrow(
        _stripe_builder(frequent), "lang string, prefix string, next array<string>, n array<bigint>"
    )
    # Merging entry by entry spreads a common prefix with very many next words over tasks.
    merged = (
        counters.select("lang", "prefix", F.inline(F.arrays_zip("next", "n")))
        .groupBy("lang", "prefix", "next")
        .agg(F.sum("n").alias("n"))
        .filter((F.col("n") >= min_count) | F.col("next").isNull())
    )
    phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    n_words = F.coalesce(F.size(F.split("phrase", " ")), F.lit(0))
    found = merged.select("lang", phrase.alias("phrase"), "n").withColumn("n_words", F.greatest(n_words, F.lit(0)))
    return write_and_read(found, f"{path}/phrases")


def _weakest_cuts(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """Each candidate's lowest score over the places where it can be cut in two."""
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k")).select(
        "lang",
        "phrase",
        "k",
        F.col("n").alias("a"),
        F.expr("substring_index(phrase, ' ', k)").alias("left_part"),
        F.expr("substring_index(phrase, ' ', k - n_words)").alias("right_part"),
    )
    left = known.select("lang", F.col("phrase").alias("left_part"), F.col("n").alias("l"))
    right = known.select("lang", F.col("phrase").alias("right_part"), F.col("n").alias("r"))
    # Wide decimals keep the products and the sum exact.
    score = F.expr("(2000000BD * cast(a AS decimal(19,0))) div (cast(l AS decimal(19,0)) + cast(r AS decimal(19,0)))")
    return (
        cuts.join(small_side(left, 80), ["lang", "left_part"])
        .join(small_side(right, 80), ["lang", "right_part"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )


def _largest_extensions(phrases: DataFrame) -> DataFrame:
    """How often the most frequent phrase with one word more, before or after, occurs."""
    without_last = F.expr("substring_index(phrase, ' ', n_words - 1)")
    without_first = F.expr("substring_index(phrase, ' ', 1 - n_words)")
    return (
        phrases.filter("n_words > 2")
        .select("lang", "n", F.explode(F.array(without_last, without_first)).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("n").alias("longer"))
    )


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, per_lang: int = PER_LANG, longest: int = LONGEST
) -> DataFrame:
    """The ``per_lang`` strongest phrases of 2 to ``longest`` words of each language.

    Words are separated by spaces and tabs, in lower case (A to Z); phrases never cross
    punctuation or line ends. A phrase that occurs ``a`` times, cut into parts that occur
    ``l`` and ``r`` times, scores floor(2000000 a / (l + r)); its weakest cut counts, the
    first of equal ones. Phrases that mostly occur inside one longer phrase are left out.

    A missing text is empty and a missing language is ``und``. Repeated rows count each
    time. A table without frequent phrases gives no rows. Other columns are not read.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score.
    """
    known = frequent_phrases(docs, min_count, longest)
    phrases = known.filter("n_words > 0")
    scored = _weakest_cuts(phrases.filter("n_words > 1"), phrases)
    own = F.expr(
        f"100BD * cast(coalesce(longer, 0) AS decimal(19,0)) < {SUBSUMED_PERCENT}BD * cast(a AS decimal(19,0))"
    )
    kept = scored.join(_largest_extensions(phrases), ["lang", "phrase"], "left").filter(own).drop("longer")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language's phrases are ranked in groups first, so that no task sorts them all.
    group = F.pmod(F.xxhash64("phrase"), F.lit(64))
    in_group = F.row_number().over(Window.partitionBy("lang", group).orderBy(*best))
    ranked = (
        kept.withColumn("rank", in_group)
        .filter(F.col("rank") <= per_lang)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
        .filter(F.col("rank") <= per_lang)
    )
    totals = known.filter("n_words = 0").select("lang", F.col("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language of the documents table."""
    return collocations(read_table(spark, data_dir, "documents"))
