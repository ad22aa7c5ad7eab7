"""Similarity join of texts on word shingles by recursive splitting on sampled shared tokens.

Two texts are similar when the Jaccard similarity of their sets of five-word shingles is
0.8 or more.

1. Equal texts fold into one node.
2. In each run, a node follows a path: at every level a random order of all shingles is
   drawn and the node moves on with its first shingle. Two texts of similarity s stay
   together at a level with probability s. A bucket is split further only while it is
   large, and runs repeat until a pair at the threshold is missed with a probability of at
   most 1 - recall even at the deepest level.
3. Small buckets are compared by brute force on the sampled shingles, with a wide margin.
   Buckets still large at the deepest level are compared block by block, so none is skipped.
4. Groups of candidates are compared exactly on their whole shingle sets. Links are counted
   where they are found; pairs are never written out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.components import connected_components
from flowlens.llm.exact_dedup import drop_marked, whole_text
from flowlens.llm.tables import read_table, small_side, write_and_read
from flowlens.session import new_run_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# Levels a bucket can be split over, and the chance to find a pair at the threshold.
LEVELS = 3
RECALL = 0.9999

# Largest bucket that is compared as a whole.
BUCKET_ROWS = 512

# Share of equal sampled shingles from which a pair is compared exactly. With 39 samples, a
# pair at the threshold falls below it about once in a million times.
CANDIDATE_SHARE = 0.5

# Shingles hashed at once, which bounds memory for very long texts.
_BLOCK = 1 << 15
_RANDOM = np.random.default_rng(20240607)
_WORD_WEIGHTS = _RANDOM.integers(1, 1 << 63, SHINGLE_WORDS, np.uint64) | np.uint64(1)


def runs_needed(similarity: float = SIMILARITY, levels: int = LEVELS, recall: float = RECALL) -> int:
    """Runs after which a pair of that similarity was together in a deepest bucket."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**levels))


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the runs of five words of a text, in order; of all its words if it has fewer.

    Words are separated by ASCII white space and compared as they are.
    """
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").split()
    if not words:
        return np.array([], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    count = len(words) - width + 1
    mixed = np.full(count, width, np.uint64)
    for k in range(width):
        mixed += hashes[k : k + count] * _WORD_WEIGHTS[k]
    return mixed ^ (mixed >> np.uint64(29))


def sampled_shingles(text: Column | str, samples: int) -> Column:
    """The first shingle of a text under each of ``samples`` random orders; null without words."""
    random = np.random.default_rng(samples)
    masks = random.integers(0, 1 << 63, (samples, 1), np.uint64)
    factors = random.integers(1, 1 << 63, (samples, 1), np.uint64) | np.uint64(1)

    @F.arrow_udf("array<bigint>")
    def sample(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for value in batch:
                own = shingles(value.as_py())
                lows = [
                    ((own[at : at + _BLOCK] ^ masks) * factors).min(axis=1) for at in range(0, len(own), _BLOCK)
                ]
                rows.append(np.minimum.reduce(lows).view(np.int64) if lows else None)
            yield pa.array(rows, pa.list_(pa.int64()))

    return sample(text)


def distinct_texts(docs: DataFrame, id_col: str, text_col: str, samples: int) -> tuple[DataFrame, DataFrame]:
    """Every row with the digest of its text, and one node per distinct text with its samples."""
    path = new_run_dir(docs.sparkSession, "near-duplicates")
    text = whole_text(text_col)
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.xxhash64(text).alias("text_check"),
        sampled_shingles(text_col, samples).alias("samples"),
    )
    rows = write_and_read(rows, f"{path}/rows")
    nodes = (
        rows.groupBy("digest")
        .agg(F.max("doc_id").alias("top_id"), F.count("*").alias("n_copies"), F.max("samples").alias("samples"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    return rows.select("doc_id", "digest", "text_check"), write_and_read(nodes, f"{path}/nodes")


def split_buckets(nodes: DataFrame, runs: int, levels: int = LEVELS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Buckets of nodes that share their path, split while they are large.

    Returns node, bucket and n_rows of the bucket. Nodes alone in a bucket are left out.
    """
    path = new_run_dir(nodes.sparkSession, "buckets")

    def keys(run: int) -> Column:
        sampled = [F.element_at("samples", run * levels + level + 1) for level in range(levels)]
        return F.struct(
            *[F.xxhash64(F.lit(run), *sampled[: level + 1]).alias(f"key_{level}") for level in range(levels)]
        )

    open_rows = nodes.filter("samples IS NOT NULL").select("node", F.inline(F.array(*[keys(r) for r in range(runs)])))
    leaves = []
    for level in range(levels):
        key = f"key_{level}"
        sizes = open_rows.groupBy(key).agg(F.count("*").alias("n_rows")).filter("n_rows > 1")
        shared = write_and_read(open_rows.join(sizes, key), f"{path}/level-{level}")
        leaf = F.lit(True) if level == levels - 1 else F.col("n_rows") <= bucket_rows
        leaves.append(shared.filter(leaf).select("node", F.col(key).alias("bucket"), "n_rows"))
        open_rows = shared.filter(~leaf).drop("n_rows")
    joined = leaves[0]
    for leaf_rows in leaves[1:]:
        joined = joined.union(leaf_rows)
    return joined


def in_blocks(rows: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Deal each bucket into blocks and every pair of blocks to a group of its own.

    A group holds at most about ``bucket_rows`` rows, and every pair of rows of a bucket
    meets in exactly one group: in (i, i) within block i, in (i, j) across the two blocks.
    Adds first, second (the blocks of the group) and block (that of the row).
    """
    blocks = F.ceil(2 * F.col("n_rows") / bucket_rows)
    blocks = F.when(F.col("n_rows") <= bucket_rows, 1).otherwise(blocks).cast("int")
    dealt = rows.withColumn("n_blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks").cast("int"))
    return (
        dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumn("first", F.least("block", "other"))
        .withColumn("second", F.greatest("block", "other"))
        .drop("other", "n_blocks", "n_rows")
    )


def whole_groups(batches: Iterable[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no group of equal keys is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.zeros(batch.num_rows, bool)
        for name in key:
            values = batch.column(name).to_numpy(zero_copy_only=False)
            new[1:] |= values[1:] != values[:-1]
            if held:
                new[0] |= values[0] != held[-1].column(name)[-1].as_py()
        starts = np.flatnonzero(new)
        if len(starts):
            if held or starts[-1]:
                yield pa.Table.from_batches([*held, batch.slice(0, starts[-1])])
            held, batch = [], batch.slice(starts[-1])
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def by_group(rows: DataFrame, key: list[str], work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``work`` over tables of whole groups; groups must be of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, key):
            yield from work(table).to_batches()

    return rows.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, schema)


def lowest_labels(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For each of n rows, the lowest row it is linked to, directly or through others."""
    labels = np.arange(n)
    while len(left):
        low = np.minimum(labels[left], labels[right])
        before = labels.copy()
        np.minimum.at(labels, left, low)
        np.minimum.at(labels, right, low)
        labels = labels[labels]
        if (labels == before).all():
            break
    return labels


def _edges(nodes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    linked = labels != np.arange(len(labels))
    return nodes[linked], nodes[labels[linked]]


def _candidate_edges(table: pa.Table) -> pa.Table:
    """Compare the sampled shingles of all rows of each bucket."""
    nodes = table["node"].to_numpy()
    group = np.cumsum(_starts(table, ["bucket", "first", "second"]))
    samples = table["samples"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    left, right = [], []
    for apart in range(1, len(nodes)):
        at = np.flatnonzero(group[apart:] == group[:-apart])
        if not len(at):
            break
        alike = (samples[at] == samples[at + apart]).mean(axis=1) >= CANDIDATE_SHARE
        left.append(at[alike])
        right.append(at[alike] + apart)
    none = np.array([], np.int64)
    labels = lowest_labels(np.concatenate([none, *left]), np.concatenate([none, *right]), len(nodes))
    a, b = _edges(nodes, labels)
    return pa.table({"a": a, "b": b})


def _starts(table: pa.Table, key: list[str]) -> np.ndarray:
    new = np.ones(len(table), bool)
    new[1:] = False
    for name in key:
        values = table[name].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return new


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shared elements of every two sorted sets."""
    sizes = [len(own) for own in sets]
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[sizes[0], both], [both, sizes[1]]])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = uses[column] > 1  # an element of one set is shared by none
    _, column = np.unique(column[common], return_inverse=True)
    row, counts = row[common], np.zeros((len(sets), len(sets)), np.float64)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [at, at + width]))
        marks = np.zeros((len(sets), width), np.float32)
        marks[row[part], column[part] - at] = 1
        counts += marks @ marks.T
    counts = np.rint(counts).astype(np.int64)
    np.fill_diagonal(counts, sizes)
    return counts


def _exact_links(similarity: float) -> Callable[[pa.Table], pa.Table]:
    def links(table: pa.Table) -> pa.Table:
        """Links of each row within its group, and edges that join the linked rows."""
        cuts = np.flatnonzero(_starts(table, ["component", "first", "second"]))
        found: dict[str, list] = {"node": [], "linked_to": [], "n_links": []}
        for start, end in zip(cuts, [*cuts[1:], len(table)]):
            group = table.slice(start, end - start)
            nodes, once = np.unique(group["node"].to_numpy(), return_index=True)
            if len(nodes) < 2:
                continue
            block = group["block"].to_numpy()[once]
            column = group["shingles"].combine_chunks()
            sets = [column[int(i)].values.to_numpy().view(np.uint64) for i in once]
            shared, sizes = shared_counts(sets), np.array([len(own) for own in sets])
            alike = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-9
            np.fill_diagonal(alike, False)
            if group["first"][0].as_py() != group["second"][0].as_py():
                alike &= block[:, None] != block
            labels = lowest_labels(*np.nonzero(alike), len(nodes))
            linked = alike.any(axis=1)
            found["node"].append(nodes[linked])
            found["linked_to"].append(nodes[labels][linked])
            found["n_links"].append(alike.sum(axis=1)[linked])
        none = np.array([], np.int64)
        return pa.table({name: np.concatenate([none, *parts]) for name, parts in found.items()})

    return links


def shingle_set(text: Column | str) -> Column:
    """The distinct shingles of a text, sorted."""

    @F.arrow_udf("array<bigint>")
    def distinct(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([np.unique(shingles(v.as_py())).view(np.int64) for v in batch], pa.list_(pa.int64()))

    return distinct(text)


def near_duplicate_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
    recall: float = RECALL,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Group documents whose texts are linked by similarity, directly or through others.

    Returns one row per row of ``docs``: doc_id, class_id (the largest doc_id of its
    class), n_links (other distinct texts that are similar to this one), n_copies (rows
    with this very text) and text_check (a 64-bit hash of the text). Equal texts
    are one class, among them missing and empty ones; a text of white space alone is
    similar only to itself. Rows without an id take part and get the class of their text.
    An empty table gives no rows, and other columns are not read.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "near-duplicate-links")
    runs = runs_needed(similarity, LEVELS, recall)
    rows, nodes = distinct_texts(docs, id_col, text_col, runs * LEVELS)

    buckets = in_blocks(split_buckets(nodes, runs, LEVELS, bucket_rows), bucket_rows)
    compared = by_group(
        buckets.join(nodes.select("node", "samples"), "node").select("bucket", "first", "second", "node", "samples"),
        ["bucket", "first", "second"],
        _candidate_edges,
        "a bigint, b bigint",
    )
    candidates = write_and_read(connected_components(compared), f"{path}/candidates")

    sizes = candidates.groupBy("component").agg(F.count("*").alias("n_rows"))
    wanted = candidates.join(sizes, "component").join(nodes.select("node", "digest", "top_id"), "node")
    wanted = small_side(write_and_read(wanted, f"{path}/wanted"), 80)
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    texts = texts.join(
        wanted,
        (F.unhex(F.sha2("text", 256)) == F.col("digest")) & F.col("doc_id").eqNullSafe(F.col("top_id")),
    ).select("component", "n_rows", "node", shingle_set("text").alias("shingles"))
    links = by_group(
        in_blocks(texts, bucket_rows),
        ["component", "first", "second"],
        _exact_links(similarity),
        "node bigint, linked_to bigint, n_links bigint",
    )
    links = write_and_read(links, f"{path}/links")

    classes = connected_components(links.select(F.col("node").alias("a"), F.col("linked_to").alias("b")))
    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    named = (
        nodes.select("node", "digest", "top_id", "n_copies")
        .join(classes, "node", "left")
        .join(counts, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    top = named.groupBy("component").agg(F.max("top_id").alias("class_id"))
    named = named.join(top, "component").select(
        "digest", "class_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "n_copies"
    )
    return rows.join(named, "digest").select("doc_id", "class_id", "n_links", "n_copies", "text_check")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one of each class, with all their columns.

    The row with the class's largest id stays. Copies of a text that repeat that id stay
    with it, so remove exact duplicates first.
    """
    classes = near_duplicate_classes(docs, id_col, text_col)
    dropped = classes.filter(~F.col("doc_id").eqNullSafe(F.col("class_id"))).select(
        F.col("doc_id").alias("dropped_id"), F.col("text_check").alias("dropped_check")
    )
    dropped = write_and_read(dropped.distinct(), new_run_dir(docs.sparkSession, "near-duplicates-dropped"))
    return drop_marked(docs, dropped, id_col, text_col)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near duplicates and its number of links."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).drop("text_check")
