"""Approximate nearest neighbours with a forest of random-projection trees.

Every shard of the table indexes all its rows in several trees. A tree halves its rows by
their projection on a random direction, again and again. A query walks all trees through one
shared queue: the leaf that is nearest to it, by how far the splits on the way lie on the
query's other side, comes first, whichever tree holds it. The rows of the leaves taken
from the queue are candidates, and their exact scores decide.

How many leaves are taken is measured in every shard: rows of the shard serve as trial queries, and
as many leaves are searched as hold the wanted share of their true neighbours. Data without
structure thus cost more, but recall holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowlens.llm.tables import read_table
from flowlens.llm.vectors import Search, first_of_each_id, is_usable, matrix, search_shards, unique_ids

NEIGHBOURS = 20
TREES = 8
LEAF_ROWS = 64

# Trial queries of a shard, and the share of their neighbours that must be found.
TRIALS = 100
RECALL = 0.97

# Cells of the tables that are held at once while a batch is searched.
CELLS = 4_000_000


class Forest:
    """Random-projection trees over the rows of a matrix, for the largest inner products."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, seed: int = 0) -> None:
        # One more component gives all rows the same length, so that the largest inner
        # product is also the smallest angle.
        self.scale = max(float(np.abs(rows).max(initial=0)), 1e-300)
        scaled = (rows / self.scale).astype(np.float32)
        lengths = np.einsum("ij,ij->i", scaled, scaled)
        points = np.column_stack([scaled, np.sqrt(lengths.max(initial=0) - lengths)])
        depth = max(0, int(np.ceil(np.log2(max(len(rows), 1) / LEAF_ROWS))))
        random = np.random.default_rng(seed)
        grown = [_grow(points, depth, random) for _ in range(trees)]
        self.splits = [splits for splits, _, _ in grown]
        self.members = [members[start:end] for _, members, edges in grown for start, end in zip(edges, edges[1:])]
        self.leaf_of = np.empty((trees, len(rows)), np.int64)
        for tree, (_, members, edges) in enumerate(grown):
            self.leaf_of[tree, members] = np.repeat(np.arange(len(edges) - 1), np.diff(edges)) + tree * (len(edges) - 1)

    def distances(self, queries: np.ndarray) -> np.ndarray:
        """How far every leaf of every tree is from each query."""
        queries = queries / np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-300)
        queries = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
        found = []
        for splits in self.splits:
            far = np.zeros((len(queries), 1), np.float32)
            for directions, middles in splits:
                side = queries @ directions.T - middles
                low, high = np.maximum(side, 0) ** 2, np.minimum(side, 0) ** 2
                far = np.stack([far + low, far + high], axis=2).reshape(len(queries), -1)
            found.append(far)
        return np.concatenate(found, axis=1)


def _grow(points: np.ndarray, depth: int, random: np.random.Generator) -> tuple[list, np.ndarray, np.ndarray]:
    """Splits level by level, the rows in order of their leaves, and the edges of the leaves."""
    order, edges, splits = np.arange(len(points)), np.array([0, len(points)]), []
    for _ in range(depth):
        directions = random.normal(size=(len(edges) - 1, points.shape[1])).astype(np.float32)
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        node = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        along = np.empty(len(points), np.float32)
        for start in range(0, len(points), 65_536):
            part = slice(start, start + 65_536)
            along[part] = np.einsum("ij,ij->i", points[order[part]], directions[node[part]])
        by_side = np.lexsort((along, node))
        order, along = order[by_side], along[by_side]
        middle = (edges[:-1] + edges[1:]) // 2
        splits.append((directions, along[middle]))
        edges = np.append(np.column_stack([edges[:-1], middle]).ravel(), edges[-1])
    return splits, order, edges


def _leaves_to_search(forest: Forest, rows: np.ndarray, k: int, recall: float) -> int:
    """Leaves that hold the wanted share of the neighbours of trial queries."""
    trials = np.random.default_rng(1).permutation(len(rows))[:TRIALS]
    needed = []
    for trial in trials:
        scores = rows @ rows[trial]
        scores[trial] = -np.inf
        near = np.argpartition(-scores, min(k, len(rows) - 1))[:k]
        rank = np.empty(len(forest.members), np.int64)
        rank[np.argsort(forest.distances(rows[trial][None])[0])] = np.arange(len(rank))
        needed.append(rank[forest.leaf_of[:, near]].min(axis=0))
    return int(np.quantile(np.concatenate(needed), recall, method="higher")) + 1 if needed else 1


def _searcher(k: int, recall: float):
    def prepare(table: pa.Table) -> Search:
        table = first_of_each_id(table)
        ids, rows = table["id"].to_numpy(), matrix(table).astype(np.float64)
        forest = Forest(rows)
        leaves = min(_leaves_to_search(forest, rows, k, recall), len(forest.members))

        def search(asked: pa.Table) -> Iterator[pa.RecordBatch]:
            queries, query_ids = matrix(asked).astype(np.float64), asked["id"].to_numpy()
            step = max(1, CELLS // len(forest.members))
            found = []
            for start in range(0, len(queries), step):
                some = queries[start : start + step]
                nearest = np.argpartition(forest.distances(some), leaves - 1, axis=1)[:, :leaves]
                for query, own, taken in zip(some, query_ids[start:], nearest):
                    seen = np.zeros(len(rows), bool)
                    seen[np.concatenate([forest.members[leaf] for leaf in taken])] = True
                    seen[np.searchsorted(ids, own) % len(ids)] &= ids[np.searchsorted(ids, own) % len(ids)] != own
                    found.append(_best(ids, rows, query, np.flatnonzero(seen), k))
            yield pa.record_batch(
                {
                    "query_id": pa.array(query_ids),
                    "vec_ids": pa.array([near for near, _ in found], pa.list_(pa.int64())),
                    "scores": pa.array([scores for _, scores in found], pa.list_(pa.float64())),
                }
            )

        return search

    return prepare


def _best(ids: np.ndarray, rows: np.ndarray, query: np.ndarray, candidates: np.ndarray, k: int) -> tuple:
    """Ids and scores of the best candidates, best first, ties to the smaller id."""
    scores = rows[candidates] @ query
    if len(candidates) > k:
        kth = np.partition(scores, len(scores) - k)[len(scores) - k]
        candidates = candidates[scores >= kth - 1e-9 * max(1.0, abs(kth))]
    # Summed alike for each row, so that equal vectors have equal scores.
    scores = (rows[candidates] * query).sum(axis=1)
    order = np.lexsort((ids[candidates], -scores))[:k]
    return ids[candidates][order], scores[order]


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """The ``k`` rows with the largest inner product with each query, found approximately.

    Both tables have the columns id (bigint) and vector (array of numbers); a query's own
    row, which has its id, is not among its neighbours. Scores are exact, in double
    precision. Fewer rows than ``k`` are all found.

    Rows without an id and vectors that are missing, zero or hold a missing or infinite
    component take no part. Of rows sharing an id the greatest vector counts. Shorter
    vectors are filled up with zeros. Empty tables give no rows.

    Returns query_id, rank (from 1, ties to the smaller id), vec_id and score.
    """
    takes_part = F.col("id").isNotNull() & is_usable("vector") & F.exists("vector", lambda x: x != 0)
    rows, queries = (table.select("id", "vector").filter(takes_part) for table in (rows, queries))
    schema = "query_id bigint, vec_ids array<bigint>, scores array<double>"
    found = search_shards(rows, unique_ids(queries), _searcher(k, recall), schema)
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("vec_id"))
    return (
        found.select("query_id", F.inline(F.arrays_zip(F.col("vec_ids").alias("vec_id"), F.col("scores").alias("score"))))
        .withColumn("rank", F.row_number().over(best_first))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours of every twentieth row of the embeddings table among all its rows."""
    rows = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_neighbours(rows, rows.filter("id % 20 = 0"))
