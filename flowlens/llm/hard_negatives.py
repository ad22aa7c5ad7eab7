"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Uses Fagin's threshold algorithm. Every shard of the table sorts its rows by each dimension.
An anchor reads all these lists in parallel, from the high end where its own component is
positive and from the low end where it is negative, and scores each row it meets. A row not
yet met scores at most what the last entries read would score together, the threshold.
Reading stops once the threshold is strictly below the last score that each window asks for,
so results are exact, ties included.

Scores are integer inner products of components that are scaled and rounded down.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowlens.llm.vectors import Search, first_of_each_id, is_usable, matrix, search_shards, unique_ids

SCALE = 256
POSITIVES = 5
NEGATIVES = 5

# A negative scores at least so many hundredths of the positive, and at most as much as it.
NEAREST_PERCENT = 80

# Entries read from each list before the threshold is first checked; four times as many next.
FIRST_DEPTH = 32


class ScoreWindow(NamedTuple):
    """A request for the ``k`` best of some rows with scores from ``low`` to ``high``."""

    rows: np.ndarray
    low: float
    high: float
    k: int


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Components scaled and rounded down."""
    return np.floor(vectors.astype(np.float64) * scale)


class SortedLists:
    """The rows of a shard in the order of each dimension."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray) -> None:
        self.ids, self.rows = ids, rows
        self.largest = float(np.abs(rows).max(initial=0))
        self.order = np.argsort(rows, axis=0, kind="stable")

    def best(self, anchor: np.ndarray, windows: list[ScoreWindow]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores for each window, best first, ties to the smaller id."""
        n, dimensions = self.order.shape
        # Doubles hold whole numbers exactly up to 2^53, long doubles up to 2^63.
        exact = dimensions * self.largest * float(np.abs(anchor).max(initial=0)) < 2**53
        anchor = anchor.astype(np.float64 if exact else np.longdouble)
        up, down = np.flatnonzero(anchor >= 0), np.flatnonzero(anchor < 0)
        scores, met = np.zeros(n, anchor.dtype), np.zeros(n, bool)
        depth, target = 0, FIRST_DEPTH
        while not met.all():
            target = min(target, n)
            read = np.zeros(n, bool)
            read[self.order[n - target : n - depth, up]] = True
            read[self.order[depth:target, down]] = True
            new = np.flatnonzero(read & ~met)
            scores[new] = self.rows[new] @ anchor
            met[new] = True
            depth, target = target, 4 * target
            last = self.rows[self.order[n - depth, up], up] @ anchor[up]
            last += self.rows[self.order[depth - 1, down], down] @ anchor[down]
            if all(last < self._enough(scores, met, window) for window in windows):
                break
        return [self._ranked(scores, met, window) for window in windows]

    @staticmethod
    def _inside(scores: np.ndarray, met: np.ndarray, window: ScoreWindow) -> np.ndarray:
        return np.flatnonzero(met & window.rows & (scores >= window.low) & (scores <= window.high))

    def _enough(self, scores: np.ndarray, met: np.ndarray, window: ScoreWindow) -> float:
        """The score that a further row must reach to matter to a window."""
        found = scores[self._inside(scores, met, window)]
        return window.low if len(found) < window.k else np.sort(found)[-window.k]

    def _ranked(self, scores: np.ndarray, met: np.ndarray, window: ScoreWindow) -> tuple[np.ndarray, np.ndarray]:
        at = self._inside(scores, met, window)
        at = at[np.lexsort((self.ids[at], -scores[at]))][: window.k]
        return self.ids[at], scores[at]


# What an anchor asks a shard for: for each window, the positive it belongs to, if any, and
# that one's score.
Request = tuple[int | None, int | None, ScoreWindow]

_FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, ids array<bigint>, scores array<bigint>"


def _searcher(requests: Callable[[pa.Table, dict], Iterator[Request]], scale: int) -> Callable[[pa.Table], Search]:
    def prepare(table: pa.Table) -> Search:
        table = first_of_each_id(table)
        lists = SortedLists(table["id"].to_numpy(), whole_numbers(matrix(table), scale))

        def search(asked: pa.Table) -> Iterator[pa.RecordBatch]:
            found = []
            for anchor, vector in zip(asked.drop_columns(["vector"]).to_pylist(), matrix(asked)):
                wanted = list(requests(table, anchor))
                results = lists.best(whole_numbers(vector, scale), [window for _, _, window in wanted])
                found += [
                    {
                        "anchor_id": anchor["id"],
                        "positive_id": positive,
                        "positive_score": score,
                        "ids": ids.tolist(),
                        "scores": [int(x) for x in scores],
                    }
                    for (positive, score, _), (ids, scores) in zip(wanted, results)
                ]
            yield pa.RecordBatch.from_pylist(found, _ARROW)

        return search

    return prepare


_ARROW = pa.schema(
    [(name, pa.int64()) for name in ("anchor_id", "positive_id", "positive_score")]
    + [(name, pa.list_(pa.int64())) for name in ("ids", "scores")]
)


def _merged(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The best ``k`` rows over all shards, with their rank."""
    best_first = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc("id"))
    pairs = F.inline(F.arrays_zip(F.col("ids").alias("id"), F.col("scores").alias("score")))
    return found.select(*keys, pairs).withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    nearest_percent: int = NEAREST_PERCENT,
    scale: int = SCALE,
) -> DataFrame:
    """For each anchor and each of its positives, the first rows of another label.

    Both tables have the columns id (bigint), label (int) and vector (array of numbers). An
    anchor's positives are the best other rows of its label. A negative's score lies between
    ``nearest_percent`` hundredths of the positive's and the positive's. Higher scores come
    first, ties by the smaller id.

    Rows without an id or a label and vectors that are missing or hold a missing or infinite component take
    no part. Of rows sharing an id the one with the greatest label and vector counts. Shorter
    vectors are filled up with zeros. Anchors without positives and positives without
    negatives give no rows, nor do empty tables. Scores must fit 64 bits.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.
    """
    takes_part = F.col("id").isNotNull() & F.col("label").isNotNull() & is_usable("vector")
    rows, anchors = (table.select("id", "label", "vector").filter(takes_part) for table in (rows, anchors))
    anchors = unique_ids(anchors)

    def same_label(table: pa.Table, anchor: dict) -> Iterator[Request]:
        others = (table["label"].to_numpy() == anchor["label"]) & (table["id"].to_numpy() != anchor["id"])
        yield None, None, ScoreWindow(others, -np.inf, np.inf, positives)

    found = search_shards(rows, anchors, _searcher(same_label, scale), _FOUND)
    near = (
        _merged(found, ["anchor_id"], positives)
        .groupBy(F.col("anchor_id").alias("id"))
        .agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    )

    def other_labels(table: pa.Table, anchor: dict) -> Iterator[Request]:
        others = table["label"].to_numpy() != anchor["label"]
        for positive in anchor["positives"]:
            score = positive["score"]
            low = -(-nearest_percent * score // 100)
            yield positive["id"], score, ScoreWindow(others, low, score, negatives)

    asking = anchors.join(near, "id")
    rows = rows.withColumn("positives", F.lit(None).cast(asking.schema["positives"].dataType))
    found = search_shards(rows, asking, _searcher(other_labels, scale), _FOUND)
    return _merged(found, ["anchor_id", "positive_id", "positive_score"], negatives).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
