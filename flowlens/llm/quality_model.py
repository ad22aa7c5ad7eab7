"""Quality scores from a factorisation machine.

A text is described by its words, hashed into a table of fixed size, by shares that
describe its structure and by its recorded length. Besides a weight for each feature the
machine has a short vector for each, whose products weigh every pair of features. With the
identity sum_{i<j} <v_i, v_j> x_i x_j = 1/2 (|sum_i x_i v_i|^2 - sum_i |x_i v_i|^2) all
pairs are scored in time linear in the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.labelled import is_held_out, training_rows
from flowlens.llm.tables import read_table
from flowlens.llm.text_stats import text_counts, word_hashes

# Words share so many slots.
WORD_SLOTS = 1 << 13

# Length of the vector of each feature.
RANK = 6

# Scores from this on are called good.
GOOD_SCORE = 0.3

# Most labelled documents the machine is fitted on.
SAMPLE_ROWS = 8_000

EPOCHS = 12
BATCH_ROWS = 64
LEARNING_RATE = 0.05
SHRINKAGE = 1e-4

STRUCTURE = (
    "symbols_per_word", "marks_per_word", "capital_share", "digit_share", "repeated_line_share",
    "repeated_word_share", "distinct_word_share", "chars_per_word", "log_words", "log_recorded_chars", "always",
    "no_recorded_chars",
)


def structure_features(text: str | None, n_chars: int | None) -> list[float]:
    """The values named in ``STRUCTURE``, each of order one.

    Where no length is recorded, that of the text stands in and the last value says so.
    """
    recorded = len(text or "") if n_chars is None else n_chars
    words, chars, symbols, dup_lines, repeats, lines, distinct, capitals, digits, marks = text_counts(text)
    some, some_chars = max(words, 1), max(chars, 1)
    return [
        min(symbols / some, 4.0),
        min(marks / some, 4.0),
        2 * capitals / some_chars,
        2 * digits / some_chars,
        2 * dup_lines / lines,
        2 * repeats / some,
        2 * distinct / some,
        min(chars / some, 40.0) / 10,
        np.log1p(words) / 5,
        np.log1p(max(recorded, 0)) / 7,
        1.0,
        float(n_chars is None),
    ]


def word_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Slots of a text's words and their values, whose squares add up to one."""
    slots, counts = np.unique(word_hashes(text or "") % np.uint64(WORD_SLOTS), return_counts=True)
    values = np.sqrt(counts / max(counts.sum(), 1))
    return slots.astype(np.int32), values.astype(np.float32)


@dataclass
class Features:
    """Sparse rows: feature ids and values of all rows in order, and where each row starts."""

    ids: np.ndarray
    values: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None], n_chars: list[int | None]) -> Features:
        ids, values, sizes = [], [], []
        structure = np.arange(WORD_SLOTS, WORD_SLOTS + len(STRUCTURE), dtype=np.int32)
        for text, chars in zip(texts, n_chars):
            slots, shares = word_features(text)
            ids += [structure, slots]
            values += [np.array(structure_features(text, chars), np.float32), shares]
            sizes.append(len(structure) + len(slots))
        return cls(np.concatenate(ids), np.concatenate(values), np.cumsum([0, *sizes[:-1]]))

    def rows(self, chosen: np.ndarray) -> Features:
        ends = np.append(self.starts[1:], len(self.ids))
        parts = [np.arange(self.starts[r], ends[r]) for r in chosen]
        at = np.concatenate(parts)
        return Features(self.ids[at], self.values[at], np.cumsum([0, *map(len, parts[:-1])]))


@dataclass
class FactorisationMachine:
    """Weight (first column) and vector (the others) of every feature."""

    table: np.ndarray

    @classmethod
    def new(cls) -> FactorisationMachine:
        table = np.random.default_rng(0).normal(0, 0.05, (WORD_SLOTS + len(STRUCTURE), 1 + RANK))
        table[:, 0] = 0
        return cls(table.astype(np.float32))

    def log_odds(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of each row, with the weighted vectors and their sums for the gradient."""
        weighted = self.table[x.ids] * x.values[:, None]
        sums = np.add.reduceat(weighted, x.starts)
        squares = np.add.reduceat(weighted[:, 1:] ** 2, x.starts)
        return sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(axis=1), weighted, sums

    def scores(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(x)[0].astype(float), -30, 30)))

    def fit(self, x: Features, labels: np.ndarray) -> None:
        """Minimise the logistic loss by AdaGrad over shuffled batches."""
        random, pace = np.random.default_rng(1), np.full_like(self.table, 1e-6)
        for _ in range(EPOCHS):
            order = random.permutation(len(labels))
            for at in range(0, len(order), BATCH_ROWS):
                chosen = order[at : at + BATCH_ROWS]
                batch = x.rows(chosen)
                odds, weighted, sums = self.log_odds(batch)
                error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[chosen]) / len(chosen)
                row = np.repeat(np.arange(len(chosen)), np.diff(batch.starts, append=len(batch.ids)))
                slope = np.empty_like(weighted)
                slope[:, 0] = batch.values
                slope[:, 1:] = batch.values[:, None] * (sums[row, 1:] - weighted[:, 1:])
                slope *= error[row, None].astype(np.float32)
                used, where = np.unique(batch.ids, return_inverse=True)
                total = np.stack([np.bincount(where, column, len(used)) for column in slope.T], axis=1)
                total += SHRINKAGE * self.table[used]
                pace[used] += total**2
                self.table[used] -= LEARNING_RATE * total / np.sqrt(pace[used])


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fit on at most ``limit`` labelled documents outside the held-out fold.

    Without labels the machine is left as it starts, with scores near one half.
    """
    machine = FactorisationMachine.new()
    chosen = training_rows(docs, labels, "quality", limit, ("n_chars",))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, n_chars, label in zip(batch.column("text"), batch.column("n_chars").to_pylist(), batch.column("label").to_pylist()):
                text = text.as_py()
                slots, shares = word_features(text)
                row = {"label": [label], "slots": [slots], "shares": [shares], "structure": [structure_features(text, n_chars)]}
                yield pa.RecordBatch.from_pydict(row, _DESCRIBED)

    rows = chosen.select("text", "n_chars", "label").mapInArrow(describe, "label int, slots array<int>, shares array<float>, structure array<float>")
    rows = rows.toPandas()
    if len(rows):
        structure = np.arange(WORD_SLOTS, WORD_SLOTS + len(STRUCTURE), dtype=np.int32)
        ids = [part for slots in rows["slots"] for part in (structure, slots)]
        values = [part for pair in zip(rows["structure"], rows["shares"]) for part in pair]
        sizes = [len(structure) + len(slots) for slots in rows["slots"]]
        x = Features(np.concatenate(ids).astype(np.int32), np.concatenate(values).astype(np.float32), np.cumsum([0, *sizes[:-1]]))
        machine.fit(x, rows["label"].to_numpy(np.float32))
    return machine


_DESCRIBED = pa.schema(
    [("label", pa.int32()), ("slots", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32())), ("structure", pa.list_(pa.float32()))]
)


def quality_score(text: Column | str, n_chars: Column | str, machine: FactorisationMachine) -> Column:
    """Probability that a text is of good quality; a missing text is scored like an empty one."""

    @F.arrow_udf("double")
    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, chars in batches:
            found = []
            for at in range(0, len(texts), BATCH_ROWS):
                part = slice(at, at + BATCH_ROWS)
                found.append(machine.scores(Features.of(texts[part].to_pylist(), chars[part].to_pylist())))
            yield pa.array(np.concatenate([np.array([]), *found]))

    return score(text, n_chars)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a machine fitted without the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    machine = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), quality_score("text", "n_chars", machine).alias("score")
    ).withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
