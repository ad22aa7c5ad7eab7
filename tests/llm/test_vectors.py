"""Searches over vectors against comparing everything with everything."""

from __future__ import annotations

import math
import random

import pytest

from flowlens.llm import vectors
from flowlens.llm.hard_negatives import hard_negatives
from flowlens.llm.nearest import nearest_neighbours

SCHEMA = "id bigint, vector array<float>, label int, shard string, score string, positives int"


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", None, 1) for row in rows], SCHEMA).repartition(4)


def made_up_vectors(n, dimensions=12, seed=3):
    pick = random.Random(seed)
    rows = [(i, [pick.randint(-40, 40) / 32 for _ in range(dimensions)], pick.randint(0, 3)) for i in range(n)]
    # A third of all rows hold one vector; some vectors are odd.
    rows = [(i, rows[1][1] if i % 3 == 1 else vector, label) for i, vector, label in rows]
    odd = [None, [], [0.0] * dimensions, [None] * dimensions, [math.nan] * dimensions, [math.inf] + [1.0] * (dimensions - 1), [0.5, -0.25]]
    return rows + [(n + 10 * i, vector, i % 4) for i, vector in enumerate(odd)] + [(n + 101, rows[0][1], None)]


def usable(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


def expected_negatives(rows, is_anchor):
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if i is not None and label is not None and usable(v)]
    out = []
    for anchor, vector, label in filter(lambda row: is_anchor(row[0]), rows):
        scored = sorted((-product(vector, v), i, other) for i, v, other in rows if i != anchor)
        for positive, i, _ in [s for s in scored if s[2] == label][:5]:
            high = -positive
            near = [(-s, j) for s, j, other in scored if other != label and 80 * high <= -100 * s <= 100 * high][:5]
            out += [(anchor, i, rank, j, high, s) for rank, (s, j) in enumerate(near, start=1)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark):
    rows = made_up_vectors(700)
    df = table(spark, rows)
    found = sorted(tuple(r) for r in hard_negatives(df, df.filter("id % 10 = 0")).collect())
    assert found == expected_negatives(rows, lambda i: i % 10 == 0)
    assert len({row[0] for row in found}) > 50


def test_hard_negatives_of_large_components(spark):
    rows = [(i, [float(2**21 + i % 5), float(i), -float(2**20)], i % 2) for i in range(60)]
    df = table(spark, rows)
    found = sorted(tuple(r) for r in hard_negatives(df, df.filter("id % 10 = 0")).collect())
    assert found == expected_negatives(rows, lambda i: i % 10 == 0)


def test_neighbours_of_few_rows_are_exact(spark):
    rows = made_up_vectors(300)
    df = table(spark, rows)
    found = sorted(tuple(r) for r in nearest_neighbours(df, df.filter("id % 7 = 0"), 9).collect())
    good = [(i, v) for i, v, _ in rows if i is not None and usable(v) and any(v)]
    expected = []
    for query, vector in good:
        if query % 7 == 0:
            best = sorted((-product(vector, v), i) for i, v in good if i != query)[:9]
            expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(best, start=1)]
    assert [row[:3] for row in found] == [row[:3] for row in sorted(expected)]
    assert [row[3] for row in found] == pytest.approx([row[3] for row in sorted(expected)])


def test_recall_in_large_shards(spark, monkeypatch):
    monkeypatch.setattr(vectors, "FEWEST_SHARDS", 1)
    pick = random.Random(9)
    rows = [(i, [pick.gauss(0, 1) for _ in range(16)], 0) for i in range(6000)]
    df = table(spark, rows)
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(df, df.filter("id % 200 = 0"), 10).collect()}
    true = {
        (query, i)
        for query, vector, _ in rows[::200]
        for _, i in sorted((-product(vector, v), i) for i, v, _ in rows if i != query)[:10]
    }
    assert len(found) == len(true)
    assert len(found & true) >= 0.9 * len(true)


def test_repeated_ids_and_missing_ids(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [0.5, 0.0], 0), (1, [1.0, 0.0], 0), (2, [1.0, 1.0], 0), (None, [9.0, 9.0], 0), (3, [1.0, 0.5], 1)]
    df = table(spark, rows)
    found = sorted(tuple(r) for r in nearest_neighbours(df, df).collect())
    assert found == [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (2, 1, 3, 1.5), (2, 2, 1, 1.0), (3, 1, 2, 1.5), (3, 2, 1, 1.0)]
    assert [tuple(r) for r in hard_negatives(df, df.filter("id = 1")).collect()] == [(1, 2, 1, 3, 65536, 65536)]


def test_empty_tables(spark):
    df = table(spark, [])
    some = table(spark, made_up_vectors(20))
    assert nearest_neighbours(df, df).collect() == [] == hard_negatives(df, df).collect()
    assert nearest_neighbours(some, df).collect() == [] == nearest_neighbours(df, some).collect()
