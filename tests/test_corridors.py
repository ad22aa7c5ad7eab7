"""Models over corridors against SQL, a matrix solution and a local fit."""

from __future__ import annotations

from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens import jobs
from flowlens.plans import corridors

PANEL = "origin_code string, dest_code string, sex string, period string, stock double, source string"


def panel_of(spark, stocks):
    return spark.createDataFrame([(a, b, "Total", "p2000", s, "reported") for (a, b), s in stocks.items()], PANEL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_flow_estimates_equal_their_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    db = duckdb.connect()
    db.execute(f"CREATE VIEW migration_stock AS FROM read_parquet('{data_dir}/migration_stock.parquet')")

    def bag(rows):
        return Counter((*row[:3], *(None if v is None else round(v, 5) + 0.0 for v in row[3:])) for row in rows)

    found = jobs.decade_flow_estimates(spark, data_dir).collect()
    assert bag(map(tuple, found)) == bag(db.execute(corridors.DECADE_FLOW_ESTIMATES_SQL).fetchall())
    assert found


def test_importance_equals_a_matrix_solution(spark, scratch):
    stocks = {("A", "B"): 5.0, ("B", "A"): 1.0, ("B", "C"): 3.0, ("C", "D"): 2.0, ("E", "C"): 9.0, ("A", "A"): 7.0, ("D", "A"): 0.0, ("F", "F"): 4.0, ("A", "E"): None}
    found = {r[0]: r[1] for r in corridors.territory_importance(panel_of(spark, stocks), f"{scratch}/a").collect()}
    names = sorted({name for pair in stocks for name in pair})
    moves = np.zeros((6, 6))
    for (a, b), stock in stocks.items():
        if a != b:
            moves[names.index(b), names.index(a)] = stock or 0
    out = moves.sum(axis=0)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / 6)
    exact = np.linalg.solve(np.eye(6) - 0.85 * moves, np.full(6, 0.15 / 6))
    assert found == pytest.approx(dict(zip(names, exact)), rel=1e-6)
    assert sum(found.values()) == pytest.approx(1)


def local_fit(x, y):
    beta = np.linalg.lstsq(x, np.log(y + 1), rcond=None)[0]
    for _ in range(100):
        mu = np.exp(x @ beta)
        beta = beta + np.linalg.solve((x.T * mu) @ x, x.T @ (y - mu))
    mu = np.exp(x @ beta)
    inverse = np.linalg.inv((x.T * mu) @ x)
    return beta, np.sqrt(np.diag(inverse @ ((x.T * (y - mu) ** 2) @ x) @ inverse))


def test_gravity_model_equals_a_local_fit(spark, sf0001):
    panel = jobs.migration_panel_filled(spark, sf0001)
    rows = corridors.gravity_corridors(panel, jobs.territory_profile(spark, sf0001)).cache()
    local = rows.toPandas()
    beta, errors = local_fit(local[list(corridors.GRAVITY_TERMS)].to_numpy(), local.stock.to_numpy())
    found = jobs.corridor_gravity_model(spark, sf0001).toPandas()
    assert found.coefficient.tolist() == pytest.approx(beta.tolist(), rel=1e-5, abs=1e-7)
    assert found.standard_error.tolist() == pytest.approx(errors.tolist(), rel=1e-4)
    larger = corridors.gravity_corridors(panel.withColumn("stock", F.col("stock") * 8), jobs.territory_profile(spark, sf0001))
    assert corridors.fit_gravity(larger)[0][1:].tolist() == pytest.approx(beta[1:].tolist(), rel=1e-5, abs=1e-7)


def test_no_values_without_a_unique_fit(spark):
    profile = spark.createDataFrame([("A", "R", 1), ("B", "R", 0)], "country_code string, region string, sites long")
    for stocks in ({}, {("A", "B"): 5.0, ("B", "A"): 3.0}):
        rows = corridors.gravity_corridors(panel_of(spark, stocks), profile)
        assert corridors.fit_gravity(rows) is None
    assert corridors.gravity_table(spark, None).where("coefficient IS NULL AND standard_error IS NULL").count() == 6
