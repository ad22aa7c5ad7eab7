"""Models over all corridors of the filled stock panel: how many people moved in each decade,
which territories are hubs, and what explains the size of a corridor."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.plans.territories import MIGRATION_PANEL_SQL
from flowlens.settings import DEFAULT_FOCAL, DEFAULT_PERIOD, PERIODS
from flowlens.sources.outputs import write_table

# Reference SQL (DuckDB dialect).
DECADE_FLOW_ESTIMATES_SQL = f"""WITH stock AS (
  SELECT *, CAST(period[2:] AS INT) AS year FROM ({MIGRATION_PANEL_SQL}) WHERE sex = 'Total' AND origin_code <> dest_code),
change AS (
  SELECT a.origin_code, a.dest_code, a.year || '-' || b.year AS decade, b.stock - a.stock AS grown
  FROM stock a JOIN stock b ON (a.origin_code, a.dest_code, a.year + 10) = (b.origin_code, b.dest_code, b.year)
  WHERE b.stock - a.stock IS NOT NULL),
both_ways AS (
  SELECT coalesce(f.origin_code, r.dest_code) AS origin_code, coalesce(f.dest_code, r.origin_code) AS dest_code,
         coalesce(f.decade, r.decade) AS decade, greatest(f.grown, 0) AS n, greatest(-r.grown, 0) AS r,
         f.grown AS known, r.grown AS known_back
  FROM change f FULL JOIN change r ON (f.origin_code, f.dest_code, f.decade) = (r.dest_code, r.origin_code, r.decade))
SELECT origin_code, dest_code, decade,
       CASE WHEN known IS NOT NULL THEN n END AS new_migrants, CASE WHEN known_back IS NOT NULL THEN r END AS returned,
       coalesce(new_migrants, 0) + coalesce(returned, 0) AS flow
FROM both_ways"""


def _between_territories(panel: DataFrame) -> DataFrame:
    return panel.where((F.col("sex") == "Total") & (F.col("origin_code") != F.col("dest_code")))


def decade_flow_estimates(panel: DataFrame, periods: Sequence[str] = PERIODS) -> DataFrame:
    """People who moved between two territories in each decade, from changes of the stocks.

    A stock that grows means people who moved there (``new_migrants``), one that shrinks
    people who went back (``returned``, under the way back). Both are NULL where the change is
    not known; rows where neither is known are left out.
    """
    each = [F.max(F.when(F.col("period") == p, F.col("stock"))).alias(p) for p in periods]
    wide = _between_territories(panel).groupBy("origin_code", "dest_code").agg(*each)
    changes = F.array(
        *[
            F.struct(F.lit(f"{a[1:]}-{b[1:]}").alias("decade"), (F.col(b) - F.col(a)).alias("change"))
            for a, b in zip(periods, periods[1:])
        ]
    )
    known = wide.select("origin_code", "dest_code", F.inline(changes)).where(F.col("change").isNotNull())
    none = F.lit(None).cast("double")
    there = known.select("origin_code", "dest_code", "decade", F.greatest("change", F.lit(0.0)).alias("new"), none.alias("back"))
    back = known.select(
        F.col("dest_code"), F.col("origin_code"), "decade", none, F.greatest(-F.col("change"), F.lit(0.0))
    )
    flow = F.coalesce("new_migrants", F.lit(0.0)) + F.coalesce("returned", F.lit(0.0))
    return (
        there.union(back)
        .groupBy("origin_code", "dest_code", "decade")
        .agg(F.max("new").alias("new_migrants"), F.max("back").alias("returned"))
        .withColumn("flow", flow)
    )


# Steps of the traveller between two looks at how much still changes, and when to stop.
_STEPS, _SETTLED, _MOST_STEPS = 5, 1e-8, 500


def territory_importance(panel: DataFrame, work_dir: str, follow: float = 0.85, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Share of time that an endless traveller spends in each territory.

    With the chance ``follow`` the traveller takes a corridor out of the territory, by the
    corridors' stock; otherwise, and where none leads out, any territory at random. Shares
    are the solution x of x = follow * P x + 1, scaled to sum to one. It is approached step
    by step and stored in ``work_dir`` every few steps, so that the plan stays short.
    """
    rows = panel.where((F.col("sex") == "Total") & (F.col("period") == period))
    codes = rows.select(F.explode(F.array("origin_code", "dest_code")).alias("country_code")).distinct()
    corridors = _between_territories(rows).where("stock > 0")
    out = corridors.groupBy("origin_code").agg(F.sum("stock").alias("_all"))
    edges = corridors.join(out, "origin_code").select(
        F.col("origin_code").alias("country_code"), "dest_code", (F.col("stock") / F.col("_all")).alias("share")
    )
    edges = write_table(edges, f"{work_dir}/edges")
    x = write_table(codes.withColumn("x", F.lit(1 / (1 - follow))).withColumn("before", F.lit(0.0)), f"{work_dir}/step-0")
    for step in range(_STEPS, _MOST_STEPS, _STEPS):
        for _ in range(_STEPS):
            arriving = edges.join(x, "country_code").groupBy(F.col("dest_code").alias("country_code")).agg(
                F.sum(F.col("share") * F.col("x")).alias("_in")
            )
            new = F.coalesce("_in", F.lit(0.0)) * follow + 1
            x = x.join(arriving, "country_code", "left").select("country_code", new.alias("x"), F.col("x").alias("before"))
        x = write_table(x, f"{work_dir}/step-{step}")
        total, change = x.agg(F.sum("x"), F.max(F.abs(F.col("x") - F.col("before")) / F.col("x"))).first()
        if change is None or change < _SETTLED:
            break
    return x.select("country_code", (F.col("x") / F.lit(total)).alias("importance"))


GRAVITY_TERMS = ("intercept", "ln_emigrants", "ln_immigrants", "same_region", "focal", "focal_sites")


def gravity_corridors(
    panel: DataFrame, profile: DataFrame, focal: str = DEFAULT_FOCAL, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Known stocks between different territories with the values of the gravity model's terms."""
    stocks = _between_territories(panel).where((F.col("period") == period) & F.col("stock").isNotNull())
    rows = stocks.select("origin_code", "dest_code", "stock")
    for side, name in (("origin", "emigrants"), ("dest", "immigrants")):
        code = f"{side}_code"
        about = profile.select(F.col("country_code").alias(code), F.col("region").alias(f"{side}_region"), F.col("sites").alias(f"{side}_sites"))
        rows = rows.join(rows.groupBy(code).agg(F.sum("stock").alias(name)), code).join(about, code, "left")
    is_focal = (F.col("origin_code") == focal) | (F.col("dest_code") == focal)
    sites = F.coalesce(F.when(F.col("origin_code") == focal, F.col("dest_sites")).otherwise(F.col("origin_sites")), F.lit(0))
    values = {
        "intercept": F.lit(1.0),
        "ln_emigrants": F.log("emigrants"),
        "ln_immigrants": F.log("immigrants"),
        "same_region": F.coalesce((F.col("origin_region") == F.col("dest_region")).cast("double"), F.lit(0.0)),
        "focal": is_focal.cast("double"),
        "focal_sites": F.when(is_focal, F.log1p(sites)).otherwise(0.0),
    }
    kept = rows.where("emigrants > 0 AND immigrants > 0")
    return kept.select("origin_code", "dest_code", "stock", *[values[t].alias(t) for t in GRAVITY_TERMS])


def _sums(rows: DataFrame, weight: Column, rest: Column) -> tuple[np.ndarray, np.ndarray]:
    """Weighted products of every two terms, and of every term with ``rest``."""
    n = len(GRAVITY_TERMS)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    products = [F.sum(weight * F.col(GRAVITY_TERMS[i]) * F.col(GRAVITY_TERMS[j])) for i, j in pairs]
    found = np.array(rows.agg(*products, *[F.sum(rest * F.col(t)) for t in GRAVITY_TERMS]).first(), float)
    square = np.zeros((n, n))
    for (i, j), value in zip(pairs, found):
        square[i, j] = square[j, i] = value
    return square, found[len(pairs) :]


def expected_stock(coefficients: Sequence[float]) -> Column:
    """Stock that the model expects of a corridor."""
    terms = [F.lit(float(c)) * F.col(t) for c, t in zip(coefficients, GRAVITY_TERMS)]
    return F.exp(sum(terms[1:], terms[0]))


def fit_gravity(rows: DataFrame, most_rounds: int = 40) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and robust standard errors of a Poisson regression of stock on the terms.

    Each round gathers a few sums over all corridors in one aggregate and solves for the next
    coefficients. None if the best coefficients are not unique or not finite.
    """
    mean = rows.agg(F.avg("stock")).first()[0]
    if not mean:
        return None
    start = (F.col("stock") + mean) / 2
    square, right = _sums(rows, start, start * F.log(start) + F.col("stock") - start)
    coefficients = np.zeros(len(GRAVITY_TERMS))
    for _ in range(most_rounds):
        scale = np.sqrt(np.diag(square))
        if not (np.isfinite(square).all() and np.isfinite(right).all() and (scale > 0).all()):
            return None
        scaled = square / np.outer(scale, scale)
        if np.linalg.matrix_rank(scaled, 1e-11, hermitian=True) < len(scale):
            return None
        new = np.linalg.solve(scaled, right / scale) / scale
        settled = np.abs(new - coefficients).max() < 1e-10 * max(1.0, np.abs(new).max())
        coefficients = new
        expected = expected_stock(coefficients)
        if settled:
            spread, _ = _sums(rows, (F.col("stock") - expected) ** 2, F.lit(0.0))
            inverse = np.linalg.inv(scaled) / np.outer(scale, scale)
            return coefficients, np.sqrt(np.diag(inverse @ spread @ inverse))
        square, rest = _sums(rows, expected, F.col("stock") - expected)
        right = square @ coefficients + rest
    return None


def gravity_table(spark: SparkSession, fitted: tuple[np.ndarray, np.ndarray] | None) -> DataFrame:
    """One row per term; no values without a fit."""
    values = zip(*(column.tolist() for column in fitted)) if fitted else [(None, None)] * len(GRAVITY_TERMS)
    rows = [(term, *value) for term, value in zip(GRAVITY_TERMS, values)]
    return spark.createDataFrame(rows, "term string, coefficient double, standard_error double")
