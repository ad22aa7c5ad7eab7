"""Analyses over all territories: the filled stock panel, one profile per territory, the
migration between regions, and how sites go together with migration."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.numbers import is_missing, is_whole_number, try_parse_whole
from flowlens.functions.text import normalize_whitespace
from flowlens.settings import DEFAULT_FOCAL, MISSING_MARK, PERIODS
from flowlens.streaming.register import link_pairs

SEXES = ("Total", "Female", "Male")

_CELLS = ", ".join(f"('{p}', {p[1:]})" for p in PERIODS)
# Reference SQL (DuckDB dialect).
MIGRATION_PANEL_SQL = f"""WITH cells AS (
  SELECT origin_code, dest_code, sex, period,
         max(CASE WHEN v <> '..' THEN CAST(regexp_extract(v, '^(-?[0-9]+)', 1) AS BIGINT) END) AS v
  FROM (SELECT origin_code, dest_code, sex, unnest({list(PERIODS)}) AS period, unnest([{", ".join(PERIODS)}]) AS v
        FROM migration_stock
        WHERE origin_code IS NOT NULL AND dest_code IS NOT NULL AND sex IN {SEXES})
  GROUP BY ALL),
grid AS (SELECT * FROM (SELECT DISTINCT origin_code, dest_code FROM cells), (VALUES {_CELLS}) p(period, year)),
wide AS (
  SELECT g.*, t.v AS t, f.v AS f, m.v AS m FROM grid g
  LEFT JOIN cells t ON t.sex = 'Total' AND (t.origin_code, t.dest_code, t.period) = (g.origin_code, g.dest_code, g.period)
  LEFT JOIN cells f ON f.sex = 'Female' AND (f.origin_code, f.dest_code, f.period) = (g.origin_code, g.dest_code, g.period)
  LEFT JOIN cells m ON m.sex = 'Male' AND (m.origin_code, m.dest_code, m.period) = (g.origin_code, g.dest_code, g.period)),
known AS (
  SELECT origin_code, dest_code, period, year, 'Total' AS sex, t AS reported, f + m AS derived FROM wide
  UNION ALL SELECT origin_code, dest_code, period, year, 'Female', f, t - m FROM wide
  UNION ALL SELECT origin_code, dest_code, period, year, 'Male', m, t - f FROM wide),
filled AS (SELECT *, coalesce(reported, CASE WHEN derived >= 0 THEN derived END)::DOUBLE AS v FROM known),
around AS (
  SELECT *, max(CASE WHEN v IS NOT NULL THEN year END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS y0,
            min(CASE WHEN v IS NOT NULL THEN year END) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS y1
  FROM filled WINDOW w AS (PARTITION BY origin_code, dest_code, sex ORDER BY year))
SELECT a.origin_code, a.dest_code, a.sex, a.period,
       coalesce(a.v, b.v + (c.v - b.v) * (a.year - a.y0) / (a.y1 - a.y0)) AS stock,
       CASE WHEN a.reported IS NOT NULL THEN 'reported' WHEN a.v IS NOT NULL THEN 'derived'
            WHEN a.y0 IS NOT NULL AND a.y1 IS NOT NULL THEN 'interpolated' ELSE 'missing' END AS source
FROM around a
LEFT JOIN filled b ON (b.origin_code, b.dest_code, b.sex, b.year) = (a.origin_code, a.dest_code, a.sex, a.y0)
LEFT JOIN filled c ON (c.origin_code, c.dest_code, c.sex, c.year) = (a.origin_code, a.dest_code, a.sex, a.y1)"""


def migration_panel(flows_raw: DataFrame, periods: Sequence[str] = PERIODS, mark: str = MISSING_MARK) -> DataFrame:
    """Stock of every corridor for each sex and period, gaps filled where that is possible.

    ``source`` tells how: ``reported``; ``derived`` from the other two sexes of the period;
    ``interpolated`` on the line between the nearest periods known before and after;
    ``missing`` otherwise. Of repeated rows the greatest value counts. Text that is no whole
    number fails the job. All cells of a corridor lie in one row, which one partial aggregate
    fills, so nothing is sorted and a corridor repeated many times is reduced on each task.
    """
    rows = flows_raw.where(
        F.col("origin_code").isNotNull() & F.col("dest_code").isNotNull() & F.col("sex").isin(*SEXES)
    )

    def value(period: str) -> Column:
        bad = F.raise_error(F.concat(F.lit(f"not a whole number in {period}: "), F.col(period))).cast("bigint")
        return F.when(is_missing(period, mark) | is_whole_number(period), try_parse_whole(period)).otherwise(bad)

    parsed = rows.select("origin_code", "dest_code", "sex", *[value(p).alias(p) for p in periods])
    cells = [F.max(F.when(F.col("sex") == sex, F.col(p))).alias(f"{sex}_{p}") for sex in SEXES for p in periods]
    wide = parsed.groupBy("origin_code", "dest_code").agg(*cells)

    def derived(sex: str, period: str) -> Column:
        total, female, male = (F.col(f"{s}_{period}") for s in SEXES)
        filled = {"Total": female + male, "Female": total - male, "Male": total - female}[sex]
        return F.when(filled >= 0, filled)

    known = {
        (sex, p): F.coalesce(F.col(f"{sex}_{p}"), derived(sex, p)).cast("double").alias(f"known_{sex}_{p}")
        for sex in SEXES
        for p in periods
    }
    wide = wide.select("*", *known.values())

    def cell(sex: str, at: int) -> Column:
        def nearest(others: Sequence[str]) -> tuple[Column, Column]:
            found = [(F.col(f"known_{sex}_{p}"), F.lit(float(p[1:]))) for p in others]
            none = F.lit(None).cast("double")
            return F.coalesce(none, *[v for v, _ in found]), F.coalesce(none, *[F.when(v.isNotNull(), y) for v, y in found])

        own, year = F.col(f"known_{sex}_{periods[at]}"), float(periods[at][1:])
        (low, low_year), (high, high_year) = nearest(periods[:at][::-1]), nearest(periods[at + 1 :])
        between = low + (high - low) * (F.lit(year) - low_year) / (high_year - low_year)
        source = (
            F.when(F.col(f"{sex}_{periods[at]}").isNotNull(), "reported")
            .when(own.isNotNull(), "derived")
            .when(between.isNotNull(), "interpolated")
            .otherwise("missing")
        )
        return F.struct(
            F.lit(sex).alias("sex"), F.lit(periods[at]).alias("period"), F.coalesce(own, between).alias("stock"), source.alias("source")
        )

    filled = F.array(*[cell(sex, at) for sex, at in itertools.product(SEXES, range(len(periods)))])
    return wide.select("origin_code", "dest_code", F.inline(filled))


def _most_frequent(rows: DataFrame, name: str) -> DataFrame:
    """The most frequent non-NULL ``name`` of each code, the least in binary order on a tie."""
    counted = rows.where(F.col(name).isNotNull()).groupBy("country_code", name).agg(F.count(F.lit(1)).alias("_n"))
    first = F.min(F.struct((-F.col("_n")).alias("_n"), F.col(name).alias("_v")))["_v"]
    return counted.groupBy("country_code").agg(first.alias(name))


def territory_profile(
    register: DataFrame,
    current: DataFrame,
    per_site: DataFrame,
    flows_raw: DataFrame,
    panel: DataFrame,
    focal: str = DEFAULT_FOCAL,
) -> DataFrame:
    """One row per territory but the focal one: its most used name and region, what its
    current sites have, and the stock exchanged with the focal territory in 2000.

    ``current`` holds the latest version of every site, ``per_site`` its number of sections.
    """
    named = [
        register.select("country_code", "country_name"),
        flows_raw.select(F.col("origin_code").alias("country_code"), F.col("origin_name").alias("country_name")),
        flows_raw.select(F.col("dest_code").alias("country_code"), F.col("dest_name").alias("country_name")),
    ]
    names = named[0].unionByName(named[1]).unionByName(named[2])
    codes = names.where(F.col("country_code").isNotNull() & (F.col("country_code") != focal)).select("country_code").distinct()
    regions = register.select("country_code", normalize_whitespace("region").alias("region"))
    sites = current.join(per_site, "site_id", "left").groupBy("country_code").agg(
        F.count(F.lit(1)).alias("sites"), F.coalesce(F.sum("section_count"), F.lit(0)).alias("sections")
    )
    links = link_pairs(current).join(current.select("site_id", "country_code"), "site_id")
    networks = links.groupBy("country_code").agg(F.count_distinct("network").alias("networks"))
    stock = panel.where((F.col("sex") == "Total") & (F.col("period") == "p2000"))
    inbound = stock.where(F.col("dest_code") == focal).select(F.col("origin_code").alias("country_code"), F.col("stock").alias("inbound_p2000"))
    outbound = stock.where(F.col("origin_code") == focal).select(F.col("dest_code").alias("country_code"), F.col("stock").alias("outbound_p2000"))
    joined = codes
    for side in (_most_frequent(names, "country_name"), _most_frequent(regions, "region"), sites, networks, inbound, outbound):
        joined = joined.join(side, "country_code", "left")
    zero = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("sites", "sections", "networks")]
    net = (F.col("inbound_p2000") - F.col("outbound_p2000")).alias("net_p2000")
    return joined.select("country_code", "country_name", "region", *zero, "inbound_p2000", "outbound_p2000", net)


def region_migration_matrix(panel: DataFrame, profile: DataFrame) -> DataFrame:
    """Known total stock and corridors from each region to each region per period; territories
    without a region, such as the focal one, form a group of their own."""
    region = profile.select("country_code", "region")
    rows = panel.where((F.col("sex") == "Total") & F.col("stock").isNotNull())
    for side in ("origin", "dest"):
        named = region.select(F.col("country_code").alias(f"{side}_code"), F.col("region").alias(f"{side}_region"))
        rows = rows.join(named, f"{side}_code", "left")
    return rows.groupBy("origin_region", "dest_region", "period").agg(
        F.count(F.lit(1)).alias("corridors"), F.sum("stock").alias("stock")
    )


MEASURES = ("inbound_p2000", "outbound_p2000", "net_p2000")


def sites_flow_correlation(profile: DataFrame) -> DataFrame:
    """Linear and rank correlation between a territory's number of sites and its exchange with
    the focal territory, over territories with sites. The windows run over one row per
    territory."""
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("y")) for m in MEASURES])
    points = profile.where("sites > 0").select(F.col("sites").cast("double").alias("x"), F.inline(measures)).where("y IS NOT NULL")

    def mean_rank(value: str) -> Column:
        same = Window.partitionBy("measure", value)
        return F.rank().over(Window.partitionBy("measure").orderBy(value)) + (F.count(F.lit(1)).over(same) - 1) / 2

    ranked = points.select("*", mean_rank("x").alias("rx"), mean_rank("y").alias("ry"))
    varied = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))

    def bounded(a: str, b: str) -> Column:
        correlation = F.covar_pop(a, b) / (F.stddev_pop(a) * F.stddev_pop(b))
        return F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)))

    found = ranked.groupBy("measure").agg(
        F.count(F.lit(1)).alias("territories"), bounded("x", "y").alias("pearson"), bounded("rx", "ry").alias("spearman")
    )
    every = profile.sparkSession.createDataFrame([(m,) for m in MEASURES], "measure string")
    return every.join(found, "measure", "left").select("measure", F.coalesce("territories", F.lit(0)).alias("territories"), "pearson", "spearman")
