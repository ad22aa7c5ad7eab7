"""Origin-destination flow analyses around a focal territory.

Two families live here:

* The *paired* forms (``net_flow``, ``net_flow_all_periods``) pair every inbound
  row with every outbound row of the same partner, so m inbound and n outbound rows
  give m*n rows. Their output is that size by definition; the join is a shuffle on
  the partner code, and adaptive execution splits a skewed partner's partition.
* Everything that only *aggregates* over those pairs is computed from per-partner
  moments instead (row counts and sums per direction, one partial aggregate): the
  sum over the m*n pairs of (a_i - b_j) is n*sum(a) - m*sum(b). No pair is ever
  materialised, so a partner holding a third of all rows costs one aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.numbers import row_total, try_parse_whole
from flowlens.functions.text import normalize_whitespace
from flowlens.operators.distributions import box_outliers
from flowlens.operators.graph import hops_from
from flowlens.plans.clean import CLEAN_FLOW_ROWS_CTE, clean_flows, total_rows
from flowlens.settings import DEFAULT_FOCAL, DEFAULT_PERIOD, PERIODS

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the flow analyses, focal 'JS7', period p2000.

_TOTAL_ROWS_CTE = CLEAN_FLOW_ROWS_CTE + ", total_rows AS (SELECT * FROM clean_flow_rows WHERE sex = 'Total')"
_SUM5 = " + ".join(PERIODS)

NET_FLOW_SQL = f"""WITH {CLEAN_FLOW_ROWS_CTE}
SELECT a.origin_code AS country_code, a.p2000 - b.p2000 AS net_flow
FROM clean_flow_rows a JOIN clean_flow_rows b ON b.dest_code = a.origin_code
WHERE a.dest_code = 'JS7' AND b.origin_code = 'JS7'"""

NET_FLOW_ALL_PERIODS_SQL = f"""WITH {CLEAN_FLOW_ROWS_CTE}
SELECT a.origin_code AS country_code,
       ({_SUM5.replace('p', 'b.p')}) - ({_SUM5.replace('p', 'a.p')}) AS net_flow
FROM clean_flow_rows a JOIN clean_flow_rows b ON b.dest_code = a.origin_code
WHERE a.dest_code = 'JS7' AND b.origin_code = 'JS7'"""

NET_FLOW_ALL_PERIODS_IN_MINUS_OUT_SQL = f"""WITH {CLEAN_FLOW_ROWS_CTE}
SELECT a.origin_code AS country_code,
       ({_SUM5.replace('p', 'a.p')}) - ({_SUM5.replace('p', 'b.p')}) AS net_flow
FROM clean_flow_rows a JOIN clean_flow_rows b ON b.dest_code = a.origin_code
WHERE a.dest_code = 'JS7' AND b.origin_code = 'JS7'"""

NET_FLOW_WITH_SITES_SQL = f"""SELECT * FROM ({NET_FLOW_SQL}) n
WHERE n.country_code IN (SELECT country_code FROM site_register)"""

CORRIDOR_TOTALS_SQL = f"""WITH {_TOTAL_ROWS_CTE}
SELECT origin_code, dest_code, COUNT(*) AS rows,
       {', '.join(f'CAST(SUM({p}) AS BIGINT) AS {p}' for p in PERIODS)}
FROM total_rows GROUP BY origin_code, dest_code"""

NET_FLOW_TOTALS_SQL = f"""WITH {_TOTAL_ROWS_CTE},
inb AS (SELECT origin_code AS country_code, {', '.join(f'SUM({p}) AS {p}' for p in PERIODS)}
        FROM total_rows WHERE dest_code = 'JS7' GROUP BY 1),
outb AS (SELECT dest_code AS country_code, {', '.join(f'SUM({p}) AS {p}' for p in PERIODS)}
         FROM total_rows WHERE origin_code = 'JS7' GROUP BY 1)
SELECT i.country_code, CAST(i.p2000 AS BIGINT) AS inbound_p2000, CAST(o.p2000 AS BIGINT) AS outbound_p2000,
       CAST(i.p2000 - o.p2000 AS BIGINT) AS net_p2000,
       CAST({' + '.join(f'i.{p} - o.{p}' for p in PERIODS)} AS BIGINT) AS net_all
FROM inb i JOIN outb o USING (country_code)
WHERE i.country_code IS NOT NULL AND i.country_code <> 'JS7'"""

NET_FLOW_BY_PERIOD_SQL = f"""WITH {_TOTAL_ROWS_CTE},
inb AS (SELECT origin_code AS country_code, {', '.join(f'SUM({p}) AS {p}' for p in PERIODS)}
        FROM total_rows WHERE dest_code = 'JS7' GROUP BY 1),
outb AS (SELECT dest_code AS country_code, {', '.join(f'SUM({p}) AS {p}' for p in PERIODS)}
         FROM total_rows WHERE origin_code = 'JS7' GROUP BY 1)
{' UNION ALL '.join(f"SELECT i.country_code, '{p}' AS period, CAST(i.{p} - o.{p} AS BIGINT) AS net FROM inb i JOIN outb o USING (country_code) WHERE i.country_code IS NOT NULL" for p in PERIODS)}"""

NET_FLOW_BY_SEX_SQL = f"""WITH {CLEAN_FLOW_ROWS_CTE},
inb AS (SELECT origin_code AS country_code, sex, SUM(p2000) AS v FROM clean_flow_rows WHERE dest_code = 'JS7' GROUP BY 1, 2),
outb AS (SELECT dest_code AS country_code, sex, SUM(p2000) AS v FROM clean_flow_rows WHERE origin_code = 'JS7' GROUP BY 1, 2)
SELECT i.country_code, i.sex, CAST(i.v - o.v AS BIGINT) AS net
FROM inb i JOIN outb o ON i.country_code = o.country_code AND i.sex = o.sex
WHERE i.country_code IS NOT NULL"""

TOP_PARTNERS_BY_NET_FLOW_SQL = f"""SELECT CAST(ROW_NUMBER() OVER (ORDER BY net_p2000 DESC, country_code) AS BIGINT) AS rank,
       country_code, net_p2000
FROM ({NET_FLOW_TOTALS_SQL}) t
QUALIFY rank <= 10"""

FLOW_GROWTH_BY_PARTNER_SQL = f"""WITH ct AS ({CORRIDOR_TOTALS_SQL})
SELECT dest_code AS country_code, 'out' AS direction, p1960, p2000, p2000 / p1960 AS growth
FROM ct WHERE origin_code = 'JS7' AND dest_code IS NOT NULL AND dest_code <> 'JS7'
UNION ALL
SELECT origin_code AS country_code, 'in' AS direction, p1960, p2000, p2000 / p1960 AS growth
FROM ct WHERE dest_code = 'JS7' AND origin_code IS NOT NULL AND origin_code <> 'JS7'"""

FLOW_RECIPROCITY_SQL = f"""WITH ct AS ({CORRIDOR_TOTALS_SQL})
SELECT x.origin_code AS code_a, x.dest_code AS code_b, x.p2000 AS a_to_b, y.p2000 AS b_to_a,
       LEAST(x.p2000, y.p2000) / GREATEST(x.p2000, y.p2000) AS balance
FROM ct x JOIN ct y ON x.origin_code = y.dest_code AND x.dest_code = y.origin_code
WHERE x.origin_code < x.dest_code"""

PARTNERS_WITHOUT_SITES_SQL = f"""WITH {CLEAN_FLOW_ROWS_CTE},
d AS (SELECT origin_code AS country_code, 'in' AS dir FROM clean_flow_rows WHERE dest_code = 'JS7'
      UNION ALL SELECT dest_code, 'out' FROM clean_flow_rows WHERE origin_code = 'JS7')
SELECT country_code,
       CASE WHEN COUNT(DISTINCT dir) = 2 THEN 'both' ELSE MIN(dir) END AS directions
FROM d
WHERE country_code IS NOT NULL AND country_code <> 'JS7'
  AND country_code NOT IN (SELECT country_code FROM site_register WHERE country_code IS NOT NULL)
GROUP BY country_code"""

CORRIDOR_OUTLIERS_SQL = f"""WITH ct AS ({CORRIDOR_TOTALS_SQL}),
q AS (SELECT origin_code, quantile_cont(p2000, 0.25) AS q1, quantile_cont(p2000, 0.75) AS q3
      FROM ct WHERE origin_code IS NOT NULL GROUP BY origin_code)
SELECT ct.origin_code, ct.dest_code, ct.p2000 FROM ct JOIN q USING (origin_code)
WHERE ct.p2000 < q1 - 1.5 * (q3 - q1) OR ct.p2000 > q3 + 1.5 * (q3 - q1)"""

REGION_PERIOD_FLOW_SQL = f"""WITH {_TOTAL_ROWS_CTE},
regions AS (SELECT DISTINCT country_code,
              regexp_replace(regexp_replace(region, '[\\s\\p{{Z}}\\x{{0b}}\\x{{1c}}-\\x{{1f}}\\x{{85}}]+', ' ', 'g'), '^ | $', '', 'g') AS region
            FROM site_register WHERE region IS NOT NULL AND country_code IS NOT NULL),
d AS (SELECT origin_code AS country_code, 'in' AS dir, * EXCLUDE (origin_code, dest_code, sex) FROM total_rows WHERE dest_code = 'JS7'
      UNION ALL SELECT dest_code, 'out', * EXCLUDE (origin_code, dest_code, sex) FROM total_rows WHERE origin_code = 'JS7'),
j AS (SELECT r.region, d.* FROM d JOIN regions r USING (country_code))
{' UNION ALL '.join(f"SELECT region, '{p}' AS period, CAST(COALESCE(SUM(CASE WHEN dir = 'in' THEN {p} END), 0) AS BIGINT) AS inbound, CAST(COALESCE(SUM(CASE WHEN dir = 'out' THEN {p} END), 0) AS BIGINT) AS outbound FROM j GROUP BY region" for p in PERIODS)}"""

NET_FLOW_FORECAST_SQL = f"""WITH bp AS ({NET_FLOW_BY_PERIOD_SQL}),
pts AS (SELECT country_code, CAST(substr(period, 2, 4) AS DOUBLE) AS x, CAST(net AS DOUBLE) AS y
        FROM bp WHERE country_code <> 'JS7')
SELECT country_code, COUNT(*) AS points, regr_slope(y, x) AS slope_per_year, regr_intercept(y, x) AS intercept,
       regr_r2(y, x) AS r2, regr_intercept(y, x) + regr_slope(y, x) * 2010.0 AS forecast
FROM pts GROUP BY country_code"""

# Breadth-first search as a recursive statement, bounded by the number of nodes (no
# shortest path is longer).
CORRIDOR_HOPS_FROM_FOCAL_SQL = f"""WITH RECURSIVE ct AS ({CORRIDOR_TOTALS_SQL}),
e AS (SELECT DISTINCT origin_code AS src, dest_code AS dst FROM ct
      WHERE origin_code IS NOT NULL AND dest_code IS NOT NULL AND p2000 >= 1000),
lim AS (SELECT COUNT(*) AS k FROM (SELECT src FROM e UNION SELECT dst FROM e)),
bfs(node, hops) AS (SELECT 'JS7', 0
                    UNION SELECT e.dst, b.hops + 1 FROM bfs b JOIN e ON e.src = b.node
                    WHERE b.hops < (SELECT k FROM lim))
SELECT node AS country_code, CAST(MIN(hops) AS BIGINT) AS hops FROM bfs WHERE node <> 'JS7' GROUP BY node"""

CORRIDOR_TOTALS_UPSERT_SQL = f"SELECT origin_code, dest_code, p2000 FROM ({CORRIDOR_TOTALS_SQL})"

SEX_BREAKDOWN_MISMATCH_SQL = f"""WITH v AS (
  {' UNION ALL '.join(f"SELECT origin_code, dest_code, sex, '{p}' AS period, TRY_CAST(regexp_extract({p}, '^(-?[0-9]+)(\\.0+)?$', 1) AS BIGINT) AS value FROM migration_stock WHERE origin_code IS NOT NULL AND dest_code IS NOT NULL" for p in PERIODS)}),
g AS (SELECT origin_code, dest_code, period,
        SUM(CASE WHEN sex = 'Total' THEN value END) AS total,
        SUM(CASE WHEN sex = 'Female' THEN value END) AS female,
        SUM(CASE WHEN sex = 'Male' THEN value END) AS male
      FROM v WHERE value IS NOT NULL GROUP BY 1, 2, 3)
SELECT origin_code, dest_code, period, CAST(total AS BIGINT) AS total, CAST(female AS BIGINT) AS female,
       CAST(male AS BIGINT) AS male
FROM g WHERE total IS NOT NULL AND female IS NOT NULL AND male IS NOT NULL AND female + male <> total"""


# ---------------------------------------------------------------------------
# Building blocks.


def directional(flows: DataFrame, focal: str, values: dict[str, Column], extra: Sequence[str] = ()) -> DataFrame:
    """Flow rows touching the focal territory as ``country_code, direction, ...``:
    partner-to-focal rows are ``in``, focal-to-partner rows ``out``. A row from the
    focal territory to itself appears once in each direction."""
    sel = [*extra, *[v.alias(k) for k, v in values.items()]]
    inbound = flows.where(F.col("dest_code") == focal).select(
        F.col("origin_code").alias("country_code"), F.lit("in").alias("direction"), *sel
    )
    outbound = flows.where(F.col("origin_code") == focal).select(
        F.col("dest_code").alias("country_code"), F.lit("out").alias("direction"), *sel
    )
    return inbound.unionByName(outbound)


def reciprocal_join(flows: DataFrame, focal: str, inbound: Column, outbound: Column) -> DataFrame:
    """Every partner-to-focal row paired with every focal-to-partner row of the same
    partner: ``country_code, inbound, outbound`` (m x n rows per partner)."""
    a = flows.where(F.col("dest_code") == focal).select(
        F.col("origin_code").alias("country_code"), inbound.alias("inbound")
    )
    b = flows.where(F.col("origin_code") == focal).select(
        F.col("dest_code").alias("country_code"), outbound.alias("outbound")
    )
    return a.join(b, "country_code", "inner")


def pair_moments(flows: DataFrame, focal: str, value: Column) -> DataFrame:
    """Per partner with rows in both directions: ``m, sum_in, n, sum_out`` and the
    pair aggregates ``pairs = m*n`` and ``pair_sum = sum over pairs of (in - out)``, all
    as 38-digit decimals: products of counts and sums pass 64 bits."""
    d = directional(flows, focal, {"_v": value})
    is_in, is_out = F.col("direction") == "in", F.col("direction") == "out"
    wide = F.col("_v").cast("decimal(19,0)")
    agg = d.groupBy("country_code").agg(
        F.count(F.when(is_in, 1)).alias("m"),
        F.sum(F.when(is_in, wide)).alias("sum_in"),
        F.count(F.when(is_out, 1)).alias("n"),
        F.sum(F.when(is_out, wide)).alias("sum_out"),
    )
    both = agg.where((F.col("m") > 0) & (F.col("n") > 0) & F.col("country_code").isNotNull())
    m, n = F.col("m").cast("decimal(19,0)"), F.col("n").cast("decimal(19,0)")
    pair_sum = (n * F.col("sum_in")).cast("decimal(38,0)") - (m * F.col("sum_out")).cast("decimal(38,0)")
    return both.withColumn("pairs", (m * n).cast("decimal(38,0)")).withColumn("pair_sum", pair_sum.cast("decimal(38,0)"))


# ---------------------------------------------------------------------------
# Paired net flow.


def net_flow(flows: DataFrame, focal: str = DEFAULT_FOCAL, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Inbound minus outbound stock in one period, one row per paired rows."""
    pairs = reciprocal_join(flows, focal, F.col(period), F.col(period))
    return pairs.select("country_code", (F.col("inbound") - F.col("outbound")).alias("net_flow"))


def net_flow_all_periods(
    flows: DataFrame,
    focal: str = DEFAULT_FOCAL,
    periods: Sequence[str] = PERIODS,
    sign: str = "out_minus_in",
) -> DataFrame:
    """Net flow summed over all periods, one row per paired rows. The default sign is
    outbound minus inbound; ``sign='in_minus_out'`` matches ``net_flow``."""
    total = row_total(periods)
    pairs = reciprocal_join(flows, focal, total, total)
    if sign == "out_minus_in":
        net = F.col("outbound") - F.col("inbound")
    elif sign == "in_minus_out":
        net = F.col("inbound") - F.col("outbound")
    else:
        raise ValueError(f"sign must be 'out_minus_in' or 'in_minus_out', not {sign!r}")
    return pairs.select("country_code", net.alias("net_flow"))


def site_codes(sites: DataFrame) -> DataFrame:
    """Distinct territory codes hosting at least one site, for semi- and anti-joins.

    De-duplicated with a partial aggregate first, so the join side is bounded by the
    number of territories, not register rows, and adaptive execution can broadcast
    it once its real size is known.
    """
    return sites.where(F.col("country_code").isNotNull()).select("country_code").distinct()


def net_flow_with_sites(
    flows: DataFrame, sites: DataFrame, focal: str = DEFAULT_FOCAL, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Rows of ``net_flow`` whose partner hosts a site; a semi-join, so rows are not
    multiplied by the number of sites."""
    return net_flow(flows, focal, period).join(site_codes(sites), "country_code", "left_semi")


# ---------------------------------------------------------------------------
# Corridor totals and per-partner aggregates (sex 'Total' rows, repeats summed).


def corridor_totals(flows_raw: DataFrame, periods: Sequence[str] = PERIODS) -> DataFrame:
    """Summed stock per (origin, destination), NULL codes as their own groups."""
    return total_rows(flows_raw, periods).groupBy("origin_code", "dest_code").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(p).cast("long").alias(p) for p in periods]
    )


def _direction_sums(flows: DataFrame, focal: str, periods: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    d = directional(flows, focal, {p: F.col(p) for p in periods}, extra)
    is_in, is_out = F.col("direction") == "in", F.col("direction") == "out"
    aggs = [F.count(F.when(is_in, 1)).alias("_m"), F.count(F.when(is_out, 1)).alias("_n")]
    for p in periods:
        aggs += [
            F.sum(F.when(is_in, F.col(p))).alias(f"in_{p}"),
            F.sum(F.when(is_out, F.col(p))).alias(f"out_{p}"),
        ]
    return d.where(F.col("country_code").isNotNull()).groupBy("country_code", *extra).agg(*aggs)


def net_flow_totals(
    flows_raw: DataFrame, focal: str = DEFAULT_FOCAL, periods: Sequence[str] = PERIODS, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Per partner (not the focal territory) with rows both ways: summed inbound and
    outbound stock in ``period``, their difference, and the difference over all
    periods. Repeated rows are summed, never multiplied."""
    s = _direction_sums(total_rows(flows_raw, periods), focal, periods)
    s = s.where((F.col("_m") > 0) & (F.col("_n") > 0) & (F.col("country_code") != focal))
    net_all = row_total([F.col(f"in_{p}") - F.col(f"out_{p}") for p in periods])
    return s.select(
        "country_code",
        F.col(f"in_{period}").cast("long").alias(f"inbound_{period}"),
        F.col(f"out_{period}").cast("long").alias(f"outbound_{period}"),
        (F.col(f"in_{period}") - F.col(f"out_{period}")).cast("long").alias(f"net_{period}"),
        net_all.cast("long").alias("net_all"),
    )


def net_flow_by_period(flows_raw: DataFrame, focal: str = DEFAULT_FOCAL, periods: Sequence[str] = PERIODS) -> DataFrame:
    """Net stock (into focal minus out of focal) per partner and period."""
    s = _direction_sums(total_rows(flows_raw, periods), focal, periods)
    s = s.where((F.col("_m") > 0) & (F.col("_n") > 0))
    wide = s.select("country_code", *[(F.col(f"in_{p}") - F.col(f"out_{p}")).cast("long").alias(p) for p in periods])
    return wide.unpivot("country_code", list(periods), "period", "net")


def net_flow_by_sex(flows_raw: DataFrame, focal: str = DEFAULT_FOCAL, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Net stock in ``period`` per partner and recorded sex, over clean rows."""
    rows = clean_flows(flows_raw, keep=("origin_code", "dest_code", "sex"))
    s = _direction_sums(rows, focal, [period], extra=["sex"])
    s = s.where((F.col("_m") > 0) & (F.col("_n") > 0))
    return s.select("country_code", "sex", (F.col(f"in_{period}") - F.col(f"out_{period}")).cast("long").alias("net"))


def top_partners_by_net_flow(totals: DataFrame, k: int = 10, period: str = DEFAULT_PERIOD) -> DataFrame:
    """The k partners with the largest net inflow; ties by code. The top k is taken
    per partition and merged (no global sort), then numbered."""
    col = f"net_{period}"
    top = totals.orderBy(F.col(col).desc_nulls_last(), F.col("country_code").asc()).limit(k)
    order = Window.orderBy(F.col(col).desc_nulls_last(), F.col("country_code").asc())
    return top.select(F.row_number().over(order).cast("long").alias("rank"), "country_code", col)


def flow_growth_by_partner(corridors: DataFrame, focal: str = DEFAULT_FOCAL) -> DataFrame:
    """Stock in 1960 and 2000 and their ratio, per partner and direction."""
    def side(partner: str, other: str, direction: str) -> DataFrame:
        return corridors.where(
            (F.col(other) == focal) & F.col(partner).isNotNull() & (F.col(partner) != focal)
        ).select(
            F.col(partner).alias("country_code"),
            F.lit(direction).alias("direction"),
            "p1960",
            "p2000",
            (F.col("p2000").cast("double") / F.col("p1960").cast("double")).alias("growth"),
        )

    return side("origin_code", "dest_code", "in").unionByName(side("dest_code", "origin_code", "out"))


def flow_reciprocity(corridors: DataFrame, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Per unordered pair with corridors both ways: stock each way and min/max.

    One aggregate keyed on the ordered pair (least, greatest) replaces a self-join.
    """
    c = corridors.where(
        F.col("origin_code").isNotNull() & F.col("dest_code").isNotNull() & (F.col("origin_code") != F.col("dest_code"))
    )
    a = F.least("origin_code", "dest_code")
    b = F.greatest("origin_code", "dest_code")
    g = c.groupBy(a.alias("code_a"), b.alias("code_b")).agg(
        F.sum(F.when(F.col("origin_code") < F.col("dest_code"), F.col(period))).alias("a_to_b"),
        F.sum(F.when(F.col("origin_code") > F.col("dest_code"), F.col(period))).alias("b_to_a"),
    )
    g = g.where(F.col("a_to_b").isNotNull() & F.col("b_to_a").isNotNull())
    return g.select(
        "code_a",
        "code_b",
        F.col("a_to_b").cast("long").alias("a_to_b"),
        F.col("b_to_a").cast("long").alias("b_to_a"),
        (F.least("a_to_b", "b_to_a").cast("double") / F.greatest("a_to_b", "b_to_a").cast("double")).alias("balance"),
    )


def partners_without_sites(flows: DataFrame, sites: DataFrame, focal: str = DEFAULT_FOCAL) -> DataFrame:
    """Partners exchanging migrants with the focal territory that host no site, with
    the directions in which they do (``in``, ``out`` or ``both``)."""
    d = directional(flows, focal, {})
    d = d.where(F.col("country_code").isNotNull() & (F.col("country_code") != focal))
    g = d.groupBy("country_code").agg(
        F.max(F.when(F.col("direction") == "in", 1).otherwise(0)).alias("_in"),
        F.max(F.when(F.col("direction") == "out", 1).otherwise(0)).alias("_out"),
    )
    g = g.join(site_codes(sites), "country_code", "left_anti")
    directions = F.when((F.col("_in") == 1) & (F.col("_out") == 1), "both").when(F.col("_in") == 1, "in").otherwise("out")
    return g.select("country_code", directions.alias("directions"))


def corridor_outliers(corridors: DataFrame, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Corridors whose stock lies outside the box-plot fences of their origin."""
    rows = corridors.where(F.col("origin_code").isNotNull()).select("origin_code", "dest_code", period)
    return box_outliers(rows, ["origin_code"], period)


def approx_corridor_quantiles(
    corridors: DataFrame, period: str = DEFAULT_PERIOD, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quartiles per origin (each an actual value; rank error about
    1/accuracy of n), with the exact group size. One sketch per group, merged
    across tasks."""
    rows = corridors.where(F.col("origin_code").isNotNull())
    g = rows.groupBy("origin_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(period), [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return g.select(
        "origin_code",
        F.col("n").cast("long"),
        *[F.col("_q")[i].cast("long").alias(f"q{i + 1}") for i in range(3)],
    )


def corridor_hops_from_focal(
    spark: SparkSession,
    corridors: DataFrame,
    focal: str = DEFAULT_FOCAL,
    threshold: int = 1000,
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Fewest corridor hops from the focal territory, over corridors whose stock is at
    least ``threshold``."""
    edges = corridors.where(F.col(period) >= threshold).select(
        F.col("origin_code").alias("src"), F.col("dest_code").alias("dst")
    )
    return hops_from(spark, edges, focal).select(F.col("node").alias("country_code"), "hops")


def net_flow_forecast(
    flows_raw: DataFrame,
    focal: str = DEFAULT_FOCAL,
    periods: Sequence[str] = PERIODS,
    horizon_year: int = 2010,
) -> DataFrame:
    """Least-squares linear trend of each partner's net flow over the decades,
    extrapolated to ``horizon_year``: ``country_code, points, slope_per_year,
    intercept, r2, forecast``. Uses Spark's regression aggregates, one pass."""
    by_period = net_flow_by_period(flows_raw, focal, periods).where(F.col("country_code") != focal)
    year = F.substring(F.col("period"), 2, 4).cast("double")
    pts = by_period.select("country_code", year.alias("_x"), F.col("net").cast("double").alias("_y"))
    g = pts.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope("_y", "_x").alias("slope_per_year"),
        F.regr_intercept("_y", "_x").alias("intercept"),
        F.regr_r2("_y", "_x").alias("r2"),
    )
    return g.select(
        "country_code",
        F.col("points").cast("long"),
        "slope_per_year",
        "intercept",
        "r2",
        (F.col("intercept") + F.col("slope_per_year") * F.lit(float(horizon_year))).alias("forecast"),
    )


def region_period_flow(
    flows_raw: DataFrame, sites: DataFrame, focal: str = DEFAULT_FOCAL, periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Inbound and outbound stock of the focal territory per cleaned region and
    period. A partner with several cleaned regions counts under each."""
    s = _direction_sums(total_rows(flows_raw, periods), focal, periods)
    regions = (
        sites.where(F.col("region").isNotNull() & F.col("country_code").isNotNull())
        .select("country_code", normalize_whitespace("region").alias("region"))
        .distinct()
    )
    j = s.join(regions, "country_code", "inner")
    g = j.groupBy("region").agg(
        *[F.coalesce(F.sum(f"in_{p}"), F.lit(0)).cast("long").alias(f"in_{p}") for p in periods],
        *[F.coalesce(F.sum(f"out_{p}"), F.lit(0)).cast("long").alias(f"out_{p}") for p in periods],
    )
    stacked = g.select(
        "region",
        F.explode(
            F.array(*[F.struct(F.lit(p).alias("period"), F.col(f"in_{p}").alias("inbound"), F.col(f"out_{p}").alias("outbound")) for p in periods])
        ).alias("_r"),
    )
    return stacked.select("region", "_r.period", "_r.inbound", "_r.outbound")


def sex_breakdown_mismatch(flows_raw: DataFrame, periods: Sequence[str] = PERIODS) -> DataFrame:
    """Corridors and periods where the female and male stocks do not add up to the
    total (values that are not whole numbers are ignored)."""
    rows = flows_raw.where(F.col("origin_code").isNotNull() & F.col("dest_code").isNotNull())
    long = rows.select(
        "origin_code",
        "dest_code",
        "sex",
        F.explode(F.array(*[F.struct(F.lit(p).alias("period"), try_parse_whole(p).alias("value")) for p in periods])).alias("_r"),
    ).select("origin_code", "dest_code", "sex", "_r.period", "_r.value")
    long = long.where(F.col("value").isNotNull())
    g = long.groupBy("origin_code", "dest_code", "period").agg(
        *[F.sum(F.when(F.col("sex") == s, F.col("value"))).alias(s.lower()) for s in ("Total", "Female", "Male")]
    )
    bad = g.where(
        F.col("total").isNotNull()
        & F.col("female").isNotNull()
        & F.col("male").isNotNull()
        & ((F.col("female") + F.col("male")) != F.col("total"))
    )
    return bad.select(
        "origin_code", "dest_code", "period", *[F.col(c).cast("long").alias(c) for c in ("total", "female", "male")]
    )
