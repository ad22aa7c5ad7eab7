"""Chart-ready tables: the bar chart of sites per region, the box plots of partner
net flow per region (statistics, drill-downs, outliers, median ranking) and the
scatter of net flow against site count. They return the numbers a chart is drawn
from; drawing is left to the caller."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.numbers import row_total
from flowlens.functions.text import normalize_whitespace
from flowlens.operators.distributions import box_outliers, box_stats, rank_groups_by_median
from flowlens.operators.relational import order_columns
from flowlens.plans.clean import CLEAN_FLOW_ROWS_CTE
from flowlens.plans.flows import net_flow, pair_moments
from flowlens.settings import DEFAULT_FOCAL, DEFAULT_PERIOD, PERIODS

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), focal 'JS7'.

SITES_PER_REGION_SQL = """SELECT c.region, COUNT(r.site_name) AS site_count
FROM site_register r JOIN (SELECT DISTINCT country_name, country_code, region FROM site_register) c
  ON r.country_code = c.country_code
GROUP BY c.region"""

_SUM5 = " + ".join(PERIODS)
REGION_COUNTRY_FLOW_SQL = f"""WITH {CLEAN_FLOW_ROWS_CTE},
nf AS (SELECT a.origin_code AS country_code,
              ({_SUM5.replace('p', 'b.p')}) - ({_SUM5.replace('p', 'a.p')}) AS net_flow
       FROM clean_flow_rows a JOIN clean_flow_rows b ON b.dest_code = a.origin_code
       WHERE a.dest_code = 'JS7' AND b.origin_code = 'JS7'),
rc AS (SELECT DISTINCT region, country_code FROM site_register)
SELECT rc.region, nf.country_code, AVG(nf.net_flow) AS avg_net_flow
FROM nf JOIN rc ON nf.country_code = rc.country_code
GROUP BY rc.region, nf.country_code"""

_BOX = """COUNT(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3"""


def box_stats_sql(values_sql: str, key: str = "region") -> str:
    """DuckDB statement for Tukey box statistics of ``values_sql`` (columns: key, v)."""
    return f"""WITH vals AS ({values_sql}),
q AS (SELECT {key}, {_BOX} FROM vals GROUP BY {key}),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.{key}, f.n, f.q1, f.median, f.q3,
       LEAST(MIN(CASE WHEN v >= lo THEN v END), f.q1) AS whisker_low,
       GREATEST(MAX(CASE WHEN v <= hi THEN v END), f.q3) AS whisker_high,
       COUNT(CASE WHEN v < lo OR v > hi THEN 1 END) AS outlier_count
FROM f JOIN vals USING ({key})
GROUP BY f.{key}, f.n, f.q1, f.median, f.q3"""


REGION_FLOW_DISTRIBUTION_SQL = f"""WITH b AS ({box_stats_sql(f"SELECT region, avg_net_flow AS v FROM ({REGION_COUNTRY_FLOW_SQL}) WHERE region IS NOT NULL")})
SELECT region, CAST(ROW_NUMBER() OVER (ORDER BY median, region) AS BIGINT) AS group_rank,
       n, q1, median, q3, whisker_low, whisker_high, outlier_count FROM b"""

_CLEAN_REGION = (
    "regexp_replace(regexp_replace(region, '[\\s\\p{Z}\\x{0b}\\x{1c}-\\x{1f}\\x{85}]+', ' ', 'g'), '^ | $', '', 'g')"
)
REGION_FLOW_DRILLDOWN_SQL = box_stats_sql(
    f"SELECT {_CLEAN_REGION} AS region, avg_net_flow AS v FROM ({REGION_COUNTRY_FLOW_SQL}) WHERE region IS NOT NULL"
)

REGION_FLOW_OUTLIERS_SQL = f"""WITH rf AS ({REGION_COUNTRY_FLOW_SQL}),
q AS (SELECT region, quantile_cont(avg_net_flow, 0.25) AS q1, quantile_cont(avg_net_flow, 0.75) AS q3
      FROM rf WHERE region IS NOT NULL GROUP BY region)
SELECT rf.region, rf.country_code, rf.avg_net_flow FROM rf JOIN q USING (region)
WHERE rf.avg_net_flow < q1 - 1.5 * (q3 - q1) OR rf.avg_net_flow > q3 + 1.5 * (q3 - q1)"""

REGION_MEDIAN_RANK_SQL = f"""SELECT region, median, CAST(ROW_NUMBER() OVER (ORDER BY median, region) AS BIGINT) AS group_rank
FROM (SELECT region, quantile_cont(avg_net_flow, 0.5) AS median FROM ({REGION_COUNTRY_FLOW_SQL})
      WHERE region IS NOT NULL GROUP BY region)"""

SITES_VS_FLOW_SQL = f"""WITH {CLEAN_FLOW_ROWS_CTE},
nf AS (SELECT a.origin_code AS country_code, a.p2000 - b.p2000 AS net_flow
       FROM clean_flow_rows a JOIN clean_flow_rows b ON b.dest_code = a.origin_code
       WHERE a.dest_code = 'JS7' AND b.origin_code = 'JS7'),
sc AS (SELECT country_code, COUNT(country_code) AS site_count FROM site_register GROUP BY country_code)
SELECT nf.net_flow, sc.site_count FROM nf JOIN sc ON nf.country_code = sc.country_code"""


# ---------------------------------------------------------------------------


def sites_per_region(sites: DataFrame, countries: DataFrame) -> DataFrame:
    """Bar-chart data: named site rows per raw region label (through every spelling
    of the territory), sorted by count descending, then region; NULL last."""
    named = sites.groupBy("country_code").agg(F.count("site_name").alias("_named"))
    c = countries.groupBy("country_code", "region").agg(F.count(F.lit(1)).alias("_mc"))
    g = named.join(c, "country_code", "inner").groupBy("region").agg(
        F.sum(F.col("_named") * F.col("_mc")).cast("long").alias("site_count")
    )
    return g.orderBy(*order_columns([("site_count", "desc"), "region"]))


def region_country_flow(
    countries: DataFrame,
    flows: DataFrame,
    focal: str = DEFAULT_FOCAL,
    periods: Sequence[str] = PERIODS,
) -> DataFrame:
    """Mean all-period net flow (outbound minus inbound, over the m x n row pairs)
    per raw region and partner. The mean over pairs is mean(out) - mean(in), so it
    is computed from per-partner sums without pairing rows."""
    m = pair_moments(flows, focal, row_total(periods))
    avg = (-F.col("pair_sum")).cast("double") / F.col("pairs").cast("double")
    rc = countries.select("region", "country_code").distinct()
    return m.join(rc, "country_code", "inner").select("region", "country_code", avg.alias("avg_net_flow"))


def region_flow_distribution(region_flows: DataFrame) -> DataFrame:
    """Box-plot statistics of partner net flows per raw region, regions numbered by
    ascending median (ties by region) and sorted by that rank."""
    stats = box_stats(region_flows.where(F.col("region").isNotNull()), ["region"], "avg_net_flow")
    order = Window.orderBy(F.col("median").asc(), F.col("region").asc())
    ranked = stats.withColumn("group_rank", F.row_number().over(order).cast("long"))
    return ranked.select(
        "region", "group_rank", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outlier_count"
    ).orderBy("group_rank")


def region_flow_drilldown(region_flows: DataFrame, regions: Sequence[str] | None = None) -> DataFrame:
    """Box-plot statistics for chosen regions (default: all) after white-space
    cleaning of the labels; rows whose cleaned labels match are pooled."""
    rf = region_flows.withColumn("region", normalize_whitespace("region")).where(F.col("region").isNotNull())
    if regions is not None:
        rf = rf.where(F.col("region").isin(list(regions)))
    return box_stats(rf, ["region"], "avg_net_flow")


def region_flow_outliers(region_flows: DataFrame) -> DataFrame:
    """Partner rows outside their raw region's box-plot fences."""
    rows = region_flows.where(F.col("region").isNotNull()).select("region", "country_code", "avg_net_flow")
    return box_outliers(rows, ["region"], "avg_net_flow")


def region_median_rank(region_flows: DataFrame) -> DataFrame:
    """Regions by ascending median of partner mean net flow: ``region, median, group_rank``."""
    return rank_groups_by_median(region_flows, "region", "avg_net_flow").select("region", "median", "group_rank")


def sites_vs_flow(
    sites: DataFrame, flows: DataFrame, focal: str = DEFAULT_FOCAL, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Scatter data: each paired net-flow row with the number of register rows of its
    partner territory (rows without a site drop)."""
    counts = sites.groupBy("country_code").agg(F.count("country_code").alias("site_count"))
    return net_flow(flows, focal, period).join(counts, "country_code", "inner").select("net_flow", "site_count")
