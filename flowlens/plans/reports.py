"""The four reports: territory summary (1), regional net flow (2), networks per
territory (3) and the link directory (4), plus the tables they are built from.

Reports 1 and 2 group over joins whose sides multiply (repeated flow rows pair
m x n; a territory code with several spellings repeats every joined row). They are
computed from per-key counts and sums on each side, joined on the small aggregated
tables, which gives the same groups, counts and means as the row-level join
without ever building it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.relational import order_columns
from flowlens.plans.clean import CLEAN_FLOW_ROWS_CTE, CLEAN_LINKS_CTE
from flowlens.plans.flows import pair_moments, site_codes
from flowlens.settings import DEFAULT_FOCAL, DEFAULT_PERIOD

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), focal 'JS7', period p2000.

_SECTIONS_PER_SITE = (
    "SELECT site_id, COUNT(section_type) AS section_count FROM site_sections "
    "WHERE site_id IS NOT NULL GROUP BY site_id"
)
SECTIONS_PER_SITE_SQL = _SECTIONS_PER_SITE
SITE_SECTION_HISTOGRAM_SQL = f"""SELECT r.country_code, COUNT(r.site_name) AS site_count, s.section_count
FROM site_register r JOIN ({_SECTIONS_PER_SITE}) s ON r.site_id = s.site_id
GROUP BY r.country_code, s.section_count"""
_COUNTRIES = "SELECT DISTINCT country_name, country_code, region FROM site_register"
_NET_FLOW = f"""WITH {CLEAN_FLOW_ROWS_CTE}
SELECT a.origin_code AS country_code, a.p2000 - b.p2000 AS net_flow
FROM clean_flow_rows a JOIN clean_flow_rows b ON b.dest_code = a.origin_code
WHERE a.dest_code = 'JS7' AND b.origin_code = 'JS7'"""

REPORT_COUNTRY_SUMMARY_SQL = f"""SELECT c.country_name, h.site_count, AVG(h.section_count) AS avg_sections, n.net_flow
FROM ({SITE_SECTION_HISTOGRAM_SQL}) h
JOIN ({_COUNTRIES}) c ON h.country_code = c.country_code
JOIN ({_NET_FLOW}) n ON h.country_code = n.country_code
GROUP BY c.country_name, h.site_count, n.net_flow"""

REPORT_REGION_FLOW_SQL = f"""SELECT c.region, COUNT(c.region) AS country_count, AVG(n.net_flow) AS avg_net_flow
FROM ({_NET_FLOW}) n
JOIN ({_COUNTRIES}) c ON n.country_code = c.country_code
WHERE n.country_code IN (SELECT country_code FROM site_register)
GROUP BY c.region"""

COUNTRY_NETWORKS_SQL = f"""WITH {CLEAN_LINKS_CTE}
SELECT c.country_name, l.network
FROM clean_links l JOIN site_register r ON l.site_id = r.site_id
JOIN ({_COUNTRIES}) c ON r.country_code = c.country_code"""

REPORT_NETWORK_COUNT_SQL = f"""SELECT country_name, COUNT(DISTINCT network) AS network_count
FROM ({COUNTRY_NETWORKS_SQL}) GROUP BY country_name"""

REPORT_LINK_DIRECTORY_SQL = f"""WITH {CLEAN_LINKS_CTE}
SELECT c.country_name, l.site_id, l.network, l.url
FROM clean_links l JOIN site_register r ON l.site_id = r.site_id
JOIN ({_COUNTRIES}) c ON r.country_code = c.country_code"""


# ---------------------------------------------------------------------------


def sections_per_site(sections: DataFrame) -> DataFrame:
    """``site_id, section_count``: rows with a section type per site (repeats
    counted; a site whose types are all NULL gets 0). Input: clean sections."""
    return sections.groupBy("site_id").agg(F.count("section_type").alias("section_count"))


def site_section_histogram(sites: DataFrame, per_site: DataFrame) -> DataFrame:
    """``country_code, site_count, section_count``: per territory, how many named site
    rows have each section count. Sites without section rows drop out."""
    # Register versions are collapsed to one row per (site, territory) with their
    # count of named rows before the join, so versions never enter it.
    named = sites.groupBy("site_id", "country_code").agg(F.count("site_name").alias("_named"))
    j = named.join(per_site, "site_id", "inner")
    g = j.groupBy("country_code", "section_count").agg(F.sum("_named").cast("long").alias("site_count"))
    return g.select("country_code", "site_count", "section_count")


# Groups that a partner's inbound values are dealt over.
_SALTS = 16


def _net_flow_values(flows: DataFrame, focal: str, period: str) -> DataFrame:
    """``country_code, net_flow, pairs``: each distinct paired net-flow value with the
    number of (inbound, outbound) row pairs giving it. Rows are first reduced to
    distinct values per partner and direction, so only distinct values pair up. A
    partner's inbound values are dealt over ``_SALTS`` groups, each joined with all its
    outbound values, so one partner's pairs spread over tasks."""
    a = flows.where(F.col("dest_code") == focal).groupBy(F.col("origin_code").alias("country_code"), F.col(period).alias("_a")).agg(
        F.count(F.lit(1)).alias("_ca")
    )
    b = flows.where(F.col("origin_code") == focal).groupBy(F.col("dest_code").alias("country_code"), F.col(period).alias("_b")).agg(
        F.count(F.lit(1)).alias("_cb")
    )
    a = a.withColumn("_salt", F.pmod(F.xxhash64("_a"), F.lit(_SALTS)).cast("int"))
    b = b.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    j = a.join(b, ["country_code", "_salt"], "inner")
    return j.groupBy("country_code", (F.col("_a") - F.col("_b")).alias("net_flow")).agg(
        F.sum(F.col("_ca").cast("decimal(19,0)") * F.col("_cb")).alias("pairs")
    )


def report_country_summary(
    sites: DataFrame,
    sections: DataFrame,
    countries: DataFrame,
    flows: DataFrame,
    focal: str = DEFAULT_FOCAL,
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Report 1: ``country_name, site_count, avg_sections, net_flow`` grouped on all
    three of name, site-count and net flow (so not one row per territory), sorted by
    site count descending, then name, then the other columns; NULLs last."""
    h = site_section_histogram(sites, sections_per_site(sections))
    h_agg = h.groupBy("country_code", "site_count").agg(
        F.sum("section_count").alias("_s"), F.count(F.lit(1)).alias("_c")
    )
    c_agg = countries.groupBy("country_code", "country_name").agg(F.count(F.lit(1)).alias("_mc"))
    n_agg = _net_flow_values(flows, focal, period)
    j = h_agg.join(c_agg, "country_code", "inner").join(n_agg, "country_code", "inner")
    # Pairs of very frequent rows exceed 64 bits; their mean needs a double's precision only.
    weight = F.col("_mc") * F.col("pairs").cast("double")
    g = j.groupBy("country_name", "site_count", "net_flow").agg(
        (F.sum(F.col("_s") * weight) / F.sum(F.col("_c") * weight)).alias("avg_sections")
    )
    out = g.select("country_name", F.col("site_count").cast("long"), "avg_sections", F.col("net_flow").cast("long"))
    return out.orderBy(
        *order_columns([("site_count", "desc"), "country_name", "avg_sections", "net_flow"])
    )


def report_region_flow(
    sites: DataFrame,
    countries: DataFrame,
    flows: DataFrame,
    focal: str = DEFAULT_FOCAL,
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Report 2: per raw region label, the number of paired partner rows (over
    partners hosting a site) and their mean net flow; sorted by region descending,
    NULL last. A NULL region is a group whose count is 0."""
    m = pair_moments(flows, focal, F.col(period)).join(site_codes(sites), "country_code", "left_semi")
    c = countries.groupBy("country_code", "region").agg(F.count(F.lit(1)).alias("_mc"))
    j = m.join(c, "country_code", "inner")
    rows = F.col("pairs") * F.col("_mc")
    g = j.groupBy("region").agg(
        F.sum(F.when(F.col("region").isNotNull(), rows).otherwise(0)).cast("long").alias("country_count"),
        (F.sum(F.col("pair_sum") * F.col("_mc")).cast("double") / F.sum(rows).cast("double")).alias("avg_net_flow"),
    )
    return g.orderBy(F.col("region").desc_nulls_last())


def country_networks(links: DataFrame, sites: DataFrame, countries: DataFrame) -> DataFrame:
    """``country_name, network`` for every link, through every register row of its
    site and every spelling of its territory (rows multiply as the joins do)."""
    j = links.join(sites.select("site_id", "country_code"), "site_id", "inner")
    return j.join(countries.select("country_code", "country_name"), "country_code", "inner").select(
        "country_name", "network"
    )


def report_network_count(links: DataFrame, sites: DataFrame, countries: DataFrame) -> DataFrame:
    """Report 3: distinct network labels per territory name (0 when a territory has
    only unlabelled links; absent when it has none). Each side is reduced to its
    distinct keys first: a distinct count does not depend on multiplicity."""
    l = links.select("site_id", "network").distinct()
    s = sites.select("site_id", "country_code").distinct()
    c = countries.select("country_code", "country_name").distinct()
    j = l.join(s, "site_id", "inner").join(c, "country_code", "inner")
    return j.groupBy("country_name").agg(F.count_distinct("network").alias("network_count"))


def report_link_directory(links: DataFrame, sites: DataFrame, countries: DataFrame, ordered: bool = True) -> DataFrame:
    """Report 4: ``country_name, site_id, network, url`` for every joined link,
    sorted on all four ascending, NULLs last, binary string order. Pass
    ``ordered=False`` when the rows are sorted later anyway (after staging), to
    skip one global sort of a row-level report."""
    j = links.join(sites.select("site_id", "country_code"), "site_id", "inner")
    j = j.join(countries.select("country_code", "country_name"), "country_code", "inner")
    out = j.select("country_name", "site_id", "network", "url")
    return out.orderBy(*order_columns(["country_name", "site_id", "network", "url"])) if ordered else out
