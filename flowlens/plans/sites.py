"""Site register analyses: current and as-of state, version history, per-territory
and per-region site and section figures, link audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.text import count_substring_matches, normalize_whitespace
from flowlens.operators.distributions import box_outliers, box_stats
from flowlens.operators.relational import order_columns
from flowlens.operators.versions import as_of, latest_per_key, version_history
from flowlens.plans.charts import box_stats_sql
from flowlens.plans.clean import CLEAN_LINKS_CTE, SQL_WHITESPACE, clean_links
from flowlens.plans.flows import NET_FLOW_TOTALS_SQL
from flowlens.plans.reports import sections_per_site

DEFAULT_AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

# Latest version per site; among rows sharing the latest time, the greatest by the
# remaining columns in table order (NULL lowest), the same choice the Spark job makes.
_TIE_BREAK = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ("site_name", "site_kind", "country_code", "country_name", "region", "city", "address", "social_links")
)
_CURRENT = (
    "SELECT * FROM site_register QUALIFY ROW_NUMBER() OVER "
    f"(PARTITION BY site_id ORDER BY recorded_at DESC, {_TIE_BREAK}) = 1"
)
_CLEAN_REGION = (
    "regexp_replace(regexp_replace(region, '[\\s\\p{Z}\\x{0b}\\x{1c}-\\x{1f}\\x{85}]+', ' ', 'g'), '^ | $', '', 'g')"
)

SITE_REGISTER_CURRENT_SQL = _CURRENT
SITE_REGISTER_STREAM_UPSERT_SQL = (
    f"SELECT site_id, site_name, country_code, region, social_links, recorded_at FROM ({_CURRENT})"
)
SITE_REGISTER_AS_OF_SQL = (
    "SELECT site_id, site_name, country_code, region, social_links, recorded_at FROM site_register "
    "WHERE recorded_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00' QUALIFY ROW_NUMBER() OVER "
    f"(PARTITION BY site_id ORDER BY recorded_at DESC, {_TIE_BREAK}) = 1"
)
# Consecutive distinct versions in time order; rows sharing a time are ordered by the
# remaining columns (NULL first), the order the Spark job uses.
_VERSION_ORDER = ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in ("site_name", "site_kind", "country_code", "country_name", "region", "city", "address", "social_links")
)
SITE_VERSION_HISTORY_SQL = f"""WITH d AS (SELECT DISTINCT * FROM site_register),
o AS (SELECT site_id, recorded_at, site_name,
             LAG(site_name) OVER (PARTITION BY site_id ORDER BY recorded_at, {_VERSION_ORDER}) AS prev_name,
             ROW_NUMBER() OVER (PARTITION BY site_id ORDER BY recorded_at, {_VERSION_ORDER}) AS rn
      FROM d)
SELECT site_id, COUNT(*) AS versions, MIN(recorded_at) AS first_at, MAX(recorded_at) AS last_at,
       CAST(SUM(CASE WHEN rn > 1 AND site_name IS DISTINCT FROM prev_name THEN 1 ELSE 0 END) AS BIGINT) AS name_changes
FROM o GROUP BY site_id"""

NET_FLOW_RANK_IN_REGION_SQL = f"""WITH t AS ({NET_FLOW_TOTALS_SQL}),
r AS (SELECT DISTINCT country_code, {_CLEAN_REGION} AS region FROM ({_CURRENT})
      WHERE region IS NOT NULL AND country_code IS NOT NULL)
SELECT r.region, t.country_code, t.net_p2000,
       CAST(ROW_NUMBER() OVER (PARTITION BY r.region ORDER BY t.net_p2000 DESC, t.country_code) AS BIGINT) AS rank
FROM t JOIN r USING (country_code)"""

SITES_PER_COUNTRY_SQL = f"""SELECT country_code, site_kind, COUNT(*) AS sites, COUNT(site_name) AS named_sites
FROM ({_CURRENT}) GROUP BY country_code, site_kind"""

SECTIONS_PER_COUNTRY_SQL = f"""WITH s AS (SELECT site_id, COUNT(section_type) AS section_count FROM site_sections
                                   WHERE site_id IS NOT NULL GROUP BY site_id)
SELECT c.country_code, COUNT(*) AS sites, CAST(SUM(s.section_count) AS BIGINT) AS sections,
       SUM(s.section_count) / COUNT(*) AS avg_sections
FROM s JOIN ({_CURRENT}) c ON s.site_id = c.site_id GROUP BY c.country_code"""

SITES_WITHOUT_SECTIONS_SQL = f"""SELECT site_id, site_name, country_code FROM ({_CURRENT}) c
WHERE NOT EXISTS (SELECT 1 FROM site_sections s WHERE s.site_id = c.site_id)"""

UNLABELED_LINKS_SQL = f"""WITH {CLEAN_LINKS_CTE}
SELECT c.country_code, l.site_id, l.url, CAST(length(l.url) AS BIGINT) AS length
FROM clean_links l JOIN ({_CURRENT}) c ON l.site_id = c.site_id WHERE l.network IS NULL"""

AMBIGUOUS_LINKS_SQL = f"""WITH {CLEAN_LINKS_CTE}
SELECT site_id, url, network, matches FROM (
  SELECT *, CAST((strpos(url, 'twitter') > 0)::INT + (strpos(url, 'instagram') > 0)::INT
              + (strpos(url, 'facebook') > 0)::INT + (strpos(url, 'youtube') > 0)::INT AS BIGINT) AS matches
  FROM clean_links) WHERE matches >= 2"""

NETWORK_SHARE_SQL = f"""WITH {CLEAN_LINKS_CTE}
SELECT network, COUNT(*) AS links, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM clean_links GROUP BY network"""

SITES_PER_REGION_CURRENT_SQL = f"""SELECT {_CLEAN_REGION} AS region, COUNT(site_name) AS site_count
FROM ({_CURRENT}) GROUP BY 1"""

SECTION_TYPE_BY_REGION_SQL = f"""SELECT {_CLEAN_REGION.replace('region,', 'c.region,')} AS region, s.section_type,
       COUNT(*) AS sections, COUNT(DISTINCT s.site_id) AS sites
FROM site_sections s JOIN ({_CURRENT}) c ON s.site_id = c.site_id
WHERE c.region IS NOT NULL GROUP BY 1, 2"""

NETWORK_SITES_BY_REGION_SQL = f"""WITH cur AS ({_CURRENT}),
pieces AS (SELECT DISTINCT site_id, {_CLEAN_REGION} AS region,
             unnest(string_split(regexp_replace(social_links, '^{SQL_WHITESPACE}+|{SQL_WHITESPACE}+$', '', 'g'), ' // ')) AS url
           FROM cur WHERE social_links IS NOT NULL AND region IS NOT NULL),
lab AS (SELECT *, CASE WHEN strpos(url, 'twitter') > 0 THEN 'Twitter' WHEN strpos(url, 'instagram') > 0 THEN 'Instagram'
                       WHEN strpos(url, 'facebook') > 0 THEN 'Facebook' WHEN strpos(url, 'youtube') > 0 THEN 'Youtube' END AS network
        FROM pieces)
SELECT region, network, COUNT(DISTINCT site_id) AS sites, COUNT(DISTINCT (site_id, url)) AS links
FROM lab WHERE network IS NOT NULL GROUP BY region, network"""

_PER_SITE_REGION = f"""SELECT s.site_id, {_CLEAN_REGION.replace('region,', 'c.region,')} AS region, s.section_count
FROM (SELECT site_id, COUNT(section_type) AS section_count FROM site_sections WHERE site_id IS NOT NULL GROUP BY site_id) s
JOIN ({_CURRENT}) c ON s.site_id = c.site_id WHERE c.region IS NOT NULL"""

SECTION_COUNT_STATS_BY_REGION_SQL = box_stats_sql(f"SELECT region, section_count AS v FROM ({_PER_SITE_REGION})")

_PER_SITE_KIND = f"""SELECT s.site_id, c.site_kind, s.section_count
FROM (SELECT site_id, COUNT(section_type) AS section_count FROM site_sections WHERE site_id IS NOT NULL GROUP BY site_id) s
JOIN ({_CURRENT}) c ON s.site_id = c.site_id WHERE c.site_kind IS NOT NULL"""

SECTION_COUNT_STATS_BY_KIND_SQL = box_stats_sql(
    f"SELECT site_kind, section_count AS v FROM ({_PER_SITE_KIND})", key="site_kind"
)

SECTION_COUNT_OUTLIERS_SQL = f"""WITH v AS ({_PER_SITE_REGION}),
q AS (SELECT region, quantile_cont(section_count, 0.25) AS q1, quantile_cont(section_count, 0.75) AS q3 FROM v GROUP BY region)
SELECT v.region, v.site_id, v.section_count FROM v JOIN q USING (region)
WHERE v.section_count < q1 - 1.5 * (q3 - q1) OR v.section_count > q3 + 1.5 * (q3 - q1)"""


# ---------------------------------------------------------------------------


def site_register_current(register: DataFrame) -> DataFrame:
    """Latest version of each site by ``recorded_at`` (event time, not arrival)."""
    return latest_per_key(register, "site_id", "recorded_at")


def site_register_as_of(register: DataFrame, instant=DEFAULT_AS_OF) -> DataFrame:
    """Each site as of ``instant``: its latest version recorded at or before it."""
    state = as_of(register, "site_id", "recorded_at", instant)
    return state.select("site_id", "site_name", "country_code", "region", "social_links", "recorded_at")


def site_version_history(register: DataFrame) -> DataFrame:
    """Per site: distinct versions, first and last time, and renames between
    consecutive versions in time order."""
    return version_history(register, "site_id", "recorded_at", "site_name").select(
        "site_id", F.col("versions").cast("long"), "first_at", "last_at", "name_changes"
    )


def current_regions(current: DataFrame) -> DataFrame:
    """``site_id, country_code, region`` with white-space-cleaned region labels."""
    return current.select("site_id", "country_code", normalize_whitespace("region").alias("region"))


def sites_per_country(current: DataFrame) -> DataFrame:
    """Current sites and named current sites per territory code and site kind."""
    return current.groupBy("country_code", "site_kind").agg(
        F.count(F.lit(1)).alias("sites"), F.count("site_name").alias("named_sites")
    )


def sections_per_country(current: DataFrame, sections: DataFrame) -> DataFrame:
    """Sections and sites per territory from the current register."""
    j = sections_per_site(sections).join(current.select("site_id", "country_code"), "site_id", "inner")
    g = j.groupBy("country_code").agg(F.count(F.lit(1)).alias("sites"), F.sum("section_count").cast("long").alias("sections"))
    return g.withColumn("avg_sections", F.col("sections").cast("double") / F.col("sites").cast("double"))


def sites_without_sections(current: DataFrame, sections_raw: DataFrame) -> DataFrame:
    """Current sites with no section row at all (NULL section types still count)."""
    listed = sections_raw.where(F.col("site_id").isNotNull()).select("site_id")
    return current.join(listed, "site_id", "left_anti").select("site_id", "site_name", "country_code")


def unlabeled_links(links: DataFrame, current: DataFrame) -> DataFrame:
    """Links no network rule recognises, with their site's territory, for review."""
    j = links.where(F.col("network").isNull()).join(current.select("site_id", "country_code"), "site_id", "inner")
    return j.select("country_code", "site_id", "url", F.length("url").cast("long").alias("length"))


def ambiguous_links(links: DataFrame) -> DataFrame:
    """Links naming two or more networks, where first-match labelling may mislead."""
    return links.withColumn("matches", count_substring_matches("url")).where(F.col("matches") >= 2).select(
        "site_id", "url", "network", "matches"
    )


def network_share(links: DataFrame) -> DataFrame:
    """Share of links per network label (NULL a group); shares add to 1. The total
    is taken over the handful of per-label counts, not the links."""
    g = links.groupBy("network").agg(F.count(F.lit(1)).alias("links"))
    total = F.sum("links").over(Window.partitionBy())
    return g.withColumn("share", F.col("links").cast("double") / total.cast("double"))


def network_sites_by_region(current: DataFrame) -> DataFrame:
    """Per cleaned region and network: current sites using it and their links."""
    links = clean_links(current).where(F.col("network").isNotNull())
    regions = current_regions(current).where(F.col("region").isNotNull()).select("site_id", "region")
    j = links.join(regions, "site_id", "inner")
    return j.groupBy("region", "network").agg(
        F.count_distinct("site_id").alias("sites"), F.count(F.lit(1)).alias("links")
    )


def sites_per_region_current(current: DataFrame) -> DataFrame:
    """Named current sites per cleaned region label (NULL a group), sorted by count
    descending, then region, NULL last."""
    g = current.select(normalize_whitespace("region").alias("region"), "site_name").groupBy("region").agg(
        F.count("site_name").alias("site_count")
    )
    return g.orderBy(*order_columns([("site_count", "desc"), "region"]))


def section_type_by_region(sections: DataFrame, current: DataFrame) -> DataFrame:
    """Section rows and distinct sites per cleaned region and section type."""
    regions = current_regions(current).where(F.col("region").isNotNull()).select("site_id", "region")
    j = sections.join(regions, "site_id", "inner")
    return j.groupBy("region", "section_type").agg(
        F.count(F.lit(1)).alias("sections"), F.count_distinct("site_id").alias("sites")
    )


def _section_counts_by_region(sections: DataFrame, current: DataFrame) -> DataFrame:
    regions = current_regions(current).where(F.col("region").isNotNull()).select("site_id", "region")
    return sections_per_site(sections).join(regions, "site_id", "inner").select("region", "site_id", "section_count")


def section_count_stats_by_region(sections: DataFrame, current: DataFrame) -> DataFrame:
    """Box-plot statistics of sections per site, per cleaned region."""
    return box_stats(_section_counts_by_region(sections, current), ["region"], "section_count")


def section_count_stats_by_kind(sections: DataFrame, current: DataFrame) -> DataFrame:
    """Box-plot statistics of sections per current site, per site kind as recorded
    (embassy, consulate, ...), to compare how fully each kind of site is staffed.
    Sites without a kind are left out."""
    kinds = current.where(F.col("site_kind").isNotNull()).select("site_id", "site_kind")
    counts = sections_per_site(sections).join(kinds, "site_id", "inner")
    return box_stats(counts.select("site_kind", "section_count"), ["site_kind"], "section_count")


def section_count_outliers(sections: DataFrame, current: DataFrame) -> DataFrame:
    """Sites whose section count lies outside their region's box-plot fences."""
    return box_outliers(_section_counts_by_region(sections, current), ["region"], "section_count")


def net_flow_rank_in_region(totals: DataFrame, current: DataFrame, period: str = "p2000") -> DataFrame:
    """Rank of each partner's net inflow within each cleaned region of its current
    sites (descending, ties by code). A code with several regions ranks in each."""
    regions = (
        current_regions(current)
        .where(F.col("region").isNotNull() & F.col("country_code").isNotNull())
        .select("country_code", "region")
        .distinct()
    )
    col = f"net_{period}"
    w = Window.partitionBy("region").orderBy(F.col(col).desc(), F.col("country_code").asc())
    j = totals.join(regions, "country_code", "inner")
    return j.select("region", "country_code", col, F.row_number().over(w).cast("long").alias("rank"))
