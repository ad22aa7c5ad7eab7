"""Cleaning jobs: the five clean tables (sections, sites, territories, flows, links)
and the quarantine tables that record what cleaning removed and why.

None of these shuffles except the two de-duplications (territories and links),
which are partial aggregates: each task reduces its rows before the exchange.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.numbers import is_missing, is_whole_number, parse_whole_strict, try_parse_whole
from flowlens.functions.text import classify_by_substring, split_delimited, strip_text
from flowlens.operators.ordering import replicate_rows
from flowlens.settings import LINK_SEPARATOR, MISSING_MARK, NETWORK_RULES, PERIODS

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the raw tables by name) for the clean tables.

# Text to whole number as the cleaning reads it: digits, optionally with '.0'.
_SQL_WHOLE = "CAST(regexp_extract({c}, '^(-?[0-9]+)', 1) AS BIGINT)"
# White space as Python strips it: Unicode spaces plus U+000B, U+001C-U+001F, U+0085.
SQL_WHITESPACE = r"[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]"

FLOW_ROWS_CTE = (
    "flow_rows AS (SELECT origin_code, dest_code, sex, "
    + ", ".join(f"{_SQL_WHOLE.format(c=p)} AS {p}" for p in PERIODS)
    + " FROM migration_stock WHERE "
    + " AND ".join(f"{p} IS NOT NULL AND {p} <> '..'" for p in PERIODS)
    + ")"
)
CLEAN_FLOW_ROWS_CTE = (
    FLOW_ROWS_CTE
    + ", clean_flow_rows AS (SELECT * FROM flow_rows WHERE "
    + " AND ".join(f"{p} <> 0" for p in PERIODS)
    + ")"
)
CLEAN_FLOWS_SQL = (
    f"WITH {CLEAN_FLOW_ROWS_CTE} SELECT origin_code, dest_code, {', '.join(PERIODS)} FROM clean_flow_rows"
)
CLEAN_FLOWS_ALL_ZERO_SQL = (
    f"WITH {FLOW_ROWS_CTE} SELECT origin_code, dest_code, {', '.join(PERIODS)} FROM flow_rows WHERE "
    + " OR ".join(f"{p} <> 0" for p in PERIODS)
)
CLEAN_SECTIONS_SQL = "SELECT site_id, section_type FROM site_sections WHERE site_id IS NOT NULL"
CLEAN_SITES_SQL = "SELECT site_id, site_name, country_code FROM site_register"
CLEAN_COUNTRIES_SQL = "SELECT DISTINCT country_name, country_code, region FROM site_register"
CLEAN_LINKS_CTE = (
    "link_pieces AS (SELECT DISTINCT site_id, url FROM (SELECT site_id, "
    f"unnest(string_split(regexp_replace(social_links, '^{SQL_WHITESPACE}+|{SQL_WHITESPACE}+$', '', 'g'), ' // ')) AS url "
    "FROM site_register WHERE social_links IS NOT NULL)), "
    "clean_links AS (SELECT site_id, url, CASE "
    "WHEN strpos(url, 'twitter') > 0 THEN 'Twitter' "
    "WHEN strpos(url, 'instagram') > 0 THEN 'Instagram' "
    "WHEN strpos(url, 'facebook') > 0 THEN 'Facebook' "
    "WHEN strpos(url, 'youtube') > 0 THEN 'Youtube' END AS network FROM link_pieces)"
)
CLEAN_LINKS_SQL = f"WITH {CLEAN_LINKS_CTE} SELECT site_id, url, network FROM clean_links"
FLOWS_QUARANTINE_SQL = (
    "WITH labelled AS (SELECT origin_code, dest_code, sex, CASE "
    + "WHEN " + " OR ".join(f"{p} IS NULL" for p in PERIODS) + " THEN 'null_value' "
    + "WHEN " + " OR ".join(f"{p} = '..'" for p in PERIODS) + " THEN 'missing_mark' "
    + "WHEN "
    + " OR ".join(f"TRY_CAST(regexp_extract({p}, '^(-?[0-9]+)', 1) AS BIGINT) = 0" for p in PERIODS)
    + " THEN 'zero_value' END AS reason FROM migration_stock) "
    "SELECT * FROM labelled WHERE reason IS NOT NULL"
)
SECTIONS_QUARANTINE_SQL = """WITH r AS (SELECT s.*, ROW_NUMBER() OVER (
    PARTITION BY s.site_id, s.section_type, s.section_name, s.email, s.phone, s.recorded_at) AS rn
  FROM site_sections s)
SELECT site_id, section_type, recorded_at, CASE
  WHEN site_id IS NULL THEN 'missing_site_id'
  WHEN NOT EXISTS (SELECT 1 FROM site_register g WHERE g.site_id = r.site_id) THEN 'unknown_site'
  WHEN rn > 1 THEN 'duplicate' END AS reason
FROM r"""


# ---------------------------------------------------------------------------
# Clean tables.


def clean_sections(sections_raw: DataFrame) -> DataFrame:
    """Section rows that name a site, repeats kept, columns unchanged."""
    return sections_raw.where(F.col("site_id").isNotNull()).select("site_id", "section_type")


def clean_sites(sites_raw: DataFrame) -> DataFrame:
    """Every register row projected to id, name and territory code."""
    return sites_raw.select("site_id", "site_name", "country_code")


def clean_countries(sites_raw: DataFrame) -> DataFrame:
    """Distinct (name, code, region) triples, labels as recorded.

    A code with several spellings keeps several rows; joins to this table multiply
    accordingly, which the reports rely on.
    """
    return sites_raw.select("country_name", "country_code", "region").distinct()


def _all(conds: Sequence[Column]) -> Column:
    return functools.reduce(lambda a, b: a & b, conds)


def _any(conds: Sequence[Column]) -> Column:
    return functools.reduce(lambda a, b: a | b, conds)


def flow_rows(
    flows_raw: DataFrame,
    periods: Sequence[str] = PERIODS,
    mark: str = MISSING_MARK,
    keep: Sequence[str] = ("origin_code", "dest_code"),
) -> DataFrame:
    """Rows whose periods are all present (not NULL, not the mark), counts cast to
    64-bit integers. Any other text in a period fails the job, whatever the row's other
    periods hold."""
    return checked_periods(flows_raw, periods, mark).select(
        *keep, *[parse_whole_strict(p, p, mark).alias(p) for p in periods]
    )


def checked_periods(flows_raw: DataFrame, periods: Sequence[str] = PERIODS, mark: str = MISSING_MARK) -> DataFrame:
    """Rows with all periods present; the job fails if any row has an unreadable one.

    All periods are checked in one condition, so no earlier filter can skip the check.
    """
    readable = _all([is_missing(p, mark) | is_whole_number(p) for p in periods])
    shown = F.concat_ws(", ", *[F.coalesce(F.col(p), F.lit("NULL")) for p in periods])
    failure = F.raise_error(F.concat(F.lit("not whole numbers in "), F.lit(", ".join(periods)), F.lit(": "), shown))
    present = ~_any([is_missing(p, mark) for p in periods])
    return flows_raw.where(F.when(readable, present).otherwise(failure.cast("boolean")))


def clean_flows(
    flows_raw: DataFrame,
    periods: Sequence[str] = PERIODS,
    how: str = "any",
    mark: str = MISSING_MARK,
    keep: Sequence[str] = ("origin_code", "dest_code"),
) -> DataFrame:
    """Clean migration stock: drop rows with a NULL or missing-mark period, then rows
    with a zero period (``how='any'``) or with only zero periods (``how='all'``)."""
    rows = flow_rows(flows_raw, periods, mark, keep)
    nonzero = [F.col(p) != 0 for p in periods]
    if how == "any":
        return rows.where(_all(nonzero))
    if how == "all":
        return rows.where(_any(nonzero))
    raise ValueError(f"how must be 'any' or 'all', not {how!r}")


def total_rows(flows_raw: DataFrame, periods: Sequence[str] = PERIODS) -> DataFrame:
    """Clean flow rows of sex 'Total' only (the sexes are not added together)."""
    return clean_flows(flows_raw.where(F.col("sex") == "Total"), periods)


def clean_links(
    sites_raw: DataFrame,
    sep: str = LINK_SEPARATOR,
    rules: Sequence[tuple[str, str]] = NETWORK_RULES,
) -> DataFrame:
    """One row per distinct (site, address) over all register rows, labelled with
    the first network rule whose word it contains.

    The list is stripped before it is split, and the pieces are not trimmed, so
    padding around a separator stays on the pieces.
    """
    pieces = sites_raw.where(F.col("social_links").isNotNull()).select(
        "site_id", F.explode(split_delimited(strip_text("social_links"), sep)).alias("url")
    )
    return pieces.distinct().withColumn("network", classify_by_substring("url", rules))


# ---------------------------------------------------------------------------
# Quarantines.


def label_flow_rows(
    flows_raw: DataFrame,
    periods: Sequence[str] = PERIODS,
    mark: str = MISSING_MARK,
    bad_numbers: bool = False,
) -> DataFrame:
    """Every raw row with its parsed periods and the first rule that rejects it.

    Reasons, in order: ``null_value``, ``missing_mark``, ``bad_number`` (only when
    ``bad_numbers`` is set; otherwise such text fails the job), ``zero_value``.
    Accepted rows have a NULL reason.
    """
    any_null = _any([F.col(p).isNull() for p in periods])
    any_mark = _any([F.col(p) == mark for p in periods])
    reason = F.when(any_null, "null_value").when(any_mark, "missing_mark")
    if bad_numbers:
        parsed = {p: try_parse_whole(p) for p in periods}
        any_bad = _any([~is_whole_number(p) for p in periods])
        reason = reason.when(any_bad, "bad_number")
    else:
        parsed = {p: parse_whole_strict(p, p, mark) for p in periods}
    reason = reason.when(_any([parsed[p] == 0 for p in periods]), "zero_value")
    return flows_raw.select(
        "origin_code",
        "dest_code",
        "sex",
        *[parsed[p].alias(p) for p in periods],
        reason.alias("reason"),
    )


def flows_quarantine(flows_raw: DataFrame, periods: Sequence[str] = PERIODS, mark: str = MISSING_MARK) -> DataFrame:
    """Rows the default flow cleaning drops, each with the first rule that drops it."""
    labelled = label_flow_rows(flows_raw, periods, mark, bad_numbers=True)
    return labelled.where(F.col("reason").isNotNull()).select("origin_code", "dest_code", "sex", "reason")


def sections_quarantine(sections_raw: DataFrame, sites_raw: DataFrame) -> DataFrame:
    """Every raw section row with a reason: ``missing_site_id``, ``unknown_site``,
    ``duplicate`` (all copies of an identical row but one), or NULL when accepted.

    Identical rows are counted per group (a partial aggregate, so a hot group is
    reduced on each task), and the output copies are regenerated from the counts,
    spread over tasks; no window has to hold a group of copies.
    """
    cols = sections_raw.columns
    groups = sections_raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k"))
    known = sites_raw.where(F.col("site_id").isNotNull()).select("site_id").distinct().withColumn(
        "_known", F.lit(True)
    )
    # Each group of identical rows gives its reasons with how many rows have each.
    rejected = F.when(F.col("site_id").isNull(), "missing_site_id").when(F.col("_known").isNull(), "unknown_site")
    none = F.lit(None).cast("string")
    counted = F.when(rejected.isNotNull(), F.array(F.struct(rejected.alias("reason"), F.col("_k").alias("_n")))).otherwise(
        F.array(
            F.struct(none.alias("reason"), F.lit(1).cast("long").alias("_n")),
            F.struct(F.lit("duplicate").alias("reason"), (F.col("_k") - 1).alias("_n")),
        )
    )
    labelled = groups.join(known, "site_id", "left").select(*cols, F.inline(counted))
    return replicate_rows(labelled, "_n").select("site_id", "section_type", "recorded_at", "reason")
