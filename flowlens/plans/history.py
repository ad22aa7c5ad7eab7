"""The register's whole history as versions with a start and an end, kept current delivery by
delivery, and the sections as they were when they were listed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.intervals import join_as_of, mark_versions
from flowlens.schemas import SITE_REGISTER
from flowlens.sources.buckets import BucketedTable

DESCRIPTION = tuple(name for name in SITE_REGISTER.fieldNames() if name not in ("site_id", "recorded_at"))

# Rows of the stored history: one per site and time of recording. Rows that change nothing stay too,
# since a late row may come between them and the change before.
HISTORY_SCHEMA = (
    "site_id string, " + ", ".join(f"{name} string" for name in DESCRIPTION)
    + ", recorded_at timestamp, starts_version boolean, valid_to timestamp"
)

# Reference SQL (DuckDB dialect).
_GREATEST = ", ".join(f"{name} DESC NULLS LAST" for name in DESCRIPTION)
_CONTENT = ", ".join(DESCRIPTION)
SITE_REGISTER_HISTORY_SQL = f"""WITH once AS (
  SELECT * FROM site_register
  QUALIFY row_number() OVER (PARTITION BY site_id, recorded_at ORDER BY {_GREATEST}) = 1),
compared AS (
  SELECT *, row({_CONTENT}) IS DISTINCT FROM lag(row({_CONTENT})) OVER site
            OR row_number() OVER site = 1 AS starts
  FROM once WINDOW site AS (PARTITION BY site_id ORDER BY recorded_at))
SELECT site_id, {_CONTENT}, recorded_at AS valid_from,
       lead(recorded_at) OVER (PARTITION BY site_id ORDER BY recorded_at) AS valid_to
FROM compared WHERE starts"""
SECTIONS_AS_LISTED_SQL = f"""WITH history AS ({SITE_REGISTER_HISTORY_SQL})
SELECT s.site_id, section_type, section_name, recorded_at, site_name, country_code, region, valid_from
FROM site_sections s
LEFT JOIN history h ON h.site_id = s.site_id AND valid_from <= recorded_at AND (valid_to IS NULL OR recorded_at < valid_to)
WHERE s.site_id IS NOT NULL"""


def _with_new_rows(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """The marked rows of all sites of both tables. Of rows that share site and time, the
    greatest by the remaining columns counts, whichever came first."""
    rows = stored.select(SITE_REGISTER.fieldNames()).unionByName(delivered.select(SITE_REGISTER.fieldNames()))
    return mark_versions(rows, "site_id", "recorded_at", DESCRIPTION)


def merge_into_history(table: BucketedTable, delivered: DataFrame) -> DataFrame:
    """Add delivered register rows to the stored history and return all its versions.

    Late rows split or end the versions they fall into. Deliveries may come in any order and
    repeatedly; the result is the same.
    """
    return versions(table.merge(delivered, _with_new_rows))


def versions(stored: DataFrame) -> DataFrame:
    """One row per version of a site: what it said, from when, and until when (NULL: still)."""
    starts = stored.where("starts_version")
    return starts.select("site_id", *DESCRIPTION, F.col("recorded_at").alias("valid_from"), "valid_to")


def sections_as_listed(sections: DataFrame, history: DataFrame) -> DataFrame:
    """Every section row of a named site with that site's name, territory and region as they
    stood when the section was listed; NULL where the site was not yet or never recorded."""
    listed = sections.where(F.col("site_id").isNotNull()).select("site_id", "section_type", "section_name", "recorded_at")
    columns = ["site_name", "country_code", "region", "valid_from"]
    return join_as_of(listed, history, "site_id", "recorded_at", "valid_from", columns)
