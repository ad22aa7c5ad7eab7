"""Data-quality audits of the raw tables: spelling variants, repeated rows, late
arrivals, daily activity, and approximate sketches for very large inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.text import canonical_label, normalize_whitespace
from flowlens.operators.ordering import running_max_before, with_arrival_position
from flowlens.operators.relational import filter_equals, filter_not_equals
from flowlens.schemas import SCHEMAS

_MICROS_PER_DAY = 86_400_000_000

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_CLEAN_REGION = (
    "regexp_replace(regexp_replace(region, '[\\s\\p{Z}\\x{0b}\\x{1c}-\\x{1f}\\x{85}]+', ' ', 'g'), '^ | $', '', 'g')"
)
NON_SECTION_ROWS_SQL = """SELECT site_id, section_type FROM site_sections
WHERE site_id IS NOT NULL AND (section_type IS NULL OR section_type <> 'Section')"""
SECTIONS_OF_TYPE_SQL = """SELECT site_id, section_type FROM site_sections
WHERE site_id IS NOT NULL AND section_type = 'Consular Office'"""
REGION_LABELS_NORMALIZED_SQL = f"""SELECT region, {_CLEAN_REGION} AS clean, COUNT(*) AS rows
FROM site_register WHERE region IS NOT NULL GROUP BY region"""
COUNTRY_NAME_VARIANTS_SQL = """SELECT country_code, COUNT(DISTINCT country_name) AS names, COUNT(DISTINCT region) AS regions,
       COUNT(*) AS variants
FROM (SELECT DISTINCT country_name, country_code, region FROM site_register)
WHERE country_code IS NOT NULL GROUP BY country_code HAVING COUNT(*) >= 2"""
SECTION_TYPE_VARIANTS_SQL = """WITH v AS (SELECT section_type, lower(regexp_replace(section_type,
      '^[\\s\\p{Z}\\x{0b}\\x{1c}-\\x{1f}\\x{85}]+|[\\s\\p{Z}\\x{0b}\\x{1c}-\\x{1f}\\x{85}]+$', '', 'g')) AS canonical,
      COUNT(*) AS rows FROM site_sections WHERE section_type IS NOT NULL GROUP BY section_type)
SELECT * FROM v WHERE canonical IN (SELECT canonical FROM v GROUP BY canonical HAVING COUNT(*) >= 2)"""
DUPLICATE_SECTION_ROWS_SQL = """SELECT site_id, section_type, section_name, recorded_at, COUNT(*) AS copies
FROM site_sections GROUP BY site_id, section_type, section_name, email, phone, recorded_at HAVING COUNT(*) >= 2"""
SITE_CHANGES_PER_DAY_SQL = """SELECT DATE '1970-01-01' + CAST(epoch_us(recorded_at) // 86400000000 AS INTEGER) AS day,
       COUNT(*) AS records, COUNT(DISTINCT site_id) AS sites
FROM site_register GROUP BY 1"""
APPROX_SECTION_HEAVY_HITTERS_SQL = """WITH c AS (SELECT site_id, COUNT(*) AS estimated_rows FROM site_sections
                                   WHERE site_id IS NOT NULL GROUP BY site_id)
SELECT site_id, estimated_rows FROM c WHERE estimated_rows > 0.01 * (SELECT SUM(estimated_rows) FROM c)"""


def profile_sql(table: str) -> str:
    """DuckDB statement for the column profile of one raw table."""
    fields = SCHEMAS[table].fields
    return " UNION ALL ".join(
        f"SELECT CAST({i + 1} AS BIGINT) AS position, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
        f"COUNT(*) AS row_count, COUNT({f.name}) AS non_null_count FROM {table}"
        for i, f in enumerate(fields)
    )


PROFILE_SITE_REGISTER_SQL = profile_sql("site_register")
PROFILE_SITE_SECTIONS_SQL = profile_sql("site_sections")
PROFILE_MIGRATION_STOCK_SQL = profile_sql("migration_stock")
LATE_SITE_RECORDS_SQL = """WITH o AS (SELECT site_id, recorded_at,
       MAX(recorded_at) OVER (ORDER BY file_row_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
     FROM site_register_ordered)
SELECT site_id, recorded_at, CAST((epoch_us(prev_max) - epoch_us(recorded_at)) // 1000000 AS BIGINT) AS lateness_seconds
FROM o WHERE prev_max > recorded_at"""


# ---------------------------------------------------------------------------


def non_section_rows(sections: DataFrame, value: str = "Section") -> DataFrame:
    """Clean section rows whose type is not exactly ``value`` (NULL types kept)."""
    return filter_not_equals(sections, "section_type", value)


def sections_of_type(sections: DataFrame, section_type: str = "Consular Office") -> DataFrame:
    """Clean section rows of exactly one type (NULL never matches)."""
    return filter_equals(sections, "section_type", section_type)


def region_labels_normalized(register: DataFrame) -> DataFrame:
    """Each raw region label, its white-space-normalised form, and its row count."""
    g = register.where(F.col("region").isNotNull()).groupBy("region").agg(F.count(F.lit(1)).alias("rows"))
    return g.select("region", normalize_whitespace("region").alias("clean"), "rows")


def country_name_variants(countries: DataFrame) -> DataFrame:
    """Territory codes with more than one (name, region) spelling in the territory table."""
    g = countries.where(F.col("country_code").isNotNull()).groupBy("country_code").agg(
        F.count_distinct("country_name").alias("names"),
        F.count_distinct("region").alias("regions"),
        F.count(F.lit(1)).alias("variants"),
    )
    return g.where(F.col("variants") >= 2)


def section_type_variants(sections_raw: DataFrame) -> DataFrame:
    """Section types that differ from another recorded type only by case or
    surrounding white space. Works on one row per distinct type."""
    g = sections_raw.where(F.col("section_type").isNotNull()).groupBy("section_type").agg(
        F.count(F.lit(1)).alias("rows")
    )
    g = g.withColumn("canonical", canonical_label("section_type"))
    shared = g.groupBy("canonical").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") >= 2).select("canonical")
    return g.join(shared, "canonical", "left_semi").select("section_type", "canonical", "rows")


def duplicate_section_rows(sections_raw: DataFrame) -> DataFrame:
    """Rows occurring more than once (all columns equal, NULL equal to NULL)."""
    g = sections_raw.groupBy(*sections_raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") >= 2).select("site_id", "section_type", "section_name", "recorded_at", "copies")


def utc_day(ts_col: str | Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    ts = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def site_changes_per_day(register: DataFrame) -> DataFrame:
    """Register records and distinct sites per UTC day of ``recorded_at``; a late row
    counts in the day it was recorded, however late it arrives."""
    return register.groupBy(utc_day("recorded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("site_id").alias("sites")
    )


def late_site_records(register_files: DataFrame, chunk_rows: int = 1_000_000) -> DataFrame:
    """Register rows that arrived after a row with a later ``recorded_at``, with the
    lateness in whole seconds. ``register_files`` must be read straight from the
    register's Parquet files: arrival order is file order, then row order."""
    positioned = with_arrival_position(register_files.select("site_id", "recorded_at"))
    marked = running_max_before(positioned, "recorded_at", "_prev_max", chunk_rows=chunk_rows)
    late = marked.where(F.col("_prev_max") > F.col("recorded_at"))
    seconds = F.floor((F.unix_micros("_prev_max") - F.unix_micros("recorded_at")) / F.lit(1_000_000))
    return late.select("site_id", "recorded_at", seconds.cast("long").alias("lateness_seconds"))


def approx_sites_per_region(register: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sites per raw region label (HyperLogLog++; relative
    standard deviation ``rsd``, merged across tasks in one pass)."""
    return register.groupBy("region").agg(F.approx_count_distinct("site_id", rsd).alias("approx_sites"))


def approx_section_heavy_hitters(sections_raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Sites holding more than ``share`` of all section rows with a site id.

    Counts are partial aggregates (each task reduces its rows to one count per site
    before the shuffle), so a site holding a third of all rows costs nothing extra;
    the counts reported are exact, which meets any error bound. The total is taken
    from the per-site counts, attached on a one-row table.
    """
    rows = sections_raw.where(F.col("site_id").isNotNull())
    per_site = rows.groupBy("site_id").agg(F.count(F.lit(1)).alias("estimated_rows"))
    total = per_site.agg(F.sum("estimated_rows").alias("_total")).withColumn("_k", F.lit(1))
    j = per_site.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k", "inner")
    return j.where(F.col("estimated_rows") > F.lit(share) * F.col("_total")).select("site_id", "estimated_rows")

