"""Territory codes found by the territory's name, for records that come without one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.text import normalize_whitespace
from flowlens.plans.clean import SQL_WHITESPACE

# Columns that name a territory, with the column of its code beside each.
REGISTER_NAMES = (("country_name", "country_code"),)
STOCK_NAMES = (("origin_name", "origin_code"), ("dest_name", "dest_code"))

# Reference SQL (DuckDB dialect); it compares every name with every other.
CODES_BY_NAME_SQL = f"""WITH raw AS (
  SELECT country_name AS name, country_code AS code FROM site_register
  UNION ALL SELECT origin_name, origin_code FROM migration_stock
  UNION ALL SELECT dest_name, dest_code FROM migration_stock),
counted AS (
  SELECT lower(trim(regexp_replace(raw.name, '{SQL_WHITESPACE}+', ' ', 'g'))) AS name, code, count(*) AS n
  FROM raw GROUP BY ALL),
names AS (
  SELECT name, sum(n) FILTER (code IS NULL) AS missing, sum(n) FILTER (code IS NOT NULL) AS coded,
         max(n) FILTER (code IS NOT NULL) AS most, arg_max(code, n) FILTER (code IS NOT NULL) AS code,
         list_distinct([substring(' ' || name || ' ', i, 3) for i in range(1, length(name) + 1)]) AS parts
  FROM counted WHERE name <> '' GROUP BY name),
pairs AS (
  SELECT a.name, CASE WHEN 10 * b.most >= 9 * b.coded THEN b.code END AS code,
         len(list_intersect(a.parts, b.parts)) / len(list_distinct(a.parts || b.parts)) AS similarity
  FROM names a, names b WHERE a.missing > 0 AND b.coded > 0),
best AS (
  SELECT name, similarity, CASE WHEN count(code) = count(*) AND min(code) = max(code) THEN min(code) END AS code
  FROM pairs WHERE similarity >= 0.8 GROUP BY name, similarity
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY similarity DESC) = 1)
SELECT n.name, missing::BIGINT AS occurrences, similarity, best.code AS country_code
FROM names n LEFT JOIN best USING (name) WHERE missing > 0"""


def comparable_name(name: Column | str) -> Column:
    """Lower case with white space cleaned; accents stay."""
    return F.lower(normalize_whitespace(name))


def codes_by_name(register: DataFrame, stock: DataFrame) -> DataFrame:
    """Every name that occurs without a code, with the code of the known names most like it.

    A known name has the code that at least 90 % of its coded occurrences carry; with less
    agreement it is ambiguous. Names are alike if they share four fifths of their
    three-letter sequences. The code stays NULL if no known name is alike, or if the most
    similar ones are ambiguous or disagree.
    """
    pairs = [(register, *own) for own in REGISTER_NAMES] + [(stock, *own) for own in STOCK_NAMES]
    parts = [table.select(comparable_name(name).alias("name"), F.col(code).alias("code")) for table, name, code in pairs]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    # Two steps, so that a frequent name arrives as one count per code and task.
    counted = rows.where("name <> ''").groupBy("name", "code").agg(F.count("*").alias("n"))
    names = counted.groupBy("name").agg(
        F.sum(F.expr("if(code IS NULL, n, 0)")).alias("missing"),
        F.sum(F.expr("if(code IS NOT NULL, n, 0)")).alias("coded"),
        F.max(F.expr("if(code IS NOT NULL, struct(n, code), NULL)")).alias("most"),
    )
    padded = "concat(' ', name, ' ')"
    names = names.withColumn(
        "parts", F.expr(f"array_sort(array_distinct(transform(sequence(1, length(name)), i -> substring({padded}, i, 3))))")
    )
    asked = names.where("missing > 0").select("name", F.col("missing").alias("occurrences"), "parts")
    known = names.where("coded > 0").select(
        F.expr("if(10 * most.n >= 9 * coded, most.code, NULL)").alias("code"), F.col("name").alias("known"), F.col("parts").alias("known_parts")
    )
    best = (
        _alike(asked, known)
        .groupBy("name", "similarity")
        .agg(F.expr("if(count(code) = count(*) AND min(code) = max(code), min(code), NULL)").alias("country_code"))
        .groupBy("name")
        .agg(F.max(F.struct("similarity", "country_code")).alias("best"))
    )
    return asked.join(best, "name", "left").select("name", "occurrences", "best.similarity", "best.country_code")


def _alike(asked: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of names that share at least four fifths of their sequences.

    In any fixed order, two such names have one of their first ``n / 5 + 1`` sequences in
    common, so only names that meet there are compared.
    """

    def first(parts: str) -> Column:
        return F.explode(F.expr(f"slice({parts}, 1, size({parts}) div 5 + 1)")).alias("part")

    met = asked.select("name", "parts", first("parts")).join(known.select("*", first("known_parts")), "part")
    shared = F.size(F.array_intersect("parts", "known_parts"))
    either = F.size("parts") + F.size("known_parts") - shared
    alike = met.where(5 * shared >= 4 * either).select("name", "known", "code", (shared / either).alias("similarity"))
    return alike.distinct()


def fill_codes(table: DataFrame, found: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """The table with its missing codes filled in by name where one was found; recorded codes
    stay as they are. ``found`` has one row per name."""
    names, rows = table.columns, table
    for name, code in columns:
        codes = found.where("country_code IS NOT NULL").select(F.col("name").alias("_name"), F.col("country_code").alias("_code"))
        rows = rows.join(codes, F.col(code).isNull() & (comparable_name(name) == F.col("_name")), "left")
        rows = rows.withColumn(code, F.coalesce(code, "_code")).drop("_name", "_code")
    return rows.select(names)
