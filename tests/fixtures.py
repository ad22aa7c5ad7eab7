"""A small invented dataset whose expected outputs were worked out by hand.

All names, codes, addresses and counts are made up for the tests. The focal
territory is ``HUB``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.schemas import MIGRATION_STOCK, SITE_REGISTER, SITE_SECTIONS

FOCAL = "HUB"

SECTIONS = [
    ("a1", "Seccion"), ("a1", "Seccion"), ("a2", "Seccion"), ("a2", "Office"), ("a3", "Seccion"),
    ("b1", None), ("b2", "Seccion"), ("c1", "Seccion"), ("c1", "Seccion"), ("c1", "Office"),
    ("c2", "Seccion"), ("d1", "Seccion"), (None, "Seccion"),
]

# site_id, site_name, country_code, country_name, region, social_links
SITES = [
    ("a1", "Embassy A", "AAA", "Aland", "NORTH",
     "https://twitter.example/a // https://facebook.example/a // https://twitter.example/a"),
    ("a2", "Consulate A2", "AAA", "Aland", "NORTH", " https://youtube.example/twitter // @a2 // "),
    ("a3", "Consulate A3", "AAA", "Aland", "NORTH", None),
    ("a4", "Consulate A4", "AAA", "Aland", "NORTH", None),
    ("b1", "Embassy B", "BBB", "Bland", "NORTH", "https://Twitter.example/b"),
    ("b2", None, "BBB", "Bland", "NORTH", None),
    ("c1", "Embassy C", "CCC", "Cland", "FAR  SOUTH", "https://instagram.example/c  //  https://youtube.example/c"),
    ("c2", "Consulate C2", "CCC", "Cland", "FAR  SOUTH", None),
    ("d1", "Embassy D", "DDD", "Dland", "FAR  SOUTH", None),
]

# origin, dest, p1960 .. p2000
FLOWS = [
    ("AAA", "HUB", "10", "20", "30", "40", "50"), ("HUB", "AAA", "1", "2", "3", "4", "5"),
    ("BBB", "HUB", "1", "1", "1", "1", "2"), ("HUB", "BBB", "2", "2", "2", "2", "12.0"),
    ("CCC", "HUB", "5", "5", "5", "5", "5"), ("HUB", "CCC", "1", "1", "1", "1", "2"),
    ("DDD", "HUB", "0", "4", "4", "4", "9"), ("HUB", "DDD", "1", "1", "1", "1", "1"),
    ("EEE", "HUB", "3", "3", "3", "3", "3"), ("HUB", "EEE", "1", "1", "1", "1", "1"),
    ("FFF", "HUB", "..", "1", "1", "1", "1"), ("HUB", "FFF", None, "1", "1", "1", "1"),
    ("GGG", "HUB", "0", "0", "0", "0", "0"), ("AAA", "BBB", "7", "7", "7", "7", "7"),
]


def sections_df(spark: SparkSession, rows=SECTIONS) -> DataFrame:
    return spark.createDataFrame([(s, t, None, None, None, None) for s, t in rows], SITE_SECTIONS)


def sites_df(spark: SparkSession, rows=SITES) -> DataFrame:
    full = [(i, n, "Embassy", c, cn, r, None, None, links, None) for i, n, c, cn, r, links in rows]
    return spark.createDataFrame(full, SITE_REGISTER)


def flows_df(spark: SparkSession, rows=FLOWS, sex: str = "Total") -> DataFrame:
    full = [(None, o, sex, None, d, *ps) for o, d, *ps in rows]
    return spark.createDataFrame(full, MIGRATION_STOCK)
