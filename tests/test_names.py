"""Territory codes found by name, against a comparison of all names and on small made-up rows."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from flowlens import jobs
from flowlens.plans import names
from flowlens.schemas import MIGRATION_STOCK, SITE_REGISTER


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_comparison_of_all_names(spark, data_root, scratch, folder):
    data_dir = f"{data_root}/{folder}"
    db = duckdb.connect()
    for table in ("site_register", "migration_stock"):
        db.execute(f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')")
    got = Counter(map(tuple, jobs.territory_codes_filled(spark, data_dir, scratch).collect()))
    assert got == Counter(db.execute(names.CODES_BY_NAME_SQL).fetchall())
    assert got

    # The written tables differ from the given ones in missing codes only.
    for table, pairs in (("site_register", names.REGISTER_NAMES), ("migration_stock", names.STOCK_NAMES)):
        codes = [code for _, code in pairs]
        before = spark.read.parquet(f"{data_dir}/{table}.parquet")
        after = spark.read.parquet(f"{scratch}/{table}")
        assert after.columns == before.columns and after.count() == before.count()
        for code in codes:
            was, now = (Counter(r[0] for r in t.select(code).collect()) for t in (before, after))
            assert all(now[value] >= n for value, n in was.items() if value is not None)
        others = [c for c in before.columns if c not in codes]
        assert after.select(others).exceptAll(before.select(others)).isEmpty()


def _tables(spark, rows, stock=()):
    """Made-up register rows of a name and a code, and stock rows of both ends."""
    register = [("s", None, None, code, name, *[None] * 5) for name, code in rows]
    return (
        spark.createDataFrame(register, SITE_REGISTER),
        spark.createDataFrame([(on, oc, "Total", dn, dc, *["1"] * 5) for on, oc, dn, dc in stock], MIGRATION_STOCK),
    )


def test_spelling_ambiguity_and_ties(spark):
    register, stock = _tables(
        spark,
        [("Grand Veloria Islands", "GVI"), (" grand  VELORIA islands ", None), ("Grand Veloria Island", None)]
        + [("Torland", "TOR")] * 8 + [("Torland", "XXX")] * 2 + [("torland", None)]
        + [("aaaa", "A4"), ("aaaaaa", "A6"), ("aaaaa", None), ("", None), (" ", None), (None, None), ("x", None)],
        [("x", "X", "Élan", None), ("Elan", "ELA", "Unheard Of", None)],
    )
    found = names.codes_by_name(register, stock)
    assert {r.name: tuple(r)[1:] for r in found.collect()} == {
        "grand veloria islands": (1, 1.0, "GVI"),
        # "and" and "nd " occur twice in it: 18 sequences, all among the 20 of the longer name.
        "grand veloria island": (1, 18 / 20, "GVI"),
        "torland": (1, 1.0, None),
        "aaaaa": (1, 1.0, None),
        "x": (1, 1.0, "X"),
        "élan": (1, None, None),
        "unheard of": (1, None, None),
    }
    filled = names.fill_codes(register, found, names.REGISTER_NAMES)
    assert Counter(r.country_code for r in filled.collect()) == {"GVI": 3, "TOR": 8, "XXX": 2, "A4": 1, "A6": 1, "X": 1, None: 5}


def test_empty_tables(spark):
    register, stock = _tables(spark, [])
    found = names.codes_by_name(register, stock)
    assert found.isEmpty() and names.fill_codes(stock, found, names.STOCK_NAMES).isEmpty()
