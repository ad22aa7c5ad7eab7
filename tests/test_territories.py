"""The filled panel against its SQL, and the analyses built on it against plain Python."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from flowlens import jobs
from flowlens.functions.text import normalize_whitespace
from flowlens.plans import territories
from flowlens.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_panel_equals_its_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    db = duckdb.connect()
    db.execute(f"CREATE VIEW migration_stock AS FROM read_parquet('{data_dir}/migration_stock.parquet')")

    def bag(rows):
        return Counter((*row[:4], None if row[4] is None else round(row[4], 6), row[5]) for row in rows)

    got = bag(tuple(r) for r in jobs.migration_panel_filled(spark, data_dir).collect())
    assert got == bag(db.execute(territories.MIGRATION_PANEL_SQL).fetchall())
    assert {"reported", "derived", "interpolated"} <= {key[5] for key in got}


def test_profile_matrix_and_correlation(spark, sf0001):
    profile = jobs.territory_profile(spark, sf0001).toPandas().set_index("country_code")
    register = read_table(spark, sf0001, "site_register")
    current = jobs.site_register_current(spark, sf0001).toPandas()
    codes = {r[0] for r in register.select("country_code").collect()}
    stock = read_table(spark, sf0001, "migration_stock").toPandas()
    assert set(profile.index) == (codes | set(stock.origin_code) | set(stock.dest_code)) - {None, "JS7"}
    assert profile.sites.to_dict() == {c: int((current.country_code == c).sum()) for c in profile.index}
    labels = register.select("country_code", normalize_whitespace("region").alias("r")).toPandas().dropna()
    for code, group in labels.groupby("country_code"):
        counts = group.r.value_counts()
        assert profile.region[code] == min(counts[counts == counts.max()].index)

    panel = jobs.migration_panel_filled(spark, sf0001).toPandas()
    known = panel[(panel.sex == "Total") & panel.stock.notna()]
    matrix = jobs.region_migration_matrix(spark, sf0001).toPandas()
    assert matrix.corridors.sum() == len(known)
    for period, total in known.groupby("period").stock.sum().items():
        assert matrix[matrix.period == period].stock.sum() == pytest.approx(total)

    with_sites = profile[profile.sites > 0]
    for row in jobs.sites_flow_correlation(spark, sf0001).collect():
        points = with_sites[with_sites[row.measure].notna()]
        assert row.territories == len(points)
        assert row.pearson == pytest.approx(points.sites.corr(points[row.measure]))
        ranks = points[["sites", row.measure]].rank()
        assert row.spearman == pytest.approx(ranks.sites.corr(ranks[row.measure]))


def test_correlation_without_variation_is_null(spark):
    rows = [("A", 2, 1.0, 5.0, None), ("B", 2, 2.0, 5.0, None)]
    profile = spark.createDataFrame(rows, "country_code string, sites long, inbound_p2000 double, outbound_p2000 double, net_p2000 double")
    got = {r.measure: tuple(r)[1:] for r in territories.sites_flow_correlation(profile).collect()}
    assert got == {"inbound_p2000": (2, None, None), "outbound_p2000": (2, None, None), "net_p2000": (0, None, None)}
