"""Golden outputs on the hand-worked fixture, row order included where it matters."""

from __future__ import annotations

from collections import Counter

import pytest

from flowlens.plans import charts, clean, flows, reports
from tests.fixtures import FOCAL, flows_df, sections_df, sites_df


def rows(df):
    return [tuple(r) for r in df.collect()]


def bag(df):
    return Counter(rows(df))


@pytest.fixture(scope="module")
def tables(spark):
    reg = sites_df(spark)
    return {
        "reg": reg,
        "sections": clean.clean_sections(sections_df(spark)),
        "countries": clean.clean_countries(reg),
        "flows": clean.clean_flows(flows_df(spark)),
        "links": clean.clean_links(reg),
    }


def test_sections_per_site(tables):
    assert bag(reports.sections_per_site(tables["sections"])) == Counter(
        [("a1", 2), ("a2", 2), ("a3", 1), ("b1", 0), ("b2", 1), ("c1", 3), ("c2", 1), ("d1", 1)]
    )


def test_site_section_histogram(tables):
    h = reports.site_section_histogram(tables["reg"], reports.sections_per_site(tables["sections"]))
    assert bag(h) == Counter(
        [("AAA", 2, 2), ("AAA", 1, 1), ("BBB", 1, 0), ("BBB", 0, 1), ("CCC", 1, 3), ("CCC", 1, 1), ("DDD", 1, 1)]
    )


def test_net_flow_both_signs(tables):
    assert bag(flows.net_flow(tables["flows"], FOCAL)) == Counter([("AAA", 45), ("BBB", -10), ("CCC", 3), ("EEE", 2)])
    assert bag(flows.net_flow_all_periods(tables["flows"], FOCAL)) == Counter(
        [("AAA", -135), ("BBB", 14), ("CCC", -19), ("EEE", -10)]
    )
    assert bag(flows.net_flow_with_sites(tables["flows"], tables["reg"], FOCAL)) == Counter(
        [("AAA", 45), ("BBB", -10), ("CCC", 3)]
    )


def test_report_country_summary_order(tables):
    r = reports.report_country_summary(
        tables["reg"], tables["sections"], tables["countries"], tables["flows"], FOCAL
    )
    assert rows(r) == [
        ("Aland", 2, 2.0, 45),
        ("Aland", 1, 1.0, 45),
        ("Bland", 1, 0.0, -10),
        ("Cland", 1, 2.0, 3),
        ("Bland", 0, 1.0, -10),
    ]


def test_report_region_flow_order(tables):
    r = reports.report_region_flow(tables["reg"], tables["countries"], tables["flows"], FOCAL)
    assert rows(r) == [("NORTH", 2, 17.5), ("FAR  SOUTH", 1, 3.0)]


def test_report_network_count(tables):
    r = reports.report_network_count(tables["links"], tables["reg"], tables["countries"])
    assert bag(r) == Counter([("Aland", 2), ("Bland", 0), ("Cland", 2)])


def test_report_link_directory(tables):
    r = reports.report_link_directory(tables["links"], tables["reg"], tables["countries"])
    assert rows(r) == [
        ("Aland", "a1", "Facebook", "https://facebook.example/a"),
        ("Aland", "a1", "Twitter", "https://twitter.example/a"),
        ("Aland", "a2", "Twitter", "https://youtube.example/twitter"),
        ("Aland", "a2", None, "@a2 //"),
        ("Bland", "b1", None, "https://Twitter.example/b"),
        ("Cland", "c1", "Instagram", "https://instagram.example/c "),
        ("Cland", "c1", "Youtube", " https://youtube.example/c"),
    ]


def test_chart_tables(tables):
    assert rows(charts.sites_per_region(tables["reg"], tables["countries"])) == [("NORTH", 5), ("FAR  SOUTH", 3)]
    rf = charts.region_country_flow(tables["countries"], tables["flows"], FOCAL)
    assert bag(rf) == Counter([("NORTH", "AAA", -135.0), ("NORTH", "BBB", 14.0), ("FAR  SOUTH", "CCC", -19.0)])
    assert rows(charts.region_flow_distribution(rf)) == [
        ("NORTH", 1, 2, -97.75, -60.5, -23.25, -135.0, 14.0, 0),
        ("FAR  SOUTH", 2, 1, -19.0, -19.0, -19.0, -19.0, -19.0, 0),
    ]
    assert rows(charts.region_flow_drilldown(rf, ["FAR SOUTH"])) == [
        ("FAR SOUTH", 1, -19.0, -19.0, -19.0, -19.0, -19.0, 0)
    ]
    assert bag(charts.sites_vs_flow(tables["reg"], tables["flows"], FOCAL)) == Counter([(45, 4), (-10, 2), (3, 2)])
