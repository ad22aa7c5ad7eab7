"""Physical-plan properties: everything stays in the JVM, cleaning does not shuffle,
and filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import pytest

from flowlens import jobs
from flowlens.plans import clean, flows, reports
from flowlens.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

LAZY_JOBS = [
    "net_flow",
    "net_flow_all_periods",
    "net_flow_with_sites",
    "net_flow_totals",
    "net_flow_by_period",
    "corridor_outliers",
    "flow_reciprocity",
    "partners_without_sites",
    "region_country_flow",
    "region_flow_distribution",
    "region_flow_drilldown",
    "region_flow_outliers",
    "region_median_rank",
    "region_period_flow",
    "sites_vs_flow",
    "sites_per_region",
    "site_section_histogram",
    "section_count_stats_by_region",
    "network_sites_by_region",
    "late_site_records",
    "site_version_history",
    "sex_breakdown_mismatch",
    "approx_corridor_quantiles",
    "net_flow_forecast",
]


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_in_plan(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_flow_cleaning_does_not_shuffle(spark, sf0001):
    text = plan(clean.clean_flows(read_table(spark, sf0001, "migration_stock")))
    assert "Exchange" not in text


def test_focal_filters_reach_the_scan(spark, sf0001):
    text = plan(flows.net_flow(clean.clean_flows(read_table(spark, sf0001, "migration_stock")), "JS7"))
    assert "EqualTo(dest_code,JS7)" in text
    assert "EqualTo(origin_code,JS7)" in text
    assert "origin_name" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_report_aggregates_without_pairing_rows(spark, sf0001):
    """Report 2 never joins inbound rows to outbound rows: one aggregate per partner."""
    reg = read_table(spark, sf0001, "site_register")
    df = reports.report_region_flow(reg, clean.clean_countries(reg), clean.clean_flows(read_table(spark, sf0001, "migration_stock")))
    text = plan(df)
    assert text.count("FileScan parquet") >= 2
    assert "Union" in text
