"""Each job against its reference SQL, run by DuckDB over the same raw tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from flowlens import jobs
from flowlens.plans import audits, charts, clean, flows, history, reports, sites

CASES = {
    "clean_sections": (jobs.clean_sections, clean.CLEAN_SECTIONS_SQL),
    "clean_sites": (jobs.clean_sites, clean.CLEAN_SITES_SQL),
    "clean_countries": (jobs.clean_countries, clean.CLEAN_COUNTRIES_SQL),
    "clean_flows": (jobs.clean_flows, clean.CLEAN_FLOWS_SQL),
    "clean_flows_all_zero": (jobs.clean_flows_all_zero, clean.CLEAN_FLOWS_ALL_ZERO_SQL),
    "clean_links": (jobs.clean_links, clean.CLEAN_LINKS_SQL),
    "flows_quarantine": (jobs.flows_quarantine, clean.FLOWS_QUARANTINE_SQL),
    "sections_per_site": (jobs.sections_per_site, reports.SECTIONS_PER_SITE_SQL),
    "site_section_histogram": (jobs.site_section_histogram, reports.SITE_SECTION_HISTOGRAM_SQL),
    "net_flow": (jobs.net_flow, flows.NET_FLOW_SQL),
    "net_flow_all_periods": (jobs.net_flow_all_periods, flows.NET_FLOW_ALL_PERIODS_SQL),
    "net_flow_all_periods_in_minus_out": (
        jobs.net_flow_all_periods_in_minus_out,
        flows.NET_FLOW_ALL_PERIODS_IN_MINUS_OUT_SQL,
    ),
    "net_flow_with_sites": (jobs.net_flow_with_sites, flows.NET_FLOW_WITH_SITES_SQL),
    "report_country_summary": (jobs.report_country_summary, reports.REPORT_COUNTRY_SUMMARY_SQL),
    "report_region_flow": (jobs.report_region_flow, reports.REPORT_REGION_FLOW_SQL),
    "country_networks": (jobs.country_networks, reports.COUNTRY_NETWORKS_SQL),
    "report_network_count": (jobs.report_network_count, reports.REPORT_NETWORK_COUNT_SQL),
    "report_link_directory": (jobs.report_link_directory, reports.REPORT_LINK_DIRECTORY_SQL),
    "sites_per_region": (jobs.sites_per_region, charts.SITES_PER_REGION_SQL),
    "region_country_flow": (jobs.region_country_flow, charts.REGION_COUNTRY_FLOW_SQL),
    "region_flow_distribution": (jobs.region_flow_distribution, charts.REGION_FLOW_DISTRIBUTION_SQL),
    "region_flow_drilldown": (jobs.region_flow_drilldown, charts.REGION_FLOW_DRILLDOWN_SQL),
    "region_flow_outliers": (jobs.region_flow_outliers, charts.REGION_FLOW_OUTLIERS_SQL),
    "region_median_rank": (jobs.region_median_rank, charts.REGION_MEDIAN_RANK_SQL),
    "sites_vs_flow": (jobs.sites_vs_flow, charts.SITES_VS_FLOW_SQL),
    "non_section_rows": (jobs.non_section_rows, audits.NON_SECTION_ROWS_SQL),
    "sections_of_type": (jobs.sections_of_type, audits.SECTIONS_OF_TYPE_SQL),
    "region_labels_normalized": (jobs.region_labels_normalized, audits.REGION_LABELS_NORMALIZED_SQL),
    "section_count_stats_by_kind": (jobs.section_count_stats_by_kind, sites.SECTION_COUNT_STATS_BY_KIND_SQL),
    "country_name_variants": (jobs.country_name_variants, audits.COUNTRY_NAME_VARIANTS_SQL),
    "section_type_variants": (jobs.section_type_variants, audits.SECTION_TYPE_VARIANTS_SQL),
    "duplicate_section_rows": (jobs.duplicate_section_rows, audits.DUPLICATE_SECTION_ROWS_SQL),
    "site_changes_per_day": (jobs.site_changes_per_day, audits.SITE_CHANGES_PER_DAY_SQL),
    "site_changes_per_day_stream": (jobs.site_changes_per_day_stream, audits.SITE_CHANGES_PER_DAY_SQL),
    "net_flow_totals": (jobs.net_flow_totals, flows.NET_FLOW_TOTALS_SQL),
    "net_flow_by_period": (jobs.net_flow_by_period, flows.NET_FLOW_BY_PERIOD_SQL),
    "net_flow_by_sex": (jobs.net_flow_by_sex, flows.NET_FLOW_BY_SEX_SQL),
    "corridor_totals": (jobs.corridor_totals, flows.CORRIDOR_TOTALS_SQL),
    "top_partners_by_net_flow": (jobs.top_partners_by_net_flow, flows.TOP_PARTNERS_BY_NET_FLOW_SQL),
    "flow_growth_by_partner": (jobs.flow_growth_by_partner, flows.FLOW_GROWTH_BY_PARTNER_SQL),
    "flow_reciprocity": (jobs.flow_reciprocity, flows.FLOW_RECIPROCITY_SQL),
    "partners_without_sites": (jobs.partners_without_sites, flows.PARTNERS_WITHOUT_SITES_SQL),
    "corridor_outliers": (jobs.corridor_outliers, flows.CORRIDOR_OUTLIERS_SQL),
    "region_period_flow": (jobs.region_period_flow, flows.REGION_PERIOD_FLOW_SQL),
    "sex_breakdown_mismatch": (jobs.sex_breakdown_mismatch, flows.SEX_BREAKDOWN_MISMATCH_SQL),
    "sites_per_country": (jobs.sites_per_country, sites.SITES_PER_COUNTRY_SQL),
    "sections_per_country": (jobs.sections_per_country, sites.SECTIONS_PER_COUNTRY_SQL),
    "sites_without_sections": (jobs.sites_without_sections, sites.SITES_WITHOUT_SECTIONS_SQL),
    "unlabeled_links": (jobs.unlabeled_links, sites.UNLABELED_LINKS_SQL),
    "ambiguous_links": (jobs.ambiguous_links, sites.AMBIGUOUS_LINKS_SQL),
    "network_share": (jobs.network_share, sites.NETWORK_SHARE_SQL),
    "sites_per_region_current": (jobs.sites_per_region_current, sites.SITES_PER_REGION_CURRENT_SQL),
    "section_type_by_region": (jobs.section_type_by_region, sites.SECTION_TYPE_BY_REGION_SQL),
    "network_sites_by_region": (jobs.network_sites_by_region, sites.NETWORK_SITES_BY_REGION_SQL),
    "section_count_outliers": (jobs.section_count_outliers, sites.SECTION_COUNT_OUTLIERS_SQL),
    "section_count_stats_by_region": (jobs.section_count_stats_by_region, sites.SECTION_COUNT_STATS_BY_REGION_SQL),
    "site_register_current": (jobs.site_register_current, sites.SITE_REGISTER_CURRENT_SQL),
    "site_register_stream_upsert": (jobs.site_register_stream_upsert, sites.SITE_REGISTER_STREAM_UPSERT_SQL),
    "site_register_as_of": (jobs.site_register_as_of, sites.SITE_REGISTER_AS_OF_SQL),
    "site_version_history": (jobs.site_version_history, sites.SITE_VERSION_HISTORY_SQL),
    "site_register_history": (jobs.site_register_history, history.SITE_REGISTER_HISTORY_SQL),
    "sections_as_listed": (jobs.sections_as_listed, history.SECTIONS_AS_LISTED_SQL),
    "net_flow_rank_in_region": (jobs.net_flow_rank_in_region, sites.NET_FLOW_RANK_IN_REGION_SQL),
    "net_flow_forecast": (jobs.net_flow_forecast, flows.NET_FLOW_FORECAST_SQL),
    "corridor_hops_from_focal": (jobs.corridor_hops_from_focal, flows.CORRIDOR_HOPS_FROM_FOCAL_SQL),
    "approx_section_heavy_hitters": (jobs.approx_section_heavy_hitters, audits.APPROX_SECTION_HEAVY_HITTERS_SQL),
    "corridor_totals_upsert": (jobs.corridor_totals_upsert, flows.CORRIDOR_TOTALS_UPSERT_SQL),
    "profile_site_register": (jobs.profile_site_register, audits.PROFILE_SITE_REGISTER_SQL),
    "profile_site_sections": (jobs.profile_site_sections, audits.PROFILE_SITE_SECTIONS_SQL),
    "profile_migration_stock": (jobs.profile_migration_stock, audits.PROFILE_MIGRATION_STOCK_SQL),
    "sections_quarantine": (jobs.sections_quarantine, clean.SECTIONS_QUARANTINE_SQL),
    "run_all_reports": (jobs.run_all_reports, jobs.RUN_ALL_REPORTS_SQL),
    "export_reports": (jobs.export_reports, jobs.EXPORT_REPORTS_SQL),
    "sections_stream_counts": (jobs.sections_stream_counts, reports.SECTIONS_PER_SITE_SQL),
    "flows_stream_clean": (jobs.flows_stream_clean, clean.CLEAN_FLOWS_SQL),
    "links_stream_directory": (jobs.links_stream_directory, clean.CLEAN_LINKS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("site_register", "site_sections", "migration_stock"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck(sf001):
    return _duck(sf001)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    folder = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    candidates = [os.path.join(data_root, "odd"), folder]
    for c in candidates:
        if os.path.exists(os.path.join(c, "site_register.parquet")):
            return c
    pytest.skip("no odd-rows sample next to the test data")


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, duck, name):
    job, sql = CASES[name]
    df = job(spark, sf001)
    rel = duck.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    got, want = _bag(df.collect()), _bag(rel.fetchall())
    assert got == want


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    """The sample with NULLs, repeated rows and repeated keys."""
    job, sql = CASES[name]
    df = job(spark, odd_dir)
    rel = _duck(odd_dir).sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    got, want = _bag(df.collect()), _bag(rel.fetchall())
    assert got == want


def test_late_site_records_against_file_order(spark, sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(
        "CREATE VIEW site_register_ordered AS SELECT * FROM "
        f"read_parquet('{sf001}/site_register.parquet', file_row_number = true)"
    )
    want = _bag(con.sql(audits.LATE_SITE_RECORDS_SQL).fetchall())
    got = _bag(jobs.late_site_records(spark, sf001).collect())
    assert got == want and sum(want.values()) > 0


def test_sorted_reports_keep_order(spark, sf001, duck):
    got = [tuple(r) for r in jobs.report_region_flow(spark, sf001).collect()]
    regions = [r[0] for r in got]
    non_null = [r for r in regions if r is not None]
    assert non_null == sorted(non_null, reverse=True)
    assert all(r is not None for r in regions[: len(non_null)])
    summary = [tuple(r) for r in jobs.report_country_summary(spark, sf001).collect()]
    keys = [(-r[1], r[0]) for r in summary if r[0] is not None]
    assert keys == sorted(keys)
    assert not any(math.isnan(r[2]) for r in summary)
