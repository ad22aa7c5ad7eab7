"""Job entry points: each takes a session and the folder holding the raw tables
(``site_register.parquet``, ``site_sections.parquet``, ``migration_stock.parquet``)
and returns its result as a DataFrame.

Jobs whose purpose is to produce a table (clean tables, reports, quarantines,
upserts) write it under a fresh run folder inside the shared checkpoint folder
(``spark.checkpoint.dir``) and return a read of what was written; pass ``out_dir``
to choose the folder. Nothing in it is replaced: where an output exists, the next one
gets a number behind its name. Analyses return their lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.profile import table_profile
from flowlens.operators.relational import order_columns
from flowlens.plans import audits, charts, clean, corridors, flows, history, names, reports, sites, territories
from flowlens.schemas import SITE_REGISTER
from flowlens.session import new_run_dir, use_checkpoint_dir
from flowlens.settings import DEFAULT_FOCAL, DEFAULT_PERIOD, RAW_TABLES
from flowlens.sources.buckets import BucketedTable, replace_rows
from flowlens.sources.csv import csv_read_back, csv_sink
from flowlens.sources.outputs import build_from, built_from, free_path, input_state, write_table
from flowlens.sources.tables import read_table, table_path
from flowlens.streaming.ingest import stream_clean_flows, stream_section_counts
from flowlens.streaming.register import stream_changes_per_day, stream_link_directory, stream_register_upsert, upsert_latest
from flowlens.streaming.sources import stream_table


def _register(spark, data_dir):
    return read_table(spark, data_dir, "site_register")


def _sections(spark, data_dir):
    return read_table(spark, data_dir, "site_sections")


def _stock(spark, data_dir):
    return read_table(spark, data_dir, "migration_stock")


def _clean_flows(spark, data_dir):
    return clean.clean_flows(_stock(spark, data_dir))


def _current(spark, data_dir):
    return sites.site_register_current(_register(spark, data_dir))


def _run_dir(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, name)


def _written(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    return write_table(df, f"{_run_dir(spark, name, out_dir)}/{name}")


def _exported(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None, order=None) -> DataFrame:
    """Build a report once, export it as header-first CSV and return it. A report with an
    order is sorted once and kept as a checkpoint, which holds its order."""
    root = _run_dir(spark, name, out_dir)
    if order is None:
        table = write_table(df, f"{root}/{name}")
    else:
        use_checkpoint_dir(spark)
        table = _sorted(df, order).checkpoint()
    csv_sink(table, free_path(spark, f"{root}/{name}.csv"))
    return table


def _sorted(df: DataFrame, order) -> DataFrame:
    """Sort by the given columns; equal rows may lie in several partitions."""
    numbered = df.withColumn("_number", F.monotonically_increasing_id())
    return numbered.orderBy(*order_columns(order), "_number").drop("_number")


# Sort orders of the ordered outputs.
COUNTRY_SUMMARY_ORDER = [("site_count", "desc"), "country_name", "avg_sections", "net_flow"]
REGION_FLOW_ORDER = [("region", "desc")]
LINK_DIRECTORY_ORDER = ["country_name", "site_id", "network", "url"]
SITES_PER_REGION_ORDER = [("site_count", "desc"), "region"]

# ---------------------------------------------------------------------------
# Clean tables and quarantines.


def clean_sections(spark, data_dir, out_dir=None):
    return _written(spark, clean.clean_sections(_sections(spark, data_dir)), "clean_sections", out_dir)


def clean_sites(spark, data_dir, out_dir=None):
    return _written(spark, clean.clean_sites(_register(spark, data_dir)), "clean_sites", out_dir)


def clean_countries(spark, data_dir, out_dir=None):
    return _written(spark, clean.clean_countries(_register(spark, data_dir)), "clean_countries", out_dir)


def clean_flows(spark, data_dir, out_dir=None):
    return _written(spark, _clean_flows(spark, data_dir), "clean_flows", out_dir)


def clean_flows_all_zero(spark, data_dir):
    return clean.clean_flows(_stock(spark, data_dir), how="all")


def clean_links(spark, data_dir, out_dir=None):
    return _written(spark, clean.clean_links(_register(spark, data_dir)), "clean_links", out_dir)


def flows_quarantine(spark, data_dir, out_dir=None):
    return _written(spark, clean.flows_quarantine(_stock(spark, data_dir)), "flows_quarantine", out_dir)


def sections_quarantine(spark, data_dir, out_dir=None):
    """Label every raw section row, and write the accepted rows to the clean sections
    table and the rejected ones, with their reasons, to the quarantine table. Returns all
    labelled rows."""
    root = _run_dir(spark, "sections_quarantine", out_dir)
    labels = clean.sections_quarantine(_sections(spark, data_dir), _register(spark, data_dir))
    labelled = write_table(labels, f"{root}/labelled")
    accepted = F.col("reason").isNull()
    write_table(labelled.where(accepted).select("site_id", "section_type"), f"{root}/clean_sections")
    write_table(labelled.where(~accepted), f"{root}/quarantine")
    return labelled


# ---------------------------------------------------------------------------
# Register state.


def site_register_current(spark, data_dir, out_dir=None):
    """Upsert the register into the current-site table; only buckets with delivered sites change."""
    root = f"{_run_dir(spark, 'site_register_current', out_dir)}/site_register_current"
    table = BucketedTable(spark, root, ["site_id"], SITE_REGISTER)
    return table.merge(_register(spark, data_dir), upsert_latest)


def site_register_as_of(spark, data_dir, as_of=sites.DEFAULT_AS_OF):
    return sites.site_register_as_of(_register(spark, data_dir), as_of)


def site_register_history(spark, data_dir, out_dir=None, deliveries: Sequence[DataFrame] | None = None):
    """Merge delivered register rows into the stored history; return all versions.

    ``deliveries`` defaults to the register read once."""
    root = f"{_run_dir(spark, 'site_register_history', out_dir)}/site_register_history"
    table = BucketedTable(spark, root, ["site_id"], history.HISTORY_SCHEMA)
    for delivery in deliveries or [_register(spark, data_dir)]:
        merged = history.merge_into_history(table, delivery)
    return merged


def sections_as_listed(spark, data_dir, out_dir=None):
    """Write every listed section with its site as it stood then."""
    versions = site_register_history(spark, data_dir)
    return _written(spark, history.sections_as_listed(_sections(spark, data_dir), versions), "sections_as_listed", out_dir)


def site_version_history(spark, data_dir):
    return sites.site_version_history(_register(spark, data_dir))


def late_site_records(spark, data_dir):
    return audits.late_site_records(_register(spark, data_dir))


def site_changes_per_day(spark, data_dir):
    return audits.site_changes_per_day(_register(spark, data_dir))


# ---------------------------------------------------------------------------
# Profiles and audits.


def profile_site_register(spark, data_dir):
    return table_profile(_register(spark, data_dir))


def profile_site_sections(spark, data_dir):
    return table_profile(_sections(spark, data_dir))


def profile_migration_stock(spark, data_dir):
    return table_profile(_stock(spark, data_dir))


def non_section_rows(spark, data_dir):
    return audits.non_section_rows(clean.clean_sections(_sections(spark, data_dir)))


def sections_of_type(spark, data_dir, section_type="Consular Office"):
    return audits.sections_of_type(clean.clean_sections(_sections(spark, data_dir)), section_type)


def region_labels_normalized(spark, data_dir):
    return audits.region_labels_normalized(_register(spark, data_dir))


def country_name_variants(spark, data_dir):
    return audits.country_name_variants(clean.clean_countries(_register(spark, data_dir)))


def section_type_variants(spark, data_dir):
    return audits.section_type_variants(_sections(spark, data_dir))


def duplicate_section_rows(spark, data_dir):
    return audits.duplicate_section_rows(_sections(spark, data_dir))


def approx_sites_per_region(spark, data_dir):
    return audits.approx_sites_per_region(_register(spark, data_dir))


def approx_section_heavy_hitters(spark, data_dir, share=0.01):
    return audits.approx_section_heavy_hitters(_sections(spark, data_dir), share)


# ---------------------------------------------------------------------------
# Sections and sites.


def sections_per_site(spark, data_dir):
    return reports.sections_per_site(clean.clean_sections(_sections(spark, data_dir)))


def site_section_histogram(spark, data_dir):
    per_site = reports.sections_per_site(clean.clean_sections(_sections(spark, data_dir)))
    return reports.site_section_histogram(_register(spark, data_dir), per_site)


def sites_per_country(spark, data_dir):
    return sites.sites_per_country(_current(spark, data_dir))


def sections_per_country(spark, data_dir):
    return sites.sections_per_country(_current(spark, data_dir), clean.clean_sections(_sections(spark, data_dir)))


def sites_without_sections(spark, data_dir):
    return sites.sites_without_sections(_current(spark, data_dir), _sections(spark, data_dir))


def sites_per_region_current(spark, data_dir):
    return sites.sites_per_region_current(_current(spark, data_dir))


def section_type_by_region(spark, data_dir):
    return sites.section_type_by_region(clean.clean_sections(_sections(spark, data_dir)), _current(spark, data_dir))


def section_count_stats_by_region(spark, data_dir):
    return sites.section_count_stats_by_region(clean.clean_sections(_sections(spark, data_dir)), _current(spark, data_dir))


def section_count_stats_by_kind(spark, data_dir):
    return sites.section_count_stats_by_kind(clean.clean_sections(_sections(spark, data_dir)), _current(spark, data_dir))


def section_count_outliers(spark, data_dir):
    return sites.section_count_outliers(clean.clean_sections(_sections(spark, data_dir)), _current(spark, data_dir))


# ---------------------------------------------------------------------------
# Links and networks.


def _links(spark, data_dir):
    return clean.clean_links(_register(spark, data_dir))


def country_networks(spark, data_dir):
    reg = _register(spark, data_dir)
    return reports.country_networks(clean.clean_links(reg), reg, clean.clean_countries(reg))


def unlabeled_links(spark, data_dir):
    return sites.unlabeled_links(_links(spark, data_dir), _current(spark, data_dir))


def ambiguous_links(spark, data_dir):
    return sites.ambiguous_links(_links(spark, data_dir))


def network_share(spark, data_dir):
    return sites.network_share(_links(spark, data_dir))


def network_sites_by_region(spark, data_dir):
    return sites.network_sites_by_region(_current(spark, data_dir))


# ---------------------------------------------------------------------------
# Flows.


def net_flow(spark, data_dir, focal=DEFAULT_FOCAL, period=DEFAULT_PERIOD):
    return flows.net_flow(_clean_flows(spark, data_dir), focal, period)


def net_flow_all_periods(spark, data_dir, focal=DEFAULT_FOCAL):
    return flows.net_flow_all_periods(_clean_flows(spark, data_dir), focal)


def net_flow_all_periods_in_minus_out(spark, data_dir, focal=DEFAULT_FOCAL):
    return flows.net_flow_all_periods(_clean_flows(spark, data_dir), focal, sign="in_minus_out")


def net_flow_with_sites(spark, data_dir, focal=DEFAULT_FOCAL, period=DEFAULT_PERIOD):
    return flows.net_flow_with_sites(_clean_flows(spark, data_dir), _register(spark, data_dir), focal, period)


def corridor_totals(spark, data_dir):
    return flows.corridor_totals(_stock(spark, data_dir))


def net_flow_totals(spark, data_dir, focal=DEFAULT_FOCAL):
    return flows.net_flow_totals(_stock(spark, data_dir), focal)


def net_flow_by_period(spark, data_dir, focal=DEFAULT_FOCAL):
    return flows.net_flow_by_period(_stock(spark, data_dir), focal)


def net_flow_by_sex(spark, data_dir, focal=DEFAULT_FOCAL):
    return flows.net_flow_by_sex(_stock(spark, data_dir), focal)


def top_partners_by_net_flow(spark, data_dir, focal=DEFAULT_FOCAL, k=10):
    return flows.top_partners_by_net_flow(flows.net_flow_totals(_stock(spark, data_dir), focal), k)


def flow_growth_by_partner(spark, data_dir, focal=DEFAULT_FOCAL):
    return flows.flow_growth_by_partner(flows.corridor_totals(_stock(spark, data_dir)), focal)


def flow_reciprocity(spark, data_dir):
    return flows.flow_reciprocity(flows.corridor_totals(_stock(spark, data_dir)))


def partners_without_sites(spark, data_dir, focal=DEFAULT_FOCAL):
    return flows.partners_without_sites(_clean_flows(spark, data_dir), _register(spark, data_dir), focal)


def corridor_outliers(spark, data_dir):
    return flows.corridor_outliers(flows.corridor_totals(_stock(spark, data_dir)))


def approx_corridor_quantiles(spark, data_dir):
    return flows.approx_corridor_quantiles(flows.corridor_totals(_stock(spark, data_dir)))


def corridor_hops_from_focal(spark, data_dir, focal=DEFAULT_FOCAL, threshold=1000):
    return flows.corridor_hops_from_focal(spark, flows.corridor_totals(_stock(spark, data_dir)), focal, threshold)


def net_flow_forecast(spark, data_dir, focal=DEFAULT_FOCAL, horizon_year=2010):
    return flows.net_flow_forecast(_stock(spark, data_dir), focal, horizon_year=horizon_year)


def region_period_flow(spark, data_dir, focal=DEFAULT_FOCAL):
    return flows.region_period_flow(_stock(spark, data_dir), _register(spark, data_dir), focal)


def sex_breakdown_mismatch(spark, data_dir):
    return flows.sex_breakdown_mismatch(_stock(spark, data_dir))


def net_flow_rank_in_region(spark, data_dir, focal=DEFAULT_FOCAL, period=DEFAULT_PERIOD):
    totals = flows.net_flow_totals(_stock(spark, data_dir), focal, period=period)
    return sites.net_flow_rank_in_region(totals, _current(spark, data_dir), period)


# ---------------------------------------------------------------------------
# Reports and chart tables.


def report_country_summary(spark, data_dir, focal=DEFAULT_FOCAL, period=DEFAULT_PERIOD, out_dir=None):
    reg, sec = _register(spark, data_dir), _sections(spark, data_dir)
    df = reports.report_country_summary(
        reg, clean.clean_sections(sec), clean.clean_countries(reg), _clean_flows(spark, data_dir), focal, period
    )
    return _exported(spark, df, "report_country_summary", out_dir, COUNTRY_SUMMARY_ORDER)


def region_flow(spark, data_dir, focal=DEFAULT_FOCAL, period=DEFAULT_PERIOD):
    """Report 2 without its export."""
    reg = _register(spark, data_dir)
    return reports.report_region_flow(reg, clean.clean_countries(reg), _clean_flows(spark, data_dir), focal, period)


def report_region_flow(spark, data_dir, focal=DEFAULT_FOCAL, period=DEFAULT_PERIOD, out_dir=None):
    return _exported(spark, region_flow(spark, data_dir, focal, period), "report_region_flow", out_dir, REGION_FLOW_ORDER)


def report_network_count(spark, data_dir, out_dir=None):
    reg = _register(spark, data_dir)
    df = reports.report_network_count(clean.clean_links(reg), reg, clean.clean_countries(reg))
    return _exported(spark, df, "report_network_count", out_dir)


def report_link_directory(spark, data_dir, out_dir=None):
    reg = _register(spark, data_dir)
    df = reports.report_link_directory(clean.clean_links(reg), reg, clean.clean_countries(reg), ordered=False)
    return _exported(spark, df, "report_link_directory", out_dir, LINK_DIRECTORY_ORDER)


def region_flow_report_job(spark, data_dir, focal=DEFAULT_FOCAL, period=DEFAULT_PERIOD, out_dir=None):
    """Whole minimal job: raw flows and register in, report 2 out as a file.

    The clean flows are written first, so an unreadable period value fails the job even
    where no row of the focal territory is near it.
    """
    root, reg = _run_dir(spark, "region_flow_report_job", out_dir), _register(spark, data_dir)
    cflows = write_table(_clean_flows(spark, data_dir), f"{root}/clean_flows")
    df = reports.report_region_flow(reg, clean.clean_countries(reg), cflows, focal, period)
    return _exported(spark, df, "report_region_flow", root, REGION_FLOW_ORDER)


def sites_per_region(spark, data_dir):
    reg = _register(spark, data_dir)
    return charts.sites_per_region(reg, clean.clean_countries(reg))


def _region_flows(spark, data_dir, focal=DEFAULT_FOCAL):
    reg = _register(spark, data_dir)
    return charts.region_country_flow(clean.clean_countries(reg), _clean_flows(spark, data_dir), focal)


def region_country_flow(spark, data_dir, focal=DEFAULT_FOCAL):
    return _region_flows(spark, data_dir, focal)


def region_flow_distribution(spark, data_dir, focal=DEFAULT_FOCAL):
    return charts.region_flow_distribution(_region_flows(spark, data_dir, focal))


def region_flow_drilldown(spark, data_dir, regions: Sequence[str] | None = None, focal=DEFAULT_FOCAL):
    return charts.region_flow_drilldown(_region_flows(spark, data_dir, focal), regions)


def region_flow_outliers(spark, data_dir, focal=DEFAULT_FOCAL):
    return charts.region_flow_outliers(_region_flows(spark, data_dir, focal))


def region_median_rank(spark, data_dir, focal=DEFAULT_FOCAL):
    return charts.region_median_rank(_region_flows(spark, data_dir, focal))


def sites_vs_flow(spark, data_dir, focal=DEFAULT_FOCAL, period=DEFAULT_PERIOD):
    return charts.sites_vs_flow(_register(spark, data_dir), _clean_flows(spark, data_dir), focal, period)


# ---------------------------------------------------------------------------
# All territories.


def migration_panel_filled(spark, data_dir, out_dir=None):
    """Complete stock panel with gaps filled and marked, written as a table."""
    return _written(spark, territories.migration_panel(_stock(spark, data_dir)), "migration_panel_filled", out_dir)


def territory_profile(spark, data_dir, focal=DEFAULT_FOCAL, out_dir=None):
    """One row per territory with its sites, networks and exchange with the focal one."""
    per_site = reports.sections_per_site(clean.clean_sections(_sections(spark, data_dir)))
    stock = _stock(spark, data_dir)
    profile = territories.territory_profile(
        _register(spark, data_dir), _current(spark, data_dir), per_site, stock, territories.migration_panel(stock), focal
    )
    return _written(spark, profile, "territory_profile", out_dir)


def region_migration_matrix(spark, data_dir):
    """Stock from every region to every region in each decade."""
    panel = territories.migration_panel(_stock(spark, data_dir))
    return territories.region_migration_matrix(panel, territory_profile(spark, data_dir))


def sites_flow_correlation(spark, data_dir):
    """Whether territories with more sites exchange more migrants with the focal one."""
    return territories.sites_flow_correlation(territory_profile(spark, data_dir))


def decade_flow_estimates(spark, data_dir, out_dir=None):
    """People who moved between any two territories in each decade, written as a table."""
    panel = territories.migration_panel(_stock(spark, data_dir))
    return _written(spark, corridors.decade_flow_estimates(panel), "decade_flow_estimates", out_dir)


def territory_importance(spark, data_dir, follow=0.85, period=DEFAULT_PERIOD):
    """The hubs of world migration: where a traveller along the corridors spends the time."""
    panel = territories.migration_panel(_stock(spark, data_dir))
    return corridors.territory_importance(panel, new_run_dir(spark, "territory_importance"), follow, period)


def corridor_gravity_model(spark, data_dir, focal=DEFAULT_FOCAL, out_dir=None):
    """What explains the stock of a corridor: one row per term of a gravity model. Each
    corridor's stock is written beside the expected one."""
    root = _run_dir(spark, "corridor_gravity_model", out_dir)
    panel = territories.migration_panel(_stock(spark, data_dir))
    rows = write_table(corridors.gravity_corridors(panel, territory_profile(spark, data_dir, focal), focal), f"{root}/terms")
    fitted = corridors.fit_gravity(rows)
    expected = corridors.expected_stock(fitted[0]) if fitted else F.lit(None).cast("double")
    write_table(rows.select("origin_code", "dest_code", "stock", expected.alias("expected")), f"{root}/corridors")
    return corridors.gravity_table(spark, fitted)


def territory_codes_filled(spark, data_dir, out_dir=None):
    """Names recorded without a territory code and the code found for each. The register and
    the migration stock are written with those codes filled in."""
    root = _run_dir(spark, "territory_codes_filled", out_dir)
    register, stock = _register(spark, data_dir), _stock(spark, data_dir)
    found = write_table(names.codes_by_name(register, stock), f"{root}/names")
    write_table(names.fill_codes(register, found, names.REGISTER_NAMES), f"{root}/site_register")
    write_table(names.fill_codes(stock, found, names.STOCK_NAMES), f"{root}/migration_stock")
    return found


# ---------------------------------------------------------------------------
# Whole runs: export and restartable report builds.


CLEAN_OUTPUTS = ("clean_sections", "clean_sites", "clean_countries", "clean_flows", "clean_links")


def _clean_tables(spark, data_dir) -> dict[str, DataFrame]:
    reg, sec, stock = _register(spark, data_dir), _sections(spark, data_dir), _stock(spark, data_dir)
    return {
        "clean_sections": clean.clean_sections(sec),
        "clean_sites": clean.clean_sites(reg),
        "clean_countries": clean.clean_countries(reg),
        "clean_flows": clean.clean_flows(stock),
        "clean_links": clean.clean_links(reg),
    }


def _derived_outputs(t: dict[str, DataFrame], focal, period) -> dict[str, tuple[Callable[[], DataFrame], list | None]]:
    """Reports and chart tables, built from the five clean tables only (the clean
    sites table carries every register row the reports join to)."""
    sites_t, sections, countries, cflows, links = (
        t["clean_sites"],
        t["clean_sections"],
        t["clean_countries"],
        t["clean_flows"],
        t["clean_links"],
    )

    def region_flows():
        return charts.region_country_flow(countries, cflows, focal)

    return {
        "report_country_summary": (
            lambda: reports.report_country_summary(sites_t, sections, countries, cflows, focal, period),
            COUNTRY_SUMMARY_ORDER,
        ),
        "report_region_flow": (
            lambda: reports.report_region_flow(sites_t, countries, cflows, focal, period),
            REGION_FLOW_ORDER,
        ),
        "report_network_count": (lambda: reports.report_network_count(links, sites_t, countries), None),
        "report_link_directory": (
            lambda: reports.report_link_directory(links, sites_t, countries, ordered=False),
            LINK_DIRECTORY_ORDER,
        ),
        "sites_per_region": (lambda: charts.sites_per_region(sites_t, countries), SITES_PER_REGION_ORDER),
        "region_country_flow": (region_flows, None),
        "region_flow_distribution": (lambda: charts.region_flow_distribution(region_flows()), ["group_rank"]),
        "region_flow_drilldown": (lambda: charts.region_flow_drilldown(region_flows()), None),
        "sites_vs_flow": (lambda: charts.sites_vs_flow(sites_t, cflows, focal, period), None),
    }


EXPORTED = (*CLEAN_OUTPUTS, "report_country_summary", "report_region_flow", "report_network_count", "report_link_directory")


def _counts_sql(outputs: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS output, COUNT(*) AS row_count FROM ({sql})" for name, sql in outputs.items()
    )


_OUTPUT_SQL = {
    "clean_sections": clean.CLEAN_SECTIONS_SQL,
    "clean_sites": clean.CLEAN_SITES_SQL,
    "clean_countries": clean.CLEAN_COUNTRIES_SQL,
    "clean_flows": clean.CLEAN_FLOWS_SQL,
    "clean_links": clean.CLEAN_LINKS_SQL,
    "report_country_summary": reports.REPORT_COUNTRY_SUMMARY_SQL,
    "report_region_flow": reports.REPORT_REGION_FLOW_SQL,
    "report_network_count": reports.REPORT_NETWORK_COUNT_SQL,
    "report_link_directory": reports.REPORT_LINK_DIRECTORY_SQL,
    "sites_per_region": charts.SITES_PER_REGION_SQL,
    "region_country_flow": charts.REGION_COUNTRY_FLOW_SQL,
    "region_flow_distribution": charts.REGION_FLOW_DISTRIBUTION_SQL,
    "region_flow_drilldown": charts.REGION_FLOW_DRILLDOWN_SQL,
    "sites_vs_flow": charts.SITES_VS_FLOW_SQL,
}
# Reference SQL (DuckDB dialect): the outputs of a whole run and their row counts.
RUN_ALL_REPORTS_SQL = _counts_sql(_OUTPUT_SQL)
EXPORT_REPORTS_SQL = _counts_sql({name: _OUTPUT_SQL[name] for name in EXPORTED})


def _row_counts(written: dict[str, DataFrame]) -> DataFrame:
    """``output, row_count`` from reads of the written outputs."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("output"), "row_count")
        for name, df in written.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _build(spark, df: Callable[[], DataFrame], path: str, source: str) -> DataFrame:
    """Write an output unless it is already complete and built from the same source."""
    return spark.read.parquet(built_from(spark, path, source) or build_from(df(), path, source))


def _materialize_clean(spark, data_dir, root: str, source: str) -> dict[str, DataFrame]:
    """Write the clean tables once and return reads of them, so every later output
    starts from them instead of the raw tables."""
    built = _clean_tables(spark, data_dir)
    return {name: _build(spark, lambda: built[name], f"{root}/{name}", source) for name in CLEAN_OUTPUTS}


def export_reports(spark, data_dir, focal=DEFAULT_FOCAL, period=DEFAULT_PERIOD, out_dir=None):
    """Write the five clean tables and four reports as header-first CSV folders (NULL
    as an empty field, quotes doubled, sorted reports in order) and list them. The
    clean tables are staged once as Parquet and the reports built from them."""
    root = _run_dir(spark, "export_reports", out_dir)
    tables = _materialize_clean(spark, data_dir, new_run_dir(spark, "export-staging"), "")
    derived = _derived_outputs(tables, focal, period)
    written = {}
    for name in EXPORTED:
        if name in tables:
            df = tables[name]
        else:
            build, order = derived[name]
            df = build()
            if order is not None:
                df = _sorted(df, order)
        path = free_path(spark, f"{root}/{name}")
        csv_sink(df, path)
        written[name] = csv_read_back(spark, path, df.schema)
    return _row_counts(written)


def run_all_reports(spark, data_dir, focal=DEFAULT_FOCAL, period=DEFAULT_PERIOD, out_dir=None):
    """Build every clean table, report and chart table as Parquet under ``out_dir``.

    The clean tables are written first and every report and chart table is built
    from them, sorted where it has an order. Each output is committed on its own, with a
    note of the input files and parameters it was built from. A rerun after a stop
    rebuilds only what is missing; with other data or parameters it rebuilds what they
    change. Returns ``output, row_count`` read back from the written outputs.
    """
    root = _run_dir(spark, "run_all_reports", out_dir)
    source = input_state(spark, [table_path(data_dir, name) for name in RAW_TABLES])
    written = _materialize_clean(spark, data_dir, root, source)
    for name, (build, order) in _derived_outputs(dict(written), focal, period).items():
        ordered = build if order is None else lambda build=build, order=order: _sorted(build(), order)
        written[name] = _build(spark, ordered, f"{root}/{name}", f"{focal} {period}\n{source}")
    return _row_counts(written)


# ---------------------------------------------------------------------------
# Upserts and streams.


def corridor_totals_upsert(spark, data_dir, out_dir=None, deliveries: Sequence[DataFrame] | None = None):
    """Merge delivered stock files into the corridor table by corridor.

    Each delivery's corridor sums replace the stored sums of the same corridors
    (never added to them), so re-delivering a file or rerunning the job leaves the
    table unchanged. ``deliveries`` defaults to the migration stock read once.
    """
    keys = ["origin_code", "dest_code"]
    root = f"{_run_dir(spark, 'corridor_totals_upsert', out_dir)}/corridor_totals"
    table = BucketedTable(spark, root, keys, "origin_code string, dest_code string, p2000 bigint")
    for delivery in deliveries or [_stock(spark, data_dir)]:
        merged = table.merge(flows.corridor_totals(delivery).select(*keys, "p2000"), replace_rows(keys))
    return merged


def site_register_stream_upsert(spark, data_dir, out_dir=None):
    root = _run_dir(spark, "site_register_stream_upsert", out_dir)
    stream = stream_table(spark, data_dir, "site_register")
    return stream_register_upsert(spark, stream, f"{root}/current", f"{root}/_checkpoint")


def sections_stream_counts(spark, data_dir, out_dir=None):
    root = _run_dir(spark, "sections_stream_counts", out_dir)
    stream = stream_table(spark, data_dir, "site_sections")
    return stream_section_counts(spark, stream, f"{root}/counts", f"{root}/_checkpoint")


def flows_stream_clean(spark, data_dir, out_dir=None):
    root = _run_dir(spark, "flows_stream_clean", out_dir)
    stream = stream_table(spark, data_dir, "migration_stock")
    accepted, _ = stream_clean_flows(spark, stream, f"{root}/clean_flows", f"{root}/flows_quarantine", f"{root}/_checkpoint")
    return accepted


def links_stream_directory(spark, data_dir, out_dir=None):
    root = _run_dir(spark, "links_stream_directory", out_dir)
    stream = stream_table(spark, data_dir, "site_register")
    return stream_link_directory(stream, f"{root}/links", f"{root}/_checkpoint")


def site_changes_per_day_stream(spark, data_dir, out_dir=None):
    """Records and distinct sites per UTC day, maintained from the register stream;
    late rows count in their own day however late they arrive."""
    root = _run_dir(spark, "site_changes_per_day_stream", out_dir)
    stream = stream_table(spark, data_dir, "site_register")
    return stream_changes_per_day(spark, stream, f"{root}/per_site_day", f"{root}/_checkpoint")
