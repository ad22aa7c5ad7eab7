"""Jobs without a reference statement, checked against brute-force computations,
exact round trips, restarts and stated error bounds."""

from __future__ import annotations

import os
from collections import Counter, deque

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowlens import jobs
from flowlens.plans import flows
from flowlens.sources.tables import read_table
from flowlens.streaming.ingest import stream_section_counts
from flowlens.streaming.register import stream_changes_per_day, stream_register_upsert
from flowlens.streaming.sources import stream_table


@pytest.fixture(scope="module")
def register_pd(spark, sf001):
    return read_table(spark, sf001, "site_register").toPandas()


def test_current_is_latest_version(spark, sf001, register_pd):
    cur = jobs.site_register_current(spark, sf001).toPandas()
    assert cur.site_id.is_unique and len(cur) == register_pd.site_id.nunique()
    latest = register_pd.groupby("site_id").recorded_at.max()
    assert (cur.set_index("site_id").recorded_at == latest.loc[cur.site_id].values).all()


def test_current_upsert_rerun_is_stable(spark, sf001, scratch):
    first = jobs.site_register_current(spark, sf001, out_dir=scratch)
    a = Counter(tuple(r) for r in first.collect())
    second = jobs.site_register_current(spark, sf001, out_dir=scratch)
    assert Counter(tuple(r) for r in second.collect()) == a


def test_as_of(spark, sf001, register_pd):
    instant = register_pd.recorded_at.quantile(0.5)
    got = jobs.site_register_as_of(spark, sf001, instant.to_pydatetime()).toPandas()
    before = register_pd[register_pd.recorded_at <= instant]
    assert set(got.site_id) == set(before.site_id)
    latest = before.groupby("site_id").recorded_at.max()
    assert (got.set_index("site_id").recorded_at == latest.loc[got.site_id].values).all()


def test_version_history(spark, sf001, register_pd):
    got = jobs.site_version_history(spark, sf001).toPandas().set_index("site_id")
    distinct = register_pd.drop_duplicates()
    assert (got.versions == distinct.groupby("site_id").size().loc[got.index]).all()
    ordered = distinct.sort_values(["site_id", "recorded_at"])
    for site, grp in ordered.groupby("site_id"):
        if grp.recorded_at.duplicated().any():
            continue
        names = grp.site_name.tolist()
        changes = sum(1 for x, y in zip(names, names[1:]) if not (x == y or (pd.isna(x) and pd.isna(y))))
        assert got.loc[site, "name_changes"] == changes


def test_sections_quarantine_law(spark, sf001):
    labelled = jobs.sections_quarantine(spark, sf001).toPandas()
    raw = read_table(spark, sf001, "site_sections").toPandas()
    assert len(labelled) == len(raw)
    known = set(read_table(spark, sf001, "site_register").toPandas().site_id)
    accepted = labelled[labelled.reason.isna()]
    distinct_known = raw[raw.site_id.isin(known)].drop_duplicates()
    assert len(accepted) == len(distinct_known)
    counts = labelled.reason.value_counts(dropna=False)
    assert counts.get("missing_site_id", 0) == raw.site_id.isna().sum()


def test_sections_quarantine_writes_two_tables(spark, sf001, scratch):
    labelled = jobs.sections_quarantine(spark, sf001, out_dir=scratch)
    accepted = spark.read.parquet(os.path.join(scratch, "clean_sections"))
    rejected = spark.read.parquet(os.path.join(scratch, "quarantine"))
    raw = read_table(spark, sf001, "site_sections")
    known = read_table(spark, sf001, "site_register").select("site_id")
    assert accepted.columns == ["site_id", "section_type"]
    assert accepted.count() == raw.distinct().join(known, "site_id", "left_semi").count()
    assert rejected.where("reason IS NULL").isEmpty()
    assert accepted.count() + rejected.count() == labelled.count() == raw.count()


def test_profile_counts(spark, sf001):
    prof = jobs.profile_site_sections(spark, sf001).toPandas()
    raw = read_table(spark, sf001, "site_sections").toPandas()
    assert list(prof.column_name) == list(raw.columns)
    assert list(prof.position) == list(range(1, len(raw.columns) + 1))
    assert (prof.row_count == len(raw)).all()
    assert list(prof.non_null_count) == [int(raw[c].notna().sum()) for c in raw.columns]


def test_approx_sites_within_error(spark, sf001, register_pd):
    got = jobs.approx_sites_per_region(spark, sf001).toPandas()
    exact = register_pd.groupby("region", dropna=False).site_id.nunique()
    for region, approx in zip(got.region, got.approx_sites):
        e = exact[region] if region is not None else register_pd[register_pd.region.isna()].site_id.nunique()
        assert abs(approx - e) <= 0.05 * e


def test_approx_quantiles_rank_error(spark, sf001):
    corridors = flows.corridor_totals(read_table(spark, sf001, "migration_stock")).toPandas()
    got = jobs.approx_corridor_quantiles(spark, sf001).toPandas()
    for r in got.itertuples():
        values = np.sort(corridors[corridors.origin_code == r.origin_code].p2000.to_numpy())
        assert r.n == len(values)
        for p, q in ((0.25, r.q1), (0.5, r.q2), (0.75, r.q3)):
            ranks = np.nonzero(values == q)[0]
            assert len(ranks) and np.min(np.abs(ranks - p * (len(values) - 1))) <= 0.01 * len(values) + 1


def test_heavy_hitters(spark, sf001):
    got = dict(jobs.approx_section_heavy_hitters(spark, sf001, share=0.01).collect())
    raw = read_table(spark, sf001, "site_sections").toPandas().dropna(subset=["site_id"])
    counts = raw.site_id.value_counts()
    n = len(raw)
    for site, c in counts.items():
        if c > 0.01 * n:
            assert site in got and abs(got[site] - c) <= 0.005 * n
    assert all(counts[s] > 0.005 * n for s in got)


def test_hops_match_breadth_first_search(spark, sf001):
    corridors = flows.corridor_totals(read_table(spark, sf001, "migration_stock")).toPandas()
    edges = corridors[(corridors.p2000 >= 1000) & corridors.origin_code.notna() & corridors.dest_code.notna()]
    adj = {}
    for o, d in zip(edges.origin_code, edges.dest_code):
        adj.setdefault(o, set()).add(d)
    dist, todo = {"JS7": 0}, deque(["JS7"])
    while todo:
        u = todo.popleft()
        for v in adj.get(u, ()):
            if v not in dist:
                dist[v] = dist[u] + 1
                todo.append(v)
    dist.pop("JS7")
    assert dict(jobs.corridor_hops_from_focal(spark, sf001).collect()) == dist


def test_forecast_matches_least_squares(spark, sf001):
    by_period = jobs.net_flow_by_period(spark, sf001).toPandas()
    got = jobs.net_flow_forecast(spark, sf001).toPandas().set_index("country_code")
    for code, grp in by_period[by_period.country_code != "JS7"].groupby("country_code"):
        x = grp.period.str[1:].astype(float).to_numpy()
        slope, intercept = np.polyfit(x, grp.net.astype(float).to_numpy(), 1)
        assert got.loc[code, "forecast"] == pytest.approx(intercept + slope * 2010, rel=1e-6, abs=1e-3)


def test_corridor_upsert_is_idempotent(spark, sf001, scratch):
    stock = read_table(spark, sf001, "migration_stock")
    once = jobs.corridor_totals_upsert(spark, sf001, out_dir=scratch)
    again = jobs.corridor_totals_upsert(spark, sf001, out_dir=scratch, deliveries=[stock, stock])
    want = Counter(tuple(r) for r in flows.corridor_totals(stock).select("origin_code", "dest_code", "p2000").collect())
    assert Counter(tuple(r) for r in once.collect()) == want
    assert Counter(tuple(r) for r in again.collect()) == want


def test_run_all_reports_skips_committed_outputs(spark, sf0001, scratch):
    first = dict(jobs.run_all_reports(spark, sf0001, out_dir=scratch).collect())
    marker = os.path.join(scratch, "clean_links", "_SUCCESS")
    stamp = os.path.getmtime(marker)
    second = dict(jobs.run_all_reports(spark, sf0001, out_dir=scratch).collect())
    assert first == second and len(first) == 14
    assert os.path.getmtime(marker) == stamp and not os.path.exists(f"{scratch}/clean_links.2")


def test_run_all_reports_follows_its_parameters(spark, sf0001, scratch):
    jobs.run_all_reports(spark, sf0001, out_dir=scratch)
    other = dict(jobs.run_all_reports(spark, sf0001, focal="none", out_dir=scratch).collect())
    assert other["sites_vs_flow"] == other["report_region_flow"] == 0 and other["clean_links"] > 0
    assert not os.path.exists(f"{scratch}/clean_links.2") and os.path.exists(f"{scratch}/report_region_flow.2")


def test_export_follows_its_data(spark, sf0001, sf001, scratch):
    jobs.export_reports(spark, sf0001, out_dir=scratch)
    listed = dict(jobs.export_reports(spark, sf001, out_dir=scratch).collect())
    assert listed["clean_flows"] == jobs.clean_flows(spark, sf001).count()


STREAMS = [
    ("site_register_stream_upsert", "site_register", "site_register_current"),
    ("sections_stream_counts", "site_sections", "sections_per_site"),
    ("site_changes_per_day_stream", "site_register", "site_changes_per_day"),
    ("flows_stream_clean", "migration_stock", "clean_flows"),
    ("links_stream_directory", "site_register", "clean_links"),
]


@pytest.mark.parametrize(("stream", "table", "batch"), STREAMS)
def test_streams_read_folders_and_survive_a_replayed_first_batch(spark, sf0001, scratch, stream, table, batch):
    read_table(spark, sf0001, table).repartition(3).write.parquet(f"{scratch}/in/{table}.parquet")
    want = getattr(jobs, batch)(spark, sf0001)

    def rows(df):
        return Counter(tuple(r) for r in df.select(*sorted(set(df.columns) & set(want.columns))).collect())

    columns = None
    for _ in range(2):
        got = getattr(jobs, stream)(spark, f"{scratch}/in", out_dir=f"{scratch}/out")
        columns = sorted(set(got.columns) & set(want.columns))
        assert rows(got) == Counter(tuple(r) for r in want.select(*columns).collect())
        # The record that batch 0 was finished is lost, as when a query stops just before it.
        for name in ("0", ".0.crc"):
            if os.path.exists(done := f"{scratch}/out/_checkpoint/commits/{name}"):
                os.rename(done, f"{scratch}/{stream}-{name}")


def test_export_round_trip(spark, sf0001, scratch):
    listed = dict(jobs.export_reports(spark, sf0001, out_dir=scratch).collect())
    assert len(listed) == 9
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{scratch}/clean_links")
    want = jobs.clean_links(spark, sf0001)
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in want.collect())


def _split_table(spark, src_dir, name, dest, parts, in_order=False):
    """Write a table as several files named like deliveries of it: rows dealt out
    round-robin, or (``in_order``) consecutive runs of rows in arrival order."""
    raw = read_table(spark, src_dir, name)
    if in_order:
        total = raw.count()
        part = F.floor(F.col("_metadata.row_index") * parts / F.lit(total))
    else:
        part = F.monotonically_increasing_id() % parts
    df = raw.withColumn("_part", part)
    for i in range(parts):
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{dest}/tmp{i}")
        (src,) = [f for f in os.listdir(f"{dest}/tmp{i}") if f.endswith(".parquet")]
        os.link(f"{dest}/tmp{i}/{src}", f"{dest}/in/{name}-{i}.parquet")


def test_section_counts_stream_resumes(spark, sf0001, scratch):
    os.makedirs(f"{scratch}/in")
    _split_table(spark, sf0001, "site_sections", scratch, 3)
    files = sorted(os.listdir(f"{scratch}/in"))
    hold = f"{scratch}/held"
    os.makedirs(hold)
    os.rename(f"{scratch}/in/{files[-1]}", f"{hold}/{files[-1]}")

    def run():
        stream = stream_table(spark, f"{scratch}/in", "site_sections", file_glob="site_sections-*.parquet", max_files_per_trigger=1)
        return stream_section_counts(spark, stream, f"{scratch}/counts", f"{scratch}/ck")

    run()
    os.rename(f"{hold}/{files[-1]}", f"{scratch}/in/{files[-1]}")
    got = Counter(tuple(r) for r in run().collect())
    want = Counter(tuple(r) for r in jobs.sections_per_site(spark, sf0001).collect())
    assert got == want


def test_register_stream_resumes(spark, sf0001, scratch):
    os.makedirs(f"{scratch}/in")
    _split_table(spark, sf0001, "site_register", scratch, 2)
    files = sorted(os.listdir(f"{scratch}/in"))
    os.makedirs(f"{scratch}/held")
    os.rename(f"{scratch}/in/{files[-1]}", f"{scratch}/held/{files[-1]}")

    def run():
        stream = stream_table(spark, f"{scratch}/in", "site_register", file_glob="site_register-*.parquet")
        return stream_register_upsert(spark, stream, f"{scratch}/current", f"{scratch}/ck")

    run()
    run()
    os.rename(f"{scratch}/held/{files[-1]}", f"{scratch}/in/{files[-1]}")
    got = run().toPandas()
    reg = read_table(spark, sf0001, "site_register").toPandas()
    assert got.site_id.is_unique and set(got.site_id) == set(reg.site_id)
    latest = reg.groupby("site_id").recorded_at.max()
    assert (got.set_index("site_id").recorded_at == latest.loc[got.site_id].values).all()


def test_network_share_adds_to_one(spark, sf0001):
    shares = [r.share for r in jobs.network_share(spark, sf0001).collect()]
    assert sum(shares) == pytest.approx(1.0)


def test_daily_changes_stream_resumes(spark, sf0001, scratch):
    os.makedirs(f"{scratch}/in")
    # Deliveries follow arrival order; repeated rows may still arrive long after newer ones.
    _split_table(spark, sf0001, "site_register", scratch, 2, in_order=True)
    files = sorted(os.listdir(f"{scratch}/in"))
    os.makedirs(f"{scratch}/held")
    os.rename(f"{scratch}/in/{files[-1]}", f"{scratch}/held/{files[-1]}")

    def run():
        stream = stream_table(spark, f"{scratch}/in", "site_register", file_glob="site_register-*.parquet")
        return stream_changes_per_day(spark, stream, f"{scratch}/per_site_day", f"{scratch}/ck")

    run()
    os.rename(f"{scratch}/held/{files[-1]}", f"{scratch}/in/{files[-1]}")
    got = Counter(tuple(r) for r in run().collect())
    want = Counter(tuple(r) for r in jobs.site_changes_per_day(spark, sf0001).collect())
    assert got == want
