"""Edge cases of the cleaning, netting, labelling and distribution rules."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flowlens.functions.text import normalize_whitespace, strip_text
from flowlens.operators.distributions import box_outliers, box_stats
from flowlens.operators.relational import filter_not_equals
from flowlens.plans import charts, clean, flows, reports
from flowlens.sources.csv import csv_read_back, csv_scan, csv_scan_skip_bad_lines, csv_sink
from tests.fixtures import FLOWS, FOCAL, SITES, flows_df, sections_df, sites_df


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_zero_rule_any_and_all(spark):
    raw = flows_df(spark)
    assert clean.clean_flows(raw).count() == 10
    assert clean.clean_flows(raw, how="all").count() == 11
    strict = set(tuple(r) for r in clean.clean_flows(raw).collect())
    assert strict <= set(tuple(r) for r in clean.clean_flows(raw, how="all").collect())


def test_repeated_pairs_multiply(spark):
    extra = FLOWS + [FLOWS[0], FLOWS[1]]
    f = clean.clean_flows(flows_df(spark, extra))
    assert [r for r in flows.net_flow(f, FOCAL).collect() if r[0] == "AAA"].__len__() == 4
    reg = sites_df(spark)
    r = reports.report_region_flow(reg, clean.clean_countries(reg), f, FOCAL).collect()
    assert tuple(r[0]) == ("NORTH", 5, 34.0)


def test_focal_to_focal_row_pairs_with_itself(spark):
    f = clean.clean_flows(flows_df(spark, FLOWS + [("HUB", "HUB", "4", "4", "4", "4", "4")]))
    assert ("HUB", 0) in bag(flows.net_flow(f, FOCAL))


def test_swapping_direction_negates(spark):
    f = clean.clean_flows(flows_df(spark))
    swapped = f.select(F.col("dest_code").alias("origin_code"), F.col("origin_code").alias("dest_code"), *f.columns[2:])
    a = sorted(v for _, v in flows.net_flow(f, FOCAL).collect())
    b = sorted(-v for _, v in flows.net_flow(swapped, FOCAL).collect())
    assert a == b


def test_second_spelling_multiplies_rows(spark):
    rows = [s if s[0] != "a4" else (s[0], s[1], s[2], "ALAND", s[4], s[5]) for s in SITES]
    reg = sites_df(spark, rows)
    countries = clean.clean_countries(reg)
    assert countries.where("country_code = 'AAA'").count() == 2
    assert ("NORTH", 9) in bag(charts.sites_per_region(reg, countries))


def test_null_region_group(spark):
    rows = [s if s[0] not in ("c1", "c2") else (s[0], s[1], s[2], s[3], None, s[5]) for s in SITES]
    reg = sites_df(spark, rows)
    f = clean.clean_flows(flows_df(spark))
    r = [tuple(x) for x in reports.report_region_flow(reg, clean.clean_countries(reg), f, FOCAL).collect()]
    assert r[-1] == (None, 0, 3.0)
    dist = charts.region_flow_distribution(charts.region_country_flow(clean.clean_countries(reg), f, FOCAL))
    assert [x[0] for x in dist.collect()] == ["NORTH"]


def test_not_equals_keeps_nulls(spark):
    s = clean.clean_sections(sections_df(spark))
    assert bag(filter_not_equals(s, "section_type", "Seccion")) == Counter(
        [("a2", "Office"), ("c1", "Office"), ("b1", None)]
    )


def test_strict_whole_numbers(spark):
    ok = flows_df(spark, [("X", "Y", "12.0", "3000000000", "1", "1", "1")])
    assert tuple(clean.clean_flows(ok).collect()[0])[2:4] == (12, 3000000000)
    bad = flows_df(spark, [("X", "Y", "abc", "1", "1", "1", "1")])
    with pytest.raises(PySparkException):
        clean.clean_flows(bad).collect()


def test_box_stats_tukey(spark):
    df = spark.createDataFrame([("g", float(v)) for v in (1, 2, 4, 100)], "k string, v double")
    (row,) = box_stats(df, ["k"], "v").collect()
    assert tuple(row) == ("g", 4, 1.75, 3.0, 28.0, 1.0, 28.0, 1)
    assert [r.v for r in box_outliers(df, ["k"], "v").collect()] == [100.0]
    (overall,) = box_stats(df.drop("k"), [], "v").collect()
    assert overall.q1 == 1.75 and overall.outlier_count == 1


def test_whitespace_rules(spark):
    text = "\tA\u00a0  B\n"
    (r,) = spark.createDataFrame([(text,)], "s string").select(
        normalize_whitespace("s").alias("n"), strip_text("s").alias("t"), normalize_whitespace(normalize_whitespace("s")).alias("nn")
    ).collect()
    assert r.n == "A B" and r.nn == r.n
    assert r.t == "A\u00a0  B"


def test_link_split_keeps_padding(spark):
    links = clean.clean_links(sites_df(spark))
    got = bag(links.where("site_id = 'a2'"))
    assert got == Counter([("a2", "https://youtube.example/twitter", "Twitter"), ("a2", "@a2 //", None)])
    empty = sites_df(spark, [("z1", "Z", "ZZZ", "Zland", "R", "  ")])
    assert bag(clean.clean_links(empty)) == Counter([("z1", "", None)])


CSV_TEXT = 'a,b,c\nok,2,3\nshort,2\nlong,2,3,4\nlongempty,2,3,\nna,NA,\nquote,"x ""y"", z",3\nnl,"l1\nl2",3\nshortq,"1,2,3,4"\n'


def test_csv_scans(spark, scratch):
    path = f"{scratch}/in.csv"
    with open(path, "w") as fh:
        fh.write(CSV_TEXT)
    schema = spark.createDataFrame([], "a string, b string, c string").schema
    got = csv_scan_skip_bad_lines(spark, path, f"{scratch}/staged", schema)
    rows = {r.a: (r.b, r.c) for r in got.collect()}
    assert set(rows) == {"ok", "short", "na", "quote", "nl", "shortq"}
    assert rows["short"] == ("2", None) and rows["na"] == (None, None)
    assert rows["quote"] == ('x "y", z', "3") and rows["nl"] == ("l1\nl2", "3")
    assert rows["shortq"] == ("1,2,3,4", None)
    assert got.select("a").count() == 6
    with pytest.raises(PySparkException):
        csv_scan(spark, path, f"{scratch}/staged2", schema)


def test_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(
        [(" a ", 'q"uote', None), ("x,y", "", "line\nbreak")], "c1 string, c2 string, c3 string"
    )
    csv_sink(df, f"{scratch}/out")
    back = csv_scan(spark, f"{scratch}/out", f"{scratch}/staged", df.schema)
    assert bag(back) == Counter([(" a ", 'q"uote', None), ("x,y", None, "line\nbreak")])


def test_replicate_rows_splits_large_counts(spark):
    from flowlens.operators.ordering import replicate_rows

    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", 25), ("d", 1)], "k string, n long")
    got = Counter(r.k for r in replicate_rows(df, "n", chunk_rows=4).collect())
    assert got == Counter({"a": 3, "c": 25, "d": 1})


def test_chunked_groups_give_exact_quantiles(spark):
    import numpy as np

    from flowlens.operators.distributions import exact_quantiles

    rng = np.random.default_rng(3)
    hot = [("hot", float(v)) for v in rng.integers(-50, 400, 3000)]
    cold = [("cold", float(v)) for v in rng.integers(0, 9, 40)]
    wide = [("wide", float(v)) for v in rng.normal(0, 1, 500) * 10.0 ** rng.integers(-9, 15, 500)]
    rows = hot + cold + wide + [("one", 5.0), (None, 1.0), ("hot", None), ("cold", 90.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r for r in exact_quantiles(df, ["k"], "v", [0.1, 0.25, 0.5, 0.9]).collect()}
    boxes = {r.k: r for r in box_stats(df, ["k"], "v").collect()}
    outside = Counter(r.k for r in box_outliers(df, ["k"], "v").collect())
    for k in ("hot", "cold", "wide", "one"):
        vals = np.array([v for g, v in rows if g == k and v is not None])
        assert got[k].n == len(vals)
        assert np.allclose([got[k][2], got[k][3], got[k][4], got[k][5]], np.percentile(vals, [10, 25, 50, 90]))
        q1, q3 = np.percentile(vals, [25, 75])
        far = ((vals < q1 - 1.5 * (q3 - q1)) | (vals > q3 + 1.5 * (q3 - q1))).sum()
        assert boxes[k].outlier_count == far == outside[k]


def test_version_history_of_one_busy_site(spark, sf0001):
    from flowlens.plans import sites
    from flowlens.sources.tables import read_table

    reg = read_table(spark, sf0001, "site_register").withColumn("site_id", F.lit("one-site"))
    (got,) = sites.site_version_history(reg).collect()
    rows = {tuple(r) for r in reg.select("recorded_at", *[c for c in reg.columns if c != "recorded_at"]).collect()}
    in_order = sorted(rows, key=lambda r: tuple((v is not None, v) for v in r))
    names = [r[reg.columns.index("site_name") + 1] for r in in_order]
    assert got.versions == len(rows) and got.name_changes == sum(a != b for a, b in zip(names, names[1:]))


def test_means_of_many_large_flows_are_exact(spark):
    one_way = spark.range(3000).selectExpr("'AA1' AS origin_code", "'JS7' AS dest_code", "2000000000000 + id AS p2000")
    back = spark.range(3000).selectExpr("'JS7' AS origin_code", "'AA1' AS dest_code", "2000000000000 AS p2000")
    both = one_way.union(back).select("*", *[F.col("p2000").alias(p) for p in ("p1960", "p1970", "p1980", "p1990")])
    countries = spark.createDataFrame([("Aaland", "AA1", "North")], "country_name string, country_code string, region string")
    (row,) = reports.report_region_flow(countries, countries, both).collect()
    assert (row.country_count, row.avg_net_flow) == (9_000_000, 1499.5)
    assert charts.region_country_flow(countries, both).first().avg_net_flow == -5 * 1499.5


@pytest.mark.parametrize("value", ["abc", "12.00", "5\n", "1e3", ""])
def test_unreadable_periods_fail_whatever_else_the_row_holds(spark, value):
    for other in ("0", "7", "..", None):
        row = [("A", "B", other, value, "1", "1", "1")]
        df = spark.createDataFrame(row, "origin_code string, dest_code string, p1960 string, p1970 string, p1980 string, p1990 string, p2000 string")
        with pytest.raises(Exception, match="not whole numbers"):
            clean.clean_flows(df).collect()


def test_short_records_with_long_quoted_text_are_padded(spark, scratch):
    import os

    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.csv", "w") as f:
        f.write('a,b,c\n1,"' + "x, " * 70_000 + '"\n2,3,4,5\n')
    schema = spark.createDataFrame([], "a string, b string, c string").schema
    (row,) = csv_scan_skip_bad_lines(spark, f"{scratch}/in", f"{scratch}/staged", schema).collect()
    assert row.a == "1" and len(row.b) == 210_000 and row.c is None


def test_empty_text_survives_an_export(spark, scratch):
    df = spark.createDataFrame([("", None), ("a", "")], "x string, y string")
    csv_sink(df, f"{scratch}/out")
    assert bag(csv_read_back(spark, f"{scratch}/out", df.schema)) == bag(df)


def test_csv_files_hold_few_rows_and_keep_their_order(spark, scratch, monkeypatch):
    monkeypatch.setattr("flowlens.sources.csv.ROWS_PER_FILE", 10)
    df = spark.range(95).coalesce(1)
    csv_sink(df, f"{scratch}/out")
    files = [path.read_text().split() for path in sorted(Path(f"{scratch}/out").glob("*.csv"))]
    assert max(map(len, files)) == 11 and {lines[0] for lines in files} == {"id"}
    assert [int(line) for lines in files for line in lines[1:]] == list(range(95))
    assert bag(csv_read_back(spark, f"{scratch}/out", df.schema)) == bag(df)
