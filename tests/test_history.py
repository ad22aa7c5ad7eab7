"""The stored register history, joins as of a time, and tables merged bucket by bucket."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from flowlens import jobs
from flowlens.operators import intervals
from flowlens.plans.history import DESCRIPTION, HISTORY_SCHEMA, merge_into_history, sections_as_listed
from flowlens.plans.territories import migration_panel
from flowlens.schemas import MIGRATION_STOCK, SITE_REGISTER, SITE_SECTIONS
from flowlens.sources.buckets import BucketedTable, replace_rows
from flowlens.sources.csv import csv_import
from flowlens.streaming.ingest import stream_clean_flows

NOON = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def record(site, minutes, name, city="Old Town"):
    row = dict.fromkeys(DESCRIPTION) | {"site_name": name, "city": city}
    return (site, *row.values(), NOON + dt.timedelta(minutes=minutes))


# One busy site over several hours, with repeats, a return to an old name and rows that share a time.
RECORDS = [
    record("S1", 0, "A"),
    record("S1", 10, "A"),
    record("S1", 70, "B"),
    record("S1", 200, None),
    record("S1", 200, "A"),
    record("S1", 900, "A"),
    record("S1", 905, "A", None),
    record("S1", 905, "A", None),
    record("S2", 5, None),
]
EXPECTED = {
    ("S1", "A", "Old Town", 0, 70),
    ("S1", "B", "Old Town", 70, 200),
    ("S1", "A", "Old Town", 200, 905),
    ("S1", "A", None, 905, None),
    ("S2", None, "Old Town", 5, None),
}


def minutes(time):
    return None if time is None else int((time.replace(tzinfo=dt.timezone.utc) - NOON).total_seconds() // 60)


def history_of(spark, root, deliveries):
    table = BucketedTable(spark, root, ["site_id"], HISTORY_SCHEMA, 4)
    for rows in deliveries:
        found = merge_into_history(table, spark.createDataFrame(rows, SITE_REGISTER))
    return found


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1), (1, 2, 0, 1)])
def test_deliveries_in_any_order_give_one_history(spark, scratch, order):
    parts = [RECORDS[start::3] for start in range(3)]
    found = history_of(spark, f"{scratch}/history", [parts[k] for k in order])
    rows = found.select("site_id", "site_name", "city", "valid_from", "valid_to").collect()
    assert {(*row[:3], minutes(row[3]), minutes(row[4])) for row in rows} == EXPECTED
    assert len(rows) == len(EXPECTED)


def test_sections_take_the_version_of_their_time(spark, scratch):
    found = history_of(spark, f"{scratch}/history", [RECORDS])
    times = [("S1", m) for m in (-1, 0, 69, 70, 199, 899, 904, 905, 5000, 5000)] + [("S2", 4), ("S9", 10), (None, 10)]
    sections = spark.createDataFrame(
        [(site, "Section", None, None, None, NOON + dt.timedelta(minutes=m)) for site, m in times], SITE_SECTIONS
    )
    got = sorted(
        (row.site_id, minutes(row.recorded_at), row.site_name, minutes(row.valid_from) if row.valid_from else None)
        for row in sections_as_listed(sections, found).collect()
    )
    s1 = [(-1, None, None), (0, "A", 0), (69, "A", 0), (70, "B", 70), (199, "B", 70), (899, "A", 200), (904, "A", 200)]
    s1 += [(905, "A", 905), (5000, "A", 905), (5000, "A", 905)]
    assert got == [("S1", *row) for row in s1] + [("S2", 4, None, None), ("S9", 10, None, None)]


@pytest.mark.parametrize("busy_rows", [1, 5])
def test_busy_sites_are_cut_into_hours(spark, scratch, monkeypatch, busy_rows):
    monkeypatch.setattr(intervals, "BUSY_ROWS", busy_rows)
    test_deliveries_in_any_order_give_one_history(spark, f"{scratch}/a", (2, 0, 1))
    test_sections_take_the_version_of_their_time(spark, f"{scratch}/b")


def test_rows_are_shuffled_once_to_find_versions(spark, sf0001):
    register = spark.read.parquet(f"{sf0001}/site_register.parquet")
    marked = intervals.mark_versions(register, "site_id", "recorded_at", DESCRIPTION)
    plan = marked._jdf.queryExecution().executedPlan().toString()
    # Rows of busy sites alone are dealt out again, for what one hour needs to know of others.
    dealt = [line for line in plan.split("\n") if "Exchange hashpartitioning(site_id" in line and "REPARTITION_BY_COL" in line]
    assert dealt and not any("ENSURE_REQUIREMENTS" in line and "recorded_at" in line for line in plan.split("\n") if "Exchange" in line)


def test_history_has_no_gaps(spark, sf0001):
    found = jobs.site_register_history(spark, sf0001).toPandas()
    for _, site in itertools.islice(found.sort_values("valid_from").groupby("site_id"), 200):
        assert list(site.valid_to[:-1]) == list(site.valid_from[1:])
        assert site.valid_to.isna().sum() == 1


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, scratch):
    table = BucketedTable(spark, f"{scratch}/t", ["k"], "k bigint, v string", 8)
    first = spark.range(100).select(F.col("id").alias("k"), F.lit("old").alias("v"))
    table.merge(first, replace_rows(["k"]))
    before = table.folders()
    change = spark.createDataFrame([(7, "new"), (None, "null")], "k bigint, v string")
    for _ in range(2):
        after = table.merge(change, replace_rows(["k"]), version=2)
    changed = [bucket for bucket, folder in table.folders().items() if before.get(bucket) != folder]
    assert 1 <= len(changed) <= 2 and len(before) == 8
    rows = {row.k: row.v for row in after.collect()}
    assert after.count() == 101 and rows[7] == "new" and rows[None] == "null" and rows[8] == "old"


def stock(spark, *values):
    return spark.createDataFrame([("a", "A", "Total", "b", "B", value, "1", "2", "3", "4") for value in values], MIGRATION_STOCK)


def test_numbers_beyond_64_bits_are_never_lost(spark, scratch):
    beyond = str(2**63)
    stock(spark, beyond, "5", str(2**63 - 1)).write.parquet(f"{scratch}/in/stock.parquet")
    stream = spark.readStream.schema(MIGRATION_STOCK).parquet(f"{scratch}/in/stock.parque[t]")
    accepted, rejected = stream_clean_flows(spark, stream, f"{scratch}/ok", f"{scratch}/bad", f"{scratch}/progress")
    assert sorted(row.p1960 for row in accepted.collect()) == [5, 2**63 - 1]
    assert [row.reason for row in rejected.collect()] == ["bad_number"]
    with pytest.raises(Exception, match="not a whole number"):
        migration_panel(stock(spark, beyond)).collect()


def imported(spark, scratch, lines, name="a"):
    spark.createDataFrame([("\n".join(["n,d,late,none,big", *lines]),)], "value string").coalesce(1).write.text(f"{scratch}/{name}")
    table, profile = csv_import(spark, f"{scratch}/{name}", f"{scratch}/{name}-text", f"{scratch}/{name}-table")
    return table, {row.column_name: (row.position, row.data_type, row.row_count, row.non_null_count) for row in profile.collect()}


def test_types_come_from_all_values(spark, scratch):
    lines = ["1,1.5,7,NA,9223372036854775807", "-2,2e3,8,,9223372036854775808", "NULL,3,9,N/A,1"]
    table, profile = imported(spark, scratch, lines)
    assert [profile[c][1] for c in ("n", "d", "late", "none", "big")] == ["bigint", "double", "bigint", "string", "double"]
    assert profile["n"] == (1, "bigint", 3, 2) and profile["none"] == (4, "string", 3, 0)
    assert sorted(row.d for row in table.collect()) == [1.5, 3.0, 2000.0]
    for name, order in (("b", [*lines, '4,4,"x, y",,4']), ("c", ['4,4,"x, y",,4', *lines])):
        table, profile = imported(spark, scratch, order, name)
        assert profile["late"] == (3, "string", 4, 4)
        assert {row.late for row in table.collect()} == {"7", "8", "9", "x, y"}


def test_a_record_with_too_many_fields_fails(spark, scratch):
    with pytest.raises(Exception, match="too many fields"):
        imported(spark, scratch, ["1,2,3,4,5", "1,2,3,4,5,6"])
