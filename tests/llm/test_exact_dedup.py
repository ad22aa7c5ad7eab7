from __future__ import annotations

import hashlib
from collections import defaultdict

import duckdb
import pytest

from flowlens.llm import exact_dedup
from tests.llm.rows import ODD_TEXTS, documents, rows_of

TEXTS = [*ODD_TEXTS, "a", "a", "b", "a", "b", None, "", "A", "a "] + ["copy"] * 40


@pytest.mark.parametrize("fan_in", [2, 32])
def test_every_row_names_the_row_that_stays(spark, fan_in):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[text or ""].append(i)
    wanted = sorted(
        ((i, max(own), len(own), i == max(own), hashlib.sha256(text.encode()).hexdigest()) for text, own in groups.items() for i in own),
        key=repr,
    )
    got = exact_dedup.exact_duplicates(documents(spark, TEXTS, partitions=9), fan_in=fan_in)
    assert rows_of(got, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == wanted


def test_one_row_per_text_stays_with_its_columns(spark):
    docs = documents(spark, TEXTS)
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert len(left.collect()) == len({text or "" for text in TEXTS})


def test_repeated_rows_and_missing_ids(spark):
    docs = documents(spark, ["a", "b"])
    same = docs.union(docs).union(docs.selectExpr("CAST(NULL AS bigint)", *docs.columns[1:]))
    assert rows_of(exact_dedup.drop_exact_duplicates(same), "doc_id", "text") == [(0, "a"), (1, "b")]
    # An id that stands for two texts loses only the one that has a copy.
    twice = documents(spark, ["a", "b"]).union(documents(spark, ["b"]))
    assert rows_of(exact_dedup.drop_exact_duplicates(twice), "doc_id", "text") == [(0, "a"), (1, "b")]


def test_empty_table(spark):
    empty = documents(spark, ["a"]).limit(0)
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert exact_dedup.drop_exact_duplicates(empty).count() == 0


def test_report_equals_its_sql(spark, sf0001):
    got = rows_of(exact_dedup.exact_duplicate_report(spark, sf0001), "doc_id", "keep_id", "group_size", "kept", "text_sha256")
    db = duckdb.connect()
    db.execute(f"CREATE VIEW documents AS FROM read_parquet('{sf0001}/documents.parquet')")
    assert got == sorted(db.execute(exact_dedup.EXACT_DUPLICATES_SQL).fetchall(), key=repr)


def test_columns_named_like_the_operators_own(spark):
    docs = documents(spark, ["a", "a", "b", None, ""])
    for name in ("dropped_id", "dropped_check", "whole"):
        docs = docs.withColumn(name, docs["doc_id"])
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((row.doc_id, row.dropped_id) for row in kept.collect()) == [(1, 1), (2, 2), (4, 4)]
