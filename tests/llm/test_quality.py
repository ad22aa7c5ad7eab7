"""Text statistics, learned quality rules, and the quality and toxicity models."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowlens.llm import labelled, quality_model, quality_rules, text_stats
from flowlens.llm.tables import read_table
from tests.llm.rows import ODD_TEXTS, WORD, documents, prose


def counted(text: str | None) -> tuple[int, ...]:
    """The first five counts, one by one."""
    text = text or ""
    words, lines = WORD.findall(text), text.split("\n")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    dup_lines = sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup_lines, len(repeated)


REPETITIVE = ["a b c\na b c\n \n \nx", "a a a a", "a b c a b", "# $% x|y", "w " * 300, "l\n" * 50 + "m"]


@pytest.mark.parametrize("text", [*ODD_TEXTS[:-1], *REPETITIVE, prose(500, 4)])
def test_counts(text):
    assert text_stats.text_counts(text)[:5] == counted(text)


def test_rules_find_the_thresholds_that_separate():
    random = np.random.default_rng(2)
    table = {name: random.random(3000) for name in text_stats.SHARES}
    low = (table["symbols_per_word"] > 0.9) | ((table["digit_share"] > 0.5) & (table["capital_share"] > 0.8))
    rules = quality_rules.learn_rules(table, low)
    caught = np.zeros(len(low), bool)
    for rule in rules:
        caught |= quality_rules.covered_by(rule, table, ~caught)
    assert (caught & low).sum() > 0.9 * low.sum() and (caught & ~low).sum() < 0.02 * low.sum()


def test_column_and_arrays_agree(spark):
    docs = documents(spark, [*ODD_TEXTS, *REPETITIVE])
    condition = quality_rules.Condition("distinct_word_share", False, 0.5)
    rules = [(quality_rules.Condition("symbols_per_word", True, 0.5),), (condition,)]
    rows = quality_rules.judge_quality(docs, rules).select("*", *[F.expr(e).alias(n) for n, e in text_stats.SHARES.items()])
    rows = rows.toPandas()
    assert len(rows) == len(ODD_TEXTS) + len(REPETITIVE)
    table = {name: rows[name].to_numpy(float) for name in text_stats.SHARES}
    met = np.logical_or.reduce([quality_rules.covered_by(rule, table, np.ones(len(rows), bool)) for rule in rules])
    assert (rows["rule"].notna().to_numpy() == met).all()
    failed = (rows.n_words < 50) | (100 * rows.n_repeat_words > 50 * rows.n_words)
    assert (rows.base_failed == failed).all() and (rows.kept == ~failed & ~met).all()


def held_out(spark, report, data_dir: str, label: str):
    labels = read_table(spark, data_dir, "labels").select("doc_id", label)
    rows = report(spark, data_dir)
    assert rows.count() == read_table(spark, data_dir, "documents").count()
    return rows.filter("held_out").join(labels, "doc_id").toPandas()


def test_rules_keep_good_texts(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels = read_table(spark, data_dir, "labels").filter(labelled.is_held_out("doc_id"))
    rows = quality_rules.quality_rules_report(spark, data_dir).filter("NOT base_failed").join(labels, "doc_id").toPandas()
    assert rows.kept[rows.quality == 1].mean() > 0.99
    assert rows.kept[rows.quality == 0].mean() < 0.1


@pytest.mark.parametrize(
    ("report", "label"), [(quality_model.quality_report, "quality")]
)
def test_held_out_accuracy(spark, data_root, report, label):
    rows = held_out(spark, report, f"{data_root}/sf0.1", label)
    assert rows.score.between(0, 1).all()
    assert (rows.predicted == rows[label]).mean() > 0.95
    assert rows.predicted[rows[label] == 1].mean() > 0.6
    assert rows[label][rows.predicted == 1].mean() > 0.9


def test_the_recorded_length_is_learned(spark):
    # Invented: only the recorded length tells good texts from bad ones.
    docs = documents(spark, [prose(40, i) for i in range(300)])
    docs = docs.withColumn("n_chars", F.when(F.col("doc_id") % 2 == 1, 100_000).otherwise(1).cast("long"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    machine = quality_model.fit_quality(docs, labels)
    rows = docs.filter(labelled.is_held_out("doc_id")).select("doc_id", quality_model.quality_score("text", "n_chars", machine).alias("s"))
    rows = rows.toPandas()
    assert ((rows.s > 0.5) == (rows.doc_id % 2 == 1)).mean() > 0.95


def test_a_missing_length_is_marked():
    missing, given = (quality_model.structure_features("a few words", n) for n in (None, 11))
    assert missing[:-1] == given[:-1] and (missing[-1], given[-1]) == (1.0, 0.0)


def test_pairs_are_scored_by_the_sum_of_squares():
    machine = quality_model.FactorisationMachine.new()
    x = quality_model.Features.of(["a b c a", ""], [7, None])
    table = machine.table.astype(float)
    for row, odds in enumerate(machine.log_odds(x)[0]):
        own = slice(x.starts[row], [*x.starts[1:], len(x.ids)][row])
        ids, values = x.ids[own], x.values[own].astype(float)
        pairs = sum(
            table[ids[i], 1:] @ table[ids[j], 1:] * values[i] * values[j] for i in range(len(ids)) for j in range(i)
        )
        assert odds == pytest.approx(table[ids, 0] @ values + pairs, abs=1e-4)
