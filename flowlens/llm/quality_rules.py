"""Quality rules as a learned decision list.

Sequential covering learns from labelled statistics: a rule grows by the threshold that
best separates the low-quality texts it covers, is pruned on rows it has not seen, and is
kept if it is precise there; the texts it covers are then set aside and the next rule is
learned. The list becomes one ordered Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.labelled import SAMPLE_ROWS, training_rows
from flowlens.llm.tables import read_table
from flowlens.llm.text_stats import SHARES, text_statistics

# Fixed rules that hold whatever was learned.
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

# A learned rule must be right for this share of the unseen texts it rejects.
LEAST_PRECISION = 0.95
LEAST_COVERED = 3
MOST_RULES = 12
MOST_CONDITIONS = 4

# Thresholds tried for each statistic, as quantiles of the covered rows.
_QUANTILES = np.linspace(0, 1, 65)


@dataclass(frozen=True)
class Condition:
    """A statistic lies above, or not above, a threshold."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        over = table[self.statistic] > self.threshold
        return over if self.above else ~over

    def column(self) -> Column:
        value = F.expr(SHARES[self.statistic])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def covered_by(rule: Rule, table: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    """Which of ``rows`` (a mask) a rule covers."""
    for condition in rule:
        rows = rows & condition.holds(table)
    return rows


def grow_rule(table: dict[str, np.ndarray], low: np.ndarray, rows: np.ndarray) -> Rule:
    """Add the condition of highest information gain until only low-quality rows are covered."""
    rule: Rule = ()
    while len(rule) < MOST_CONDITIONS and (rows & ~low).any():
        hits, total = (rows & low).sum(), rows.sum()
        best, gain = None, 1e-9
        for name, values in table.items():
            for threshold in np.unique(np.quantile(values[rows], _QUANTILES)):
                over = values > threshold
                for above in (True, False):
                    kept = rows & (over if above else ~over)
                    p, n = (kept & low).sum(), kept.sum()
                    if p and n < total and (new := p * (np.log2(p / n) - np.log2(hits / total))) > gain:
                        best, gain = Condition(name, above, float(threshold)), new
        if best is None:
            break
        rule, rows = (*rule, best), rows & best.holds(table)
    return rule


def prune_rule(rule: Rule, table: dict[str, np.ndarray], low: np.ndarray, rows: np.ndarray) -> Rule:
    """Drop the last conditions where that serves unseen rows better."""

    def worth(cut: int) -> float:
        covered = covered_by(rule[:cut], table, rows)
        right = (covered & low).sum()
        return (2 * right - covered.sum()) / max(1, covered.sum())

    return rule[: max(range(1, len(rule) + 1), key=lambda cut: (worth(cut), -cut))] if rule else rule


def learn_rules(table: dict[str, np.ndarray], low: np.ndarray) -> list[Rule]:
    """Learn an ordered list of rules that each reject low-quality rows."""
    rules: list[Rule] = []
    left = np.ones(len(low), bool)
    unseen = np.random.default_rng(0).random(len(low)) < 1 / 3
    while len(rules) < MOST_RULES and (left & low & ~unseen).any():
        rule = grow_rule(table, low, left & ~unseen)
        rule = prune_rule(rule, table, low, left & unseen)
        covered = covered_by(rule, table, left & unseen)
        if not rule or (covered & low).sum() < max(LEAST_COVERED, LEAST_PRECISION * covered.sum()):
            break
        rules.append(rule)
        left &= ~covered_by(rule, table, left)
    return rules


def rules_column(rules: list[Rule]) -> Column:
    """Text of the first rule that a row meets, null if it meets none."""
    first = F.lit(None).cast("string")
    for rule in reversed(rules):
        meets = F.lit(True)
        for condition in rule:
            meets = meets & condition.column()
        first = F.when(meets, " and ".join(map(str, rule))).otherwise(first)
    return first


def quality_rules(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn the rules from at most ``limit`` labelled documents; none without both labels."""
    sample = training_rows(docs, labels, "quality", limit).select("label", text_statistics("text").alias("s"))
    rows = sample.select("label", "s.*").select("label", *[F.expr(e).alias(n) for n, e in SHARES.items()]).toPandas()
    return learn_rules({name: rows[name].to_numpy(float) for name in SHARES}, rows["label"].to_numpy() == 0)


def judge_quality(docs: DataFrame, rules: list[Rule], carry: list[str] | None = None) -> DataFrame:
    """Statistics and verdict of every document.

    A text with fewer than 50 words, or more than half of whose words lie in repeated
    three-word windows, fails the fixed rules; a missing text has no words. Of the others,
    those that meet a learned rule are rejected. Repeated rows are judged each for
    themselves and an empty table gives no rows. ``carry`` names the columns to keep beside
    the verdict (doc_id unless stated).
    """
    whole = F.struct(*[F.col(f"`{name}`") for name in carry or ["doc_id"]]).alias("whole")
    judged = docs.select(whole, text_statistics("text").alias("s")).select("whole", "s.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    judged = judged.withColumn("base_failed", failed).withColumn("rule", rules_column(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def keep_good_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the rules, with all their columns."""
    return judge_quality(docs, quality_rules(docs, labels), docs.columns).filter("kept").select("whole.*")


def quality_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's statistics, whether it is kept, and the learned rule it meets."""
    docs = read_table(spark, data_dir, "documents")
    rules = quality_rules(docs, read_table(spark, data_dir, "labels"))
    return judge_quality(docs, rules).select(
        "whole.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )
