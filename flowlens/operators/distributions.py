"""Exact quantiles, box-plot statistics and outliers, computed without holding a
group's values in memory.

Values are first reduced to ``(group, value, copies)`` with a partial (map-side)
aggregate, so a hot group shrinks to its distinct values before any shuffle. The
ranks come from a running sum over those distinct values; every group is cut into
value-ordered chunks that rank in parallel and add the sizes of earlier chunks. The values at the ranks a quantile needs are then picked
by an aggregate, never by a window over a whole group. Quantiles are linearly
interpolated at position ``p * (n - 1)`` (Hyndman and Fan definition 7).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.ordering import value_chunk
from flowlens.settings import WHISKER_IQR

def _qname(p: float) -> str:
    return f"q_{p:g}".replace(".", "_")


def _ranked(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """``keys, _v, _c, _start, _end, _n``: each distinct value of a group with its
    number of copies, the 0-based rank range it covers and the group size.

    Ranks are running sums in value order. Every group is cut into value-ordered chunks;
    each chunk runs its own window and adds the copies of all earlier chunks, taken from
    a table of one row per chunk, so no task orders a whole group.
    """
    clean = df.where(F.col(col).isNotNull())
    for k in keys:
        clean = clean.where(F.col(k).isNotNull())
    counted = clean.groupBy(*keys, F.col(col).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    chunked, part = counted.withColumn("_chunk", value_chunk("_v")), [*keys, "_chunk"]
    totals = chunked.groupBy(*part).agg(F.sum("_c").alias("_chunk_n"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part,
        F.coalesce(F.sum("_chunk_n").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_chunk_n").over(Window.partitionBy(*keys)).alias("_n"),
    )
    upto = Window.partitionBy(*part).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = chunked.withColumn("_local_end", F.sum("_c").over(upto))
    ranked = local.join(offsets, part, "inner").withColumn("_end", F.col("_local_end") + F.col("_offset"))
    return ranked.withColumn("_start", F.col("_end") - F.col("_c")).drop("_chunk", "_local_end", "_offset")


def _quantiles(ranked: DataFrame, keys: Sequence[str], probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """One row per group: ``keys, _n`` and the interpolated quantiles. Each quantile
    reads the value at the two ranks around its position, found by a partial
    aggregate over the ranked distinct values."""
    parts = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        at_lo = (F.col("_start") <= lo) & (lo < F.col("_end"))
        at_hi = (F.col("_start") <= hi) & (hi < F.col("_end"))
        parts += [F.max(F.when(at_lo, F.col("_v"))).alias(f"_lo{i}"), F.max(F.when(at_hi, F.col("_v"))).alias(f"_hi{i}")]
    agg = ranked.groupBy(*keys).agg(F.first("_n").alias("_n"), *parts)
    out = []
    for i, (p, name) in enumerate(zip(probs, names)):
        pos = F.lit(p) * (F.col("_n") - 1)
        lo_v, hi_v = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        out.append((lo_v + (pos - F.floor(pos)) * (hi_v - lo_v)).alias(name))
    return agg.select(*keys, "_n", *out)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per group: ``keys, n`` and one interpolated quantile per probability.

    Rows with a NULL value or a NULL key are ignored.
    """
    names = list(names or [_qname(p) for p in probs])
    keys = list(keys)
    q = _quantiles(_ranked(df, keys, col), keys, probs, names)
    return q.select(*keys, F.col("_n").cast("long").alias("n"), *names)


def group_median(df: DataFrame, keys: Sequence[str], col: str, alias: str = "median") -> DataFrame:
    """Exact interpolated median per group; NULL keys and values are dropped."""
    return exact_quantiles(df, keys, col, [0.5], [alias]).drop("n")


_ALL = "_all_rows"


def _grouping(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str], list[str]]:
    """Statistics over the whole input use one constant group key, dropped at the end."""
    keys = list(keys)
    if keys:
        return df, keys, keys
    return df.withColumn(_ALL, F.lit(0)), [_ALL], []


def _fenced(q: DataFrame, whis: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return q.withColumn("_lo", F.col("q1") - whis * iqr).withColumn("_hi", F.col("q3") + whis * iqr)


_QUARTILES = ([0.25, 0.5, 0.75], ["q1", "median", "q3"])


def box_stats(
    df: DataFrame, keys: Sequence[str], col: str, whis: float = WHISKER_IQR
) -> DataFrame:
    """Tukey box-plot statistics per group (or overall when ``keys`` is empty):
    ``n, q1, median, q3, whisker_low, whisker_high, outlier_count``.

    Each whisker is the most extreme value on or inside its fence, held at the box
    edge when no such value lies outside the box. Everything is computed from the
    distinct values of each group with their copy counts: the quartiles come from one
    aggregate, the whiskers from a second after the per-group fences are joined back
    (adaptive execution broadcasts them or splits a skewed group).
    """
    df, keys, shown = _grouping(df, keys)
    ranked = _ranked(df, keys, col)
    v, lo, hi = F.col("_v"), F.col("_lo"), F.col("_hi")
    fences = _fenced(_quantiles(ranked, keys, *_QUARTILES), whis)
    edges = (
        ranked.select(*keys, "_v", "_c")
        .join(fences.select(*keys, "_lo", "_hi"), list(keys), "inner")
        .groupBy(*keys)
        .agg(
            F.min(F.when(v >= lo, v)).alias("_wl"),
            F.max(F.when(v <= hi, v)).alias("_wh"),
            F.sum(F.when((v < lo) | (v > hi), F.col("_c")).otherwise(0)).alias("_out"),
        )
    )
    stats = fences.join(edges, list(keys), "inner")
    return stats.select(
        *shown,
        F.col("_n").cast("long").alias("n"),
        "q1",
        "median",
        "q3",
        F.least(F.col("_wl"), F.col("q1")).alias("whisker_low"),
        F.greatest(F.col("_wh"), F.col("q3")).alias("whisker_high"),
        F.col("_out").cast("long").alias("outlier_count"),
    )


def box_outliers(
    df: DataFrame, keys: Sequence[str], col: str, whis: float = WHISKER_IQR
) -> DataFrame:
    """The input rows strictly outside their group's fences (NULL keys dropped).

    The fences (one row per group) are joined back to the rows; adaptive execution
    broadcasts them when the number of groups is small.
    """
    columns = df.columns
    df, keys, _ = _grouping(df, keys)
    fences = _fenced(_quantiles(_ranked(df, keys, col), keys, *_QUARTILES), whis).select(*keys, "_lo", "_hi")
    rows = df.where(F.col(col).isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    joined = rows.join(fences, list(keys), "inner")
    value = F.col(col).cast("double")
    return joined.where((value < F.col("_lo")) | (value > F.col("_hi"))).select(*columns)


def rank_groups_by_median(df: DataFrame, key: str, col: str) -> DataFrame:
    """Groups ordered by ascending median: ``key, median, group_rank`` (from 1),
    ties broken by the key. The window runs on one row per group."""
    med = group_median(df, [key], col)
    order = Window.orderBy(F.col("median").asc(), F.col(key).asc())
    return med.withColumn("group_rank", F.row_number().over(order).cast("long"))
