"""Versioned records: latest version per key, state as of an instant, change history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col`` (event time, not
    arrival order).

    Written as one aggregate of a struct whose first field is ``order_col``, so the
    plan is a partial aggregate on each map task followed by a final merge: a key
    with very many versions is reduced before the shuffle instead of being sorted
    whole in one task. Remaining fields break ties, so the choice is deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.struct(F.col(order_col), *[F.col(c) for c in rest])
    latest = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [order_col, *rest]]).select(
        *df.columns
    )


def as_of(df: DataFrame, key: str | Sequence[str], order_col: str, instant) -> DataFrame:
    """State of every key as of ``instant``: its latest version recorded at or before it."""
    return latest_per_key(df.where(F.col(order_col) <= F.lit(instant)), key, order_col)


def version_history(df: DataFrame, key: str, order_col: str, tracked: str) -> DataFrame:
    """Per key: distinct versions, first and last time, and how many consecutive
    versions (in ``order_col`` order, then the other columns) changed ``tracked``
    (NULL-safe comparison).

    Versions are cut into chunks of a day. Changes inside a chunk come from a window over
    that chunk alone; a change across a boundary compares the first version of a chunk
    with the last version of the chunk before, both taken by aggregates of one row per
    chunk, so no task orders all versions of a key.
    """
    rest = [c for c in df.columns if c not in (key, order_col)]
    chunked = df.distinct().withColumn("_chunk", F.to_date(order_col))
    w = Window.partitionBy(key, "_chunk").orderBy(F.col(order_col), *[F.col(c) for c in rest])
    changed = (F.row_number().over(w) > 1) & ~F.lag(F.col(tracked)).over(w).eqNullSafe(F.col(tracked))
    version = F.struct(F.col(order_col), *[F.col(c) for c in rest])
    per_chunk = (
        chunked.withColumn("_changed", changed.cast("int"))
        .groupBy(key, "_chunk")
        .agg(
            F.count(F.lit(1)).alias("_versions"),
            F.min(order_col).alias("_first_at"),
            F.max(order_col).alias("_last_at"),
            F.sum("_changed").alias("_inside"),
            F.min(version)[tracked].alias("_head"),
            F.max(version)[tracked].alias("_tail"),
        )
    )
    chunks = Window.partitionBy(key).orderBy("_chunk")
    across = (F.row_number().over(chunks) > 1) & ~F.lag("_tail").over(chunks).eqNullSafe(F.col("_head"))
    return (
        per_chunk.withColumn("_across", across.cast("int"))
        .groupBy(key)
        .agg(
            F.sum("_versions").alias("versions"),
            F.min("_first_at").alias("first_at"),
            F.max("_last_at").alias("last_at"),
            (F.sum("_inside") + F.sum("_across")).cast("long").alias("name_changes"),
        )
    )
