"""Versions with a start and an end, and joins to the version valid at a time.

Most keys have few rows, which one task orders. A busy key may have very many: its rows are
cut into chunks of an hour, which different tasks order; what a chunk needs to know of others
comes from a table of one row per chunk. Only busy keys have such chunks, so the rows of all
others are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows from which on a key is busy. So many rows are needed for one that busy keys are few.
BUSY_ROWS = 100_000


def _in_chunks(rows: DataFrame, keys: DataFrame, key: str, time: str) -> DataFrame:
    """The rows, each chunk in one task. ``_chunk`` is the hour for keys that are busy by their
    rows in ``keys``, NULL for others."""
    busy = keys.groupBy(F.col(key).alias("_busy")).count().where(F.col("count") >= BUSY_ROWS).select("_busy")
    hour = F.when(F.col("_busy").isNotNull(), F.date_trunc("hour", time))
    chunked = rows.join(F.broadcast(busy), F.col(key) == F.col("_busy"), "left").withColumn("_chunk", hour)
    return chunked.drop("_busy").repartition(key, "_chunk")


def mark_versions(rows: DataFrame, key: str, time: str, content: Sequence[str]) -> DataFrame:
    """Say of every row whether its content differs from the key's row before it, and until when it holds.

    Of rows that share key and time, the greatest by content counts. Adds ``starts_version``
    and, for rows that start one, ``valid_to``: the time of the key's next such row, NULL for
    the last. NULL equals NULL.
    """
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(time)
    over_chunks = Window.partitionBy(key).orderBy("_chunk")
    known = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    once = _in_chunks(known, known, key, time).groupBy(key, "_chunk", time).agg(F.max(F.struct(*content)).alias("_content"))
    before = (
        once.where(F.col("_chunk").isNotNull())
        .groupBy(key, "_chunk")
        .agg(F.max_by("_content", time).alias("_last"))
        .select(key, "_chunk", F.lag("_last").over(over_chunks).alias("_before"))
    )
    previous = F.coalesce(F.lag("_content").over(in_chunk), F.col("_before"))
    marked = once.join(before, [key, "_chunk"], "left").withColumn("starts_version", ~previous.eqNullSafe(F.col("_content")))
    start = F.when(F.col("starts_version"), F.col(time))
    after = (
        marked.where(F.col("_chunk").isNotNull())
        .groupBy(key, "_chunk")
        .agg(F.min(start).alias("_first"))
        .select(
            key,
            "_chunk",
            F.min("_first").over(over_chunks.rowsBetween(1, Window.unboundedFollowing)).alias("_after"),
        )
    )
    later = F.min(start).over(in_chunk.rowsBetween(1, Window.unboundedFollowing))
    return (
        marked.join(after, [key, "_chunk"], "left")
        .withColumn("valid_to", F.when(F.col("starts_version"), F.coalesce(later, F.col("_after"))))
        .select(key, "_content.*", time, "starts_version", "valid_to")
    )


def join_as_of(
    rows: DataFrame, versions: DataFrame, key: str, time: str, since: str, columns: Sequence[str]
) -> DataFrame:
    """Add to every row the version of its key that was the latest at its time.

    A version counts from ``since`` on until the key's next one. ``columns`` are taken from
    it, NULL where the key had no version yet. Every row stays, once.
    """
    others = [name for name in rows.columns if name not in (key, time)]
    events = versions.select(
        key, F.col(since).alias("_at"), F.lit(0).alias("_order"), F.struct(*columns).alias("_version"), F.lit(None).alias("_row")
    ).unionByName(
        rows.select(key, F.col(time).alias("_at"), F.lit(1).alias("_order"), F.lit(None).alias("_version"), F.struct(*others).alias("_row"))
    )
    events = _in_chunks(events, versions.select(key).unionByName(rows.select(key)), key, "_at")
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        events.where(F.col("_chunk").isNotNull())
        .groupBy(key, "_chunk")
        .agg(F.max_by("_version", F.when(F.col("_version").isNotNull(), F.col("_at"))).alias("_last"))
        .select(key, "_chunk", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    )
    so_far = Window.partitionBy(key, "_chunk").orderBy("_at", "_order")
    latest = F.coalesce(F.last("_version", ignorenulls=True).over(so_far), F.col("_carried"))
    return (
        events.join(carried, [key, "_chunk"], "left")
        .withColumn("_latest", latest)
        .where(F.col("_order") == 1)
        .select(key, F.col("_at").alias(time), "_row.*", *[F.col(f"_latest.{c}").alias(c) for c in columns])
        .select(*rows.columns, *columns)
    )
