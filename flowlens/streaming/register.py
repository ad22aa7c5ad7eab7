"""Streaming maintenance of the current-site table and of the link directory.

Upserts go to a bucketed table (see ``flowlens.sources.buckets``): micro-batch ``b``
merges into the state committed before ``b`` and rewrites only the buckets it touches.
When a stopped query restarts, Structured Streaming replays the uncommitted batch with
the same id and the same rows, which gives the same state, so no version is lost or
applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.text import classify_by_substring, split_delimited, strip_text
from flowlens.operators.versions import latest_per_key
from flowlens.plans.audits import utc_day
from flowlens.settings import LINK_SEPARATOR, NETWORK_RULES
from flowlens.sources.buckets import BucketedTable
from flowlens.streaming.sources import run_until_caught_up

CURRENT_COLUMNS = ("site_id", "site_name", "country_code", "region", "social_links", "recorded_at")

# Buckets of the running counts: about a year of days.
DAY_BUCKETS = 365


def upsert_latest(current: DataFrame, updates: DataFrame, key: str = "site_id", order_col: str = "recorded_at") -> DataFrame:
    """Merge updates into a current table keyed by ``key``: per key the row with the
    greatest ``order_col`` wins, so a late row older than the stored one changes
    nothing, and re-applying the same updates gives the same table."""
    return latest_per_key(current.unionByName(updates), key, order_col)


def stream_register_upsert(spark: SparkSession, register_stream: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    """Run the register stream into the current-site table; return the table."""
    table = BucketedTable(spark, table_root, ["site_id"], register_stream.select(*CURRENT_COLUMNS).schema)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.select(*CURRENT_COLUMNS), upsert_latest, batch_id)

    run_until_caught_up(
        register_stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    )
    return table.latest()


def link_pairs(register: DataFrame, sep: str = LINK_SEPARATOR, rules=NETWORK_RULES) -> DataFrame:
    """``site_id, url, network`` for every piece of every link list (not de-duplicated)."""
    pieces = register.where(F.col("social_links").isNotNull()).select(
        "site_id", F.explode(split_delimited(strip_text("social_links"), sep)).alias("url")
    )
    return pieces.withColumn("network", classify_by_substring("url", rules))


def stream_link_directory(register_stream: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Maintain the link table from register changes: only (site, address) pairs not
    seen before are appended (streaming de-duplication keeps the seen pairs in the
    state store; the file sink commits each batch exactly once). Links dropped by a
    later version of a site stay."""
    pairs = link_pairs(register_stream).dropDuplicates(["site_id", "url"])
    run_until_caught_up(
        pairs.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return register_stream.sparkSession.read.parquet(out_path)


def stream_changes_per_day(spark: SparkSession, register_stream: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    """Register records and distinct sites per UTC day, maintained from a stream.

    Each micro-batch counts its own rows per (day, site) and adds them to a stored
    table of running counts, so a row counts in the day it was recorded however late it
    arrives: nothing is dropped by a watermark and no state store grows. The table has a
    bucket per day or two, so a batch rewrites the days it holds. A replayed batch is
    added once. The daily figures are aggregated from that table.
    """
    table = BucketedTable(spark, table_root, ["day"], "day date, site_id string, records bigint", DAY_BUCKETS)

    def add(stored: DataFrame, new: DataFrame) -> DataFrame:
        return stored.unionByName(new).groupBy("day", "site_id").agg(F.sum("records").alias("records"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        per_site = batch.groupBy(utc_day("recorded_at").alias("day"), "site_id")
        table.merge(per_site.agg(F.count(F.lit(1)).alias("records")), add, batch_id)

    run_until_caught_up(register_stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint))
    counts = table.latest()
    return counts.groupBy("day").agg(
        F.sum("records").cast("long").alias("records"), F.count_distinct("site_id").alias("sites")
    )
