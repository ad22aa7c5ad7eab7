"""Streaming ingest: running section counts and flow cleaning with a quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.plans.clean import label_flow_rows
from flowlens.settings import MISSING_MARK, PERIODS
from flowlens.sources.buckets import BucketedTable, replace_rows
from flowlens.sources.outputs import committed_path, list_children, write_once
from flowlens.streaming.sources import run_until_caught_up


def stream_section_counts(spark: SparkSession, sections_stream: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    """Running count of typed sections per site.

    The count is a streaming aggregate whose state (one counter per site) lives in
    the state store under the checkpoint; in update mode each batch emits only the
    sites whose count changed, and those replace their rows in a bucketed table.
    A restart resumes from the last committed batch, so no row is counted twice.
    """
    counts = (
        sections_stream.where(F.col("site_id").isNotNull())
        .groupBy("site_id")
        .agg(F.count("section_type").alias("section_count"))
    )
    table = BucketedTable(spark, table_root, ["site_id"], "site_id string, section_count bigint")

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, replace_rows(["site_id"]), batch_id)

    run_until_caught_up(
        counts.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    )
    return table.latest()


def stream_clean_flows(
    spark: SparkSession,
    flows_stream: DataFrame,
    accepted_root: str,
    quarantine_root: str,
    checkpoint: str,
    periods: Sequence[str] = PERIODS,
    mark: str = MISSING_MARK,
) -> tuple[DataFrame, DataFrame]:
    """Clean each arriving flow row; accepted rows and rejected rows (with the first
    failing rule, ``bad_number`` for unreadable text) go to two tables.

    Each micro-batch writes both under its own ``batch=<id>`` folder, and only complete
    folders are read, so a batch replayed after a stop is not added twice. The batch is labelled once and persisted for the two writes.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        labelled = label_flow_rows(batch, periods, mark, bad_numbers=True).persist()
        try:
            accepted = labelled.where(F.col("reason").isNull()).select("origin_code", "dest_code", *periods)
            rejected = labelled.where(F.col("reason").isNotNull()).select("origin_code", "dest_code", "sex", "reason")
            write_once(accepted, f"{accepted_root}/batch={batch_id}")
            write_once(rejected, f"{quarantine_root}/batch={batch_id}")
        finally:
            labelled.unpersist()

    run_until_caught_up(flows_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    numbers = ", ".join(f"{p} bigint" for p in periods)
    accepted = read_batches(spark, accepted_root, f"origin_code string, dest_code string, {numbers}")
    rejected = read_batches(spark, quarantine_root, "origin_code string, dest_code string, sex string, reason string")
    return accepted, rejected


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Rows of all complete ``batch=<id>`` folders."""
    batches = {name.split(".")[0] for name in list_children(spark, root) if name.startswith("batch=")}
    paths = [path for name in sorted(batches) if (path := committed_path(spark, f"{root}/{name}"))]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
