"""Breadth-first search over an edge table, one join per hop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.session import use_checkpoint_dir


def hops_from(
    spark: SparkSession,
    edges: DataFrame,
    start: str,
    src: str = "src",
    dst: str = "dst",
    max_hops: int | None = None,
) -> DataFrame:
    """Fewest hops from ``start`` to every node reachable by one or more edges
    (``start`` itself excluded): ``node, hops``.

    Each hop joins the frontier to the edges and removes nodes already reached. The
    frontier and the reached set are checkpointed to the shared checkpoint folder
    every hop, so lineage stays one hop long and a lost executor recomputes one hop,
    not the whole search. Only the emptiness of the new frontier reaches the driver.
    """
    links = edges.select(F.col(src).alias("_src"), F.col(dst).alias("_dst")).where(
        F.col("_src").isNotNull() & F.col("_dst").isNotNull()
    ).distinct()
    use_checkpoint_dir(spark)
    links = links.checkpoint()
    reached = spark.range(1).select(F.lit(start).alias("node"), F.lit(0).cast("long").alias("hops"))
    frontier = reached.select("node")
    hop = 0
    while max_hops is None or hop < max_hops:
        hop += 1
        step = (
            frontier.join(links, frontier["node"] == links["_src"], "inner")
            .select(F.col("_dst").alias("node"))
            .distinct()
            .join(reached.select("node"), "node", "left_anti")
        )
        step = step.checkpoint()
        if step.isEmpty():
            break
        reached = reached.unionByName(step.withColumn("hops", F.lit(hop).cast("long"))).checkpoint()
        frontier = step
    return reached.where(F.col("node") != F.lit(start))
