"""Connected components of a graph given as a table of edges.

Alternates two steps until nothing changes: every node links its larger neighbours, then
its smaller ones, to the smallest node it knows. Edges of a component end as a star around
its smallest node. A node with very many neighbours is no burden: minima are pre-aggregated
before the shuffle, and neighbours meet their node's minimum in groups, in different tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.tables import write_and_read
from flowlens.session import new_run_dir


# Groups that the neighbours of each node are dealt over.
GROUPS = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge, as columns node and component.

    ``edges`` has two bigint columns, a and b, without nulls. A component is named by its
    smallest node. Repeated edges and loops are fine; no edges give no rows.
    """
    path = new_run_dir(edges.sparkSession, "components")
    stars = write_and_read(_larger_first(edges.select("a", "b").filter("a <> b")), f"{path}/round-0")
    state, step = None, 0
    while (new := _fingerprint(stars)) != state:
        state, step = new, step + 1
        stars = write_and_read(_link_smaller(_link_larger(stars)), f"{path}/round-{step}")
    root = F.col("b").alias("component")
    return stars.select(F.col("a").alias("node"), root).union(stars.select(F.col("b").alias("node"), root).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _larger_first(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _with_lowest(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Edges with the smallest node that their first node knows."""
    dealt = edges.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(GROUPS)).cast("int"))
    return dealt.join(lowest.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(GROUPS - 1)))), ["a", "part"])


def _link_larger(edges: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the smallest node among itself and them all."""
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
    return _with_lowest(both.filter("b > a"), lowest).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = _with_lowest(edges, lowest).filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest).distinct()
