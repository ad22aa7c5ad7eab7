"""Order-aware helpers that scale: arrival position of file rows, running maxima
over arrival order, value-ordered chunks, and replication of counted rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_arrival_position(df: DataFrame, file_col: str = "_file", row_col: str = "_row") -> DataFrame:
    """Attach the number of each row's file and its index within that file (arrival order).

    Works on a DataFrame read straight from Parquet files; part files are ordered by
    their number, then by path, the rows within a file by their index.
    """
    part = F.regexp_extract(F.element_at(F.split("_path", "/"), -1), r"^part-([0-9]+)", 1).try_cast("bigint")
    in_order = F.row_number().over(Window.orderBy(part, "_path"))
    files = df.select(F.col("_metadata.file_path").alias("_path")).distinct().select("_path", in_order.alias(file_col))
    rows = df.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias(row_col))
    return rows.join(files, "_path").drop("_path")


def running_max_before(
    df: DataFrame,
    value_col: str,
    out_col: str,
    file_col: str = "_file",
    row_col: str = "_row",
    chunk_rows: int = 1_000_000,
) -> DataFrame:
    """For each row, the maximum of ``value_col`` over all rows strictly earlier in
    arrival order (NULL for the first row).

    A global running maximum is one ordered pass; here it is split in two levels so
    no task sees more than ``chunk_rows`` rows: the maxima of fixed-size chunks are
    prefix-maximised over one row per chunk, then each chunk runs its own window and
    combines with the maximum of all earlier chunks.
    """
    d = df.withColumn("_chunk", F.floor(F.col(row_col) / F.lit(chunk_rows)).cast("long"))
    per_chunk = d.groupBy(file_col, "_chunk").agg(F.max(value_col).alias("_chunk_max"))
    before_chunk = Window.orderBy(file_col, "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_chunk.select(
        file_col, "_chunk", F.max("_chunk_max").over(before_chunk).alias("_before_chunk")
    )
    within = Window.partitionBy(file_col, "_chunk").orderBy(row_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    d = d.join(prefix, [file_col, "_chunk"], "inner").withColumn(
        "_within", F.max(value_col).over(within)
    )
    return d.withColumn(out_col, F.greatest("_before_chunk", "_within")).drop(
        "_chunk", "_before_chunk", "_within"
    )


# Chunks per doubling of a value: each spans about a fortieth of a percent.
_CHUNKS_PER_E = 4096


def value_chunk(value: Column | str) -> Column:
    """A number that never decreases with a numeric value, to cut a group's values into
    ordered chunks without looking at the data first."""
    value = F.col(value) if isinstance(value, str) else value
    return (F.signum(value) * F.floor(F.log1p(F.abs(value)) * _CHUNKS_PER_E)).cast("long")


def replicate_rows(df: DataFrame, count_col: str, chunk_rows: int = 100_000) -> DataFrame:
    """One output row per unit of ``count_col`` (the count column is dropped).

    A count is cut into chunks of at most ``chunk_rows`` copies. The chunks are dealt over
    tasks before they expand, so one row with a huge count is generated by many tasks.
    """
    cols = [c for c in df.columns if c != count_col]
    left = F.col(count_col).cast("long") - F.col("_chunk") * chunk_rows
    chunks = df.where(F.col(count_col) > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(count_col) - 1) / chunk_rows).cast("long")))
    )
    dealt = chunks.withColumn("_size", F.least(F.lit(chunk_rows).cast("long"), left)).repartition(*cols, "_chunk")
    return dealt.select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size")))).drop("col")
