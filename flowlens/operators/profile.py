"""Column profile of a table: one aggregate pass, one output row per column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_profile(df: DataFrame) -> DataFrame:
    """``position, column_name, data_type, row_count, non_null_count`` per column.

    All counts come from a single aggregate over the table (partial counts per task,
    merged once); the result is reshaped with ``inline`` on the one-row result.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(
            F.lit(i + 1).cast("long").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").cast("long").alias("row_count"),
            F.col(f"_nn{i}").cast("long").alias("non_null_count"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*entries)))
