"""Readers of the text tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest join side that is sent to all executors instead of shuffling the other side.
BROADCAST_BYTES = 16 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder, whether it is stored as a file or as a folder of files."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def small_side(stored: DataFrame, row_bytes: int) -> DataFrame:
    """A stored table as a join side: broadcast if its rows fit, so that texts stay where they
    are; joined by a shuffle otherwise."""
    return F.broadcast(stored) if stored.count() * row_bytes <= BROADCAST_BYTES else stored


def write_and_read(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Store an intermediate table in the shared folder and read it back.

    Later steps then read committed files instead of recomputing the text scan, also
    after executors are lost. Without a compression the session's is used.
    """
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
