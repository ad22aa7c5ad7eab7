"""Streaming reads of the raw tables, and a helper to run a query to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowlens.schemas import SCHEMAS


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of one raw table arriving in ``folder``.

    By default the table is ``<name>.parquet``, one file or a folder of part files; pass
    ``file_glob`` to read the files of ``folder`` that carry other names. The schema is
    declared, never inferred.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        return reader.option("pathGlobFilter", file_glob).parquet(folder)
    # As a pattern, the path may name a file as well as a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def run_until_caught_up(writer: DataStreamWriter) -> StreamingQuery:
    """Start a query that processes everything available now, then stops. Progress
    lives in the writer's checkpoint location, so the next run resumes after it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
